"""Test the file-to-file jobs and the CLI by checking their output files."""

from collections import Counter

import pytest

from citelapse import cli
from citelapse.jobs import hop_runs, loading, reports
from citelapse.operators.graph import undirected_links
from tests.folders import fingerprint, read_single_file
from tests.frames import collect_multiset, collect_by_key
from tests.samples import DIRTY_CITATIONS, DIRTY_DATES, RING, messy

YEARS = range(1991, 1995)
GROWTH = [",,", "1991,1,", "1992,3,3", "1993,5,9", "1994,7,12"]
HOP_PLOT = ["1991,0,0,0,0", "1992,3,3,3,3", "1993,3,3,3,3", "1994,6,10,12,12"]


@pytest.fixture
def inputs(tmp_path):
    paths = tmp_path / "citations.txt", tmp_path / "dates.txt"
    for path, content in zip(paths, (DIRTY_CITATIONS, DIRTY_DATES)):
        path.write_text("\n".join(content) + "\n")
    return tuple(map(str, paths))


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_growth_writes_single_sorted_file_and_overwrites_only_with_flag(
    spark, inputs, output
):
    command = [
        "growth",
        "--citations",
        inputs[0],
        "--dates",
        inputs[1],
        "--output",
        str(output),
    ]
    cli.main(command)
    assert read_single_file(output) == GROWTH
    before = fingerprint(output)
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(command)
    assert fingerprint(output) == before
    cli.main([*command, "--overwrite"])
    assert read_single_file(output) == GROWTH


@pytest.mark.parametrize(
    "job",
    [
        hop_runs.run_hop_plot,
        reports.run_distinct_hop_plot,
        reports.run_hop_plot_range,
        reports.run_evolution_report,
        loading.quarantine_bad_lines,
    ],
)
def test_existing_output_raises_before_reading_input(spark, output, job):
    output.mkdir()
    with pytest.raises(FileExistsError):
        job(spark, "missing", "missing", str(output))


def test_hop_plot_writes_the_history_up_to_each_year(spark, inputs, output):
    hop_runs.run_hop_plot(spark, *inputs, str(output), YEARS)
    assert read_single_file(output / "all_years") == HOP_PLOT
    for n_years, year in enumerate(YEARS, start=1):
        assert read_single_file(output / "by_year" / str(year)) == HOP_PLOT[:n_years]


def test_resume_reuses_completed_years_and_overwrites_partial_output(
    spark, inputs, output
):
    # These fake counts can only appear in the result if the saved output is reused.
    fake_rows = ["1991,7,7,7,7", "1992,8,8,8,8"]
    hop_runs.run_hop_plot(spark, *inputs, str(output), YEARS[:2])
    (output / "by_year" / "1993").mkdir()
    for year, content in ((1992, fake_rows), (1993, ["1991,7,"])):
        folder = output / "by_year" / str(year)
        for part_file in folder.glob("part-*"):
            part_file.unlink()
        (folder / "part-0.csv").write_text("\n".join(content))
    before = fingerprint(output / "by_year" / "1992")

    result = hop_runs.resume_hop_plot(spark, *inputs, str(output), YEARS)

    assert collect_by_key(result.select("year", "reused")) == {
        year: year < 1993 for year in YEARS
    }
    assert read_single_file(output / "all_years") == fake_rows + HOP_PLOT[2:]
    assert read_single_file(output / "by_year" / "1993") == fake_rows + HOP_PLOT[2:3]
    assert fingerprint(output / "by_year" / "1992") == before


def test_resume_handles_missing_output_and_completed_run(
    spark, inputs, output, monkeypatch
):
    hop_runs.resume_hop_plot(spark, *inputs, str(output), YEARS)
    monkeypatch.delattr(hop_runs, "hop_plot")
    resumed_df = hop_runs.resume_hop_plot(spark, *inputs, str(output), YEARS)
    assert collect_multiset(resumed_df.select("reused")) == {(True,): 4}
    assert read_single_file(output / "all_years") == HOP_PLOT


def test_interrupted_search_preserves_completed_years_and_batches(
    spark, inputs, output
):
    def interrupt(years, n_saved, n_batches):
        if 1994 in years and n_saved == 1:
            raise KeyboardInterrupt

    batch_options = {"years_per_search": 3, "batches": 2}
    with pytest.raises(KeyboardInterrupt):
        hop_runs.run_hop_plot(
            spark, *inputs, str(output), YEARS, on_batch=interrupt, **batch_options
        )
    assert read_single_file(output / "by_year" / "1993") == HOP_PLOT[:3]
    assert not (output / "by_year" / "1994").exists()
    saved_batches = set(output.glob("_progress/*/*/*"))

    result = hop_runs.resume_hop_plot(
        spark, *inputs, str(output), YEARS, **batch_options
    )

    assert collect_by_key(result.select("year", "reused")) == {
        year: year < 1994 for year in YEARS
    }
    assert read_single_file(output / "all_years") == HOP_PLOT
    assert [
        path.stem for path in set(output.glob("_progress/*/*/*")) - saved_batches
    ] == ["2-of-2"]


def test_links_are_built_once_per_run(spark, inputs, output, monkeypatch):
    link_dfs = []

    def spy_undirected_links(edges):
        link_dfs.append(undirected_links(edges))
        return link_dfs[-1]

    monkeypatch.setattr(
        "citelapse.operators.graph.undirected_links", spy_undirected_links
    )
    hop_runs.run_hop_plot(spark, *inputs, str(output), YEARS, years_per_search=3)
    assert read_single_file(output / "all_years") == HOP_PLOT
    assert len(link_dfs) == 1


def test_resume_recomputes_when_inputs_or_max_hops_change(spark, inputs, output):
    hop_runs.run_hop_plot(spark, *inputs, str(output), [1992, 1993], 2)
    with open(inputs[0], "a") as citations_file:
        citations_file.write("6\t1\n")
    hop_runs.run_hop_plot(spark, *inputs, str(output), [1992], 2, overwrite=True)
    resumed_df = hop_runs.resume_hop_plot(spark, *inputs, str(output), [1992, 1993], 2)
    assert collect_by_key(resumed_df) == {1992: (4, 5, True), 1993: (4, 5, False)}
    fewer_hops_df = hop_runs.resume_hop_plot(
        spark, *inputs, str(output), [1992, 1993], 1
    )
    assert collect_by_key(fewer_hops_df) == {1992: (4, False), 1993: (4, False)}


def test_distinct_hop_plot_writes_one_row_per_folder(spark, inputs, output):
    path_args = [
        "--citations",
        inputs[0],
        "--dates",
        inputs[1],
        "--output",
        str(output),
    ]
    cli.main(
        ["distinct-hop-plot", *path_args, "--years", "1993-1994", "--max-hops", "2"]
    )
    assert {folder.name: read_single_file(folder) for folder in output.iterdir()} == {
        "1993": ["1993,1,1"],
        "1994": ["1994,4,8"],
    }


def test_hop_plot_range_matches_full_run(spark, inputs, output):
    reports.run_hop_plot_range(spark, *inputs, str(output), [1994])
    assert read_single_file(output) == HOP_PLOT[3:]


def test_undated_hop_plot(spark, inputs, output):
    reports.run_undated_hop_plot(spark, inputs[0], str(output))
    assert read_single_file(output) == ["7,9,15,19,22"]


def test_evolution_report_zero_fills_and_forward_fills_missing_years(
    spark, inputs, output
):
    reports.run_evolution_report(
        spark, *inputs, str(output), [1990, 1991, 1994, 1995], max_hops=1
    )
    assert read_single_file(output) == [
        "1990,0,0,0",
        "1991,1,0,0",
        "1994,7,12,6",
        "1995,7,12,6",
    ]


def test_quarantine_accounts_for_every_line(spark, inputs, output):
    assert collect_by_key(
        loading.quarantine_bad_lines(spark, *inputs, str(output)), 2
    ) == {
        ("citation_lines", "4\t1 # note"): ("inline_hash", 1),
        ("citation_lines", ""): ("blank", 1),
        ("citation_lines", "x\t1"): ("bad_id", 1),
        ("citation_lines", "4"): ("missing_field", 1),
        ("date_lines", "7\tunknown"): ("bad_year", 1),
        ("date_lines", "y\t1993-01-01"): ("bad_id", 1),
    }
    citations_df, dates_df = (
        spark.read.parquet(str(output / name)) for name in ("citations", "dates")
    )
    assert (citations_df.columns, citations_df.count()) == (["src", "dst"], 10)
    assert (dates_df.columns, dates_df.count()) == (
        ["node_id", "pub_date", "pub_year"],
        7,
    )


def test_loaded_tables_can_be_queried(spark, inputs, tmp_path, output):
    data_dir = tmp_path / "data"
    loading.load_citations(spark, inputs[0], str(data_dir / "citation_edges.parquet"))
    loading.load_dates(spark, inputs[1], str(data_dir / "paper_dates.parquet"))
    cli.main(
        [
            "query",
            "--name",
            "undated_ids",
            "--data-dir",
            str(data_dir),
            "--output",
            str(output),
        ]
    )
    assert collect_by_key(spark.read.parquet(str(output))) == {
        98: (1, 0, False),
        99: (0, 2, False),
    }


def test_stream_processes_available_files_and_terminates(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.txt").write_text("1\t2\n")
    cli.main(
        ["stream-citations", "--citations", str(landing_dir), "--output", str(output)]
    )
    assert collect_multiset(spark.read.parquet(str(output))) == {(1, 2): 1}


def test_audit_writes_all_flagged_rows(spark, output):
    summary = collect_by_key(
        loading.audit_citations(messy(1).graph(spark), str(output))
    )
    written_counts = Counter(
        row.verdict for row in spark.read.parquet(str(output)).collect()
    )
    assert written_counts == Counter(
        {verdict: n for verdict, (n, _) in summary.items() if verdict != "ok"}
    )


def test_snapshots_are_exported_as_citation_files(spark, output):
    exported_df = loading.export_yearly_snapshots(
        RING.graph(spark), str(output), [1991, 1992, 1993]
    )
    assert collect_multiset(exported_df) == Counter(
        [(1992, 1, 2), (1993, 1, 2), (1993, 2, 3), (1993, 3, 4)]
    )
    assert read_single_file(output / "year=1992") == ["1\t2"]
    assert (output / "year=1991").is_dir()
