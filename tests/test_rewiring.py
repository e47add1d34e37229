"""Test that rewiring preserves per-year node degrees while randomizing the edges."""

import random
from collections import Counter, defaultdict

import pytest

from citelapse.jobs.baselines import write_shuffled_citations
from citelapse.operators import rewiring
from citelapse.operators.rewiring import shuffled_citations
from tests.brute_force import Model
from tests.frames import collect_rows
from tests.samples import EMPTY, messy


def real_citations(model):
    return {(src, dst) for src, cited_ids in model.cited().items() for dst in cited_ids}


def assert_rewiring_invariants(model, rewired):
    def count_degrees_by_year(citations):
        first_year = model.first_year
        out_degrees = Counter((src, first_year[dst]) for src, dst in citations)
        return out_degrees, Counter((first_year[src], dst) for src, dst in citations)

    assert len(set(rewired)) == len(rewired) and all(src != dst for src, dst in rewired)
    assert count_degrees_by_year(rewired) == count_degrees_by_year(
        real_citations(model)
    )


def rewire_sequentially(model, attempts_per_edge=30):
    rng = random.Random(0)
    edges = real_citations(model)
    edges_by_years = defaultdict(list)
    for src, dst in sorted(edges):
        edges_by_years[model.first_year[src], model.first_year[dst]].append((src, dst))
    for group in edges_by_years.values():
        for _ in range(attempts_per_edge * len(group)):
            i = rng.randrange(len(group))
            j = rng.randrange(len(group))
            (a, b), (c, d) = group[i], group[j]
            if a != d and c != b and not {(a, d), (c, b)} & edges:
                edges ^= {(a, b), (c, d), (a, d), (c, b)}
                group[i], group[j] = (a, d), (c, b)
    return edges


def retention_and_closure_rates(model, citations):
    """Return the fraction of original citations retained and the global clustering coefficient."""
    neighbours = Model(list(citations), model.dates).neighbours()
    n_closed = sum(
        len(neighbours[a] & neighbours[b]) for a in neighbours for b in neighbours[a]
    )
    n_paths = sum(
        len(adjacent) * (len(adjacent) - 1) for adjacent in neighbours.values()
    )
    return (
        len(real_citations(model) & set(citations)) / len(citations),
        n_closed / n_paths,
    )


def test_rewiring_depends_on_seed_but_not_row_order_or_duplicates(spark):
    model = messy(1, n_papers=30, n_citations=400)
    rewired = collect_rows(shuffled_citations(model.graph(spark), 1))
    assert_rewiring_invariants(model, rewired)
    reordered = Model(model.edges[::-1] * 2, model.dates[::-1])
    assert set(collect_rows(shuffled_citations(reordered.graph(spark), 1))) == set(
        rewired
    )
    assert set(collect_rows(shuffled_citations(model.graph(spark), 2))) != set(rewired)


def test_output_statistics_match_sequential_edge_swaps(spark, medium_data, tmp_path):
    model = Model.stored(spark, medium_data)
    rewired = collect_rows(
        write_shuffled_citations(model.graph(spark), str(tmp_path / "out"))
    )
    assert_rewiring_invariants(model, rewired)
    expected = retention_and_closure_rates(model, rewire_sequentially(model))
    assert retention_and_closure_rates(model, rewired) == pytest.approx(
        expected, abs=0.004
    )


def test_empty_graph_writes_empty_output(spark, tmp_path):
    assert (
        write_shuffled_citations(EMPTY.graph(spark), str(tmp_path / "out")).count() == 0
    )


def test_swap_proposals_are_not_materialized_and_skew_handling_preserves_result(
    spark, monkeypatch
):
    graph = messy(1, n_papers=30, n_citations=100).graph(spark)
    expected = set(collect_rows(shuffled_citations(graph, 1)))
    columns = set()
    materialize = rewiring.materialize

    def spy_materialize(df):
        columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr(rewiring, "materialize", spy_materialize)
    monkeypatch.setattr(rewiring, "HOT_KEY_ROWS", 2)
    assert set(collect_rows(shuffled_citations(graph, 1))) == expected
    assert "real" in columns and not {"offered", "pair"} & columns
