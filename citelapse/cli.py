"""Command-line interface: ``python -m citelapse <command> ...``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citelapse import queries
from citelapse.jobs import baselines, hop_runs, loading, reports
from citelapse.plans.workspace import temporary_tables
from citelapse.session import build_session
from citelapse.sources.folders import require_absent
from citelapse.sources.tables import write_table
from citelapse.streaming import ingest, monitors, series


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``citelapse.queries``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name in queries.HELPER_MODULES:
            continue
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Run a built-in query and write the result as a Parquet table."""
    require_absent(spark, output, unless=overwrite)
    return write_table(get_builtin_queries()[name](spark, data_dir), output, overwrite)


def year_range(text: str) -> range:
    """Parse a single year (``1995``) or an inclusive range (``1992-2002``)."""
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise ValueError(text)
    return years


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def query_name(text: str) -> str:
    """Validate the name of a built-in query."""
    if text not in get_builtin_queries():
        raise ValueError(text)
    return text


JOBS = {
    "growth": reports.run_growth_series,
    "hop-plot": hop_runs.run_hop_plot,
    "resume-hop-plot": hop_runs.resume_hop_plot,
    "distinct-hop-plot": reports.run_distinct_hop_plot,
    "hop-plot-range": reports.run_hop_plot_range,
    "undated-hop-plot": reports.run_undated_hop_plot,
    "report": reports.run_evolution_report,
    "shuffle": baselines.run_shuffle,
    "load-citations": loading.load_citations,
    "load-dates": loading.load_dates,
    "quarantine": loading.quarantine_bad_lines,
    "query": run_query,
    "stream-citations": ingest.start_citation_load,
    "stream-growth": series.start_growth_series,
    "stream-lateness": monitors.start_feed_lateness,
    "stream-trending": monitors.start_trending_papers,
}

# Each command exposes the options that match its job's parameters and uses the job's defaults.
OPTIONS = {
    "citations": {"help": "citation file, or a folder of them"},
    "dates": {"help": "date file, or a folder of them"},
    "output": {"help": "folder to write"},
    "years": {"type": year_range, "help": "a year or a range (default: 1992-2002)"},
    "max_hops": {"type": positive, "help": "the greatest number of hops (default: 4)"},
    "years_per_search": {
        "type": positive,
        "help": "years to count, and publish, at a time",
    },
    "batches": {
        "type": positive,
        "help": "parts of each search to save (default: by its size)",
    },
    "seed": {"type": int, "help": "chooses the random graph (default: 1)"},
    "overwrite": {"action": "store_true", "help": "replace existing output"},
    "name": {"type": query_name, "help": "one of the names that 'list' prints"},
    "data_dir": {"help": "folder of Parquet tables"},
    "citation_feed": {"help": "folder in which Parquet files of citation events land"},
    "trigger": {
        "type": lambda interval: {"processingTime": interval},
        "help": "keep running, with a batch every '5 minutes' or so (default: catch up and stop)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, plus ``list``."""
    parser = argparse.ArgumentParser(
        prog="citelapse", description="Citation graphs over time."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Print the ready-made queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_summary(job),
            description=_get_description(job),
            argument_default=argparse.SUPPRESS,
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in OPTIONS:
                flag = "--" + option.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(flag, required=required, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its temporary tables afterwards."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name:30} {_get_summary(query)}")
        return
    spark = build_session(f"citelapse {command}")
    try:
        with temporary_tables(spark):
            result = JOBS[command](spark, **arguments)
            if isinstance(result, StreamingQuery):
                result.awaitTermination()
    except FileExistsError as error:
        raise SystemExit(f"citelapse: {error}") from None


def _get_description(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_summary(function: Callable) -> str:
    return _get_description(function).splitlines()[0]
