"""Jobs that build yearly reports from citation and date files and write them as headerless CSV.

Every job fails fast if its output exists, unless ``overwrite`` is set.
Overwriting replaces only the folders that the job writes; folders for other years are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from citelapse.operators.graph import CitationGraph
from citelapse.operators.growth import growth_as_of, growth_series
from citelapse.operators.hop_plot import (
    DEFAULT_MAX_HOPS,
    FirstHop,
    hop_plot,
    undated_hop_plot,
)
from citelapse.plans.workspace import materialize
from citelapse.plans.years import DEFAULT_YEARS
from citelapse.sources import csv
from citelapse.sources.folders import require_absent
from citelapse.sources.text import read_dates, read_edges


def run_growth_series(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write the growth series ``year, n_nodes, n_edges`` as a single file.

    Unparseable years produce a leading row of nulls.
    """
    require_absent(spark, output, unless=overwrite)
    series = growth_series(read_edges(spark, citations), read_dates(spark, dates))
    return _write_single_csv(series, output, overwrite)


def run_distinct_hop_plot(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
    overwrite: bool = False,
) -> DataFrame:
    """Write ``year, g1, g2, ...`` counting distinct pairs, with one row per ``<output>/<year>``."""
    require_absent(spark, output, unless=overwrite)
    plot = materialize(
        _hop_plot_from_files(spark, citations, dates, years, max_hops, "pairs")
    )
    csv.write_by_year(plot, output, years, overwrite)
    return csv.read_csv(
        spark, [csv.year_folder(output, year) for year in years], plot.schema
    )


def run_hop_plot_range(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
    overwrite: bool = False,
) -> DataFrame:
    """Compute the hop plot for the given years, then write all rows to a single folder."""
    require_absent(spark, output, unless=overwrite)
    plot = _hop_plot_from_files(spark, citations, dates, years, max_hops)
    csv.write_csv(plot, output, overwrite)
    return csv.read_csv(spark, output, plot.schema)


def run_undated_hop_plot(
    spark: SparkSession,
    citations: str,
    output: str,
    max_hops: int = DEFAULT_MAX_HOPS,
    overwrite: bool = False,
) -> DataFrame:
    """Write a single row ``n_nodes, g1, g2, ...`` for a citation file without dates."""
    require_absent(spark, output, unless=overwrite)
    return _write_single_csv(
        undated_hop_plot(read_edges(spark, citations), max_hops), output, overwrite
    )


def run_evolution_report(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
    overwrite: bool = False,
) -> DataFrame:
    """Write ``year, n_nodes, n_edges, g1, g2, ...`` as a single file, parsing each input once."""
    require_absent(spark, output, unless=overwrite)
    edges, date_rows = map(
        materialize, (read_edges(spark, citations), read_dates(spark, dates))
    )
    plot = hop_plot(CitationGraph.of(edges, date_rows), years, max_hops)
    return _write_single_csv(
        growth_as_of(edges, date_rows, years).join(plot, "year"), output, overwrite
    )


def _hop_plot_from_files(
    spark: SparkSession,
    citations: str,
    dates: str,
    years: Sequence[int],
    max_hops: int,
    first_hop: FirstHop = "edges",
) -> DataFrame:
    graph = CitationGraph.of(read_edges(spark, citations), read_dates(spark, dates))
    return hop_plot(graph, years, max_hops, first_hop)


def _write_single_csv(report: DataFrame, output: str, overwrite: bool) -> DataFrame:
    csv.write_csv_single(report, output, overwrite)
    return csv.read_csv(report.sparkSession, output, report.schema)
