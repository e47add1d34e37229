"""Jobs that load text files into typed Parquet tables and export tables and files for other tools.

Every job fails if its output exists, unless ``overwrite`` is set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.operators import quality
from citelapse.operators.graph import CitationGraph, temporal_links
from citelapse.plans.workspace import materialize
from citelapse.plans.years import (
    DEFAULT_YEARS,
    expand_by_year,
    union_by_year,
    union_all,
)
from citelapse.sources import text
from citelapse.sources.folders import make_folder, require_absent, create_writer
from citelapse.sources.tables import write_table


def load_citations(
    spark: SparkSession, citations: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Load a citation file into a ``(src, dst)`` table. Malformed lines become rows with nulls."""
    return write_table(text.read_edges(spark, citations), output, overwrite)


def load_dates(
    spark: SparkSession, dates: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Load a date file into a ``(node_id, pub_date, pub_year)`` table."""
    return write_table(text.read_dates(spark, dates), output, overwrite)


def quarantine_bad_lines(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    overwrite: bool = False,
) -> DataFrame:
    """Load valid lines into ``<output>/citations`` and ``<output>/dates``; quarantine the rest.

    Invalid lines are written to ``<output>/quarantine`` and returned as
    ``(table_name, raw_line, reason, n_lines)``. Lines starting with the comment prefix are skipped.
    """
    require_absent(spark, output, unless=overwrite)
    inputs = [
        ("citation_lines", "citations", quality.check_citation_lines, citations),
        ("date_lines", "dates", quality.check_date_lines, dates),
    ]
    is_valid = F.col("reason").isNull()
    invalid_lines = []
    for table_name, target_table, validate, path in inputs:
        lines = validate(text.read_lines(spark, path))
        valid_lines = lines.filter(is_valid).drop("raw_line", "reason")
        write_table(valid_lines, f"{output}/{target_table}", overwrite)
        invalid_lines.append(
            lines.filter(~is_valid).withColumn("table_name", F.lit(table_name))
        )
    quarantine = union_all(invalid_lines).groupBy("table_name", "raw_line", "reason")
    return write_table(
        quarantine.agg(F.count("*").alias("n_lines")), f"{output}/quarantine", overwrite
    )


def audit_citations(
    graph: CitationGraph, output: str, overwrite: bool = False
) -> DataFrame:
    """Write invalid citation rows for review, and return ``(verdict, n_rows, n_repeats)``."""
    require_absent(graph.edges.sparkSession, output, unless=overwrite)
    validation_results = materialize(quality.validate_citations(graph))
    write_table(validation_results.filter(F.col("verdict") != "ok"), output, overwrite)
    return quality.count_verdicts(validation_results)


def write_links(
    graph: CitationGraph, output: str, overwrite: bool = False
) -> DataFrame:
    """Write the link table ``(a, b, since_year, n_rows, mutual)``.

    Each file is sorted by year, so that reading an early snapshot skips most row groups.
    """
    return write_table(
        temporal_links(graph).sortWithinPartitions("since_year"), output, overwrite
    )


def export_yearly_snapshots(
    graph: CitationGraph,
    output: str,
    years: Sequence[int] = DEFAULT_YEARS,
    overwrite: bool = False,
) -> DataFrame:
    """Write each snapshot's links as citation files in ``<output>/year=<year>``, in one pass.

    Returns ``(year, a, b)`` as read back from the files.
    """
    spark = graph.edges.sparkSession
    lines = graph.as_of(max(years)).links.withColumn(
        "value", F.concat_ws(text.SEPARATOR, "a", "b")
    )
    lines_by_year = expand_by_year(lines, "since_year", years).select("year", "value")
    create_writer(lines_by_year, overwrite).partitionBy("year").text(output)
    snapshots = {}
    for year in years:
        partition_dir = f"{output}/year={year}"
        make_folder(spark, partition_dir)
        snapshots[year] = text.read_edges(spark, partition_dir).toDF("a", "b")
    return union_by_year(snapshots)
