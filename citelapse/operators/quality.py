"""Data quality checks for issues that the lenient parsers and the two counting methods ignore."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero
from citelapse.operators.graph import CitationGraph
from citelapse.operators.growth import citations_per_source, yearly_counts
from citelapse.plans.years import DEFAULT_YEARS, totals_as_of, union_all
from citelapse.sources import text

VERDICTS = ["null_id", "self", "undated_source", "undated_target", "cites_later", "ok"]


def check_citation_lines(lines: DataFrame) -> DataFrame:
    """Return ``(raw_line, src, dst, reason)`` per non-comment line; ``reason`` is null if valid."""
    parsed = text.split_fields(_drop_comment_lines(lines), text.EDGE_FIELDS)
    reason = _format_error_reason().when(
        F.col("src").isNull() | F.col("dst").isNull(), "bad_id"
    )
    return parsed.withColumn("reason", reason)


def check_date_lines(lines: DataFrame) -> DataFrame:
    """Return ``(raw_line, node_id, pub_date, pub_year, reason)``, like ``check_citation_lines``."""
    parsed = text.with_year(
        text.split_fields(_drop_comment_lines(lines), text.DATE_FIELDS)
    )
    reason = (
        _format_error_reason()
        .when(F.col("node_id").isNull(), "bad_id")
        .when(F.col("pub_year").isNull(), "bad_year")
    )
    return parsed.withColumn("reason", reason)


def _drop_comment_lines(lines: DataFrame) -> DataFrame:
    is_comment = F.col("value").startswith(text.COMMENT_MARK)
    return lines.filter(~is_comment).select(F.col("value").alias("raw_line"), "value")


def _format_error_reason() -> Column:
    line = F.col("raw_line")
    return (
        F.when(line.contains(text.COMMENT_MARK), "inline_hash")
        .when(line.rlike(r"\A\s*+\z"), "blank")
        .when(~line.contains(text.SEPARATOR), "missing_field")
    )


def validate_citations(graph: CitationGraph) -> DataFrame:
    """Return ``(src, dst, verdict)`` for each citation row, using its first match in ``VERDICTS``."""
    src, dst = F.col("src"), F.col("dst")
    verdict = (
        F.when(src.isNull() | dst.isNull(), "null_id")
        .when(src == dst, "self")
        .when(F.col("src_year").isNull(), "undated_source")
        .when(F.col("dst_year").isNull(), "undated_target")
        .when(F.col("dst_year") > F.col("src_year"), "cites_later")
        .otherwise("ok")
    )
    dated_edges = graph.with_years(graph.edges, "src", "dst", how="left")
    return dated_edges.select(src, dst, verdict.alias("verdict"))


def count_verdicts(validated: DataFrame) -> DataFrame:
    """Return ``(verdict, n_rows, n_repeats)`` for every verdict, including those with no rows."""
    verdicts = validated.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(VERDICTS)).alias("verdict")
    )
    return (
        union_all([validated.groupBy("verdict", "src", "dst").count(), verdicts])
        .groupBy("verdict")
        .agg(
            coalesce_zero(F.sum("count")).alias("n_rows"),
            coalesce_zero(F.sum(F.col("count") - 1)).alias("n_repeats"),
        )
    )


def conflicting_dates(edges: DataFrame, dates: DataFrame) -> DataFrame:
    """Find papers with more than one date row.

    Returns ``(node_id, n_dates, first_year, last_year, surplus_edges)``, where ``surplus_edges``
    is the number of edges that the extra date rows add to the growth series.
    """
    conflicts = (
        dates.dropna(subset=["node_id", "pub_year"])
        .groupBy("node_id")
        .agg(
            F.count("*").alias("n_dates"),
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
        )
        .filter(F.col("n_dates") > 1)
    )
    surplus = (F.col("n_dates") - 1) * coalesce_zero("n_citations")
    return conflicts.join(citations_per_source(edges), "node_id", "left").select(
        *conflicts.columns, surplus.alias("surplus_edges")
    )


def undated_ids(edges: DataFrame, dates: DataFrame) -> DataFrame:
    """Find edge endpoints that have no publication year and so appear in no snapshot.

    Returns ``(node_id, rows_as_src, rows_as_dst, has_date_row)``.
    """
    endpoints = edges.selectExpr("stack(2, src, 'src', dst, 'dst') AS (node_id, role)")
    ids = union_all(
        [endpoints, dates.select("node_id", "pub_year", F.lit("date").alias("role"))]
    )
    role = F.col("role")
    return (
        ids.filter(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(
            F.count_if(role == "src").alias("rows_as_src"),
            F.count_if(role == "dst").alias("rows_as_dst"),
            F.bool_or(role == "date").alias("has_date_row"),
            F.count("pub_year").alias("n_years"),
        )
        .filter(
            (F.col("n_years") == 0) & (F.col("rows_as_src") + F.col("rows_as_dst") > 0)
        )
        .drop("n_years")
    )


def edge_count_reconciliation(
    edges: DataFrame, dates: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Reconcile four citation counts: ``(year, growth_edges, source_rows, inside_rows, n_links)``.

    Starting from the growth total, successive columns exclude: the effect of duplicate date rows;
    rows with an endpoint outside the snapshot (leaving the hop plot's ``g1``); and duplicate and
    reciprocal citations (leaving the ``g1`` of distinct pairs).
    """
    graph = CitationGraph.of(edges, dates)
    sources = citations_per_source(edges).join(graph.papers, "node_id")
    deltas = [
        yearly_counts(edges, dates).selectExpr(
            "year AS since_year", "new_edges AS growth_edges"
        ),
        sources.selectExpr("first_year AS since_year", "n_citations AS source_rows"),
        graph.links.selectExpr("since_year", "n_rows AS inside_rows", "1 AS n_links"),
    ]
    return totals_as_of(union_all(deltas), years)
