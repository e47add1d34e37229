"""Time series of paper and citation counts.

Growth metrics count rows, not distinct papers. A citation is attributed to the year of the citing
paper, regardless of the cited paper. A paper with two date rows is counted twice, as is each
citation it makes. For deduplicated counts, see ``structure.density_by_year``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.functions.parsing import parse_month_index
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize
from citelapse.plans.years import (
    DEFAULT_YEARS,
    order_by_year,
    running_totals,
    totals_as_of,
)


def citations_per_source(edges: DataFrame) -> DataFrame:
    """Return ``(node_id, n_citations)``: row counts per citing id, pre-aggregated for joins."""
    citing_ids = edges.select(F.col("src").alias("node_id")).filter(
        F.col("node_id").isNotNull()
    )
    return citing_ids.groupBy("node_id").agg(F.count("*").alias("n_citations"))


def nodes_per_year(dates: DataFrame) -> DataFrame:
    """Return ``(year, new_nodes)``: the number of date rows with a non-null id per year."""
    return dates.groupBy(F.col("pub_year").alias("year")).agg(
        F.count("node_id").alias("new_nodes")
    )


def edges_per_year(edges: DataFrame, dates: DataFrame) -> DataFrame:
    """Return ``(year, new_edges)`` by citing year. Undated citing ids get a null year."""
    date_counts = dates.groupBy("node_id", F.col("pub_year").alias("year")).count()
    n_joined_rows = F.col("n_citations") * F.coalesce("count", F.lit(1))
    return (
        lookup(citations_per_source(edges), date_counts, "node_id", "left")
        .groupBy("year")
        .agg(F.sum(n_joined_rows).alias("new_edges"))
    )


def yearly_counts(edges: DataFrame, dates: DataFrame) -> DataFrame:
    """Return ``(year, new_nodes, new_edges)`` for each year in ``dates``, scanning each input once.

    ``new_edges`` is null for years without citations and when ``year`` is null.
    """
    dated_citations = F.when(F.col("pub_year").isNotNull(), F.col("n_citations"))
    return (
        lookup(dates, citations_per_source(edges), "node_id", "left")
        .groupBy(F.col("pub_year").alias("year"))
        .agg(
            F.count("node_id").alias("new_nodes"),
            F.sum(dated_citations).alias("new_edges"),
        )
    )


def cumulative_counts(counts_by_year: DataFrame) -> DataFrame:
    """Return running totals ``(year, n_nodes, n_edges)``. Totals are null when ``year`` is null."""
    totals = running_totals(
        counts_by_year, {"n_nodes": "new_nodes", "n_edges": "new_edges"}
    )
    return totals.select("year", "n_nodes", "n_edges")


def growth_series(edges: DataFrame, dates: DataFrame) -> DataFrame:
    """Return ``(year, n_nodes, n_edges)`` for each year in ``dates``, in ascending order."""
    return order_by_year(cumulative_counts(materialize(yearly_counts(edges, dates))))


def growth_as_of(
    edges: DataFrame, dates: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return cumulative counts for exactly the given years, with zeros instead of nulls."""
    deltas = yearly_counts(edges, dates.filter(F.col("pub_year") <= max(years)))
    return totals_as_of(deltas.toDF("since_year", "n_nodes", "n_edges"), years)


def monthly_growth(
    edges: DataFrame, dates: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return ``(year, month, n_nodes, n_edges)`` per month. Dates without a month are ignored."""
    months = [year * 12 + month for year in years for month in range(12)]
    by_month = dates.select(
        "node_id", F.explode(F.array(parse_month_index("pub_date"))).alias("pub_year")
    )
    totals = growth_as_of(edges, by_month, months).withColumnRenamed("year", "period")
    return totals.select(
        F.floor(F.col("period") / 12).cast("int").alias("year"),
        (F.col("period") % 12 + 1).alias("month"),
        "n_nodes",
        "n_edges",
    )


def densification_exponent(
    edges: DataFrame, dates: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Fit ``ln n_edges = intercept + exponent * ln n_nodes`` over the ``years`` found in ``dates``.

    An exponent above 1 means that the graph gets denser as it grows (Leskovec, Kleinberg and
    Faloutsos, "Graphs over Time", 2005). Returns ``(n_points, exponent, intercept, r_squared)``.
    """
    points = growth_series(edges, dates.filter(F.col("pub_year") <= max(years))).filter(
        F.col("year").isin(*years) & (F.col("n_nodes") > 0) & (F.col("n_edges") > 0)
    )
    x, y = F.log("n_nodes"), F.log("n_edges")
    nodes_vary, edges_vary = (
        F.min(name) < F.max(name) for name in ("n_nodes", "n_edges")
    )
    return points.agg(
        F.count("*").alias("n_points"),
        F.when(nodes_vary, F.regr_slope(y, x)).alias("exponent"),
        F.when(nodes_vary, F.regr_intercept(y, x)).alias("intercept"),
        F.when(nodes_vary & edges_vary, F.regr_r2(y, x)).alias("r_squared"),
    )
