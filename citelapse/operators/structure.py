"""Structural metrics for each yearly snapshot: density, degrees, assortativity and triangles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero, count_unordered_pairs
from citelapse.operators.graph import CitationGraph
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize
from citelapse.plans.years import (
    DEFAULT_YEARS,
    expand_by_year,
    totals_as_of,
    union_all,
    create_years_df,
)

DIRECTIONS = ["in", "out", "either"]


def density_by_year(
    graph: CitationGraph, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return ``(year, n_papers, n_links, mean_degree, density)`` over distinct papers and links."""
    links = graph.links.select("since_year", F.lit(1).alias("n_links"))
    n_papers = F.col("n_papers").cast("double")
    n_links = F.col("n_links")
    return totals_as_of(
        union_all([graph.arrivals.drop("node_id"), links]), years
    ).withColumns(
        {
            "mean_degree": F.try_divide(2 * n_links, n_papers),
            "density": F.try_divide(2 * n_links, n_papers * (n_papers - 1)),
        }
    )


def degree_distribution_by_year(
    graph: CitationGraph, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return ``(year, direction, degree, n_papers)`` for in-, out- and undirected degree."""

    def make_endpoint(node: str, cited: str, citing: str) -> Column:
        flags = zip((F.col(cited), F.col(citing), F.lit(True)), DIRECTIONS)
        counts = (flag.cast("int").alias(direction) for flag, direction in flags)
        return F.struct(F.col(node).alias("node_id"), *counts)

    endpoints = F.array(
        make_endpoint("a", "b_cites_a", "a_cites_b"),
        make_endpoint("b", "a_cites_b", "b_cites_a"),
    )
    deltas = union_all(
        [
            graph.links.select("since_year", F.inline(endpoints)),
            graph.arrivals.drop("n_papers"),
        ]
    )
    return (
        totals_as_of(deltas, years, by=["node_id"])
        .unpivot("year", DIRECTIONS, "direction", "degree")
        .groupBy("year", "direction", "degree")
        .agg(F.count("*").alias("n_papers"))
    )


def assortativity_by_year(
    graph: CitationGraph, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return ``(year, assortativity)``, the correlation between the degrees of link endpoints.

    Positive if high-degree papers link to each other, and negative if they link to low-degree
    papers. Null if all degrees are equal.
    """
    links = materialize(graph.as_of(max(years)).links.select("a", "b", "since_year"))
    degrees = materialize(_degrees_by_year(links, years))
    pairs = expand_by_year(links, "since_year", years)
    for endpoint in ("a", "b"):
        pairs = lookup(
            pairs,
            degrees.toDF("year", endpoint, f"{endpoint}_degree"),
            ["year", endpoint],
        )
    symmetric = pairs.selectExpr(
        "year", "stack(2, a_degree, b_degree, b_degree, a_degree) AS (x, y)"
    )
    correlation = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    with_all_years = union_all([symmetric, create_years_df(links.sparkSession, years)])
    return with_all_years.groupBy("year").agg(correlation.alias("assortativity"))


def triangles_by_year(
    graph: CitationGraph, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return ``(year, n_triangles, n_wedges, transitivity)``.

    A triangle is counted from the year of its latest link.
    """
    links = materialize(graph.as_of(max(years)).links.select("a", "b", "since_year"))
    wedges = _degrees_by_year(links, years).select(
        "year", count_unordered_pairs(F.col("degree")).alias("n_wedges")
    )
    triangles = find_triangles(links, "since_year").selectExpr(
        "array_max(sides) AS since_year", "1 AS n_triangles"
    )
    return (
        union_all([totals_as_of(triangles, years), wedges])
        .groupBy("year")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("n_triangles", "n_wedges")
            )
        )
        .withColumn("transitivity", F.try_divide(3 * F.col("n_triangles"), "n_wedges"))
    )


def find_triangles(links: DataFrame, attribute: str) -> DataFrame:
    """Return one row per triangle, with the ``attribute`` of its three links in ``sides``.

    ``links`` must be materialized, with ``a < b``. Each link is oriented towards its higher-degree
    endpoint, and a triangle is found from the node with two outgoing links. Out-degree is at most
    ``sqrt(2 * n_links)`` and is near zero for a hub, which avoids pairing up its neighbours.
    """
    degrees = links.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    for endpoint in ("a", "b"):
        links = lookup(links, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    oriented = materialize(
        links.selectExpr(
            "if(a_degree <= b_degree, a, b) AS low",
            "if(a_degree <= b_degree, b, a) AS high",
            f"{attribute} AS side",
        )
    )
    wedges = oriented.toDF("low", "a", "to_a").join(
        oriented.toDF("low", "b", "to_b"), "low"
    )
    closing_links = oriented.selectExpr(
        "least(low, high) AS a", "greatest(low, high) AS b", "side"
    )
    triangles = lookup(wedges.filter("a < b"), closing_links, ["a", "b"])
    return triangles.selectExpr("array(to_a, to_b, side) AS sides")


def _degrees_by_year(links: DataFrame, years: Sequence[int]) -> DataFrame:
    endpoints = links.selectExpr(
        "since_year", "explode(array(a, b)) AS node", "1 AS degree"
    )
    return totals_as_of(endpoints, years, by=["node"])
