"""Citation counts, rankings and trends. A citation is a distinct pair of two different ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero
from citelapse.operators.graph import CitationGraph, distinct_citations
from citelapse.plans.years import (
    DEFAULT_YEARS,
    expand_by_year,
    totals_as_of,
    union_all,
    create_years_df,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def top_cited(counts: DataFrame, period: str, k: int) -> DataFrame:
    """Rank ``(period, node_id, n_citers)`` within each period and keep the top ``k``.

    Ties are broken by lowest id. For ``k`` up to 1,000, Spark keeps only each task's top rows
    before the shuffle.
    """
    window = Window.partitionBy(period).orderBy(F.desc("n_citers"), "node_id")
    ranked = counts.select(
        period, F.row_number().over(window).alias("rank"), "node_id", "n_citers"
    )
    return ranked.filter(F.col("rank") <= k)


def top_cited_by_year(
    graph: CitationGraph, years: Sequence[int] = DEFAULT_YEARS, k: int = 10
) -> DataFrame:
    """Return ``(year, rank, node_id, n_citers, first_year)`` for each snapshot's most cited works.

    The cited work itself may be undated, or later than the snapshot.
    """
    deltas = graph.with_years(distinct_citations(graph.edges), "src").selectExpr(
        "dst AS node_id", "src_year AS since_year", "1 AS n_citers"
    )
    top_k = top_cited(totals_as_of(deltas, years, by=["node_id"]), "year", k)
    return top_k.join(graph.papers, "node_id", "left").select(
        *top_k.columns, "first_year"
    )


def citation_year_matrix(graph: CitationGraph) -> DataFrame:
    """Return ``(citing_year, cited_year, n_citations, share)``; undated works have a null year."""
    matrix = (
        graph.with_years(distinct_citations(graph.edges), "src", "dst", how="left")
        .groupBy(
            F.col("src_year").alias("citing_year"),
            F.col("dst_year").alias("cited_year"),
        )
        .agg(F.count("*").alias("n_citations"))
    )
    totals = matrix.groupBy(F.col("citing_year").alias("year")).agg(
        F.sum("n_citations").alias("total")
    )
    return matrix.join(totals, F.col("citing_year").eqNullSafe(F.col("year"))).select(
        *matrix.columns, (F.col("n_citations") / F.col("total")).alias("share")
    )


def attachment_rate(
    graph: CitationGraph, years: Sequence[int] = DEFAULT_YEARS[1:]
) -> DataFrame:
    """Measure preferential attachment: ``(year, prior_citations, n_papers, new_citations, rate)``.

    Papers in the previous year's snapshot are grouped by their citation count at that time.
    ``rate`` is the mean number of citations they receive from the year's new papers.
    """
    snapshot = graph.as_of(max(years))
    # A citation counts towards the total from its own year, and as a prior citation from the next.
    citations = snapshot.citations.selectExpr(
        "dst AS node_id",
        "stack(2, since_year, 1, 0, since_year + 1, 0, 1) AS (since_year, total, prior_citations)",
    )
    prior_papers = snapshot.arrivals.withColumn("since_year", F.col("since_year") + 1)
    return (
        totals_as_of(union_all([citations, prior_papers]), years, by=["node_id"])
        .filter(F.col("n_papers") > 0)
        .groupBy("year", "prior_citations")
        .agg(
            F.count("*").alias("n_papers"),
            F.sum(F.col("total") - F.col("prior_citations")).alias("new_citations"),
        )
        .withColumn("rate", F.col("new_citations") / F.col("n_papers"))
    )


def approx_distinct_growth(
    graph: CitationGraph, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Estimate distinct counts ``(year, n_citations, n_citing, n_cited)`` up to each citing year.

    Each year gets one HyperLogLog sketch per count, and the sketches are merged, so no distinct
    values are shuffled.
    """
    inputs = {
        "n_citations": F.xxhash64("src", "dst"),
        "n_citing": "src",
        "n_cited": "dst",
    }
    sketches = (
        graph.as_of(max(years))
        .with_years(graph.edges.filter(F.col("src") != F.col("dst")), "src")
        .groupBy(F.greatest("src_year", F.lit(min(years))).alias("since_year"))
        .agg(
            *(
                F.hll_sketch_agg(inputs[name], SKETCH_PRECISION).alias(name)
                for name in inputs
            )
        )
    )
    estimates = {name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in inputs}
    all_years = create_years_df(sketches.sparkSession, years)
    return (
        union_all([expand_by_year(sketches, "since_year", years), all_years])
        .groupBy("year")
        .agg(
            *(
                coalesce_zero(estimate).alias(name)
                for name, estimate in estimates.items()
            )
        )
    )


def approx_citation_quantiles(
    graph: CitationGraph, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate citation count quantiles ``(year, n_papers, p50, p90, p99)`` per ``first_year``."""
    citation_counts = (
        distinct_citations(graph.edges).groupBy(F.col("dst").alias("node_id")).count()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        coalesce_zero("count"), probabilities, QUANTILE_ACCURACY
    )
    return (
        graph.papers.join(citation_counts, "node_id", "left")
        .groupBy(F.col("first_year").alias("year"))
        .agg(
            F.count("*").alias("n_papers"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
