"""Impute missing publication years from each paper's dated neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.learning.models import fit_linear
from citelapse.operators.graph import CitationGraph, undirected_links
from citelapse.plans.workspace import materialize


def impute_publication_years(
    graph: CitationGraph, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return ``(node_id, n_neighbours, estimated_year)`` for undated ids with a dated neighbour.

    A paper is typically published shortly after the latest paper it cites and shortly before the
    earliest that cites it. These lags are learned from dated papers, using only neighbour features.

    Years more than ``iqr_multiplier`` interquartile ranges outside the quartiles are treated as
    typos. These outliers are excluded from training and are not imputed, but their papers still
    count as neighbours.
    """
    quartiles = graph.papers.approxQuantile("first_year", [0.25, 0.5, 0.75], 0.001)
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    margin = iqr_multiplier * max(1.0, q3 - q1)
    min_year, max_year = q1 - margin, q3 + margin

    neighbour_stats = materialize(
        _aggregate_neighbour_years(graph, min_year, max_year).join(
            graph.papers, "node_id", "left"
        )
    )
    first_year = F.col("first_year")
    train_df = neighbour_stats.filter(first_year.between(min_year, max_year))
    estimate = median + fit_linear(
        train_df, _feature_columns(median), first_year - median
    )
    year = F.rint(
        F.least(F.greatest(estimate, F.lit(min_year)), F.lit(max_year))
    ).try_cast("int")
    return neighbour_stats.filter(first_year.isNull()).select(
        "node_id",
        "n_neighbours",
        F.coalesce(year, F.lit(int(median))).alias("estimated_year"),
    )


def _aggregate_neighbour_years(
    graph: CitationGraph, min_year: float, max_year: float
) -> DataFrame:
    endpoints = undirected_links(graph.edges).selectExpr(
        "stack(2, a, b, a_cites_b, b_cites_a, b, a, b_cites_a, a_cites_b)"
        " AS (node_id, other, cites, is_cited)"
    )
    year = F.col("other_year")
    cited_year, citing_year = (
        F.when(F.col(direction) & year.between(min_year, max_year), year)
        for direction in ("cites", "is_cited")
    )
    return (
        graph.with_years(endpoints, "other")
        .groupBy("node_id")
        .agg(
            F.count("*").alias("n_neighbours"),
            F.count(cited_year).alias("n_cited"),
            F.max(cited_year).alias("latest_cited"),
            F.avg(cited_year).alias("mean_cited"),
            F.count(citing_year).alias("n_citing"),
            F.min(citing_year).alias("earliest_citing"),
            F.avg(citing_year).alias("mean_citing"),
        )
    )


def _feature_columns(median: float) -> list[Column]:
    """Build separate feature sets for papers that cite and are cited, only cite, or are only cited.

    This gives each group its own intercept and coefficients.
    """

    def build_features(count_col: str, *year_cols: str) -> list[Column]:
        return [F.log1p(count_col), *(F.col(name) - median for name in year_cols)]

    outgoing_features = build_features("n_cited", "latest_cited", "mean_cited")
    incoming_features = build_features("n_citing", "earliest_citing", "mean_citing")
    cites = F.col("n_cited") > 0
    is_cited = F.col("n_citing") > 0
    cases = [
        (cites & is_cited, outgoing_features + incoming_features),
        (cites & ~is_cited, outgoing_features),
        (~cites & is_cited, incoming_features),
    ]
    return [
        F.when(condition, feature).otherwise(0.0)
        for condition, features in cases
        for feature in (F.lit(1.0), *features)
    ]
