"""Forecast the number of new citations that each paper will receive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero
from citelapse.learning.models import fit_linear
from citelapse.operators.graph import CitationGraph
from citelapse.plans.workspace import materialize
from citelapse.plans.years import expand_by_year

# Clip the age feature so that all older papers are treated alike. This also limits the effect of
# implausible publication years.
AGE_CAP_YEARS = 8


def predict_future_citations(
    graph: CitationGraph, year: int, horizon: int = 2
) -> DataFrame:
    """Return current and predicted new citers for a snapshot: ``(node_id, n_citers, predicted)``.

    The model is trained on the snapshot from ``horizon`` years earlier and the citations received
    since, so no data after ``year`` leaks into training. The label is ``ln(1 + citers)``, which
    makes ``predicted`` a typical count rather than a mean dominated by a few highly cited papers.
    """
    snapshots = materialize(
        _build_paper_snapshots(graph.as_of(year), [year - horizon, year])
    )
    train_df, scoring_df = (
        snapshots.filter(F.col("year") == as_of_year)
        for as_of_year in (year - horizon, year)
    )
    log_prediction = fit_linear(train_df, _feature_columns(), F.log1p("n_later_citers"))
    predicted = F.expm1(F.greatest(log_prediction, F.lit(0.0)))
    return scoring_df.select("node_id", "n_citers", predicted.alias("predicted"))


def _build_paper_snapshots(graph: CitationGraph, years: list[int]) -> DataFrame:
    """Compute each paper's point-in-time counts and subsequent citers for each of ``years``."""
    endpoints = graph.citations.selectExpr(
        "since_year", "stack(2, dst, true, src, false) AS (node_id, cited)"
    )
    yearly_counts = endpoints.groupBy("node_id", "cited", "since_year").count()
    is_cited = F.col("cited")
    years_ago = F.col("year") - F.col("since_year")
    conditions = {
        "n_citers": is_cited & (years_ago >= 0),
        "n_citers_1y": is_cited & (years_ago == 0),
        "n_citers_2y": is_cited & years_ago.between(0, 1),
        "n_cited": ~is_cited & (years_ago >= 0),
        "n_later_citers": is_cited & (years_ago < 0),
    }
    totals = {
        name: F.sum(F.when(condition, F.col("count")))
        for name, condition in conditions.items()
    }
    return (
        expand_by_year(
            graph.papers.join(yearly_counts, "node_id", "left"), "first_year", years
        )
        .groupBy("node_id", "first_year", "year")
        .agg(*(coalesce_zero(total).alias(name) for name, total in totals.items()))
    )


def _feature_columns() -> list[Column]:
    age = F.least(F.col("year") - F.col("first_year"), F.lit(AGE_CAP_YEARS))
    age_decay = 1 / (1 + age)
    log_citers = F.log1p("n_citers")
    log_recent_citers = F.log1p("n_citers_2y")
    log_counts = [
        log_citers,
        log_recent_citers,
        F.log1p("n_citers_1y"),
        F.log1p("n_cited"),
    ]
    return [
        age,
        age_decay,
        *log_counts,
        log_citers * age_decay,
        log_recent_citers * age_decay,
    ]
