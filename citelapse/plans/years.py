"""Helpers for yearly time series, such as converting yearly deltas to cumulative totals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero

DEFAULT_YEARS = range(1992, 2003)

_ERA_BITS = 16


def explode_years(years: Sequence[int]) -> Column:
    """Return a column expression that generates one row per distinct year."""
    if not years:
        raise ValueError("at least one year is needed")
    return F.explode(F.lit(sorted(set(years))))


def create_years_df(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    """Create a DataFrame with one ``(year)`` row per distinct year."""
    return spark.range(1, numPartitions=1).select(explode_years(years).alias("year"))


def expand_by_year(df: DataFrame, since_col: str, years: Sequence[int]) -> DataFrame:
    """Replicate each row for every ``year`` in ``years`` at or after its ``since_col`` value."""
    return df.withColumn("year", explode_years(years)).filter(
        F.col(since_col) <= F.col("year")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def totals_as_of(
    deltas: DataFrame, years: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Accumulate ``(since_year, *by, *metrics)`` into ``(year, *by, *metrics)`` for ``years``.

    Each group starts at the year of its first delta. Without ``by``, every year has a row, with
    zeros before the first delta. Deltas are pre-aggregated before being replicated per year.
    """
    metric_cols = [name for name in deltas.columns if name not in ("since_year", *by)]
    agg_exprs = [coalesce_zero(F.sum(name)).alias(name) for name in metric_cols]
    per_year = (
        deltas.filter(F.col("since_year") <= max(years))
        .groupBy(F.greatest("since_year", F.lit(min(years))).alias("since_year"), *by)
        .agg(*agg_exprs)
    )
    if not by:
        baseline = create_years_df(deltas.sparkSession, [min(years)]).toDF("since_year")
        per_year = union_all([per_year, baseline])
    return (
        expand_by_year(per_year, "since_year", years)
        .groupBy("year", *by)
        .agg(*agg_exprs)
    )


def running_totals(yearly_df: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Add running sums to a DataFrame with one row per ``year``.

    ``totals`` maps output columns to source columns. A sum is null before its first value and for
    the null year. Years are not validated, so dirty data can contain millions of distinct values.
    Sums are therefore computed in two stages, within buckets (``era``) of 65,536 years and across
    the 65,536 possible buckets, which limits every window to that many rows.
    """
    bucketed = yearly_df.withColumn("era", F.shiftright("year", _ERA_BITS))
    metrics = {
        name: F.when(F.col("year").isNotNull(), F.col(totals[name])) for name in totals
    }
    offset_window = Window.orderBy("earlier_era").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(F.col("era").alias("earlier_era"))
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        .select(
            "earlier_era",
            *(F.sum(name).over(offset_window).alias(name) for name in totals)
        )
    )
    bucket_window = Window.partitionBy("era").orderBy("year")

    def build_running_total(name: str) -> Column:
        bucket_sum = F.sum(metrics[name]).over(bucket_window)
        offset = F.col(name)
        return F.coalesce(offset + bucket_sum, offset, bucket_sum).alias(name)

    joined = bucketed.join(
        F.broadcast(offsets), F.col("era").eqNullSafe(F.col("earlier_era"))
    )
    return joined.select(*yearly_df.columns, *map(build_running_total, totals))


def order_by_year(df: DataFrame) -> DataFrame:
    """Sort by ``year`` ascending, nulls first."""
    return df.orderBy(F.asc_nulls_first("year"))


def union_by_year(results: Mapping[int, DataFrame]) -> DataFrame:
    """Union per-year results into one DataFrame with a leading ``year`` column."""
    return union_all(
        df.select(F.lit(year).alias("year"), "*") for year, df in results.items()
    )
