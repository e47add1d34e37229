"""Compute prefix sums and ranks within groups of any size, ordered by a hash key.

A window partitioned by group alone would send a skewed group to a single task. Hash keys are
uniform, so their leading bits split every group into balanced, ordered ranges without sampling.
Prefix sums are then computed within each range and across a group's ranges. Neither window exceeds
roughly the square root of the row count.

Duplicate rows share a key and so cannot be split across ranges. When a hot key exceeds the target
range size, its rows are numbered and the key is salted with that number. The rows are identical, so
it does not matter which one gets which salt.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero
from citelapse.llm.documents import materialize_and_free_shuffle


def with_key_ranges(df: DataFrame, group_col: str, key: Column) -> DataFrame:
    """Add a ``sort_key`` derived from the 64-bit hash ``key``, and its ``key_range`` bucket."""
    prefix_bits = max(1, df.count().bit_length() // 2)
    return _bucket_by_key_prefix(
        _split_hot_keys(df.withColumn("sort_key", key), group_col, prefix_bits),
        prefix_bits,
    )


def range_offsets(bucketed: DataFrame, group_col: str, value: Column) -> DataFrame:
    """Return ``(group_col, key_range, in_range, before_range)``: each range's total and offset."""
    totals = bucketed.groupBy(group_col, "key_range").agg(
        F.sum(value).alias("in_range")
    )
    return totals.withColumn(
        "before_range",
        _exclusive_prefix_sum(F.col("in_range"), [group_col], "key_range"),
    )


def with_prefix_sums(
    bucketed: DataFrame, offsets: DataFrame, group_col: str, value: Column
) -> DataFrame:
    """Add ``before``, the per-group exclusive prefix sum of ``value``, and the ``offsets`` columns.

    The group key must not be null. The window and the join share a single shuffle of the rows.
    """
    partition_cols = [group_col, "key_range"]
    local_sums = bucketed.withColumn(
        "before", _exclusive_prefix_sum(value, partition_cols, "sort_key")
    )
    return local_sums.join(offsets, partition_cols).withColumn(
        "before", F.col("before") + F.col("before_range")
    )


def with_ranks(df: DataFrame, group_col: str, key: Column) -> DataFrame:
    """Add ``rank``, a zero-based row number within each group, ordered by ``key``."""
    return _rank_within_groups(with_key_ranges(df, group_col, key), group_col).select(
        *df.columns, "rank"
    )


def with_sorted_ranks(df: DataFrame, key: Column) -> DataFrame:
    """Add ``rank``, a zero-based global row number ordered by a unique ``key`` of any type.

    Such keys are not uniform, so Spark samples the range boundaries. Materializing the rows keeps
    the sampled partitioning stable.
    """
    partitioned = df.withColumn("sort_key", key).repartitionByRange("sort_key")
    bucketed = materialize_and_free_shuffle(
        partitioned.withColumns(
            {"key_range": F.spark_partition_id(), "table": F.lit(0)}
        )
    )
    return _rank_within_groups(bucketed, "table").select(*df.columns, "rank")


def _bucket_by_key_prefix(df: DataFrame, prefix_bits: int) -> DataFrame:
    return df.withColumn("key_range", F.shiftright("sort_key", 64 - prefix_bits))


def _rank_within_groups(bucketed: DataFrame, group_col: str) -> DataFrame:
    one = F.lit(1)
    running_counts = with_prefix_sums(
        bucketed, range_offsets(bucketed, group_col, one), group_col, one
    )
    return running_counts.withColumnRenamed("before", "rank")


def _split_hot_keys(df: DataFrame, group_col: str, prefix_bits: int) -> DataFrame:
    rows = df.withColumn("crowd", F.xxhash64(group_col, "sort_key"))
    hot_keys = materialize_and_free_shuffle(
        rows.groupBy("crowd")
        .count()
        .filter(F.col("count") > 1 << prefix_bits)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return df
    # Safe to broadcast: each hot key has over ~sqrt(n) of the n rows, so at most ~sqrt(n) exist.
    hot_keys = F.broadcast(hot_keys)
    arbitrary_key = F.xxhash64(F.monotonically_increasing_id())
    hot_rows = materialize_and_free_shuffle(
        rows.join(hot_keys, "crowd", "left_semi").withColumn("sort_key", arbitrary_key)
    )
    ranked = _rank_within_groups(_bucket_by_key_prefix(hot_rows, prefix_bits), "crowd")
    salted = materialize_and_free_shuffle(
        ranked.withColumn("sort_key", F.xxhash64("crowd", "rank"))[df.columns]
    )
    return rows.join(hot_keys, "crowd", "left_anti").drop("crowd").unionByName(salted)


def _exclusive_prefix_sum(
    value: Column, partition_cols: list[str], order_col: str
) -> Column:
    window = Window.partitionBy(partition_cols).orderBy(order_col)
    return coalesce_zero(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
