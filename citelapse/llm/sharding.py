"""Assign records to weighted shards using rendezvous hashing.

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key goes to the
highest-scoring shard (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005). A score is
independent of the other shards, so adding a shard or increasing its weight only moves records into
that shard, and removing a shard only moves its own records. Uses only built-in Spark functions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.llm.documents import row_hash, unpack_row, row_struct
from citelapse.llm.prefix_sums import with_ranks
from citelapse.sources.folders import create_writer

# A mapping of shard id to weight, or a count of equally weighted shards numbered from 0.
Shards = Mapping[int, float] | int

_FRACTION_BITS = 52


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard id for ``key``. Keys are distributed in proportion to shard weights.

    Keys are hashed as strings, so widening an integer column moves no rows. Null is a valid key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "at least one shard is needed, and every weight must be positive"
        )

    def score_shard(shard_id: Column, weight: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard_id), 64 - _FRACTION_BITS
        )
        uniform = (bits + 0.5) / 2**_FRACTION_BITS
        return F.struct((F.log(uniform) / weight).alias("bid"), shard_id.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit(list(map(float, weights.values()))), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard``, determined by ``key``, and its ``slot`` within that shard.

    Slots are contiguous from 0 and ordered by a hash of the full row, so each shard is in
    pseudorandom order and a hot key is spread over many tasks. The input is scanned twice.

    Rows with the same key, including null, go to the same shard, and duplicate rows get distinct
    slots. Other columns pass through unchanged, including null, empty or very long values. Existing
    ``shard`` and ``slot`` columns are overwritten. Empty input returns an empty result.
    """
    sharded = df.select(shard_for_key(F.col(key), shards).alias("shard"), row_struct())
    return unpack_row(
        with_ranks(sharded, "shard", row_hash()),
        shard=F.col("shard"),
        slot=F.col("rank"),
    )


def find_moved_rows(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with ``old_shard`` and ``new_shard``."""
    shard_columns = {
        "old_shard": shard_for_key(F.col(key), old_shards),
        "new_shard": shard_for_key(F.col(key), new_shards),
    }
    return df.withColumns(shard_columns).filter("old_shard != new_shard")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write sharded rows as Parquet, partitioned as ``shard=<n>/part=<m>`` and sorted by slot.

    Each part is one file, written by a separate task. The path must not exist.
    """
    parts = sharded.withColumn("part", F.expr(f"slot div {rows_per_file}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    create_writer(ordered).partitionBy("shard", "part").parquet(path)
