"""Join helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 2048
MAX_HOT_KEYS = 1024
SALTS = 1024


def reset_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Apply a no-op XOR to an integer key so that Spark discards its known partitioning.

    Adaptive query execution (AQE) splits a skewed partition only if it comes directly from a
    shuffle and no downstream operator relies on the partitioning. An upstream or downstream
    aggregation on the same key silently disables that optimization.
    """
    return rows.withColumn(key, F.expr(f"{key} ^ 0"))


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing AQE to split hot keys.

    The last join key must be an integer.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return reset_partitioning(
        reset_partitioning(rows, keys[-1]).join(
            reset_partitioning(table, keys[-1]), keys, how
        ),
        keys[-1],
    )


def cluster(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by an integer key, splitting any key that is too large for one task."""
    return reset_partitioning(rows.hint("rebalance", key), key)


@dataclass(frozen=True)
class HotKeys:
    """Key salting for joins with high fan-out.

    AQE sees the size of a join's input, not its output, so a key that fans out must be salted
    manually: one side distributes the key's rows across ``SALTS`` buckets, and the other replicates
    its rows to every bucket. If there are no hot keys, both sides are left unchanged.
    """

    column: str
    values: tuple[int, ...] = ()

    @classmethod
    def find(cls, counts: DataFrame, column: str, count_col: str) -> "HotKeys":
        """Find the most frequent keys in ``counts``. Any other key has under 0.1% of the rows."""
        hot_keys = counts.filter(F.col(count_col) >= HOT_KEY_ROWS).orderBy(
            F.desc(count_col), column
        )
        rows = hot_keys.select(column).limit(MAX_HOT_KEYS).collect()
        return cls(column, tuple(dict.fromkeys(row[0] for row in rows)))

    @property
    def join_keys(self) -> list[str]:
        """The columns on which to join the salted and replicated sides."""
        return [self.column, "salt"] if self.values else [self.column]

    def split(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each hot-key row a salt by hashing the column ``by``."""
        if not self.values:
            return rows
        salt = F.when(self._is_hot(), F.pmod(F.hash(by), F.lit(SALTS))).otherwise(0)
        return rows.withColumn("salt", salt)

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if not self.values:
            return rows
        max_salt = F.when(self._is_hot(), SALTS - 1).otherwise(0)
        return rows.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))

    def _is_hot(self) -> Column:
        return F.expr(
            f"{self.column} IN ({', '.join(f'{value}L' for value in self.values)})"
        )
