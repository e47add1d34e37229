"""Arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_unordered_pairs(n: Column) -> Column:
    """Compute ``n * (n - 1) / 2``, halving the even factor first so any 64-bit result is exact."""
    return F.when(n % 2 == 0, F.shiftright(n, 1) * (n - 1)).otherwise(
        n * F.shiftright(n, 1)
    )


def coalesce_zero(count: Column | str) -> Column:
    """Cast a count to ``bigint``, replacing null with 0."""
    return F.coalesce(count, F.lit(0)).cast("bigint")
