"""Bitmask operations on ``bigint`` columns, so that one row can track 64 searches."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def shift_mask(mask: Column, n_bits: Column) -> Column:
    """Shift ``mask`` left by ``n_bits`` (0 to 63)."""
    return F.call_function("shiftleft", mask.cast("bigint"), n_bits.cast("int"))


def single_bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return shift_mask(F.lit(1), position)


def union_masks(masks: Iterable[Column]) -> Column:
    """Return the bitwise OR of ``masks``."""
    return reduce(
        lambda left, right: left.bitwiseOR(right), masks, F.lit(0).cast("bigint")
    )


def subtract_mask(mask: Column, other: Column) -> Column:
    """Clear the bits of ``mask`` that are set in ``other``."""
    return mask.bitwiseAND(F.bitwise_not(other))


def intersects(mask: Column, other: Column) -> Column:
    """Return whether two masks have a set bit in common."""
    return mask.bitwiseAND(other) != 0


def explode_bit_positions() -> Column:
    """Generate one row for each of the 64 bit positions."""
    return F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))


def to_block_and_bit(index_col: str) -> tuple[Column, Column]:
    """Split a zero-based index into a ``block`` number and a ``bit`` offset within that block."""
    return F.expr(f"{index_col} DIV {WORD_BITS} AS block"), F.expr(
        f"{index_col} % {WORD_BITS} AS bit"
    )
