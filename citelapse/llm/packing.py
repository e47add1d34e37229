"""Pack document pieces into fixed-length sequences using shortest-pack-first histogram packing.

Packing is planned on the length histogram, whose size is independent of the number of pieces
(Krell et al., 2021). Sequences with the same pattern of lengths are stored once with a count.
Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.llm.batches import arrow_type
from citelapse.llm.documents import (
    row_hash,
    materialize_and_free_shuffle,
    unpack_row,
    row_struct,
)
from citelapse.llm.prefix_sums import with_ranks

_PLACEMENT_SCHEMA = "length long, first_rank long, n_pieces long, first_sequence long, at long, times long"


class Pattern(NamedTuple):
    """``count`` sequences of ``used`` tokens, each with the same ``(length, repeats)`` entries."""

    used: int
    entries: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences with ``repeats`` more pieces of ``length``."""
        entries, prior_repeats = self.entries, 0
        if entries and entries[-1][0] == length:
            entries, prior_repeats = entries[:-1], entries[-1][1]
        return Pattern(
            self.used + length * repeats,
            (*entries, (length, prior_repeats + repeats)),
            count,
        )


def pack_pieces(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have a ``length`` from 1 to ``max_length``, as produced by
    ``tokens.token_pieces``. Other columns are passed through unless they share a name with an
    output column. Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate
    rows each get their own slot. The result is deterministic and does not depend on row order.
    Empty input returns an empty result.
    """
    rows = pieces.select(F.col("length").cast("long"), row_struct())
    pieces = materialize_and_free_shuffle(rows.withColumn("key", row_hash()))
    valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )

    # There are at most three patterns per length, so the plan stays small regardless of input size.
    plan = pa.array(
        _places(shortest_pack_first(histogram, max_length)),
        arrow_type(_PLACEMENT_SCHEMA),
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.Table.from_struct_array(plan), _PLACEMENT_SCHEMA
    )
    assigned_pieces = (
        with_ranks(pieces, "length", F.col("key"))
        .join(F.broadcast(placements), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
    )
    return unpack_row(
        assigned_pieces,
        sequence_id=F.expr("first_sequence + nth div times"),
        offset=F.expr("at + nth % times * length"),
    )


def build_sequences(
    packed: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into ``(sequence_id, lengths, ids)`` training rows.

    ``lengths`` lists the piece lengths for an attention mask. ``ids`` is padded to ``max_length``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(token_ids, 4 * max_length, F.lit(pad_id.to_bytes(4, "little")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.length").alias("lengths"),
            padded_ids.alias("ids"),
        )
    )


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Compute packing patterns that hold ``histogram[length]`` pieces of each length.

    Pieces are placed in descending length order, always into the currently shortest sequences.
    Pieces that do not fit there start new sequences, each holding as many of them as will fit.
    """
    packs: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].used + length <= max_length:
            shortest = heapq.heappop(packs)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(packs, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    packs, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        while remaining:
            repeats = min(remaining, max_length // length)
            heapq.heappush(
                packs,
                Pattern(length * repeats, ((length, repeats),), remaining // repeats),
            )
            remaining %= repeats
    return sorted(packs, reverse=True)


def _places(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one placement row per pattern entry, mapping piece ranks to sequences and offsets."""
    next_rank, first_sequence = {}, 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.entries:
            first_rank = next_rank.get(length, 0)
            n_pieces = repeats * pattern.count
            yield length, first_rank, n_pieces, first_sequence, offset, repeats
            next_rank[length] = first_rank + n_pieces
            offset += length * repeats
        first_sequence += pattern.count
