"""Task-local connected components and boundary-seeded BFS on one graph partition (district)."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citelapse.functions.bitsets import WORD_BITS
from citelapse.sweeps.region import ColumnBatches, Region, pack_bits


class District(NamedTuple):
    """Adjacency lists of ``members``, as indices into ``ids``. Other ids are ghost nodes."""

    ids: np.ndarray
    members: np.ndarray
    first_arcs: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "District":
        """Deserialize a district from a row produced by ``as_row``."""
        return cls(
            *(
                pc.list_flatten(row[name]).cast("int64").to_numpy()
                for name in cls._fields
            )
        )

    @property
    def is_guest(self) -> np.ndarray:
        """Boolean mask over ``ids`` marking ghost nodes, which belong to another district."""
        return np.bincount(self.members, minlength=len(self.ids)) == 0


def as_row(region: Region) -> ColumnBatches:
    """Serialize a region as one row of ``District`` arrays, keyed by its smallest member id."""
    members = np.flatnonzero(region.degrees)
    arc_offsets = (region.list_ends - region.degrees)[members]
    indices = (
        values.astype(np.int32) for values in (members, arc_offsets, region.heads)
    )
    arrays = {
        name: pa.array([arr])
        for name, arr in District(region.ids, *indices)._asdict().items()
    }
    yield {"district": region.ids[members[:1]]} | arrays


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(district, node, is_guest, label)``, labelling local components by smallest id."""
    return (
        _build_label_batch(batch[i : i + 1])
        for batch in batches
        for i in range(len(batch))
    )


def _build_label_batch(row: pa.RecordBatch) -> pa.RecordBatch:
    district = District.of(row)
    labels = np.arange(len(district.ids))
    heads = district.heads
    tails = np.repeat(district.members, np.diff(district.first_arcs, append=len(heads)))
    while (unmerged := tails != heads).any():
        lows = np.minimum(tails, heads)[unmerged]
        highs = np.maximum(tails, heads)[unmerged]
        np.minimum.at(labels, highs, lows)
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        tails, heads = labels[lows], labels[highs]
    key = np.full(len(labels), row["district"][0].as_py())
    columns = key, district.ids, district.is_guest, district.ids[labels]
    return pa.record_batch(list(columns), ["district", "node", "is_guest", "label"])


def border_levels(n_words: int, row: pa.Table, known: pa.Table) -> pa.Table:
    """Return ``(node, levels, n_reached, total)`` for the district's reached boundary nodes.

    ``levels`` stores the distance plus one for each search, or 0 if the node is unreached, using
    the smallest integer type that fits.
    """
    district = District.of(row)
    boundary = np.logical_or.reduceat(
        district.is_guest[district.heads], district.first_arcs
    )
    boundary = np.flatnonzero(boundary)
    levels = np.zeros((len(boundary), n_words * WORD_BITS), np.uint8)
    for level, masks in enumerate(_iter_frontiers(district, known, n_words), start=1):
        levels = levels.astype(np.min_scalar_type(level), copy=False)
        mask_bytes = np.ascontiguousarray(masks[:, boundary].T, "<u8").view(np.uint8)
        levels += np.unpackbits(
            mask_bytes, axis=1, bitorder="little"
        ) * levels.dtype.type(level)
    columns = {
        "node": district.ids[district.members[boundary]],
        "levels": pa.array(
            [node_levels.tobytes() for node_levels in levels], pa.binary()
        ),
        "n_reached": np.count_nonzero(levels, axis=1),
        "total": levels.sum(axis=1, dtype=np.int64),
    }
    return pa.table(columns).filter(pa.array(columns["n_reached"] > 0))


def sum_nearness(n_words: int, beyond: int, row: pa.Table, known: pa.Table) -> pa.Table:
    """Aggregate ``1 / distance`` per node over the sources more than ``beyond`` hops away.

    Returns ``(node, m, total, squares)``: the count, sum and sum of squares for each node.
    """
    district = District.of(row)
    counts = np.zeros(len(district.members), np.int64)
    total = np.zeros(len(counts))
    squares = np.zeros(len(counts))
    for hops, masks in enumerate(_iter_frontiers(district, known, n_words)):
        if hops > beyond:
            n_sources = np.bitwise_count(masks).sum(axis=0, dtype=np.int64)
            counts += n_sources
            total += n_sources / hops
            squares += n_sources / hops**2
    sums = {
        "node": district.ids[district.members],
        "m": counts,
        "total": total,
        "squares": squares,
    }
    return pa.table(sums).filter(pa.array(counts > 0))


def _iter_frontiers(
    district: District, known: pa.Table, n_words: int
) -> Iterator[np.ndarray]:
    """Yield the BFS frontier at each hop from 0, as search bitmasks indexed by word and member.

    ``known (node, search, levels)`` holds the local source nodes and the ghost nodes' levels.
    """
    sources, ghosts = (
        known.filter(known[name].is_valid()) for name in ("search", "levels")
    )
    source_indices, ghost_indices = (
        np.searchsorted(district.ids, table["node"].to_numpy())
        for table in (sources, ghosts)
    )
    levels = _decode_levels(ghosts["levels"], n_words * WORD_BITS)
    words, bits = np.divmod(sources["search"].to_numpy().astype(np.uint64), WORD_BITS)
    frontier = np.zeros((n_words, len(district.ids)), np.uint64)
    np.bitwise_or.at(frontier, (words, source_indices), np.uint64(1) << bits)
    reached = frontier[:, district.members]
    unvisited = ~reached
    last_level = int(levels.max(initial=0))
    for level in count(1):
        yield reached
        if level > last_level and not reached.any():
            return
        frontier[:, district.members] = reached
        frontier[:, ghost_indices] = pack_bits(levels == level).reshape(-1, n_words).T
        head_masks = (word.take(district.heads) for word in frontier)
        reached = np.array(
            [np.bitwise_or.reduceat(word, district.first_arcs) for word in head_masks]
        )
        reached &= unvisited
        unvisited ^= reached


def _decode_levels(column: pa.ChunkedArray, n_searches: int) -> np.ndarray:
    widths = pc.binary_length(column).to_numpy() // n_searches
    levels = np.empty((len(column), n_searches), f"u{widths.max(initial=1)}")
    for width in np.unique(widths):
        buffer = b"".join(column.filter(widths == width).to_pylist())
        levels[widths == width] = np.frombuffer(buffer, f"u{width}").reshape(
            -1, n_searches
        )
    return levels
