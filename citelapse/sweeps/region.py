"""In-memory adjacency lists of one graph region, and bit-parallel BFS from its source nodes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citelapse.functions.bitsets import WORD_BITS

# Maximum blocks per BFS batch. The batch shrinks if a hop would exceed the message limit.
BLOCKS_PER_SEARCH = 64
MESSAGES_PER_HOP = 2_000_000

# Number of cells whose bitmasks are unpacked at a time.
CELLS_PER_SLICE = 16_384

ColumnBatches = Iterator[dict[str, np.ndarray]]


class _TooManyMessages(Exception):
    """Raised when a multi-block batch would exceed ``MESSAGES_PER_HOP``."""


class Region:
    """Adjacency lists ``(node, seat, neighbour, *attributes)``. Nodes are indexed in id order."""

    def __init__(self, lists: pa.Table):
        self._lists = lists = lists.sort_by("node")
        self.ids, self.heads = np.unique(self.of_arcs("neighbour"), return_inverse=True)
        node_indices = np.searchsorted(self.ids, lists["node"].to_numpy())
        tails = np.repeat(
            node_indices, pc.list_value_length(lists["neighbour"]).to_numpy()
        )
        self.own = tails == self.heads
        self.degrees = np.bincount(tails, minlength=len(self.ids))
        self.list_ends = self.degrees.cumsum()
        slots, first_rows = np.unique(
            lists["seat"].fill_null(-1).to_numpy(), return_index=True
        )
        self.starts = node_indices[first_rows[slots >= 0]]

    def of_arcs(self, column: str) -> np.ndarray:
        """Return an edge attribute as a flat array, with nulls replaced by 0."""
        return pc.list_flatten(self._lists[column]).fill_null(0).to_numpy()

    def of_nodes(self, column: str) -> np.ndarray:
        """Return a node attribute, read from each node's incoming edges."""
        values = np.zeros(len(self.ids), np.int64)
        values[self.heads] = self.of_arcs(column)
        return values

    def searches(self, max_hops: int) -> Iterator["Searches"]:
        """Yield BFS batches of bounded size that together cover all source nodes."""
        remaining = self.starts
        n_blocks = BLOCKS_PER_SEARCH
        while len(remaining):
            try:
                batch = Searches(self, remaining[: WORD_BITS * n_blocks], max_hops)
            except _TooManyMessages:
                n_blocks //= 2
            else:
                remaining = remaining[WORD_BITS * n_blocks :]
                yield batch


class Searches:
    """Multi-source BFS in blocks of 64 sources. A *cell* is a (block, reachable node) pair."""

    def __init__(self, region: Region, sources: np.ndarray, max_hops: int):
        self.starts = sources
        self.max_hops = max_hops
        self._own = region.own
        n_nodes = len(region.ids)
        self._hops = []
        cells_by_hop = []
        cells = np.arange(len(sources)) // WORD_BITS * n_nodes + sources
        for _ in range(max_hops):
            nodes = cells % n_nodes
            degrees = region.degrees[nodes]
            if len(sources) > WORD_BITS and degrees.sum() > MESSAGES_PER_HOP:
                raise _TooManyMessages
            senders = np.repeat(np.arange(len(cells)), degrees)
            edges = (
                np.arange(len(senders))
                + (region.list_ends[nodes] - degrees.cumsum())[senders]
            )
            receivers = (cells - nodes)[senders] + region.heads[edges]
            order = np.argsort(receivers)
            group_starts = np.flatnonzero(np.diff(receivers[order], prepend=-1))
            cells = receivers[order[group_starts]]
            self._hops.append((senders[order], edges[order], group_starts))
            cells_by_hop.append(cells)
        self._places = [np.searchsorted(cells, hop_cells) for hop_cells in cells_by_hop]
        self.blocks, self.nodes = np.divmod(cells, n_nodes)

    def masks(self, edge_filter: np.ndarray | bool = True) -> np.ndarray:
        """Return bitmasks of the sources within each hop count, indexed by ``[hops - 1, cell]``.

        Only self-loops and the edges selected by ``edge_filter`` are traversed.
        """
        levels = np.zeros((self.max_hops, len(self.nodes)), np.uint64)
        masks = np.uint64(1) << np.arange(len(self.starts), dtype=np.uint64) % WORD_BITS
        is_active = self._own | edge_filter
        for level, indices, (senders, edges, group_starts) in zip(
            levels, self._places, self._hops
        ):
            masks = np.bitwise_or.reduceat(
                masks[senders] * is_active[edges], group_starts
            )
            level[indices] = masks
        return levels

    def seated(self, node_values: np.ndarray) -> np.ndarray:
        """Return the source nodes' values, indexed by ``[block, bit]``. Unused slots are 0."""
        n_padding = -len(self.starts) % WORD_BITS
        return np.pad(node_values[self.starts], (0, n_padding)).reshape(-1, WORD_BITS)

    def routed(
        self, outbound: np.ndarray, inbound: np.ndarray, n_hubs: int
    ) -> np.ndarray:
        """Like ``masks``, but for paths through hubs, derived from the nodes' hub profiles."""
        profiles, profile_ids = np.unique(inbound, return_inverse=True)
        cell_keys = self.blocks * len(profiles) + profile_ids[self.nodes]
        keys, key_indices = np.unique(cell_keys, return_inverse=True)
        src = self.seated(outbound)[keys // len(profiles)]
        dst = profiles[keys % len(profiles)]
        hub_mask, levels = (1 << n_hubs) - 1, []
        match_masks = dst & hub_mask
        for hops in range(1, self.max_hops + 1):
            match_masks = (match_masks << n_hubs) | ((dst >> hops * n_hubs) & hub_mask)
            levels.append(pack_bits((src & match_masks[:, None]) != 0)[key_indices])
        return np.array(levels)

    def unpacked(
        self, levels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Unpack ``masks`` in slices of ``(sources, nodes, bits[hops - 1, node, source])``."""
        for block, offset in enumerate(range(0, len(self.starts), WORD_BITS)):
            sources = self.starts[offset : offset + WORD_BITS]
            low, high = np.searchsorted(self.blocks, [block, block + 1])
            for slice_start in range(low, high, CELLS_PER_SLICE):
                cells = slice(slice_start, min(high, slice_start + CELLS_PER_SLICE))
                mask_bytes = np.ascontiguousarray(levels[:, cells, None], "<u8").view(
                    np.uint8
                )
                bits = np.unpackbits(
                    mask_bytes, axis=2, count=len(sources), bitorder="little"
                )
                yield sources, self.nodes[cells], bits


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of 64 bits into a uint64 bitmask."""
    return np.packbits(bits, bitorder="little").view("<u8")


def make_region_udf(search_fn: Callable[[Region], ColumnBatches]) -> Callable:
    """Build an ``applyInArrow`` UDF. Output is streamed, as it can be far larger than the input."""

    def search_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            pa.record_batch, search_fn(Region(pa.Table.from_batches(batches)))
        )

    return search_region
