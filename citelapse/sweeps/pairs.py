"""Enumerate node pairs within a hop range, starting from a region's source nodes."""

import numpy as np

from citelapse.sweeps.region import ColumnBatches, Region


def close_pairs(min_hops: int, max_hops: int, region: Region) -> ColumnBatches:
    """Yield ``(a, b, hops)`` for ``a < b``, in runs of equal ``a`` for better compression."""
    for searches in region.searches(max_hops):
        for sources, nodes, bits in searches.unpacked(searches.masks()):
            hops = max_hops + 1 - bits.sum(axis=0, dtype=np.int32).T
            a, b = np.nonzero(
                (hops >= min_hops) & (hops <= max_hops) & (sources[:, None] < nodes)
            )
            if len(a):
                yield {
                    "a": region.ids[sources[a]],
                    "b": region.ids[nodes[b]],
                    "hops": hops[a, b],
                }
