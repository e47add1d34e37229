"""Count the nodes reachable from a region's source nodes, excluding those reachable via hubs."""

from collections.abc import Iterator, Sequence

import numpy as np

from citelapse.sweeps.region import ColumnBatches, Region, Searches


class Counts:
    """Reachability counts, with one output column in ``names`` per graph view.

    Arcs carry a ``views`` bitmask (one bit per view) and, with hubs, their head node's profiles.
    """

    def __init__(
        self, names: Sequence[str], max_hops: int, n_hubs: int, directed: bool
    ):
        self._names = names
        self._max_hops = max_hops
        self._n_hubs = n_hubs
        self._sides = "leaving" if directed else "arriving", "arriving"
        self._hops = np.arange(1, max_hops + 1, dtype=np.int32)

    def in_total(self, region: Region) -> ColumnBatches:
        """Yield ``(hops, *names)`` with the number of ordered pairs within ``hops``."""
        totals = np.zeros((len(self._names), self._max_hops), np.int64)
        for searches in region.searches(self._max_hops):
            for total, masks in zip(totals, self._masks(region, searches)):
                total += np.bitwise_count(masks).sum(axis=1, dtype=np.int64)
        yield {"hops": self._hops, **dict(zip(self._names, totals))}

    def by_start(self, region: Region) -> ColumnBatches:
        """Yield partial counts ``(node, hops, *names)`` of nodes within ``hops`` of each source."""
        for searches in region.searches(self._max_hops):
            for views in zip(*map(searches.unpacked, self._masks(region, searches))):
                nodes, hops = np.meshgrid(region.ids[views[0][0]], self._hops)
                counts = (
                    bits.sum(axis=1, dtype=np.int64).ravel() for _, _, bits in views
                )
                yield {"node": nodes.ravel(), "hops": hops.ravel()} | dict(
                    zip(self._names, counts)
                )

    def _masks(self, region: Region, searches: Searches) -> Iterator[np.ndarray]:
        view_bits = region.of_arcs("views")
        for view in range(len(self._names)):
            masks = searches.masks(((view_bits >> view) & 1) == 1)
            if self._n_hubs:
                profiles = (
                    region.of_nodes(f"{direction}_{view}") for direction in self._sides
                )
                masks &= ~searches.routed(*profiles, self._n_hubs)
            yield masks
