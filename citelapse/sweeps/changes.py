"""Year-over-year decreases in hop distance from a region's source nodes."""

from collections.abc import Sequence
from itertools import combinations, pairwise

import numpy as np

from citelapse.sweeps.region import ColumnBatches, Region, Searches, pack_bits


def count_changes(
    snapshots: Sequence[int],
    years: Sequence[int],
    max_hops: int,
    n_hubs: int,
    region: Region,
) -> ColumnBatches:
    """Yield ordered pair counts ``(year, old_hops, new_hops, n)``, minus the hub-only counts.

    Arcs carry ``since_year``, plus their head node's ``first_year`` and hub profile per snapshot.
    """
    since_year = region.of_arcs("since_year")
    first_year = region.of_nodes("first_year")
    new_hops, old_hops = np.array(
        list(combinations(range(2, max_hops + 2), 2)), np.int32
    ).T
    totals = {year: np.zeros(len(new_hops), np.int64) for year in years}

    def build_hop_masks(searches: Searches, view: int) -> dict[int, np.ndarray]:
        """Return masks for exactly 2, 3, ... hops and beyond, keyed by their sign in the total."""
        levels = {1: searches.masks(since_year <= snapshots[view])}
        if n_hubs:
            profiles = region.of_nodes(f"arriving_{view}")
            hub_masks = searches.routed(profiles, profiles, n_hubs)
            levels = {1: levels[1] | hub_masks, -1: hub_masks}
        return {
            sign: np.vstack([m[1:] & ~m[:-1], ~m[-1]]) for sign, m in levels.items()
        }

    for searches in region.searches(max_hops):
        mask_pairs = pairwise(
            build_hop_masks(searches, view) for view in range(len(snapshots))
        )
        for year, (previous, current) in zip(snapshots[1:], mask_pairs):
            if year in totals:
                is_older = first_year < year
                older_mask = pack_bits(searches.seated(is_older))[searches.blocks]
                older_mask *= is_older[searches.nodes]
                for sign in current:
                    changed = (
                        previous[sign][old_hops - 2]
                        & current[sign][new_hops - 2]
                        & older_mask
                    )
                    totals[year] += sign * np.bitwise_count(changed).sum(
                        axis=1, dtype=np.int64
                    )
    for year, n in totals.items():
        yield {
            "year": np.full_like(new_hops, year),
            "old_hops": old_hops,
            "new_hops": new_hops,
            "n": n,
        }
