"""Year-over-year decreases in shortest-path distance, computed from the ``reach`` bitmasks.

In hub-dominated graphs, changes are first counted from a histogram of hub profiles, assuming that
every path passes through a hub. A search with the hubs removed then corrects the counts for the
pairs it visits: it subtracts their hub-only changes and adds their actual changes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.operators import reach
from citelapse.operators.adjacency import Adjacency, region_columns
from citelapse.operators.batching import Batching
from citelapse.operators.graph import CitationGraph
from citelapse.operators.hop_plot import DEFAULT_MAX_HOPS, SNAPSHOT_PREDICATE
from citelapse.operators.hub_reach import HubRoutes, with_previous_profile
from citelapse.operators.regions import Sweep
from citelapse.plans.skew import lookup
from citelapse.plans.years import DEFAULT_YEARS
from citelapse.sweeps.changes import count_changes

_CHANGE_KEYS = ["year", "old_hops", "new_hops"]


def distance_changes_by_year(
    graph: CitationGraph,
    years: Sequence[int] = DEFAULT_YEARS[1:],
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Count the pairs of pre-existing papers whose distance decreased in each year.

    Returns ``(year, old_hops, new_hops, n_pairs)``. An ``old_hops`` of ``max_hops + 1`` means the
    pair was more than ``max_hops`` apart or disconnected. ``new_hops`` is at least 2, because a
    link exists as soon as both of its papers do.
    """
    if max_hops < 2:
        raise ValueError("distances can only shrink to two hops or more")
    counter = _DistanceChangeCounter(graph.as_of(max(years)), years, max_hops)
    adjacency = Adjacency.undirected(counter.graph.links, "since_year")
    routes = HubRoutes.find(adjacency, counter.views, max_hops, paired=True)
    search_graph = routes.rest if routes else adjacency

    def count_batch(subgraph: Adjacency, source_slots: DataFrame) -> DataFrame:
        masks = counter.all_masks(subgraph, source_slots)
        return counter.count(
            counter.corrections(masks, routes, source_slots) if routes else masks,
            source_slots,
        )

    counts = Batching().run(search_graph, count_batch, max_hops, counter.sweep(routes))
    if routes:
        counts = counts.unionByName(counter.through_hubs(routes))
    # Halve the total because each pair is counted once from each endpoint.
    return (
        counts.groupBy(_CHANGE_KEYS)
        .agg(F.expr("sum(n) DIV 2 AS n_pairs"))
        .filter("n_pairs > 0")
    )


@dataclass(frozen=True)
class _DistanceChangeCounter:
    graph: CitationGraph
    years: Sequence[int]
    max_hops: int

    @property
    def snapshots(self) -> list[int]:
        return sorted({*self.years, *(year - 1 for year in self.years)})

    @property
    def views(self) -> reach.ViewPredicates:
        return [SNAPSHOT_PREDICATE.format(year=year) for year in self.snapshots]

    def sweep(self, routes: HubRoutes | None) -> Sweep:
        """Build a task-local ``count`` that receives node years and profiles with the arcs."""
        node_attrs = self.graph.papers.selectExpr("node_id AS node", "first_year")
        if routes:
            node_attrs = node_attrs.join(routes.by_node(self.views), "node", "left")
        n_hubs = len(routes.hubs) if routes else 0
        count_func = partial(
            count_changes, self.snapshots, list(self.years), self.max_hops, n_hubs
        )
        return Sweep(
            count_func, "year int, old_hops int, new_hops int, n bigint", node_attrs
        )

    def all_masks(self, adjacency: Adjacency, source_slots: DataFrame) -> DataFrame:
        """Return ``(block, node, masks, sign)`` for each source block and each node it reaches.

        ``masks`` is a flat array ordered by snapshot, then by hop count.
        """
        mask_exprs = ", ".join(
            f"bit_or(if(hops = {hops}, {view}, 0))"
            for view in reach.view_columns(self.views)
            for hops in range(1, self.max_hops + 1)
        )
        return (
            reach.reachability_masks(adjacency, source_slots, self.views, self.max_hops)
            .groupBy(*region_columns(source_slots), "block", "node")
            .agg(F.expr(f"array({mask_exprs}) AS masks"), F.lit(1).alias("sign"))
        )

    def corrections(
        self, masks: DataFrame, routes: HubRoutes, source_slots: DataFrame
    ) -> DataFrame:
        """Emit two signed rows per input row: +1 with hub routes added, -1 with hub routes only."""
        cells = masks.select(
            "block", "node", F.posexplode("masks").alias("cell", "mask")
        )
        view = f"int(cell DIV {self.max_hops}) AS view"
        hops = f"cell % {self.max_hops} + 1 AS hops"
        n_cells = len(self.views) * self.max_hops
        mask_exprs = ", ".join(
            f"bit_or(if(cell = {cell}, mask, 0))" for cell in range(n_cells)
        )
        signed_masks = "stack(2, 1, mask | routed, -1, routed) AS (sign, mask)"
        return (
            routes.with_routed(cells.selectExpr("*", view, hops), source_slots)
            .selectExpr("block", "node", "cell", signed_masks)
            .groupBy("block", "node", "sign")
            .agg(F.expr(f"array({mask_exprs}) AS masks"))
        )

    def count(self, masks: DataFrame, source_slots: DataFrame) -> DataFrame:
        """Return ``(*_CHANGE_KEYS, n)``: ordered pair counts per distance change in ``masks``."""
        max_hops = self.max_hops

        def get_mask(view: str, hops: str) -> str:
            return f"masks[({view}) * {max_hops} + {hops} - 1]"

        year_masks = (
            f"bit_or(if(node_year <= {y}, shiftleft(1L, bit), 0))"
            for y in self.snapshots
        )
        blocks = (
            self.graph.with_years(source_slots, "node")
            .groupBy("block")
            .agg(F.expr(f"array({', '.join(year_masks)}) AS existing"))
        )
        within_old_hops = f"if(old_hops > {max_hops}, existing[view - 1], {get_mask('view - 1', 'old_hops')})"
        at_old_hops = f"{within_old_hops} & ~{get_mask('view - 1', 'old_hops - 1')}"
        at_new_hops = (
            f"{get_mask('view', 'new_hops')} & ~{get_mask('view', 'new_hops - 1')}"
        )
        changes = ", ".join(
            f"({old}, {new})" for new, old in combinations(range(2, max_hops + 2), 2)
        )
        return (
            lookup(self.graph.with_years(masks, "node"), blocks, "block")
            .select("*", F.posexplode(F.lit(self.snapshots)).alias("view", "year"))
            .filter(F.col("year").isin(*self.years))
            .filter(f"node_year < year AND {get_mask('view', str(max_hops))} != 0")
            .selectExpr("*", f"inline(array({changes})) AS (old_hops, new_hops)")
            .groupBy(_CHANGE_KEYS)
            .agg(F.expr(f"sum(sign * bit_count({at_old_hops} & {at_new_hops})) AS n"))
        )

    def through_hubs(self, routes: HubRoutes) -> DataFrame:
        """Return ``(*_CHANGE_KEYS, n)`` using hub routes only.

        Counts are derived from a joint histogram of current-year and previous-year profiles.
        """
        profile_counts = (
            self.graph.with_years(with_previous_profile(routes.arriving), "node")
            .withColumn("year", F.get(F.lit(self.snapshots), F.col("view")))
            .filter(
                F.col("year").isin(*self.years) & (F.col("node_year") < F.col("year"))
            )
            .groupBy("year", "profile", "earlier")
            .count()
        )
        other_counts = profile_counts.toDF(
            "year", "other_profile", "other_earlier", "other_count"
        )
        old_hops, new_hops = (
            routes.layout.distance(F.col(name), F.col(f"other_{name}"))
            for name in ("earlier", "profile")
        )
        n_pairs = F.col("count") * F.col("other_count")
        return (
            profile_counts.join(F.broadcast(other_counts), "year")
            .select(
                "year",
                old_hops.alias("old_hops"),
                new_hops.alias("new_hops"),
                n_pairs.alias("n"),
            )
            .filter("new_hops > 1 AND new_hops < old_hops")
        )
