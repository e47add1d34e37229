"""Exact reachability counts for skewed graphs, where a few hubs have a large share of the links.

A hub of degree ``d`` puts ``d * d / 2`` pairs within two hops, too many to store even as bitsets.
However, the length of a path through a hub depends only on each endpoint's distance to that hub.
Each node is therefore assigned a *profile* encoding its distances to the top hubs, and pairs
connected through a hub are counted from a histogram of profiles. The regular search then runs with
the hubs removed and adds the remaining pairs.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.functions.bitsets import (
    WORD_BITS,
    intersects,
    single_bit_mask,
    shift_mask,
    union_masks,
    subtract_mask,
)
from citelapse.functions.counting import coalesce_zero
from citelapse.operators import reach
from citelapse.operators.adjacency import Adjacency
from citelapse.operators.batching import Batching
from citelapse.operators.regions import Sweep
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize
from citelapse.plans.years import union_all
from citelapse.sweeps.counts import Counts

# Maximum distinct profiles per view. Bounds the histogram size by limiting how many hubs are used.
MAX_PROFILES = 4096

# Handling hubs separately pays off when a hub's neighbour pairs outnumber all arcs by this factor.
DOMINANCE = 8


def count_reachable_pairs(
    adjacency: Adjacency,
    views: reach.ViewPredicates,
    max_hops: int,
    directed: bool = False,
    batching: Batching = Batching(),
    by_node: bool = False,
) -> DataFrame:
    """Return partial counts ``(hops, *view_columns)`` of the ordered pairs within ``hops``.

    Self-pairs are included, and hub neighbour pairs are counted without quadratic expansion. For
    undirected graphs, ``by_node`` gives per-node counts, with ``node`` as the first column.
    """
    keys = ["node", "hops"] if by_node else ["hops"]
    view_cols = reach.view_columns(views)
    routes = HubRoutes.find(adjacency, views, max_hops, directed)
    search_graph, views = reach.with_view_bits(
        routes.rest if routes else adjacency, views
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(*(F.sum(name).alias(name) for name in view_cols))

    def count_batch(subgraph: Adjacency, source_slots: DataFrame) -> DataFrame:
        if routes:
            return sum_counts(
                replace(routes, rest=subgraph).count_around(source_slots, views)
            )
        return sum_counts(
            reach.count_reachable_sources(subgraph, source_slots, views, max_hops)
        )

    schema = ", ".join(
        f"{name} {'int' if name == 'hops' else 'bigint'}" for name in keys + view_cols
    )
    counter = Counts(view_cols, max_hops, len(routes.hubs) if routes else 0, directed)
    node_attrs = routes.by_node(views, directed) if routes else None
    sweep = Sweep(counter.by_start if by_node else counter.in_total, schema, node_attrs)
    if not routes:
        return batching.run(search_graph, count_batch, max_hops, sweep)
    non_hub_counts = batching.within("around-hubs").run(
        search_graph, count_batch, max_hops, sweep
    )
    return non_hub_counts.unionByName(
        materialize(sum_counts(routes.count_through(views)))
    )


def find_dominant_hubs(adjacency: Adjacency, max_hops: int) -> list[int]:
    """Return the top hubs that fit in a profile, or an empty list if no hub dominates the graph."""
    if not adjacency.hubs.values:
        return []
    max_degree = adjacency.arcs.agg(F.max("degree")).first()[0]
    if max_degree**2 < 2 * DOMINANCE * adjacency.n_arcs:
        return []
    return list(adjacency.hubs.values[: (WORD_BITS - 1) // (max_hops + 1)])


class ProfileLayout:
    """Bit layout of a one-word profile: zero-based field ``j`` marks the hubs within ``j`` hops."""

    def __init__(self, n_hubs: int, max_hops: int):
        self.n_hubs = n_hubs
        self.max_hops = max_hops
        self.positions = range(n_hubs * (max_hops + 1))

    def entry(self, hub_mask: Column, hops: Column) -> Column:
        """Shift ``hub_mask`` into the profile's bit field for ``hops``."""
        return shift_mask(hub_mask, hops * self.n_hubs)

    def entries_of_first(self, n_hubs: int) -> int:
        """Return a mask of all profile bits that belong to the first ``n_hubs`` hubs."""
        return sum(1 << pos for pos in self.positions if pos % self.n_hubs < n_hubs)

    def partners(self, profile: Column, hops: Column) -> Column:
        """Return the mask that another profile must intersect to be within ``hops`` via a hub."""
        return union_masks(
            F.when(
                hops >= hub_hops,
                self.entry(self._hubs(profile, hub_hops), hops - hub_hops),
            ).otherwise(0)
            for hub_hops in range(self.max_hops + 1)
        )

    def distance(self, profile: Column, other: Column) -> Column:
        """Return the shortest distance via a hub (at least 1), or ``max_hops + 1`` if not found."""
        lengths = range(1, self.max_hops + 1)
        paths = (
            F.when(intersects(self.partners(profile, F.lit(n)), other), n)
            for n in lengths
        )
        return F.coalesce(*paths, F.lit(self.max_hops + 1))

    def _hubs(self, profile: Column, hops: int) -> Column:
        return F.shiftright(profile, hops * self.n_hubs).bitwiseAND(
            (1 << self.n_hubs) - 1
        )


@dataclass(frozen=True)
class HubRoutes:
    """The paths through the top ``hubs``, and the ``rest`` of the graph without them.

    ``leaving`` holds ``(node, view, profile)`` for nodes that can reach a hub, and ``arriving`` for
    nodes reachable from a hub. They differ only in a directed graph.
    """

    hubs: list[int]
    rest: Adjacency
    layout: ProfileLayout
    leaving: DataFrame
    arriving: DataFrame

    @classmethod
    def find(
        cls,
        adjacency: Adjacency,
        views: reach.ViewPredicates,
        max_hops: int,
        directed: bool = False,
        paired: bool = False,
    ) -> "HubRoutes | None":
        """Build the hub routes, or return None if no hub dominates the graph.

        If ``paired``, ``MAX_PROFILES`` applies to the profile pairs from ``with_previous_profile``.
        """
        hubs = find_dominant_hubs(adjacency, max_hops)
        if not hubs:
            return None
        layout = ProfileLayout(len(hubs), max_hops)
        graphs = [adjacency, adjacency.reversed()] if directed else [adjacency]
        profile_dfs = [
            materialize(_build_hub_profiles(graph, hubs, views, layout))
            for graph in graphs
        ]
        n_hubs = _max_hubs_within_profile_limit(
            with_previous_profile(profile_dfs[0]) if paired else union_all(profile_dfs),
            layout,
        )
        profile = F.col("profile").bitwiseAND(layout.entries_of_first(n_hubs))
        profile_dfs = [
            df.withColumn("profile", profile).filter("profile != 0")
            for df in profile_dfs
        ]
        return cls(
            hubs[:n_hubs],
            adjacency.isolating(hubs[:n_hubs]),
            layout,
            profile_dfs[-1],
            profile_dfs[0],
        )

    def count_around(
        self, source_slots: DataFrame, views: reach.ViewPredicates
    ) -> DataFrame:
        """Count the sources that reach each node within ``hops`` only by paths that avoid hubs.

        The output has the same format as ``reach.count_reachable_sources``.
        """
        masks = self.with_routed(
            _masks(self.rest, source_slots, views, self.layout.max_hops), source_slots
        )
        non_hub_count = F.bit_count(subtract_mask(F.col("mask"), F.col("routed")))
        return _pivot_views(masks.withColumn("n", non_hub_count), views)

    def by_node(self, views: reach.ViewPredicates, directed: bool = False) -> DataFrame:
        """Pivot profiles by view to ``(node, arriving_0, ...)``, plus ``leaving_*`` if directed."""
        profiles = {"arriving": self.arriving} | (
            {"leaving": self.leaving} if directed else {}
        )
        combined = union_all(
            df.withColumnRenamed("profile", direction)
            for direction, df in profiles.items()
        )
        return combined.groupBy("node").agg(
            *(
                F.expr(f"max(if(view = {i}, {direction}, NULL)) AS {direction}_{i}")
                for direction in profiles
                for i in range(len(views))
            )
        )

    def with_routed(self, df: DataFrame, source_slots: DataFrame) -> DataFrame:
        """Add ``routed``, a bitmask of the sources that reach the node within ``hops`` via a hub.

        ``df`` must have the columns ``(block, node, view, hops)``.
        """
        source_profiles = source_slots.join(self.leaving, "node")
        mask_exprs = (
            f"bit_or(shiftleft(bigint(getbit(profile, {pos})), bit))"
            for pos in self.layout.positions
        )
        source_masks = source_profiles.groupBy("block", "view").agg(
            F.expr(f"array({', '.join(mask_exprs)}) AS holders")
        )
        routed_expr = " | ".join(
            f"(holders[{pos}] & -bigint(getbit(partners, {pos})))"
            for pos in self.layout.positions
        )
        with_profiles = lookup(df, self.arriving, ["node", "view"], "left").withColumn(
            "partners", self.layout.partners(F.col("profile"), F.col("hops"))
        )
        return lookup(with_profiles, source_masks, ["block", "view"], "left").select(
            *df.columns, coalesce_zero(F.expr(routed_expr)).alias("routed")
        )

    def count_through(self, views: reach.ViewPredicates) -> DataFrame:
        """Count the hub-connected pairs that ``count_around`` excludes, for all sources at once.

        Both broadcast tables are aggregated by profile, so their size is bounded.
        """
        profile_counts = self.leaving.groupBy(
            "view", F.col("profile").alias("other")
        ).count()
        reach_by_profile = (
            self.arriving.select("view", "profile")
            .distinct()
            .withColumn(
                "hops", F.explode(F.sequence(F.lit(1), F.lit(self.layout.max_hops)))
            )
            .withColumn(
                "partners", self.layout.partners(F.col("profile"), F.col("hops"))
            )
            .join(F.broadcast(profile_counts), "view")
            .filter(intersects(F.col("partners"), F.col("other")))
            .groupBy("view", "profile", "hops")
            .agg(F.sum("count").alias("n"))
        )
        reach_by_node = self.arriving.join(
            F.broadcast(reach_by_profile), ["view", "profile"]
        )
        return _pivot_views(reach_by_node, views)


def _pivot_views(counts: DataFrame, views: reach.ViewPredicates) -> DataFrame:
    """Reshape ``(node, hops, view, n)`` to ``(node, hops, *view_columns)`` without aggregating."""
    indexed_names = enumerate(reach.view_columns(views))
    view_exprs = (f"if(view = {i}, n, 0) AS {name}" for i, name in indexed_names)
    return counts.selectExpr("node", "hops", *view_exprs)


def with_previous_profile(profiles: DataFrame) -> DataFrame:
    """Add each node's profile from the previous view as ``earlier``, defaulting to 0."""
    previous_profiles = profiles.selectExpr(
        "node", "view + 1 AS view", "profile AS earlier"
    )
    joined = profiles.join(previous_profiles, ["node", "view"], "left")
    return joined.withColumn("earlier", coalesce_zero("earlier"))


def _max_hubs_within_profile_limit(profiles: DataFrame, layout: ProfileLayout) -> int:
    """Return the largest hub count (at least 1) that keeps every view within ``MAX_PROFILES``."""
    if layout.n_hubs == 1:
        return 1
    candidate_masks = [
        layout.entries_of_first(n_hubs) for n_hubs in range(2, layout.n_hubs + 1)
    ]
    profile_exprs = [
        f"{name} & entries" for name in profiles.drop("node", "view").columns
    ]
    distinct_profiles = (
        profiles.withColumn("entries", F.explode(F.lit(candidate_masks)))
        .selectExpr("view", "entries", *profile_exprs)
        .distinct()
    )
    over_limit = (
        distinct_profiles.groupBy("view", "entries")
        .count()
        .filter(F.col("count") > MAX_PROFILES)
    )
    return layout.n_hubs - over_limit.select("entries").distinct().count()


def _masks(
    adjacency: Adjacency,
    source_slots: DataFrame,
    views: reach.ViewPredicates,
    max_hops: int,
) -> DataFrame:
    masks = reach.reachability_masks(adjacency, source_slots, views, max_hops)
    return reach.unpivot_views(masks, views, "mask").filter("mask != 0")


def _build_hub_profiles(
    adjacency: Adjacency,
    hubs: list[int],
    views: reach.ViewPredicates,
    layout: ProfileLayout,
) -> DataFrame:
    """Return ``(node, view, profile)`` for the nodes within ``layout.max_hops`` of a hub."""
    hub_index = F.array_position(F.lit(hubs).cast("array<bigint>"), F.col("node")) - 1
    source_slots = adjacency.nodes.filter(F.col("node").isin(hubs)).select(
        "node", F.lit(0).alias("block"), hub_index.alias("bit")
    )
    zero_hop_masks = source_slots.select(
        "node",
        F.lit(0).alias("hops"),
        F.explode(F.lit(list(range(len(views))))).alias("view"),
        single_bit_mask(F.col("bit")).alias("mask"),
    )
    reach_masks = _masks(
        adjacency.by_shuffle(), source_slots, views, layout.max_hops
    ).drop("block")
    return (
        zero_hop_masks.unionByName(reach_masks)
        .groupBy("node", "view")
        .agg(F.bit_or(layout.entry(F.col("mask"), F.col("hops"))).alias("profile"))
    )
