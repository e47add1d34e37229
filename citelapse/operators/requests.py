"""Batch shortest-path queries for requests ``(request_id, node_a, node_b, as_of_year)``.

Identical requests are deduplicated into one *query*. Each query runs a bidirectional search until
the two frontiers meet, expanding the frontier with the lower fan-out at each step. A frontier that
has reached a hub therefore stays there while the other one advances.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.operators.adjacency import Adjacency
from citelapse.operators.graph import CitationGraph
from citelapse.operators.hop_plot import DEFAULT_MAX_HOPS
from citelapse.operators.pairs import connection_years, distance_in
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize
from citelapse.plans.years import union_all

QUERY_KEYS = ["node_a", "node_b", "as_of_year"]

# Each precomputed hub costs one row per paper. Any further hubs are traversed like other nodes.
SHARED_HUBS = 8


def requested_pair_distances(
    graph: CitationGraph, requests: DataFrame, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Return ``(request_id, status, hops)``, evaluated in the snapshot of each request's year.

    ``status`` is ``invalid`` (a field is null), ``absent`` (a paper is not in the snapshot),
    ``reached`` (within ``max_hops``) or ``unreached``. Only reached pairs have ``hops``.
    """
    adjacency = Adjacency.undirected(graph.links, "since_year")
    distances = _query_distances(adjacency, _distinct_queries(requests), max_hops)
    dated_requests = graph.with_years(requests, "node_a", "node_b", how="left")
    a, b, year = map(F.col, QUERY_KEYS)
    in_snapshot = F.expr(
        "(node_a_year <= as_of_year AND node_b_year <= as_of_year) IS TRUE"
    )
    hops = F.when(in_snapshot & (a == b), 0).otherwise(F.col("hops"))
    status = (
        F.when(a.isNull() | b.isNull() | year.isNull(), "invalid")
        .when(~in_snapshot, "absent")
        .when(hops.isNotNull(), "reached")
        .otherwise("unreached")
    )
    return lookup(dated_requests, distances, QUERY_KEYS, "left").select(
        "request_id", status.alias("status"), hops.alias("hops")
    )


def requested_pair_paths(
    graph: CitationGraph, requests: DataFrame, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Return ``(request_id, path, hops)`` per shortest path within ``max_hops``, e.g. ``1>5>2``."""
    adjacency = Adjacency.undirected(graph.links, "since_year")
    paths = _search(adjacency, _distinct_queries(requests), max_hops, with_paths=True)
    path_str = F.array_join(F.col("path").cast("array<string>"), ">")
    return lookup(requests, paths, QUERY_KEYS).select(
        "request_id", path_str.alias("path"), "hops"
    )


def _distinct_queries(requests: DataFrame) -> DataFrame:
    return requests.select(QUERY_KEYS).dropna().filter("node_a != node_b").distinct()


def _query_distances(
    adjacency: Adjacency, queries: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``(*QUERY_KEYS, hops)``. Distances to top hubs are computed once for all queries."""
    candidates = []
    if hubs := adjacency.hubs.values[:SHARED_HUBS]:
        candidates.append(
            _distances_via_hubs(adjacency.by_shuffle(), hubs, queries, max_hops)
        )
        adjacency = adjacency.isolating(hubs)
    candidates.append(_search(adjacency, queries, max_hops, with_paths=False))
    return union_all(candidates).groupBy(QUERY_KEYS).agg(F.min("hops").alias("hops"))


def _distances_via_hubs(
    adjacency: Adjacency, hubs: Sequence[int], queries: DataFrame, max_hops: int
) -> DataFrame:
    hub_nodes = adjacency.nodes.filter(F.col("node").isin(*hubs))
    hub_pairs = materialize(
        connection_years(adjacency, hub_nodes, max_hops)
    ).withColumnRenamed("a", "hub")
    distance = distance_in(F.col("as_of_year"), max_hops)
    a_to_hub = lookup(
        queries, hub_pairs.withColumnRenamed("b", "node_a"), "node_a"
    ).select(*QUERY_KEYS, "hub", distance.alias("to_hub"))
    return (
        lookup(a_to_hub, hub_pairs.withColumnRenamed("b", "node_b"), ["hub", "node_b"])
        .select(*QUERY_KEYS, (F.col("to_hub") + distance).alias("hops"))
        .filter(F.col("hops") <= max_hops)
    )


def _search(
    adjacency: Adjacency, queries: DataFrame, max_hops: int, with_paths: bool
) -> DataFrame:
    """Run a bidirectional search, returning ``(*QUERY_KEYS, path, hops)`` wherever frontiers meet.

    The state has one row per frontier entry: its ``side`` (0 or 1), its ``node``, the path so far
    in ``trail`` (empty unless ``with_paths`` is set) and the ``fanout`` of expanding it.
    """
    fanouts = adjacency.nodes.select("node", F.col("degree").alias("fanout"))
    endpoints = queries.select(
        *QUERY_KEYS,
        F.posexplode(F.array("node_a", "node_b")).alias("side", "node"),
        F.array().cast("array<bigint>").alias("trail"),
    )
    frontiers = materialize(lookup(endpoints, fanouts, "node"))
    results = []
    for hops in range(1, max_hops + 1):
        active = lookup(frontiers, _choose_sides_to_expand(frontiers), QUERY_KEYS)
        should_expand = F.col("side") == F.col("moving_side")
        expanded = _expand_frontier(active.filter(should_expand), adjacency, with_paths)
        unexpanded = active.filter(~should_expand).drop("moving_side")
        frontiers = materialize(
            unexpanded.unionByName(lookup(expanded, fanouts, "node"))
        )
        results.append(_join_frontiers(frontiers).withColumn("hops", F.lit(hops)))
    return union_all(results)


def _choose_sides_to_expand(frontiers: DataFrame) -> DataFrame:
    """Pick the side with the lower fan-out for each query with disjoint, non-empty frontiers."""

    def sum_fanout(side: int) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("fanout")))

    per_node = frontiers.groupBy(*QUERY_KEYS, "node").agg(
        sum_fanout(0).alias("from_a"), sum_fanout(1).alias("from_b")
    )
    per_query = per_node.groupBy(QUERY_KEYS).agg(
        F.bool_or(F.col("from_a").isNotNull() & F.col("from_b").isNotNull()).alias(
            "met"
        ),
        (F.sum("from_b") < F.sum("from_a")).cast("int").alias("moving_side"),
    )
    return per_query.filter(~F.col("met") & F.col("moving_side").isNotNull()).drop(
        "met"
    )


def _expand_frontier(
    frontier: DataFrame, adjacency: Adjacency, with_paths: bool
) -> DataFrame:
    is_new = ~F.col("own") & ~F.array_contains("trail", F.col("node"))
    messages = adjacency.send(frontier).filter(
        is_new & (F.col("since_year") <= F.col("as_of_year"))
    )
    if with_paths:
        path = F.array_append("trail", F.col("sender"))
        return messages.select(*QUERY_KEYS, "side", "node", path.alias("trail"))
    return messages.select(*QUERY_KEYS, "side", "node", "trail").distinct()


def _join_frontiers(frontiers: DataFrame) -> DataFrame:
    from_a, from_b = (
        frontiers.filter(F.col("side") == side).select(
            *QUERY_KEYS, "node", F.col("trail").alias(name)
        )
        for side, name in enumerate(("head", "tail"))
    )
    path = F.concat("head", F.array("node"), F.reverse("tail"))
    return from_a.join(from_b, [*QUERY_KEYS, "node"]).select(
        *QUERY_KEYS, path.alias("path")
    )
