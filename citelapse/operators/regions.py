"""Depth-limited searches from all nodes of a graph that is too large to broadcast.

Nearby source nodes form a *region*. The arcs reachable from a region are fetched once into its
partition, and all its searches then run locally. The search state, which is many times larger than
those arcs, is therefore never shuffled or written.

A search can run within the partition as joins and aggregations (``surroundings``). One that only
needs reachability is cheaper as a ``Sweep`` over the region's arrays.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.functions.bitsets import WORD_BITS
from citelapse.operators.adjacency import CHAIN_SETTINGS, Adjacency, fan_out
from citelapse.plans.settings import session_settings
from citelapse.plans.workspace import materialize, save_table
from citelapse.plans.years import union_all
from citelapse.sweeps.region import ColumnBatches, Region, make_region_udf

SOURCES_PER_TASK = 4096
SWEEP_SOURCES_PER_TASK = 16_384

# If a region reaches more nodes than this, its searches are distributed across tasks instead.
MAX_NODES_PER_REGION = 250_000

# The equivalent limit on the arcs of a sweep, which a task holds in memory.
MAX_ARCS_PER_REGION = 2_000_000

# Lets Spark join on node and region without reshuffling data partitioned only by region.
_COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": False}
_JOIN_KEYS = ["node", "region"]

# Computes a result from a graph and the bit slots ``(node, block, bit)`` of the source nodes.
Search = Callable[[Adjacency, DataFrame], DataFrame]


@dataclass(frozen=True)
class Sweep:
    """A ``Search`` expressed as a function of one region, with its output ``schema``.

    The values in ``heads (node, *values)`` are attached to each incoming arc of their node.
    """

    run: Callable[[Region], ColumnBatches]
    schema: str
    heads: DataFrame | None = None


@dataclass(eq=False, kw_only=True)
class _RegionalAdjacency(Adjacency):
    """A graph traversed like a broadcast one, as each task has the adjacency ``lists`` it needs."""

    lists: DataFrame
    n_tasks: int

    def _dealt_out(self, seeds: DataFrame, search: str) -> DataFrame:
        return seeds.repartition(self.n_tasks, "region")

    def _send_broadcast(self, df: DataFrame) -> DataFrame:
        attributes = self.lists.drop("neighbour", *_JOIN_KEYS).columns
        return fan_out(df.join(self.lists.hint("merge"), _JOIN_KEYS), attributes)


@contextmanager
def surroundings(
    adjacency: Adjacency, seats: DataFrame, max_hops: int
) -> Iterator[tuple[Adjacency, DataFrame]]:
    """Yield the graph and bit slots for traversing ``max_hops`` from ``(node, region, ...)``.

    Seeds must keep the ``region_columns`` of these slots. Materialize the result before the
    context exits.
    """
    with ExitStack() as cleanup:
        regional = (
            None
            if adjacency.fits_broadcast
            else _cache_regional_adjacency(adjacency, seats, max_hops, cleanup)
        )
        if regional is None:
            yield adjacency, seats.drop("region")
        else:
            with session_settings(seats.sparkSession, _COPARTITION_SETTINGS):
                yield regional, seats


def sweep_regions(
    adjacency: Adjacency,
    seats: DataFrame,
    max_hops: int,
    sweep: Sweep,
    search: Search,
    path: str,
) -> DataFrame:
    """Run ``sweep`` per region, falling back to ``search`` if oversized, and save the result."""
    if max_hops < 1:
        raise ValueError("a search needs at least one hop")
    spark = seats.sparkSession
    n_tasks = _choose_task_count(seats, SWEEP_SOURCES_PER_TASK)
    frontier = seats.selectExpr(*_JOIN_KEYS, f"block * {WORD_BITS} + bit AS seat")
    adj_lists, n_arcs = [], Counter()
    with ExitStack() as cleanup, session_settings(spark, _fetch_settings(adjacency)):
        for hops in range(1, max_hops + 1):
            adj_lists.append(_fetch_frontier_lists(adjacency, frontier, n_tasks))
            if hops < max_hops:
                frontier_lists = adj_lists[-1].persist()
                cleanup.callback(frontier_lists.unpersist)
            else:
                # The last frontier is the largest. Left uncached, its shuffle data is freed along
                # with the result.
                frontier_lists = adjacency.with_lists(frontier.hint("merge"))
            sizes = frontier_lists.groupBy("region").agg(F.sum(F.size("neighbour")))
            n_arcs.update(dict(sizes.collect()))
            oversized = [
                region for region, n in n_arcs.items() if n > MAX_ARCS_PER_REGION
            ]
            fits = ~F.col("region").isin(oversized)
            if hops < max_hops:
                frontier = materialize(_next_frontier(adj_lists).filter(fits))
        by_region = union_all(adj_lists).filter(fits).groupBy("region")
        result = by_region.applyInArrow(make_region_udf(sweep.run), sweep.schema)
        if not oversized:
            return save_table(result, path)
        result = materialize(result)
    return save_table(
        result.unionByName(search(adjacency, seats.filter(~fits).drop("region"))), path
    )


def _choose_task_count(seats: DataFrame, sources_per_task: int) -> int:
    cores = seats.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(seats.count() / sources_per_task))


def _fetch_settings(adjacency: Adjacency) -> dict[str, object]:
    return CHAIN_SETTINGS | {"spark.sql.shuffle.partitions": adjacency.partitions()}


def _fetch_frontier_lists(
    adjacency: Adjacency, frontier: DataFrame, n_tasks: int
) -> DataFrame:
    return adjacency.with_lists(frontier.hint("merge")).repartition(n_tasks, "region")


def _cache_regional_adjacency(
    adjacency: Adjacency, seats: DataFrame, max_hops: int, cleanup: ExitStack
) -> _RegionalAdjacency | None:
    """Cache the arcs of the nodes fewer than ``max_hops`` hops from each region.

    Returns ``None`` if a region reaches more than ``MAX_NODES_PER_REGION`` nodes.
    """
    spark = seats.sparkSession
    n_tasks = _choose_task_count(seats, SOURCES_PER_TASK)

    def cache(df: DataFrame) -> DataFrame:
        cleanup.callback(df.unpersist)
        return df.persist()

    frontiers = [seats.select(_JOIN_KEYS)]
    adj_lists = []
    with session_settings(spark, _fetch_settings(adjacency)):
        for _ in range(max_hops - 1):
            adj_lists.append(
                cache(_fetch_frontier_lists(adjacency, frontiers[-1], n_tasks))
            )
            frontiers.append(materialize(_next_frontier(adj_lists)))
            (max_size,) = (
                union_all(frontiers)
                .groupBy("region")
                .count()
                .agg(F.max("count"))
                .first()
            )
            if (max_size or 0) > MAX_NODES_PER_REGION:
                return None
        adj_lists.append(_fetch_frontier_lists(adjacency, frontiers[-1], n_tasks))
        cached = cache(union_all(adj_lists).sortWithinPartitions(_JOIN_KEYS))
    base_args = {
        field.name: getattr(adjacency, field.name) for field in fields(Adjacency)
    }
    return _RegionalAdjacency(
        **base_args | {"fits_broadcast": True}, lists=cached, n_tasks=n_tasks
    )


def _next_frontier(adj_lists: list[DataFrame]) -> DataFrame:
    """Return ``(node, region)`` for the unvisited neighbours in the last of ``adj_lists``."""
    seen = (df.selectExpr(*_JOIN_KEYS, "true AS known") for df in adj_lists)
    reached = adj_lists[-1].selectExpr(
        "explode(neighbour) AS node", "region", "false AS known"
    )
    nodes = (
        union_all([*seen, reached])
        .groupBy(_JOIN_KEYS)
        .agg(F.bool_or("known").alias("known"))
    )
    return nodes.filter("NOT known").select(_JOIN_KEYS)
