"""Adjacency table and the message-passing join shared by all graph traversals.

One traversal step is ``combine(adjacency.send(state))``: a join and a ``groupBy``. Every node has
a self-loop that carries its own row forward. A step therefore reads its state only once, and
several steps can be chained without the query plan doubling in size at each step.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelapse.plans.settings import can_broadcast, partitions_for, session_settings
from citelapse.plans.skew import HOT_KEY_ROWS, HotKeys, cluster, lookup
from citelapse.plans.workspace import materialize, release
from citelapse.plans.years import union_all

STEPS_PER_TABLE = 6

# Shuffle files are retained until their job ends, so cap the total message bytes per job.
BYTES_PER_JOB = 8 << 30
MAX_STEPS_PER_JOB = 64

# Search state can grow to many times the size of a broadcast graph, so keep tasks small.
ARCS_PER_SEARCH_TASK = 16_000

ARCS_PER_LIST = 256

# Below this many arcs, task startup overhead dominates the cost of a step.
MIN_ARCS_TO_PRUNE = 50_000

# In a chain of steps, hubs are salted only if one has at least this share of a partition's arcs.
MIN_HUB_SHARE = 0.25

# Spark settings for chains of identical steps whose partitioning and salting are set up front.
CHAIN_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.constraintPropagation.enabled": False,
    # These two settings let all steps reuse one small generated class.
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
}

# Aggregates the messages from ``Adjacency.send`` into the next state.
Combine = Callable[[DataFrame], DataFrame]


def region_columns(df: DataFrame) -> list[str]:
    """Return the region partitioning column (see ``regions``) as a list, empty if absent."""
    return ["region"] if "region" in df.columns else []


def gather(*by: str, heed: Column | None = None, **state: Column) -> Combine:
    """Build a ``Combine`` that computes the ``state`` aggregates per receiving node and ``by``.

    ``heed`` filters the messages from neighbours. The node's own row is always included.
    """
    aggregates = [value.alias(name) for name, value in state.items()]
    condition = F.lit(True) if heed is None else F.col("own") | heed
    return (
        lambda df: df.filter(condition)
        .groupBy(*region_columns(df), *by, "node")
        .agg(*aggregates)
    )


def kept(col_name: str) -> Column:
    """Return an aggregate for the node's previous value, or null if it is new to the state."""
    return F.expr(f"max(if(own, {col_name}, NULL))")


@dataclass(eq=False)
class Adjacency:
    """A materialized table of arcs ``(node, neighbour, degree, ...)`` with its size and hubs.

    ``degree`` is populated on each node's self-loop. The ``within`` columns identify independent
    graphs in the same table, such as one per year. Use an adjacency in a ``with`` block if you
    call ``advance`` or ``converge``, which cache it.
    """

    arcs: DataFrame
    n_arcs: int
    n_nodes: int
    hubs: HotKeys
    fits_broadcast: bool
    within: Sequence[str] = ()
    top_degree: int = 0

    @classmethod
    def undirected(
        cls, links: DataFrame, *attributes: str, within: Sequence[str] = ()
    ) -> "Adjacency":
        """Build arcs both ways for links ``(a, b)``. Duplicates keep each attribute's minimum."""
        arcs = [("a", "b", 0), ("b", "a", 0), ("a", "a", 1), ("b", "b", 1)]
        return cls._store(links, arcs, attributes, within)

    @classmethod
    def directed(
        cls,
        edges: DataFrame,
        src: str,
        dst: str,
        *attributes: str,
        within: Sequence[str] = (),
    ) -> "Adjacency":
        """Build arcs from ``src`` to ``dst``; ``degree`` counts a node's outgoing input rows."""
        arcs = [(src, dst, 0), (src, src, 1), (dst, dst, 0)]
        return cls._store(edges, arcs, attributes, within)

    @classmethod
    def of_distinct(
        cls, links: DataFrame, *attributes: str, directed: bool = False
    ) -> "Adjacency":
        """Build an adjacency from distinct, loop-free links; ``a`` to ``b`` only if ``directed``.

        Arcs need no deduplication, so they are not shuffled, and each link is stored only once.
        """
        links = materialize(links.select("a", "b", *attributes))
        endpoints_expr = f"stack(2, a, 1, b, {int(not directed)}) AS (node, degree)"
        nodes = materialize(
            links.selectExpr(endpoints_expr, *attributes)
            .groupBy("node")
            .agg(
                F.sum("degree").alias("degree"),
                *(F.min(name).alias(name) for name in attributes),
            )
        )
        arcs = nodes.selectExpr("node", "node AS neighbour", "degree", *attributes)
        for src, dst in [("a", "b")] if directed else [("a", "b"), ("b", "a")]:
            arcs = arcs.union(links.selectExpr(src, dst, "0L", *attributes))
        return cls._measured(arcs, ())

    @classmethod
    def _store(
        cls,
        df: DataFrame,
        arcs_per_row: list[tuple[str, str, int]],
        attributes: Sequence[str],
        within: Sequence[str],
    ) -> "Adjacency":
        values = ", ".join(
            f"{src}, {dst}, {degree}" for src, dst, degree in arcs_per_row
        )
        stack_expr = (
            f"stack({len(arcs_per_row)}, {values}) AS (node, neighbour, degree)"
        )
        arcs = materialize(
            df.selectExpr(stack_expr, *within, *attributes)
            .groupBy(*within, "node", "neighbour")
            .agg(
                F.sum("degree").alias("degree"),
                *(F.min(name).alias(name) for name in attributes),
            )
        )
        return cls._measured(arcs, within)

    @classmethod
    def _measured(cls, arcs: DataFrame, within: Sequence[str]) -> "Adjacency":
        stats = arcs.selectExpr("count(*)", "count_if(node = neighbour)", "max(degree)")
        n_arcs, n_nodes, max_degree = stats.first()
        has_hubs = n_arcs > 0 and max_degree >= HOT_KEY_ROWS
        hubs = HotKeys.find(arcs, "node", "degree") if has_hubs else HotKeys("node")
        fits_broadcast = can_broadcast(arcs.sparkSession, n_arcs)
        return cls(arcs, n_arcs, n_nodes, hubs, fits_broadcast, within, max_degree or 0)

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *_) -> None:
        self._unpin()

    @property
    def nodes(self) -> DataFrame:
        """One row per ``node``, with its ``degree`` and each attribute's minimum over its arcs."""
        return self.arcs.filter("node = neighbour").drop("neighbour")

    @property
    def links(self) -> DataFrame:
        """One row per link of an undirected adjacency, as ``a < b`` with its attributes."""
        forward_arcs = self.arcs.filter("node < neighbour").drop("degree")
        return forward_arcs.withColumnsRenamed({"node": "a", "neighbour": "b"})

    def isolating(self, nodes: Sequence[int]) -> "Adjacency":
        """Return the graph without arcs to or from a small set of nodes, keeping self-loops."""
        node = F.col("node")
        neighbour = F.col("neighbour")
        arcs = self.arcs.filter(
            (node == neighbour) | ~(node.isin(*nodes) | neighbour.isin(*nodes))
        )
        hubs = HotKeys(
            "node", tuple(hub for hub in self.hubs.values if hub not in nodes)
        )
        return replace(self, arcs=arcs, hubs=hubs)

    def reversed(self) -> "Adjacency":
        """Return a directed graph with every arc reversed."""
        attributes = self.arcs.drop("node", "neighbour", "degree", *self.within).columns
        arcs = self.arcs.filter("node != neighbour").withColumnsRenamed(
            {"neighbour": "tail", "node": "head"}
        )
        return self.directed(arcs, "tail", "head", *attributes, within=self.within)

    def with_heads(self, dst_attributes: DataFrame) -> "Adjacency":
        """Return the graph with ``(node, *values)`` left-joined on each arc's destination."""
        values = dst_attributes.withColumnRenamed("node", "neighbour")
        return replace(self, arcs=lookup(self.arcs, values, "neighbour", "left"))

    @contextmanager
    def listed(self, dst_attributes: DataFrame | None = None) -> Iterator["Adjacency"]:
        """Yield the graph with cached adjacency lists, so repeated searches do not reshuffle it.

        The lists include ``dst_attributes``, as in ``with_heads``. A broadcast graph is yielded
        unchanged.
        """
        if self.fits_broadcast:
            yield self
            return
        graph = replace(self)
        enriched = self if dst_attributes is None else self.with_heads(dst_attributes)
        partitioned = enriched._salted.drop("degree").repartition(
            self.partitions(), *self._keys
        )
        with session_settings(self._spark, CHAIN_SETTINGS):
            graph._lists = (
                self._in_lists(partitioned).sortWithinPartitions(self._keys).persist()
            )
        try:
            yield graph
        finally:
            graph._lists.unpersist()

    def with_lists(self, df: DataFrame) -> DataFrame:
        """Join each row to its node's arcs as parallel arrays. Long lists span several rows."""
        return self.hubs.repeat(df).join(self._lists, self._keys).drop("salt")

    def send_by_lists(self, df: DataFrame) -> DataFrame:
        """Send messages like ``send``, but over a ``listed`` graph without shuffling its arcs."""
        return fan_out(
            self.with_lists(df), self._lists.drop("neighbour", *self._keys).columns
        )

    def by_shuffle(self) -> "Adjacency":
        """Return the graph with broadcast off, for a few searches that each cover much of it."""
        return replace(self, fits_broadcast=False)

    def send(self, df: DataFrame) -> DataFrame:
        """Send each row as a message from its ``node`` to that node's neighbours and to itself.

        In the result ``node`` is the receiver, ``sender`` is the source node, and ``own`` is true
        if they are the same. The arc's attributes are added. Hubs are salted.
        """
        return self._send_salted(df, self._salted)

    def explore(
        self, seeds: DataFrame, search: str, steps: Sequence[Combine]
    ) -> DataFrame:
        """Return the state after running ``steps`` for independent searches keyed by ``search``.

        A graph known to be small is broadcast and the state is partitioned by search, so that no
        step shuffles. Otherwise each step uses a shuffle join, with state materialized in between.
        """
        if not steps:
            raise ValueError("a search needs at least one hop")
        if self.fits_broadcast:
            state = self._dealt_out(seeds, search)
            for combine in steps:
                state = combine(self._send_broadcast(state))
            return state
        state = steps[0](self._send_by_search(seeds, search))
        materialized = None
        for combine in steps[1:]:
            previous = materialized
            materialized = materialize(state)
            if previous is not None:
                release(previous)
            state = combine(self._send_by_search(materialized, search))
        return state

    def explore_levels(
        self, seeds: DataFrame, search: str, combine: Combine, max_hops: int
    ) -> DataFrame:
        """Like ``explore``, but return every step's state; ``combine`` must group by ``hops``."""
        if max_hops < 1:
            raise ValueError("a search needs at least one hop")
        state = seeds.withColumn("hops", F.lit(1))
        if self.fits_broadcast:
            # Build one plan: each step advances a copy of the latest level and retains all levels.
            state = combine(self._send_broadcast(self._dealt_out(state, search)))
            for hops in range(2, max_hops + 1):
                copies = F.expr(
                    f"explode(if(hops = {hops - 1}, array(hops, {hops}), array(hops)))"
                )
                messages = self._send_broadcast(state.withColumn("hops", copies))
                state = combine(messages.filter(f"own OR hops = {hops}"))
            return state
        levels = []
        for hops in range(2, max_hops + 1):
            levels.append(materialize(combine(self._send_by_search(state, search))))
            state = levels[-1].withColumn("hops", F.lit(hops))
        return union_all([*levels, combine(self._send_by_search(state, search))])

    def advance(
        self,
        state: DataFrame,
        combine: Combine,
        n_steps: int = STEPS_PER_TABLE,
        search: str | None = None,
        width: int = 1,
    ) -> DataFrame:
        """Run ``n_steps`` steps in as few jobs as disk space allows and materialize the result.

        The arcs are cached, partitioned and sorted, so only the state is shuffled. Passing the
        ``search`` key of independent searches enables the broadcast path of ``explore``.
        ``width`` is the maximum number of state rows per node, such as one per year.
        """
        n_partitions = self.partitions(width)
        settings = CHAIN_SETTINGS | {"spark.sql.shuffle.partitions": n_partitions}
        with session_settings(self._spark, settings):
            if search and self.fits_broadcast:
                return materialize(self.explore(state, search, [combine] * n_steps))
            arcs, previous = self._pin(n_partitions).hint("merge"), None
            graph = self._in_partitions(n_partitions)
            for job_steps in batched(
                range(n_steps), self.steps_per_job(len(state.columns), width)
            ):
                for _ in job_steps:
                    messages = graph._send_salted(state, arcs)
                    if not graph.hubs.values:
                        # Without hubs, map-side aggregation would combine few messages.
                        # Repartitioning lets the aggregate and the next join share one shuffle.
                        messages = messages.repartition(
                            n_partitions, "node", *self.within
                        )
                    state = combine(messages)
                state = materialize(state)
                if previous is not None:
                    release(previous)
                previous = state
            return state

    def converge(self, state: DataFrame, combine: Combine, width: int = 1) -> DataFrame:
        """Iterate until no state row is ``changed``, a column that ``combine`` must produce."""
        state = self.advance(state, combine, width=width)
        while not state.filter("changed").isEmpty():
            previous = state
            state = self.advance(state, combine, width=width)
            release(previous)
        return state.drop("changed")

    def settle(
        self, state: DataFrame, combine: Combine, n_active: int | None = None
    ) -> DataFrame:
        """Like ``converge``, for a directed graph where a node that is not ``changed`` is final.

        Whenever half of the ``n_active`` nodes have become final, their incoming arcs are pruned,
        so a few long paths do not force every arc to be reprocessed. A node that receives no
        messages from other nodes must keep its values.
        """
        n_initial = n_active or self.n_nodes
        keys = [*self.within, "node"]
        state = self.advance(state, combine)
        while n_active := state.filter("changed").count():
            if 2 * n_active <= n_initial and self.n_arcs >= MIN_ARCS_TO_PRUNE:
                self._unpin()
                with self._leading_to(state.filter("changed")) as pruned:
                    converged = pruned.settle(
                        state.join(pruned.nodes, keys, "left_semi"), combine, n_active
                    )
                return (
                    state.join(pruned.nodes, keys, "left_anti")
                    .drop("changed")
                    .unionByName(converged)
                )
            previous = state
            state = self.advance(state, combine)
            release(previous)
        return state.drop("changed")

    def partitions(self, width: int = 1) -> int:
        """Return the partition count for a step that sends ``width`` messages along every arc."""
        return partitions_for(self._spark, self.n_arcs * width)

    def steps_per_job(self, n_columns: int, width: int = 1) -> int:
        """Return how many steps fit in one job if each sends ``width`` state rows per arc."""
        step_bytes = self.n_arcs * width * 8 * (n_columns + 2)
        return max(1, min(MAX_STEPS_PER_JOB, BYTES_PER_JOB // max(1, step_bytes)))

    @property
    def _spark(self) -> SparkSession:
        return self.arcs.sparkSession

    @property
    def _keys(self) -> list[str]:
        return [*self.hubs.join_keys, *self.within]

    @property
    def _salted(self) -> DataFrame:
        return self.hubs.split(self.arcs, "neighbour")

    @cached_property
    def _pinned(self) -> dict[int, DataFrame]:
        """The cached arcs, if any, keyed by partition count."""
        return {}

    def _leading_to(self, nodes: DataFrame) -> "Adjacency":
        attributes = self.arcs.drop("node", "neighbour", "degree", *self.within).columns
        arcs = self.arcs.filter("node != neighbour").withColumnsRenamed(
            {"node": "tail", "neighbour": "head"}
        )
        dst_nodes = nodes.selectExpr(*self.within, "node AS head")
        incoming_arcs = lookup(arcs, dst_nodes, [*self.within, "head"], "left_semi")
        return self.directed(
            incoming_arcs, "tail", "head", *attributes, within=self.within
        )

    def _in_partitions(self, n_partitions: int) -> "Adjacency":
        """Return the graph, unsalted if its skew is too small to justify the extra shuffles."""
        if self.top_degree * n_partitions >= MIN_HUB_SHARE * self.n_arcs:
            return self
        return replace(self, hubs=HotKeys("node"))

    def _pin(self, n_partitions: int) -> DataFrame:
        if n_partitions not in self._pinned:
            self._unpin()
            graph = self._in_partitions(n_partitions)
            partitioned = graph._salted.repartition(n_partitions, *graph._keys)
            self._pinned[n_partitions] = partitioned.sortWithinPartitions(
                graph._keys
            ).persist()
        return self._pinned[n_partitions]

    def _unpin(self) -> None:
        while self._pinned:
            self._pinned.popitem()[1].unpersist()

    @cached_property
    def _lists(self) -> DataFrame:
        return materialize(self._in_lists(self._salted))

    def _in_lists(self, salted_arcs: DataFrame) -> DataFrame:
        """Collect each node's arcs into rows of parallel arrays of bounded length."""
        fields = salted_arcs.drop(*self._keys).columns
        position = F.row_number().over(
            Window.partitionBy(self._keys).orderBy("neighbour")
        )
        return (
            salted_arcs.withColumn("chunk", F.floor(position / ARCS_PER_LIST))
            .groupBy(*self._keys, "chunk")
            .agg(F.collect_list(F.struct(fields)).alias("arcs"))
            .selectExpr(*self._keys, *(f"arcs.{field} AS {field}" for field in fields))
        )

    def _dealt_out(self, seeds: DataFrame, search: str) -> DataFrame:
        cores = self._spark.sparkContext.defaultParallelism
        return seeds.repartition(
            max(cores, math.ceil(self.n_arcs / ARCS_PER_SEARCH_TASK)), search
        )

    def _send_salted(self, df: DataFrame, salted_arcs: DataFrame) -> DataFrame:
        return _project_messages(
            self.hubs.repeat(df).join(salted_arcs, self._keys), self.hubs.join_keys
        )

    def _send_broadcast(self, df: DataFrame) -> DataFrame:
        return _project_messages(
            df.join(F.broadcast(self.arcs), ["node", *self.within]), ["node"]
        )

    def _send_by_search(self, df: DataFrame, search: str) -> DataFrame:
        """Like ``send``, but co-locate each search's rows before exploding the adjacency lists.

        Most messages are then aggregated map-side instead of being shuffled individually.
        """
        attributes = self._lists.drop("neighbour", *self._keys).columns
        return fan_out(cluster(self.with_lists(df), search), attributes)


def fan_out(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Explode rows already joined to their adjacency lists into ``Adjacency.send`` messages."""
    arcs = df.selectExpr(
        "* EXCEPT (neighbour)", "posexplode(neighbour) AS (arc, neighbour)"
    )
    arc_attributes = {name: F.expr(f"{name}[arc]") for name in attributes}
    return _project_messages(arcs.withColumns(arc_attributes), ["node", "arc"])


def _project_messages(joined: DataFrame, drop_cols: list[str]) -> DataFrame:
    routing_exprs = ["neighbour AS node", "node AS sender", "node = neighbour AS own"]
    return joined.selectExpr(
        *routing_exprs, f"* EXCEPT (neighbour, {', '.join(drop_cols)})"
    )
