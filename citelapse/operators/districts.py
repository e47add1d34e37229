"""Unbounded breadth-first search (BFS) on a large graph that exchanges only boundary node state.

The graph is partitioned into *districts*: ranges of consecutive source blocks with few edges to
other districts. In each iteration, a task runs BFS to completion within its district, starting from
the known distances of its ghost nodes (``is_guest``), the neighbours owned by other districts. A
join then propagates the updated distances across district boundaries. Distances never increase, so
all are exact once an iteration leaves them unchanged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.functions.bitsets import WORD_BITS
from citelapse.operators.adjacency import CHAIN_SETTINGS, Adjacency
from citelapse.operators.components import components_of
from citelapse.plans.settings import session_settings
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize, release
from citelapse.plans.years import union_all
from citelapse.sweeps.district import (
    as_row,
    border_levels,
    label_components,
    sum_nearness,
)
from citelapse.sweeps.region import make_region_udf

# Target average arc count per district, and the maximum that a single task may hold.
ARCS_PER_DISTRICT = 250_000
MAX_ARCS_PER_DISTRICT = 4_000_000

WORDS_PER_PASS = 2

_DISTRICT_SCHEMA = """
    district bigint, ids array<bigint>, members array<int>, first_arcs array<int>, heads array<int>
"""
_LABELS_SCHEMA = "district bigint, node bigint, is_guest boolean, label bigint"
_BORDER_SCHEMA = "node bigint, levels binary, n_reached bigint, total bigint"
_CLOSENESS_SCHEMA = "node bigint, m bigint, total double, squares double"

# Use small batches because each district is stored as one large row.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 4,
    "spark.sql.inMemoryColumnarStorage.batchSize": 4,
}


@dataclass(frozen=True)
class Districts:
    """One ``arcs`` row per district, and component ``labels`` for its member and ghost nodes."""

    arcs: DataFrame
    labels: DataFrame
    n_tasks: int

    @classmethod
    def of(cls, graph: Adjacency, source_slots: DataFrame) -> "Districts | None":
        """Partition a ``listed`` undirected graph into districts.

        Returns None if there are no arcs or any district is too large for a single task.
        """
        spark = source_slots.sparkSession
        n_tasks = graph.partitions()
        n_blocks = max(
            1, ARCS_PER_DISTRICT * graph.n_nodes // max(1, WORD_BITS * graph.n_arcs)
        )
        assignments = source_slots.selectExpr("node", f"block DIV {n_blocks} AS run")
        neighbours = graph.with_lists(assignments.hint("merge"))
        grouped = neighbours.selectExpr(
            "run", "node", "neighbour", "0L AS seat"
        ).groupBy("run")
        with session_settings(spark, _settings(n_tasks)):
            sizes = grouped.agg(F.sum(F.size("neighbour")).alias("n"))
            if not 0 < (sizes.agg(F.max("n")).first()[0] or 0) <= MAX_ARCS_PER_DISTRICT:
                return None
            arcs = materialize(
                grouped.applyInArrow(make_region_udf(as_row), _DISTRICT_SCHEMA)
            )
        with session_settings(spark, _settings(n_tasks) | _SMALL_BATCH_SETTINGS):
            labels = materialize(arcs.mapInArrow(label_components, _LABELS_SCHEMA))
        return cls(arcs, labels, n_tasks)

    def components(self) -> DataFrame:
        """Compute connected components by merging per-district labels with ``components_of``."""
        members = self.labels.filter("NOT is_guest").select("node", "label")
        ghost_nodes = self.labels.filter("is_guest").selectExpr("node", "label AS a")
        links = (
            lookup(ghost_nodes, members, "node")
            .selectExpr("a", "label AS b")
            .filter("a != b")
        )
        component_ids = components_of(links).selectExpr("node AS label", "component_id")
        label_counts = materialize(
            members.groupBy("label")
            .count()
            .join(component_ids, "label", "left")
            .withColumn("component_id", F.coalesce("component_id", "label"))
        )
        sizes = label_counts.groupBy("component_id").agg(
            F.sum("count").alias("n_papers")
        )
        node_components = lookup(
            members, lookup(label_counts, sizes, "component_id"), "label"
        )
        return node_components.select("node", "component_id", "n_papers")

    def nearness(
        self, sources: DataFrame, search_ids: range, hop_threshold: int
    ) -> DataFrame:
        """Return partial closeness aggregates ``(node, m, total, squares)`` for ``search_ids``.

        ``sources`` has columns ``(node, search)``. Summed per node, the rows give the number of
        searches that need more than ``hop_threshold`` hops to reach it, and the sums of
        ``1 / distance`` and its square over those searches.
        """
        spark = sources.sparkSession
        batch_size = WORDS_PER_PASS * WORD_BITS
        node_districts = self.labels.filter("NOT is_guest").select("node", "district")
        sources = materialize(sources.join(node_districts, "node"))
        partial_sums = []
        with session_settings(spark, _settings(self.n_tasks)):
            arcs = self.arcs.repartition(self.n_tasks, "district").sortWithinPartitions(
                "district"
            )
            try:
                with session_settings(spark, _SMALL_BATCH_SETTINGS):
                    arcs.persist().count()
                for offset in search_ids[::batch_size]:
                    batch = sources.filter(
                        F.col("search").between(offset, offset + batch_size - 1)
                    )
                    batch = batch.withColumn("search", F.col("search") - offset)
                    partial_sums.append(self._search(arcs, batch, hop_threshold))
            finally:
                arcs.unpersist()
        release(sources)
        return union_all(partial_sums)

    def _search(
        self, arcs: DataFrame, sources: DataFrame, hop_threshold: int
    ) -> DataFrame:
        ghost_nodes = self.labels.filter("is_guest").select("node", "district")

        def map_districts(func: Callable, schema: str, state: DataFrame) -> DataFrame:
            cogrouped = arcs.groupBy("district").cogroup(state.groupBy("district"))
            return materialize(
                cogrouped.applyInArrow(lambda left, right: func(left, right), schema)
            )

        state, border, progress = (
            sources.withColumn("levels", F.lit(None).cast("binary")),
            None,
            [],
        )
        while len(progress) < 2 or progress[-1] != progress[-2]:
            previous = border
            border = map_districts(
                partial(border_levels, WORDS_PER_PASS), _BORDER_SCHEMA, state
            )
            if previous is not None:
                release(previous)
            progress.append(border.agg(F.sum("n_reached"), F.sum("total")).first())
            updates = ghost_nodes.hint("shuffle_hash").join(
                border.select("node", "levels"), "node"
            )
            state = union_all([sources, updates])
        partial_sums = map_districts(
            partial(sum_nearness, WORDS_PER_PASS, hop_threshold),
            _CLOSENESS_SCHEMA,
            state,
        )
        release(border)
        return partial_sums


def _settings(n_tasks: int) -> dict[str, object]:
    return CHAIN_SETTINGS | {"spark.sql.shuffle.partitions": n_tasks}
