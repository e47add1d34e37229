"""Find the papers that are articulation points (cut vertices) without a depth-first search.

Removing a paper from a spanning tree leaves the subtrees of its children and the rest of the tree.
The non-tree links determine which of these stay connected (based on Tarjan and Vishkin, "An
Efficient Parallel Biconnectivity Algorithm", 1985).

The tree is built breadth first, so each non-tree link joins two subtrees rooted at the same depth.
These *cross links* are lifted from parent to parent until their endpoints meet, and deduplicated
at each level. Each step down or up the tree shuffles only the rows of its own level.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero, count_unordered_pairs
from citelapse.operators.adjacency import CHAIN_SETTINGS, Adjacency
from citelapse.operators.components import components_of
from citelapse.operators.graph import CitationGraph
from citelapse.plans.settings import partitions_for, session_settings
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import (
    materialize_with_cleanup,
    materialize,
    save_table,
    scratch_path,
)
from citelapse.plans.years import union_all

# Above this degree, steps use extra shuffles so that a hub's rows can be split across tasks.
MAX_DEGREE_PER_TASK = 250_000

# A materialized part of a BFS level and its row count.
_Level = tuple[DataFrame, int]


def critical_papers(graph: CitationGraph) -> DataFrame:
    """Return ``(node_id, n_pieces, n_cut_off, lost_pairs)``: the impact of removing each paper.

    ``n_pieces`` counts the components that the rest of the paper's component would split into.
    ``n_cut_off`` counts the papers outside the largest, and ``lost_pairs`` the disconnected pairs.
    """
    pieces = materialize_with_cleanup(
        graph.edges.sparkSession, _pieces_after_removal, graph
    )
    size = F.col("size")
    by_paper = pieces.groupBy(F.col("node").alias("node_id"))
    aggregates = {
        "n_pieces": F.count("*"),
        "n_cut_off": F.sum(size) - F.max(size),
        "lost_pairs": count_unordered_pairs(F.sum(size))
        - F.sum(count_unordered_pairs(size)),
    }
    metrics = by_paper.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return graph.papers.join(metrics, "node_id", "left").select(
        "node_id", *(coalesce_zero(name).alias(name) for name in aggregates)
    )


def _pieces_after_removal(graph: CitationGraph) -> DataFrame:
    """Return ``(node, size)`` for each piece of a node's component left after its removal."""
    with Adjacency.of_distinct(graph.links).by_shuffle().listed() as adjacency:
        forest = _BfsForest(adjacency)
        # The tree rooted at the highest-degree paper usually spans most papers, so connected
        # components are only computed for the rest.
        main_levels = forest.grow(
            adjacency.nodes.orderBy(F.desc("degree"), "node").limit(1)
        )
        visited = forest.links.filter("other = parent").select("node")
        visited = visited.union(main_levels[0][0].select("other"))
        unvisited = materialize(
            adjacency.nodes.select("node").join(visited, "node", "left_anti")
        )
        links = (
            adjacency.send_by_lists(unvisited)
            .selectExpr("sender AS a", "node AS b")
            .filter("a < b")
        )
        members = materialize(components_of(links))
        other_levels = forest.grow(members.filter("node = component_id"))
    levels = [
        list(filter(None, parts)) for parts in zip_longest(main_levels, other_levels)
    ]
    subtree_sizes = materialize(
        _disconnected_subtree_sizes(forest.links, forest.climb(levels))
    )
    totals = (
        union_all(
            [
                adjacency.nodes.select("node"),
                members.select("node", "n_papers"),
                subtree_sizes,
            ]
        )
        .groupBy("node")
        .agg(F.max("n_papers").alias("n_papers"), F.sum("size").alias("n_below"))
    )
    n_papers = F.coalesce("n_papers", F.lit(adjacency.n_nodes - unvisited.count()))
    remainder_sizes = totals.select(
        "node", (n_papers - 1 - coalesce_zero("n_below")).alias("size")
    )
    return subtree_sizes.union(remainder_sizes.filter("size > 0"))


class _BfsForest:
    """Breadth-first trees of a ``listed`` graph, stored level by level."""

    def __init__(self, adjacency: Adjacency):
        self._adjacency = adjacency
        self._spark = adjacency.arcs.sparkSession
        self._has_hub = adjacency.top_degree > MAX_DEGREE_PER_TASK
        self._folder = scratch_path(self._spark, "trees")
        self._n_tables = 0

    @property
    def links(self) -> DataFrame:
        """``(node, other, parent)`` for all levels. ``parent`` is set if ``node`` is deeper."""
        return self._read("links")

    def grow(self, roots: DataFrame) -> list[_Level]:
        """Run BFS from ``roots`` and return their components' ``links`` by depth of ``other``."""
        frontier = materialize(roots.select("node"))
        previous = []
        levels = []
        n_rows = self._adjacency.n_arcs
        while n_rows or not levels:
            with session_settings(
                self._spark, self._settings(self._adjacency.n_arcs // 4)
            ):
                level = self._save(self._links_from(frontier, previous), "links")
                n_rows = level.count()
            levels.append((level, n_rows))
            frontier, previous = level.filter("other = parent").select("node"), [
                frontier
            ]
        return levels

    def climb(self, levels: list[list[_Level]]) -> DataFrame:
        """Aggregate subtree sizes and lift cross links bottom-up, one level at a time.

        Returns ``(a, above_a, size)`` per subtree and ``(a, above_a, b, above_b)`` per cross link.
        """
        tables = [union_all(table for table, _ in parts) for parts in levels]
        child_level = None
        n_rows = 0
        for depth in reversed(range(min(1, len(levels) - 1), len(levels))):
            parents = (
                tables[depth - 1].filter("other = parent").select("node", "parent")
            )
            non_tree_links = tables[depth].filter("NOT other <=> parent")
            cross_links = non_tree_links.selectExpr(
                "coalesce(parent, node) AS a", "other AS b"
            )
            sizes = parents.selectExpr("node AS a", "parent AS above_a", "1L AS size")
            if child_level is not None:
                cross_links = cross_links.union(
                    child_level.filter("above_a != above_b").select(
                        "above_a", "above_b"
                    )
                )
                child_sizes = child_level.filter("b IS NULL").selectExpr(
                    "above_a AS a", "size"
                )
                sizes = union_all([sizes, child_sizes])
            aggregates = F.max("above_a").alias("above_a"), F.sum("size").alias("size")
            level = union_all(
                [
                    self._with_parents(cross_links, parents),
                    sizes.groupBy("a").agg(*aggregates),
                ]
            )
            n_rows += sum(n for _, n in levels[depth - 1] + levels[depth])
            with session_settings(self._spark, self._settings(n_rows)):
                child_level = self._save(level, "climbed")
                n_rows = child_level.count()
        return self._read("climbed")

    def _links_from(self, frontier: DataFrame, previous: list[DataFrame]) -> DataFrame:
        """Return links within the frontier or to new nodes, given the ``previous`` frontier."""
        messages = self._adjacency.send_by_lists(frontier.hint("merge"))
        candidates = union_all(
            [messages.selectExpr("node", "sender AS other", "int(own) AS age")]
            + [nodes.withColumn("age", F.lit(2)) for nodes in previous]
        )
        aggregates = {"known_for": F.max("age"), "least": F.min("other")}
        if self._has_hub:
            agg_cols = (expr.alias(name) for name, expr in aggregates.items())
            candidates = lookup(
                candidates, candidates.groupBy("node").agg(*agg_cols), "node"
            )
        else:
            window = Window.partitionBy("node")
            candidates = candidates.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        return candidates.filter(
            "known_for = 0 OR (known_for = 1 AND node < other)"
        ).selectExpr("node", "other", "if(known_for = 0, least, NULL) AS parent")

    def _with_parents(self, links: DataFrame, parents: DataFrame) -> DataFrame:
        links = links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        join = lookup if self._has_hub else DataFrame.join
        links = (links if self._has_hub else links.repartition("a")).distinct()
        for endpoint in ("a", "b"):
            links = join(
                links,
                parents.toDF(endpoint, f"above_{endpoint}").hint("merge"),
                endpoint,
            )
        return links

    def _settings(self, n_rows: int) -> dict[str, object]:
        return CHAIN_SETTINGS | {
            "spark.sql.adaptive.enabled": self._has_hub,
            "spark.sql.shuffle.partitions": partitions_for(self._spark, n_rows),
        }

    def _save(self, df: DataFrame, kind: str) -> DataFrame:
        self._n_tables += 1
        return save_table(df, f"{self._folder}/{kind}/{self._n_tables}")

    def _read(self, kind: str) -> DataFrame:
        return self._spark.read.parquet(
            f"{self._folder}/{kind}", recursiveFileLookup=True
        )


def _disconnected_subtree_sizes(links: DataFrame, subtree_rows: DataFrame) -> DataFrame:
    """Return ``(node, size)`` per group of linked subtrees attached only through their parent."""
    bypass_nodes = union_all(
        [
            links.filter("other != parent").select("node"),
            subtree_rows.filter("above_a != above_b").selectExpr(
                "explode(array(a, b)) AS node"
            ),
        ]
    )
    subtrees = subtree_rows.filter("b IS NULL").selectExpr(
        "a AS node", "above_a AS parent", "size"
    )
    candidates = materialize(
        subtrees.join(bypass_nodes.distinct(), "node", "left_anti")
    )
    sibling_links = subtree_rows.filter("above_a = above_b").select("a", "b")
    for endpoint in ("a", "b"):
        candidate_flags = candidates.selectExpr(
            f"node AS {endpoint}", f"true AS {endpoint}_hangs"
        )
        sibling_links = lookup(sibling_links, candidate_flags, endpoint, "left")
    sibling_links = materialize(sibling_links.filter("a_hangs OR b_hangs"))
    still_connected = sibling_links.filter(
        "a_hangs IS NULL OR b_hangs IS NULL"
    ).selectExpr("if(a_hangs, a, b) AS node", "true AS held")
    components = components_of(
        sibling_links.filter("a_hangs AND b_hangs").select("a", "b")
    )
    return (
        candidates.join(still_connected.distinct(), "node", "left")
        .join(components, "node", "left")
        .groupBy("parent", F.coalesce("component_id", "node"))
        .agg(F.sum("size").alias("size"), F.count("held").alias("n_held"))
        .filter("n_held = 0")
        .selectExpr("parent AS node", "size")
    )
