"""Hop-by-hop walk expansion from ``a`` to ``b``, for inspecting each iteration of a search.

A row ``(a, b, year, path, hit, n_walks)`` aggregates the walks that share a path in the ``year``
snapshot; ``hit`` is 1 if the last hop reached ``b``. To compute distances and shortest paths in
bulk, use ``requests``, which is far cheaper.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero
from citelapse.operators.graph import CitationGraph
from citelapse.operators.hop_plot import DEFAULT_MAX_HOPS
from citelapse.plans.skew import HotKeys, lookup
from citelapse.plans.workspace import materialize
from citelapse.plans.years import union_all

SEARCH_KEY = ["a", "b", "year"]


@dataclass(frozen=True)
class Moves:
    """Transition table ``(node, neighbour, since_year, n_rows)`` and its earliest year per node.

    Every citation row of a dated paper yields a forward transition, even to a null, an undated id
    or itself. It also yields a reverse transition if the target is a different dated paper.
    """

    table: DataFrame
    exits: DataFrame
    hubs: HotKeys

    @classmethod
    def of(cls, graph: CitationGraph) -> "Moves":
        """Build the transitions for all years of the graph."""
        edge_counts = graph.edges.groupBy("src", "dst").agg(
            F.count("*").alias("n_rows")
        )
        dated_edges = graph.with_years(
            graph.with_years(edge_counts, "src"), "dst", how="left"
        )
        reverse_year = "if(src != dst AND dst_year IS NOT NULL, greatest(src_year, dst_year), NULL)"
        stack_expr = f"stack(2, src, dst, src_year, dst, src, {reverse_year})"
        moves = dated_edges.selectExpr(
            f"{stack_expr} AS (node, neighbour, since_year)", "n_rows"
        )
        table = materialize(moves.dropna(subset="since_year"))
        first_year = F.min("since_year").alias("since_year")
        node_stats = materialize(
            table.groupBy("node").agg(first_year, F.count("*").alias("n"))
        )
        return cls(table, node_stats.drop("n"), HotKeys.find(node_stats, "node", "n"))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, a, b, year)`` with ``a < b``; both are null unless the ids differ."""
    ids_differ = F.col("node_a") != F.col("node_b")
    return requests.select(
        "request_id",
        F.when(ids_differ, F.least("node_a", "node_b")).alias("a"),
        F.when(ids_differ, F.greatest("node_a", "node_b")).alias("b"),
        F.col("as_of_year").alias("year"),
    )


def start_walks(searches: DataFrame) -> DataFrame:
    """Initialize one walk at ``a`` for each ``(a, b, year)``."""
    return searches.selectExpr(
        *SEARCH_KEY, "array(a) AS path", "0 AS hit", "1L AS n_walks"
    )


def extend_walks(walks: DataFrame, moves: Moves, keep_paths: bool = True) -> DataFrame:
    """Extend each walk along every transition from its last node, allowing revisits.

    A walk with no transition is kept once, with a null appended to its path. If ``keep_paths`` is
    false, only the last node is kept, so a search's walks that end at the same node share a row.
    """
    frontier = walks.withColumn("node", F.element_at("path", -1))
    year_filter = "since_year <= year"
    arcs = moves.hubs.split(moves.table, "neighbour")
    extended = (
        moves.hubs.repeat(frontier).join(arcs, moves.hubs.join_keys).filter(year_filter)
    )
    dead_ends = lookup(frontier, moves.exits, "node", "left").filter(
        f"({year_filter}) IS NOT TRUE"
    )
    next_node = F.col("neighbour")
    path = F.array_append("path", next_node) if keep_paths else F.array(next_node)
    return (
        union_all([extended, dead_ends])
        .groupBy(
            *SEARCH_KEY,
            path.alias("path"),
            next_node.eqNullSafe(F.col("b")).cast("int").alias("hit"),
        )
        .agg(F.sum(F.col("n_walks") * F.coalesce("n_rows", F.lit(1))).alias("n_walks"))
    )


def unresolved_walks(walks: DataFrame) -> DataFrame:
    """Return the walks of searches that have not reached their target."""
    resolved = walks.filter(F.col("hit") == 1).select(SEARCH_KEY).distinct()
    return lookup(walks, resolved, SEARCH_KEY, "left_anti")


def walk_search(
    graph: CitationGraph, requests: DataFrame, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Return ``(request_id, hops, n_walks, n_arrived, n_dead)`` for each request and hop.

    A search stops when a walk reaches the target or after ``max_hops`` iterations. A request that
    does not reference two distinct papers in its year's snapshot yields a single row of zeros.
    """
    moves = Moves.of(graph)
    normalized_requests = normalize_requests(requests)
    searches = graph.with_years(
        normalized_requests.select(SEARCH_KEY).distinct(), "a", "b"
    )
    walks = start_walks(searches.filter("greatest(a_year, b_year) <= year"))
    count_exprs = {
        "n_walks": "n_walks",
        "n_arrived": "n_walks * hit",
        "n_dead": "if(path[0] IS NULL, n_walks, 0)",
    }
    agg_exprs = [F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()]
    hop_stats = []
    for hops in range(1, max_hops + 1):
        walks = materialize(
            extend_walks(unresolved_walks(walks), moves, keep_paths=False)
        )
        hop_stats.append(
            walks.groupBy(SEARCH_KEY).agg(F.lit(hops).alias("hops"), *agg_exprs)
        )
    return lookup(normalized_requests, union_all(hop_stats), SEARCH_KEY, "left").select(
        "request_id",
        F.coalesce("hops", F.lit(0)).alias("hops"),
        *(coalesce_zero(name).alias(name) for name in count_exprs),
    )
