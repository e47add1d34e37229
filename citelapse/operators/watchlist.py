"""Graph metrics for a watchlist ``(node_id)`` of papers that an analyst follows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelapse.operators.adjacency import Adjacency, Combine, gather, kept
from citelapse.operators.graph import CitationGraph, distinct_citations
from citelapse.operators.hop_plot import DEFAULT_MAX_HOPS
from citelapse.operators.pairs import node_pairs
from citelapse.operators.reach import assign_bit_slots
from citelapse.operators.traversal import (
    breadth_first,
    neighbourhoods,
    papers_per_seat,
    per_seat,
)
from citelapse.plans.increments import lowering
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize, release
from citelapse.plans.years import DEFAULT_YEARS, totals_as_of, union_all

# Assumed growth factor of the frontier between counts, used to size traversal steps.
FRONTIER_GROWTH = 16


def watched_papers(graph: CitationGraph, watchlist: DataFrame) -> DataFrame:
    """Return ``(node)`` for each watched paper, ignoring entries that are not in the graph."""
    return graph.papers.join(watchlist, "node_id", "left_semi").selectExpr(
        "node_id AS node"
    )


def watchlist_neighbourhoods(
    graph: CitationGraph, watchlist: DataFrame, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Return each watched paper's neighbourhood as ``(watched_id, node_id, hops, n_paths)``."""
    watched = watched_papers(graph, watchlist)
    sources = watched.selectExpr("node AS source", "node", "0 AS hops", "1L AS n_paths")
    neighbours = neighbourhoods(Adjacency.undirected(graph.links), watched, max_hops)
    return sources.unionByName(neighbours).toDF(
        "watched_id", "node_id", "hops", "n_paths"
    )


def watchlist_hop_plots(
    graph: CitationGraph, watchlist: DataFrame, year: int
) -> DataFrame:
    """Count papers at and within each distance as ``(watched_id, hops, n_papers, n_within)``."""
    snapshot = graph.as_of(year)
    slots = assign_bit_slots(watched_papers(snapshot, watchlist))
    with Adjacency.undirected(snapshot.links, "since_year") as adjacency:
        counts = papers_per_seat(
            breadth_first(adjacency, slots.withColumn("year", F.lit(year)))
        )
    running_total = F.sum("n_papers").over(Window.partitionBy("node").orderBy("hops"))
    return counts.join(slots, ["block", "bit"]).select(
        F.col("node").alias("watched_id"),
        "hops",
        "n_papers",
        running_total.alias("n_within"),
    )


def watchlist_pairs(graph: CitationGraph, watchlist: DataFrame, year: int) -> DataFrame:
    """Return ``(a, b, hops, connected_since)`` for all pairs of watched papers.

    ``hops`` is their distance in ``year`` and ``connected_since`` is the first year with any path.
    Both are null if the pair is not connected.
    """
    snapshot = graph.as_of(year)
    slots = assign_bit_slots(watched_papers(snapshot, watchlist))
    with Adjacency.undirected(snapshot.links, "since_year") as adjacency:
        levels = breadth_first(adjacency, slots.withColumn("year", F.lit(year)))
        boundary_links = _build_boundary_links(adjacency, slots)
    with Adjacency.undirected(boundary_links, "since_year") as region_graph:
        arrivals = region_graph.converge(
            _initial_search_state(slots),
            _earliest_arrival_combiner("watched_id"),
            slots.count(),
        )
    distances = (
        per_seat(levels.join(slots, "node", "left_semi").withColumnRenamed("node", "b"))
        .join(slots.withColumnRenamed("node", "a"), ["block", "bit"])
        .select("a", "b", "hops")
    )
    first_years = arrivals.selectExpr(
        "watched_id AS a", "node AS b", "reached AS connected_since"
    )
    connected = distances.join(first_years, ["a", "b"])
    return node_pairs(slots.selectExpr("node AS node_id")).join(
        connected, ["a", "b"], "left"
    )


def _build_boundary_links(adjacency: Adjacency, watched: DataFrame) -> DataFrame:
    """Contract the graph to links ``(a, b, since_year)`` between watched papers.

    Each paper is assigned to the region of a watched paper that reaches it earliest. This preserves
    connectivity per year: all papers on a path are reached by the year the path exists, so the
    boundary links it crosses exist by then too. One search thus covers all years and watched papers.
    """
    combiner = _earliest_arrival_combiner(
        watched_id=F.min_by("watched_id", _arrival_year())
    )
    regions = adjacency.converge(_initial_search_state(watched), combiner)
    links = adjacency.links
    for endpoint in ("a", "b"):
        updates = {
            endpoint: F.col("watched_id"),
            "since_year": F.greatest("since_year", "reached"),
        }
        links = lookup(
            links, regions.withColumnRenamed("node", endpoint), endpoint
        ).withColumns(updates)
        links = links.select("a", "b", "since_year")
    return links.filter("a != b")


def _initial_search_state(watched: DataFrame) -> DataFrame:
    min_year = F.lit(-(2**31)).cast("int").alias("reached")
    return watched.selectExpr("node", "node AS watched_id", "true AS changed").select(
        "*", min_year
    )


def _arrival_year() -> Column:
    return F.when(F.col("own"), F.col("reached")).otherwise(
        F.greatest("reached", "since_year")
    )


def _earliest_arrival_combiner(*by: str, **extra_aggs: Column) -> Combine:
    """Build a combiner that sets ``reached`` to the first year in which a paper is reachable."""
    reached = F.min(_arrival_year())
    changed = ~reached.eqNullSafe(kept("reached"))
    return gather(
        *by, heed=F.col("changed"), reached=reached, changed=changed, **extra_aggs
    )


def nearest_watched_paper(graph: CitationGraph, watchlist: DataFrame) -> DataFrame:
    """Return each paper's nearest watched paper as ``(node_id, watched_id, hops)``.

    Ties are broken by the lowest id.
    """
    combiner = gather(
        heed=F.col("changed"),
        watched_id=F.coalesce(kept("watched_id"), F.min("watched_id")),
        hops=F.coalesce(kept("hops"), F.min("hops") + 1),
        changed=kept("hops").isNull(),
    )
    watched = watched_papers(graph, watchlist).selectExpr(
        "node", "node AS watched_id", "0 AS hops"
    )
    with Adjacency.undirected(graph.links) as adjacency:
        assignments = adjacency.converge(
            watched.withColumn("changed", F.lit(True)), combiner
        )
    nearest = watched.unionByName(assignments.filter(F.col("hops") > 0))
    return graph.papers.select("node_id").join(
        nearest.withColumnRenamed("node", "node_id"), "node_id", "left"
    )


def watchlist_influence(
    graph: CitationGraph, watchlist: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Count direct and transitive citing papers as ``(watched_id, year, n_direct, n_total)``.

    A paper counts towards ``n_total`` from the first year whose snapshot contains a citation path
    from it to the watched work. The work itself may be undated or unknown.
    """
    propagated_year = F.greatest("since_year", "src_year")
    earliest_year = F.min(
        F.when(F.col("own"), F.col("since_year")).otherwise(propagated_year)
    )
    combiner = gather(
        "watched_id",
        heed=F.col("changed"),
        since_year=earliest_year,
        changed=~earliest_year.eqNullSafe(kept("since_year")),
    )
    watched = watchlist.selectExpr("node_id AS watched_id").dropna().distinct()
    citations = graph.as_of(max(years)).with_years(
        distinct_citations(graph.edges), "src"
    )
    with Adjacency.directed(citations, "dst", "src", "src_year") as cited_by:
        arcs = cited_by.arcs.selectExpr(
            "node AS watched_id", "neighbour AS node", "src_year AS since_year"
        )
        direct = lookup(
            arcs.filter("node != watched_id"), watched, "watched_id", "left_semi"
        )
        # Expand only the frontier, and compare its results with the visited set every few steps.
        visited = [materialize(direct.withColumn("changed", F.lit(True)))]
        n_watched = watched.count()
        width = math.ceil(n_watched / FRONTIER_GROWTH)
        while frontier_size := (frontier := visited[-1].filter("changed")).count():
            required_width = math.ceil(
                FRONTIER_GROWTH * frontier_size / cited_by.n_nodes
            )
            width = min(n_watched, max(width, required_width))
            reached = cited_by.advance(
                frontier, combiner, search="watched_id", width=width
            )
            updates = lowering(
                reached, union_all(visited), ["watched_id", "node"], "since_year"
            )
            visited.append(materialize(updates))
            release(reached)
    first_year = F.min("since_year").alias("since_year")
    transitive = union_all(visited).groupBy("watched_id", "node").agg(first_year)
    deltas = union_all(
        [
            watched.withColumn("since_year", F.lit(min(years))),
            direct.withColumn("n_direct", F.lit(1)),
            transitive.filter("node != watched_id").withColumn("n_total", F.lit(1)),
        ]
    )
    totals = totals_as_of(deltas.drop("node"), years, by=["watched_id"])
    return totals.select("watched_id", "year", "n_direct", "n_total")
