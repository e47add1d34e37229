"""Hop plots: the number of paper pairs within each hop count, by year.

All counts are exact, and multiple years are computed in a single search (see ``reach``).
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero, count_unordered_pairs
from citelapse.operators import hub_reach, reach
from citelapse.operators.adjacency import Adjacency
from citelapse.operators.batching import Batching
from citelapse.operators.graph import CitationGraph, undirected_links
from citelapse.operators.snapshots import endpoint_nodes
from citelapse.plans.years import (
    DEFAULT_YEARS,
    totals_as_of,
    union_all,
    create_years_df,
)

DEFAULT_MAX_HOPS = 4

# Each year adds a column to the search. More would exceed Spark's code generation limits.
YEARS_PER_SEARCH = 24

SNAPSHOT_PREDICATE = "since_year <= {year}"

FirstHop = Literal["edges", "pairs"]


def hop_columns(max_hops: int, prefix: str = "g") -> list[str]:
    """Return the column names ``<prefix>1`` through ``<prefix><max_hops>``."""
    return [f"{prefix}{hops}" for hops in range(1, max_hops + 1)]


def hop_plot_schema(max_hops: int) -> str:
    """Return the DDL schema string for a hop plot."""
    return ", ".join(
        ["year int", *(f"{name} bigint" for name in hop_columns(max_hops))]
    )


def year_hop_grid(
    spark: SparkSession, years: Sequence[int], max_hops: int
) -> DataFrame:
    """Return one ``(year, hops)`` row for each year and each hop count from 1 to ``max_hops``."""
    hops = F.explode(F.sequence(F.lit(1), F.lit(max_hops)))
    return create_years_df(spark, years).withColumn("hops", hops)


def hop_plot(
    graph: CitationGraph,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
    first_hop: FirstHop = "edges",
    batching: Batching = Batching(),
) -> DataFrame:
    """Return ``(year, g1, g2, ...)``: unordered pair counts within each hop count, per snapshot.

    With ``first_hop="pairs"``, every pair is counted once. With ``"edges"``, the first hop counts
    citation rows, so duplicate and mutual citations increase every column by the same amount.
    """
    if first_hop not in ("edges", "pairs"):
        raise ValueError(f"first_hop must be 'edges' or 'pairs', not {first_hop!r}")
    return _hop_plot_from_links(
        graph.as_of(max(years)).links, years, max_hops, first_hop, batching
    )


def undated_hop_plot(edges: DataFrame, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Return one ``(n_nodes, g1, g2, ...)`` row for undated edges. ``g1`` counts citation rows."""
    links = undirected_links(edges).withColumn("since_year", F.lit(0))
    plot = _hop_plot_from_links(links, [0], max_hops, "edges", Batching())
    node_count = endpoint_nodes(edges).agg(F.count("node_id").alias("n_nodes"))
    columns = ["n_nodes", *hop_columns(max_hops)]
    return union_all([node_count, plot]).agg(
        *(F.sum(name).alias(name) for name in columns)
    )


def directed_hop_plot(
    graph: CitationGraph,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Return ``(year, g1, g2, ...)``: ordered pair counts within each number of directed hops."""
    citations = graph.as_of(max(years)).citations.withColumnsRenamed(
        {"src": "a", "dst": "b"}
    )
    adjacency = Adjacency.of_distinct(citations, "since_year", directed=True)
    return cumulative_hops(
        pairs_by_distance(adjacency, years, max_hops, directed=True), max_hops
    )


def recent_hop_plot(
    graph: CitationGraph,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
    span: int = 5,
) -> DataFrame:
    """Return ``(year, g1, g2, ...)`` for distinct pairs of papers from the last ``span`` years.

    Compare with ``hop_plot`` to see how much the graph's short paths depend on older papers.
    """
    links = graph.as_of(max(years)).links.withColumn(
        "older_end", F.least("a_year", "b_year")
    )
    adjacency = Adjacency.of_distinct(links, "since_year", "older_end")
    is_recent = f"{SNAPSHOT_PREDICATE} AND older_end > {{year}} - {span:d}"
    return cumulative_hops(
        pairs_by_distance(adjacency, years, max_hops, view=is_recent), max_hops
    )


def pairs_by_distance(
    adjacency: Adjacency,
    years: Sequence[int],
    max_hops: int,
    directed: bool = False,
    view: str = SNAPSHOT_PREDICATE,
    batching: Batching = Batching(),
) -> DataFrame:
    """Return ``(year, hops, n_pairs)``: pair counts at each exact distance, including zeros.

    ``view`` is a SQL predicate template that selects the arcs for a given ``{year}``.
    """
    totals = []
    for year_batch in batched(sorted(set(years)), YEARS_PER_SEARCH):
        views = [view.format(year=int(year)) for year in year_batch]
        scoped_batching = batching.within(f"from-{year_batch[0]}")
        counts = _sum_by_hops(
            hub_reach.count_reachable_pairs(
                adjacency, views, max_hops, directed, scoped_batching
            )
        )
        ordered_pairs = F.col("n") - adjacency.n_nodes
        totals.append(
            reach.unpivot_views(counts, views, "n").select(
                F.get(F.lit(list(year_batch)), F.col("view")).alias("year"),
                "hops",
                (ordered_pairs if directed else F.shiftright(ordered_pairs, 1)).alias(
                    "n_within"
                ),
            )
        )
    return cumulative_to_exact_counts(union_all(totals), years, max_hops)


def _sum_by_hops(counts: DataFrame) -> DataFrame:
    view_cols = counts.drop("hops").columns
    return counts.groupBy("hops").agg(*(F.sum(name).alias(name) for name in view_cols))


def cumulative_to_exact_counts(
    cumulative: DataFrame, years: Sequence[int], max_hops: int
) -> DataFrame:
    """Convert ``(year, hops, n_within)`` to ``(year, hops, n_pairs)``, zero-filling any gaps."""
    grid = year_hop_grid(cumulative.sparkSession, years, max_hops)
    count, hops = F.col("n_within"), F.col("hops")
    current_hop_delta = F.struct(hops.alias("hops"), count.alias("n_pairs"))
    next_hop_delta = F.struct((hops + 1).alias("hops"), (-count).alias("n_pairs"))
    deltas = cumulative.select(
        "year", F.inline(F.array(current_hop_delta, next_hop_delta))
    )
    return (
        union_all([grid, deltas.filter(hops <= max_hops)])
        .groupBy("year", "hops")
        .agg(coalesce_zero(F.sum("n_pairs")).alias("n_pairs"))
    )


def count_first_hop_citations(links: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return ``(year, hops, n_pairs)`` for the first hop, counting each link's citation rows."""
    citation_counts = links.select("since_year", F.col("n_rows").alias("n_pairs"))
    return totals_as_of(citation_counts, years).withColumn("hops", F.lit(1))


def cumulative_hops(distances: DataFrame, max_hops: int) -> DataFrame:
    """Pivot per-distance ``(year, hops, n_pairs)`` into cumulative totals ``(year, g1, ...)``."""
    return distances.groupBy("year").agg(
        *(
            coalesce_zero(F.sum(F.when(F.col("hops") <= hops, F.col("n_pairs")))).alias(
                name
            )
            for hops, name in enumerate(hop_columns(max_hops), start=1)
        )
    )


def distance_histogram(
    graph: CitationGraph,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Return ``(year, hops, n_pairs, n_remaining)``: pair counts at and beyond each distance.

    ``n_remaining`` is derived from the paper count, without enumerating those pairs.
    """
    adjacency = Adjacency.of_distinct(graph.as_of(max(years)).links, "since_year")
    paper_counts = totals_as_of(graph.arrivals.drop("node_id"), years)
    n_reached = F.sum("n_pairs").over(Window.partitionBy("year").orderBy("hops"))
    n_remaining = count_unordered_pairs(F.col("n_papers")) - n_reached
    return (
        pairs_by_distance(adjacency, years, max_hops)
        .join(F.broadcast(paper_counts), "year")
        .select("year", "hops", "n_pairs", n_remaining.alias("n_remaining"))
    )


def effective_diameter(
    distances: DataFrame, quantile: float, *extra_aggs: Column
) -> DataFrame:
    """Compute the interpolated distance covering ``quantile`` of the counted pairs, per ``year``.

    ``distances`` is ``(year, hops, n_pairs)``; ``extra_aggs`` are additional per-year aggregates.
    """
    year_window = Window.partitionBy("year")
    with_excess = distances.withColumn(
        "excess",
        F.sum("n_pairs").over(year_window.orderBy("hops"))
        - quantile * F.sum("n_pairs").over(year_window),
    )
    interpolated_hops = F.col("hops") - F.try_divide("excess", "n_pairs")
    diameter = F.min_by(interpolated_hops, F.when(F.col("excess") >= 0, F.col("hops")))
    return with_excess.groupBy("year").agg(
        *extra_aggs, diameter.alias("effective_diameter")
    )


def effective_diameter_by_year(
    graph: CitationGraph,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
    quantile: float = 0.9,
) -> DataFrame:
    """Return ``(year, n_pairs, pair_share, effective_diameter)`` for pairs within ``max_hops``.

    ``pair_share`` is the fraction of all pairs that are included. If it is small, use
    ``pivots.approx_effective_diameter``, which has no hop limit.
    """
    n_pairs = F.sum("n_pairs")
    pair_share = F.try_divide(n_pairs, n_pairs + F.min("n_remaining"))
    histogram = distance_histogram(graph, years, max_hops)
    return effective_diameter(
        histogram, quantile, n_pairs.alias("n_pairs"), pair_share.alias("pair_share")
    )


def paper_reach(graph: CitationGraph, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Return ``(node_id, r1, r2, ...)``: the number of other papers within each hop count."""
    reach_cols = hop_columns(max_hops, "r")
    counts = count_reachable_nodes(Adjacency.undirected(graph.links), max_hops)
    all_papers = union_all(
        [counts.toDF("node_id", "hops", "n"), graph.papers.select("node_id")]
    )
    return all_papers.groupBy("node_id").agg(
        *(
            coalesce_zero(F.sum(F.when(F.col("hops") == hops, F.col("n"))) - 1).alias(
                name
            )
            for hops, name in enumerate(reach_cols, start=1)
        )
    )


def count_reachable_nodes(
    adjacency: Adjacency, max_hops: int, batching: Batching = Batching()
) -> DataFrame:
    """Return partial counts ``(node, hops, n)`` of nodes within ``hops``, including ``node``."""
    counts = hub_reach.count_reachable_pairs(
        adjacency, ["true"], max_hops, batching=batching, by_node=True
    )
    return counts.toDF("node", "hops", "n")


def _hop_plot_from_links(
    links: DataFrame,
    years: Sequence[int],
    max_hops: int,
    first_hop: FirstHop,
    batching: Batching,
) -> DataFrame:
    attributes = ["since_year", "n_rows"] if first_hop == "edges" else ["since_year"]
    adjacency = Adjacency.of_distinct(links, *attributes)
    search_graph = replace(adjacency, arcs=adjacency.arcs.drop("n_rows"))
    distances = pairs_by_distance(search_graph, years, max_hops, batching=batching)
    if first_hop == "edges":
        multi_hop_counts = distances.filter(F.col("hops") > 1)
        distances = count_first_hop_citations(adjacency.links, years).unionByName(
            multi_hop_counts
        )
    return cumulative_hops(distances, max_hops)
