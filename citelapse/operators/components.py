"""Connected components by iterative graph contraction.

Each pass labels every node with the first node, in a pseudo-random order, within a few hops, and
merges nodes that share a label. The graph shrinks by at least a constant factor in each pass,
regardless of its diameter, so the number of passes is logarithmic and only the first is large.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero, count_unordered_pairs
from citelapse.operators.adjacency import Adjacency, gather
from citelapse.operators.graph import CitationGraph
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize_with_cleanup, materialize
from citelapse.plans.years import DEFAULT_YEARS, expand_by_year, totals_as_of

HOPS_PER_PASS = 4

# Number of pointer-doubling rounds along each node's earliest link.
DOUBLINGS = 3


def relabel(
    links: DataFrame, labels: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Replace both endpoints of each link with their ``label`` from ``(*within, node, label)``."""
    for endpoint in ("a", "b"):
        relabelled = lookup(
            links, labels.withColumnRenamed("node", endpoint), [*within, endpoint]
        )
        links = relabelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return links


def components_of(links: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return ``(*within, node, component_id, n_papers)`` for the nodes of ``links``.

    ``component_id`` is the component's minimum node id. Each ``within`` group is a separate graph.
    """
    labels = materialize_with_cleanup(
        links.sparkSession, _contract_components, links, within
    )
    components = labels.groupBy(*within, "label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("n_papers")
    )
    return lookup(labels, components, [*within, "label"]).drop("label")


def _contract_components(links: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return ``(*within, node, label)``, with one label per component."""
    pass_labels = []
    for seed in count():
        with Adjacency.undirected(links, within=within) as adjacency:
            if pass_labels and adjacency.n_arcs == 0:
                break
            pass_labels.append(_propagate_labels(adjacency, seed))
        links = relabel(adjacency.links, pass_labels[-1], within).filter("a != b")

    labels = pass_labels.pop()
    for fine_labels in reversed(pass_labels):
        coarse_labels = labels.select(
            *within, F.col("node").alias("label"), F.col("label").alias("top")
        )
        labels = lookup(fine_labels, coarse_labels, [*within, "label"], "left").select(
            *within, "node", F.coalesce("top", "label").alias("label")
        )
    return labels


def _propagate_labels(adjacency: Adjacency, seed: int) -> DataFrame:
    min_label = F.min_by("label", F.xxhash64(F.lit(seed), "label"))
    labels = adjacency.nodes.selectExpr(*adjacency.within, "node", "node AS label")
    return adjacency.advance(
        labels, gather(*adjacency.within, label=min_label), HOPS_PER_PASS
    )


def yearly_components(links: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return ``(year, node, component_id, n_papers)`` for the linked papers of each snapshot."""
    with Adjacency.undirected(links, "since_year") as adjacency:
        return yearly_components_from_adjacency(adjacency, years)


def yearly_components_from_adjacency(
    adjacency: Adjacency, years: Sequence[int]
) -> DataFrame:
    """Compute ``yearly_components`` from an adjacency. All years share the first, largest pass."""
    labels, label_components = _yearly_labels_and_components(adjacency.links, years)
    members = lookup(labels, label_components, "label").filter("linked <= year")
    return members.select("year", "node", "component_id", "n_papers")


def _yearly_labels_and_components(
    links: DataFrame, years: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return each node's label and each label's component by year, for materialized links."""
    labels = materialize_with_cleanup(
        links.sparkSession, _label_by_earliest_link, links
    )
    return labels, materialize_with_cleanup(
        links.sparkSession, _components_of_labels, links, labels, years
    )


def _label_by_earliest_link(links: DataFrame) -> DataFrame:
    """Return ``(node, linked, label)``: a node's first link year and a node reachable since then.

    Each node points along its earliest link, whose other endpoint was linked no later. Following
    these pointers shuffles one row per node, not one per link. When two nodes point at each other,
    the one with the smaller id becomes the root.
    """
    arcs = links.selectExpr("stack(2, a, b, b, a) AS (node, label)", "since_year")
    sort_key = F.expr("shiftleft(bigint(since_year), 8) + (hash(label) & 255)")
    aggregates = F.min("since_year").alias("linked"), F.min_by("label", sort_key).alias(
        "label"
    )
    pointers = arcs.groupBy("node").agg(*aggregates)
    for _ in range(DOUBLINGS):
        pointers = materialize(pointers)
        next_pointers = pointers.selectExpr("node AS label", "label AS next")
        pointers = lookup(pointers, next_pointers, "label").selectExpr(
            "node", "linked", "if(next = node, least(node, label), next) AS label"
        )
    return pointers


def _components_of_labels(
    links: DataFrame, elders: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return ``(year, label, component_id, n_papers)`` for labels with a node as of each year."""
    contracted_links = (
        relabel(links, elders.drop("linked"))
        .filter("a != b")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.min("since_year").alias("since_year"))
    )
    components = components_of(
        expand_by_year(contracted_links, "since_year", years), within=["year"]
    )
    aggregates = F.min("component_id").alias("component_id"), F.sum("n_papers").alias(
        "n_papers"
    )
    singletons = elders.selectExpr(
        "label", "linked", "node AS component_id", "1L AS n_papers"
    )
    cohorts = singletons.groupBy("label", "linked").agg(*aggregates)
    keys = ["year", "label"]
    label_totals = materialize(
        expand_by_year(cohorts, "linked", years)
        .groupBy(keys)
        .agg(*aggregates)
        .join(
            components.selectExpr("year", "node AS label", "component_id AS top"),
            keys,
            "left",
        )
        .withColumn("top", F.coalesce("top", "label"))
    )
    component_totals = label_totals.groupBy("year", "top").agg(*aggregates)
    return lookup(
        label_totals.select(*keys, "top"), component_totals, ["year", "top"]
    ).drop("top")


def connected_components(graph: CitationGraph) -> DataFrame:
    """Return ``(node_id, component_id, n_papers)`` per paper; unlinked papers are singletons."""
    components = components_of(graph.links).withColumnRenamed("node", "node_id")
    return graph.papers.join(components, "node_id", "left").select(
        "node_id",
        F.coalesce("component_id", "node_id").alias("component_id"),
        F.coalesce("n_papers", F.lit(1)).alias("n_papers"),
    )


def components_by_year(
    graph: CitationGraph, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Return ``(year, n_components, n_isolated, largest_size, connected_pairs)``.

    ``connected_pairs`` is the upper bound that the year's hop plot reaches with enough hops.
    """
    size = F.col("n_papers")
    links = materialize(graph.as_of(max(years)).links.select("a", "b", "since_year"))
    _, label_components = _yearly_labels_and_components(links, years)
    component_stats = (
        label_components.select("year", "component_id", "n_papers")
        .distinct()
        .groupBy("year")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum(size).alias("n_linked"),
            F.max(size).alias("largest"),
            F.sum(count_unordered_pairs(size)).alias("n_pairs"),
        )
    )
    n_isolated = size - coalesce_zero("n_linked")
    return (
        totals_as_of(graph.arrivals.drop("node_id"), years)
        .join(F.broadcast(component_stats), "year", "left")
        .select(
            "year",
            (coalesce_zero("n_groups") + n_isolated).alias("n_components"),
            n_isolated.alias("n_isolated"),
            F.coalesce("largest", F.least(size, F.lit(1))).alias("largest_size"),
            coalesce_zero("n_pairs").alias("connected_pairs"),
        )
    )
