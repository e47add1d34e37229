"""Locality-aware bit slot assignment for large graphs, so slot ranges have few external links.

A region fetches the arcs of all nearby nodes. The more closely its boundary follows sparse cuts of
the graph, the fewer arcs are fetched by multiple regions. Slot assignment never affects results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.operators.adjacency import CHAIN_SETTINGS, Adjacency, gather, kept
from citelapse.operators.components import relabel
from citelapse.operators.reach import seat_by_neighbourhood, assign_bit_slots
from citelapse.plans.settings import session_settings
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize

MIN_NODES_TO_CLUSTER = 20_000

_TIE_BITS = 28


def seat_by_cluster(graph: Adjacency) -> DataFrame:
    """Assign ``(node, block, bit)`` in a ``listed`` graph, keeping densely linked nodes adjacent."""
    if graph.fits_broadcast or graph.n_nodes < MIN_NODES_TO_CLUSTER:
        return seat_by_neighbourhood(graph)
    nodes, links = _group_by_anchor(graph)
    clusters = _cluster_by_heaviest_links(links)
    parent_clusters = _cluster_by_heaviest_links(relabel(links, clusters)).toDF(
        "cluster", "field"
    )
    hierarchy = lookup(
        clusters.toDF("anchor", "cluster"), parent_clusters, "cluster", "left"
    )
    return assign_bit_slots(
        lookup(nodes, hierarchy, "anchor", "left"), "field", "cluster", "anchor"
    )


def _group_by_anchor(graph: Adjacency) -> tuple[DataFrame, DataFrame]:
    """Coarsen the graph by assigning each node to a high-degree anchor within two hops.

    Returns the ``(node, anchor)`` assignments and the ``(a, b, weight)`` links between anchors.
    """
    tiebreak = F.pmod(F.xxhash64("node"), F.lit(1 << _TIE_BITS))
    nodes = graph.nodes.select(
        "node", (F.shiftleft("degree", _TIE_BITS) + tiebreak).alias("anchor")
    )
    settings = CHAIN_SETTINGS | {"spark.sql.shuffle.partitions": graph.partitions()}
    # A low-degree node rarely has the highest degree within two hops, so it skips the first hop.
    is_high_degree = F.col("anchor") >= _median_degree(graph) << _TIE_BITS
    with session_settings(nodes.sparkSession, settings):
        for message_filter in (is_high_degree, None):
            messages = graph.send_by_lists(nodes.hint("merge"))
            nodes = gather(heed=message_filter, anchor=F.max("anchor"))(messages)
        nodes = materialize(nodes)
        # The weights are symmetrized later, so each link only needs traversing in one direction.
        received = (
            graph.send_by_lists(nodes.hint("merge"))
            .filter("sender <= node")
            .repartition("node")
        )
        anchors = gather(
            a=kept("anchor"), others=F.array(F.min("anchor"), F.max("anchor"))
        )(received)
        links = anchors.selectExpr("a", "explode(others) AS b").filter("a != b")
        return nodes, materialize(
            links.groupBy("a", "b").agg(F.count("*").alias("weight"))
        )


def _median_degree(graph: Adjacency) -> int:
    """Return the median source-node degree over all arcs (the degree-weighted median)."""
    (median,) = graph.nodes.agg(F.percentile("degree", 0.5, F.col("degree"))).first()
    return int(median or 0)


def _cluster_by_heaviest_links(links: DataFrame) -> DataFrame:
    """Return ``(node, label)`` by pointer jumping along the heaviest ``(a, b, weight)`` links."""
    arcs = links.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (node, label)", "weight"
    )
    weights = arcs.groupBy("node", "label").agg(F.sum("weight").alias("weight"))
    sort_key = F.expr("shiftleft(weight, 16) + (hash(node ^ label) & 65535)")
    pointers = materialize(
        weights.groupBy("node").agg(F.max_by("label", sort_key).alias("label"))
    )
    for _ in range(2):
        pointers = lookup(pointers, pointers.toDF("label", "next"), "label").selectExpr(
            "node", "if(next = node, least(node, label), next) AS label"
        )
    return materialize(pointers)
