"""Exact k-hop reachability counts for each paper, without enumerating pairs.

Source papers are assigned bit slots in blocks of 64, with neighbours grouped together. A row
``(node, block, masks)`` records which sources of a block have reached a node, with one bitmask per
*view* of the graph, such as a yearly snapshot. Each hop ORs the masks of a node's neighbours, so
one join advances 64 searches across all years, and the counts are the numbers of set bits.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.functions.bitsets import WORD_BITS
from citelapse.operators.adjacency import Adjacency, gather, kept, region_columns
from citelapse.plans.workspace import materialize

# One SQL predicate per view, selecting the arcs that belong to it.
ViewPredicates = Sequence[str]

_TIEBREAK_BITS = 20


def assign_bit_slots(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Assign each node a unique bit slot ``(node, block, bit)``, sorted by ``order_by``.

    The sort is range-partitioned, so a large group of equal ``order_by`` values spans many tasks.
    """
    numbered = nodes.orderBy(*order_by, "node").withColumn(
        "seat", F.monotonically_increasing_id()
    )
    block = F.expr(f"seat DIV {WORD_BITS}")
    bit = (F.col("seat") % WORD_BITS).cast("int")
    return materialize(numbered.select("node", block.alias("block"), bit.alias("bit")))


def seat_by_neighbourhood(adjacency: Adjacency) -> DataFrame:
    """Assign bit slots, grouping nodes by the highest-degree node within two hops, then within one.

    Nodes in a group reach nearly the same papers, so the masks are dense and the state stays small.
    """
    tiebreak = F.pmod(F.xxhash64("node"), F.lit(1 << _TIEBREAK_BITS))
    weights = adjacency.nodes.select(
        "node", (F.shiftleft("degree", _TIEBREAK_BITS) + tiebreak).alias("near")
    )
    send = adjacency.send if adjacency.fits_broadcast else adjacency.send_by_lists
    one_hop_anchors = gather(near=F.max("near"))(send(weights))
    anchors = gather(far=F.max("near"), near=kept("near"))(send(one_hop_anchors))
    return assign_bit_slots(anchors, "far", "near")


def view_columns(views: ViewPredicates) -> list[str]:
    """Return the name of the value column for each view."""
    return [f"view_{i}" for i in range(len(views))]


def with_view_bits(
    adjacency: Adjacency, views: ViewPredicates
) -> tuple[Adjacency, ViewPredicates]:
    """Return the graph with a ``views`` bitmask as its only attribute, and matching predicates."""
    if len(views) >= WORD_BITS:
        raise ValueError(f"one search holds at most {WORD_BITS - 1} views")
    bitmask = " + ".join(
        f"if({predicate}, {1 << i}, 0)" for i, predicate in enumerate(views)
    )
    arcs = adjacency.arcs.selectExpr(
        "node", "neighbour", "degree", f"{bitmask} AS views"
    )
    return replace(adjacency, arcs=arcs), [
        f"(views & {1 << i}) != 0" for i in range(len(views))
    ]


def unpivot_views(df: DataFrame, views: ViewPredicates, value_col: str) -> DataFrame:
    """Unpivot the ``view_columns`` into ``value_col`` and ``view``, an index into ``views``."""
    names = view_columns(views)
    return df.select("*", F.posexplode(F.array(*names)).alias("view", value_col)).drop(
        *names
    )


def reachability_masks(
    adjacency: Adjacency, slots: DataFrame, views: ViewPredicates, max_hops: int
) -> DataFrame:
    """Compute bitmasks of the source nodes within ``hops`` (1 or more) of each node.

    Returns ``(block, hops, node, *view_columns)``. A source node's own bit is set in every view.
    """
    names = view_columns(views)
    mask_aggs = {
        name: F.expr(f"bit_or(if(own OR ({predicate}), {name}, 0))")
        for name, predicate in zip(names, views)
    }
    initial_masks = (f"shiftleft(1L, bit) AS {name}" for name in names)
    seeds = slots.selectExpr(*region_columns(slots), "node", "block", *initial_masks)
    return adjacency.explore_levels(
        seeds, "block", gather("block", "hops", **mask_aggs), max_hops
    )


def count_reachable_sources(
    adjacency: Adjacency, slots: DataFrame, views: ViewPredicates, max_hops: int
) -> DataFrame:
    """Compute partial counts that sum to the number of source nodes within ``hops`` of each node.

    Returns ``(node, hops, *view_columns)``. A source node counts itself in every view.
    """
    masks = reachability_masks(adjacency, slots, views, max_hops)
    counts = (f"bit_count({name}) AS {name}" for name in view_columns(views))
    return masks.selectExpr("node", "hops", *counts)
