"""Related papers: pairs that share at least two citing papers or at least two references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.operators.graph import CitationGraph, distinct_citations
from citelapse.plans.skew import HotKeys, lookup
from citelapse.plans.workspace import materialize


def co_citation_pairs(edges: DataFrame) -> DataFrame:
    """Find co-cited papers and the cosine similarity of their sets of citing papers.

    Returns ``(a, b, n_shared, strength)``.
    """
    pairs = overlapping_pairs(distinct_citations(edges).toDF("holder", "item"))
    cosine = F.col("n_shared") / F.sqrt(
        F.col("a_size").cast("double") * F.col("b_size")
    )
    return pairs.select("a", "b", "n_shared", cosine.alias("strength"))


def shared_reference_pairs(graph: CitationGraph) -> DataFrame:
    """Find bibliographically coupled papers and the Jaccard index of their references.

    Returns ``(a, b, n_shared, overlap)``.
    """
    pairs = overlapping_pairs(
        graph.citations.selectExpr("dst AS holder", "src AS item")
    )
    jaccard = F.col("n_shared") / (
        F.col("a_size") + F.col("b_size") - F.col("n_shared")
    )
    return pairs.select("a", "b", "n_shared", jaccard.alias("overlap"))


def overlapping_pairs(memberships: DataFrame) -> DataFrame:
    """Find item pairs ``a < b`` that co-occur in at least two sets.

    Takes distinct ``(holder, item)`` rows, where ``holder`` identifies a set. Returns
    ``(a, b, n_shared, a_size, b_size)``, where a size is the number of sets containing the item.

    A full self-join would be quadratic in the size of the largest sets. Prefix filtering avoids
    this: the smaller of two shared sets cannot be either item's largest, so each item is excluded
    from its largest set during candidate generation, and that set is checked afterwards. No pair is
    lost, the largest set overall generates no candidates, and any other large set only pairs items
    that also belong to a larger one.
    """
    memberships = materialize(memberships)
    set_sizes = memberships.groupBy("holder").agg(F.count("*").alias("n_items"))
    item_stats = (
        lookup(memberships, set_sizes, "holder")
        .groupBy("item")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("n_items", "holder")).alias("top"),
        )
    )
    prefixes = materialize(
        lookup(memberships, item_stats, "item")
        .filter(F.col("holder") != F.col("top.holder"))
        .select("holder", "item", "size", "top")
    )
    hot_keys = HotKeys.find(prefixes.groupBy("holder").count(), "holder", "count")
    left, right = (
        prefixes.toDF("holder", side, f"{side}_size", f"{side}_top") for side in "ab"
    )
    # Only the smaller of the two excluded sets can be shared, so check it for the other item.
    a_is_smaller = F.col("a_top") <= F.col("b_top")
    candidates = (
        hot_keys.split(left, "a")
        .join(hot_keys.repeat(right), hot_keys.join_keys)
        .filter(F.col("a") < F.col("b"))
        .groupBy(
            "a",
            "b",
            "a_size",
            "b_size",
            F.least("a_top", "b_top")["holder"].alias("holder"),
            F.when(a_is_smaller, F.col("b")).otherwise(F.col("a")).alias("item"),
        )
        .count()
    )
    n_shared = F.col("count") + F.coalesce("one_more", F.lit(0))
    return (
        lookup(
            candidates,
            memberships.withColumn("one_more", F.lit(1)),
            ["holder", "item"],
            "left",
        )
        .select("a", "b", n_shared.alias("n_shared"), "a_size", "b_size")
        .filter(F.col("n_shared") >= 2)
    )
