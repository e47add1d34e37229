"""Link prediction: find likely missing citations between papers that are two hops apart."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.learning.models import fit_logistic
from citelapse.operators.adjacency import Adjacency
from citelapse.operators.graph import CitationGraph, undirected_links
from citelapse.plans.settings import partitions_for, session_settings
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize_with_cleanup, materialize

# Clip the year-gap feature so that all larger gaps between two papers are treated alike.
YEAR_GAP_CAP = 12

# Lets Spark join on (a, b) without reshuffling inputs that are co-partitioned on a alone.
_COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": False}


def predict_missing_citations(
    graph: CitationGraph, late_citations: DataFrame, labelled_until: int
) -> DataFrame:
    """Score unlinked paper pairs by the probability of a missing link: ``(a, b, n_common, score)``.

    ``late_citations`` are ``(src, dst)`` rows that arrived after the graph was built. They provide
    training labels only for pairs where both papers were published in or before ``labelled_until``.
    All other pairs are scored.
    """
    spark = graph.edges.sparkSession
    is_labelled = F.greatest("a_year", "b_year") <= labelled_until
    late_links = undirected_links(late_citations).select("a", "b", "n_rows")

    def build_candidates() -> DataFrame:
        adjacency = Adjacency.undirected(graph.links)
        (n_paths,) = adjacency.nodes.selectExpr(
            "sum(degree * (degree + 1) DIV 2)"
        ).first()
        n_partitions = partitions_for(spark, n_paths or 0)
        pairs = _two_hop_pairs(graph, adjacency, n_partitions).join(
            late_links.repartition(n_partitions, "a"), ["a", "b"], "left"
        )
        is_cited = F.when(is_labelled, F.col("n_rows").isNotNull())
        return pairs.withColumn("is_cited", is_cited).drop("n_rows")

    with session_settings(spark, _COPARTITION_SETTINGS):
        candidates = materialize_with_cleanup(spark, build_candidates)
    score = fit_logistic(
        candidates.filter(is_labelled), _feature_columns(), F.col("is_cited")
    )
    return candidates.filter(~is_labelled).select(
        "a", "b", "n_common", score.alias("score")
    )


def _two_hop_pairs(
    graph: CitationGraph, adjacency: Adjacency, n_partitions: int
) -> DataFrame:
    """Return the pairs at distance 2, with their degrees, years and common-neighbour features.

    Pairs far outnumber arcs, so endpoint attributes are joined onto the arcs first. The paths are
    then shuffled once, partitioned by ``a`` alone, which co-locates similar rows.
    """
    degrees = adjacency.nodes
    node_attrs = graph.with_years(degrees, "node")
    head_attrs = node_attrs.selectExpr(
        "node", "degree AS b_degree", "node_year AS b_year"
    )
    arcs = materialize(adjacency.with_heads(head_attrs).arcs.drop("degree"))
    first_hops = arcs.filter("node != neighbour").selectExpr(
        "node", "neighbour AS a", "b_degree AS a_degree", "b_year AS a_year"
    )
    first_hops = lookup(first_hops, degrees.toDF("node", "via_degree"), "node")
    return (
        replace(adjacency, arcs=arcs)
        .send(first_hops)
        .withColumnRenamed("node", "b")
        .filter("a < b")
        .select(
            "a", "a_degree", "a_year", "via_degree", "own", "b", "b_degree", "b_year"
        )
        .repartition(n_partitions, "a")
        .groupBy("a", "b", "a_degree", "b_degree", "a_year", "b_year")
        .agg(
            F.bool_or("own").alias("linked"),
            F.count("*").alias("n_common"),
            F.sum(1 / F.col("via_degree")).alias("allocation"),
        )
        .filter(~F.col("linked"))
        .drop("linked")
    )


def _feature_columns() -> list[Column]:
    n_common = F.col("n_common")
    a_degree = F.col("a_degree")
    b_degree = F.col("b_degree")
    a_is_older = F.col("a_year") <= F.col("b_year")
    return [
        F.log(n_common),
        F.log("allocation"),
        n_common / (a_degree + b_degree - n_common),
        F.log(F.when(a_is_older, a_degree).otherwise(b_degree)),
        F.log(F.when(a_is_older, b_degree).otherwise(a_degree)),
        F.least(F.abs(F.col("a_year") - F.col("b_year")), F.lit(YEAR_GAP_CAP)),
    ]
