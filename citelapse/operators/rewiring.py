"""Degree-preserving rewiring: a null model with the original graph's growth and citation counts.

Each round randomly pairs citations with the same source and target years, and each pair swaps its
targets. A swap is rejected if one of its old or new edges conflicts with an edge of another pair.
This rule is symmetric under reversal, so the samples converge to the uniform distribution.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelapse.operators.adjacency import CHAIN_SETTINGS
from citelapse.operators.graph import CitationGraph
from citelapse.plans.settings import partitions_for, session_settings
from citelapse.plans.skew import HOT_KEY_ROWS, lookup
from citelapse.plans.workspace import materialize_with_cleanup, materialize, release

MIN_ROUNDS = 6

# Convergence threshold: continue while the rewired fraction of citations grows by more than this.
SETTLED_SHARE = 0.0005

# Citations are paired within random groups of about this size, so that no task holds a whole year.
GROUP_SIZE = 256

# One in this many pairs skips its swap. Otherwise, the only two citations between a pair of years
# would swap in every round.
RESTING = 16

# A round reads its shuffle twice, so the query plan doubles with each unmaterialized round.
ROUNDS_PER_TABLE = 3

_YEARS = ["src_year", "dst_year"]

# With ``n_groups`` among the keys, both consumers of a round's shuffle need the same columns.
_GROUP = [*_YEARS, "n_groups", "group"]

# Buckets for the number of other citations with the same source and target year (``rivals``).
_NONE, _FEW, _MANY = range(3)

# Lets Spark join on group and pair without reshuffling data partitioned only by group.
_SETTINGS = CHAIN_SETTINGS | {"spark.sql.requireAllClusterKeysForCoPartition": False}


def shuffled_citations(graph: CitationGraph, seed: int) -> DataFrame:
    """Return randomly rewired ``(src, dst)`` edges without duplicates or self-citations.

    Preserves each paper's in-degree and out-degree per year. The result is deterministic for a
    given graph and seed.
    """
    spark = graph.edges.sparkSession
    checkpoint = materialize_with_cleanup(spark, _prepare_citations, graph)
    citations = checkpoint.withColumn("real", F.col("dst"))
    n_citations = n_unchanged = checkpoint.count()
    # A round sorts each citation twice, plus up to two candidate edges per citation.
    n_partitions = partitions_for(spark, 4 * n_citations)
    n_rounds = 0
    while True:
        for _ in range(max(1, min(ROUNDS_PER_TABLE, MIN_ROUNDS - 1 - n_rounds))):
            n_rounds += 1
            random_key = F.xxhash64(F.lit(seed), F.lit(n_rounds), "src", "real")
            citations = _run_swap_round(citations, random_key, n_partitions)
        with session_settings(spark, _SETTINGS):
            citations = materialize(citations)
        release(checkpoint)
        checkpoint = citations
        prev_unchanged = n_unchanged
        n_unchanged = citations.filter("dst = real").count()
        if (
            n_rounds >= MIN_ROUNDS
            and prev_unchanged - n_unchanged <= SETTLED_SHARE * n_citations
        ):
            return citations.select("src", "dst")


def _prepare_citations(graph: CitationGraph) -> DataFrame:
    """Return ``(*_YEARS, n_groups, rivals, src, dst)``, in an order that compresses well.

    ``rivals`` buckets the number of citations with the same source paper and target year. Only
    these can produce duplicate edges, and swaps never change which citations they are.
    """
    original = materialize(graph.citations.drop("since_year"))
    conflict_keys = ["src", "dst_year"]
    groups = original.groupBy(_YEARS).agg(
        F.ceil(F.count("*") / GROUP_SIZE).alias("n_groups")
    )
    counts = original.groupBy(conflict_keys).count().filter("count > 1")
    n = F.col("count")
    bucket = (
        F.when(n >= HOT_KEY_ROWS, _MANY)
        .when(n > 1, _FEW)
        .otherwise(_NONE)
        .alias("rivals")
    )
    enriched = lookup(
        lookup(original, counts, conflict_keys, "left"), materialize(groups), _YEARS
    )
    return enriched.select(*_YEARS, "n_groups", bucket, "src", "dst")


def _run_swap_round(citations: DataFrame, lot: Column, n_partitions: int) -> DataFrame:
    """Run one round of edge swaps, grouping and pairing citations by the random key ``lot``.

    Citations are shuffled once, by group, and rejected swaps are joined into those partitions.
    """
    group = F.pmod(lot, "n_groups")
    window = Window.partitionBy(_GROUP).orderBy("lot", "src", "real")
    edge = F.struct("dst", "lot")
    pos = F.row_number().over(window)
    partner = F.when(pos % 2 == 1, F.lead(edge).over(window)).otherwise(
        F.lag(edge).over(window)
    )
    should_swap = (
        F.xxhash64(F.col("lot").bitwiseXOR(F.col("partner.lot"))) % RESTING != 0
    )
    proposals = (
        citations.repartition(n_partitions, *_GROUP[:-1], group)
        .withColumns({"lot": lot, "group": group})
        .withColumns({"partner": partner, "pair": F.shiftright(pos + 1, 1)})
        .withColumn("offered", F.when(should_swap, F.col("partner.dst")))
    )
    rejected = _find_rejected_swaps(proposals, n_partitions).withColumn(
        "blocked", F.lit(True)
    )
    resolved = proposals.join(rejected.hint("shuffle_hash"), [*_GROUP, "pair"], "left")
    new_dst = F.expr("if(blocked, dst, coalesce(offered, dst))")
    return resolved.withColumn("dst", new_dst).select(citations.columns)


def _find_rejected_swaps(proposals: DataFrame, n_partitions: int) -> DataFrame:
    """Return ``(*_GROUP, pair)`` for swaps that add a self-citation or conflict with other pairs."""
    candidate_edges = proposals.filter(
        f"rivals != {_NONE} OR src = offered"
    ).withColumn("dst", F.explode(F.array("dst", "offered")))
    # A paper's candidate edges compress well when colocated, but hot keys must be split up.
    partition_key = F.expr(f"if(rivals = {_MANY}, dst, dst_year)").alias("route")
    return (
        candidate_edges.filter("dst IS NOT NULL")
        .select(partition_key, *_GROUP, "pair", "src", "dst")
        .repartition(n_partitions, "src", "route")
        .withColumn(
            "n_claims", F.count("*").over(Window.partitionBy("src", "route", "dst"))
        )
        .filter("n_claims > 1 OR src = dst")
        .select(*_GROUP, "pair")
        .repartition(n_partitions, *_GROUP)
        .distinct()
    )
