"""PageRank with a bound on the relative error of every score.

Redistributing the rank of dangling nodes uniformly only rescales the result, so that step is
skipped. Each node starts with one unit and propagates a damped share of its newly received rank to
the nodes it cites, and the totals are normalized at the end. If no node's residual (rank not yet
propagated) exceeds ``e``, no total is underestimated by more than the fraction ``e``. This is the
convergence criterion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.operators.adjacency import Adjacency, gather, kept
from citelapse.operators.graph import distinct_citations
from citelapse.operators.snapshots import endpoint_nodes
from citelapse.plans.workspace import materialize
from citelapse.plans.years import union_all

# Residuals decay slowly in citation cycles, so convergence takes about sixty iterations.
STEPS_PER_CHECK = 11


def paper_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 8e-4
) -> DataFrame:
    """Return the PageRank ``(node_id, score)`` of every edge endpoint. The scores sum to 1."""
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )

    contribution = F.when(~F.col("own"), damping * F.col("pending") / F.col("n_cited"))
    incoming_rank = F.coalesce(F.sum(contribution), F.lit(0.0))
    propagate = gather(
        heed=F.col("pending") > 0,
        pending=incoming_rank,
        total=kept("total") + incoming_rank,
        n_cited=kept("n_cited"),
    )
    totals = [
        endpoint_nodes(edges).dropna().selectExpr("node_id AS node", "1D AS total")
    ]
    with Adjacency.directed(distinct_citations(edges), "src", "dst") as adjacency:
        state = adjacency.nodes.selectExpr("node", "1D AS pending", "degree AS n_cited")
        while not state.filter(F.col("pending") > tolerance).isEmpty():
            # A node that received no rank in an iteration never will again, so drop it.
            active = state.filter(F.col("pending") > 0).withColumn("total", F.lit(0.0))
            state = adjacency.advance(active, propagate, STEPS_PER_CHECK)
            totals.append(state.select("node", "total"))

    weights = materialize(
        union_all(totals).groupBy("node").agg(F.sum("total").alias("weight"))
    )
    norm = weights.agg(F.sum("weight")).first()[0] or 1.0
    return weights.select(
        F.col("node").alias("node_id"), (F.col("weight") / norm).alias("score")
    )
