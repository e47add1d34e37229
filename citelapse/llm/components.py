"""Cluster duplicates by finding the connected components of an edge table.

Each task finds the components of its own edges, each node takes its local root with the lowest
hash, and the contracted graph of roots is solved recursively. The hash is reseeded in every round,
so even long chains shrink geometrically (Bögeholz, Brand and Todor, 2020).
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.llm.batches import Batches
from citelapse.llm.documents import materialize_and_free_shuffle
from citelapse.llm.hashing import mix64
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import release

LINKS_PER_MERGE = 500_000


def component_labels(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``(node, label)`` for each node connected to another node in ``edges (a, b)``.

    All nodes in a component share a label, which is the id of one of them.
    """
    edges = materialize_and_free_shuffle(
        edges.select("a", "b").filter("a != b").distinct()
    )
    n_tasks = math.ceil(edges.count() / LINKS_PER_MERGE)
    candidates = edges.coalesce(max(1, n_tasks)).mapInArrow(
        partial(_merge_batches, seed), "node long, label long, priority long"
    )
    if n_tasks <= 1:
        return candidates.drop("priority")
    roots = materialize_and_free_shuffle(
        candidates.groupBy("node").agg(F.min_by("label", "priority").alias("label"))
    )
    with_root_a = lookup(edges, roots.toDF("a", "root_a"), "a")
    root_edges = lookup(with_root_a, roots.toDF("b", "root_b"), "b").select(
        "root_a", "root_b"
    )
    root_labels = component_labels(root_edges.toDF("a", "b"), seed + 1)
    release(edges)
    return with_component_labels(
        roots.toDF("node", "root"), root_labels, "root"
    ).select("node", "label")


def with_component_labels(df: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Add the component ``label`` for ``node_col``. Isolated nodes are labelled with their own id."""
    labelled = lookup(df, labels.toDF(node_col, "label"), node_col, "left")
    return labelled.withColumn("label", F.coalesce("label", node_col))


def local_roots(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and each node's component root."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    by_priority = np.argsort(_hash_priority(nodes, seed))
    ranks = np.argsort(by_priority)
    src, dst = ranks[endpoints].reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes, nodes[by_priority[parent[ranks]]]


def _hash_priority(nodes: np.ndarray, seed: int) -> np.ndarray:
    return mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)).view(np.int64)


def _merge_batches(seed: int, batches: Batches) -> Batches:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= LINKS_PER_MERGE:
            yield _merge(pa.concat_batches(buffer), seed)
            buffer, n_buffered = [], 0
    if buffer:
        yield _merge(pa.concat_batches(buffer), seed)


def _merge(edges: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    nodes, roots = local_roots(edges["a"].to_numpy(), edges["b"].to_numpy(), seed)
    return pa.record_batch(
        {"node": nodes, "label": roots, "priority": _hash_priority(roots, seed)}
    )
