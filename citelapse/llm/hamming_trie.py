"""Link 64-bit values within a given Hamming distance using a binary trie self-join.

A pair of trie nodes represents all pairs of values in their subtrees. Both nodes are expanded one
bit at a time, and a pair is pruned once the distance between its prefixes exceeds the threshold.
Near the root, node pairs are DataFrame rows. Once both subtrees are small enough, a single task
traverses them in memory. Dense regions of the trie are therefore expanded further before being
assigned to tasks, and no task holds more than two small subtrees at a time.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.llm.batches import Batches
from citelapse.llm.components import local_roots
from citelapse.llm.documents import materialize_and_free_shuffle
from citelapse.plans.skew import lookup
from citelapse.plans.years import union_all

SUBTREE_VALUES = 16_384
LEVELS_PER_JOB = 8
PAIRS_PER_STEP = 1 << 15

_BITS = 64


def hamming_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of matching values.

    ``values`` has one integer column. Two values match if their Hamming distance is at most
    ``max_distance``. Each task reduces the pairs it finds to a spanning forest.
    """
    spark = values.sparkSession
    values = materialize_and_free_shuffle(values.toDF("value").distinct())
    pairs = spark.range(1, numPartitions=1).select(
        F.col("id").alias("a"), F.col("id").alias("b")
    )
    depth, max_size, link_dfs = 0, values.count(), []
    while True:
        if max_size > SUBTREE_VALUES:
            n_levels = min(
                math.ceil(math.log2(max_size / SUBTREE_VALUES)) + 1, LEVELS_PER_JOB
            )
            for depth in range(depth + 1, min(depth + n_levels, _BITS) + 1):
                pairs = _expand_child_pairs(pairs, depth, max_distance)
        prefix = F.col("value").bitwiseAND(F.lit(-(1 << _BITS - depth) if depth else 0))
        nodes = values.select(prefix.alias("node"), "value")
        sizes = materialize_and_free_shuffle(nodes.groupBy("node").count())
        pairs = materialize_and_free_shuffle(
            pairs.join(sizes.toDF("a", "size_a"), "a")
            .join(sizes.toDF("b", "size_b"), "b")
            .select("a", "b", F.greatest("size_a", "size_b").alias("size"))
        )
        small_nodes = sizes.filter(F.col("count") <= SUBTREE_VALUES)
        small_pairs = pairs.filter(F.col("size") <= SUBTREE_VALUES)
        small_node_values = lookup(nodes, small_nodes, "node", "left_semi")
        link_dfs.append(
            _traverse_subtrees_locally(
                small_pairs, small_node_values, depth, max_distance
            )
        )

        max_size = pairs.agg(F.max("size")).first()[0] or 0
        if max_size <= SUBTREE_VALUES:
            return union_all(link_dfs)
        pairs = pairs.filter(F.col("size") > SUBTREE_VALUES).select("a", "b")
        pending_nodes = pairs.select(
            F.explode(F.array("a", "b")).alias("node")
        ).distinct()
        values = materialize_and_free_shuffle(
            lookup(nodes, pending_nodes, "node", "left_semi").select("value")
        )
        pairs = pairs.repartition(spark.sparkContext.defaultParallelism, "a", "b")


def _expand_child_pairs(pairs: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Return the child pairs within ``max_distance``. A node's id is its zero-padded bit prefix."""
    bit = F.shiftleft(F.lit(1).cast("long"), _BITS - depth)
    a, b = F.col("a"), F.col("b")
    children = [(a, b), (a, b.bitwiseOR(bit)), (a.bitwiseOR(bit), b.bitwiseOR(bit))]
    # Skip the fourth pair when a node is paired with itself, as it would mirror the second.
    children.append((F.when(a != b, a.bitwiseOR(bit)), b))
    rows = F.array(
        *(F.struct(left.alias("a"), right.alias("b")) for left, right in children)
    )
    return pairs.select(F.inline(rows)).filter(
        F.bit_count(a.bitwiseXOR(b)) <= max_distance
    )


def _traverse_subtrees_locally(
    pairs: DataFrame, nodes: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    subtrees = nodes.groupBy("node").agg(F.collect_list("value"))
    return (
        pairs.join(subtrees.toDF("a", "left"), "a")
        .join(subtrees.toDF("b", "right"), "b")
        .select("left", "right")
        .mapInArrow(partial(_link_subtrees, depth, max_distance), "a long, b long")
    )


def _link_subtrees(depth: int, max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        for subtrees in zip(batch["left"], batch["right"]):
            left, right = (
                np.sort(tree.values.to_numpy().view(np.uint64)) for tree in subtrees
            )
            forest = np.empty((2, 0), np.uint64)
            for links in find_hamming_pairs(left, right, depth, max_distance):
                forest = np.stack(local_roots(*np.hstack([forest, links])))
            yield pa.record_batch(list(forest.view(np.int64)), names=["a", "b"])


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse two subtrees from ``depth`` and yield matching value pairs as ``(2, n)`` arrays.

    Each subtree is a sorted array of distinct values, and a node is an index range in that array.
    The traversal is depth-first over blocks of node pairs to bound memory use.
    """
    left_counts = _bit_prefix_counts(left)
    right_counts = _bit_prefix_counts(right)
    prefix_distance = (int(left[0] ^ right[0]) >> _BITS - depth).bit_count()
    stack = [
        (
            depth,
            np.array(
                [[0], [len(left)], [0], [len(right)], [prefix_distance]], np.int32
            ),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        values = np.stack([left[pairs[0, is_leaf_pair]], right[pairs[2, is_leaf_pair]]])
        is_match = (values[0] != values[1]) & (
            np.bitwise_count(values[0] ^ values[1]) <= max_distance
        )
        if is_match.any():
            yield values[:, is_match]
        if is_leaf_pair.all():
            continue

        a_low, a_high, b_low, b_high, distances = pairs[:, ~is_leaf_pair]
        a_bounds = _child_bounds(left_counts[level], a_low, a_high)
        b_bounds = _child_bounds(right_counts[level], b_low, b_high)
        children = []
        for x, y in product((0, 1), repeat=2):
            child = np.stack(
                [*a_bounds[x : x + 2], *b_bounds[y : y + 2], distances + (x != y)]
            )
            is_valid = (
                (child[0] < child[1])
                & (child[2] < child[3])
                & (child[4] <= max_distance)
            )
            if x > y:
                is_valid &= distances > 0
            children.append(child.compress(is_valid, axis=1))
        child_pairs = np.hstack(children)
        for start in range(0, child_pairs.shape[1], PAIRS_PER_STEP):
            stack.append((level + 1, child_pairs[:, start : start + PAIRS_PER_STEP]))


def _bit_prefix_counts(values: np.ndarray) -> np.ndarray:
    """Return per-bit prefix sums over the values, most significant bit first, starting at 0."""
    bits = np.unpackbits(values.astype(">u8").view(np.uint8)).reshape(-1, _BITS)
    counts = np.zeros((_BITS, len(values) + 1), np.int32)
    np.cumsum(bits.T, axis=1, out=counts[:, 1:])
    return counts


def _child_bounds(
    prefix_counts: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return ``(low, split, high)``, the bounds of each node's 0-bit and 1-bit children."""
    return low, high - (prefix_counts[high] - prefix_counts[low]), high
