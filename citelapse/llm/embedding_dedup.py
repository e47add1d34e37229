"""Group near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated into one weighted *node*. Nodes are hashed into
``cross_polytope`` LSH buckets. Only node ids are shuffled at first; vectors are joined in for
buckets with collisions. Each bucket is split into bounded-size *tiles*, where candidate pairs are
verified by exact cosine similarity. A pair is counted in only one of the buckets it collides in.
Each task returns link counts and a spanning forest, so pairs are never shuffled.

A dense cluster of near-duplicates would still take quadratic time. However, by the triangle
inequality, all vectors within half the threshold angle of a centroid are linked to each other.
Links in such a *clique* are counted in aggregate, and members are only compared with non-members.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero
from citelapse.llm.batches import (
    Batches,
    array_udf,
    group_starts,
    list_offsets,
    rebatch_by_group,
)
from citelapse.llm.components import (
    component_labels,
    local_roots,
    with_component_labels,
)
from citelapse.llm.cross_polytope import (
    CrossPolytope,
    normalize_rows,
    probes_home_bucket,
)
from citelapse.llm.documents import materialize_and_free_shuffle
from citelapse.plans.skew import lookup

TILE_SIDE = 128
MAX_CLIQUES = 256

# Safety margin in radians, so rounding error cannot admit a pair at a clique's boundary.
_MARGIN = 1e-6
_TILE = ["bucket", "length", "tile_row", "tile_column"]
_FINDINGS = "node long, root long, n_links long"


def embedding_groups(
    vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.995
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` per row of ``vectors (vec_id, embedding)``.

    A pair with cosine similarity ``min_cosine`` is linked with probability ``recall``. More similar
    pairs are more likely to be linked, and pairs below the threshold never are. ``n_links`` counts
    the other directly linked rows, ``component_id`` is the minimum id in the connected component,
    and ``kept`` flags the rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other. Rows with a
    null id are linked but never kept, and a component of only such rows has a null
    ``component_id``. Other columns are ignored. Empty input returns an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("the cosine must lie in (0, 1], and the recall in (0, 1)")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    valid_rows = rows.filter(_is_valid_vector(F.col("embedding")))
    nodes = materialize_and_free_shuffle(
        valid_rows.groupBy("embedding")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_nodes, dimension = nodes.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    index = CrossPolytope.sized_for(max(1, n_nodes), dimension or 1, min_cosine, recall)
    links = materialize_and_free_shuffle(
        _find_component_links(nodes, index, min_cosine)
    )

    labels = component_labels(links.select("node", "root").toDF("a", "b"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labeled_nodes = materialize_and_free_shuffle(
        with_component_labels(nodes.join(link_counts, "node", "left"), labels, "node")
    )
    component_ids = labeled_nodes.groupBy("label").agg(
        F.min("least_id").alias("component_id")
    )
    linked_rows = valid_rows.join(
        lookup(labeled_nodes, component_ids, "label"), "embedding"
    ).select(
        "vec_id",
        (coalesce_zero("n_links") + F.col("weight") - 1).alias("n_links"),
        "component_id",
    )
    invalid_rows = rows.filter(~_is_valid_vector(F.col("embedding"))).select(
        "vec_id", F.lit(0), "vec_id"
    )
    is_kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return linked_rows.union(invalid_rows).withColumn("kept", is_kept)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _find_component_links(
    nodes: DataFrame, index: CrossPolytope, min_cosine: float
) -> DataFrame:
    """Return edges from a ``node`` to a ``root`` in its component, with partial ``n_links``."""
    buckets = array_udf(partial(_hash_to_buckets, index), "array<long>")("embedding")
    hashed_nodes = materialize_and_free_shuffle(
        nodes.select("node", "weight", "embedding", buckets.alias("buckets"))
    )
    radius = math.acos(min_cosine) / 2 - _MARGIN
    if centres := _dense_bucket_centroids(hashed_nodes, radius):
        clique_id = array_udf(partial(_assign_cliques, centres, radius), "long")(
            "embedding"
        )
        hashed_nodes = materialize_and_free_shuffle(
            hashed_nodes.withColumn("clique", clique_id)
        )
    else:
        hashed_nodes = hashed_nodes.withColumn("clique", F.lit(None).cast("long"))

    members = hashed_nodes.filter("clique IS NOT NULL").select(
        "clique", "node", "weight"
    )
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("weight").alias("n")
    )
    clique_links = lookup(members, cliques, "clique").selectExpr(
        "node", "root", "n - weight AS n_links"
    )
    tile_links = (
        _replicate_to_tiles(hashed_nodes, index)
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(partial(_verify_tiles, index, min_cosine), _FINDINGS)
    )
    return clique_links.unionByName(tile_links)


def _group_by_dimension(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and unit vectors for each distinct vector dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    groups = [
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    ]
    flat = [vectors.take(rows).flatten().to_numpy() for rows in groups]
    return [
        (rows, normalize_rows(values.reshape(len(rows), -1)))
        for rows, values in zip(groups, flat)
    ]


def _hash_to_buckets(index: CrossPolytope, vectors: pa.Array) -> pa.Array:
    bucket_ids = np.empty((len(vectors), index.n_tables, index.n_probes), np.int64)
    for rows, unit_vectors in _group_by_dimension(vectors):
        bucket_ids[rows] = index.buckets(unit_vectors)
    bucket_lists = pa.FixedSizeListArray.from_arrays(
        bucket_ids.ravel(), index.n_tables * index.n_probes
    )
    return bucket_lists.cast(pa.list_(pa.int64()))


def _dense_bucket_centroids(hashed_nodes: DataFrame, radius: float) -> list[np.ndarray]:
    """Return unit centroids of the largest home buckets, skipping any near a larger bucket's."""
    home_buckets = hashed_nodes.select(
        F.xxhash64(F.col("buckets")[0], F.size("embedding")), "embedding"
    )
    home_buckets = home_buckets.toDF("home", "embedding")
    dense_buckets = (
        home_buckets.groupBy("home").count().filter(F.col("count") > TILE_SIDE)
    )
    top_buckets = materialize_and_free_shuffle(
        dense_buckets.orderBy(F.desc("count"), "home").limit(MAX_CLIQUES)
    )
    if radius <= 0 or top_buckets.isEmpty():
        return []
    scale = F.array_max(F.transform("embedding", lambda value: F.abs(value)))
    means = (
        home_buckets.join(F.broadcast(top_buckets), "home")
        .withColumn("scale", scale)
        .select("count", "home", "scale", F.posexplode("embedding"))
        .groupBy("count", "home", "pos")
        .agg(F.avg(F.col("col") / F.col("scale")).alias("value"))
        .groupBy("count", "home")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "value")))["value"])
    )
    centres = []
    for _, _, mean in sorted(means.collect(), reverse=True):
        (centre,) = normalize_rows(np.array([mean]))
        same_dim_centres = (other for other in centres if len(other) == len(centre))
        if all(centre @ other < math.cos(2 * radius) for other in same_dim_centres):
            centres.append(centre)
    return centres


def _assign_cliques(
    centres: list[np.ndarray], radius: float, vectors: pa.Array
) -> pa.Array:
    """Return the index of the centroid within ``radius`` of each vector, or null if none is."""
    clique_ids = np.full(len(vectors), -1)
    for rows, unit_vectors in _group_by_dimension(vectors):
        for clique_id, centre in enumerate(centres):
            if len(centre) == unit_vectors.shape[1]:
                clique_ids[rows[unit_vectors @ centre >= math.cos(radius)]] = clique_id
    return pa.array(clique_ids, mask=clique_ids < 0)


def _replicate_to_tiles(hashed_nodes: DataFrame, index: CrossPolytope) -> DataFrame:
    """Replicate each node and its vector to every tile that may contain a match.

    Each bucket is a grid of tiles. Every entry is hashed to a grid row, and also to a grid column
    unless it belongs to the bucket's only clique. An entry is replicated to all tiles in its row
    and column. Its ``buckets`` are pruned to those with collisions, up to and including the current
    bucket, and ``probes`` holds their probe indices.
    """
    entries = hashed_nodes.select(
        "node", "clique", F.posexplode("buckets").alias("probe", "bucket")
    )
    is_home = F.bool_or(F.col("probe") % index.n_probes == 0)
    size = F.count("*")
    has_multiple_cliques = F.min("clique") != F.max("clique")
    n_active = F.when(has_multiple_cliques, size).otherwise(size - F.count("clique"))
    bucket_stats = (
        entries.groupBy("bucket")
        .agg(size.alias("size"), n_active.alias("n_active"), is_home.alias("is_home"))
        .filter("size > 1 AND n_active > 0 AND is_home")
    )
    n_rows, n_columns = (
        F.ceil(F.col(count_col) / TILE_SIDE) for count_col in ("size", "n_active")
    )
    is_active = F.col("clique").isNull() | (F.col("n_active") == F.col("size"))
    row, column = F.col("row"), F.col("column")

    def make_tile(tile_row: Column, tile_column: Column) -> Column:
        return F.struct(tile_row.alias("tile_row"), tile_column.alias("tile_column"))

    row_tiles = F.transform(
        F.sequence(F.lit(0), n_columns - 1), lambda j: make_tile(row, j)
    )
    other_rows = F.array_remove(F.sequence(F.lit(0), n_rows - 1), row)
    column_tiles = F.transform(other_rows, lambda i: make_tile(i, column))
    target_tiles = F.when(column < 0, row_tiles).otherwise(
        F.concat(row_tiles, column_tiles)
    )
    collisions = F.sort_array(
        F.collect_list(F.struct("bucket", "probe", "size", "n_active"))
    )
    collision_prefix = F.slice("meetings", 1, F.col("nth") + 1)
    return (
        lookup(entries, bucket_stats, "bucket")
        .groupBy("node")
        .agg(collisions.alias("meetings"))
        .join(hashed_nodes.drop("buckets"), "node")
        .select("*", F.posexplode("meetings").alias("nth", "meeting"))
        .select("*", "meeting.*")
        .withColumn("row", F.pmod(F.hash("node"), n_rows))
        .withColumn(
            "column", F.when(is_active, F.pmod(F.hash("node"), n_columns)).otherwise(-1)
        )
        .select(
            *("bucket", "row", "column", "node", "weight", "embedding"),
            collision_prefix["bucket"].alias("buckets"),
            collision_prefix["probe"].alias("probes"),
            F.coalesce("clique", -1 - F.col("node")).alias("clique"),
            F.size("embedding").alias("length"),
            F.inline(target_tiles),
        )
    )


def _verify_tiles(index: CrossPolytope, min_cosine: float, batches: Batches) -> Batches:
    for entries in rebatch_by_group(batches, _TILE):
        a, b = _verified_pairs(entries, index, min_cosine)
        node = entries["node"].to_numpy()
        weight = entries["weight"].to_numpy()
        nodes, roots = local_roots(node[a], node[b])
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(
            n_links,
            np.searchsorted(nodes, node[np.append(a, b)]),
            weight[np.append(b, a)],
        )
        yield pa.record_batch({"node": nodes, "root": roots, "n_links": n_links})


def _probe_table(entries: pa.RecordBatch, index: CrossPolytope) -> np.ndarray:
    """Return bucket ids by entry, table and probe. Pruned probes get a sentinel that sorts last."""
    bucket_ids = np.full(
        (len(entries), index.n_tables * index.n_probes), np.iinfo(np.int64).max
    )
    rows = entries["probes"].value_parent_indices()
    probe_indices = entries["probes"].flatten()
    bucket_ids[rows.to_numpy(), probe_indices.to_numpy()] = (
        entries["buckets"].flatten().to_numpy()
    )
    return bucket_ids.reshape(len(entries), index.n_tables, index.n_probes)


def _verified_pairs(
    entries: pa.RecordBatch, index: CrossPolytope, min_cosine: float
) -> np.ndarray:
    """Return the index pairs of entries that meet ``min_cosine``, as a ``(2, n)`` array.

    Pairs that also collide in a bucket with a smaller id are excluded to avoid double counting.
    """
    bucket, node, clique = (
        entries[name].to_numpy() for name in ("bucket", "node", "clique")
    )
    row = entries["row"].to_numpy()
    column = entries["column"].to_numpy()
    is_left = row == entries["tile_row"].to_numpy()
    is_right = column == entries["tile_column"].to_numpy()
    probes = _probe_table(entries, index)
    is_home = (probes[:, :, 0] == bucket[:, None]).any(axis=1)
    values = entries["embedding"].flatten().to_numpy()
    offsets = list_offsets(entries["embedding"])

    matches = [np.empty((2, 0), np.int64)]
    for start, end in pairwise([*group_starts(entries, _TILE), len(entries)]):
        if not is_home[start:end].any():
            continue
        unit_vectors = normalize_rows(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        left = np.flatnonzero(is_left[start:end])
        right = np.flatnonzero(is_right[start:end])
        i, j = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        a, b = start + left[i], start + right[j]
        is_canonical = (column[a] < 0) | (node[a] < node[b])
        pairs = np.stack([a, b])[
            :, is_canonical & (clique[a] != clique[b]) & (is_home[a] | is_home[b])
        ]
        for home_side, query_side in ((0, 1), (1, 0)):
            home_probes = probes[pairs[home_side]]
            query_probes = probes[pairs[query_side]]
            collides_earlier = probes_home_bucket(home_probes, query_probes) & (
                home_probes[:, :, 0] < bucket[start]
            )
            pairs = pairs[:, ~collides_earlier.any(axis=1)]
        matches.append(pairs)
    return np.hstack(matches)
