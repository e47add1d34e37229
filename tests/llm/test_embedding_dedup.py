"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from citelapse.llm import embedding_dedup, queries
from citelapse.llm.cross_polytope import CrossPolytope, hadamard, normalize_rows
from citelapse.llm.embedding_dedup import embedding_groups
from tests.frames import collect_multiset, collect_by_key, create_df
from tests.llm import corpus


def table(spark, rows):
    return create_df(spark, rows, "vec_id long, embedding array<double>").repartition(3)


def rotate_vectors(rng, vectors, cosines):
    """Return random vectors with the given cosine similarities to the unit ``vectors``."""
    ortho = rng.normal(size=vectors.shape)
    ortho = normalize_rows(
        ortho - vectors * (vectors * ortho).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * ortho


def brute_force(vectors):
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    groups = corpus.components(range(len(vectors)), np.argwhere(is_similar).tolist())
    return {
        i: (is_similar[i].sum() - 1, min(groups[i]), i == min(groups[i]))
        for i in groups
    }


def test_fast_transform_produces_hadamard_matrix():
    matrix = hadamard(np.eye(32))
    assert np.allclose(matrix @ matrix.T, np.eye(32)) and np.allclose(
        abs(matrix), 32**-0.5
    )


def test_lsh_hash_and_table_counts_grow_with_input_size():
    small, large = (CrossPolytope.sized_for(n, 64, 0.95, 0.99) for n in (1000, 10**10))
    assert (
        small.hashes_per_table < large.hashes_per_table
        and small.n_tables < large.n_tables
    )


@pytest.mark.parametrize("length", [20, 96])
def test_high_recall_and_no_false_positives_near_threshold(spark, length):
    rng = np.random.default_rng(length)
    bases = normalize_rows(rng.normal(size=(800, length)))
    vectors = np.vstack(
        [bases, 3 * rotate_vectors(rng, bases, np.repeat([0.950001, 0.949999], 400))]
    )
    actual = collect_by_key(
        embedding_groups(table(spark, list(enumerate(vectors.tolist()))))
    )
    exact = brute_force(vectors)
    assert all(actual[vec_id][0] <= exact[vec_id][0] for vec_id in exact)
    assert sum(row[0] for row in actual.values()) >= 0.98 * sum(
        row[0] for row in exact.values()
    )


@pytest.mark.parametrize("max_cliques", [0, 9])
def test_dense_clusters_match_brute_force(
    spark, no_broadcast, monkeypatch, max_cliques
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 24)
    monkeypatch.setattr(embedding_dedup, "MAX_CLIQUES", max_cliques)
    rng = np.random.default_rng(0)
    bases = normalize_rows(rng.normal(size=(60, 64)))
    nearby_centre = rotate_vectors(rng, bases[:1], np.array([0.945]))
    cluster = rotate_vectors(rng, bases[[0] * 150], 1 - rng.exponential(0.008, 150))
    nearby_cluster = rotate_vectors(
        rng, nearby_centre[[0] * 80], 1 - rng.exponential(0.003, 80)
    )
    vectors = np.vstack([bases, cluster, nearby_cluster, cluster[:9], bases[[5] * 40]])
    groups_df = embedding_groups(
        table(spark, list(enumerate(vectors.tolist()))), recall=1 - 1e-9
    )
    assert collect_by_key(groups_df) == brute_force(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid),
        (20, [1e-200, 0.0]),
        (21, [1e200, 1.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (23, [-1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (None, [-2.0, 0.1]),
        (None, [0.0, 1.0]),
    ]
    rows += [(24, [5.0]), (25, [1.0] * 3000), (None, None)]
    expected = [(i, 0, i, True) for i in [*range(12), 22, 24, 25]] + [
        (None, 0, None, False)
    ] * 2
    expected += [(20, 1, 20, True), (21, 1, 20, False), (None, 2, 23, False)]
    expected += [(23, 2, 23, True)] * 2
    vectors_df = corpus.with_clashing_columns(table(spark, rows))
    assert collect_multiset(embedding_groups(vectors_df)) == Counter(expected)
    assert embedding_groups(vectors_df.limit(0)).count() == 0


def test_matches_brute_force_on_sample_data(spark, small_data):
    rows = (
        queries.read_table(spark, small_data, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert collect_by_key(
        queries.embedding_duplicates(spark, small_data)
    ) == brute_force(vectors)
