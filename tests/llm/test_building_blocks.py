"""Tests for minimizers, prefix sums, connected components and batching."""

import random
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citelapse.llm import batches, hashing, prefix_sums
from citelapse.llm.components import component_labels
from citelapse.llm.documents import labelled_sample
from citelapse.plans.settings import session_settings
from tests.frames import collect_multiset, collect_by_key, create_df, collect_rows
from tests.llm.corpus import components, create_docs_df


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 4), st.integers(1, 9))
def test_identical_windows_have_same_minimizer(tokens, ngram_size, window_size):
    hashes = hashing.ngram_hashes(np.array(tokens), ngram_size)
    starts, positions, repeat_flags = hashing.minimizers(hashes, window_size)
    span = ngram_size + window_size - 1
    minimizers = {}
    bounds = [*starts, max(0, len(tokens) - span + 1)]
    assert bounds[0] == 0
    for (start, end), position, is_repeated in zip(
        pairwise(bounds), positions, repeat_flags
    ):
        windows = [tuple(tokens[i : i + span]) for i in range(start, end)]
        assert 0 < len(windows) < 2 * window_size
        assert is_repeated or len(set(windows)) == len(windows)
        assert all(
            minimizers.setdefault(w, hashes[position]) == hashes[position]
            for w in windows
        )


def test_long_texts_are_sliced_at_word_boundaries(monkeypatch):
    monkeypatch.setattr(hashing, "WORD_SLICE_BYTES", 5)
    data = b"  One twO\tthree\n\nunbreakable x "
    assert sum(hashing.word_lists(data), []) == data.lower().split()
    assert [data[a:b] for a, b in zip(*hashing.word_bounds(data))] == data.split()


def test_rebatching_never_splits_groups():
    keys = [[1, 1], [1, 2], [], [3], [3, 3], [4, 5, 5]]
    rebatched = batches.rebatch_by_group(
        (pa.record_batch({"key": part}) for part in keys), ["key"]
    )
    batch_keys = [batch["key"].to_pylist() for batch in rebatched]
    assert sum(batch_keys, []) == sum(keys, [])
    assert all(previous[-1] != current[0] for previous, current in pairwise(batch_keys))


def test_memoization_reuses_results_until_cache_is_full(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_ENTRIES", 2)
    misses = []
    memo = batches.MemoizedArrayFunction(
        lambda values: misses.extend(values.to_pylist()) or values
    )
    for values in ("aba", "bc", "ab"):
        assert memo(pa.array(list(values))).to_pylist() == list(values)
    assert misses == list("abcab")


def test_prefix_sums_handle_skewed_groups(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, id % 7, 0) AS g", "id % 5 AS n", "id"
    )
    ranged_df = prefix_sums.with_key_ranges(df, "g", F.xxhash64("id"))
    offsets = prefix_sums.range_offsets(ranged_df, "g", F.col("n"))
    sums_df = prefix_sums.with_prefix_sums(ranged_df, offsets, "g", F.col("n")).orderBy(
        "sort_key"
    )
    actual = sums_df.collect()
    for group in range(7):
        rows = [row for row in actual if row.g == group]
        assert [row.before for row in rows] == [0, *accumulate(row.n for row in rows)][
            :-1
        ]
    assert (
        ranged_df.groupBy("g", "key_range").count().agg(F.max("count")).first()[0] < 50
    )


def test_duplicate_rows_are_spread_across_key_ranges(spark):
    df = spark.range(3000).selectExpr("id % 2 AS g", "if(id % 3 = 0, 0, id) AS value")
    key = F.xxhash64("value")
    sizes_df = (
        prefix_sums.with_key_ranges(df, "g", key).groupBy("g", "key_range").count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 50
    ranked = collect_multiset(prefix_sums.with_ranks(df, "g", key))
    assert sorted((g, rank) for g, _, rank in ranked.elements()) == [
        *product((0, 1), range(1500))
    ]
    assert Counter((g, value) for g, value, _ in ranked) == collect_multiset(df)
    assert (
        collect_multiset(prefix_sums.with_ranks(df.repartition(7), "g", key)) == ranked
    )


def test_sorted_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(500).selectExpr("string(id * id) AS name")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        ranks = collect_by_key(prefix_sums.with_sorted_ranks(df, F.col("name")))
    assert [ranks[name] for name in sorted(ranks)] == list(range(500))


@pytest.mark.parametrize("links_per_merge", [40, 10_000])
def test_connected_components_of_chains_stars_and_self_loops(
    spark, monkeypatch, links_per_merge
):
    monkeypatch.setattr("citelapse.llm.components.LINKS_PER_MERGE", links_per_merge)
    rng = random.Random(1)
    edges = [
        *pairwise(range(150)),
        *((-(2**63), leaf) for leaf in range(200, 300)),
        (999, 999),
    ]
    edges += [tuple(rng.sample(range(400, 600), 2)) for _ in range(120)] * 2
    labels = collect_by_key(
        component_labels(create_df(spark, edges, "a long, b long").repartition(5))
    )
    expected = components(list(labels), edges)
    assert labels.keys() == {node for edge in edges for node in edge} - {999}
    assert all(
        {labels[node] for node in component} <= component
        for component in expected.values()
    )
    assert len(set(labels.values())) == len(set(expected.values()))


def test_labelled_sample_is_filtered_deduplicated_and_limited(spark):
    docs = create_docs_df(
        spark, [(1, "b"), (1, "a"), (1, ""), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 1), (3, 0), (4, None), (4, 7), (None, 1), (9, 1)]
    labels = create_df(spark, label_rows, "doc_id long, label int")
    assert sorted(collect_rows(labelled_sample(docs, labels, 9))) == [
        (1, 1, "a"),
        (3, 0, "c"),
    ]
    assert labelled_sample(docs, labels, 1).count() <= 1
