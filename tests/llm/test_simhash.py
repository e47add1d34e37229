"""Test SimHash against a reference implementation, and the trie join against all-pairs search."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from citelapse.llm import hamming_trie, queries
from citelapse.llm.simhash import drop_near_copies, fingerprint, simhash_groups
from tests.frames import collect_multiset, collect_by_key, create_df, collect_rows
from tests.llm import corpus


def reference_fingerprint(text):
    words = corpus.split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def close(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = sorted({value for _, value in fingerprints})
    groups = corpus.components(values, close(values, 2))
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def clustered_values():
    """Return random walks of 1-3 bit flips per step, plus a dense cluster sharing a long prefix."""
    rng = random.Random(0)
    values = {0, 2**63, 2**64 - 1, *range(2**40, 2**40 + 200, 3)}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            values.add(value)
    return sorted(values)


def test_fingerprints_do_not_depend_on_slice_size(monkeypatch):
    monkeypatch.setattr("citelapse.llm.hashing.WORD_SLICE_BYTES", 3)
    for text in [
        "",
        "One",
        "one  TWO",
        "a b c",
        "a b c d",
        "É é\x1cA",
        corpus.generate_prose(1, 300),
    ]:
        assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_trie_traversal_finds_each_hamming_pair_once(monkeypatch, max_distance):
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 500)
    values = np.array(clustered_values(), np.uint64)
    blocks = hamming_trie.find_hamming_pairs(values, values, 0, max_distance)
    pairs = [tuple(pair) for block in blocks for pair in block.T.tolist()]
    assert sorted(pairs) == close(clustered_values(), max_distance)


@pytest.mark.parametrize("subtree", [40, 100])
def test_splitting_dense_subtrees_preserves_components(
    spark, no_broadcast, monkeypatch, subtree
):
    monkeypatch.setattr(hamming_trie, "SUBTREE_VALUES", subtree)
    values = clustered_values()
    signed_rows = [
        (value,) for value in np.array(values * 2, np.uint64).view(np.int64).tolist()
    ]
    links = collect_rows(
        hamming_trie.hamming_links(create_df(spark, signed_rows, "value long"), 2)
    )
    actual = corpus.components(values, [(a % 2**64, b % 2**64) for a, b in links])
    assert actual == corpus.components(values, close(values, 2))


def test_groups_and_drops_near_duplicates_with_edge_cases(spark):
    base_text = corpus.generate_prose(1, 1500)
    rows = [(n, f"{base_text} {n}") for n in range(20)] + [
        (n, "Same text") for n in range(30, 60)
    ]
    rows += corpus.edge_case_rows()
    docs = corpus.create_docs_df(spark, rows)
    expected = list(reference_groups(rows))
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in simhash_groups(docs).collect()
    ]
    assert Counter(actual) == Counter(expected)

    values = sorted({value for _, value, _ in expected})
    deduped = collect_multiset(drop_near_copies(docs))
    assert deduped <= Counter(rows)
    assert deduped.total() == len(
        set(corpus.components(values, close(values, 2)).values())
    )
    assert {doc_id for doc_id, _ in deduped} == {group for _, _, group in expected}


def test_handles_long_texts_extra_columns_and_empty_input(spark):
    long_text = corpus.generate_prose(2, 300_000)
    docs = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, [(1, long_text), (2, f"new {long_text}")])
    )
    deduped = drop_near_copies(docs)
    assert collect_rows(deduped.select("doc_id")) == [(1,)]
    corpus.assert_preserves_clashing_columns(deduped)
    assert simhash_groups(docs.limit(0)).count() == 0


def test_simhash_duplicates_on_sample_data(spark, small_data):
    groups = reference_groups(collect_rows(queries.read_texts(spark, small_data)))
    expected = {doc_id: (f"{value:016x}", group) for doc_id, value, group in groups}
    assert collect_by_key(queries.simhash_duplicates(spark, small_data)) == expected
