"""Tests for Merkle trees: root hashes identify texts and tree diffs locate edits."""

from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citelapse.llm.merkle import (
    DIGEST_BYTES,
    LEVELS,
    build_tree,
    compare_texts,
    compare_trees,
    fingerprint_documents,
    diff_trees,
)
from tests.frames import collect_by_key, collect_rows
from tests.llm import corpus

TEXTS = st.text("ab.! \n\r。\N{GRINNING FACE}", max_size=40)


def sentences(text):
    return Counter(
        text[a:b] for a, b in pairwise([0, *build_tree(text)["sentences"]["ends"]])
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_each_level_covers_text_and_subdivides_parent_level(text):
    boundaries = [{0, *build_tree(text)[level]["ends"]} for level in LEVELS]
    assert all(max(offsets) == len(text) for offsets in boundaries)
    assert all(parent <= child for parent, child in pairwise(boundaries))


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_tree_diff_matches_brute_force_sentence_diff(prefix, old, new, suffix):
    old = prefix + old + suffix
    new = prefix + new + suffix
    assert (build_tree(old)["root"] == build_tree(new)["root"]) == (old == new)
    diff = compare_trees(build_tree(old), build_tree(new))
    for spans, text, other_text in (
        (diff["removed"], old, new),
        (diff["added"], new, old),
    ):
        unmatched = sentences(text) - sentences(other_text)
        assert sum(b - a for a, b in spans) == sum(map(len, unmatched.elements()))


def test_inserting_paragraph_changes_at_most_one_section():
    def get_section_digests(text):
        digests = build_tree(text)["sections"]["digests"]
        return {
            digests[i : i + DIGEST_BYTES] for i in range(0, len(digests), DIGEST_BYTES)
        }

    text = corpus.generate_prose(1, 9000)
    assert (
        len(get_section_digests(text)) > 15
        and len(get_section_digests(text) - get_section_digests(f"New.\n{text}")) <= 1
    )


def test_persisted_trees_locate_edit_in_long_text(spark, tmp_path):
    prefix = corpus.generate_prose(1, 200_000) + "\n"
    suffix = corpus.generate_prose(2, 50)
    old = f"{prefix}Stays. Goes away. {suffix}"
    new = f"{prefix}Stays. Comes! {suffix}"
    for name, rows in (
        ("old", [(1, old), (2, None), (3, "a")]),
        ("new", [(1, new), (2, "")]),
    ):
        trees_df = fingerprint_documents(corpus.create_docs_df(spark, rows))
        trees_df.select("doc_id", F.col("tree").alias(name)).write.parquet(
            f"{tmp_path}/{name}"
        )
    old_df, new_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("old", "new")
    )
    diff_col = diff_trees(F.col("old"), F.col("new"))
    diffs = collect_by_key(
        old_df.join(new_df, "doc_id", "left").select("doc_id", diff_col)
    )
    assert [old[a:b] for a, b in diffs[1].removed] == ["Goes away. "]
    assert [new[a:b] for a, b in diffs[1].added] == ["Comes! "]
    assert diffs[1].likeness == pytest.approx(1 - 18 / len(old + new))
    assert (tuple(diffs[2]), diffs[3]) == ((1, [], []), None)


def test_compares_texts_without_persisting_trees(spark):
    versions_df = spark.sql(
        "SELECT 'One. Two.' AS a, 'One. Three.' AS b, string(NULL) AS c"
    )
    [[actual]] = versions_df.select(compare_texts("a", "a", "b", "c")).collect()
    assert tuple(actual.a) == (actual.fingerprint, 1, [], [])
    assert actual.b[1:] == (0.5, [(5, 9)], [(5, 11)]) and actual.c[1:] == (
        0,
        [(0, 9)],
        [],
    )


def test_handles_edge_cases_clashing_columns_and_empty_input(spark):
    docs = corpus.with_clashing_columns(
        corpus.create_docs_df(spark, corpus.edge_case_rows())
    )
    result_df = fingerprint_documents(docs)
    rows = collect_rows(result_df.select(F.coalesce("text", F.lit("")), "fingerprint"))
    assert len(rows) == len(corpus.edge_case_rows())
    assert (
        len(set(rows))
        == len({text for text, _ in rows})
        == len({root for _, root in rows})
    )
    corpus.assert_preserves_clashing_columns(result_df, {"tree", "fingerprint"})
    assert fingerprint_documents(docs.limit(0)).count() == 0
