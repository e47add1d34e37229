"""Test substring deduplication against a brute-force scan that tracks every window seen."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelapse.llm import queries, suffix_dedup
from citelapse.llm.suffix_dedup import (
    find_duplicate_suffixes,
    remove_repeated_spans,
    find_repeated_spans,
)
from tests.frames import collect_multiset, collect_by_key, create_df, collect_rows
from tests.llm import corpus


def brute_force(rows, window):
    """Return ``(doc_id, spans, kept)`` per row. Distinct texts with one id must share no window."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed))
        results[doc_id, text] = (
            doc_id,
            spans,
            bytes(b for b, r in zip(data, removed) if not r),
        )
    return Counter(results[row] for row in rows)


def found(docs, window):
    rows = find_repeated_spans(docs, window).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(b"\0a\xff"), max_size=80), st.integers(1, 20))
def test_radix_sort_finds_exactly_the_duplicate_prefixes(values, depth):
    data = bytes(values)
    starts = np.arange(len(data) - depth + 1)
    duplicate_starts = find_duplicate_suffixes(
        data, starts, np.zeros_like(starts), depth
    )
    assert sorted(duplicate_starts) == [
        i for i in starts if data.find(data[i : i + depth]) < i
    ]


@pytest.mark.parametrize(
    ("window", "crowd"), [(1, 1024), (13, 3), (100, 1024), (100, 3)]
)
def test_handles_overlaps_periodic_text_and_skewed_buckets(
    spark, no_broadcast, monkeypatch, window, crowd
):
    monkeypatch.setattr(suffix_dedup, "MAX_CROWDED_RUNS", crowd)
    monkeypatch.setattr(suffix_dedup, "WINDOWS_PER_SLICE", 150)
    rng = random.Random(window)
    line = corpus.generate_prose(0, 12)
    rows = [
        (
            n,
            corpus.generate_prose(n, 20)
            + line * (n % 3)
            + corpus.generate_prose(n % 4, 30),
        )
        for n in range(25)
    ]
    rows += [(30 + n, "".join(rng.choices("ab", k=300))) for n in range(5)]
    rows += [
        (40, "a" * 700),
        (41, "be " * 200),
        (42, "a" * 100),
        (43, "a" * 99),
        (44, "é" * 60),
    ]
    rows += [(50, line[:60]), (51, line[60:]), *corpus.edge_case_rows()]
    assert found(corpus.create_docs_df(spark, rows), window) == brute_force(
        rows, window
    )


def test_handles_long_texts(spark):
    long_text = corpus.generate_prose(1, 400_000)
    rows = [(1, long_text), (2, f"<{long_text}>"), (3, "z" * 3_000_000)]
    result = find_repeated_spans(corpus.create_docs_df(spark, rows))
    assert collect_by_key(result.select("doc_id", "kept")) == {
        1: long_text.encode(),
        2: b"<>",
        3: b"z",
    }


def test_span_removal_keeps_valid_utf8_and_updates_n_chars(spark):
    # In UTF-8, "é" and "è" differ only in the second byte, "ä" and "Ť" only in the first.
    rows = [(1, "ä0123456789é", 12), (2, "-Ť0123456789è-", 14)]
    rows += [(3, "0123456789", 10), (4, None, 7)]
    docs = create_df(spark, rows, "doc_id long, text string, n_chars int")
    trimmed = remove_repeated_spans(docs, 10)
    assert trimmed.dtypes == docs.dtypes
    assert collect_multiset(trimmed) == Counter(
        [rows[0], (2, "--", 2), (4, None, None)]
    )


def test_handles_extra_columns_and_empty_input(spark):
    docs = corpus.with_clashing_columns(corpus.create_docs_df(spark, [(1, "abcabc")]))
    corpus.assert_preserves_clashing_columns(
        find_repeated_spans(docs, 3), {"spans", "kept"}
    )
    assert find_repeated_spans(docs.limit(0)).count() == 0


def test_repeated_bytes_on_sample_data(spark, small_data):
    expected = {}
    for doc_id, spans, kept_bytes in brute_force(
        collect_rows(queries.read_texts(spark, small_data)), 100
    ):
        n_removed = sum(end - start for start, end in spans)
        expected[doc_id] = (
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    assert collect_by_key(queries.repeated_bytes(spark, small_data)) == expected
