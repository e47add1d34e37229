"""Tests that chunking and packing preserve token ids and produce nearly full sequences."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citelapse.llm import queries, tokens
from citelapse.llm.packing import pack_pieces, build_sequences, shortest_pack_first
from citelapse.llm.tokens import Vocabulary, token_pieces
from tests.frames import collect_multiset, create_df, collect_rows
from tests.llm import corpus


def make_vocabulary(name="word_bpe_49k.json", by_word=True, **options):
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], name), 1, by_word, **options
    )


def expected_pieces(rows, vocabulary, max_length):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = vocabulary.spell_specials
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for start in range(0, len(ids), max_length):
            piece = ids[start : start + max_length]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def sequence_fill_ratio(packed_rows, max_length):
    pieces_by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    for pieces in pieces_by_sequence.values():
        *starts, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == starts and end <= max_length
    return sum(row.length for row in packed_rows) / (
        len(pieces_by_sequence) * max_length
    )


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**12)))
def test_packing_patterns_preserve_length_histogram(histogram):
    patterns = shortest_pack_first(histogram, 24)
    packed_counts = Counter()
    for n_tokens, entries, count in patterns:
        assert n_tokens == sum(length * repeats for length, repeats in entries) <= 24
        packed_counts.update({length: repeats * count for length, repeats in entries})
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_piece_is_assigned_to_shortest_pack():
    entries = [
        pattern.entries for pattern in shortest_pack_first({8: 1, 6: 1, 2: 1}, 10)
    ]
    assert sorted(entries) == [((6, 1), (2, 1)), ((8, 1),)]


@pytest.mark.parametrize(
    "options",
    [{}, {"spell_specials": True}, {"name": "byte_bpe_50k.json", "by_word": False}],
)
def test_token_ids_match_reference_tokenizer(spark, options):
    rows = [
        (1, "It's  A\r\ntest, 1234! <|endoftext|> J̌ ́e ΟΔΟΣ\x1cx"),
        (2, "w" * 3000),
    ]
    rows += [(3, corpus.generate_prose(3, 60_000)), *corpus.edge_case_rows()]
    pieces_df = token_pieces(
        corpus.create_docs_df(spark, rows), make_vocabulary(**options), 64
    )
    assert collect_multiset(pieces_df) == Counter(
        expected_pieces(rows, make_vocabulary(**options), 64)
    )


def test_pieces_round_trip_through_packed_sequences(spark):
    rows = [
        (i, corpus.generate_prose(i % 40, i % 40)) for i in range(120)
    ] + corpus.edge_case_rows()
    pieces_df = token_pieces(corpus.create_docs_df(spark, rows), make_vocabulary(), 32)
    packed_df = pack_pieces(pieces_df, 32)
    assert sequence_fill_ratio(packed_df.collect(), 32) > 0.95
    assert collect_multiset(packed_df) == collect_multiset(
        pack_pieces(pieces_df.orderBy("ids").repartition(2), 32)
    )
    unpacked = Counter()
    for _, lengths, ids in build_sequences(packed_df, 32, pad_id=258).collect():
        *pieces, padding = np.split(
            np.frombuffer(ids, "<u4"), list(accumulate(lengths))
        )
        unpacked.update((piece.tobytes(),) for piece in pieces)
        assert list(padding) == [258] * (32 - sum(lengths))
    assert unpacked == collect_multiset(pieces_df.select("ids"))


def test_handles_skewed_lengths_clashing_columns_and_empty_input(spark):
    pieces_df = corpus.with_clashing_columns(
        spark.range(1000).selectExpr("3 AS length", "id % 400")
    )
    packed_df = pack_pieces(pieces_df, 30)
    assert sequence_fill_ratio(packed_df.collect(), 30) == 1
    corpus.assert_preserves_clashing_columns(packed_df, {"sequence_id", "offset"})
    assert (
        pack_pieces(
            token_pieces(corpus.create_docs_df(spark, []), make_vocabulary(), 8), 8
        ).count()
        == 0
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, [(None,), (0,), (4,), (5,)], "length int"), 4)


def test_packed_pieces_match_reference_on_sample_data(spark, medium_data):
    packed_rows = queries.packed_pieces(spark, medium_data).collect()
    rows = collect_rows(queries.read_texts(spark, medium_data))
    pieces = expected_pieces(rows, make_vocabulary(), 2048)
    expected = [(*span, zlib.crc32(ids), total) for *span, total, ids in pieces]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert sequence_fill_ratio(packed_rows, 2048) > 0.99


def encode_texts(texts):
    return tokens._build_encoder(
        Path(make_vocabulary().path).read_bytes(), make_vocabulary()
    )(pa.array(texts))


def test_stem_is_encoded_once_across_variants(monkeypatch):
    encoded_words = []
    original_encode = tokens._encode_words

    def encode_spy(tokenizer, words):
        encoded_words.extend(words.to_pylist())
        return original_encode(tokenizer, words)

    monkeypatch.setattr(tokens, "_encode_words", encode_spy)
    encode_texts(["Été été, ÉTÉ. été's", "summer, Summer."])
    assert sorted(filter(None, encoded_words)) == ["'s", ",", ".", "summer", "été"]


def test_stem_splitting_preserves_token_ids():
    chars = [chr(code) for code in range(0x370)]
    texts = [
        template.format(c)
        for c in chars
        for template in ("{}", "{}b", "Ab{}", "J{}s", "a.{}")
    ]
    parts = [
        "",
        "It",
        "ß",
        "'S",
        "'ll",
        "7",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "̸",
        "=",
        "Σ",
    ]
    texts += map("".join, product(parts, repeat=3))
    tokenizer = Tokenizer.from_file(make_vocabulary().path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encode_texts(texts)
    ] == expected
