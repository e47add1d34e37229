"""Encode documents as token ids with a pretrained tokenizer."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from citelapse.llm.batches import (
    Batches,
    MemoizedArrayFunction,
    arrow_type,
    list_offsets,
    split_batches,
)
from citelapse.llm.documents import valid_text

WORDS_PER_CALL = 128

_ID = np.dtype("<u4")
_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"

# The stem is a word's leading Latin-1 letters, if followed by an ASCII character or the word's end.
_STEM_AND_REST = r"(?s)^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-@\[-`{-~].*|)$"

# The pipeline of an uncased tokenizer, which lowercases a stem and passes it to the model separately.
_UNCASED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_UNCASED_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNCASED_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _UNCASED_PARTS},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class Vocabulary:
    """The path of a Hugging Face ``tokenizers`` file and the EOS token id that ends each document.

    The file is read on the driver. Set ``by_word`` for a tokenizer that splits on whitespace and
    discards it: each task then encodes each distinct word once, which is several times faster.
    With ``spell_specials``, special token strings in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    by_word: bool = False
    spell_specials: bool = False


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, max_length: int) -> DataFrame:
    """Tokenize each document, append EOS, and split it into pieces of at most ``max_length`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, ids)`` per piece, where ``start`` is the token
    offset in the document and ``ids`` holds unsigned little-endian 32-bit integers. A null or empty
    text yields only the EOS token. Every row is encoded without truncation, including rows with null
    or duplicate ids. Other columns are ignored, and empty input returns an empty result.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for one id")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_bytes()
    )
    piece_type = arrow_type(_PIECES)
    eos_bytes = np.array(vocabulary.end_id, _ID).tobytes()

    def tokenize_partition(batches: Batches) -> Batches:
        encode = _build_encoder(tokenizer_json.value, vocabulary)
        for batch in split_batches(batches):
            pieces = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids = np.frombuffer(ids + eos_bytes, _ID)
                for start in range(0, len(ids), max_length):
                    piece = ids[start : start + max_length]
                    pieces.append(
                        (doc_id, start, len(piece), len(ids), piece.tobytes())
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))

    texts = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    return texts.mapInArrow(tokenize_partition, _PIECES)


def _build_encoder(
    tokenizer_json: bytes, vocabulary: Vocabulary
) -> Callable[[pa.Array], list[bytes]]:
    # Each task has one core, so stop the tokenizer from starting a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = vocabulary.spell_specials
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not vocabulary.by_word:
        return lambda texts: [
            _encode_to_ids(tokenizer, [text.as_py()]).tobytes() for text in texts
        ]

    word_encoder = MemoizedArrayFunction(
        _build_stem_encoder(tokenizer)
        if _supports_stem_splitting(tokenizer)
        else _build_word_encoder(tokenizer)
    )

    def encode(texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        encoded = pa.ListArray.from_arrays(
            list_offsets(words), word_encoder(words.flatten())
        )
        return pc.binary_join(encoded, b"").to_pylist()

    return encode


def _supports_stem_splitting(tokenizer: Tokenizer) -> bool:
    """Check whether encoding a word's lowercased stem and remainder separately always preserves its ids."""
    normalizer, pre_tokenizer = (
        {} if step is None else json.loads(step.__getstate__())
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        normalizer.get("normalizers") == _UNCASED_NORMALIZERS
        and pre_tokenizer.get("pretokenizers") == _UNCASED_PRE_TOKENIZERS
        and not any(
            token.single_word or token.content[:1].isalpha() for token in added_tokens
        )
    )


def _build_stem_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder like ``_build_word_encoder`` that caches stems and skips their normalization.

    For example, "The", "the" and "the," share one cache entry.
    """
    stem_tokenizer = Tokenizer(tokenizer.model)
    stem_tokenizer.pre_tokenizer = tokenizer.pre_tokenizer[1]
    stem_encoder = MemoizedArrayFunction(_build_word_encoder(stem_tokenizer))
    suffix_encoder = _build_word_encoder(tokenizer)

    def encode(words: pa.Array) -> pa.Array:
        stems, suffixes = pc.extract_regex(words, _STEM_AND_REST).flatten()
        suffixes = pc.coalesce(suffixes, words).dictionary_encode()
        stem_ids = stem_encoder(pc.utf8_lower(stems.fill_null("")))
        suffix_ids = suffix_encoder(suffixes.dictionary).take(suffixes.indices)
        return pc.binary_join_element_wise(stem_ids, suffix_ids, b"")

    return encode


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    return partial(_encode_words, tokenizer)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token ids. Words are encoded in batches, delimited by a newline token."""
    batch_offsets = np.append(
        np.arange(0, len(words), WORDS_PER_CALL), len(words)
    ).astype(np.int32)
    batch_texts = pc.binary_join(
        pa.ListArray.from_arrays(batch_offsets, words), "\n"
    ).to_pylist()
    ids = _encode_to_ids(tokenizer, [f"{text}\n" for text in batch_texts])
    is_delimiter = ids == tokenizer.token_to_id("\n")
    ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
    offsets = np.append(0, ends * _ID.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_delimiter])]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _encode_to_ids(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return np.fromiter(chain.from_iterable(batch[0].ids for batch in encodings), _ID)
