"""A character 4-gram language model: the probability of each letter given the previous three.

The alphabet has 32 symbols: a word boundary, a to z, and five buckets for all other letters.
Contexts never extend into the previous word. The model has a fixed size of one megabyte.
"""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.llm.batches import Batches, split_batches
from citelapse.llm.documents import valid_text

ORDER = 4
SYMBOL_BITS = 5
N_GRAMS = 1 << SYMBOL_BITS * ORDER
BOUNDARY = 0

# Costs are negative log probabilities, quantised to this many integer units per nat.
UNITS_PER_NAT = 10

CHARACTERS_PER_SLICE = 1 << 20


def _build_symbol_table() -> np.ndarray:
    """Map each BMP code point to a symbol. The last entry also covers all higher code points."""
    bmp_codes = np.arange(1 << 16)
    is_letter = [unicodedata.category(chr(code))[0] in "LM" for code in range(1 << 16)]
    symbols = np.where(is_letter, 27 + bmp_codes % 5, BOUNDARY).astype(np.uint8)
    symbols[ord("a") : ord("z") + 1] = range(1, 27)
    return symbols


_SYMBOL = _build_symbol_table()


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def to_symbols(characters: np.ndarray) -> np.ndarray:
    """Map lower-case code points to model symbols."""
    return _SYMBOL.take(characters, mode="clip")


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train on all texts in ``docs`` and return the cost of each n-gram's last symbol.

    An n-gram's index packs its symbols as base-32 digits, with the earliest most significant.
    """
    ngram_counts = (
        docs.select(valid_text())
        .mapInArrow(_count_ngrams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(N_GRAMS)
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["n"].to_numpy()
    costs = -np.log(_witten_bell(counts.reshape([1 << SYMBOL_BITS] * ORDER))).ravel()
    costs[BOUNDARY] = 0  # Consecutive non-letters count as a single word boundary.
    return np.round(costs * UNITS_PER_NAT).clip(max=255).astype(np.uint8)


def _count_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(N_GRAMS, np.int64)
    for batch in split_batches(batches):
        text = " " * ORDER + " ".join(batch[0].to_pylist()).lower() + " "
        for start in range(0, len(text) - ORDER + 1, CHARACTERS_PER_SLICE):
            chunk = text[start : start + CHARACTERS_PER_SLICE + ORDER - 1]
            counts += np.bincount(
                _ngram_indices(to_symbols(code_points(chunk))), minlength=N_GRAMS
            )
    counts[BOUNDARY] = 0
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "n": counts[observed]})


def _ngram_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the index of the n-gram ending at each symbol that has a full context."""
    ngrams = symbols[ORDER - 1 :].astype(np.int32)
    in_word = True
    for lag in range(1, ORDER):
        lagged = symbols[ORDER - 1 - lag : -lag] * in_word
        ngrams |= lagged.astype(np.int32) << SYMBOL_BITS * lag
        in_word = lagged != BOUNDARY
    return ngrams


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed probabilities along the last axis.

    Contexts with many distinct continuations give more weight to the lower-order model.
    """
    lower_order = (
        _witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )
