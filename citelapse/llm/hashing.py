"""Word tokenization, n-gram hashing and minimizers for a single text.

A word is a run of bytes other than ASCII whitespace.
"""

import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from citelapse.llm.batches import changes

WORD_SLICE_BYTES = 1 << 19

_SPACE = re.compile(rb"\s")
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(29)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def word_lists(data: bytes) -> Iterator[list[bytes]]:
    """Yield the ASCII-lowercased words of a text in bounded-size chunks."""
    start = 0
    while start < len(data):
        space_match = _SPACE.search(data, start + WORD_SLICE_BYTES)
        end = space_match.start() if space_match else len(data)
        yield data[start:end].lower().split()
        start = end


def word_hashes(data: bytes) -> np.ndarray:
    """Return a 32-bit hash of each word, ignoring ASCII case."""
    return np.fromiter(
        map(zlib.crc32, chain.from_iterable(word_lists(data))), np.uint32
    )


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    return true_runs(~_IS_SPACE.take(np.frombuffer(data, np.uint8)))


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each maximal run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[::2], boundaries[1::2]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each range, concatenated in order."""
    return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    return (values ^ (values >> _FOLD)) * _GOLDEN_RATIO


def ngram_hashes(tokens: np.ndarray, ngram_size: int, span: int = 1) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, given tokens or precomputed ``span``-gram hashes."""
    hashes = tokens.astype(np.uint64) * _GOLDEN_RATIO
    for step in _doubling_steps(ngram_size, span):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


class Minimizers(NamedTuple):
    """Runs of consecutive windows that share the same minimum hash."""

    first_window: np.ndarray
    position: np.ndarray
    recurs: np.ndarray


def minimizers(hashes: np.ndarray, width: int) -> Minimizers:
    """Group sliding windows of ``width`` hashes into runs that share a minimizer.

    Identical windows select the same hash regardless of their offset. ``position`` locates the
    minimizer of a run's first window, and ``recurs`` flags runs whose later windows select it at
    another position, as in periodic text. A run has fewer than ``2 * width`` windows, and about
    ``width / 2`` in typical text.
    """
    argmins = sliding_argmin(hashes, width)
    change_points = np.flatnonzero(changes(argmins))
    positions = argmins[change_points]
    is_start = changes(hashes[positions], change_points // width)
    return Minimizers(
        change_points[is_start],
        positions[is_start],
        ~np.append(is_start, True)[1:][is_start],
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum per ``width`` window, comparing the high 32 bits."""
    sort_keys = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
    return (sort_keys & _LOW_HALF).view(np.int64)


def _doubling_steps(target_span: int, span: int = 1) -> Iterator[int]:
    """Yield increments that grow ``span`` to ``target_span``, at most doubling it each time."""
    while span < target_span:
        step = min(span, target_span - span)
        yield step
        span += step
