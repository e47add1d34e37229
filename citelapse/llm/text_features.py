"""Surface features that separate prose from low-quality text in any space-delimited language."""

import unicodedata

import numpy as np

from citelapse.llm.batches import changes
from citelapse.llm.hashing import ngram_hashes, true_runs, word_hashes

# Character classes. Each has a ``<class>_share`` feature: its fraction of the text's characters.
CHAR_CLASSES = (
    "space",
    "lower",
    "upper",
    "digit",
    "full_stop",
    "comma",
    "exclamation",
    "symbol",
)

FEATURES = (
    *(f"{char_class}_share" for char_class in CHAR_CLASSES),
    "byte_entropy",
    "log_words",
    "mean_word_length",
    "short_word_share",
    "letter_first_share",
    "letter_last_share",
    "top_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "log_line_length",
    "repeated_line_share",
)

SHORT_WORD_LENGTH = 3
PHRASE_WORDS = 5

_SPACE, _LOWER, _UPPER, _DIGIT, _FULL_STOP, _COMMA, _EXCLAMATION, _SYMBOL = range(
    len(CHAR_CLASSES)
)


def _build_char_class_table() -> np.ndarray:
    """Map each BMP code point to its character class. Higher code points use the last entry."""
    class_by_category = {"L": _LOWER, "M": _LOWER, "N": _DIGIT}
    categories = map(unicodedata.category, map(chr, range(1 << 16)))
    table = np.uint8(
        [
            _UPPER if c == "Lu" else class_by_category.get(c[0], _SYMBOL)
            for c in categories
        ]
    )
    overrides = {
        _SPACE: " \t\n\v\f\r",
        _FULL_STOP: ".?。",
        _COMMA: ",;:'’\"()-",
        _EXCLAMATION: "!",
    }
    for char_class, characters in overrides.items():
        table[list(map(ord, characters))] = char_class
    return table


_CHAR_CLASS_TABLE = _build_char_class_table()


def measure(data: bytes) -> list[float]:
    """Extract the ``FEATURES`` of a full UTF-8 text. Returns all zeros if it has no words."""
    words = word_hashes(data)
    if not len(words):
        return [0.0] * len(FEATURES)
    code_points = np.frombuffer(
        data.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    char_classes = _CHAR_CLASS_TABLE.take(code_points, mode="clip")
    starts, ends = true_runs(char_classes != _SPACE)
    is_letter = (char_classes == _LOWER) | (char_classes == _UPPER)
    byte_counts = np.bincount(np.frombuffer(data, np.uint8))
    byte_probs = byte_counts[byte_counts > 0] / len(data)
    word_counts = np.bincount(changes(np.sort(words)).cumsum())
    lines = [line for line in data.splitlines() if line.strip()]
    return [
        *np.bincount(char_classes, minlength=len(CHAR_CLASSES)) / len(char_classes),
        -byte_probs @ np.log2(byte_probs),
        np.log(len(words)),
        (ends - starts).sum() / len(words),
        np.count_nonzero(ends - starts <= SHORT_WORD_LENGTH) / len(words),
        np.count_nonzero(is_letter[starts]) / len(words),
        np.count_nonzero(is_letter[ends - 1]) / len(words),
        (word_counts.max() - 1) / len(words),
        np.count_nonzero(~changes(words)) / len(words),
        _duplicate_ratio(words),
        _duplicate_ratio(ngram_hashes(words, 2)),
        _duplicate_ratio(ngram_hashes(words, PHRASE_WORDS)),
        np.log(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
    ]


def _duplicate_ratio(hashes: np.ndarray) -> float:
    return np.count_nonzero(~changes(np.sort(hashes))) / max(1, len(hashes))
