"""Undo leetspeak, inserted separators and repeated letters with a noisy-channel model.

Each input character can be decoded as itself, as a letter that it resembles, or as noise. The
channel model assigns a cost to each candidate, the ``character_model`` to each letter sequence, and
the Viterbi algorithm finds the lowest-cost path through the resulting lattice.

The model's context resets at word boundaries, so paths converge at ordinary whitespace. Texts are
therefore split into segments there, and each task decodes each distinct segment only once.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from citelapse.llm.batches import (
    MemoizedArrayFunction,
    array_udf,
    changes,
    list_offsets,
)
from citelapse.llm.character_model import (
    BOUNDARY,
    N_GRAMS,
    SYMBOL_BITS,
    UNITS_PER_NAT,
    code_points,
    to_symbols,
)
from citelapse.llm.documents import valid_text
from citelapse.llm.hashing import expand_ranges, true_runs

# Leetspeak characters and the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*/~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel model costs for substituting, keeping or dropping a character.
LOOKALIKE_AS_LETTER_COST = 1 * UNITS_PER_NAT
LOOKALIKE_AS_LITERAL_COST = 8 * UNITS_PER_NAT
DROP_FROM_PAIR_COST = 9 * UNITS_PER_NAT
DROP_FROM_RUN_COST = 1 * UNITS_PER_NAT
DROP_BETWEEN_WORDS_COST = 7 * UNITS_PER_NAT
KEEP_BETWEEN_LETTERS_COST = 6 * UNITS_PER_NAT

# Minimum count and maximum length of consecutive words that may be a single spaced-out word.
SPACED_WORDS, SPACED_WORD_LENGTH = 3, 2

# Longer segments are decoded in chunks of this many characters.
MAX_STEPS = 128
CHARACTERS_PER_SLICE = 1 << 18

_END, _NOISE, _NO_ARC = ord("\n"), -1, -1
_N_STATES = N_GRAMS >> SYMBOL_BITS


def _build_lookalike_table() -> np.ndarray:
    table = np.zeros((128, max(map(len, LOOKALIKES.values()))), np.int32)
    for character, letters in LOOKALIKES.items():
        table[ord(character), : len(letters)] = code_points(letters)
    return table


_LOOKALIKE_TABLE = _build_lookalike_table()


class Lattice(NamedTuple):
    """Output characters and channel costs, indexed by position and arc."""

    characters: np.ndarray
    costs: np.ndarray


def deobfuscate_text(model: np.ndarray, text_col: str = "text") -> Column:
    """Return the most likely plain text, lower-cased and single-spaced. Null becomes empty."""
    restore = MemoizedArrayFunction(partial(restore_segments, model))

    def deobfuscate_batch(texts: pa.Array) -> pa.Array:
        parts = split_segments(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(parts.offsets, restore(parts.values)), " "
        )

    return array_udf(deobfuscate_batch, "string")(valid_text(text_col))


def split_segments(texts: pa.Array) -> pa.ListArray:
    """Split each text on whitespace, keeping runs of very short words together."""
    tokens = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    words = tokens.flatten().filter(lengths > 0)
    text_starts = np.searchsorted(np.flatnonzero(lengths), list_offsets(tokens))

    is_short = lengths[lengths > 0] <= SPACED_WORD_LENGTH
    continues_short_run = np.append(is_short, False) & np.append(False, is_short)
    continues_short_run[text_starts] = False
    starts, ends = true_runs(continues_short_run)
    is_spaced = ends - starts >= SPACED_WORDS - 1
    is_segment_start = np.ones(len(words) + 1, bool)
    is_segment_start[expand_ranges(starts[is_spaced], (ends - starts)[is_spaced])] = (
        False
    )
    offsets = np.flatnonzero(is_segment_start).astype(np.int32)
    segments = pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_starts).astype(np.int32), segments
    )


def restore_segments(model: np.ndarray, parts: pa.Array) -> pa.Array:
    """Return the lowest-cost decoding of each segment."""
    if not len(parts):
        return parts
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), "\n")[
        0
    ].as_py()
    text, start, restored = text.lower() + "\n", 0, []
    while start < len(text):
        limit = start + CHARACTERS_PER_SLICE
        end = text.rfind("\n", start, limit) + 1 or limit
        decoded = _decode(model, code_points(text[start:end]))
        restored.append(decoded[decoded != _NOISE].tobytes().decode("utf-32-le"))
        start = end
    return pc.split_pattern(pa.array(["".join(restored)]), "\n").values[:-1]


def _decode(model: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Decode each character of newline-delimited segments, searching only ambiguous chunks."""
    lattice = build_lattice(observed)
    line_ids = np.append(0, (observed[:-1] == _END).cumsum())
    offset_in_line = (
        np.arange(len(observed)) - np.flatnonzero(changes(line_ids))[line_ids]
    )
    starts = np.flatnonzero(offset_in_line % MAX_STEPS == 0)
    ends = np.append(starts[1:], len(observed))
    is_ambiguous = np.logical_or.reduceat(
        (lattice.costs[:, 1:] != _NO_ARC).any(axis=1), starts
    )
    decoded = observed.copy()
    for positions, characters in viterbi(
        model, lattice, starts[is_ambiguous], ends[is_ambiguous]
    ):
        decoded[positions] = characters
    return decoded


def build_lattice(observed: np.ndarray) -> Lattice:
    """Build each character's arcs: keep it, substitute a lookalike letter, or drop it as noise."""
    is_letter = to_symbols(observed) != BOUNDARY
    letters = _LOOKALIKE_TABLE.take(observed, axis=0, mode="clip")
    # Lines with no letters are numbers or decoration, so leave them unchanged.
    line_ids = np.append(0, (observed[:-1] == _END).cumsum())
    is_lookalike = (letters[:, 0] > 0) & (np.bincount(line_ids, is_letter) > 0)[
        line_ids
    ]
    in_word = np.pad(is_letter | is_lookalike, 2)
    lag2, lag1, current, lead1, lead2 = (
        in_word[i : i + len(observed)] for i in range(5)
    )

    is_run_start = changes(observed)
    run_ids = is_run_start.cumsum()
    repeat_costs = np.where(
        np.bincount(run_ids)[run_ids] > 2, DROP_FROM_RUN_COST, DROP_FROM_PAIR_COST
    )
    is_separator = np.isin(observed, code_points(SEPARATORS)) & lag1 & lead1
    is_letter_spacing = is_separator & ~lag2 & ~lead2

    is_unlikely_literal = is_lookalike & (observed != ord("!"))
    keep_costs = np.select(
        [is_unlikely_literal, is_letter_spacing],
        [LOOKALIKE_AS_LITERAL_COST, KEEP_BETWEEN_LETTERS_COST],
    )
    substitution_costs = np.where(
        is_lookalike[:, None] & (letters > 0), LOOKALIKE_AS_LETTER_COST, _NO_ARC
    )
    drop_conditions = [current & ~is_run_start, is_letter_spacing, is_separator]
    drop_costs = np.select(
        drop_conditions, [repeat_costs, 0, DROP_BETWEEN_WORDS_COST], _NO_ARC
    )
    return Lattice(
        np.column_stack([observed, letters, np.full_like(observed, _NOISE)]),
        np.column_stack([keep_costs, substitution_costs, drop_costs]),
    )


def viterbi(
    model: np.ndarray, lattice: Lattice, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the lowest-cost path through each lattice range, as positions and decoded characters.

    All ranges are decoded in lockstep. Each keeps only its best path to each model context.
    """
    range_ids = np.arange(len(starts))
    state = path_cost = np.zeros(len(starts), np.int64)
    active, backpointers = range_ids, []
    while len(active):
        position = starts[range_ids[active]] + len(backpointers)
        source, arc = np.nonzero(lattice.costs[position] != _NO_ARC)
        parent = active[source]
        position = position[source]
        range_ids = range_ids[parent]
        character = lattice.characters[position, arc]
        symbol = to_symbols(character)
        is_noise = character == _NOISE
        finished = position + 1 == ends[range_ids]
        ngram = state[parent] << SYMBOL_BITS | symbol
        path_cost = (
            path_cost[parent]
            + lattice.costs[position, arc]
            + np.where(is_noise, 0, model[ngram])
        )
        state = np.select(
            [finished, is_noise, symbol == BOUNDARY],
            [0, state[parent], 0],
            ngram % _N_STATES,
        )

        state_key = range_ids * _N_STATES + state
        order = np.argsort(state_key * (path_cost.max() + 1) + path_cost, kind="stable")
        best = order[changes(state_key[order])]
        backpointers.append((position, character, parent, best[finished[best]]))
        active = best[~finished[best]]

    path, selected = [], np.empty(0, np.int64)
    for position, character, parent, best_finished in reversed(backpointers):
        selected = np.concatenate([selected, best_finished])
        path.append((position[selected], character[selected]))
        selected = parent[selected]
    return path
