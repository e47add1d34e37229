"""Fingerprint texts with Merkle trees: roots test equality, differing branches locate edits.

The tree levels are root, sections, paragraphs (single lines) and sentences, and each level covers
every character. A section ends at a blank line, and also at a content-defined boundary chosen by
paragraph digest about every eight paragraphs, so an insertion does not shift later sections.
Trees can be stored and compared later without the original texts.
"""

import re
from bisect import bisect_right
from collections import Counter
from hashlib import blake2b
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.llm.batches import cell_udf
from citelapse.llm.documents import valid_text

DIGEST_BYTES = 16
PARAGRAPHS_PER_SECTION = 8

# Ordered from root to leaves. Each level stores its nodes' concatenated digests and end offsets.
LEVELS = ("root", "sections", "paragraphs", "sentences")
TREE_SCHEMA = ", ".join(
    f"{level} struct<digests: binary, ends: array<int>>" for level in LEVELS
)

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_DIFF_SCHEMA = f"likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}"
_SENTENCE_PATTERN = re.compile(r"(?:[^.!?。\n]++|[.!?]++(?!\s))*+[.!?。]*+[^\S\n]*+\n?")

Tree = dict[str, dict]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root digest as ``fingerprint``, without a shuffle.

    Fingerprints match if and only if the texts do, with null treated as the empty string. Each row
    is hashed independently and in full, so very long texts, null ids, duplicate rows and empty
    tables need no special handling. Existing columns with the output names are overwritten.
    """
    with_trees = docs.withColumn("tree", merkle_tree("text"))
    return with_trees.withColumn("fingerprint", root_digest(F.col("tree")))


def merkle_tree(text: str) -> Column:
    """Build the Merkle tree of a text column as a ``TREE_SCHEMA`` struct."""
    return cell_udf(build_tree, TREE_SCHEMA)(valid_text(text))


def root_digest(tree: Column) -> Column:
    """Return a tree's root digest as a hex string."""
    return F.lower(F.hex(tree["root"]["digests"]))


def diff_trees(old: Column, new: Column) -> Column:
    """Diff two tree columns. Return null if either is null, otherwise a struct with:

    - ``removed`` and ``added``: the code point spans of sentences found only in the old text and
      only in the new text, respectively. Sentences that were only moved appear in neither;
    - ``likeness``: the fraction of both texts' characters outside these spans, 1 if both are empty.
    """
    return cell_udf(compare_trees, f"struct<{_DIFF_SCHEMA}>")(old, new)


def compare_texts(text: str, *other_cols: str) -> Column:
    """Compare a text column with other columns without serializing trees between processes.

    Returns a struct with the text's ``fingerprint`` and a nested struct named after each other
    column, holding that column's ``fingerprint`` and its ``diff_trees`` fields against ``text``.
    """

    def compare(*texts: str) -> tuple:
        trees = list(map(build_tree, texts))
        base_root, *roots = (tree["root"]["digests"].hex() for tree in trees)
        diffs = (compare_trees(trees[0], other) for other in trees[1:])
        return base_root, *(
            {"fingerprint": root} | diff for root, diff in zip(roots, diffs)
        )

    fields = (
        f"`{name}` struct<fingerprint: string, {_DIFF_SCHEMA}>" for name in other_cols
    )
    schema = ", ".join(["fingerprint string", *fields])
    return cell_udf(compare, schema)(*map(valid_text, (text, *other_cols)))


def build_tree(text: str) -> Tree:
    """Build the Merkle tree of a single text."""
    sentences = _SENTENCE_PATTERN.findall(text)[:-1]
    ends = list(accumulate(map(len, sentences)))
    digests = b"".join(
        [_digest(sentence.encode(), b"sentences") for sentence in sentences]
    )
    leaves = {"digests": digests, "ends": ends}

    paragraphs = _build_parent_level(
        leaves, [text[end - 1] == "\n" for end in ends], b"paragraphs"
    )
    lines = (text[start:end] for start, end in pairwise([0, *paragraphs["ends"]]))
    hashed_lines = zip(lines, paragraphs["digests"][::DIGEST_BYTES])
    is_boundary = [
        line.isspace() or byte % PARAGRAPHS_PER_SECTION == 0
        for line, byte in hashed_lines
    ]
    sections = _build_parent_level(paragraphs, is_boundary, b"sections")
    root = {"digests": _digest(sections["digests"], b"root"), "ends": [len(text)]}
    return dict(zip(LEVELS, (root, sections, paragraphs, leaves)))


def compare_trees(old: Tree | None, new: Tree | None) -> dict | None:
    """Diff two trees top-down, descending only into nodes with no match in the other tree."""
    if old is None or new is None:
        return None
    (old_length,), (new_length,) = old["root"]["ends"], new["root"]["ends"]
    removed, added = [(0, old_length)], [(0, new_length)]
    for level in LEVELS:
        old_nodes = _nodes_in_spans(old[level], removed)
        new_nodes = _nodes_in_spans(new[level], added)
        removed, added = _unmatched_spans(old_nodes, new_nodes), _unmatched_spans(
            new_nodes, old_nodes
        )
    changed_chars = sum(end - start for start, end in removed + added)
    similarity = 1 - changed_chars / max(1, old_length + new_length)
    return {"likeness": similarity, "removed": removed, "added": added}


def _digest(data: bytes, level: bytes) -> bytes:
    return blake2b(data, digest_size=DIGEST_BYTES, person=level).digest()


def _build_parent_level(children: dict, is_boundary: list[bool], level: bytes) -> dict:
    """Group children into parent nodes, ending one at each boundary and at the last child."""
    bounds = [
        0,
        *(
            n
            for n, is_last in enumerate(is_boundary, 1)
            if is_last or n == len(is_boundary)
        ),
    ]
    groups = (
        children["digests"][a * DIGEST_BYTES : b * DIGEST_BYTES]
        for a, b in pairwise(bounds)
    )
    return {
        "digests": b"".join([_digest(group, level) for group in groups]),
        "ends": [children["ends"][bound - 1] for bound in bounds[1:]],
    }


def _nodes_in_spans(
    level: dict, spans: list[tuple[int, int]]
) -> list[tuple[bytes, int, int]]:
    """Return ``(digest, start, end)`` for each of a level's nodes within the spans."""
    digests, ends = level["digests"], level["ends"]
    return [
        (
            digests[n * DIGEST_BYTES : (n + 1) * DIGEST_BYTES],
            ends[n - 1] if n else 0,
            ends[n],
        )
        for start, end in spans
        for n in range(bisect_right(ends, start), bisect_right(ends, end))
    ]


def _unmatched_spans(nodes: list, other_nodes: list) -> list[tuple[int, int]]:
    """Return the merged spans of the multiset difference ``nodes - other_nodes``, by digest."""
    digest_counts = Counter(digest for digest, _, _ in other_nodes)
    spans = []
    for digest, start, end in nodes:
        if digest_counts.get(digest):
            digest_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return spans
