"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Two suffixes match only if their first ``window`` bytes are equal, so the most-significant-digit
(MSD) radix sort stops at that depth. The groups that are still tied at the end are exactly the
duplicate windows. As in any MSD sort, a suffix in a singleton bucket is dropped from later passes.

1. The leading digit is a window's *anchor* (minimizer): the minimum hash over its substrings of a
   third of its length. Equal windows have the same anchor. So do dozens of adjacent windows, which
   are shuffled as one *run*, without their bytes. Most runs of typical text are pruned here.
2. The remaining runs are joined with their bytes and partitioned by anchor. Each task sorts them by
   successive byte digits.
3. A skewed bucket too large for one task, such as that of a boilerplate line, is distributed across
   the cluster with the full window as its next digit.

Hashes are used only for bucketing. Equality is always determined by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.llm.batches import (
    Batches,
    cell_udf,
    changes,
    flat_map_documents,
    rebatch_by_group,
)
from citelapse.llm.documents import (
    KEY,
    KEY_SCHEMA,
    to_keyed_rows,
    to_keyed_bytes,
    materialize_and_free_shuffle,
    unpack_row,
    unpack_row_with_text,
    to_utf8_bytes,
)
from citelapse.llm.hashing import ngram_hashes, minimizers, expand_ranges, true_runs
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import release

WINDOWS_PER_SLICE = 1 << 16

# A bucket is skewed ("crowded") if it exceeds this fraction of an average partition's runs.
# The threshold is clamped to the limits below.
CROWDED_SHARE = 1 / 8
MIN_CROWDED_RUNS = 256
MAX_CROWDED_RUNS = 16_384


def find_repeated_spans(docs: DataFrame, window: int = 100) -> DataFrame:
    """Find every byte covered by a substring of ``window`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings may overlap but never cross document boundaries. Returns the rows of ``docs`` with

    - ``spans``: the maximal ranges of such bytes, as ``(start, end)`` offsets into the UTF-8 text;
    - ``kept``: the remaining bytes. A span may begin or end inside a multi-byte character.

    Null texts are treated as empty, texts shorter than the window are kept, and long texts are not
    truncated. Null ids sort last, and texts with the same id are ordered by hash. Rows with the same
    id and text count as one document and get the same result. Existing ``spans`` and ``kept``
    columns are overwritten. Empty input returns an empty result.
    """
    deduplicated = _cut_repeats_from_documents(docs, window, whole_characters=False)
    return unpack_row(deduplicated, spans=F.col("cut.spans"), kept=F.col("cut.kept"))


def remove_repeated_spans(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text`` and update ``n_chars``.

    A partially covered character is removed entirely, and a document that loses all its text is
    dropped. Other rows, including those with null or empty text, and all other columns are unchanged.
    """
    deduplicated = _cut_repeats_from_documents(docs, window, whole_characters=True)
    is_unchanged = F.size("cut.spans") == 0
    text = F.when(is_unchanged, F.col("row.text")).otherwise(
        F.col("cut.kept").cast("string")
    )
    # Drop rows with explode rather than a filter, as predicate pushdown would evaluate the UDF twice.
    remaining = F.when(is_unchanged | (F.length("cut.kept") > 0), F.array(text))
    return unpack_row_with_text(
        deduplicated.select("row", F.explode(remaining).alias("text")), F.col("text")
    )


def _cut_repeats_from_documents(
    docs: DataFrame, window: int, whole_characters: bool
) -> DataFrame:
    """Return ``(row, cut)``. A candidate window is a duplicate unless it is a first occurrence."""
    if window < 1:
        raise ValueError("the window needs at least one byte")
    texts = to_keyed_bytes(docs)
    candidates = _find_candidate_runs(texts, window)
    first_occurrences = _find_first_occurrences(texts.join(candidates, KEY), window)
    dedup_udf = cell_udf(
        partial(_cut_repeats_from_text, window, whole_characters),
        "spans array<struct<start: long, end: long>>, kept binary",
    )
    joined = (
        to_keyed_rows(docs)
        .join(candidates, KEY, "left")
        .join(first_occurrences, KEY, "left")
    )
    return joined.select(
        "row", dedup_udf(to_utf8_bytes("row.text"), "shared", "firsts").alias("cut")
    )


def _collect_runs_by_document(runs: DataFrame, name: str) -> DataFrame:
    fields = [column for column in runs.columns if column not in KEY]
    return runs.groupBy(KEY).agg(F.collect_set(F.struct(*fields)).alias(name))


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Run the first pass: return each document's runs that fall in non-singleton buckets."""
    schema = "anchor long, start int, n_windows int, recurs boolean"
    runs = materialize_and_free_shuffle(
        flat_map_documents(texts, partial(_anchored_runs, window), schema)
    )
    buckets = materialize_and_free_shuffle(
        runs.groupBy("anchor")
        .agg(F.count("*").alias("n_runs"), F.max("recurs").alias("recurs"))
        .filter("n_runs > 1 OR recurs")
        .select("anchor", "n_runs")
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = (
        (buckets.agg(F.sum("n_runs")).first()[0] or 0) / n_partitions * CROWDED_SHARE
    )
    is_skewed = F.col("n_runs") > min(
        max(skew_threshold, MIN_CROWDED_RUNS), MAX_CROWDED_RUNS
    )
    bucketed_runs = lookup(runs.drop("recurs"), buckets, "anchor").withColumn(
        "crowded", is_skewed
    )
    candidates = materialize_and_free_shuffle(
        _collect_runs_by_document(bucketed_runs.drop("n_runs"), "shared")
    )
    release(runs)
    release(buckets)
    return candidates


def _anchored_runs(window: int, data: bytes) -> list[np.ndarray]:
    """Return ``(anchor, start, n_windows, recurs)`` for runs that cover each window exactly once."""
    tokens = np.frombuffer(data, np.uint8)
    anchor_length = max(1, window // 3)
    chunk_runs = []
    for offset in range(0, max(1, len(tokens) - window + 1), WINDOWS_PER_SLICE):
        chunk = tokens[offset : offset + WINDOWS_PER_SLICE + window - 1]
        hashes = ngram_hashes(chunk, anchor_length)
        starts, positions, recurs = minimizers(hashes, window - anchor_length + 1)
        lengths = np.append(starts, len(chunk) - window + 1)[1:] - starts
        chunk_runs.append(
            (hashes[positions].view(np.int64), starts + offset, lengths, recurs)
        )
    return [np.concatenate(column) for column in zip(*chunk_runs)]


def _find_first_occurrences(texts_with_runs: DataFrame, window: int) -> DataFrame:
    """Run the remaining passes: return each document's candidate windows that are first occurrences."""
    runs = materialize_and_free_shuffle(
        flat_map_documents(
            texts_with_runs,
            partial(_extract_run_bytes, window),
            "anchor long, start int, crowded boolean, bytes binary",
        )
    )
    unskewed_firsts = (
        runs.filter("NOT crowded")
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor", *KEY, "start")
        .mapInArrow(
            partial(_sort_buckets, window), f"{KEY_SCHEMA}, start int, n_windows int"
        )
    )
    shift = F.explode(F.sequence(F.lit(0), F.length("bytes") - window))
    windows = (
        _deduplicate_keep_first(runs.filter("crowded"))
        .withColumn("shift", shift)
        .withColumn("start", F.col("start") + F.col("shift"))
        .withColumn("bytes", F.substring("bytes", F.col("shift") + 1, window))
    )
    skewed_firsts = _deduplicate_keep_first(windows).select(
        *KEY, "start", F.lit(1).alias("n_windows")
    )
    first_occurrences = materialize_and_free_shuffle(
        _collect_runs_by_document(unskewed_firsts.unionByName(skewed_firsts), "firsts")
    )
    release(runs)
    return first_occurrences


def _deduplicate_keep_first(substrings: DataFrame) -> DataFrame:
    first_position = F.min(F.struct(*KEY, "start")).alias("place")
    return substrings.groupBy("bytes").agg(first_position).select("place.*", "bytes")


def _extract_run_bytes(window: int, data: bytes, runs: np.ndarray) -> tuple:
    """Return a text's runs with their bytes, dropping duplicates of earlier runs in the same text."""
    runs = runs[np.argsort(runs["start"])]
    ends = runs["start"] + runs["n_windows"] + (window - 1)
    first_index_by_bytes = {}
    for index, (start, end) in enumerate(zip(runs["start"].tolist(), ends.tolist())):
        first_index_by_bytes.setdefault(data[start:end], index)
    runs = runs[list(first_index_by_bytes.values())]
    return runs["anchor"], runs["start"], runs["crowded"], list(first_index_by_bytes)


def _sort_buckets(window: int, batches: Batches) -> Batches:
    for runs in rebatch_by_group(batches, ["anchor"]):
        # A duplicate of an earlier run contains no first occurrences, so drop it before sorting.
        dictionary_indices = runs["bytes"].dictionary_encode().indices.to_numpy()
        runs = runs.filter(changes(np.maximum.accumulate(dictionary_indices)))
        sizes = pc.binary_length(runs["bytes"]).to_numpy()
        offsets = sizes.cumsum() - sizes
        n_windows = sizes - (window - 1)
        suffixes = expand_ranges(offsets, n_windows)
        buckets = np.repeat(changes(runs["anchor"].to_numpy()).cumsum(), n_windows)
        data = b"".join(runs["bytes"].to_numpy(zero_copy_only=False))

        is_first = np.zeros(len(data), bool)
        is_first[suffixes] = True
        is_first[find_duplicate_suffixes(data, suffixes, buckets, window)] = False
        starts, ends = true_runs(np.insert(is_first, offsets, False))
        offsets = offsets + np.arange(1, len(offsets) + 1)
        run_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            {key: runs[key].take(run_indices) for key in KEY}
            | {
                "start": np.int32(
                    runs["start"].to_numpy()[run_indices]
                    + starts
                    - offsets[run_indices]
                ),
                "n_windows": np.int32(ends - starts),
            }
        )


def find_duplicate_suffixes(
    data: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match an earlier entry in the same bucket.

    ``suffixes`` are offsets into ``data``, and ``buckets`` holds their group ids in ascending order.
    Each pass stable-sorts the tied suffixes by their next digit and drops those that are no longer
    tied. A digit is as many bytes as fit into a 64-bit sort key alongside the group id.
    """
    words = np.ndarray(len(data), ">u8", data + bytes(7), strides=1)
    group_ids = buckets.astype(np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        width = min((63 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes)
        digits = words[suffixes + sorted_bytes] >> np.uint64(64 - 8 * width)
        keys = group_ids << np.uint64(8 * width) | digits
        order = np.argsort(keys, kind="stable")
        is_group_start = changes(keys[order])
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[order[is_tied]]
        group_ids = is_group_start[is_tied].cumsum(dtype=np.uint64)
        sorted_bytes += width
    return suffixes[~changes(group_ids)]


def _cut_repeats_from_text(
    window: int,
    whole_characters: bool,
    data: bytes,
    shared: np.ndarray,
    firsts: np.ndarray,
) -> tuple[list[tuple[int, int]], bytes]:
    """Return the spans covered by a text's duplicate windows, and the bytes outside those spans."""
    deltas = np.zeros(len(data) + 1, np.int8)
    for runs, sign in ((shared, 1), (firsts, -1)):
        deltas[runs["start"]] += sign
        deltas[runs["start"] + runs["n_windows"]] -= sign
    transitions = np.flatnonzero(deltas).tolist()

    spans = []
    for start, stop in zip(transitions[::2], transitions[1::2]):
        end = stop - 1 + window
        if whole_characters:
            start, end = _snap_to_char_boundary(
                data, start, -1
            ), _snap_to_char_boundary(data, end, 1)
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return spans, b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )


def _snap_to_char_boundary(data: bytes, offset: int, step: int) -> int:
    while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset += step
    return offset
