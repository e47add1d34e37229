"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.llm.batches import cell_udf
from citelapse.llm.components import component_labels, with_component_labels
from citelapse.llm.documents import (
    KEY,
    to_keyed_rows,
    row_hash,
    materialize_and_free_shuffle,
    unpack_row,
    to_utf8_bytes,
)
from citelapse.llm.hamming_trie import hamming_links
from citelapse.llm.hashing import word_lists
from citelapse.plans.skew import lookup

# Matches the seed of Spark's xxhash64, so that fingerprints can be recomputed in SQL.
SEED = 42


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. See ``fingerprint`` for how the
    64-bit hash is computed.

    Null texts and texts without words have fingerprint 0 and are matched as usual. Long texts are
    not truncated. Rows with a null id are also matched, and a component of only such rows has a null
    ``component_id``. Duplicate rows are preserved. Other columns are ignored, and empty input
    returns an empty result.
    """
    members = _label_documents(docs, shingle_words, max_distance)
    component_ids = members.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, "label").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest-id row of each ``simhash_groups`` group unchanged.

    Null ids sort last, and ties on id are broken by row hash, so exactly one row per group is kept.
    """
    members = _label_documents(docs, shingle_words, max_distance)
    canonical_keys = (
        members.groupBy("label").agg(F.min(F.struct(*KEY)).alias("key")).select("key.*")
    )
    unique_docs = (
        to_keyed_rows(docs).groupBy(KEY).agg(F.min_by("row", row_hash()).alias("row"))
    )
    return unpack_row(unique_docs.join(canonical_keys, KEY, "left_semi"))


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    The features are word shingles, including duplicates, with A-Z lowercased and words joined by
    single spaces. A text with fewer than ``shingle_words`` words is a single shingle. An output bit
    is set if it is set in the XXH64 hash of more than half of the shingles.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for word_chunk in word_lists(data):
        words = words[max(0, len(words) - shingle_words + 1) :] + word_chunk
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        digests = b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in shingles])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    if words and not n_shingles:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(words), SEED), signed=True)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _label_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(*KEY, doc_id, fingerprint, label)``. Duplicate fingerprints are searched only once."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and the distance cannot be negative")
    simhash_udf = cell_udf(partial(fingerprint, shingle_words=shingle_words), "long")
    fingerprints = materialize_and_free_shuffle(
        to_keyed_rows(docs).select(
            *KEY,
            "row.doc_id",
            simhash_udf(to_utf8_bytes("row.text")).alias("fingerprint")
        )
    )
    labels = component_labels(
        hamming_links(fingerprints.select("fingerprint"), max_distance)
    )
    return materialize_and_free_shuffle(
        with_component_labels(fingerprints, labels, "fingerprint")
    )
