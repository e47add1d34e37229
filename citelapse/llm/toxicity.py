"""Score documents for toxicity after deobfuscating their text.

Training builds a lexicon of words and stems that are much more frequent in toxic texts than in
others, each weighted by its log lift. A text is matched against the lexicon after ``deobfuscation``.
A logistic regression maps the total matched weight and its density to a probability, so that an
incidental match in a long text has little effect.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.llm.batches import MemoizedArrayFunction, array_udf
from citelapse.llm.character_model import train_character_model
from citelapse.llm.deobfuscation import (
    restore_segments,
    deobfuscate_text,
    split_segments,
)
from citelapse.llm.documents import (
    labelled_sample,
    materialize_and_free_shuffle,
    valid_text,
)
from citelapse.plans.workspace import release

STEM_LENGTHS = (4, 6, 8)

# A term must be over MIN_LIFT times as frequent in toxic texts, with a log-likelihood ratio of at
# least MIN_SIGNIFICANCE against that baseline.
MIN_LIFT = 4.0
MIN_SIGNIFICANCE = 5.0

# Bottom-k MinHash sketch size. Training texts with equal sketches are near-duplicates and count once.
SKETCH_WORDS = 4

L2_PENALTY = 1.0
NEWTON_STEPS = 30

_LETTERS = r"\p{L}\p{M}"


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, the weight of each word or ``stem*``, and the regression coefficients."""

    characters: np.ndarray
    lexicon: dict[str, float]
    coefficients: tuple[float, ...]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 20_000
) -> ToxicityModel:
    """Fit a model to ``labels (doc_id, label)``, where 1 marks a toxic document.

    The character model is trained on all of ``docs``, and the lexicon and regression on a
    ``labelled_sample`` of at most ``max_rows`` documents. Only the ``max_terms`` most significant
    terms and two features per example are collected. Without toxic examples, every text scores 0.
    """
    characters = train_character_model(docs)
    examples = materialize_and_free_shuffle(
        _deduplicate_examples(labelled_sample(docs, labels, max_rows), characters)
    )
    n_words_by_label = dict(
        examples.groupBy("label").agg(F.sum(F.size("words"))).collect()
    )
    if not n_words_by_label.get(1):
        return ToxicityModel(characters, {}, (-np.inf, 0.0, 0.0))

    lexicon = _learn_lexicon(
        examples, n_words_by_label[1] / (n_words_by_label.get(0, 0) + 1), max_terms
    )
    with_matches = examples.select(
        "doc_id", "label", _match_lexicon(characters, lexicon).alias("found")
    )
    rows = with_matches.select(
        "doc_id", "label", *_feature_columns(F.col("found"))
    ).collect()
    release(examples)
    training_data = np.array([row[1:] for row in sorted(rows)])
    return ToxicityModel(
        characters, lexicon, _fit_logistic(training_data[:, 1:], training_data[:, 0])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and the matched lexicon ``terms``.

    Null and empty texts score the same as any text with no matches. Rows are scored independently
    with no shuffle, so null ids, duplicate rows and empty inputs need no special handling. Existing
    ``score`` and ``terms`` columns are overwritten.
    """
    matches = F.col("terms")
    log_odds = sum(
        weight * value
        for weight, value in zip(model.coefficients, _feature_columns(matches))
    )
    with_matches = docs.withColumn(
        "terms", _match_lexicon(model.characters, model.lexicon)
    )
    return with_matches.withColumns(
        {"score": 1 / (1 + F.exp(-log_odds)), "terms": matches["terms"]}
    )


def _deduplicate_examples(sample: DataFrame, characters: np.ndarray) -> DataFrame:
    """Keep one example per near-duplicate group, so its benign words are not learned as toxic."""
    words = F.regexp_extract_all(
        deobfuscate_text(characters), F.lit(f"[{_LETTERS}]+"), 0
    )
    hashes = F.sort_array(F.transform("words", lambda word: F.xxhash64(word)))
    return (
        sample.withColumn("words", F.array_distinct(words))
        .groupBy("label", F.slice(hashes, 1, SKETCH_WORDS))
        .agg(F.min_by(F.struct("doc_id", "text", "words"), "doc_id").alias("first"))
        .select("label", "first.*")
    )


def _learn_lexicon(
    examples: DataFrame, toxic_odds: float, max_terms: int
) -> dict[str, float]:
    """Learn term weights. ``toxic_odds`` is the prior odds that a word occurrence is in a toxic text."""
    word = F.col("word")
    n_toxic = F.col("toxic")
    n_clean = F.col("clean")
    stems = (
        F.when(F.length(word) > n, F.concat(F.left(word, F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    )
    toxic_rate = n_toxic / (n_toxic + n_clean + 0.5)
    min_rate = 1 - 1 / (1 + MIN_LIFT * toxic_odds)
    significance = n_toxic * F.log(toxic_rate / min_rate) + n_clean * F.log(
        (1 - toxic_rate) / (1 - min_rate)
    )
    top_terms = (
        examples.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .select(
            F.explode(F.array_compact(F.array(word, *stems))).alias("term"),
            n_toxic,
            n_clean,
        )
        .groupBy("term")
        .agg(F.sum(n_toxic).alias("toxic"), F.sum(n_clean).alias("clean"))
        .filter((toxic_rate > min_rate) & (significance >= MIN_SIGNIFICANCE))
        .orderBy(significance.desc(), "term")
        .limit(max_terms)
    )
    return dict(
        top_terms.select(
            "term", F.log(n_toxic / (n_clean + 0.5) / toxic_odds)
        ).collect()
    )


def _match_lexicon(characters: np.ndarray, lexicon: dict[str, float]) -> Column:
    """Return a struct of the word count, total matched weight and matched terms for ``text``."""
    terms = pa.array(lexicon, pa.string())
    weights = np.fromiter(lexicon.values(), float)
    match_segments = MemoizedArrayFunction(
        partial(_match_terms_in_segments, characters, terms)
    )

    def match_texts(texts: pa.Array) -> pa.Array:
        segments = split_segments(texts)
        n_words, matches = match_segments(segments.values).flatten()
        segment_to_text = segments.value_parent_indices().to_numpy()
        text_indices = segment_to_text[matches.value_parent_indices()]
        term_ids = matches.flatten().to_numpy()
        parent_indices, distinct_term_ids = np.divmod(
            np.unique(text_indices << 32 | term_ids), 1 << 32
        )
        columns = {
            "n_words": np.bincount(segment_to_text, n_words, len(texts)).astype(
                np.int64
            ),
            "weight": np.bincount(text_indices, weights[term_ids], len(texts)).astype(
                float
            ),
            "terms": _lists(parent_indices, terms.take(distinct_term_ids), len(texts)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return array_udf(match_texts, "n_words long, weight double, terms array<string>")(
        valid_text()
    )


def _match_terms_in_segments(
    characters: np.ndarray, terms: pa.Array, parts: pa.Array
) -> pa.Array:
    """Return each deobfuscated segment's word count and the most specific matching term per word."""
    segment_words = pc.split_pattern_regex(
        restore_segments(characters, parts), f"[^{_LETTERS}]+"
    )
    words = segment_words.flatten()
    parent_indices = segment_words.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    matches = pc.index_in(words, terms)
    for n in sorted(STEM_LENGTHS, reverse=True):
        stems = pc.utf8_replace_slice(words, n, lengths.max(initial=n), "*")
        matches = pc.coalesce(
            matches, pc.if_else(lengths > n, pc.index_in(stems, terms), None)
        )
    n_words = np.bincount(parent_indices[lengths > 0], minlength=len(parts))
    match_parent_indices = parent_indices[
        matches.is_valid().to_numpy(zero_copy_only=False)
    ]
    columns = [n_words, _lists(match_parent_indices, matches.drop_null(), len(parts))]
    return pa.StructArray.from_arrays(columns, ["n_words", "hits"])


def _lists(
    sorted_parent_indices: np.ndarray, values: pa.Array, n_lists: int
) -> pa.ListArray:
    offsets = np.searchsorted(sorted_parent_indices, np.arange(n_lists + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values)


def _feature_columns(matches: Column) -> list[Column]:
    weight_per_100_words = (
        100 * matches["weight"] / F.greatest(matches["n_words"], F.lit(1))
    )
    return [F.lit(1.0), F.log1p(matches["weight"]), F.log1p(weight_per_100_words)]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    coefficients = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (labels - predicted) - L2_PENALTY * coefficients
        hessian = features.T * (predicted * (1 - predicted)) @ features
        coefficients += np.linalg.solve(
            hessian + L2_PENALTY * np.eye(len(coefficients)), gradient
        )
    return tuple(coefficients.tolist())
