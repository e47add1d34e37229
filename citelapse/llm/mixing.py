"""Resample the sources of a corpus to target mixture weights, with exact word counts.

Each source gets a word budget, which is allocated to full epochs first. The remainder is allocated
to the source's documents in hash order, truncating the one where the running total reaches it.
Only built-in Spark functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero
from citelapse.llm.documents import (
    materialize_and_free_shuffle,
    unpack_row,
    unpack_row_with_text,
    row_struct,
)
from citelapse.llm.prefix_sums import (
    with_key_ranges,
    range_offsets,
    with_prefix_sums,
    with_sorted_ranks,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for how much to sample from each source.

    ``weights`` maps sources to weights, or is an expression over a table with one
    ``(source, source_size, rank)`` row per source, where ``rank`` is zero-based and ordered by
    source name, nulls last. Sources without a positive weight are excluded. The total budget is
    ``share`` times the corpus word count, with each source capped at ``max_epochs`` times its own
    word count. Any budget above a source's cap is redistributed among the others by weight.
    """

    weights: Mapping[str | None, float] | Column
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def weight(self) -> Column:
        """Return the weight of each row's ``source``."""
        if isinstance(self.weights, Column):
            return F.greatest(self.weights.cast("double"), F.lit(0.0))
        cases = (
            F.when(F.col("source").eqNullSafe(s), float(w))
            for s, w in self.weights.items()
        )
        return F.greatest(F.coalesce(*cases, F.lit(0.0)), F.lit(0.0))


def plan_mix(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute how many words to sample from each row of ``docs``, which must have a ``source``.

    Adds ``size`` (the row's word count), ``source_size`` and ``target`` (its source's actual and
    target word counts), and ``taken`` (words sampled from the row, including repeats). Within a
    source, ``taken`` sums to the rounded target.

    Null texts have zero words, very long texts are counted in full, and a null source is treated
    like any other. Null ids are allowed, and duplicate rows are counted separately. Existing
    columns with the output names are overwritten. The result does not depend on row order. Empty
    input returns an empty result.
    """
    output_cols = ["size", "source_size", "target", "taken"]
    return unpack_row(
        _allocate_words(docs, recipe), **{name: F.col(name) for name in output_cols}
    )


def mix(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Build the corpus described by ``plan_mix``, with the same columns as ``docs``.

    A row appears once per epoch that samples it and keeps its original id. In the row that exhausts
    a source's budget, ``text`` is truncated and ``n_chars`` updated. Rows without words are dropped.
    """
    copies = (
        _allocate_words(docs, recipe)
        .filter("taken > 0")
        .withColumn(
            "given", F.explode(F.sequence(F.lit(0), F.col("taken") - 1, F.col("size")))
        )
    )
    n_words = F.col("taken") - F.col("given")
    text = F.col("row.text")
    truncated = F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, n_words.cast("int")), ""
    )
    return unpack_row_with_text(
        copies, F.when(n_words < F.col("size"), truncated).otherwise(text)
    )


def _allocate_words(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    size = F.col("size")
    rows = docs.select(
        # Wrap the source in a struct so the join key is never null.
        F.struct("source").alias("origin"),
        coalesce_zero(F.regexp_count("text", F.lit(_WORD_PATTERN)))
        .cast("long")
        .alias("size"),
        row_struct(),
    )
    hash_key = F.xxhash64(F.lit(recipe.seed), "row.doc_id", "row.text")
    bucketed = with_key_ranges(rows, "origin", hash_key)
    offsets = materialize_and_free_shuffle(range_offsets(bucketed, "origin", size))
    sources = offsets.groupBy("origin").agg(F.sum("in_range").alias("source_size"))
    offsets = offsets.join(_with_source_targets(sources, recipe), "origin")

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    remainder = budget % epoch_size
    partial_epoch_words = F.least(
        size, F.greatest(remainder - F.col("before"), F.lit(0))
    )
    sampled_words = ((budget - remainder) / epoch_size).cast(
        "long"
    ) * size + partial_epoch_words
    return with_prefix_sums(bucketed, offsets, "origin", size).withColumn(
        "taken", sampled_words
    )


def _with_source_targets(sources: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add each source's ``target``. No task holds all sources, as there may be one per document."""
    named_sources = sources.withColumn("source", F.col("origin.source"))
    ranked = with_sorted_ranks(
        named_sources, F.struct(F.isnull("source").alias("is_null"), "source")
    )
    limit = F.col("source_size") * recipe.max_epochs
    weighted = materialize_and_free_shuffle(
        ranked.withColumns({"weight": recipe.weight(), "limit": limit})
    )
    uncapped_target = F.col("weight") * _words_per_weight(weighted, recipe.share)
    return weighted.select(
        "origin", "source_size", F.least(limit, uncapped_target).alias("target")
    )


def _words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the words per unit weight that sample ``share`` of all words, subject to ``limit``.

    Each iteration caps the sources that reach their limit at the current rate and redistributes
    the remaining budget among the others. This is Newton's method: the rate increases
    monotonically and is exact once it stops changing.
    """
    rate = 0.0
    while True:
        has_capacity = F.col("limit") > F.col("weight") * rate
        total_words, capped_words, active_weight = sources.agg(
            F.sum("source_size"),
            coalesce_zero(F.sum(F.when(~has_capacity, F.col("limit")))),
            # Decimal sums are order-independent, which keeps reruns deterministic.
            F.sum(F.when(has_capacity, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if (
            not active_weight
            or (
                next_rate := (total_words * share - capped_words) / float(active_weight)
            )
            <= rate
        ):
            return rate
        rate = next_rate
