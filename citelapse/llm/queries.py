"""Queries that run each operator with production settings, as functions of ``(spark, data_dir)``.

The data directory contains ``documents``, ``labels`` and ``embeddings``, each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.llm.additive_model import AdditiveModel
from citelapse.llm.documents import materialize_and_free_shuffle, to_utf8_bytes
from citelapse.llm.embedding_dedup import embedding_groups
from citelapse.llm.mixing import MixRecipe, plan_mix
from citelapse.llm.packing import pack_pieces
from citelapse.llm.quality import score_quality, train_quality_model
from citelapse.llm.sharding import assign_shards, shard_for_key
from citelapse.llm.simhash import simhash_groups
from citelapse.llm.suffix_dedup import find_repeated_spans
from citelapse.llm.tokens import Vocabulary, token_pieces
from citelapse.llm.toxicity import score_toxicity, train_toxicity_model

WINDOW_BYTES = 100
SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
MIN_COSINE = 0.95
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
N_SHARDS = 24
PASSAGE_WORDS, PASSAGE_SIMILARITY = 50, 0.8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(doc_id, text)`` for all documents."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, whose labels are never trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read ``(doc_id, label)`` from ``label_column``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    return train_quality_model(
        read_texts(spark, data_dir), training_labels(spark, data_dir, "quality")
    )


def rotating_recipe() -> MixRecipe:
    """Return a recipe that preserves corpus size and weights sources 1, 2, 3, 1, ... in name order."""
    return MixRecipe(weights=F.col("rank") % 3 + 1, share=1.0, max_epochs=3)


def token_pieces_with_checksum(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``token_pieces`` plus ``ids_crc32``. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = token_pieces(
        docs, Vocabulary(path, end_id=1, by_word=True), SEQUENCE_TOKENS
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate earlier text, and hash the remaining bytes."""
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_repeated_spans(read_texts(spark, data_dir), WINDOW_BYTES).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        token_pieces_with_checksum(read_texts(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_quality(read_texts(spark, data_dir), quality_model(spark, data_dir))
    return _select_predictions(scored, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and matched terms."""
    docs = read_texts(spark, data_dir)
    model = train_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD, "terms")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the source mix samples from each document."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), rotating_recipe())
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each embedding."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(
        read_texts(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard."""
    records = read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(to_utf8_bytes()).cast("long") + 8).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = shard_for_key(F.col("doc_id"), N_SHARDS + 1)
    return assign_shards(materialize_and_free_shuffle(records), N_SHARDS).withColumn(
        "grown_shard", new_shard
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_columns
    )
