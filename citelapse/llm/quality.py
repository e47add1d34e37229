"""Train a text quality classifier on labelled documents and score a corpus with it.

The classifier is an ``additive_model`` over ``text_features``, so a score can be decomposed into
per-feature contributions. The text is its only input.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelapse.llm.additive_model import AdditiveModel, BoostingParams, fit
from citelapse.llm.batches import array_udf, cell_udf
from citelapse.llm.documents import (
    labelled_sample,
    unpack_row,
    to_utf8_bytes,
    row_struct,
)
from citelapse.llm.text_features import FEATURES, measure


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to ``labels (doc_id, label)``, where 1 marks a high-quality document.

    Trains on a ``labelled_sample`` of at most ``max_rows`` documents. Features are extracted on the
    executors, so no text is collected to the driver. With no training examples, every text that
    contains words scores 0.5.
    """
    examples = (
        labelled_sample(docs, labels, max_rows)
        .select(
            "doc_id",
            "label",
            cell_udf(measure, "array<double>")(to_utf8_bytes()).alias("features"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return fit(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy(), boosting
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality. Requires no shuffle.

    Null texts and texts without words score 0. Rows are scored independently, so null ids, duplicate
    rows and empty inputs need no special handling. An existing ``score`` column is overwritten.
    """
    return docs.withColumn(
        "score", array_udf(partial(_score_texts, model), "double")(to_utf8_bytes())
    )


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose quality score is at least ``threshold``."""
    scored = score_quality(docs.select(row_struct(), "text"), model)
    return unpack_row(scored.filter(F.col("score") >= threshold))


def _score_texts(model: AdditiveModel, texts: pa.Array) -> pa.Array:
    features = np.reshape(list(map(measure, texts.to_pylist())), (-1, len(FEATURES)))
    return pa.array(np.where(features.any(axis=1), model.probabilities(features), 0.0))
