"""Test the additive model's shape functions, interactions and held-out quality predictions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from citelapse.llm import queries
from citelapse.llm.additive_model import BoostingParams, fit
from citelapse.llm.quality import filter_by_quality, score_quality, train_quality_model
from citelapse.llm.text_features import FEATURES, measure
from tests.frames import collect_multiset, collect_by_key, create_df, collect_rows
from tests.llm import corpus


def held_out_accuracy(features, labels, params):
    model = fit(features[::2], labels[::2], params)
    return model, np.mean((model.probabilities(features[1::2]) > 0.5) == labels[1::2])


def test_main_effect_learns_non_monotonic_shape():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    assert (
        held_out_accuracy(
            features, abs(features[:, 1]) < 0.5, BoostingParams(n_pairs=0)
        )[1]
        > 0.97
    )


def test_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    assert held_out_accuracy(features, labels, BoostingParams(n_pairs=0))[1] < 0.6
    model, accuracy = held_out_accuracy(features, labels, BoostingParams(n_pairs=1))
    assert accuracy > 0.95 and [term for term in model.tables if len(term) == 2] == [
        (1, 3)
    ]


def test_extracts_features_from_short_text():
    actual = dict(zip(FEATURES, measure("Go go\nGo go\né1 #!".encode()), strict=True))
    expected = {
        "upper_share": 2 / 17,
        "symbol_share": 1 / 17,
        "mean_word_length": 2,
        "letter_last_share": 4 / 6,
        "stutter_share": 3 / 6,
        "repeated_pair_share": 2 / 5,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_handles_edge_cases_long_texts_and_extra_columns(spark):
    low_quality_texts = {n: " ".join(corpus.words(n, 3) * 30) for n in range(0, 60, 2)}
    rows = [
        (n, low_quality_texts.get(n, corpus.generate_prose(n, 40 + n)))
        for n in range(60)
    ]
    labels = create_df(spark, [(n, n % 2) for n in range(40)], "doc_id long, label int")
    docs = corpus.create_docs_df(
        spark, [*rows, (70, "spam " * 500_000), *corpus.edge_case_rows()]
    )
    model = train_quality_model(docs, labels)
    scores = collect_rows(score_quality(docs, model).select("doc_id", "score"))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert {score for doc_id, score in scores if doc_id in (1001, 1002, 1003)} == {0}

    filtered = filter_by_quality(corpus.with_clashing_columns(docs), model)
    corpus.assert_preserves_clashing_columns(filtered)
    counts = (
        filtered.filter("doc_id BETWEEN 0 AND 99 OR doc_id = 1006")
        .groupBy("doc_id")
        .count()
    )
    assert collect_by_key(counts) == dict.fromkeys(range(1, 60, 2), 1) | {1006: 2}
    assert filter_by_quality(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_without_both_classes(spark, marks, score):
    docs = corpus.create_docs_df(spark, [(1, "one"), (2, "two words")])
    model = train_quality_model(docs, create_df(spark, marks, "doc_id long, label int"))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    scores = queries.quality_scores(spark, medium_data)
    labels = queries.read_table(spark, medium_data, "labels")
    held_out_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.97

    flipped = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_texts(spark, medium_data)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_multiset(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_multiset(scores)
