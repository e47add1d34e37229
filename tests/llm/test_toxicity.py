"""Test deobfuscation and toxicity detection. All insults are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from citelapse.llm import character_model, deobfuscation, queries
from citelapse.llm.character_model import (
    N_GRAMS,
    code_points,
    to_symbols,
    train_character_model,
)
from citelapse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.frames import collect_by_key, create_df, collect_rows
from tests.llm import corpus

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_TEXTS = {
    "you 1d10t!": "you idiot!",
    "So STUUUUPID": "so stupid",
    "such s t u p i d talk": "such stupid talk",
    "l.o.s.e.r": "loser",
    "w0rthl3$$": "worthless",
    "l 0 5 3 r": "loser",
}
PLAIN_TEXTS = [
    "in 2015 it cost $30",
    "a good letter, well-known",
    "it is a go",
    "hello!!",
    "1 + 1 = 2",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    benign_text = " ".join(PLAIN_TEXTS) + " you so such talk"
    insults = [" ".join(rng.sample(INSULTS, 2) * (n % 4 == 0)) for n in range(200)]
    rows = [
        (n, f"{corpus.generate_prose(n, 40)} {insults[n]} {benign_text}")
        for n in range(200)
    ]
    labels = create_df(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], "doc_id long, label int"
    )
    return train_toxicity_model(
        corpus.create_docs_df(spark, rows + corpus.edge_case_rows()), labels
    )


def compute_cost(model, char_codes):
    total = context = 0
    for symbol in to_symbols(np.array([c for c in char_codes if c >= 0])).tolist():
        ngram = (context << character_model.SYMBOL_BITS | symbol) % N_GRAMS
        total = total + int(model[ngram])
        context = ngram if symbol else 0
    return total


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    costs = rng.integers(0, 90, N_GRAMS).astype(np.uint8)
    for _ in range(40):
        observed = code_points("".join(rng.choice(list("aab1!3. "), 7)) + "\n")
        lattice = deobfuscation.build_lattice(observed)
        arcs = [
            {code: cost for code, cost in zip(*options) if cost >= 0}
            for options in zip(*lattice)
        ]
        path_costs = {
            p: sum(map(dict.get, arcs, p)) + compute_cost(costs, p)
            for p in product(*arcs)
        }
        steps = deobfuscation.viterbi(costs, lattice, np.array([0]), np.array([8]))
        assert path_costs[tuple(decoded[0] for _, decoded in reversed(steps))] == min(
            path_costs.values()
        )


def test_character_model_counts_all_texts_regardless_of_slicing(spark, monkeypatch):
    docs = corpus.create_docs_df(
        spark, [(n, corpus.generate_prose(n)) for n in range(9)] + [(9, "Qzx " * 50)]
    )
    baseline = train_character_model(docs.coalesce(1))
    monkeypatch.setattr(character_model, "CHARACTERS_PER_SLICE", 211)
    assert np.array_equal(train_character_model(docs), baseline)
    assert (
        compute_cost(baseline, code_points("qzx "))
        < compute_cost(baseline, code_points("xzq ")) / 3
    )


def test_split_segments_groups_spaced_letters_within_each_text():
    texts = pa.array([" one a b\nc two x y ", "z w", "", "p q r"])
    expected = [["one", "a b c", "two", "x", "y"], ["z", "w"], [], ["p q r"]]
    assert deobfuscation.split_segments(texts).to_pylist() == expected


def test_deobfuscates_insults_and_preserves_plain_text(spark, model):
    docs = corpus.create_docs_df(
        spark, list(enumerate([*OBFUSCATED_TEXTS, *PLAIN_TEXTS]))
    )
    deobfuscated = collect_by_key(
        docs.select("text", deobfuscation.deobfuscate_text(model.characters))
    )
    assert deobfuscated == OBFUSCATED_TEXTS | {text: text for text in PLAIN_TEXTS}
    scores = collect_by_key(score_toxicity(docs, model).select("text", "score"))
    assert {text for text, score in scores.items() if score >= 0.3} == set(
        OBFUSCATED_TEXTS
    )


def test_handles_edge_cases_long_texts_and_extra_columns(spark, model):
    long_text = corpus.generate_prose(1, 200_000)
    rows = [
        (1, long_text),
        (2, long_text + " 1diot" * 4000),
        (3, "a1" * 200_000),
        *corpus.edge_case_rows(),
    ]
    scored = score_toxicity(
        corpus.with_clashing_columns(corpus.create_docs_df(spark, rows)), model
    )
    scores = collect_rows(scored.select("doc_id", "score", "terms"))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score, _ in scores)
    assert [
        (doc_id, "idiot" in terms) for doc_id, score, terms in scores if score >= 0.3
    ] == [(2, True)]
    corpus.assert_preserves_clashing_columns(
        scored.filter("doc_id = 1004"), {"score", "terms"}
    )
    assert score_toxicity(corpus.create_docs_df(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 1)]])
def test_returns_valid_scores_with_insufficient_labels(spark, marks):
    docs = corpus.create_docs_df(
        spark, [(1, "some words"), (2, "some more"), (3, None)]
    )
    model = train_toxicity_model(
        docs, create_df(spark, marks, "doc_id long, label int")
    )
    assert all(0 <= row.score < 1 for row in score_toxicity(docs, model).collect())


def test_predicts_held_out_labels(spark, large_data):
    # The smaller samples have too few toxic texts per language to train on.
    scores = queries.toxicity_scores(spark, large_data).filter("held_out")
    held_out_rows = scores.join(
        queries.read_table(spark, large_data, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.92
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) < 0.01
