"""Tests for source mixing: word budgets follow the weights and each source meets its budget."""

from collections import Counter

import pytest

from citelapse.llm import queries
from citelapse.llm.mixing import MixRecipe, mix, plan_mix
from tests.frames import collect_multiset, create_df
from tests.llm import corpus

SOURCES = ["big"] * 9 + ["b", "b", "é", None]
WEIGHTS = {
    "big": 1,
    "b": 2.5,
    "é": 30,
    None: 1,
    "wordless": 4,
    "absent": 9,
    "unwanted": -1,
}


def reference_targets(sizes, weights, total, max_epochs):
    targets = {source: 0 for source in sizes if weights.get(source, 0) <= 0}
    while pending := sizes.keys() - targets.keys():
        rate = (total - sum(targets.values())) / sum(
            weights[source] for source in pending
        )
        capped = {
            s: max_epochs * sizes[s]
            for s in pending
            if rate * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped or {source: rate * weights[source] for source in pending}
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, corpus.generate_prose(i, i % 50)) for i in range(260)
    ] + corpus.edge_case_rows()
    rows = [(*row, SOURCES[i % len(SOURCES)], 0) for i, row in enumerate(rows)]
    rows += [
        (2000, "", "wordless", 0),
        (2001, "a b", "unwanted", 3),
        (2002, "c", "unnamed", None),
    ]
    schema = "doc_id long, text string, source string, n_chars long"
    return create_df(spark, rows + rows[3:6] * 4, schema).repartition(3)


def check_plan(rows, weights, share, max_epochs):
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += len(corpus.split(row.text))
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes, weights, share * sizes.total(), max_epochs)
    for row in rows:
        assert (row.size, row.source_size) == (
            len(corpus.split(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        epochs = sampled_words[row.source] // max(1, row.source_size)
        assert epochs * row.size <= row.taken <= min(epochs + 1, max_epochs) * row.size
    truncated_counts = Counter(
        row.source for row in rows if row.taken % max(1, row.size)
    )
    assert set(truncated_counts.values()) <= {1}


@pytest.mark.parametrize(("share", "max_epochs"), [(1, 3), (0.3, 1), (9, 2)])
def test_plan_meets_word_budgets(docs, share, max_epochs):
    plan_df = plan_mix(docs, MixRecipe(WEIGHTS, share, max_epochs))
    check_plan(plan_df.collect(), WEIGHTS, share, max_epochs)


def test_mix_output_matches_plan(docs):
    planned_words, actual_words = Counter(), Counter()
    for row in plan_mix(docs, MixRecipe(WEIGHTS)).collect():
        planned_words[row.doc_id] += row.taken
    mixed_df = mix(docs, MixRecipe(WEIGHTS))
    originals = docs.dropna(subset="text").collect()
    for row in mixed_df.collect():
        actual_words[row.doc_id] += len(corpus.split(row.text))
        assert row.n_chars == len(row.text)
        assert any(
            doc.doc_id == row.doc_id and doc.text.startswith(row.text)
            for doc in originals
        )
    assert actual_words == planned_words and mixed_df.dtypes == docs.dtypes


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    baseline = collect_multiset(plan_mix(docs, MixRecipe(WEIGHTS)))
    assert baseline == collect_multiset(
        plan_mix(docs.orderBy("text").repartition(5), MixRecipe(WEIGHTS))
    )
    assert baseline != collect_multiset(plan_mix(docs, MixRecipe(WEIGHTS, seed=1)))


def test_long_text_is_truncated_to_budget(spark):
    docs = create_df(
        spark, [(1, " ab\n" * 400_000, "s")], "doc_id long, text string, source string"
    )
    assert (
        mix(docs, MixRecipe({"s": 1}, share=0.5)).first().text
        == (" ab\n" * 200_000)[:-1]
    )


def test_handles_clashing_columns_and_empty_input(docs):
    wide_df = corpus.with_clashing_columns(docs)
    corpus.assert_preserves_clashing_columns(
        plan_mix(wide_df, MixRecipe(WEIGHTS)), {"size", "taken"}
    )
    assert mix(docs.limit(0), queries.rotating_recipe()).count() == 0


def test_plan_meets_word_budgets_on_sample_data(spark, medium_data):
    plan_df = queries.source_mix(spark, medium_data)
    corpus.assert_native_plan(plan_df)
    rows = plan_df.join(
        queries.read_table(spark, medium_data, "documents"), "doc_id"
    ).collect()
    sources = sorted({row.source for row in rows})
    check_plan(rows, {source: i % 3 + 1 for i, source in enumerate(sources)}, 1, 3)
