"""Test that each pipeline stage applies its transformation and handles edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from citelapse.llm import queries
from citelapse.plans.workspace import materialize
from tests.frames import collect_multiset, collect_by_key
from tests.llm import corpus


def test_pipeline_end_to_end(spark, small_data):
    tables = [queries.read_table(spark, small_data, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], small_data)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduped, trimmed, mixed, packed = (
        table.collect() for table in tables
    )

    predicted = collect_by_key(
        queries.quality_scores(spark, small_data).select("doc_id", "predicted")
    )
    assert set(filtered) == {row for row in raw if predicted[row.doc_id]} < set(raw)
    assert set(deduped) < set(filtered) and len({row.text for row in deduped}) == len(
        deduped
    )
    assert sum(row.n_chars for row in trimmed) < sum(row.n_chars for row in deduped)
    n_before, n_after = (
        sum(len(corpus.split(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert n_after == pytest.approx(n_before, abs=10)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert max(copy_counts.values()) == 3 and len(copy_counts) < len(trimmed)
    assert Counter(row.doc_id for row in packed if row.start == 0) == copy_counts
    assert collect_multiset(corpus_pipeline.run(spark, small_data)) == collect_multiset(
        tables[-1]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, small_data, name, stage
):
    stored_docs = queries.read_table(spark, small_data, "documents").filter(
        "doc_id < 9"
    )
    edge_case_docs = corpus.create_docs_df(
        spark, [(2000, corpus.generate_prose(1, 100_000)), *corpus.edge_case_rows()]
    )
    docs = stored_docs.union(stored_docs).unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    docs = materialize(corpus.with_clashing_columns(docs))
    result = materialize(stage(spark, docs, small_data))
    if name == "packing":
        assert result.filter(F.col("start") == 0).count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        corpus.assert_preserves_clashing_columns(result)
    assert stage(spark, docs.limit(0), small_data).count() == 0


def test_empty_tables_produce_empty_results(spark, small_data, tmp_path, monkeypatch):
    for name in ("documents", "labels", "embeddings"):
        table = queries.read_table(spark, small_data, name)
        table.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline", str(tmp_path), f"{tmp_path}/out"]
    )
    corpus_pipeline.main()
    for name, _ in corpus_pipeline.STAGES:
        assert spark.read.parquet(f"{tmp_path}/out/{name}").count() == 0
    for query in (
        queries.toxicity_scores,
        queries.embedding_duplicates,
        queries.document_shards,
    ):
        assert query(spark, str(tmp_path)).count() == 0
