"""Test weighted shard assignment and minimal data movement when resharding."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from citelapse.llm import queries
from citelapse.llm.sharding import (
    assign_shards,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.frames import collect_multiset, collect_by_key
from tests.llm import corpus


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 5: 2, 9: 0.5, 70: 4.5}
    counts = collect_by_key(
        spark.range(80_000).groupBy(shard_for_key(F.col("id"), weights)).count()
    )
    assert counts == pytest.approx(
        {n: 10_000 * w for n, w in weights.items()}, rel=0.04
    )


@pytest.mark.parametrize(
    ("after", "column", "shard", "share"),
    [
        (5, "new_shard", 4, 1 / 5),
        ({0: 1, 1: 1, 3: 1}, "old_shard", 2, 1 / 4),
        ({0: 1, 1: 3, 2: 1, 3: 1}, "new_shard", 1, 1 / 4),
    ],
    ids=["added", "removed", "heavier"],
)
def test_resharding_only_moves_rows_to_or_from_changed_shard(
    spark, after, column, shard, share
):
    moved_counts = collect_by_key(
        find_moved_rows(spark.range(40_000), 4, after, "id").groupBy(column).count()
    )
    assert moved_counts == {shard: pytest.approx(40_000 * share, rel=0.04)}


def test_handles_edge_cases_and_skewed_key(spark):
    rows = [(7, str(n % 90)) for n in range(300)] + [
        (8, "x" * 3_000_000),
        *corpus.edge_case_rows(),
    ]
    assigned = assign_shards(corpus.create_docs_df(spark, rows), 4)
    actual = assigned.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row[0] for row in rows}
    )
    assert_contiguous_slots(actual)
    assert collect_multiset(assigned) == collect_multiset(
        assign_shards(corpus.create_docs_df(spark, rows[::-1]), 4)
    )


def test_handles_extra_columns_empty_input_and_invalid_weights(spark):
    docs = corpus.with_clashing_columns(corpus.create_docs_df(spark, [(1, "a")]))
    corpus.assert_preserves_clashing_columns(assign_shards(docs, 3), {"shard", "slot"})
    assert assign_shards(docs.limit(0), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs, {0: 1, 1: 0})


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    assigned = assign_shards(spark.range(200).toDF("doc_id"), 3)
    write_shards(assigned, str(tmp_path / "out"), rows_per_file=50)
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "out")).select(assigned.columns)
    ) == collect_multiset(assigned)
    for partition_dir in tmp_path.glob("out/shard=*/part=*"):
        [file] = partition_dir.glob("*.parquet")
        slots = parquet.ParquetFile(file).read()["slot"].to_pylist()
        part = int(partition_dir.name[5:])
        assert slots == list(range(50 * part, 50 * part + len(slots)))


def test_document_shards_on_sample_data(spark, medium_data):
    result = queries.document_shards(spark, medium_data)
    corpus.assert_native_plan(result)
    rows = result.collect()
    texts = collect_by_key(queries.read_texts(spark, medium_data))
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(24)) and len(rows) == len(texts)
    for row in rows:
        data = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert row.grown_shard in (row.shard, 24)
