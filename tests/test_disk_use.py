"""Test that long searches keep few steps on disk and that splitting them preserves results."""

import uuid
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from citelapse.learning.missing_citations import predict_missing_citations
from citelapse.operators.adjacency import Adjacency, gather
from citelapse.operators.components import components_by_year
from tests import brute_force
from tests.frames import collect_by_key, create_df
from tests.samples import RING, make_dated_graph


@pytest.fixture
def tables(monkeypatch, tmp_path):
    """Return a function that lists the tables in a temporary workspace."""
    monkeypatch.setattr(
        "citelapse.plans.workspace.shared_folder", lambda _: str(tmp_path)
    )
    return lambda: list(tmp_path.glob("*/table-*"))


def read_column_names(table_path):
    return pq.ParquetDataset(table_path).schema.names


def one_step_per_job(monkeypatch):
    monkeypatch.setattr("citelapse.operators.adjacency.BYTES_PER_JOB", 1)


def shuffles_on_disk(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    files = (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    )
    return {file.name.split("_")[1] for file in files}


def next_shuffle_id(spark):
    return spark._jsc.sc().newShuffleId()


def measure_shuffled_rows(spark, action):
    """Run ``action`` and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return result, sum(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def test_batched_searches_shuffle_once_per_step(spark):
    shuffle_counts = []
    with Adjacency.undirected(RING.graph(spark).links) as adjacency:
        initial_state = adjacency.nodes.selectExpr(
            "node", "explode(array(1, 2)) AS year"
        )
        for steps in (1, 1, 4):
            first_shuffle_id = next_shuffle_id(spark)
            adjacency.advance(
                initial_state, gather("year", last=F.max("sender")), steps, width=2
            )
            shuffle_counts.append(next_shuffle_id(spark) - first_shuffle_id)
    assert shuffle_counts[2] - shuffle_counts[1] == 3


def test_yearly_components_propagate_labels_only_in_contracted_graph(
    spark, monkeypatch
):
    years = range(1992, 1998)
    arc_counts = []
    original_advance = Adjacency.advance
    dates = [(node, 1991 + node.bit_length()) for node in range(1, 64)]
    tree = brute_force.Model([(node, node // 2) for node in range(2, 64)], dates)

    def spy_advance(adjacency, *args):
        arc_counts.append(adjacency.n_arcs)
        return original_advance(adjacency, *args)

    monkeypatch.setattr(Adjacency, "advance", spy_advance)
    sizes = {year: 2 ** (year - 1991) - 1 for year in years}
    assert collect_by_key(components_by_year(tree.graph(spark), years)) == {
        year: (1, int(n == 1), n, n * (n - 1) // 2) for year, n in sizes.items()
    }
    assert max(arc_counts) < len(tree.edges)


def test_missing_citation_candidates_are_shuffled_once(spark, no_broadcast):
    star = make_dated_graph([(leaf, 0) for leaf in range(1, 201)]).graph(spark)
    n_pairs = 200 * 199 // 2
    late_edges = create_df(spark, [(1, 2)], "src long, dst long")
    predictions, n_shuffled = measure_shuffled_rows(
        spark, lambda: predict_missing_citations(star, late_edges, 1994)
    )
    assert predictions.filter("n_common = 1").count() == predictions.count() == n_pairs
    assert n_pairs <= n_shuffled < 2 * n_pairs
