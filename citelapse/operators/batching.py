"""Run a search from all papers in batches, to limit storage use and make it resumable."""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelapse.functions.bitsets import WORD_BITS
from citelapse.operators.adjacency import Adjacency
from citelapse.operators.reach import seat_by_neighbourhood
from citelapse.operators.regions import Search, Sweep, surroundings, sweep_regions
from citelapse.operators.seating import seat_by_cluster
from citelapse.plans.workspace import save_table, scratch_path, temporary_tables
from citelapse.plans.years import union_all
from citelapse.sources.folders import list_finished_subfolders

STARTS_PER_BATCH = 1_000_000

# Every batch of a large graph rescans all its arcs, so cap the number of batches.
MAX_BATCHES = 32

# Adjacent bitset blocks have overlapping neighbourhoods, which favours large regions, but a batch
# needs enough regions to run many tasks.
BLOCKS_PER_REGION, MIN_REGIONS_PER_BATCH = 16, 64

# Nearly every region fetches the neighbourhoods of the most cited papers, which grow with the
# graph, so sweep regions grow too. A region too large for one task is split into smaller ones.
BLOCKS_PER_SWEPT_REGION = 1024
SWEPT_REGIONS_PER_BATCH = 24
BLOCKS_PER_SMALL_REGION = 64

# Graphs with at least this many arcs use the sweep even if they could be broadcast.
MIN_ARCS_TO_SWEEP = 1_000_000


@dataclass(frozen=True)
class Batching:
    """Batching options for a search. By default ``n_batches`` is derived from the graph size.

    Completed batches are checkpointed in ``folder`` and reused by reruns of the identical search.
    ``on_batch`` is called after each batch with the completed and total batch counts. ``seats``
    supplies precomputed bitset slot assignments, to avoid recomputing them for a large graph.
    """

    n_batches: int | None = None
    folder: str | None = None
    on_batch: Callable[[int, int], None] | None = None
    seats: DataFrame | None = None

    def within(self, name: str) -> "Batching":
        """Return a copy that uses subfolder ``name``, so several searches can share the folder."""
        return replace(self, folder=self.folder and f"{self.folder}/{name}")

    def run(
        self,
        adjacency: Adjacency,
        search: Search,
        max_hops: int,
        sweep: Sweep | None = None,
    ) -> DataFrame:
        """Run a ``search`` of at most ``max_hops`` from each batch's nodes and union the results.

        A batch's intermediate tables are freed as soon as its result is saved. On a large graph,
        ``sweep`` replaces ``search`` for every region that fits in one task.
        """
        if sweep and adjacency.n_arcs >= MIN_ARCS_TO_SWEEP:
            adjacency = adjacency.by_shuffle()
        n_batches = self.n_batches or min(
            MAX_BATCHES, math.ceil(adjacency.n_nodes / STARTS_PER_BATCH)
        )
        if n_batches <= 1 and adjacency.fits_broadcast:
            return search(adjacency, seat_by_neighbourhood(adjacency))
        # A single batch needs no resumable checkpoints or progress reporting.
        batching = self if n_batches > 1 else Batching(seats=self.seats)
        with adjacency.listed(sweep.heads if sweep else None) as graph:
            return batching._run_all(graph, search, sweep, max_hops, max(n_batches, 1))

    def _run_all(
        self,
        graph: Adjacency,
        search: Search,
        sweep: Sweep | None,
        max_hops: int,
        n_batches: int,
    ) -> DataFrame:
        spark = graph.arcs.sparkSession
        folder = self.folder or scratch_path(spark, "search")
        checkpoints = {
            child.partition(".")[0]: child
            for child in list_finished_subfolders(spark, folder)
        }

        def load_or_compute(
            name: str, write: Callable[..., DataFrame], *args: object
        ) -> DataFrame:
            if name in checkpoints:
                return spark.read.parquet(f"{folder}/{checkpoints[name]}")
            with temporary_tables(spark):
                return write(f"{folder}/{name}.{uuid.uuid4().hex}", *args)

        def run_batch(path: str, batch_slots: DataFrame, n_blocks: int) -> DataFrame:
            def retry_with_small_regions(
                _: Adjacency, remaining: DataFrame
            ) -> DataFrame:
                return run_batch(
                    scratch_path(spark, "search"), remaining, BLOCKS_PER_SMALL_REGION
                )

            # Use a different hash than for batches, or a batch's regions would skew into few tasks.
            batch_slots = batch_slots.withColumn(
                "region", F.xxhash64(_block_group_id(n_blocks))
            )
            if sweep and not graph.fits_broadcast:
                fallback = (
                    retry_with_small_regions
                    if n_blocks > BLOCKS_PER_SMALL_REGION
                    else search
                )
                return sweep_regions(
                    graph, batch_slots, max_hops, sweep, fallback, path
                )
            with surroundings(graph, batch_slots, max_hops) as (subgraph, seeds):
                return save_table(search(subgraph, seeds), path)

        max_blocks = BLOCKS_PER_REGION
        n_regions = MIN_REGIONS_PER_BATCH
        if sweep:
            max_blocks = BLOCKS_PER_SWEPT_REGION
            n_regions = min(n_regions, SWEPT_REGIONS_PER_BATCH)
        n_blocks = max(
            1, min(max_blocks, graph.n_nodes // (WORD_BITS * n_regions * n_batches))
        )
        # Batch assignment depends on region size, so checkpoints for other sizes cannot be reused.
        suffix = f"-by-{n_blocks}" if n_blocks > 1 else ""
        slots = load_or_compute(
            "seats", lambda path: save_table(self.seats or seat_by_cluster(graph), path)
        )
        results = []
        for batch in range(n_batches):
            batch_slots = slots.filter(
                F.pmod(F.hash(_block_group_id(n_blocks)), F.lit(n_batches)) == batch
            )
            results.append(
                load_or_compute(
                    f"{batch + 1}-of-{n_batches}{suffix}",
                    run_batch,
                    batch_slots,
                    n_blocks,
                )
            )
            if self.on_batch:
                self.on_batch(batch + 1, n_batches)
        return union_all(results)


def _block_group_id(n_blocks: int) -> Column:
    return F.expr(f"block DIV {n_blocks}")
