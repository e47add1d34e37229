"""The hop-plot job, which checkpoints its progress and can resume after an interruption.

As soon as a year is computed, all rows up to that year are written to ``<output>/by_year/<year>``.
The full result is written to ``<output>/all_years`` at the end. Large searches also checkpoint each
batch under ``<output>/_progress``. Checkpoints are tagged with a digest of the input content and
the parameters, and are reused only if the digest matches.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.operators.batching import Batching
from citelapse.operators.graph import CitationGraph
from citelapse.operators.hop_plot import (
    DEFAULT_MAX_HOPS,
    YEARS_PER_SEARCH,
    hop_plot,
    hop_plot_schema,
)
from citelapse.plans.workspace import materialize, temporary_tables
from citelapse.plans.years import DEFAULT_YEARS, union_all
from citelapse.sources import csv
from citelapse.sources.folders import exists, mark_finished, require_absent
from citelapse.sources.text import read_dates, read_edges, read_lines

BY_YEAR = "by_year"
ALL_YEARS = "all_years"
PROGRESS = "_progress"

# Progress callback, called with (years being searched, batches checkpointed, total batches).
OnBatch = Callable[[Sequence[int], int, int], None]


def run_hop_plot(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
    overwrite: bool = False,
    years_per_search: int = YEARS_PER_SEARCH,
    batches: int | None = None,
    on_batch: OnBatch | None = None,
) -> DataFrame:
    """Write the hop plot ``year, g1, g2, ...``, where the first hop counts citation lines.

    A single search over all years is fastest. A smaller ``years_per_search`` publishes early years
    without waiting for later ones. By default, the number of ``batches`` per search is derived
    from the graph's size.
    """
    require_absent(spark, output, unless=overwrite)
    run = _HopPlotRun(spark, citations, dates, output, sorted(set(years)), max_hops)
    return run.finish([], years_per_search, batches, on_batch)


def resume_hop_plot(
    spark: SparkSession,
    citations: str,
    dates: str,
    output: str,
    years: Sequence[int] = DEFAULT_YEARS,
    max_hops: int = DEFAULT_MAX_HOPS,
    years_per_search: int = YEARS_PER_SEARCH,
    batches: int | None = None,
    on_batch: OnBatch | None = None,
) -> DataFrame:
    """Resume an interrupted hop-plot run, or extend a run with more years.

    Folders completed from the same inputs are reused unchanged, and only the years missing from
    them are computed. All other folders are overwritten. The ``reused`` column flags rows that
    were read from existing output.
    """
    run = _HopPlotRun(spark, citations, dates, output, sorted(set(years)), max_hops)
    finished_years = list(filter(run.is_finished, run.years))
    plot = run.finish(finished_years, years_per_search, batches, on_batch)
    return plot.withColumn(
        "reused",
        F.col("year") <= finished_years[-1] if finished_years else F.lit(False),
    )


@dataclass(frozen=True)
class _HopPlotRun:
    spark: SparkSession
    citations: str
    dates: str
    output: str
    years: list[int]
    max_hops: int

    def folder(self, year: int) -> str:
        return csv.year_folder(f"{self.output}/{BY_YEAR}", year)

    def stamp(self, year: int) -> str:
        """Return the name of the empty marker file that marks a year's folder as valid."""
        return f"_made_from_{self._digest([run_year for run_year in self.years if run_year <= year])}"

    def is_finished(self, year: int) -> bool:
        return exists(self.spark, f"{self.folder(year)}/{self.stamp(year)}")

    def finish(
        self,
        finished_years: list[int],
        years_per_search: int,
        batches: int | None,
        on_batch: OnBatch | None,
    ) -> DataFrame:
        """Write the remaining folders, reusing the rows stored for the last finished year."""
        computed_years = [
            year for year in self.years if finished_years and year <= finished_years[-1]
        ]
        self._publish(
            self._history(computed_years),
            [year for year in computed_years if year not in finished_years],
        )
        year_groups = list(batched(self.years[len(computed_years) :], years_per_search))
        edges = read_edges(self.spark, self.citations)
        dates = read_dates(self.spark, self.dates)
        graph = CitationGraph.of(edges, dates)
        if len(year_groups) > 1:
            graph = graph.as_of(self.years[-1]).with_stored_links()
        for years in year_groups:
            checkpoint_dir = f"{self.output}/{PROGRESS}/{self._digest(years)}"
            batching = Batching(
                batches, checkpoint_dir, on_batch and partial(on_batch, years)
            )
            with temporary_tables(self.spark):
                plot = hop_plot(graph, years, self.max_hops, batching=batching)
                self._publish(
                    materialize(self._history(computed_years).unionByName(plot)), years
                )
            computed_years += years
        all_years_dir = f"{self.output}/{ALL_YEARS}"
        csv.write_csv_single(
            self._history(computed_years), all_years_dir, overwrite=True
        )
        return csv.read_csv(self.spark, all_years_dir, hop_plot_schema(self.max_hops))

    def _history(self, years: list[int]) -> DataFrame:
        folders = list(map(self.folder, years[-1:]))
        return csv.read_csv(self.spark, folders, hop_plot_schema(self.max_hops))

    def _publish(self, plot: DataFrame, years: Sequence[int]) -> None:
        csv.write_history_by_year(
            plot, f"{self.output}/{BY_YEAR}", years, overwrite=True
        )
        for year in years:
            mark_finished(self.spark, self.folder(year), self.stamp(year))

    def _digest(self, years: Sequence[int]) -> str:
        payload = repr((self._content, self.max_hops, list(years)))
        return hashlib.sha256(payload.encode()).hexdigest()[:32]

    @cached_property
    def _content(self) -> tuple:
        """Input fingerprint (line count, sum of line hashes), independent of file layout."""
        hashes = union_all(
            read_lines(self.spark, path).select(
                F.xxhash64(F.lit(input_index), "value").alias("hash")
            )
            for input_index, path in enumerate([self.citations, self.dates])
        )
        return tuple(
            hashes.agg(F.count("*"), F.sum(F.col("hash").cast("decimal(28)"))).first()
        )
