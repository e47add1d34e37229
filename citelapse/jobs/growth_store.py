"""A persisted growth series, updated incrementally with late-arriving citations and dates.

Alongside the series, each update stores its own row counts per paper. Later updates look up the
previous counts of only the affected papers: a new citation is counted once per existing date row
of its paper, and a new date row is counted against all of the paper's citations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.functions.counting import coalesce_zero
from citelapse.plans.increments import unseen
from citelapse.plans.skew import lookup
from citelapse.plans.years import running_totals, union_all
from citelapse.sources.versions import Log, Versions

TABLES = {
    "events": Log("kind string, event_id bigint", key="event_id"),
    "tallies": Log("kind string, node_id bigint, year int, n_rows bigint"),
    "yearly": "year int, new_nodes bigint, new_edges bigint",
    "series": "year int, n_nodes bigint, n_edges bigint",
}


def union_as_entries(edges: DataFrame, dates: DataFrame, *extra_cols: str) -> DataFrame:
    """Union batch or streaming citations and dates into ``(kind, node_id, year, *extra_cols)``."""
    return union_all(
        [
            dates.selectExpr(
                "'date' AS kind", "node_id", "pub_year AS year", *extra_cols
            ),
            edges.selectExpr("'citation' AS kind", "src AS node_id", *extra_cols),
        ]
    )


class GrowthStore:
    """A growth series stored under ``path``. Each update is atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = Versions(spark, path, TABLES)

    def read(self) -> DataFrame:
        """Return ``(year, n_nodes, n_edges)`` as in ``growth_series``, excluding the null year."""
        return self.versions.latest("series")

    def add(self, edges: DataFrame, dates: DataFrame) -> None:
        """Add all citation and date rows to the counts, without deduplication."""
        self.add_entries(union_as_entries(edges, dates))

    def add_feeds(self, citation_feed: DataFrame, date_feed: DataFrame) -> None:
        """Add events from both feeds, deduplicated within the batch and against earlier updates."""
        events = union_as_entries(citation_feed, date_feed, "event_id")
        self.add_entries(
            unseen(events, self.versions.appended("events"), ["kind", "event_id"])
        )

    def add_entries(self, entries: DataFrame) -> None:
        """Add ``union_as_entries`` rows to the counts, recording their ``event_id`` if present."""
        batch_counts = entries.groupBy("kind", "node_id", "year").agg(
            F.count("*").alias("n_rows")
        )
        with self.versions.update() as write:
            if "event_id" in entries.columns:
                write("events", entries.select("kind", "event_id"))
            deltas = _yearly_deltas(
                self.versions.appended("tallies"), write("tallies", batch_counts)
            )
            yearly = (
                deltas.unionByName(self.versions.latest("yearly"))
                .groupBy("year")
                .agg(*(F.sum(name).alias(name) for name in ("new_nodes", "new_edges")))
            )
            totals = {"n_nodes": "new_nodes", "n_edges": "new_edges"}
            write(
                "series",
                running_totals(write("yearly", yearly), totals).select("year", *totals),
            )

    def restatement(self) -> DataFrame:
        """Compare the current series with the first update.

        Returns ``(year, n_nodes, n_edges, added_nodes, added_edges)``.
        """
        initial = self.versions.first("yearly").toDF(
            "year", "first_nodes", "first_edges"
        )
        totals = running_totals(
            self.versions.latest("yearly").join(initial, "year", "left"),
            {"n_nodes": "new_nodes", "n_edges": "new_edges"}
            | {"old_nodes": "first_nodes", "old_edges": "first_edges"},
        )
        return totals.select(
            "year",
            coalesce_zero("n_nodes").alias("n_nodes"),
            coalesce_zero("n_edges").alias("n_edges"),
            (coalesce_zero("n_nodes") - coalesce_zero("old_nodes")).alias(
                "added_nodes"
            ),
            (coalesce_zero("n_edges") - coalesce_zero("old_edges")).alias(
                "added_edges"
            ),
        )


def _yearly_deltas(previous_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Return the ``(year, new_nodes, new_edges)`` deltas a batch adds to ``previous_counts``."""
    counts = union_all(
        [
            previous_counts.join(batch_counts, "node_id", "left_semi").withColumn(
                "is_new", F.lit(False)
            ),
            batch_counts.withColumn("is_new", F.lit(True)),
        ]
    )
    is_new, n_rows = F.col("is_new"), F.col("n_rows")
    citations = (
        counts.filter(F.col("kind") == "citation")
        .groupBy("node_id")
        .agg(F.sum(n_rows).alias("n_all"), F.sum(F.when(is_new, n_rows)).alias("n_new"))
    )
    n_uncounted_citations = F.when(is_new, F.col("n_all")).otherwise(F.col("n_new"))
    return lookup(
        counts.filter(F.col("year").isNotNull()), citations, "node_id", "left"
    ).select(
        "year",
        F.when(is_new & F.col("node_id").isNotNull(), n_rows)
        .otherwise(0)
        .alias("new_nodes"),
        (n_rows * n_uncounted_citations).alias("new_edges"),
    )
