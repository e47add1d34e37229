"""Versioned tables that are updated by merging in feeds.

Each merge writes a new version (see ``sources.versions``), so an interrupted merge leaves the table
unchanged. Both merges use only min/max aggregation, so batches can safely be replayed or reordered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.operators.graph import first_years
from citelapse.plans.increments import matching
from citelapse.plans.workspace import materialize
from citelapse.sources.versions import Log, Versions


class CitationTable:
    """Deduplicated citations ``(src, dst, origin, last_logged_at)``.

    ``origin`` is the citation's source: a bulk load (``stored``), a ``feed``, or ``both``.
    A merge appends only its own batch. Rows for a citation are combined on read and at compaction.
    """

    SCHEMA = "src bigint, dst bigint, origin string, last_logged_at timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self._versions = Versions(
            spark, path, {"citations": Log(self.SCHEMA, "src", _merge_citation_rows)}
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed merge."""
        return _merge_citation_rows(self._versions.appended("citations"))

    def store(self, edges: DataFrame) -> DataFrame:
        """Merge a bulk load of ``(src, dst)`` rows into the table."""
        null_logged_at = "timestamp(NULL) AS last_logged_at"
        return self._merge(
            edges.selectExpr("src", "dst", "'stored' AS origin", null_logged_at)
        )

    def merge_feed(self, feed: DataFrame) -> DataFrame:
        """Upsert a feed: insert new citations and update ``last_logged_at`` on existing ones."""
        return self._merge(
            feed.selectExpr(
                "src", "dst", "'feed' AS origin", "logged_at AS last_logged_at"
            )
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        with self._versions.update() as write:
            write("citations", _merge_citation_rows(rows.dropna(subset=["src", "dst"])))
        return self.read()


def _merge_citation_rows(rows: DataFrame) -> DataFrame:
    from_bulk, from_feed = (
        F.bool_or(F.col("origin").isin(name, "both")) for name in ("stored", "feed")
    )
    origin = (
        F.when(from_bulk & from_feed, "both")
        .when(from_bulk, "stored")
        .otherwise("feed")
    )
    last_logged_at = F.max("last_logged_at").alias("last_logged_at")
    return rows.groupBy("src", "dst").agg(origin.alias("origin"), last_logged_at)


class PaperYearTable:
    """Earliest publication year per paper: ``(node_id, first_year, previous_year, change)``.

    ``change`` records the last upsert's effect on the row: ``inserted``, ``moved`` or ``kept``.
    """

    TABLES = {
        "years": Log("node_id bigint, pub_year int", key="node_id"),
        "changes": "node_id bigint, previous_year int",
    }

    def __init__(self, spark: SparkSession, path: str):
        self._versions = Versions(spark, path, self.TABLES)

    def read(self) -> DataFrame:
        """Return the table as of the last committed upsert."""
        change_type = F.when(F.col("previous_year").isNull(), "inserted").otherwise(
            "moved"
        )
        changes = self._versions.latest("changes").withColumn("change", change_type)
        papers = first_years(self._versions.appended("years")).join(
            changes, "node_id", "left"
        )
        return papers.selectExpr(
            "node_id",
            "first_year",
            "if(change IS NULL, first_year, previous_year) AS previous_year",
            "coalesce(change, 'kept') AS change",
        )

    def upsert(self, dates: DataFrame) -> DataFrame:
        """Upsert ``(node_id, pub_year)``, keeping the earliest year regardless of arrival order."""
        incoming = materialize(first_years(dates).toDF("node_id", "pub_year"))
        existing = first_years(
            matching(self._versions.appended("years"), incoming.select("node_id"))
        )
        joined = incoming.join(
            existing.toDF("node_id", "previous_year"), "node_id", "left"
        )
        changed = materialize(
            joined.filter("previous_year IS NULL OR pub_year < previous_year")
        )
        with self._versions.update() as write:
            write("years", changed.drop("previous_year"))
            write("changes", changed.drop("pub_year"))
        return self.read()
