"""Parquet tables with fixed schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citelapse.sources.folders import create_writer
from citelapse.sources.text import with_year

_EVENT_TIMES = "issued_at timestamp, logged_at timestamp"

SCHEMAS = {
    "citation_lines": "raw_line string",
    "date_lines": "raw_line string",
    "undated_lines": "raw_line string",
    "citation_edges": "src bigint, dst bigint",
    "paper_dates": "node_id bigint, pub_date string",
    "citation_feed": f"event_id bigint, src bigint, dst bigint, {_EVENT_TIMES}",
    "date_feed": f"event_id bigint, node_id bigint, pub_date string, {_EVENT_TIMES}",
    "pair_requests": "request_id bigint, node_a bigint, node_b bigint, as_of_year int",
    "watchlist": "node_id bigint",
}


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back."""
    create_writer(df, overwrite).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Corpus:
    """A folder that holds some of the tables in ``SCHEMAS``, each as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a stored table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def lines(self, name: str) -> DataFrame:
        """Read a table of raw text lines into the ``value`` column that the text parsers expect."""
        return self.table(name).toDF("value")

    @property
    def edges(self) -> DataFrame:
        """The stored citations: ``(src, dst)``."""
        return self.table("citation_edges")

    @property
    def dates(self) -> DataFrame:
        """The stored dates: ``(node_id, pub_date, pub_year)``."""
        return with_year(self.table("paper_dates"))

    @property
    def citation_feed(self) -> DataFrame:
        """Citation events that arrived after the citations were stored."""
        return self.table("citation_feed")

    @property
    def date_feed(self) -> DataFrame:
        """Date events that arrived after the dates were stored, with their ``pub_year``."""
        return with_year(self.table("date_feed"))
