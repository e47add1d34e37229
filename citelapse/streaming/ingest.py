"""Streaming ingestion of citations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citelapse.plans.increments import unseen
from citelapse.sources.tables import SCHEMAS
from citelapse.sources.text import parse_edges
from citelapse.sources.versions import Log, Versions
from citelapse.streaming.runner import (
    Trigger,
    checkpointed,
    start_updates,
    stream_feed,
    stream_lines,
)

EDGE_KEY = ["src", "dst"]


def start_citation_load(
    spark: SparkSession, citations: str, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Parse incoming citation files and append their ``(src, dst)`` rows to a Parquet table."""
    edges = parse_edges(stream_lines(spark, citations))
    return checkpointed(edges, output, trigger).format("parquet").start(output)


def read_loaded_citations(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows that ``start_citation_load`` has written so far."""
    return spark.read.schema(SCHEMAS["citation_edges"]).parquet(output)


def count_loaded_citations(spark: SparkSession, output: str) -> DataFrame:
    """Count the rows loaded so far for each edge, as ``(src, dst, n_lines)``."""
    return (
        read_loaded_citations(spark, output)
        .groupBy(EDGE_KEY)
        .agg(F.count("*").alias("n_lines"))
    )


def start_new_citations(
    spark: SparkSession,
    citation_feed: str,
    stored: DataFrame,
    output: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Deduplicate the feed on ``(src, dst)`` and append the citations not already in ``stored``.

    Duplicates can arrive arbitrarily late, so previously seen keys cannot expire.
    Batches are deduplicated against the output table, which avoids unbounded streaming state.
    The first batch writes a sorted copy of the stored citations for lookups by later batches.
    """
    versions = _new_citations_store(spark, output)

    def append_new_citations(batch: DataFrame) -> None:
        with versions.update() as write:
            existing = versions.appended("stored").unionByName(
                versions.appended("citations")
            )
            if versions.count() == 0:
                existing = write("stored", stored.select(EDGE_KEY).dropna().distinct())
            write("citations", unseen(batch, existing, ["dst", "src"]))

    citations = (
        stream_feed(spark, citation_feed, "citation_feed").select(EDGE_KEY).dropna()
    )
    return start_updates(citations, versions, append_new_citations, trigger)


def read_new_citations(spark: SparkSession, output: str) -> DataFrame:
    """Read the citations that ``start_new_citations`` has written so far."""
    return _new_citations_store(spark, output).appended("citations")


def _new_citations_store(spark: SparkSession, output: str) -> Versions:
    log = Log(SCHEMAS["citation_edges"], key="src")
    return Versions(spark, output, {"stored": log, "citations": log})
