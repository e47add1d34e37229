"""Buffer each incoming citation until both of its papers have a date.

A later date event can still lower a live citation's ``since_year`` or ``live_at``. Neither value
ever increases, so each batch appends its recomputed rows and readers take the minimum.
Citations are indexed by both endpoints, so a batch looks up only those affected by its date events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citelapse.operators.graph import first_years
from citelapse.plans.increments import matching
from citelapse.plans.skew import lookup
from citelapse.plans.workspace import materialize
from citelapse.plans.years import union_all
from citelapse.sources.text import with_year
from citelapse.sources.versions import Log, Versions
from citelapse.streaming.runner import Trigger, start_updates, stream_feed

CITATION_COLUMNS = ["event_id", "src", "dst", "logged_at"]
_EVENT_SCHEMA = "event_id bigint, src bigint, dst bigint"


def _merge_revisions(revisions: DataFrame) -> DataFrame:
    return revisions.groupBy("event_id", "src", "dst").agg(
        F.min("since_year").alias("since_year"), F.min("live_at").alias("live_at")
    )


TABLES = {
    "dates": Log("node_id bigint, first_year int, dated_at timestamp", key="node_id"),
    "citations": Log(
        f"{_EVENT_SCHEMA}, logged_at timestamp, node_id bigint", key="node_id"
    ),
    "live": Log(
        f"{_EVENT_SCHEMA}, since_year int, live_at timestamp", merge=_merge_revisions
    ),
}


def start_live_links(
    spark: SparkSession,
    citation_feed: str,
    date_feed: str,
    stored_dates: DataFrame,
    output: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Join the citation feed with ``stored_dates`` and the date feed. State never expires."""
    versions = Versions(spark, output, TABLES)

    def process_batch(batch: DataFrame) -> None:
        events = materialize(batch)
        incoming = (
            events.filter(F.col("src") != F.col("dst"))
            .select(CITATION_COLUMNS)
            .distinct()
        )
        new_dates = _aggregate_date_events(events)
        with versions.update() as write:
            affected = matching(
                versions.appended("citations"), new_dates.select("node_id")
            )
            candidates = materialize(
                incoming.unionByName(affected.select(CITATION_COLUMNS)).distinct()
            )
            if versions.count() == 0:
                new_dates = union_all([new_dates, first_years(stored_dates)])
            all_dates = union_all(
                [versions.appended("dates"), write("dates", new_dates)]
            )
            write("citations", _explode_endpoints(incoming))
            write("live", _resolve_live_links(candidates, all_dates))

    citation_events = stream_feed(spark, citation_feed, "citation_feed").select(
        CITATION_COLUMNS
    )
    date_events = with_year(stream_feed(spark, date_feed, "date_feed"))
    feeds = [citation_events, date_events.select("node_id", "pub_year", "logged_at")]
    return start_updates(union_all(feeds), versions, process_batch, trigger)


def read_live_links(spark: SparkSession, output: str) -> DataFrame:
    """Read ``(event_id, src, dst, since_year, live_at)`` for citations between dated papers.

    ``live_at`` is when the citation and a date for each of its papers had all been logged.
    """
    return _merge_revisions(Versions(spark, output, TABLES).appended("live"))


def read_waiting_citations(spark: SparkSession, output: str) -> DataFrame:
    """Read ``(event_id, src, dst, logged_at)`` for citations that still have an undated paper."""
    versions = Versions(spark, output, TABLES)
    citations = versions.appended("citations").select(CITATION_COLUMNS).distinct()
    return citations.join(versions.appended("live"), "event_id", "left_anti")


def _aggregate_date_events(events: DataFrame) -> DataFrame:
    return (
        events.dropna(subset=["node_id", "pub_year"])
        .groupBy("node_id")
        .agg(
            F.min("pub_year").alias("first_year"), F.min("logged_at").alias("dated_at")
        )
    )


def _explode_endpoints(citations: DataFrame) -> DataFrame:
    return citations.withColumn("node_id", F.explode(F.array("src", "dst")))


def _resolve_live_links(citations: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the citations between dated papers, with their ``since_year`` and ``live_at``.

    A null ``dated_at`` marks a stored date, so that paper never delays ``live_at``.
    """
    first_dated_at = F.when(
        F.bool_and(F.col("dated_at").isNotNull()), F.min("dated_at")
    )
    papers = (
        matching(dates, _explode_endpoints(citations).select("node_id"))
        .groupBy("node_id")
        .agg(F.min("first_year"), first_dated_at)
    )
    for key in ("src", "dst"):
        citations = lookup(citations, papers.toDF(key, f"{key}_year", f"{key}_at"), key)
    return citations.select(
        *CITATION_COLUMNS[:3],
        F.greatest("src_year", "dst_year").alias("since_year"),
        F.greatest("logged_at", "src_at", "dst_at").alias("live_at"),
    )
