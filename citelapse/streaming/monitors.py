"""Citation feed metrics, computed with stateful streaming aggregations.

Events can arrive or be redelivered arbitrarily late, so there is no watermark and the state keeps
one key per event. Use the RocksDB state store, which ``session.build_session`` configures.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citelapse.functions.calendar import utc_day, utc_week_start
from citelapse.operators.citations import top_cited
from citelapse.sources.versions import Versions
from citelapse.streaming.runner import Trigger, start_updates, stream_feed

LATENESS_SCHEMAS = {
    "days": "issue_day date, n_events bigint, n_late bigint, max_delay_us bigint"
}
TRENDING_SCHEMAS = {
    "ranking": "week_start date, rank int, node_id bigint, n_citers bigint"
}


def start_feed_lateness(
    spark: SparkSession,
    citation_feed: str,
    output: str,
    late_after: timedelta = timedelta(hours=24),
    trigger: Trigger = None,
) -> StreamingQuery:
    """Count all events and those logged more than ``late_after`` after issue, per UTC issue day."""
    versions = Versions(spark, output, LATENESS_SCHEMAS)
    delay = F.unix_micros("logged_at") - F.unix_micros("issued_at")
    daily_metrics = (
        stream_feed(spark, citation_feed, "citation_feed")
        .filter(F.col("issued_at").isNotNull())
        .select(
            "event_id", utc_day("issued_at").alias("issue_day"), delay.alias("delay_us")
        )
        .dropDuplicates(["event_id"])
        .groupBy("issue_day")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(
                F.col("delay_us") > late_after // timedelta(microseconds=1)
            ).alias("n_late"),
            F.max("delay_us").alias("max_delay_us"),
        )
    )

    def write_metrics(metrics: DataFrame) -> None:
        with versions.update() as write:
            write("days", metrics)

    return start_updates(
        daily_metrics, versions, write_metrics, trigger, output_mode="complete"
    )


def read_feed_lateness(spark: SparkSession, output: str) -> DataFrame:
    """Read ``(issue_day, n_events, n_late, max_delay_us)`` as of the latest batch."""
    return Versions(spark, output, LATENESS_SCHEMAS).latest("days")


def start_trending_papers(
    spark: SparkSession,
    citation_feed: str,
    output: str,
    k: int = 10,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Rank the top ``k`` works by distinct citing papers for each UTC issue week.

    Counts only increase, so each batch ranks just the previous top ``k`` and the updated counts.
    """
    versions = Versions(spark, output, TRENDING_SCHEMAS)
    counts = (
        stream_feed(spark, citation_feed, "citation_feed")
        .filter(F.col("issued_at").isNotNull() & (F.col("src") != F.col("dst")))
        .withColumn("week_start", utc_week_start("issued_at"))
        .selectExpr("week_start", "dst AS node_id", "src")
        .dropDuplicates()
        .groupBy("week_start", "node_id")
        .agg(F.count("*").alias("n_citers"))
    )

    def update_ranking(updated_counts: DataFrame) -> None:
        candidates = (
            updated_counts.unionByName(versions.latest("ranking").drop("rank"))
            .groupBy("week_start", "node_id")
            .agg(F.max("n_citers").alias("n_citers"))
        )
        with versions.update() as write:
            write("ranking", top_cited(candidates, "week_start", k))

    return start_updates(
        counts, versions, update_ranking, trigger, output_mode="update"
    )


def read_trending_papers(spark: SparkSession, output: str) -> DataFrame:
    """Read ``(week_start, rank, node_id, n_citers)`` as of the latest batch."""
    return Versions(spark, output, TRENDING_SCHEMAS).latest("ranking")
