"""Helpers for building synthetic feed events."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.sources.tables import SCHEMAS
from tests.frames import create_df

# Midnight UTC on a Monday.
START = datetime(2003, 3, 3, tzinfo=UTC)


def at(hours: float | None) -> datetime | None:
    return None if hours is None else START + timedelta(hours=hours)


def feed(spark: SparkSession, table_name: str, events: list[tuple]) -> DataFrame:
    """Create a feed DataFrame from ``(event_id, field_1, field_2, issued, logged)`` tuples.

    Timestamps are given in hours since ``START``.
    """
    rows = [(*event[:3], at(event[3]), at(event[4])) for event in events]
    return create_df(spark, rows, SCHEMAS[table_name])


def to_hours_since_start(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, (F.unix_seconds(column) - START.timestamp()) / 3600)
