"""Helpers for converting between Python rows and DataFrames."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table, schema)


def lines(spark: SparkSession, texts: list[str]) -> DataFrame:
    return create_df(spark, [(text,) for text in texts], "value string")


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(collect_rows(df))


def collect_by_key(df: DataFrame, n_key_cols: int = 1) -> dict:
    """Map the first ``n_key_cols`` columns, which must form a unique key, to the other columns."""

    def unwrap(values: tuple):
        return values[0] if len(values) == 1 else values

    rows = collect_rows(df)
    mapping = {unwrap(row[:n_key_cols]): unwrap(row[n_key_cols:]) for row in rows}
    assert len(mapping) == len(rows), "a key is repeated"
    return mapping
