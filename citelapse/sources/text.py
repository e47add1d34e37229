"""Parsers for tab-separated citation files and date files.

A citation line is ``citing id<TAB>cited id`` and a date line is ``id<TAB>date``. A line with a
``#`` anywhere is a comment. Every other line produces a row, with nulls for unparseable fields.
Spark's CSV reader is unsuitable: it only supports leading comment markers and skips blank lines.

The parsers accept both batch and streaming DataFrames and do not shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelapse.functions.parsing import parse_integer, parse_year

COMMENT_MARK = "#"
SEPARATOR = "\t"

EDGE_FIELDS = {"src": "bigint", "dst": "bigint"}
DATE_FIELDS = {"node_id": "bigint", "pub_date": "string"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder of text files into a ``value`` column, one row per line."""
    return spark.read.text(path).select("value")


def drop_comments(lines: DataFrame) -> DataFrame:
    """Filter out lines that contain a comment marker. Blank lines are kept."""
    return lines.filter(~F.col("value").contains(COMMENT_MARK))


def split_fields(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Replace ``value`` with its leading ``fields``, a map of name to string or integer type."""
    tokens = F.split("value", SEPARATOR, len(fields) + 1)
    columns = []
    for position, (name, data_type) in enumerate(fields.items()):
        token = F.get(tokens, position)
        columns.append(
            (token if data_type == "string" else parse_integer(token, data_type)).alias(
                name
            )
        )
    # The generator blocks predicate pushdown, so each line is parsed once, not once per filter.
    return lines.select("*", F.inline(F.array(F.struct(*columns)))).drop("value")


def with_year(dates: DataFrame) -> DataFrame:
    """Add a ``pub_year`` column parsed from ``pub_date``."""
    return dates.withColumn("pub_year", F.explode(F.array(parse_year("pub_date"))))


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse citation lines into ``(src, dst)``."""
    return split_fields(drop_comments(lines), EDGE_FIELDS)


def parse_dates(lines: DataFrame) -> DataFrame:
    """Parse date lines into ``(node_id, pub_date, pub_year)``."""
    return with_year(split_fields(drop_comments(lines), DATE_FIELDS))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read a citation file as ``(src, dst)``."""
    return parse_edges(read_lines(spark, path))


def read_dates(spark: SparkSession, path: str) -> DataFrame:
    """Read a date file as ``(node_id, pub_date, pub_year)``."""
    return parse_dates(read_lines(spark, path))
