"""Lenient parsing of ids and dates: unparseable values become null, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign, fractional part and surrounding ASCII whitespace.
NUMBER_PATTERN = r"\A\s*+([+-]?[0-9]++)(?:\.[0-9]*+)?\s*+\z"

# A four-digit year and a month from 1 to 12, followed by a dash or the end of the string.
MONTH_PATTERN = r"\A([0-9]{4})-(0?[1-9]|1[0-2])(?:-|\z)"


def _extract_group(text: Column | str, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an integer, truncating any fraction. Return null on invalid input or overflow."""
    return _extract_group(text, NUMBER_PATTERN, 1).try_cast(data_type)


def parse_year(date: Column | str) -> Column:
    """Parse the number before a date's first dash, without validation: ``07-1996`` returns 7."""
    return parse_integer(F.substring_index(date, "-", 1), "int")


def parse_month_index(date: Column | str) -> Column:
    """Return months since January of year 0, or null if the date does not start with ``yyyy-M``."""
    year, month = (
        _extract_group(F.trim(date), MONTH_PATTERN, group).cast("int")
        for group in (1, 2)
    )
    return year * 12 + month - 1
