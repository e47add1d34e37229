"""Test parsing of integers, years, months and lines. The malformed inputs are synthetic."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from citelapse.functions.calendar import utc_day, utc_week_start
from citelapse.functions.counting import count_unordered_pairs
from citelapse.functions.parsing import parse_integer, parse_month_index, parse_year
from citelapse.plans.settings import session_settings
from citelapse.sources import text
from tests.frames import (
    collect_multiset,
    collect_by_key,
    create_df,
    collect_rows,
    lines,
)

NUMBERS = {
    "12": 12,
    " +012.0": 12,
    "-7.99": -7,
    "5.": 5,
    "\x0b8\x0c": 8,
    "0" * 30 + "3": 3,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
}
NOT_NUMBERS = [
    *("", " ", "+", ".5", "1e3", "1 2", "1.2.3", "12v2", "12L", '"12"', "0x10", "--1"),
    *("9223372036854775808", "１２", "12\u00a0", "12\u2028", "12\u0085", "\x0012"),
    " " * 20_000 + "x",
]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_integer(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = lines(spark, [*NUMBERS, *NOT_NUMBERS]).select(
            "value", parse_integer("value")
        )
        assert collect_by_key(parsed_df) == NUMBERS | dict.fromkeys(NOT_NUMBERS)


def test_years_are_not_validated_but_months_are(spark):
    march_index = 1996 * 12 + 2
    expected = {
        "1996-03-31": (1996, march_index),
        " 1996-3 ": (1996, march_index),
        "1996-03-99 (draft)": (1996, march_index),
        "1996-13-01": (1996, None),
        "1996-00-01": (1996, None),
        "1996-03 10:00": (1996, None),
        "1996": (1996, None),
        "07-1996": (7, None),
        "-1996": (None, None),
        "1996/03/31": (None, None),
        "1996–03": (None, None),
        "2147483648": (None, None),
        None: (None, None),
    }
    parsed_df = lines(spark, list(expected)).select(
        "value", parse_year("value"), parse_month_index("value")
    )
    assert collect_by_key(parsed_df) == expected


def test_read_edges_returns_one_row_per_line_without_comment_marker(spark, tmp_path):
    path = tmp_path / "citations.txt"
    path.write_bytes(
        b'# a\n1\t2\r\n1\t2\n3\t4\t5\n\n6\n\t7\n8\t\t9\n1,2\n"1\t2"\n1\t2 #\n9\t9'
    )
    assert collect_multiset(text.read_edges(spark, str(path))) == Counter(
        {
            (1, 2): 2,
            (3, 4): 1,
            (None, None): 3,
            (6, None): 1,
            (None, 7): 1,
            (8, None): 1,
            (9, 9): 1,
        }
    )


def test_parse_dates_preserves_raw_date_strings(spark):
    parsed_df = text.parse_dates(
        lines(spark, ["001\t 1993-13-45 \tx", "2\t", "3", "\t4\t1999"])
    )
    assert collect_rows(parsed_df) == [
        (1, " 1993-13-45 ", 1993),
        (2, "", None),
        (3, None, None),
        (None, "4", 4),
    ]


def test_pair_counts_are_exact_up_to_64_bits(spark):
    sizes = [0, 1, 2, 5, 4_000_000_000, 4_000_000_001]
    counts_df = create_df(spark, [(n,) for n in sizes], "n bigint").select(
        "n", count_unordered_pairs(F.col("n"))
    )
    assert collect_by_key(counts_df) == {n: n * (n - 1) // 2 for n in sizes}


def test_day_and_week_boundaries_use_utc(spark):
    timestamps = [
        (2003, 3, 2, 23, 59, 59, 999_999),
        (2003, 3, 3),
        (1969, 12, 31, 23, 59, 59, 1),
    ]
    df = create_df(
        spark, [(datetime(*parts, tzinfo=UTC),) for parts in timestamps], "at timestamp"
    )
    assert collect_rows(df.select(utc_day("at"), utc_week_start("at"))) == [
        (date(2003, 3, 2), date(2003, 2, 24)),
        (date(2003, 3, 3), date(2003, 3, 3)),
        (date(1969, 12, 31), date(1969, 12, 29)),
    ]
