import calendar as python_calendar
import csv
import io
import math
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthcast.functions import calendar, parsing
from monthcast.functions.arithmetic import safe_divide
from monthcast.sources.small import create_small_df


def apply_to_values(spark, function, data_type, values):
    df = create_small_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_calendar_functions_match_python_over_three_years(spark):
    days = [date(2022, 12, 1) + timedelta(days=offset) for offset in range(3 * 366)]

    def build_calendar_struct(day):
        month_key = calendar.month_key(day)
        keys = (
            month_key,
            calendar.shift_month_key(month_key, 1),
            calendar.shift_month_key(month_key, -1),
            calendar.day_key(day),
        )
        return F.struct(
            *keys, *calendar.calendar_columns(day, true_length=True).values()
        )

    def compute_expected(day):
        days_in_month = python_calendar.monthrange(day.year, day.month)[1]
        months = (
            day,
            day.replace(day=days_in_month) + timedelta(days=1),
            day.replace(day=1) - timedelta(days=1),
        )
        features = (
            round(day.day / days_in_month, 2),
            day.weekday(),
            day.month,
            days_in_month - day.day,
        )
        return *(int(f"{month:%Y%m}") for month in months), f"{day:%Y%m%d}", *features

    assert [
        tuple(row)
        for row in apply_to_values(spark, build_calendar_struct, "date", days)
    ] == [compute_expected(day) for day in days]


def test_fraction_of_month_uses_next_month_length_at_month_end(spark):
    days = [date(2023, 1, 31), date(2024, 1, 31), date(2024, 2, 29), date(2023, 12, 31)]
    assert apply_to_values(spark, calendar.fraction_of_month, "date", days) == [
        1.11,
        1.07,
        0.94,
        1.0,
    ]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29), "2024-01-02 23:59:59": date(2024, 1, 2)},
            [
                "2023-02-29",
                "2024-1-2",
                "2024-01-02 24:00:00",
                "2024-01-02T00:00:00",
                "2024-01-02\n",
                "0000-01-01",
                "",
            ],
        ),
        (
            parsing.parse_time,
            {"2023-09-03 00:30:00": datetime(2023, 9, 3, 0, 30)},
            ["2024-01-02", "2024-01-02 06:00:60", "2024-04-31 06:00:00", "nan"],
        ),
        (
            parsing.parse_day_key,
            {"20240229": date(2024, 2, 29)},
            ["20230229", "2024011", "202401011", "２０２４０１０１"],
        ),
        (
            parsing.parse_count,
            {
                "2.9": 2,
                "-2.9": -2,
                "-0": 0,
                "0" * 30 + "7": 7,
                f"{2**63 - 1}.9": 2**63 - 1,
                str(-(2**63)): -(2**63),
            },
            [str(2**63), "+1", " 1", "1 ", "1.", ".5", "1e3", "1,5", "--1", "٣"],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, function, readable, unreadable
):
    texts = [*readable, *unreadable, None]
    assert apply_to_values(spark, function, "string", texts) == [
        readable.get(text) for text in texts
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(alphabet='a," \\ñ😀', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_csv_line_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        apply_to_values(
            spark, parsing.split_csv_line, "string", buffer.getvalue().splitlines()
        )
        == records
    )


def test_split_csv_line_returns_null_for_malformed_quoting(spark):
    assert (
        apply_to_values(
            spark,
            parsing.split_csv_line,
            "string",
            ['"a', 'a"b', '"a"b', ' "a"', '"a""'],
        )
        == [None] * 5
    )


def test_split_csv_line_handles_very_long_quoted_lines(spark):
    line = '"' + 'ab""' * 100_000 + '"' + ",x" * 50_000
    assert apply_to_values(spark, parsing.split_csv_line, "string", [line]) == [
        ['ab"' * 100_000, *["x"] * 50_000]
    ]


def test_first_line_preserves_bare_carriage_return(spark):
    texts = ["a\r\nb", "a\nb", "a\r", "a\r\r\n", "\na", "", None]
    assert apply_to_values(spark, parsing.first_line, "string", texts) == [
        "a",
        "a",
        "a\r",
        "a\r",
        "",
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("keep", "expected"),
    [(False, [None] * 4), (True, [math.inf, -math.inf, None, None])],
)
def test_division_by_zero(spark, keep, expected):
    actual = apply_to_values(
        spark,
        lambda value: safe_divide(value, F.lit(0), keep_infinity=keep),
        "bigint",
        [3, -3, 0, None],
    )
    assert actual == expected
