import math
import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast.functions import trailing
from monthcast.operators import summaries
from monthcast.operators.monthly import get_latest_anchors
from monthcast.operators.origins import normalize_origins, matches_origin_loosely
from monthcast.operators.rollup import METRICS, roll_up
from monthcast.operators.windows import add_window_features
from monthcast.reports.feeds import find_duplicate_join_keys
from monthcast.sources.small import create_small_df
from tests.builders import (
    collect_columns_by_date,
    day,
    feed,
    make_measurement,
    collect_sorted_tuples,
)

COUNT_STRATEGY = st.none() | st.integers(-1, 4) | st.integers(0, 2**40)
ESTIMATE_SCHEMA = "site_id bigint, aniomes int, fechafiltro date, estimate double"


def test_origins_match_loosely_in_extracts_and_exactly_in_features(spark):
    origins = ["A", "a", "A  ", " A", "A\t", None]
    df = feed(
        spark,
        [
            make_measurement("2024-01-01", i, origin=origin)
            for i, origin in enumerate(origins)
        ],
    )
    assert collect_sorted_tuples(df.filter(matches_origin_loosely("A")), "users") == [
        (0,),
        (1,),
        (2,),
    ]
    assert [
        origin
        for _, origin in collect_sorted_tuples(
            normalize_origins(df, ["A"]), "users", "origen"
        )
    ] == ["A", *["Otros"] * 5]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 8), st.sampled_from("ABC"), COUNT_STRATEGY, COUNT_STRATEGY
        ),
        min_size=10,
        max_size=60,
    )
)
def test_rollup_matches_python_reference(spark, rows):
    rows_by_site = defaultdict(list)
    for site, origin, users, sessions in rows:
        if origin != "C":
            rows_by_site[site].append((origin, users or 0, sessions))
    expected = []
    for site, site_rows in sorted(rows_by_site.items()):
        origins, users, sessions = zip(*site_rows, strict=True)
        non_null_sessions = [value for value in sessions if value is not None]
        median = statistics.median(non_null_sessions) if non_null_sessions else None
        expected.append(
            (
                site,
                sum(users),
                sum(non_null_sessions),
                median,
                5 * sum(users),
                len(set(origins)),
            )
        )

    raw_rows = [
        make_measurement("2024-01-01", *counts, site=site, origin=origin)
        for site, origin, *counts in rows
    ]
    assert (
        collect_sorted_tuples(
            roll_up(feed(spark, raw_rows), origins=["A", "B"]), "site_id", *METRICS
        )
        == expected
    )


def test_rollup_counts_many_distinct_origins(spark):
    origins = [f"section {i}" for i in range(70)]
    df = feed(
        spark,
        [make_measurement("2024-01-01", 1, origin=origin) for origin in origins * 2],
    )
    assert collect_sorted_tuples(roll_up(df, origins=origins), "origens") == [(70,)]


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(COUNT_STRATEGY, min_size=8, max_size=31))
def test_trailing_statistics_match_python_reference(spark, values):
    def get_window_values(end, size):
        return [
            value
            for value in values[max(0, end - size + 1) : end + 1]
            if value is not None
        ]

    def compute_variation(sample, min_count):
        return (
            statistics.stdev(sample) / statistics.mean(sample)
            if len(sample) >= min_count and sum(sample)
            else None
        )

    daily_rows = [
        (1, 202401, day(f"2024-01-{i + 1:02}"), value) for i, value in enumerate(values)
    ]
    features = {
        "odd": trailing.median("x", 3),
        "even": trailing.median("x", 4),
        "short": trailing.variation("x", 7),
        "full": trailing.variation("x", 3, complete=True),
    }
    df = create_small_df(
        spark, "site_id int, aniomes int, fechafiltro date, x bigint", daily_rows
    )
    actual = collect_columns_by_date(add_window_features(df, features))

    end_indices = range(len(values))
    for name, size in (("odd", 3), ("even", 4)):
        windows = [get_window_values(end, size) for end in end_indices]
        assert actual[name] == [
            statistics.median(window) if len(window) == size else None
            for window in windows
        ]
    assert actual["short"] == pytest.approx(
        [compute_variation(get_window_values(end, 7), 2) for end in end_indices]
    )
    assert actual["full"] == pytest.approx(
        [compute_variation(get_window_values(end, 3), 3) for end in end_indices]
    )


def test_anchor_sums_rows_for_latest_date(spark):
    rows = [
        make_measurement("2024-01-31", 100),
        make_measurement("2024-03-01", 7),
        make_measurement("2024-03-01", 8),
        make_measurement("2024-04-01", 9, origin="Radio"),
        make_measurement("2024-03-01", None, site=2),
        make_measurement(None, 5, site=3),
    ]
    assert collect_sorted_tuples(get_latest_anchors(feed(spark, rows))) == [
        (1, 15),
        (2, 0),
    ]


def test_first_week_average_uses_first_seven_rows_and_truncates_toward_zero(spark):
    january = [
        (1, 202401, day(f"2024-01-{3 * i + 1:02}"), -1.9 if i < 7 else 1000.0)
        for i in range(9)
    ]
    february = [
        (1, 202402, day("2024-02-05"), math.nan),
        (1, 202402, day("2024-02-06"), 2.9),
    ]
    estimates_df = create_small_df(
        spark,
        ESTIMATE_SCHEMA,
        [*january, *february, (2, 202312, day("2023-12-31"), None)],
    )

    assert collect_sorted_tuples(
        summaries.compute_first_week_average(estimates_df)
    ) == [
        (1, 202401, day("2024-01-19"), 7, -1),
        (1, 202402, day("2024-02-06"), 1, 2),
        (2, 202312, day("2023-12-31"), 0, None),
    ]
    combined_df = summaries.compute_combined_summaries(estimates_df)
    expected_monthly = [(1, "202401", -1.0), (1, "202402", 2.0), (2, "202312", None)]
    assert (
        collect_sorted_tuples(combined_df.filter("grain = 'month'").drop("grain"))
        == expected_monthly
    )
    assert collect_sorted_tuples(combined_df.filter("grain = 'day'"), "ukey") == [
        ("20231231",),
        ("20240205",),
        ("20240206",),
    ]
