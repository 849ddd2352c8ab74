"""Test the feature tables and estimates for one small series against hand-computed values."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from monthcast.jobs.month_end import estimate_month_end
from monthcast.models.python_model import PythonModel
from monthcast.operators.comparisons import SnapshotLookup
from monthcast.plans.estimates import estimate_changes, estimate_levels
from monthcast.plans.features import (
    THREE_INPUT_FEATURES,
    TWO_INPUT_FEATURES,
    FeatureOptions,
    build_features,
    build_training_table,
)
from monthcast.sources.feeds import Feeds
from monthcast.sources.small import create_small_df
from tests.builders import (
    collect_columns_by_date,
    day,
    make_users_feed,
    collect_sorted_tuples,
)
from tests.sql_comparison import assert_same_rows

_ = None

# Maps each date to daily users, month-to-date users, and the expected values of EXPECTED_COLUMNS.
EXPECTED_BY_DATE = {
    "2023-01-01": (10, 10, 10, _, _, _, _, _, _, _, 0.03, 0, 0, _, _),
    "2023-01-02": (
        20,
        25,
        30,
        10,
        _,
        _,
        _,
        _,
        0.471405,
        0.471405,
        0.06,
        -5,
        -0.192308,
        _,
        _,
    ),
    "2023-01-03": (
        60,
        70,
        90,
        40,
        _,
        _,
        20,
        _,
        0.881917,
        0.881917,
        0.10,
        -10,
        -0.140845,
        _,
        _,
    ),
    "2023-01-04": (
        30,
        90,
        120,
        -30,
        20,
        _,
        30,
        _,
        0.567727,
        0.720082,
        0.13,
        -60,
        -0.659341,
        _,
        _,
    ),
    "2023-01-05": (50, _, 170, 20, 30, _, 50, _, 0.327327, 0.609895, 0.16, _, _, _, _),
    "2023-01-06": (
        40,
        150,
        210,
        -10,
        -20,
        _,
        40,
        _,
        0.25,
        0.534522,
        0.19,
        -110,
        -0.728477,
        _,
        _,
    ),
    "2023-01-08": (
        81,
        200,
        291,
        41,
        51,
        _,
        50,
        40,
        0.375045,
        0.586247,
        0.26,
        -119,
        -0.59204,
        _,
        _,
    ),
    "2023-01-31": (
        80,
        260,
        371,
        -1,
        30,
        70,
        80,
        50,
        0.349075,
        0.457752,
        1.11,
        -180,
        -0.689655,
        _,
        _,
    ),
    "2023-02-01": (10, 10, 10, _, _, _, _, _, _, _, 0.04, 0, 0, 0, _),
    "2023-02-28": (
        85,
        90,
        95,
        75,
        _,
        _,
        _,
        _,
        1.116484,
        1.116484,
        0.90,
        -5,
        -0.054945,
        _,
        _,
    ),
    "2023-03-31": (40, 40, 40, _, _, _, _, _, _, _, 1.03, 0, 0, 50, 0.8),
}
EXPECTED_COLUMNS = (
    "cum_sum_users",
    "users_diff_1d",
    "users_diff_3d",
    "users_diff_7d",
    "users_median_window_3D",
    "users_median_window_7D",
    "users_cv_window_3D",
    "users_cv_window_7D",
    "frac_of_month",
    "users_daily_vs_partial",
    "users_daily_vs_partial_div",
    "partial_today_vs_lastmonth",
    "partial_today_vs_lastmonth_ratio",
)
MONTHLY_USERS = {
    "2022-10-31": 0,
    "2022-11-30": 200,
    "2022-12-01": 250,
    "2023-01-31": 260,
    "2023-03-31": 40,
}


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds(
        daily=make_users_feed(
            spark, {date_str: row[0] for date_str, row in EXPECTED_BY_DATE.items()}
        ),
        partial=make_users_feed(
            spark,
            {date_str: row[1] for date_str, row in EXPECTED_BY_DATE.items() if row[1]},
        ),
        monthly=make_users_feed(spark, MONTHLY_USERS),
    )


@pytest.fixture(scope="module")
def table(feeds):
    return collect_columns_by_date(build_training_table(feeds))


@pytest.fixture(scope="module")
def linear():
    return PythonModel(
        SimpleNamespace(
            feature_name_=["users"], predict=lambda batch: 0.5 * batch["users"] - 30
        )
    )


def test_feature_counts_and_column_order(table):
    assert (len(set(THREE_INPUT_FEATURES)), len(set(TWO_INPUT_FEATURES))) == (92, 38)
    assert list(table) == [
        "site_id",
        "aniomes",
        "fechafiltro",
        *THREE_INPUT_FEATURES,
        "Y",
        "Y_DIFF",
    ]


@pytest.mark.parametrize(("place", "name"), list(enumerate(EXPECTED_COLUMNS, start=2)))
def test_daily_feature(table, place, name):
    assert table[name] == pytest.approx(
        [row[place] for row in EXPECTED_BY_DATE.values()], abs=1e-6
    )


def test_lags_use_calendar_months_and_labels_skip_missing_months(table):
    columns = "Users_d1 Users_d2 Users_d3 delta_d1_d2 delta_d2_d3 r_delta_d1_d2 r_delta_d2_d3 Y Y_DIFF".split()
    assert set(
        zip(table["aniomes"], *(table[name] for name in columns), strict=True)
    ) == {
        (202301, 250, 200, 0, 50, 200, 1.25, _, 260, 10),
        (202302, 260, 250, 200, 10, 50, 1.04, 1.25, _, _),
        (202303, _, 260, 250, _, 10, _, 1.04, 40, -220),
    }


def test_snapshot_windows_skip_days_without_snapshot(table):
    assert table["users_diff_1d_partial"][3:6] == [20, None, 60]


def test_two_input_features_require_full_windows(feeds):
    features = collect_columns_by_date(
        build_features(Feeds(daily=feeds.daily, monthly=feeds.monthly))
    )
    assert features["users_cv_window7D"][:7] == pytest.approx(
        [*[None] * 6, 0.586247], abs=1e-6
    )
    assert features["users_diff"][:5] == [None, None, None, 20, 30]


def test_options_control_lookup_month_length_and_infinity_handling(feeds):
    february_feeds = Feeds(
        daily=feeds.daily.filter("month(fechafiltro) = 2"),
        monthly=feeds.monthly,
        partial=feeds.partial,
    )
    assert collect_columns_by_date(build_features(february_feeds))[
        "partial_today_vs_lastmonth"
    ] == [None, None]

    options = FeatureOptions(
        lookup=SnapshotLookup.PARTIAL, true_month_length=True, keep_infinity=True
    )
    features = collect_columns_by_date(build_features(february_feeds, options))
    assert features["partial_today_vs_lastmonth"] == [0, None]
    assert features["partial_today_vs_lastmonth_ratio"] == [math.inf, None]
    assert features["frac_of_month"] == [0.04, 1.0]


def test_keep_infinity_still_nulls_positive_infinity_in_monthly_ratios(spark):
    daily_df = make_users_feed(
        spark, {"2023-04-01": 1, "2023-04-02": -1, "2023-04-03": 0, "2023-06-01": 0}
    )
    monthly_df = make_users_feed(
        spark, {"2023-02-01": 0, "2023-03-01": 5, "2023-04-01": 0, "2023-05-01": -1}
    )
    features = collect_columns_by_date(
        build_features(
            Feeds(daily=daily_df, monthly=monthly_df),
            FeatureOptions(keep_infinity=True),
        )
    )
    assert features["r_delta_d1_d2"] == [None, None, None, -math.inf]
    assert features["users_cv_window3D"] == [None, None, math.inf, None]


def test_features_are_independent_of_row_order_other_sites_and_future_days(data):
    predicate = "site_id % 2 = 0 AND fechafiltro <= '2024-03-12'"
    full_feeds = data.feeds()
    filtered_feeds = full_feeds.map(
        lambda name, df: (
            df if name == "monthly" else df.filter(predicate)
        ).repartition(5, F.rand(1))
    )
    assert_same_rows(
        build_features(filtered_feeds), build_features(full_feeds).filter(predicate)
    )


@pytest.mark.parametrize(
    ("anchor", "months", "last_day"),
    [(250, [240, 243, 240], 240.0), (0, [-9, -6, -10], -10.0)],
)
def test_predicted_changes_are_added_to_the_anchor(
    spark, feeds, linear, anchor, months, last_day
):
    estimates = estimate_changes(
        feeds,
        linear,
        create_small_df(spark, "site_id bigint, anchor bigint", [(1, anchor)]),
    )
    assert [
        estimate for *_, estimate in collect_sorted_tuples(estimates.monthly)
    ] == months
    assert collect_sorted_tuples(estimates.daily) == [(1, day("2023-03-31"), last_day)]


def test_predicted_levels_are_scaled(feeds, linear):
    assert collect_sorted_tuples(
        estimate_levels(feeds, linear).combined, "ukey", "estimate"
    ) == [
        ("202301", -4.0),
        ("202302", -3.0),
        ("202303", -5.0),
        ("20230331", -5.0),
    ]


@pytest.mark.parametrize("anchor", [(2, 5), (1, None)])
def test_sites_without_anchor_are_reported_and_skipped(spark, feeds, linear, anchor):
    anchors_df = create_small_df(spark, "site_id bigint, anchor bigint", [anchor])
    estimates = estimate_month_end(**feeds.by_name(), model=linear, anchors=anchors_df)
    assert (
        collect_sorted_tuples(estimates.without_anchor),
        collect_sorted_tuples(estimates.combined),
    ) == ([(1,)], [])
