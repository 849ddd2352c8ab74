"""Query tests on small inputs with hand-calculated expected results."""

import math
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthcast.queries.listing import all_queries
from monthcast.schemas import TABLE_SCHEMAS
from tests.builders import day, make_measurement, collect_sorted_tuples

ORDER_SCHEMA = "o_orderstatus string, o_orderpriority string, o_orderdate date, o_custkey bigint, o_totalprice double"
HEADER = "FechaFiltro,Origen,Users,Sessions,Pageviews\n"


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner. Omitted tables are empty, and feed names drop the `audience_` prefix."""

    def run_query(query_name, *columns, **tables):
        for name, columns_ddl in (TABLE_SCHEMAS | {"orders": ORDER_SCHEMA}).items():
            schema = to_arrow_schema(StructType.fromDDL(columns_ddl))
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name.removeprefix("audience_"), ())
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return collect_sorted_tuples(
            all_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def make_export_rows(*file_contents):
    return [
        (file_id, 1, "Daily", datetime(2024, 1, 1), content)
        for file_id, content in enumerate(file_contents, 1)
    ]


def test_morning_snapshot_includes_rows_loaded_exactly_at_cutoff(run):
    daily = [
        make_measurement("2024-03-01", 10, loaded="2024-03-02 06:00:00"),
        make_measurement("2024-03-01", 5, loaded="2024-03-02 06:00:01"),
        make_measurement("2024-03-02", 7, loaded="2024-03-09 00:00:00"),
    ]
    monthly = [
        make_measurement("2020-12-31", 1),
        make_measurement("2024-02-29", 90, loaded="2024-03-03 06:00:00"),
    ]
    assert run("morning_snapshots", daily=daily, monthly=monthly) == [
        (1, day("2024-03-01"), 15, 10, 1, None, None),
        (1, day("2024-03-02"), 22, 15, 1, day("2024-02-29"), 90),
    ]


def test_estimate_is_stale_only_when_earlier_days_arrive_late(run):
    estimates = [(1, 202403, 9, "2024-03-10 06:00:00"), (2, 202403, 9, "nan")]
    daily = [
        make_measurement("2024-03-08", 1, loaded="2024-03-10 06:00:00"),
        make_measurement("2024-03-09", 2, loaded="2024-03-10 06:00:01"),
        make_measurement("2024-03-09", None, loaded="2024-03-12 00:00:00"),
        make_measurement("2024-03-10", 4),
        make_measurement("2024-03-01", 8, site=2, loaded="2024-04-01 00:00:00"),
    ]
    assert run("stale_estimates", estimate_monthly=estimates, daily=daily) == [
        (1, 202403, 2, 1, 2, datetime(2024, 3, 12))
    ]


def test_missing_days_gap_can_span_months(run):
    daily = [
        make_measurement(date, None)
        for date in ("2024-02-27", "2024-03-02", "2024-03-03")
    ]
    daily.append(make_measurement("2024-02-29", 1, origin="portal"))
    actual = run("missing_days", daily=daily, partial=daily[:1])
    assert actual == [("daily", 1, day("2024-02-28"), day("2024-03-01"), 3)]


def test_feeds_are_reconciled_by_month(run):
    partial = [
        make_measurement(f"2024-03-0{day_of_month}", users)
        for day_of_month, users in enumerate([5, 9, 9, 8], 1)
    ]
    feeds = {
        "daily": [make_measurement("2024-03-01", 5)] * 2,
        "monthly": [make_measurement("2024-03-31", 11)],
    }
    assert run(
        "input_reconciliation",
        **feeds,
        partial=[*partial, make_measurement("2024-04-01", 1)],
    ) == [
        (1, 202403, 20, 22, 11, 8, 2, 3, 1),
        (1, 202404, None, None, None, 1, None, None, 0),
    ]


def test_exactly_twice_or_half_the_median_is_not_a_spike(run):
    daily = [
        make_measurement(f"2024-03-0{day_of_month}", users, site=last_day_users)
        for last_day_users in (4, 5, 20, 21)
        for day_of_month, users in enumerate(
            [99, 10, 10, 10, 10, 10, last_day_users], 1
        )
    ]
    spike_date = day("2024-03-07")
    assert run("traffic_spikes", daily=daily) == [
        (4, spike_date, 4, 10.0, "down"),
        (21, spike_date, 21, 10.0, "up"),
    ]


def test_market_outlook_groups_by_market_name(run):
    assert run(
        "market_outlook",
        estimate_monthly=[(site, 202401, 15, None) for site in (1, 2, 3, 4)],
        monthly=[
            make_measurement("2023-12-01", users, site=site)
            for site, users in ((1, 8), (2, 12), (3, None))
        ],
        sites=[
            (site, None, code, None, None)
            for site, code in ((1, "A"), (2, "B"), (3, "a"))
        ],
        market_codes=[("A", "North"), ("B", "North")],
    ) == [("North", 202401, 2, 30, 20, 0.5), ("Otros", 202401, 1, 15, 0, None)]


def test_top_movers_breaks_ties_by_site_id(run):
    estimates = {**dict.fromkeys(range(1, 12), 105), 12: 106, 13: 100, 14: 1}
    assert run(
        "top_movers",
        *("direction", "place", "site_id", "expected_change"),
        estimate_monthly=[
            (site, 202403, estimate, None) for site, estimate in estimates.items()
        ],
        monthly=[make_measurement("2024-02-29", 100, site=site) for site in estimates],
    ) == [
        ("down", 1, 14, -99),
        ("up", 1, 12, 6),
        *(("up", site + 1, site, 5) for site in range(1, 10)),
    ]


def test_estimate_accuracy_excludes_open_month(run):
    estimates = [
        (1, 202401, 130, None),
        (1, 202402, 170, None),
        (1, 202403, None, None),
        (1, 202404, 1, None),
    ]
    monthly = [
        make_measurement(f"2024-0{month}-01", 100 * month) for month in (1, 2, 3, 4)
    ]
    assert run("estimate_accuracy", estimate_monthly=estimates, monthly=monthly) == [
        (1, 2, 30.0, 0.0, 0.2, 202401)
    ]


def test_median_error_by_day_averages_two_middle_values(run):
    estimates = [
        (site, "20240305", value, None)
        for site, value in enumerate([100.0, 75.0, 150.0, 325.0, math.nan])
    ]
    monthly = [make_measurement("2024-03-31", 100, site=site) for site in range(5)]
    actual = run(
        "error_by_day_of_month",
        estimate_daily=[*estimates, (1, "20240332", 1.0, None)],
        monthly=monthly,
    )
    assert actual == [(5, 4, 0.75, 0.375)]


def test_audit_distinguishes_misspelled_origins_from_other_origins(run):
    rows = [
        make_measurement("2024-03-01", 1, origin=origin)
        for origin in ("Portal", "portal ", " Portal", "Radio", None)
    ]
    assert run("origin_filter_audit", monthly=[*rows, make_measurement(None, 1)]) == [
        ("monthly", 1, 6, 2, 1, 1)
    ]


def test_progress_is_signed_infinity_when_previous_month_total_is_zero(run):
    snapshots = {"02-01": 1, "03-01": 5, "03-02": -1, "03-03": 0, "04-01": 30}
    assert run(
        "month_progress",
        *("users_partial", "Users_d1", "total_m0_vs_parcial"),
        partial=[
            make_measurement(f"2024-{month_day}", users)
            for month_day, users in snapshots.items()
        ],
        monthly=[make_measurement("2024-02-29", 0), make_measurement("2024-03-31", 20)],
    ) == [
        (-1, 0, -math.inf),
        (0, 0, None),
        (1, None, None),
        (5, 0, math.inf),
        (30, 20, 1.5),
    ]


# The malformed lines are synthetic test data.
EXPORT_FILE_ROWS = make_export_rows(
    HEADER + f"2024-01-02 10:00:00,Portal,2.9,-2.9,{2**63 - 1}\n,,1,1,1",
    HEADER
    + "2024-01-02,Portal,1,1,1\n2024-01-03,Portal,,1,1\n2024-02-30,Portal,many,1,1\n1,2",
    "Users\n1",
    HEADER,
)


def test_cast_metrics_truncates_toward_zero_and_keeps_all_lines(run):
    assert run(
        "cast_metrics",
        "file_id",
        "line_no",
        "users",
        "sessions",
        "fault",
        export_files=EXPORT_FILE_ROWS,
    ) == [
        (1, 2, 2, -2, None),
        (1, 3, 1, 1, None),
        (2, 2, 1, 1, None),
        (2, 3, None, 1, "null_metric"),
        (2, 4, None, 1, "metric"),
        (2, 5, None, None, "fields"),
        (3, 1, None, None, "header"),
    ]


def test_parse_dates_allows_empty_dates_and_flags_invalid_dates(run):
    actual = run(
        "parse_dates",
        "file_id",
        "line_no",
        "fechafiltro",
        "fault",
        export_files=EXPORT_FILE_ROWS,
    )
    assert [actual[0], actual[1], actual[4]] == [
        (1, 2, day("2024-01-02"), None),
        (1, 3, None, None),
        (2, 4, None, "date"),
    ]
