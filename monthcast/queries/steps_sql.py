"""DuckDB SQL equivalents of the ``steps`` queries. Most steps must match the corresponding feature table columns."""

from collections.abc import Sequence

from monthcast.queries.common_sql import (
    LOOSE_PORTAL_FILTER,
    WINDOWED_METRICS,
    union_feeds,
    month_key,
    month_totals,
    rollup,
    run_date_filters,
)
from monthcast.queries.estimates_sql import (
    FIRST_WEEK_FILTER,
    anchored_estimates,
    build_run_output_sql,
    scaled_estimates,
)
from monthcast.queries.features_sql import (
    CALENDAR_FEATURES,
    DAILY_ROLLUP,
    FEATURE_TABLE,
    FEATURE_TABLE_TWO_INPUT,
    PARTIAL_SUFFIXED_COLUMNS,
    build_snapshot_join_sql,
    labelled,
    build_monthly_lags_sql,
)
from monthcast.queries.inputs_sql import EXPORT_LINES, HAS_NULL_METRIC


def _convert_export_lines_sql(columns: Sequence[str], error_cases: str) -> str:
    is_malformed = "reason IN ('header', 'fields')"
    select_list = ", ".join(
        f"CASE WHEN {is_malformed} THEN NULL ELSE {column} END AS {column}"
        for column in columns
    )
    return f"""
        SELECT file_id, line_no, site_id, {select_list}, CASE WHEN {is_malformed} THEN reason {error_cases} END AS fault
        FROM ({EXPORT_LINES})"""


def _select_daily_columns_sql(columns: str, source_sql: str = FEATURE_TABLE) -> str:
    return f"SELECT site_id, fechafiltro, {columns} FROM ({source_sql})"


def _format_window_column_names(template: str, sizes: Sequence[int] = (7, 3)) -> str:
    return ", ".join(
        template.format(metric, size) for metric in WINDOWED_METRICS for size in sizes
    )


_MONTH_START = "make_date(aniomes // 100, aniomes % 100, 1)"

FILTER_ORIGIN = f"SELECT * FROM audience_daily WHERE {LOOSE_PORTAL_FILTER}"
FILTER_RUN_WINDOWS = union_feeds(**run_date_filters("2024-04-21"))
ORDER_BY_DATE = f"""
    SELECT * FROM audience_monthly WHERE {LOOSE_PORTAL_FILTER} AND {run_date_filters("2024-04-21")["monthly"]}
    ORDER BY fechafiltro DESC"""
CAST_METRICS = _convert_export_lines_sql(
    ("users", "sessions", "pageviews"),
    f"WHEN bad_metric THEN 'metric' WHEN {HAS_NULL_METRIC} THEN 'null_metric'",
)
PARSE_DATES = _convert_export_lines_sql(
    ("fechafiltro",), "WHEN reason = 'date' THEN 'date'"
)
FILTER_ALLOWED_ORIGIN = "SELECT * FROM audience_daily WHERE origen = 'Portal'"

MONTH_KEY = f"""
    SELECT DISTINCT site_id, fechafiltro, {month_key()} AS aniomes FROM audience_monthly WHERE fechafiltro IS NOT NULL"""
MONTHLY_TOTALS = month_totals()
SHIFT_MONTH_KEY = f"""
    SELECT *, {month_key(_MONTH_START, 1)} AS aniomes_1, {month_key(_MONTH_START, 2)} AS aniomes_2,
           {month_key(_MONTH_START, 3)} AS aniomes_3
    FROM ({MONTHLY_TOTALS})"""

DAILY_SUMS = f"SELECT * EXCLUDE (sessions_median, origens) FROM ({rollup()})"
DAILY_MEDIAN = _select_daily_columns_sql("sessions_median", rollup())
DAILY_DISTINCT_ORIGINS = _select_daily_columns_sql("origens", DAILY_ROLLUP)
DAILY_MONTH_KEY = f"SELECT site_id, aniomes, fechafiltro FROM ({rollup()})"
MONTHLY_LAGS = f"SELECT site_id, aniomes, fechafiltro, Users_d1, Users_d2, Users_d3 FROM ({build_monthly_lags_sql()})"

FRACTION_OF_MONTH = _select_daily_columns_sql("frac_of_month", CALENDAR_FEATURES)
CALENDAR_PARTS = _select_daily_columns_sql("weekday, month", CALENDAR_FEATURES)
DAYS_TO_MONTH_END = _select_daily_columns_sql("days_end_month", CALENDAR_FEATURES)

MONTH_RUNNING_SUM = f"""
    SELECT site_id, aniomes, fechafiltro, users, sessions, cum_sum_users, cum_sum_sessions FROM ({FEATURE_TABLE})"""
LAG_DIFFERENCES = _select_daily_columns_sql(
    _format_window_column_names("{}_diff_{}d", (7, 3, 1))
)
ROLLING_MEDIAN = _select_daily_columns_sql(
    _format_window_column_names("{}_median_window_{}D")
)
ROLLING_CV = _select_daily_columns_sql(_format_window_column_names("{}_cv_window_{}D"))
ROLLING_CV_FULL = _select_daily_columns_sql(
    _format_window_column_names("{}_cv_window{}D"), FEATURE_TABLE_TWO_INPUT
)

MONTHLY_DELTAS = _select_daily_columns_sql("delta_d1_d2, delta_d2_d3")
MONTHLY_RATIOS = _select_daily_columns_sql("r_delta_d1_d2, r_delta_d2_d3")

SUFFIX_COLUMNS = (
    f"SELECT {PARTIAL_SUFFIXED_COLUMNS} FROM ({rollup('audience_partial')})"
)
PARTIAL_JOIN = build_snapshot_join_sql()
DAILY_VS_PARTIAL_RATIO = _select_daily_columns_sql("COLUMNS('_div$')")
LAST_MONTH_GAP = _select_daily_columns_sql("partial_today_vs_lastmonth")
LAST_MONTH_GAP_RATIO = _select_daily_columns_sql("partial_today_vs_lastmonth_ratio")
TARGET_DIFFERENCE = labelled(DAILY_MONTH_KEY)

SCORE_ANCHORED = _select_daily_columns_sql(
    "estimate", anchored_estimates(FEATURE_TABLE_TWO_INPUT, "change_basic")
)
SCORE_SCALED = _select_daily_columns_sql(
    "estimate", scaled_estimates(FEATURE_TABLE_TWO_INPUT)
)
FIRST_ROWS_PER_MONTH = f"SELECT * FROM ({DAILY_SUMS}) QUALIFY {FIRST_WEEK_FILTER}"
PUBLISH_ROWS = build_run_output_sql("2024-04-21")
