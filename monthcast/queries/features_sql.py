"""DuckDB reference SQL for the ``features`` queries."""

from collections.abc import Sequence

from monthcast.queries.common_sql import (
    METRICS,
    LOOSE_PORTAL_FILTER,
    PORTAL,
    SECTION_FILTER,
    WINDOWED_METRICS,
    lag_difference,
    month_window,
    month_key,
    month_totals,
    latest_users,
    safe_divide,
    rolling_median,
    rollup,
    run_date_filters,
    summed,
    rolling_variation,
)

_TREND_COLUMNS = f"""
    Users_d1 - Users_d2 AS delta_d1_d2, Users_d2 - Users_d3 AS delta_d2_d3,
    {safe_divide("Users_d1", "Users_d2")} AS r_delta_d1_d2, {safe_divide("Users_d2", "Users_d3")} AS r_delta_d2_d3"""

_MONTH_FRACTION_COLUMN = (
    "round(day(fechafiltro) / day(last_day(fechafiltro + 1)), 2) AS frac_of_month"
)

_RUNNING_TOTAL_COLUMNS = f"{summed('users', month_window())} AS cum_sum_users, {summed('sessions', month_window())} AS cum_sum_sessions"

_CALENDAR_COLUMNS = """
    CAST(isodow(fechafiltro) - 1 AS INTEGER) AS weekday, CAST(month(fechafiltro) AS INTEGER) AS month,
    CAST(last_day(fechafiltro) - fechafiltro AS INTEGER) AS days_end_month"""

_DAILY_VS_PARTIAL_COLUMNS = ", ".join(
    f"{metric} - {metric}_partial AS {metric}_daily_vs_partial, "
    f"{safe_divide(f'{metric} - {metric}_partial', f'{metric}_partial + 1')} AS {metric}_daily_vs_partial_div"
    for metric in METRICS
)

_LAST_MONTH_COMPARISON_COLUMNS = f"""
    previous_partial - users_partial AS partial_today_vs_lastmonth,
    {safe_divide("users_partial", "previous_partial - users_partial")} AS partial_today_vs_lastmonth_ratio"""

PARTIAL_SUFFIXED_COLUMNS = "site_id, aniomes, fechafiltro, " + ", ".join(
    f"{metric} AS {metric}_partial" for metric in METRICS
)


def build_window_columns_sql(
    metrics: Sequence[str] = WINDOWED_METRICS, keys: str = "site_id", suffix: str = ""
) -> str:
    columns = []
    for metric in metrics:
        columns += [
            f"{lag_difference(metric, lag, keys)} AS {metric}_diff_{lag}d{suffix}"
            for lag in (7, 3, 1)
        ]
        for size in (7, 3):
            columns.append(
                f"{rolling_median(metric, size, keys)} AS {metric}_median_window_{size}D{suffix}"
            )
            columns.append(
                f"{rolling_variation(metric, size, keys)} AS {metric}_cv_window_{size}D{suffix}"
            )
    return ", ".join(columns)


def build_monthly_lags_sql(
    daily: str = "audience_daily", monthly: str = "audience_monthly"
) -> str:
    joins = " ".join(
        f"LEFT JOIN ({month_totals(monthly, lag)}) m{lag} USING (site_id, aniomes)"
        for lag in (1, 2, 3)
    )
    return f"""
        SELECT days.*, m1.month_users AS Users_d1, m2.month_users AS Users_d2, m3.month_users AS Users_d3
        FROM ({rollup(daily)}) days {joins}"""


def build_partial_features_sql(partial: str = "audience_partial") -> str:
    return f"SELECT {PARTIAL_SUFFIXED_COLUMNS}, {build_window_columns_sql(suffix='_partial')} FROM ({rollup(partial)})"


def build_two_input_features_sql(
    daily: str = "audience_daily", monthly: str = "audience_monthly"
) -> str:
    def build_full_window_sql(metric: str, size: int) -> str:
        return (
            f"{rolling_median(metric, size)} AS {metric}_median_window{size}D, "
            f"{rolling_variation(metric, size, needed=size)} AS {metric}_cv_window{size}D"
        )

    columns_7d = ", ".join(
        f"{lag_difference(metric, 3)} AS {metric}_diff, {build_full_window_sql(metric, 7)}"
        for metric in WINDOWED_METRICS
    )
    columns_3d = ", ".join(
        build_full_window_sql(metric, 3) for metric in WINDOWED_METRICS
    )
    return f"""
        SELECT *, {_MONTH_FRACTION_COLUMN}, {_RUNNING_TOTAL_COLUMNS}, {_CALENDAR_COLUMNS}, {columns_7d}, {columns_3d}, {_TREND_COLUMNS}
        FROM ({build_monthly_lags_sql(daily, monthly)})"""


def build_three_input_features_sql(
    daily: str = "audience_daily",
    monthly: str = "audience_monthly",
    partial: str = "audience_partial",
) -> str:
    return f"""
        WITH own AS (
            SELECT *, {_MONTH_FRACTION_COLUMN}, {_RUNNING_TOTAL_COLUMNS}, {_CALENDAR_COLUMNS}, {build_window_columns_sql()}, {_TREND_COLUMNS}
            FROM ({build_monthly_lags_sql(daily, monthly)})
        ), paired AS MATERIALIZED (
            SELECT *, {_DAILY_VS_PARTIAL_COLUMNS}
            FROM own LEFT JOIN ({build_partial_features_sql(partial)}) USING (site_id, aniomes, fechafiltro)
        ), looked_up AS (
            SELECT today.*, earlier.users_partial AS previous_partial
            FROM paired today LEFT JOIN paired earlier
              ON earlier.site_id = today.site_id AND earlier.fechafiltro = today.fechafiltro - INTERVAL 1 MONTH
        )
        SELECT * EXCLUDE (previous_partial), {_LAST_MONTH_COMPARISON_COLUMNS},
               {safe_divide("users_partial", "Users_d1")} AS total_m0_vs_parcial
        FROM looked_up"""


MONTHLY_TARGETS = f"""
    SELECT site_id, aniomes, month_users AS Y, lag(aniomes) OVER months AS previous_aniomes,
           month_users - lag(month_users) OVER months AS Y_DIFF
    FROM ({month_totals()}) WINDOW months AS (PARTITION BY site_id ORDER BY aniomes)"""


def labelled(features_sql: str) -> str:
    return f"SELECT days.*, Y, Y_DIFF FROM ({features_sql}) days LEFT JOIN ({MONTHLY_TARGETS}) USING (site_id, aniomes)"


FEATURE_TABLE = build_three_input_features_sql()
FEATURE_TABLE_TWO_INPUT = build_two_input_features_sql()
TRAINING_TABLE = labelled(FEATURE_TABLE)
TRAINING_TABLE_TWO_INPUT = labelled(FEATURE_TABLE_TWO_INPUT)

_AFFECTED_MONTHS = " UNION ".join(
    f"SELECT site_id, {month_key(later=month_offset)} AS aniomes FROM {feed} WHERE {PORTAL} AND loaded_at >= '2024-04-01'"
    for feed, month_offset in (
        ("audience_daily", 0),
        *(("audience_monthly", lag) for lag in (1, 2, 3)),
    )
)

FEATURE_REFRESH = f"""
    SELECT features.*, first_load >= '2024-04-01' AS is_new
    FROM ({FEATURE_TABLE_TWO_INPUT}) features
    JOIN ({_AFFECTED_MONTHS}) USING (site_id, aniomes)
    JOIN (SELECT site_id, fechafiltro, min(loaded_at) AS first_load FROM audience_daily WHERE {PORTAL} GROUP BY ALL)
      USING (site_id, fechafiltro)"""

DAILY_ROLLUP = rollup(condition=SECTION_FILTER)

CALENDAR_FEATURES = f"""
    SELECT DISTINCT site_id, fechafiltro, {month_key()} AS aniomes,
           {month_key(later=1)} AS aniomes_1, {month_key(later=2)} AS aniomes_2, {month_key(later=3)} AS aniomes_3,
           {_MONTH_FRACTION_COLUMN}, round(day(fechafiltro) / day(last_day(fechafiltro)), 2) AS true_frac_of_month, {_CALENDAR_COLUMNS}
    FROM audience_daily WHERE fechafiltro IS NOT NULL"""

WINDOW_FEATURES = f"""
    SELECT * EXCLUDE (origens), {build_window_columns_sql(keys="site_id, origen")}
    FROM ({rollup(condition=SECTION_FILTER, keys="site_id, origen")})"""

WINDOW_FEATURES_PARTIAL = build_partial_features_sql()


def build_snapshot_join_sql(condition: str = PORTAL) -> str:
    return f"""
        SELECT * FROM ({rollup(condition=condition)})
        LEFT JOIN (SELECT {PARTIAL_SUFFIXED_COLUMNS} FROM ({rollup("audience_partial", condition)}))
          USING (site_id, aniomes, fechafiltro)"""


DAILY_VS_PARTIAL = f"SELECT site_id, fechafiltro, {_DAILY_VS_PARTIAL_COLUMNS} FROM ({build_snapshot_join_sql(SECTION_FILTER)})"

SAME_DAY_LAST_MONTH = f"""
    WITH snapshots AS ({rollup("audience_partial")}), looked_up AS (
        SELECT days.site_id, days.fechafiltro, today.users AS users_partial, earlier.users AS previous_partial
        FROM ({rollup()}) days
        LEFT JOIN snapshots today ON today.site_id = days.site_id AND today.fechafiltro = days.fechafiltro
        LEFT JOIN snapshots earlier
          ON earlier.site_id = days.site_id AND earlier.fechafiltro = days.fechafiltro - INTERVAL 1 MONTH
    )
    SELECT *, {_LAST_MONTH_COMPARISON_COLUMNS} FROM looked_up"""

MONTH_PROGRESS = f"""
    SELECT site_id, fechafiltro, users AS users_partial, month_users AS Users_d1,
           CASE WHEN month_users = 0 AND users <> 0 THEN sign(users) * CAST('infinity' AS DOUBLE)
                ELSE {safe_divide("users", "month_users")} END AS total_m0_vs_parcial
    FROM ({rollup("audience_partial")}) LEFT JOIN ({month_totals(later=1)}) USING (site_id, aniomes)"""

MONTH_TRACKING = f"""
    SELECT site_id, aniomes, fechafiltro, users, sessions, {_RUNNING_TOTAL_COLUMNS}, Users_d1, Users_d2, Users_d3, {_TREND_COLUMNS}
    FROM ({build_monthly_lags_sql()})"""

LATEST_MONTH_ANCHOR = f"""
    SELECT *, CAST(date_diff('month', fechafiltro, DATE '2024-04-21') AS INTEGER) AS months_old
    FROM ({latest_users(condition=f"{LOOSE_PORTAL_FILTER} AND {run_date_filters('2024-04-21')['monthly']}")})"""
