"""DuckDB SQL that reproduces the final results of the ``streams`` queries."""

from monthcast.queries.common_sql import (
    month_window,
    month_totals,
    safe_divide,
    rollup,
    summed,
)
from monthcast.queries.estimates_sql import (
    LATEST_MONTH_FILTER,
    anchored_estimates,
    estimate_summaries,
)
from monthcast.queries.features_sql import (
    DAILY_ROLLUP,
    FEATURE_TABLE,
    build_snapshot_join_sql,
    build_window_columns_sql,
)
from monthcast.queries.inputs_sql import EXPORT_FILE_LINES, SOURCE_CSV
from monthcast.queries.outputs_sql import SINK_UPSERT

STREAM_LATEST_MEASUREMENTS = """
    SELECT * FROM audience_daily WHERE fechafiltro IS NOT NULL AND origen IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, view_id, fechafiltro, origen
        ORDER BY loaded_at DESC, users DESC NULLS LAST, sessions DESC NULLS LAST, pageviews DESC NULLS LAST
    ) = 1"""

STREAM_DAILY_ROLLUP = f"SELECT * EXCLUDE (aniomes) FROM ({DAILY_ROLLUP})"

STREAM_WINDOW_FEATURES = f"""
    SELECT site_id, aniomes, fechafiltro, users, {summed("users", month_window())} AS cum_sum_users,
           {build_window_columns_sql(["users"])}
    FROM ({rollup()})"""

STREAM_DAILY_VS_PARTIAL = f"""
    SELECT site_id, fechafiltro, users, users_partial, users - users_partial AS users_daily_vs_partial,
           {safe_divide("users - users_partial", "users_partial + 1")} AS users_daily_vs_partial_div
    FROM ({build_snapshot_join_sql()})"""

STREAM_MONTH_PROGRESS = f"""
    SELECT site_id, aniomes, fechafiltro, users AS users_partial, month_users AS Users_d1,
           {safe_divide("users", "month_users")} AS total_m0_vs_parcial,
           min(CASE WHEN users > month_users THEN fechafiltro END) OVER whole_month AS passed_on
    FROM ({rollup("audience_partial")}) LEFT JOIN ({month_totals(later=1)}) USING (site_id, aniomes)
    WINDOW whole_month AS (PARTITION BY site_id, aniomes)
    QUALIFY fechafiltro = max(fechafiltro) OVER whole_month"""

STREAM_ESTIMATES = estimate_summaries(
    anchored_estimates(
        f"SELECT * FROM ({FEATURE_TABLE}) QUALIFY {LATEST_MONTH_FILTER}", "change_full"
    )
)

STREAM_UPSERT = SINK_UPSERT

STREAM_CSV_INGEST = f"""
    SELECT target, good.*
    FROM ({SOURCE_CSV}) good JOIN ({EXPORT_FILE_LINES}) USING (file_id)
    JOIN table_catalog ON table_catalog.target_table = target
    WHERE target IN ('daily', 'monthly') AND lines[1] = array_to_string(column_names, ',')"""
