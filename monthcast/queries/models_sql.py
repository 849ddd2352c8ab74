"""DuckDB SQL equivalents of the ``models`` queries that do not require training."""

from monthcast.queries.common_sql import (
    month_window,
    month_totals,
    safe_divide,
    rollup,
    summed,
)
from monthcast.queries.estimates_sql import FIRST_WEEK_FILTER, predictions
from monthcast.queries.features_sql import FEATURE_TABLE, FEATURE_TABLE_TWO_INPUT


def _unpivot_features_sql(features_sql: str) -> str:
    """Build SQL that unpivots features to long format, including nulls."""
    return f"""
        SELECT * FROM (
            SELECT aniomes, CAST(COLUMNS(* EXCLUDE (site_id, aniomes, fechafiltro)) AS DOUBLE) FROM ({features_sql})
        ) UNPIVOT INCLUDE NULLS (reading FOR feature_name IN (COLUMNS(* EXCLUDE (aniomes))))"""


def _build_first_week_estimates_sql(
    model_name: str, features_sql: str, estimate_expr: str
) -> str:
    return f"""
        SELECT '{model_name}' AS model_name, aniomes, Y, Users_d1, CAST(trunc(avg({estimate_expr})) AS BIGINT) AS estimate
        FROM ({predictions(f"SELECT * FROM ({features_sql}) QUALIFY {FIRST_WEEK_FILTER}", model_name)})
        JOIN known USING (site_id, aniomes) GROUP BY site_id, aniomes, Y, Users_d1"""


PER_SITE_REGRESSION = f"""
    WITH points AS (
        SELECT site_id, avg(users) {month_window()} AS x, month_users AS y
        FROM ({rollup()}) JOIN ({month_totals()}) USING (site_id, aniomes) WHERE aniomes < 202404
    ), fits AS (
        SELECT site_id, count(*) AS points, count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS varies,
               regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
        FROM points GROUP BY site_id
    )
    SELECT site_id, points, CASE WHEN varies THEN slope END AS slope,
           CASE WHEN varies THEN intercept END AS intercept, CASE WHEN varies THEN r2 END AS r2
    FROM fits"""

MODEL_BACKTEST = f"""
    WITH known AS (
        SELECT site_id, aniomes, own.month_users AS Y, earlier.month_users AS Users_d1
        FROM ({month_totals()}) own JOIN ({month_totals(later=1)}) earlier USING (site_id, aniomes)
        WHERE aniomes < 202404
    )
    SELECT model_name, aniomes, count(*) AS site_count, {summed("Y")} AS actual,
           {summed("abs(estimate - Y)")} AS abs_error, {summed("abs(Users_d1 - Y)")} AS naive_abs_error,
           {safe_divide("abs_error", "actual")} AS wape
    FROM (
        {_build_first_week_estimates_sql("change_full", FEATURE_TABLE, "Users_d1 + prediction")}
        UNION ALL {_build_first_week_estimates_sql("change_basic", FEATURE_TABLE_TWO_INPUT, "Users_d1 + prediction")}
        UNION ALL {_build_first_week_estimates_sql("level_basic", FEATURE_TABLE_TWO_INPUT, "prediction / 2")}
    ) GROUP BY model_name, aniomes"""

MODEL_FEATURE_CHECK = f"""
    WITH null_counts AS (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS(* EXCLUDE (site_id, aniomes, fechafiltro))) FROM ({FEATURE_TABLE_TWO_INPUT})
        ) ON COLUMNS(*) INTO NAME feature_name VALUE null_rows
    )
    SELECT model_name, feature_name, splits, null_rows IS NOT NULL AS available, null_rows,
           bool_and(null_rows IS NOT NULL) OVER (PARTITION BY model_name) AS usable
    FROM (SELECT model_name, feature_name, count(*) AS splits FROM model_nodes WHERE NOT is_leaf GROUP BY ALL)
    LEFT JOIN null_counts USING (feature_name)"""

FEATURE_PROFILE = f"""
    SELECT aniomes, feature_name, count(*) AS row_count, count(*) - count(reading) AS null_rows,
           min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
    FROM ({_unpivot_features_sql(FEATURE_TABLE)}) GROUP BY ALL"""

_ABLATION_VARIANTS = """
    SELECT feature_name AS hidden FROM model_nodes WHERE model_name = 'change_basic' AND NOT is_leaf UNION SELECT ''"""

FEATURE_ABLATION = f"""
    WITH scored AS MATERIALIZED ({predictions(FEATURE_TABLE_TWO_INPUT, "change_basic", _ABLATION_VARIANTS)}),
    shifts AS (
        SELECT ablated.hidden AS feature_name, abs(ablated.prediction - intact.prediction) AS shift
        FROM scored ablated JOIN scored intact USING (site_id, fechafiltro)
        WHERE ablated.hidden <> '' AND intact.hidden = ''
    )
    SELECT feature_name, count(*) AS rows_scored, count(*) FILTER (shift > 0.000001) AS rows_changed,
           avg(shift) AS mean_abs_shift, max(shift) AS max_abs_shift
    FROM shifts GROUP BY feature_name"""
