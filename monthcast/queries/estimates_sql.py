"""DuckDB reference SQL for the ``estimates`` queries."""

from collections.abc import Sequence

from monthcast.queries.common_sql import (
    DATED_ESTIMATES,
    LOOSE_PORTAL_FILTER,
    union_feeds,
    is_finite,
    latest_users,
    rollup,
    run_date_filters,
)
from monthcast.queries.features_sql import (
    FEATURE_TABLE,
    FEATURE_TABLE_TWO_INPUT,
    build_three_input_features_sql,
    build_two_input_features_sql,
)
from monthcast.queries.inputs_sql import EXPORT_LINES

ANCHORS = f"SELECT site_id, coalesce(anchor, 0) AS anchor FROM ({latest_users()})"

FIRST_WEEK_FILTER = (
    "row_number() OVER (PARTITION BY site_id, aniomes ORDER BY fechafiltro) <= 7"
)
LATEST_MONTH_FILTER = "aniomes = max(aniomes) OVER (PARTITION BY site_id)"


def predictions(
    features_sql: str, model_name: str, masked_features_sql: str = "SELECT '' AS hidden"
) -> str:
    """Return SQL that scores the model by recursively traversing its trees.

    Scoring runs once per feature name returned by ``masked_features_sql``, with that feature treated as null.
    """
    return f"""
        WITH RECURSIVE cells AS MATERIALIZED (
            UNPIVOT (
                SELECT site_id, aniomes, fechafiltro, CAST(COLUMNS(* EXCLUDE (site_id, aniomes, fechafiltro)) AS DOUBLE)
                FROM ({features_sql})
            ) ON COLUMNS(* EXCLUDE (site_id, aniomes, fechafiltro)) INTO NAME feature VALUE reading
        ), walk AS (
            SELECT site_id, aniomes, fechafiltro, hidden, node_id
            FROM (SELECT DISTINCT site_id, aniomes, fechafiltro, '{model_name}' AS model_name FROM cells)
            JOIN (SELECT hidden, '{model_name}' AS model_name FROM ({masked_features_sql})) USING (model_name)
            JOIN model_nodes USING (model_name) WHERE is_root
            UNION ALL
            SELECT walk.site_id, walk.aniomes, walk.fechafiltro, hidden,
                   CASE WHEN coalesce(CASE WHEN feature <> hidden THEN reading <= split_value END, missing_left)
                        THEN left_id ELSE right_id END
            FROM walk JOIN model_nodes USING (node_id)
            LEFT JOIN cells
              ON cells.site_id = walk.site_id AND cells.fechafiltro = walk.fechafiltro AND feature = feature_name
            WHERE NOT is_leaf
        )
        SELECT site_id, aniomes, fechafiltro, hidden, sum(leaf_value) AS prediction
        FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf GROUP BY ALL"""


def anchored_estimates(
    features_sql: str, model_name: str, anchors_sql: str = ANCHORS
) -> str:
    return f"""
        SELECT site_id, aniomes, fechafiltro, anchor + prediction AS estimate
        FROM ({predictions(features_sql, model_name)}) JOIN ({anchors_sql}) USING (site_id)"""


def scaled_estimates(features_sql: str) -> str:
    return f"""
        SELECT site_id, aniomes, fechafiltro, prediction / 2 AS estimate
        FROM ({predictions(features_sql, "level_basic")})"""


def estimate_summaries(estimates_sql: str) -> str:
    return f"""
        WITH estimated AS MATERIALIZED ({estimates_sql})
        SELECT site_id, 'month' AS grain, CAST(aniomes AS VARCHAR) AS ukey, trunc(avg(estimate)) AS estimate
        FROM (SELECT * FROM estimated QUALIFY {FIRST_WEEK_FILTER}) GROUP BY site_id, aniomes
        UNION ALL
        SELECT site_id, 'day', strftime(fechafiltro, '%Y%m%d'), estimate FROM estimated QUALIFY {LATEST_MONTH_FILTER}"""


def build_run_output_sql(run_date: str, load_filter: str = "true") -> str:
    """Return SQL for the output of the 06:00 run on ``run_date``, using only input rows matching ``load_filter``."""
    inputs = {
        feed: f"(SELECT * FROM sound WHERE feed = '{feed}')"
        for feed in ("daily", "monthly", "partial")
    }
    anchors_sql = (
        f"SELECT site_id, anchor FROM ({latest_users(inputs['monthly'], 'true')})"
    )
    return f"""
        WITH sound AS MATERIALIZED (
            SELECT * FROM ({union_feeds(**run_date_filters(run_date))}) WHERE {LOOSE_PORTAL_FILTER} AND {load_filter}
            QUALIFY NOT bool_or(users IS NULL OR sessions IS NULL OR pageviews IS NULL) OVER (PARTITION BY site_id)
        )
        SELECT CASE grain WHEN 'day' THEN 'estimate_daily' ELSE 'estimate_monthly' END AS target,
               site_id, ukey, estimate, '{run_date} 06:00:00' AS fechacreacion
        FROM ({estimate_summaries(anchored_estimates(build_three_input_features_sql(**inputs), "change_full", anchors_sql))})"""


def _build_tables_after_runs_sql(run_queries: Sequence[str]) -> str:
    upserts_sql = " UNION ALL ".join(
        f"SELECT *, {run_order} FROM ({run_sql})"
        for run_order, run_sql in enumerate(run_queries, 1)
    )
    return f"""
        SELECT * EXCLUDE (place) FROM (
            SELECT 'estimate_daily' AS target, *, 0 AS place FROM estimate_daily
            UNION ALL
            SELECT 'estimate_monthly', site_id, CAST(ukey AS VARCHAR), estimate, fechacreacion, 0 FROM estimate_monthly
            UNION ALL {upserts_sql}
        ) QUALIFY place = max(place) OVER (PARTITION BY target, site_id, ukey)"""


MONTH_END_ESTIMATES = estimate_summaries(
    anchored_estimates(FEATURE_TABLE, "change_full")
)

MONTH_END_ESTIMATES_TWO_INPUT = estimate_summaries(
    anchored_estimates(FEATURE_TABLE_TWO_INPUT, "change_basic")
)

_EXPORT_FEEDS = {
    feed: f"(SELECT * FROM sound WHERE target = '{feed}')"
    for feed in ("daily", "monthly")
}

CSV_ESTIMATES_JOB = f"""
    WITH sound AS MATERIALIZED (
        SELECT * FROM ({EXPORT_LINES}) WHERE target IN ('daily', 'monthly')
        QUALIFY count(reason) OVER (PARTITION BY site_id) = 0
    )
    SELECT * FROM ({estimate_summaries(scaled_estimates(build_two_input_features_sql(**_EXPORT_FEEDS)))})"""

DAILY_JOB = _build_tables_after_runs_sql([build_run_output_sql("2024-04-21")])

DAILY_JOB_SQL = DAILY_JOB

_MISSED_DAYS = (
    "2024-03-29",
    "2024-03-30",
    "2024-03-31",
    "2024-04-01",
    "2024-04-02",
    "2024-04-03",
)

DAILY_JOB_CATCH_UP = _build_tables_after_runs_sql(
    [
        build_run_output_sql(day, f"loaded_at <= '{day} 06:00:00'")
        for day in _MISSED_DAYS
    ]
)

SCORE_MODEL = f"""
    WITH features AS MATERIALIZED ({FEATURE_TABLE})
    SELECT site_id, fechafiltro, Users_d1, prediction, Users_d1 + prediction AS estimate
    FROM features JOIN ({predictions("SELECT * FROM features", "change_full")}) USING (site_id, fechafiltro)"""

SCORE_CALLER_MODEL = f"""
    SELECT site_id, fechafiltro, users, users / 2 - 30 AS prediction,
           prediction + anchor AS anchored, prediction / 2 AS scaled
    FROM ({rollup()}) LEFT JOIN ({ANCHORS}) USING (site_id)"""

FIRST_WEEK_AVERAGE = f"""
    SELECT site_id, aniomes, max(fechafiltro) AS last_date,
           CAST(count(*) FILTER ({is_finite("estimate")}) AS INTEGER) AS days_used,
           TRY_CAST(trunc(avg(estimate) FILTER ({is_finite("estimate")})) AS BIGINT) AS estimate
    FROM (SELECT * FROM ({DATED_ESTIMATES}) QUALIFY {FIRST_WEEK_FILTER}) GROUP BY site_id, aniomes"""

LATEST_MONTH_ROWS = f"SELECT site_id, fechafiltro, estimate FROM ({DATED_ESTIMATES}) QUALIFY {LATEST_MONTH_FILTER}"

_SIGNED_LOG_DAILY_ESTIMATES = f"""
    SELECT site_id, aniomes, fechafiltro,
           anchor + list_sum(apply(readings, lambda x, n: n * coalesce(sign(x) * ln(1 + abs(x)), -1))) AS estimate
    FROM (
        SELECT site_id, aniomes, fechafiltro,
               list_reverse(list_value(*COLUMNS(* EXCLUDE (site_id, aniomes, fechafiltro)))) AS readings
        FROM ({FEATURE_TABLE})
    ) JOIN ({ANCHORS}) USING (site_id)"""

CALLER_MODEL_ESTIMATES = estimate_summaries(_SIGNED_LOG_DAILY_ESTIMATES)
