"""DuckDB SQL equivalents of the ``reports`` queries, excluding the approximate ones."""

from monthcast.queries.common_sql import (
    DATED_ESTIMATES,
    LOOSE_PORTAL_FILTER,
    PORTAL,
    union_feeds,
    lag_difference,
    is_finite,
    month_key,
    month_totals,
    safe_divide,
    rolling_median,
    rollup,
    summed,
    parse_timestamp,
)

_PUBLISHED_ESTIMATES = """
    SELECT site_id, CAST(ukey AS INTEGER) AS aniomes, estimate FROM estimate_monthly WHERE estimate IS NOT NULL"""

_EXPECTED_CHANGES = f"""
    SELECT site_id, aniomes, estimate, month_users AS previous_users, estimate - month_users AS expected_change
    FROM ({_PUBLISHED_ESTIMATES}) JOIN ({month_totals(later=1)}) USING (site_id, aniomes)"""

DAILY_ESTIMATES_WITH_ACTUALS = f"""
    SELECT CAST(day(fechafiltro) AS INTEGER) AS day_of_month, estimate, month_users AS actual
    FROM ({DATED_ESTIMATES}) JOIN ({month_totals()}) USING (site_id, aniomes)
    WHERE aniomes < 202404 AND {is_finite("estimate")}"""

ORIGIN_FILTER_AUDIT = f"""
    SELECT feed, site_id, count(*) AS raw_rows, count(*) FILTER (origen = 'Portal') AS kept_rows,
           count(*) FILTER (origen <> 'Portal' AND {LOOSE_PORTAL_FILTER}) AS misspelled_rows,
           count(*) FILTER (origen = 'Portal' AND fechafiltro IS NULL) AS undated_rows
    FROM ({union_feeds()}) GROUP BY ALL"""

PARTIAL_JOIN_CHECK = f"""
    SELECT site_id, view_id, fechafiltro,
           count(*) FILTER (feed = 'daily') AS daily_rows, count(*) FILTER (feed = 'partial') AS partial_rows,
           CASE WHEN least(daily_rows, partial_rows) > 1 THEN 'both' WHEN daily_rows > 1 THEN 'daily'
                ELSE 'partial' END AS side
    FROM ({union_feeds(monthly="false")}) WHERE {PORTAL}
    GROUP BY site_id, view_id, fechafiltro HAVING greatest(daily_rows, partial_rows) > 1"""

MISSING_DAYS = f"""
    WITH days AS (SELECT DISTINCT feed, site_id, fechafiltro FROM ({union_feeds(monthly="false")}) WHERE {PORTAL})
    SELECT feed, site_id, fechafiltro + 1 AS gap_start,
           lead(fechafiltro) OVER (PARTITION BY feed, site_id ORDER BY fechafiltro) - 1 AS gap_end,
           CAST(gap_end - fechafiltro AS INTEGER) AS gap_days
    FROM days QUALIFY gap_days > 0"""

INPUT_RECONCILIATION = f"""
    WITH daily AS (
        SELECT site_id, aniomes, {summed("sessions")} AS daily_sessions FROM ({rollup()}) GROUP BY ALL
    ), monthly AS (
        SELECT site_id, aniomes, {summed("sessions")} AS monthly_sessions, {summed("users")} AS monthly_users
        FROM ({rollup("audience_monthly")}) GROUP BY ALL
    ), snapshots AS (
        SELECT site_id, aniomes, arg_max(users, fechafiltro) AS last_partial_users, count(*) FILTER (step < 0) AS drops
        FROM (SELECT *, {lag_difference("users", 1)} AS step FROM ({rollup("audience_partial")})) GROUP BY ALL
    )
    SELECT site_id, aniomes, daily_sessions, monthly_sessions, monthly_users, last_partial_users,
           monthly_sessions - daily_sessions AS sessions_gap, monthly_users - last_partial_users AS users_gap,
           coalesce(drops, 0) AS partial_drops
    FROM daily FULL JOIN monthly USING (site_id, aniomes) FULL JOIN snapshots USING (site_id, aniomes)"""

TRAFFIC_SPIKES = f"""
    SELECT *, CASE WHEN users > users_median_window_7D THEN 'up' ELSE 'down' END AS direction
    FROM (SELECT site_id, fechafiltro, users, {rolling_median("users", 7)} AS users_median_window_7D FROM ({rollup()}))
    WHERE users_median_window_7D > 0 AND users NOT BETWEEN users_median_window_7D / 2 AND users_median_window_7D * 2"""

MORNING_SNAPSHOTS = f"""
    WITH mornings AS (
        SELECT site_id, fechafiltro AS day, fechafiltro + INTERVAL 30 HOUR AS cutoff FROM ({rollup()})
    ), running AS (
        SELECT site_id, day, {summed("users")} AS cum_sum_users,
               {summed("CASE WHEN loaded_at <= cutoff THEN users END")} AS seen_cum_sum_users,
               CAST(count(DISTINCT fechafiltro) FILTER (loaded_at <= cutoff) AS INTEGER) AS seen_days
        FROM mornings JOIN audience_daily USING (site_id)
        WHERE {PORTAL} AND last_day(fechafiltro) = last_day(day) AND fechafiltro <= day GROUP BY ALL
    ), anchors AS (
        SELECT site_id, day, fechafiltro AS seen_anchor_date, {summed("users")} AS seen_anchor
        FROM mornings JOIN audience_monthly USING (site_id)
        WHERE {PORTAL} AND fechafiltro BETWEEN '2021-01-01' AND day AND loaded_at <= cutoff
        GROUP BY site_id, day, fechafiltro QUALIFY fechafiltro = max(fechafiltro) OVER (PARTITION BY site_id, day)
    )
    SELECT * RENAME (day AS fechafiltro) FROM (SELECT * FROM running LEFT JOIN anchors USING (site_id, day))"""

STALE_ESTIMATES = f"""
    SELECT site_id, CAST(ukey AS INTEGER) AS aniomes, count(*) AS late_rows, count(DISTINCT fechafiltro) AS late_days,
           {summed("users")} AS late_users, max(loaded_at) AS last_loaded_at
    FROM (SELECT *, {parse_timestamp("fechacreacion")} AS written FROM estimate_monthly)
    JOIN audience_daily USING (site_id)
    WHERE {PORTAL} AND {month_key()} = ukey AND fechafiltro < CAST(written AS DATE) AND loaded_at > written
    GROUP BY site_id, ukey"""

ESTIMATE_ACCURACY = f"""
    SELECT site_id, count(*) AS months, avg(abs(miss)) AS mae, avg(miss) AS bias,
           {safe_divide("sum(abs(miss))", "sum(month_users)")} AS wape,
           first(aniomes ORDER BY abs(miss) DESC, aniomes) AS worst_aniomes
    FROM (SELECT *, estimate - month_users AS miss FROM ({_PUBLISHED_ESTIMATES}) JOIN ({month_totals()}) USING (site_id, aniomes))
    WHERE aniomes <= 202403 GROUP BY site_id"""

ERROR_BY_DAY_OF_MONTH = f"""
    SELECT day_of_month, count(*) AS estimates, avg(abs(estimate - actual) / actual) AS mean_error,
           median(abs(estimate - actual) / actual) AS median_error
    FROM ({DAILY_ESTIMATES_WITH_ACTUALS}) WHERE actual > 0 GROUP BY day_of_month"""

MARKET_OUTLOOK = f"""
    SELECT coalesce(market_name, 'Otros') AS market_name, aniomes, count(*) AS site_count,
           {summed("estimate")} AS estimate, {summed("previous_users")} AS previous_users,
           {safe_divide("sum(expected_change)", "sum(previous_users)")} AS growth
    FROM ({_EXPECTED_CHANGES}) LEFT JOIN sites USING (site_id) LEFT JOIN market_codes USING (market_code)
    GROUP BY 1, 2"""

TOP_MOVERS = f"""
    SELECT aniomes, CASE WHEN expected_change > 0 THEN 'up' ELSE 'down' END AS direction,
           CAST(row_number() OVER movers AS INTEGER) AS place, site_id, estimate, previous_users, expected_change
    FROM ({_EXPECTED_CHANGES}) WHERE expected_change <> 0
    WINDOW movers AS (PARTITION BY aniomes, sign(expected_change) ORDER BY abs(expected_change) DESC, site_id)
    QUALIFY place <= 10"""
