"""Shared DuckDB SQL fragments. Unlike the Spark plans they verify, they use plain joins and window frames."""

PORTAL = "fechafiltro IS NOT NULL AND origen = 'Portal'"
SECTION_FILTER = (
    "fechafiltro IS NOT NULL AND origen IN ('Portal', 'Noticias', 'Radio', 'Deportes')"
)
LOOSE_PORTAL_FILTER = "lower(regexp_replace(origen, ' +$', '')) = 'portal'"

METRICS = ("users", "sessions", "sessions_median", "pageviews", "origens")
WINDOWED_METRICS = METRICS[:4]

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def month_key(date: str = "fechafiltro", later: int = 0) -> str:
    return f"CAST(strftime({date} + INTERVAL ({later}) MONTH, '%Y%m') AS INTEGER)"


def summed(expr: str, window: str = "") -> str:
    return f"CAST(coalesce(sum({expr}) {window}, 0) AS BIGINT)"


def safe_divide(dividend: str, divisor: str) -> str:
    return f"CAST({dividend} AS DOUBLE) / nullif({divisor}, 0)"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null.

    The value is compared as a string because DuckDB may evaluate ``isnan`` from Parquet statistics, which exclude NaN.
    """
    return f"CASE WHEN CAST({expr} AS VARCHAR) NOT LIKE '%nan' THEN {expr} END"


def is_finite(expr: str) -> str:
    return f"NOT regexp_matches(CAST({expr} AS VARCHAR), 'nan|inf')"


def parse_day_key(expr: str) -> str:
    is_valid = f"regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid} THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END"


def parse_date(expr: str) -> str:
    is_valid = f"regexp_full_match({expr}, '{_DATE_PATTERN}( {_TIME_PATTERN})?') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST(left({expr}, 10) AS DATE) END"


def parse_timestamp(expr: str) -> str:
    is_valid = f"regexp_full_match({expr}, '{_DATE_PATTERN} {_TIME_PATTERN}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def rollup(
    source: str = "audience_daily", condition: str = PORTAL, keys: str = "site_id"
) -> str:
    return f"""
        SELECT {keys}, {month_key()} AS aniomes, fechafiltro,
               {summed("users")} AS users, {summed("sessions")} AS sessions,
               median(CAST(sessions AS DOUBLE)) AS sessions_median,
               {summed("pageviews")} AS pageviews, count(DISTINCT origen) AS origens
        FROM {source} WHERE {condition} GROUP BY ALL"""


def month_totals(source: str = "audience_monthly", later: int = 0) -> str:
    """Each site's monthly users, filed under the month that lies ``later`` months on."""
    return f"""
        SELECT site_id, {month_key(later=later)} AS aniomes, {summed("users")} AS month_users
        FROM {source} WHERE {PORTAL} GROUP BY ALL"""


def latest_users(source: str = "audience_monthly", condition: str = PORTAL) -> str:
    return f"""
        SELECT site_id, fechafiltro, CAST(sum(users) AS BIGINT) AS anchor
        FROM {source} WHERE {condition} GROUP BY site_id, fechafiltro
        QUALIFY fechafiltro = max(fechafiltro) OVER (PARTITION BY site_id)"""


def union_feeds(
    daily: str = "true", monthly: str = "true", partial: str = "true"
) -> str:
    """Return SQL that unions the three feeds, each filtered by its own condition."""
    conditions = {"daily": daily, "monthly": monthly, "partial": partial}
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, * FROM audience_{feed} WHERE {condition}"
        for feed, condition in conditions.items()
    )


def run_date_filters(run_date: str, lag_days: int = 0) -> dict[str, str]:
    """Return each feed's date range predicate for a run on ``run_date``."""
    start_dates = {
        "daily": f"date_trunc('month', DATE '{run_date}')",
        "monthly": "DATE '2021-01-01'",
        "partial": f"DATE '{run_date}' - INTERVAL 3 MONTH",
    }
    return {
        feed: f"fechafiltro BETWEEN {start} AND DATE '{run_date}' - {1 + lag_days}"
        for feed, start in start_dates.items()
    }


def month_window(window_size: int | None = None, keys: str = "site_id") -> str:
    """Return an OVER clause for the trailing ``window_size`` rows within the month, or month to date if None."""
    start = "UNBOUNDED" if window_size is None else window_size - 1
    return f"OVER (PARTITION BY {keys}, aniomes ORDER BY fechafiltro ROWS {start} PRECEDING)"


def lag_difference(metric: str, offset: int, keys: str = "site_id") -> str:
    return f"{metric} - lag({metric}, {offset}) OVER (PARTITION BY {keys}, aniomes ORDER BY fechafiltro)"


def rolling_median(metric: str, window_size: int, keys: str = "site_id") -> str:
    window = month_window(window_size, keys)
    return f"CASE WHEN count({metric}) {window} = {window_size} THEN median(CAST({metric} AS DOUBLE)) {window} END"


def rolling_variation(
    metric: str, window_size: int, keys: str = "site_id", needed: int = 2
) -> str:
    window = month_window(window_size, keys)
    cv_expr = safe_divide(f"stddev_samp({metric}) {window}", f"avg({metric}) {window}")
    return f"CASE WHEN count({metric}) {window} >= {needed} THEN {cv_expr} END"


DATED_ESTIMATES = f"""
    SELECT site_id, {month_key()} AS aniomes, fechafiltro, estimate
    FROM (SELECT *, {parse_day_key("ukey")} AS fechafiltro FROM estimate_daily) WHERE fechafiltro IS NOT NULL"""
