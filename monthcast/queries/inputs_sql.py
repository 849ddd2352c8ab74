"""DuckDB reference SQL for the ``inputs`` queries."""

from monthcast.queries.common_sql import (
    LOOSE_PORTAL_FILTER,
    union_feeds,
    parse_date,
    is_finite,
    run_date_filters,
    summed,
)

_MEASUREMENT_COLUMNS = (
    "site_id, view_id, fechafiltro, origen, users, sessions, pageviews"
)
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _split_csv_line_sql(line: str) -> str:
    unquoted = """CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END"""
    return f"""
        CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
             THEN list_transform(regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1), lambda field: {unquoted}) END"""


def _text(column: str) -> str:
    return f"nullif(fields[list_position(header, '{column}')], '')"


def _parse_count_sql(column: str) -> str:
    is_valid = f"regexp_full_match({_text(column)}, '-?[0-9]+([.][0-9]+)?')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST(split_part({_text(column)}, '.', 1) AS BIGINT) END"


EXPORT_FILE_LINES = """
    SELECT *, lower(target_table) AS target, string_split(replace(csv_text, E'\\r\\n', E'\\n'), E'\\n') AS lines
    FROM export_files"""

EXPORT_LINES = f"""
    WITH headed AS (
        SELECT *, {_split_csv_line_sql("lines[1]")} AS header,
               coalesce(list_has_all(header, ['FechaFiltro', 'Origen', 'Users', 'Sessions', 'Pageviews']), false) AS ok
        FROM ({EXPORT_FILE_LINES})
    ), numbered AS (
        SELECT file_id, site_id, target, header, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
        FROM headed WHERE ok
    ), typed AS (
        SELECT *, {parse_date(_text("FechaFiltro"))} AS fechafiltro, {_text("Origen")} AS origen,
               {_parse_count_sql("Users")} AS users, {_parse_count_sql("Sessions")} AS sessions, {_parse_count_sql("Pageviews")} AS pageviews
        FROM (SELECT *, {_split_csv_line_sql("line_text")} AS fields FROM numbered WHERE line_no > 1 AND line_text <> '')
    )
    SELECT * EXCLUDE (header, fields) REPLACE (CAST(line_no AS INTEGER) AS line_no),
           users IS NULL AND {_text("Users")} IS NOT NULL
               OR sessions IS NULL AND {_text("Sessions")} IS NOT NULL
               OR pageviews IS NULL AND {_text("Pageviews")} IS NOT NULL AS bad_metric,
           CASE WHEN fields IS NULL OR len(fields) <> len(header) THEN 'fields'
                WHEN fechafiltro IS NULL AND {_text("FechaFiltro")} IS NOT NULL THEN 'date'
                WHEN bad_metric THEN 'metric' END AS reason
    FROM typed
    UNION ALL BY NAME
    SELECT file_id, site_id, target, lines[1] AS line_text, 1 AS line_no, 'header' AS reason FROM headed WHERE NOT ok"""

SOURCE_CSV = f"""
    SELECT file_id, line_no, site_id, fechafiltro, origen, users, sessions, pageviews
    FROM ({EXPORT_LINES}) WHERE reason IS NULL"""

CSV_REJECTS = f"SELECT file_id, line_no, site_id, reason, line_text FROM ({EXPORT_LINES}) WHERE reason IS NOT NULL"

HAS_NULL_METRIC = "(users IS NULL OR sessions IS NULL OR pageviews IS NULL)"

STRICT_TYPED_LOAD = f"""
    WITH lines AS (
        SELECT *, coalesce(reason, CASE WHEN {HAS_NULL_METRIC} THEN 'null_metric' END) AS fault FROM ({EXPORT_LINES})
    ), faulty AS (
        SELECT file_id, arg_min(fault, line_no) AS status, count(*) AS faults, min(line_no) AS first_fault_line
        FROM lines WHERE fault IS NOT NULL GROUP BY file_id
    ), loaded AS (
        SELECT file_id, count(*) AS loaded_rows, min(fechafiltro) AS first_date, max(fechafiltro) AS last_date,
               TRY_CAST(sum(users) AS BIGINT) AS users, TRY_CAST(sum(sessions) AS BIGINT) AS sessions,
               TRY_CAST(sum(pageviews) AS BIGINT) AS pageviews
        FROM lines GROUP BY file_id HAVING count(fault) = 0
    )
    SELECT file_id, site_id, coalesce(status, 'loaded') AS status, coalesce(faults, 0) AS faults, first_fault_line,
           coalesce(loaded_rows, 0) AS loaded_rows, first_date, last_date, users, sessions, pageviews
    FROM export_files LEFT JOIN faulty USING (file_id) LEFT JOIN loaded USING (file_id)"""

SOURCE_SQL = f"""
    SELECT {_MEASUREMENT_COLUMNS} FROM audience_monthly WHERE {LOOSE_PORTAL_FILTER} AND {run_date_filters("2024-04-21")["monthly"]}"""

RUN_EXTRACT = f"""
    SELECT feed, {_MEASUREMENT_COLUMNS},
           CAST(dense_rank() OVER (PARTITION BY feed, site_id ORDER BY fechafiltro DESC) AS INTEGER) AS recency
    FROM ({union_feeds(**run_date_filters("2023-12-31", lag_days=2))}) WHERE {LOOSE_PORTAL_FILTER}"""

RUN_VALIDATION = f"""
    WITH extracted AS (SELECT * FROM ({union_feeds(**run_date_filters("2024-04-21"))}) WHERE {LOOSE_PORTAL_FILTER})
    SELECT site_id,
           count(*) FILTER (feed = 'daily') AS daily_rows,
           count(*) FILTER (feed = 'monthly') AS monthly_rows,
           count(*) FILTER (feed = 'partial') AS partial_rows,
           count(feed) FILTER (users IS NULL OR sessions IS NULL OR pageviews IS NULL) AS null_rows,
           CASE WHEN monthly_rows = 0 THEN 'no_anchor'
                WHEN null_rows > 0 THEN 'null_metric'
                WHEN count(*) FILTER (feed = 'daily' AND origen = 'Portal') = 0 THEN 'no_days'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT site_id FROM ({union_feeds()})) LEFT JOIN extracted USING (site_id) GROUP BY site_id"""

MEASUREMENTS_FROM_VISITS = f"""
    WITH visits AS (
        SELECT o_orderstatus AS series, o_orderpriority AS origen, CAST(o_orderdate AS DATE) AS day, o_custkey,
               CASE WHEN {is_finite("o_totalprice")} THEN CAST(floor(o_totalprice / 1000) AS BIGINT) END AS pages
        FROM orders WHERE series IS NOT NULL AND origen IS NOT NULL AND day IS NOT NULL
    ), periods AS (
        SELECT 'daily' AS feed, series, origen, day AS since, day AS fechafiltro FROM visits
        UNION SELECT 'partial', series, origen, CAST(date_trunc('month', day) AS DATE), day FROM visits
        UNION SELECT 'monthly', series, origen, CAST(date_trunc('month', day) AS DATE), last_day(day) FROM visits
    )
    SELECT feed, series, origen, fechafiltro,
           count(DISTINCT o_custkey) AS users, count(*) AS sessions, {summed("pages")} AS pageviews
    FROM periods JOIN visits USING (series, origen)
    WHERE last_day(day) = last_day(fechafiltro) AND day BETWEEN since AND fechafiltro GROUP BY ALL"""
