"""DuckDB SQL equivalents of the ``outputs`` queries."""

from monthcast.queries.common_sql import nan_to_null
from monthcast.queries.inputs_sql import EXPORT_FILE_LINES

SINK_SCHEMA_CHECK = f"""
    WITH headers AS (
        SELECT file_id, coalesce(column_names, []) AS wanted,
               CASE WHEN csv_text <> '' THEN string_split(lines[1], ',') ELSE [] END AS given
        FROM ({EXPORT_FILE_LINES}) LEFT JOIN table_catalog ON table_catalog.target_table = target
    ), positions AS (
        SELECT *, unnest(generate_series(1, greatest(len(wanted), len(given), 1))) AS place FROM headers
    )
    SELECT file_id, CAST(place AS INTEGER) AS column_no, wanted[place] AS expected, given[place] AS actual,
           coalesce(expected = actual, false) AS ok, bool_and(ok) OVER (PARTITION BY file_id) AS writable
    FROM positions"""

SINK_UPSERT = f"""
    WITH cleaned AS (
        SELECT change_id, site_id,
               replace(nullif(nullif(ukey, 'nan'), 'NaN'), '''', '') AS ukey,
               {nan_to_null("estimate")} AS estimate,
               replace(nullif(nullif(fechacreacion, 'nan'), 'NaN'), '''', '') AS fechacreacion
        FROM estimate_changes
    )
    SELECT site_id, ukey, estimate, fechacreacion
    FROM (SELECT * FROM cleaned UNION ALL BY NAME SELECT * FROM estimate_daily)
    QUALIFY ukey IS NULL OR row_number() OVER (PARTITION BY site_id, ukey ORDER BY change_id DESC NULLS LAST) = 1"""

SINK_UPSERT_SQL = f"SELECT * FROM ({SINK_UPSERT}) WHERE ukey IS NOT NULL"

SINK_APPEND = f"""
    SELECT * FROM estimate_daily
    UNION ALL
    SELECT site_id, replace(ukey, '''', ''), {nan_to_null("estimate")}, replace(fechacreacion, '''', '')
    FROM estimate_changes"""

SINK_TRUNCATE_RELOAD = "SELECT DISTINCT * FROM audience_monthly"

SINK_TRUNCATE = """
    SELECT site_id, count(*) AS stored_rows, CAST(0 AS BIGINT) AS remaining_rows
    FROM estimate_monthly GROUP BY site_id"""
