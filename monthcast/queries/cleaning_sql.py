"""DuckDB reference SQL for the ``cleaning`` queries."""

from monthcast.queries.common_sql import nan_to_null

NORMALIZE_ORIGIN = """
    SELECT site_id, view_id, fechafiltro,
           CASE WHEN origen IN ('Portal', 'Noticias', 'Radio', 'Deportes') THEN origen ELSE 'Otros' END AS origen,
           users, sessions, pageviews
    FROM audience_daily"""

CLEAN_MISSING_VALUES = f"""
    SELECT site_id,
           nullif(nullif(site_name, 'nan'), 'NaN') AS site_name,
           nullif(nullif(market_code, 'nan'), 'NaN') AS market_code,
           {nan_to_null("sample_rate")} AS sample_rate,
           nullif(nullif(notes, 'nan'), 'NaN') AS notes
    FROM sites"""

CLEAN_APOSTROPHES = """
    SELECT site_id, replace(site_name, '''', '') AS site_name, replace(market_code, '''', '') AS market_code,
           sample_rate, replace(notes, '''', '') AS notes
    FROM sites"""

CLEAN_LABELS = """
    SELECT site_id,
           regexp_replace(site_name, '[^1-z]', '', 'g') AS site_name,
           regexp_replace(market_code, '[^1-z]', '', 'g') AS market_code,
           regexp_replace(notes, '[^1-z]', '', 'g') AS notes
    FROM sites"""

LOOKUP_WITH_DEFAULT = """
    SELECT site_id, sites.market_code,
           CASE WHEN market_codes.market_code IS NULL THEN 'Otros' ELSE market_name END AS market_name
    FROM sites LEFT JOIN market_codes ON market_codes.market_code = sites.market_code"""
