"""Column names, origins and declared table schemas."""

SITE = "site_id"
VIEW = "view_id"
DATE = "fechafiltro"
MONTH = "aniomes"
ORIGIN = "origen"
LOADED_AT = "loaded_at"
WRITTEN_AT = "fechacreacion"
FEED = "feed"

FEED_NAMES = ("daily", "monthly", "partial")
METRICS = ("users", "sessions", "pageviews")

BY_SITE = (SITE,)
ESTIMATE_KEY = (SITE, "ukey")

# The origin to estimate, the origins reported separately, and the fallback label for all others.
PORTAL = "Portal"
SECTIONS = (PORTAL, "Noticias", "Radio", "Deportes")
DEFAULT_MARKET = "Otros"

MEASUREMENT_SCHEMA = (
    "site_id bigint, view_id bigint, fechafiltro date, origen string, "
    "users bigint, sessions bigint, pageviews bigint, loaded_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "audience_daily": MEASUREMENT_SCHEMA,
    "audience_partial": MEASUREMENT_SCHEMA,
    "audience_monthly": MEASUREMENT_SCHEMA,
    "export_files": "file_id bigint, site_id bigint, target_table string, delivered_at timestamp_ntz, csv_text string",
    "estimate_daily": "site_id bigint, ukey string, estimate double, fechacreacion string",
    "estimate_monthly": "site_id bigint, ukey bigint, estimate bigint, fechacreacion string",
    "estimate_changes": "change_id bigint, site_id bigint, ukey string, estimate double, fechacreacion string",
    "sites": "site_id bigint, site_name string, market_code string, sample_rate double, notes string",
    "market_codes": "market_code string, market_name string",
    "table_catalog": "target_table string, column_names array<string>",
    "model_nodes": (
        "node_id bigint, model_name string, tree_no int, is_root boolean, is_leaf boolean, feature_name string, "
        "split_value double, missing_left boolean, left_id bigint, right_id bigint, leaf_value double"
    ),
}
