"""Helpers for building and inspecting small test DataFrames."""

from datetime import date, datetime, time, timedelta
from monthcast.schemas import MEASUREMENT_SCHEMA
from monthcast.sources.small import create_small_df

USE_DEFAULT = object()


def day(date_str):
    return date.fromisoformat(date_str) if date_str else None


def make_measurement(
    date_str,
    users,
    sessions=USE_DEFAULT,
    pageviews=USE_DEFAULT,
    *,
    site=1,
    view=1,
    origin="Portal",
    loaded=None
):
    """Build a measurement row. Defaults to 2 sessions and 5 pageviews per user, loaded at 02:00 the next day."""
    measured_on = day(date_str)
    if sessions is USE_DEFAULT:
        sessions = None if users is None else 2 * users
    if pageviews is USE_DEFAULT:
        pageviews = None if users is None else 5 * users
    default_loaded_at = datetime.combine(
        (measured_on or date(2024, 1, 1)) + timedelta(days=1), time(2)
    )
    loaded_at = datetime.fromisoformat(loaded) if loaded else default_loaded_at
    return site, view, measured_on, origin, users, sessions, pageviews, loaded_at


def feed(spark, rows):
    return create_small_df(spark, MEASUREMENT_SCHEMA, rows)


def make_users_feed(spark, users_by_date, **fields):
    return feed(
        spark,
        [
            make_measurement(date_str, users, **fields)
            for date_str, users in users_by_date.items()
        ],
    )


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_columns_by_date(df):
    """Return a dict mapping each column name to its values in date order."""
    return df.toArrow().sort_by("fechafiltro").to_pydict()


def walk(model, root, row):
    """Traverse the tree from ``root`` and return the leaf node for ``row``."""
    node = root
    while not node.is_leaf:
        value = row[node.feature_name]
        goes_left = node.missing_left if value is None else value <= node.split_value
        node = model.nodes[node.left_id if goes_left else node.right_id]
    return node
