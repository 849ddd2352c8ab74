"""Window specifications and window features over the days of a month.

All windows reset each month and use row-based frames, so a frame spans more calendar days when days are missing.
They run on daily aggregates, so a window partition has at most 31 rows regardless of the site's size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec

from monthcast.functions.trailing import WindowFeature, running_total
from monthcast.schemas import BY_SITE, DATE, MONTH


def month_window(keys: Sequence[str] = BY_SITE) -> WindowSpec:
    """Return a window partitioned by series and month, ordered by date."""
    return Window.partitionBy(*keys, MONTH).orderBy(DATE)


def month_to_date_window(keys: Sequence[str] = BY_SITE) -> WindowSpec:
    """Return a window from the start of the month through the current row."""
    return month_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_totals(metrics: Sequence[str]) -> dict[str, WindowFeature]:
    """Build a ``cum_sum_<metric>`` feature for each metric: its cumulative sum within the month."""
    return {f"cum_sum_{metric}": running_total(metric) for metric in metrics}


def add_window_features(
    daily_df: DataFrame,
    features: Mapping[str, WindowFeature],
    keys: Sequence[str] = BY_SITE,
) -> DataFrame:
    """Add a column for each named window feature. All features share a single sort and window."""
    window = f"PARTITION BY {', '.join([*keys, MONTH])} ORDER BY {DATE}"
    input_exprs = {
        name: sql
        for feature in features.values()
        for name, sql in feature.inputs.items()
    }
    lagged_df = daily_df.selectExpr(
        "*",
        *(
            f"{sql.format(window=window)} AS {name}"
            for name, sql in input_exprs.items()
        ),
    )
    return lagged_df.selectExpr(
        *daily_df.columns,
        *(f"{feature.sql} AS {name}" for name, feature in features.items()),
    )
