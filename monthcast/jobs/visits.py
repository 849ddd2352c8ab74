"""Job that builds the three feeds from visit-level records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from monthcast.sources.feeds import Feeds
from monthcast.sources.visits import count_visits, build_feeds_from_counts
from monthcast.storage import Location, materialize, write_and_reload


def write_feeds(visits: DataFrame, keys: Sequence[str], output_dir: Location) -> Feeds:
    """Aggregate the visits once and write each feed to a new ``audience_<feed>.parquet`` table under ``output_dir``."""
    counts_df = materialize(count_visits(visits, keys), "visit-counts")
    return build_feeds_from_counts(counts_df, keys).map(
        lambda feed, df: write_and_reload(df, output_dir / f"audience_{feed}.parquet")
    )
