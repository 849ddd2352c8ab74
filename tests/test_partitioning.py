"""Task sizes stay bounded as the feeds grow, even when the session has few shuffle partitions."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from monthcast.jobs.refresh import refresh_features, store_features
from monthcast.sources.feeds import Feeds
from monthcast.storage import Location
from tests.builders import collect_columns_by_date, feed, make_measurement

SITES, DAYS = 10_000, 60
MAX_ROWS_PER_PARTITION = 500_000


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with one shuffle partition and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def assert_no_partition_skew(daily_df):
    partition_sizes = [
        size for _, size in daily_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == SITES * DAYS
    assert max(partition_sizes) <= MAX_ROWS_PER_PARTITION


def test_refresh_writes_features_without_extra_shuffle(
    cramped, tmp_path, capsys, monkeypatch
):
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    load_times = {
        "2024-01-01": None,
        "2024-01-30": "2024-04-02",
        "2024-01-31": None,
        "2024-04-01": None,
    }
    daily_df = feed(
        cramped,
        [
            make_measurement(date, 10, loaded=loaded_at)
            for date, loaded_at in load_times.items()
        ],
    )
    feeds = Feeds(
        daily=daily_df, monthly=feed(cramped, [make_measurement("2023-12-31", 50)])
    )
    cutoff = datetime(2024, 4, 1)
    table = store_features(
        feeds, Location(cramped, str(tmp_path)), loaded_before=cutoff
    )
    refreshed_df = refresh_features(table, feeds, loaded_since=cutoff)
    refreshed_df.explain()
    plans = capsys.readouterr().out
    assert "lag(" in plans and "REBALANCE" not in plans
    assert not re.search(
        r"Exchange hashpartitioning\(site_id#\w+, fechafiltro",
        plans.split("Physical Plan")[-1],
    )
    assert collect_columns_by_date(refreshed_df)["is_new"] == [False, True, False, True]
