import pytest
from pyspark.sql import functions as F
from monthcast.plans.extract import with_recency_rank


@pytest.fixture
def unaided(spark):
    """Return a session with AQE and automatic broadcast joins disabled, so Spark does not mitigate skew itself."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_duplicate_rows_do_not_cause_partition_skew(unaided):
    skewed_site_id = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("site_id")
    )
    df = unaided.range(0, 48_000, numPartitions=8).select(
        skewed_site_id, F.to_date(F.lit("2024-01-01")).alias("fechafiltro")
    )
    counts_df = (
        with_recency_rank(df, ["site_id"])
        .groupBy(F.spark_partition_id())
        .agg(F.sum("recency").alias("rows"))
    )
    partition_sizes = [partition.rows for partition in counts_df.collect()]
    assert sum(partition_sizes) == 48_000
    assert max(partition_sizes) <= 48_000 / 8
