"""Join keys that tolerate null or duplicate ids, and salted joins for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "salt"


def text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def row_key(text_hash_col: Column | str = "text_hash") -> Column:
    """Build a document key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(text_hash_col)).alias(
        "key"
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, which avoids column name collisions in joins."""
    return documents.select(row_key(text_hash()), F.struct("*").alias("row"))


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a deterministic ``salt`` column by hashing ``columns`` into as many buckets as shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        SALT, F.pmod(F.xxhash64(*columns), F.lit(num_partitions)).cast("int")
    )


def join_salted(
    salted_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join the output of ``with_salt`` to a lookup table with few rows per key, spreading hot keys across all tasks.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no replication overhead.
    """
    replicated_lookup = salted_df.select(*keys, SALT).distinct().join(lookup_df, keys)
    return salted_df.join(replicated_lookup, [*keys, SALT], how).drop(SALT)
