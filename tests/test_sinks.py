import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from monthcast.schemas import TABLE_SCHEMAS
from monthcast.sinks import parquet_table
from monthcast.sinks.checks import SchemaMismatchError, TableCatalog
from monthcast.sinks.parquet_table import Batch, ParquetTable
from monthcast.sources.small import create_small_df
from monthcast.storage import Location
from tests.builders import collect_sorted_tuples

SCHEMA = "name string, amount double, note string"
EXISTING_ROWS = [("a", 1.0, None), ("bb", 2.0, "old")]
KEY = ["name"]


@pytest.fixture
def parquet(spark, folder):
    return ParquetTable.copy_of(
        create_small_df(spark, SCHEMA, EXISTING_ROWS),
        folder / "amounts",
        "length(name)",
    )


@pytest.fixture(params=["parquet", "sql"])
def table(request):
    return request.getfixturevalue(request.param)


def test_append_rejects_catalog_schema_mismatch(spark, parquet):
    catalog_df = create_small_df(
        spark, TABLE_SCHEMAS["table_catalog"], [("amounts", ["name", "note", "amount"])]
    )
    with pytest.raises(SchemaMismatchError):
        ParquetTable(parquet.location, TableCatalog(catalog_df)).append(parquet.read())


def test_interruption_before_commit_leaves_table_unchanged(spark, parquet, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_json", interrupt_commit)
        parquet.upsert(create_small_df(spark, SCHEMA, [("a", 9.0, "")]), KEY)
    assert collect_sorted_tuples(ParquetTable(parquet.location).read()) == EXISTING_ROWS


def test_upsert_rewrites_only_affected_partitions_and_preserves_reader_snapshots(
    spark, parquet
):
    snapshot_df = parquet.read()
    parquet.upsert(create_small_df(spark, SCHEMA, [("a", 9.0, "")]), KEY)
    (unchanged_file,) = set(snapshot_df.inputFiles()) & set(parquet.read().inputFiles())
    assert Path(unchanged_file).parent.name.endswith("=2")
    assert [Path(path).name[-2:] for path in parquet.obsolete_folders()] == ["=1"]
    assert collect_sorted_tuples(snapshot_df) == EXISTING_ROWS


def test_compaction_merges_folders_and_preserves_rows(spark, parquet):
    for amount in (3.0, 4.0, 5.0):
        parquet.append(create_small_df(spark, SCHEMA, [("c", amount, "")]))
    rows_before = collect_sorted_tuples(parquet.read())
    parquet.compact()
    assert collect_sorted_tuples(parquet.read()) == rows_before
    assert collect_sorted_tuples(parquet.last_written()) == [("c", 5.0, "")]
    assert len({Path(file).parent.parent for file in parquet.read().inputFiles()}) == 2


def test_upsert_rejects_keys_that_do_not_determine_partition(parquet):
    with pytest.raises(ValueError, match="partition"):
        parquet.upsert(parquet.read(), ["amount"])


def test_upsert_is_idempotent_for_replayed_batches(spark, parquet):
    def aggregate_by_name(df):
        return df.groupBy("name").agg(
            F.sum("amount").alias("amount"), F.max("note").alias("note")
        )

    updates_df = create_small_df(spark, SCHEMA, [("a", 10.0, None)])
    for batch in (
        Batch("first", 0),
        Batch("first", 0),
        Batch("second", 0),
        Batch("first", 1),
        Batch("first", 0),
    ):
        ParquetTable(parquet.location).upsert(
            updates_df, KEY, combine=aggregate_by_name, batch=batch
        )
    assert collect_sorted_tuples(parquet.read()) == [
        ("a", 31.0, None),
        EXISTING_ROWS[1],
    ]
    assert collect_sorted_tuples(parquet.last_written()) == [("a", 31.0, None)]


def test_patches_mask_older_rows_until_compacted(spark, parquet, monkeypatch):
    monkeypatch.setattr(parquet_table, "_PATCHES_PER_FOLD", 3)
    base_files = set(parquet.read().inputFiles())
    for batch_id in range(3):
        assert base_files <= set(parquet.read().inputFiles())
        updates_df = create_small_df(
            spark, SCHEMA, [("a", float(batch_id), ""), (None, float(batch_id), "")]
        )
        parquet.upsert(updates_df, KEY, batch=Batch("stream", batch_id))
        null_key_rows = [(None, float(i), "") for i in range(batch_id + 1)]
        assert collect_sorted_tuples(ParquetTable(parquet.location).read()) == [
            *null_key_rows,
            ("a", float(batch_id), ""),
            EXISTING_ROWS[1],
        ]
    assert len(parquet.read().inputFiles()) == 3


def test_patch_does_not_mask_rows_appended_later(spark, parquet):
    parquet.upsert(
        create_small_df(spark, SCHEMA, [("a", 5.0, "")]), KEY, batch=Batch("stream", 0)
    )
    assert parquet.obsolete_folders() == []
    parquet.append(create_small_df(spark, SCHEMA, [("a", 6.0, "")]))
    assert collect_sorted_tuples(parquet.read(), "amount") == [(2.0,), (5.0,), (6.0,)]
