"""Streaming ingestion of change data capture (CDC) records and CSV exports into stored tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from monthcast.concurrency import side_by_side
from monthcast.functions.parsing import first_line
from monthcast.jobs.changes import clean_changes, newest_changes
from monthcast.operators.stacking import union_with_label
from monthcast.sinks.checks import TableCatalog
from monthcast.sinks.parquet_table import Batch, ParquetTable
from monthcast.sources.exports import (
    LINE_SCHEMA,
    REJECT_SCHEMA,
    select_valid_lines,
    parse_exports,
    select_rejected_lines,
)
from monthcast.storage import Location
from monthcast.streaming.job import StreamJob

EXPORT_TARGETS = ("daily", "monthly")


class ChangeFeed(StreamJob):
    """Applies changes to ``table`` in ``sequence`` order, regardless of arrival order.

    The target table has no sequence column, so a state table next to the checkpoint stores the latest change per key.
    """

    def __init__(
        self, folder: Location, table: ParquetTable, keys: Sequence[str], sequence: str
    ):
        super().__init__(folder)
        self.table = table
        self.keys = keys
        self.sequence = sequence
        schema = StructType(list(table.schema)).add(sequence, LongType())
        self.ledger = ParquetTable.create(folder / "ledger", schema, table.partition_by)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self.table.check(df.drop(self.sequence))
        deduplicate = partial(newest_changes, keys=self.keys, sequence=self.sequence)
        changes = clean_changes(df).select(*self.ledger.schema.names)
        self.ledger.upsert(
            deduplicate(changes), self.keys, combine=deduplicate, batch=batch
        )
        self.table.upsert(
            self.ledger.last_written().drop(self.sequence), self.keys, batch=batch
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ExportIngest(StreamJob):
    """Appends valid lines from CSV exports to their target tables and quarantines the rest.

    An entire file is rejected if its target is unknown (reason ``target``), or if its header doesn't exactly match the
    target's registered columns (reason ``columns``).
    """

    def __init__(self, folder: Location, catalog: TableCatalog):
        super().__init__(folder)
        self.headers = {
            name: ",".join(catalog.columns(name))
            for name in EXPORT_TARGETS
            if catalog.columns(name)
        }
        self.tables = {
            name: ParquetTable.create(folder / name, LINE_SCHEMA)
            for name in EXPORT_TARGETS
        }
        self.quarantine = ParquetTable.create(folder / "quarantine", REJECT_SCHEMA)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        files = self._with_refusals(df)
        rejected_files = files.filter("reason IS NOT NULL").withColumn(
            "line_no", F.lit(1)
        )
        parsed = parse_exports(
            files.filter("reason IS NULL").select(*df.columns)
        ).persist()
        lines_by_table = {
            table: select_valid_lines(parsed, name)
            for name, table in self.tables.items()
        }
        lines_by_table[self.quarantine] = select_rejected_lines(parsed).unionByName(
            select_rejected_lines(rejected_files)
        )
        try:
            side_by_side(
                df.sparkSession,
                *(
                    partial(table.append, lines, batch=batch)
                    for table, lines in lines_by_table.items()
                )
            )
        finally:
            parsed.unpersist()

    def result(self) -> DataFrame:
        return union_with_label(
            "target", {name: table.read() for name, table in self.tables.items()}
        )

    def _with_refusals(self, files: DataFrame) -> DataFrame:
        target = F.lower("target_table")
        header = F.col("line_text")
        expected_header = F.coalesce(
            *(F.when(target == name, text) for name, text in self.headers.items()),
            F.lit(None)
        )
        reason = F.when(expected_header.isNull(), "target").when(
            ~header.eqNullSafe(expected_header), "columns"
        )
        return files.withColumn("line_text", first_line(F.col("csv_text"))).withColumn(
            "reason", reason
        )
