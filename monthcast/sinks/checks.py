"""Pre-write schema validation. Column names, case and order must match the target; types are not compared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.parsing import first_line


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns don't match those of the target table."""


def require_columns(table: str, expected: Sequence[str], actual: Sequence[str]) -> None:
    """Raise unless the column names match. An empty ``expected`` means the table doesn't exist and always raises."""
    if not expected:
        raise SchemaMismatchError(f"There is no table {table}")
    if list(expected) != list(actual):
        raise SchemaMismatchError(
            f"{table} has the columns {list(expected)}, but the rows have {list(actual)}"
        )


class TableCatalog:
    """Catalog of writable tables, with one row of ``target_table`` (lowercase) and ``column_names`` per table."""

    def __init__(self, entries_df: DataFrame):
        self._entries = entries_df
        self._known: dict[str, list[str]] = {}

    def columns(self, table: str) -> list[str]:
        """Return the table's registered columns, or an empty list if it isn't registered."""
        name = table.lower()
        if name not in self._known:
            entry = self._entries.filter(F.col("target_table") == name).first()
            self._known[name] = entry.column_names if entry else []
        return self._known[name]

    def check(self, table: str, df: DataFrame) -> None:
        require_columns(table, self.columns(table), df.columns)

    def check_deliveries(self, files_df: DataFrame) -> DataFrame:
        """Validate each CSV export's header against its target's columns, returning one row per file and position.

        Headers are compared as is, without trimming or unquoting. A file is ``writable`` if all its positions
        are ``ok``.
        """
        csv_text = F.col("csv_text")
        headers_df = files_df.select(
            "file_id",
            F.lower("target_table").alias("target_table"),
            F.when(csv_text != "", F.split(first_line(csv_text), ",")).alias("header"),
        )
        compared_df = headers_df.join(self._entries, "target_table", "left").selectExpr(
            "*",
            "coalesce(header = column_names, false) AS writable",
            "greatest(array_size(header), array_size(column_names), 1) AS positions",
        )
        return compared_df.selectExpr(
            "*", "explode(sequence(1, positions)) AS column_no"
        ).selectExpr(
            "file_id",
            "column_no",
            "get(column_names, column_no - 1) AS expected",
            "get(header, column_no - 1) AS actual",
            "coalesce(expected = actual, false) AS ok",
            "writable",
        )
