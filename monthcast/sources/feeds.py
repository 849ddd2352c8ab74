"""The three measurement feeds, and helpers that conform external tables to their schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from monthcast.functions.parsing import parse_count, parse_date
from monthcast.operators.cleaning import null_out_nan
from monthcast.operators.stacking import union_with_label
from monthcast.schemas import DATE, FEED, METRICS, ORIGIN, SITE


@dataclass(frozen=True, kw_only=True)
class Feeds:
    """The daily, monthly and month-to-date ("partial") measurement feeds.

    Distinct user counts aren't additive across days, so no feed can be derived from another. The fields are
    keyword-only because all three share a schema. Without ``partial``, the smaller two-input feature set is built.
    """

    daily: DataFrame
    monthly: DataFrame
    partial: DataFrame | None = None

    def by_name(self) -> dict[str, DataFrame]:
        return {name: rows for name, rows in vars(self).items() if rows is not None}

    def map(self, transform: Callable[[str, DataFrame], DataFrame]) -> "Feeds":
        """Apply ``transform(name, rows)`` to each feed."""
        return Feeds(
            **{name: transform(name, rows) for name, rows in self.by_name().items()}
        )

    def stacked(self) -> DataFrame:
        """Union all feeds, labeling each row with its feed name."""
        return union_with_label(FEED, self.by_name())


def conform_to_schema(rows: DataFrame, *, site_id: int | None = None) -> DataFrame:
    """Conform an external table to the measurement column names and types. An unparseable value fails the job.

    Column names are matched case-insensitively. Pass ``site_id`` to add the key to a table with a single series.
    """
    known_columns = (SITE, DATE, ORIGIN, *METRICS)
    rows = rows.toDF(
        *(
            name.lower() if name.lower() in known_columns else name
            for name in rows.columns
        )
    )
    if site_id is not None:
        rows = rows.select(F.lit(site_id).cast("bigint").alias(SITE), "*")
    return cast_metrics(cast_dates(rows))


def cast_dates(rows: DataFrame, column: str = DATE) -> DataFrame:
    """Cast a string or timestamp column to date. Nulls are preserved; an unparseable string fails the job."""
    return rows.withColumn(
        column, _convert_column_or_fail(rows, column, parse_date, "date")
    )


def cast_metrics(rows: DataFrame, *, allow_null: bool = True) -> DataFrame:
    """Cast the metrics to bigint, truncating toward zero. NaN becomes null; other invalid values fail the job."""
    rows = null_out_nan(rows)
    typed_df = rows.withColumns(
        {
            name: _convert_column_or_fail(rows, name, parse_count, "bigint")
            for name in METRICS
        }
    )
    if allow_null:
        return typed_df
    # Assert in a filter, because Spark would prune an assertion in an unused column.
    return typed_df.filter(
        F.assert_true(~has_null_metric(), F.lit("A metric is null")).isNull()
    )


def try_cast_dates(rows: DataFrame, column: str = DATE) -> DataFrame:
    """Like ``cast_dates``, but set an invalid date to null and its ``fault`` to ``date`` instead of failing."""
    converted = _try_convert_column(rows, column, parse_date, "date")
    return rows.withColumns(
        {
            column: converted,
            "fault": F.when(F.isnotnull(column) & converted.isNull(), "date"),
        }
    )


def try_cast_metrics(rows: DataFrame) -> DataFrame:
    """Like ``cast_metrics(allow_null=False)``, but set ``fault`` to ``metric`` or ``null_metric`` instead of failing."""
    rows = null_out_nan(rows)
    converted = {
        name: _try_convert_column(rows, name, parse_count, "bigint") for name in METRICS
    }
    cast_errors = (
        F.when(F.isnotnull(name) & value.isNull(), "metric")
        for name, value in converted.items()
    )
    return rows.withColumns(
        converted
        | {"fault": F.coalesce(*cast_errors, F.when(has_null_metric(), "null_metric"))}
    )


def has_null_metric() -> Column:
    """Return a condition that is true when any of a row's metrics is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in METRICS))


def _try_convert_column(
    rows: DataFrame, name: str, parse: Callable[[Column], Column], data_type: str
) -> Column:
    raw = F.col(name)
    return (
        parse(raw)
        if isinstance(rows.schema[name].dataType, StringType)
        else raw.try_cast(data_type)
    )


def _convert_column_or_fail(
    rows: DataFrame, name: str, parse: Callable[[Column], Column], data_type: str
) -> Column:
    raw = F.col(name)
    converted = _try_convert_column(rows, name, parse, data_type)
    cast_error = F.raise_error(
        F.concat(F.lit(f"Cannot read {name} as {data_type}: "), raw.cast("string"))
    )
    return F.when(raw.isNotNull(), F.coalesce(converted, cast_error))
