"""Parsing of CSV measurement exports.

An *export* is a row that holds an entire file in ``csv_text``. Each file has its own header, and each malformed line
must be reported with its line number and a reason. Spark's CSV source supports neither, so lines are parsed with
built-in string functions. Use ``read_csv`` for large, well-formed files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.codegen import prevent_inlining
from monthcast.functions.parsing import (
    first_line,
    parse_count,
    parse_date,
    split_csv_line,
    split_lines,
)
from monthcast.schemas import DATE, METRICS, ORIGIN, SITE
from monthcast.sources.feeds import conform_to_schema, has_null_metric

# Required header columns. Names must match exactly but may appear in any order.
HEADER = ("FechaFiltro", "Origen", "Users", "Sessions", "Pageviews")

LINE_SCHEMA = (
    "file_id bigint, line_no int, site_id bigint, "
    "fechafiltro date, origen string, users bigint, sessions bigint, pageviews bigint"
)
REJECT_SCHEMA = (
    "file_id bigint, line_no int, site_id bigint, reason string, line_text string"
)

_LAYOUT_ERROR_CASES = "WHEN NOT has_header THEN 'header' WHEN NOT array_size(fields) <=> width THEN 'fields'"


def read_csv(
    spark: SparkSession, path: str, *, site_id: int | None = None
) -> DataFrame:
    """Read measurements from CSV files of any size that share the same header. A malformed line fails the job."""
    return conform_to_schema(
        spark.read.csv(
            path, header=True, escape='"', mode="FAILFAST", enforceSchema=False
        ),
        site_id=site_id,
    )


def parse_exports(files_df: DataFrame, *, allow_null: bool = True) -> DataFrame:
    """Parse each non-empty line after the header into a typed row, with a rejection ``reason`` if it is malformed.

    The reason is the first that applies of ``fields`` (bad quoting or field count), ``date`` and ``metric``. A file
    with a missing header column yields only its first line, with the reason ``header``. Empty fields become null.
    If ``allow_null`` is false, an otherwise valid line with an empty metric gets the reason ``null_metric``.
    """
    typed_df = _extract_raw_fields(files_df).withColumns(
        {
            DATE: parse_date(F.col(f"{DATE}_text")),
            ORIGIN: F.col(f"{ORIGIN}_text"),
            **{name: parse_count(F.col(f"{name}_text")) for name in METRICS},
        }
    )
    reason = F.expr(
        f"""CASE {_LAYOUT_ERROR_CASES}
                             WHEN {_build_parse_failure_condition(DATE)} THEN 'date'
                             WHEN {_build_parse_failure_condition(*METRICS)} THEN 'metric' END"""
    )
    if not allow_null:
        reason = F.coalesce(reason, F.when(has_null_metric(), "null_metric"))
    output_columns = (
        "file_id",
        "line_no",
        SITE,
        "target",
        DATE,
        ORIGIN,
        *METRICS,
        "reason",
    )
    flagged_df = typed_df.withColumn("reason", prevent_inlining(reason))
    return flagged_df.selectExpr(
        *output_columns, "if(reason IS NULL, NULL, line_text) AS line_text"
    )


def extract_export_fields(files_df: DataFrame) -> DataFrame:
    """Return the rows of ``parse_exports`` with raw string values, which are null for rows with a ``layout_fault``."""
    lines_df = _extract_raw_fields(files_df).withColumn(
        "layout_fault", F.expr(f"CASE {_LAYOUT_ERROR_CASES} END")
    )
    field_exprs = (
        f"if(layout_fault IS NULL, {name}_text, NULL) AS {name}"
        for name in (DATE, ORIGIN, *METRICS)
    )
    return lines_df.selectExpr("file_id", "line_no", SITE, *field_exprs, "layout_fault")


def select_valid_lines(parsed_df: DataFrame, target: str | None = None) -> DataFrame:
    """Return the valid ``parse_exports`` rows as ``LINE_SCHEMA``, optionally filtered to one ``target`` table."""
    filtered_df = parsed_df.filter(F.col("target") == target) if target else parsed_df
    return filtered_df.filter("reason IS NULL").select(
        "file_id", "line_no", SITE, DATE, ORIGIN, *METRICS
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected ``parse_exports`` rows as ``REJECT_SCHEMA``."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", SITE, "reason", "line_text"
    )


def _extract_raw_fields(files_df: DataFrame) -> DataFrame:
    fields_df = _split_into_numbered_lines(files_df).withColumn(
        "fields", split_csv_line(F.col("line_text"))
    )
    return fields_df.selectExpr(
        "*",
        *(
            f"nullif(get(fields, places[{i}] - 1), '') AS {name.lower()}_text"
            for i, name in enumerate(HEADER)
        ),
    )


def _split_into_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into numbered lines, each with its header's column count and the required columns' positions."""
    csv_text = F.col("csv_text")
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}'))" for name in HEADER
    )
    with_header_df = (
        files_df.withColumn("header", split_csv_line(first_line(csv_text)))
        .selectExpr(
            "*",
            "lower(target_table) AS target",
            "array_size(header) AS width",
            f"array({positions_sql}) AS places",
        )
        .selectExpr("*", "coalesce(array_min(places) > 0, false) AS has_header")
    )
    lines = F.when(F.col("has_header"), split_lines(csv_text)).otherwise(
        F.array(first_line(csv_text))
    )
    file_columns = ("file_id", SITE, "target", "width", "places", "has_header")
    return (
        with_header_df.select(
            *file_columns, F.posexplode(lines).alias("line_index", "line_text")
        )
        .filter("NOT has_header OR (line_index > 0 AND line_text != '')")
        .selectExpr("*", "line_index + 1 AS line_no")
    )


def _build_parse_failure_condition(*column_names: str) -> str:
    return " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in column_names
    )
