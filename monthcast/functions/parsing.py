"""Strict text parsers that return null unless the input matches the expected format exactly.

Spark's casts trim whitespace and accept many formats, so a regex validates the format and the cast validates the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Matches a quoted field (inner quotes escaped by doubling) or an unquoted field. Possessive quantifiers never
# backtrack, so matching takes linear time and constant stack space regardless of line length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _when_matches(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), value)


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date. A valid `` HH:mm:ss`` suffix is accepted and discarded."""
    return _when_matches(
        text,
        f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
        text.substr(1, 10).try_cast("date"),
    )


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone."""
    return _when_matches(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}", text.try_cast("timestamp_ntz")
    )


def parse_day_key(text: Column) -> Column:
    """Parse ``yyyymmdd`` as a date."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return _when_matches(text, r"(?!0000)\d{8}", iso_date.try_cast("date"))


def parse_count(text: Column) -> Column:
    """Parse digits with an optional minus sign and decimal part as a bigint, truncating toward zero."""
    return _when_matches(
        text, r"-?\d++(?:\.\d++)?", F.substring_index(text, ".", 1).try_cast("bigint")
    )


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(text, r"\r?\n")


def first_line(text: Column) -> Column:
    """Return the first element of ``split_lines`` without splitting the entire text."""
    return F.regexp_replace(F.regexp_extract(text, r"\A[^\n]*+\n?", 0), r"\r?\n\z", "")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields and unquote them. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    parsed_fields = _when_matches(
        line,
        f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+",
        F.transform(raw_fields, _unquote),
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
