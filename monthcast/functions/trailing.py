"""Rolling statistics over small trailing windows, computed from lag columns.

Spark's sliding window frames re-aggregate the whole frame for every row, and an exact percentile builds a hash map
each time. For windows of a few rows, arithmetic on lags is several times faster. The expressions use NaN as a sentinel
for missing values, which avoids a null check on every term. They are generated as SQL strings because building
thousands of terms through the ``Column`` API takes seconds.
"""

from dataclasses import dataclass

from monthcast.functions.codegen import exclude_from_codegen

_NAN = "double('NaN')"


@dataclass(frozen=True)
class WindowFeature:
    """A SQL expression and its input expressions by name. Inputs use ``{window}`` as the window spec placeholder."""

    sql: str
    inputs: dict[str, str]


def running_total(column: str) -> WindowFeature:
    """Return the cumulative sum up to and including the current row."""
    cumsum_col = f"_{column}_so_far"
    return WindowFeature(
        cumsum_col,
        {cumsum_col: f"sum({column}) OVER ({{window}} ROWS UNBOUNDED PRECEDING)"},
    )


def difference(column: str, rows: int) -> WindowFeature:
    """Return the current value minus the value at lag ``rows``, preserving the column's data type."""
    lag_col = f"_{column}_lag{rows}"
    return WindowFeature(
        f"{column} - {lag_col}", {lag_col: f"lag({column}, {rows}) OVER ({{window}})"}
    )


def median(column: str, rows: int) -> WindowFeature:
    """Return the exact rolling median over the last ``rows`` rows, or null if any value is missing."""
    lags = _lag_expressions(column, rows)
    if rows == 3:
        median_expr = (
            "greatest(least({0}, {1}), least(greatest({0}, {1}), {2}))".format(*lags)
        )
    else:
        sorted_expr = f"sort_array(array({', '.join(lags)}))"
        upper = f"{sorted_expr}[{rows // 2}]"
        lower = f"{sorted_expr}[{(rows - 1) // 2}]"
        median_expr = upper if rows % 2 else f"({lower} + {upper}) / 2"
    return WindowFeature(
        exclude_from_codegen(f"if(isnan({' + '.join(lags)}), NULL, {median_expr})"),
        lags,
    )


def variation(
    column: str, rows: int, *, complete: bool = False, keep_infinity: bool = False
) -> WindowFeature:
    """Return the coefficient of variation (sample standard deviation / mean) over the last ``rows`` rows.

    Requires at least two non-null values, or a full window with ``complete``. A zero mean yields null. With
    ``keep_infinity`` it yields infinity instead, unless all values are zero.
    """
    lags = _lag_expressions(column, rows)

    def sum_over_lags(template: str) -> str:
        return " + ".join(
            (template if complete else f"nanvl({template}, 0D)").format(lag_col)
            for lag_col in lags
        )

    count = (
        f"{rows}D"
        if complete
        else " + ".join(f"double(NOT isnan({lag_col}))" for lag_col in lags)
    )
    mean = f"coalesce(try_divide({sum_over_lags('{}')}, {count}), 0D)"
    stddev = (
        f"sqrt(try_divide({sum_over_lags('pow({} - ' + mean + ', 2D)')}, {count} - 1D))"
    )
    ratio = f"try_divide({stddev}, {mean})"
    if keep_infinity:
        ratio = f"coalesce({ratio}, if({stddev} > 0D, double('Infinity'), NULL))"
    return WindowFeature(exclude_from_codegen(f"nanvl({ratio}, NULL)"), lags)


def _lag_expressions(column: str, rows: int) -> dict[str, str]:
    current = f"coalesce(double({column}), {_NAN})"
    return {
        f"_{column}_back{offset}": (
            f"lag({current}, {offset}, {_NAN}) OVER ({{window}})" if offset else current
        )
        for offset in range(rows)
    }
