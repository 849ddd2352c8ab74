"""Aggregates, sketches and division helpers that follow the library's null-handling conventions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A HyperLogLog sketch with 2 ** 14 registers takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def hll_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, HLL_LG_CONFIG_K)


def approximate_quantiles(
    value: Column | str, percentiles: Sequence[int]
) -> list[Column]:
    """Return ``p<percentile>`` aggregates, computed from one bounded-size sketch without interpolation."""
    quantiles = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]


def safe_divide(
    dividend: Column, divisor: Column, *, keep_infinity: bool = False
) -> Column:
    """Divide, returning null for a zero divisor, or signed infinity with ``keep_infinity``. 0 / 0 is always null."""
    quotient = F.try_divide(dividend, divisor)
    if not keep_infinity:
        return quotient
    return F.when(
        (divisor == 0) & (dividend != 0), F.signum(dividend) * math.inf
    ).otherwise(quotient)


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def truncate_to_integer(value: Column) -> Column:
    """Cast to bigint, truncating toward zero."""
    return value.try_cast("bigint")
