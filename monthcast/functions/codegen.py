"""Wrappers that control how Spark optimizes and compiles an expression without changing its value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Wrap a column so that the optimizer does not inline its expression into downstream filters."""
    return F.explode(F.array(value))


def exclude_from_codegen(sql: str) -> str:
    """Wrap a double-typed SQL expression to exclude it from whole-stage code generation.

    Whole-stage codegen compiles a projection into a single Java method. The JVM does not JIT-compile methods larger
    than 8,000 bytes, which makes a few dozen rolling statistics five times slower, and a tree model fails to compile
    at all. Spark compiles a projection containing a lambda separately, as many small methods. Adding a zero produced
    by a higher-order function triggers that fallback without changing the caller's session configuration.
    """
    return f"({sql}) + aggregate(array(), 0D, (zero, unused) -> zero)"
