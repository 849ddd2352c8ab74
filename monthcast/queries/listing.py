"""Query discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from monthcast.queries import (
    cleaning,
    estimates,
    features,
    inputs,
    models,
    outputs,
    reports,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            inputs,
            cleaning,
            features,
            estimates,
            models,
            outputs,
            reports,
            streams,
            steps,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
