"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyfall.queries import (
    changes,
    churn,
    health,
    loading,
    predictions,
    quality,
    revenue,
    streams,
    warehouse,
)

QUERY_MODULES = (
    loading,
    warehouse,
    quality,
    revenue,
    health,
    churn,
    changes,
    streams,
    predictions,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name and ordered by module."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
