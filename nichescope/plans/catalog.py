"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nichescope.plans import (
    collection,
    conversions,
    evidence,
    incremental,
    market,
    models,
    quality,
    steps,
    subjects,
    warehouse,
)

_QUERY_MODULES = (
    warehouse,
    quality,
    collection,
    market,
    subjects,
    evidence,
    models,
    incremental,
    steps,
    conversions,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
