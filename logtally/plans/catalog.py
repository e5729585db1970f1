"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logtally.plans import (
    estimates,
    layout,
    loading,
    models,
    periods,
    reports,
    requests,
    searches,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    periods,
    requests,
    loading,
    layout,
    store,
    reports,
    searches,
    streams,
    estimates,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def writes_tables(query: Query) -> bool:
    """Return whether a query writes tables, which persist after the application exits if ``output_dir`` is given."""
    return "output_dir" in inspect.signature(query).parameters
