"""Look up built-in queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillback.queries import (
    abandonment,
    audience,
    delivery,
    learning,
    messages,
    privacy,
    recovery,
    reports,
    runs,
    streams,
    upkeep,
    vouchers,
)

_QUERY_MODULES = (
    audience,
    runs,
    messages,
    vouchers,
    reports,
    recovery,
    abandonment,
    upkeep,
    delivery,
    privacy,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that take ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def get_query_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the equivalent DuckDB SQL for a query with default settings, or None if undefined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
