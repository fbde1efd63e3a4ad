"""Registry of predefined queries, keyed by name, for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    archives,
    averages,
    climate,
    design,
    files,
    incremental,
    listings,
    maps,
    models,
    neighbours,
    orders,
    quality,
    readings,
    requests,
    saved_text,
    series,
)

_MODULES = (
    listings,
    files,
    archives,
    requests,
    readings,
    averages,
    maps,
    saved_text,
    climate,
    design,
    series,
    quality,
    neighbours,
    models,
    incremental,
    orders,
)


class Query(NamedTuple):
    """A query function and its equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return self.run.__doc__.splitlines()[0]


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
