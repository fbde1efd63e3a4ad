"""Helpers for building Spark expressions that avoid redundant evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct, transform


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced inside a loop."""
    return transform(array(value), func)[0]


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive named expressions in a generator so that downstream filters reuse their results.

    Catalyst's predicate pushdown inlines projected expressions into a filter and, where possible, pushes it below an
    aggregate too, so a single parse can run several times on many more rows. A generator blocks this pushdown.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
