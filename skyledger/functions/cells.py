"""Normalize raw text cells for use as keys and parse them as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnan,
    left,
    length,
    lit,
    nanvl,
    octet_length,
    substring,
    transform,
    when,
)

from skyledger.functions.expressions import as_column

# A decimal number in ASCII digits. A plain cast also accepts 5d, 0x1p3 and NaN, and NaN propagates through averages.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Quality flag that the source appends to suspect values, as in 91s.
SUSPECT_FLAG = "s"


def text(cell: Column | str) -> Column:
    """Replace null with an empty string, since source files do not distinguish the two."""
    return coalesce(cell, lit(""))


def number(cell: Column | str) -> Column:
    """Parse the cell as a double, ignoring surrounding whitespace; null unless it is a finite decimal number."""
    cell = as_column(cell)
    # Fast path: most cells are empty or have one or two digits, and comparisons take a third of the regex's time.
    is_short = (
        (octet_length(cell) <= 2)
        & cell.between("0", "99")
        & substring(cell, -1, 1).between("0", "9")
    )
    is_decimal = (cell != "") & cell.rlike(rf"\A\s*+{DECIMAL}\s*+\z")
    value = when(is_short, cell.cast("int")).when(is_decimal, cell.try_cast("double"))
    # Overflow gives infinity, which becomes NaN when multiplied by zero. Referencing the value twice also makes Spark
    # generate a separate method for it; otherwise the code for a dozen fields is too large for the JVM to compile.
    return nanvl(value + value * 0, lit(None))


def flagged_number(cell: Column | str) -> Column:
    """Parse a number that has a suspect flag, e.g. 91 from ``91s``; null for any other cell."""
    cell = as_column(cell)
    return when(cell.endswith(SUSPECT_FLAG), number(left(cell, length(cell) - 1)))


def nan_to_null(values: Column | str) -> Column:
    """Replace NaN with null in an array of doubles so that aggregates skip missing values."""
    return transform(values, lambda value: when(~isnan(value), value))
