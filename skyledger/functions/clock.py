"""Date and time expressions for station timestamps, which have no time zone or daylight saving time (DST).

This module avoids ``to_timestamp``, ``date_trunc`` and ``date_format`` because they convert through the session time
zone and shift timestamps that fall in its spring DST gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    floor,
    get,
    hour,
    lit,
    substring,
    weekday,
    when,
)

from skyledger.functions.expressions import as_column

HOUR = 3600
DAY = 24 * HOUR

DAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
WEEKEND = ("saturday", "sunday")

# The only accepted DATE format: yyyy-MM-ddTHH:mm:ss, with year 0001 or later.
_TIME_SHAPE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_observation_time(cell: Column | str) -> Column:
    """Check whether the cell is a valid timestamp in the source format. Never returns null."""
    cell = as_column(cell)
    return (
        cell.isNotNull()
        & cell.rlike(_TIME_SHAPE)
        & cell.try_cast("timestamp_ntz").isNotNull()
    )


def observation_time(cell: Column | str) -> Column:
    """Parse a DATE cell, returning null unless it is a valid timestamp in the source format."""
    cell = as_column(cell)
    return when(cell.rlike(_TIME_SHAPE), cell.try_cast("timestamp_ntz"))


def month_label(time: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``, which is unique across years and sorts chronologically."""
    return substring(as_column(time).cast("date").cast("string"), 1, 7)


def month_start(year_month: Column | str) -> Column:
    """Return the first day of a ``yyyy-MM`` month."""
    return concat(year_month, lit("-01")).cast("date")


def to_epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (as_column(time) - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`to_epoch_seconds`."""
    return expr(_EPOCH) + expr("INTERVAL 1 SECOND") * as_column(seconds)


def to_epoch_hours(time: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor(to_epoch_seconds(time) / HOUR)


def from_epoch_hours(hours: Column | str) -> Column:
    """Convert epoch hours to the timestamp at the start of that hour."""
    return from_epoch_seconds(as_column(hours) * HOUR)


def hour_bitmask(time: Column | str) -> Column:
    """Encode the hour of day as a single bit, so ``bit_or`` gives a day's set of hours without a distinct count."""
    return call_function("shiftleft", lit(1), hour(time))


def day_name(time: Column | str) -> Column:
    """Return the lowercase English name of the day of the week."""
    return get(lit(list(DAY_NAMES)), weekday(as_column(time).cast("date")))


def day_type(time: Column | str) -> Column:
    """Return 'weekend' for Saturday and Sunday, 'weekday' for other days and null for null input."""
    name = day_name(time)
    return when(name.isin(*WEEKEND), "weekend").when(name.isNotNull(), "weekday")
