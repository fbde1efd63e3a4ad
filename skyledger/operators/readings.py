"""Parse raw station file rows into readings.

*Rows* have the string columns of a station file. *Readings* have ``station``, ``lat``, ``lon``, ``ts``, ``day``,
``month`` and one double per requested field, and are the input to most other operators. All functions also support
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    max_by,
    raise_error,
    struct,
    substring,
    when,
)

from skyledger.functions.cells import number, text
from skyledger.functions.clock import is_observation_time, month_label, observation_time
from skyledger.schema import Field

# A report's deduplication key, and the columns that order its versions. The timestamp comes first because Spark
# sorts by a prefix of the first key, and all readings from a high-volume station would tie on the station ID.
REPORT_KEY = ("ts", "station", "report_type")
VERSION_COLUMNS = ("received_at", "line_id")


def required_columns(fields: Sequence[Field], *extra_cols: str) -> list[str]:
    """Return the raw columns needed to parse readings of ``fields``, followed by ``extra_cols``."""
    return [
        "STATION",
        "DATE",
        "LATITUDE",
        "LONGITUDE",
        *(field.column for field in fields),
        *extra_cols,
    ]


def is_header_row() -> Column:
    """Return whether a row repeats the file's header. False if the latitude is null."""
    return col("LATITUDE").eqNullSafe("LATITUDE")


def drop_header_rows(rows: DataFrame) -> DataFrame:
    """Remove header rows wherever they occur in the input."""
    return rows.filter(~is_header_row())


def _station_columns() -> list[Column]:
    return [
        text("STATION").alias("station"),
        text("LATITUDE").alias("lat"),
        text("LONGITUDE").alias("lon"),
    ]


def _measurement_columns(fields: Sequence[Field]) -> list[Column]:
    return [number(field.column).alias(field.name) for field in fields]


def raw_field_columns(fields: Sequence[Field]) -> list[Column]:
    """Return the unparsed values of ``fields``, including flags and padding."""
    return [text(field.column).alias(field.name) for field in fields]


def raw_readings(
    rows: DataFrame, fields: Sequence[Field] = (), keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return all readings unparsed: station, lat, lon, date_text, the raw values of ``fields``, and ``keep``."""
    return drop_header_rows(rows).select(
        *keep,
        *_station_columns(),
        text("DATE").alias("date_text"),
        *raw_field_columns(fields),
    )


def clean_readings(
    rows: DataFrame, fields: Sequence[Field], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse rows into typed readings. Rows with an invalid DATE are kept, with null ``ts`` and ``month``."""
    ts = observation_time("DATE")
    return drop_header_rows(rows).select(
        *keep,
        *_station_columns(),
        ts.alias("ts"),
        month_label(ts).alias("month"),
        *_measurement_columns(fields),
    )


def dated_readings(
    rows: DataFrame,
    fields: Sequence[Field] = (),
    keep: Sequence[Column | str] = (),
    strict: bool = False,
) -> DataFrame:
    """Parse rows into typed readings, dropping those with an invalid DATE. With ``strict``, fail the job instead."""
    has_valid_date = is_observation_time("DATE")
    if strict:
        invalid_date_error = raise_error(
            format_string(
                "invalid DATE '%s' at station '%s'", text("DATE"), text("STATION")
            )
        )
        has_valid_date = when(has_valid_date | is_header_row(), True).otherwise(
            invalid_date_error
        )
    date = col("DATE")
    return rows.filter(~is_header_row() & has_valid_date).select(
        *keep,
        *_station_columns(),
        date.try_cast("timestamp_ntz").alias("ts"),
        date.try_cast("date").alias("day"),
        substring(text(date), 1, 7).alias("month"),
        *_measurement_columns(fields),
    )


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version``. Nulls sort lowest.

    Partial aggregation reduces each task's rows to one per key, so keys with many versions do not cause skew.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version)).alias("newest")
    )
    return latest.select(*keys, "newest.*").select(rows.columns)
