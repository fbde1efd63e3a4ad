"""Queries that clean and project the observations row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions import clock
from skyledger.functions.cells import number
from skyledger.operators import readings
from skyledger.queries.inputs import load_raw_readings, load_readings, load_rows
from skyledger.queries.terms import READINGS_CTES, parse_number_sql, parse_timestamp_sql
from skyledger.schema import DEFAULT_FIELDS, HOURLY_FIELDS, LOCATION
from skyledger.sources.result_text import numbered_readings
from skyledger.sources.tables import load_table

_RAW_CELLS = ", ".join(
    f"coalesce({field.column}, '') AS {field.name}" for field in DEFAULT_FIELDS
)


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header lines that were loaded as observation rows."""
    return readings.drop_header_rows(load_table(spark, data_dir, "observations"))


DROP_HEADER_ROWS_SQL = (
    "SELECT * FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'"
)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the 16 hourly fields to numbers, returning null for non-numeric values."""
    observations = load_rows(spark, data_dir, HOURLY_FIELDS, ["line_id"])
    return observations.select(
        "line_id", *(number(field.column).alias(field.name) for field in HOURLY_FIELDS)
    )


COERCE_NUMERIC_SQL = f"""
SELECT line_id, {", ".join(f"{parse_number_sql(field.column)} AS {field.name}" for field in HOURLY_FIELDS)} FROM observations
"""


def parse_observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw DATE string and its parsed timestamp, which is null if DATE is invalid."""
    observations = load_rows(spark, data_dir, keep=["line_id"])
    return observations.select(
        "line_id",
        col("DATE").alias("date_text"),
        clock.observation_time("DATE").alias("ts"),
    )


PARSE_OBSERVATION_TIME_SQL = f"SELECT line_id, DATE AS date_text, {parse_timestamp_sql('DATE')} AS ts FROM observations"


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's month label, or null if its DATE is invalid."""
    return parse_observation_time(spark, data_dir).select(
        "line_id", clock.month_label("ts").alias("month")
    )


MONTH_LABEL_SQL = f"SELECT line_id, strftime(ts, '%Y-%m') AS month FROM ({PARSE_OBSERVATION_TIME_SQL})"


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each reading's location and the raw values of the default fields."""
    return load_raw_readings(spark, data_dir, DEFAULT_FIELDS).drop(
        "station", "date_text"
    )


PROJECT_READINGS_SQL = (
    f"WITH {READINGS_CTES} SELECT lat, lon, {_RAW_CELLS} FROM readings"
)


def project_monthly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the month, location and raw values of the default fields for readings with a valid timestamp."""
    dated_readings = load_readings(
        spark, data_dir, keep=[field.column for field in DEFAULT_FIELDS]
    )
    return dated_readings.select(
        "month", *LOCATION, *readings.raw_field_columns(DEFAULT_FIELDS)
    )


PROJECT_MONTHLY_READINGS_SQL = (
    f"WITH {READINGS_CTES} SELECT month, lat, lon, {_RAW_CELLS} FROM dated"
)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with a parsed timestamp, month label and the default fields cast to numbers."""
    observations = load_rows(spark, data_dir, DEFAULT_FIELDS, ["line_id"])
    return readings.clean_readings(observations, DEFAULT_FIELDS, keep=["line_id"])


CLEAN_READINGS_SQL = f"WITH {READINGS_CTES} SELECT line_id, station, lat, lon, ts, month, dry, wet, wind FROM readings"


def location_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings, numbered sequentially within each location."""
    return numbered_readings(
        load_raw_readings(spark, data_dir, DEFAULT_FIELDS), DEFAULT_FIELDS
    )


LOCATION_READINGS_SQL = f"""
WITH {READINGS_CTES}
SELECT lat, lon, row_number() OVER (PARTITION BY lat, lon ORDER BY date_text, dry, wet, wind) AS position,
       date_text, dry, wet, wind
FROM (SELECT lat, lon, coalesce(DATE, '') AS date_text, {_RAW_CELLS} FROM readings)
"""
