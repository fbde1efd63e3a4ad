"""Queries for monthly averages, long-run means and supporting statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from skyledger.operators import averages, distributions, estimates
from skyledger.operators.readings import dated_readings
from skyledger.plans import analysis
from skyledger.queries.inputs import load_means, load_monthly, load_readings, load_rows
from skyledger.queries.terms import MEANS_CTES, READINGS_CTES, unpivot_sql
from skyledger.schema import (
    DEFAULT_FIELDS,
    DEFAULT_KEYWORDS,
    DRY,
    HOURLY_FIELDS,
    LOCATION,
    select_fields,
)
from skyledger.sources import result_text
from skyledger.workspace import new_scratch_path


def monthly_averages(
    spark: SparkSession,
    data_dir: str,
    req_fields: str = DEFAULT_KEYWORDS,
    strict: bool = False,
) -> DataFrame:
    """Average each requested field per location and month. With ``strict``, an invalid DATE fails the query.

    :func:`location_monthly_series` returns the same averages as one series per location.
    """
    fields = select_fields(req_fields)
    return averages.monthly_averages(
        dated_readings(load_rows(spark, data_dir, fields), fields, strict=strict),
        fields,
    )


MONTHLY_AVERAGES_SQL = f"""
WITH {READINGS_CTES}
SELECT lat, lon, month, count(*) AS readings, avg(dry) AS dry, avg(wet) AS wet, avg(wind) AS wind
FROM dated GROUP BY ALL
"""


def location_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's series of labelled monthly averages, exploded to one row per position."""
    series = averages.monthly_series(load_monthly(spark, data_dir), DEFAULT_FIELDS)
    exploded = series.select(*LOCATION, posexplode("series").alias("index", "item"))
    return exploded.select(*LOCATION, (col("index") + 1).alias("position"), "item.*")


LOCATION_MONTHLY_SERIES_SQL = f"""
SELECT lat, lon, (row_number() OVER (PARTITION BY lat, lon ORDER BY month))::INT AS position, month, dry, wet, wind
FROM ({MONTHLY_AVERAGES_SQL})
"""


def write_location_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly averages in the averages text format, then read them back as vectors."""
    output_dir = new_scratch_path(spark, "location-text")
    analysis.write_averages_text(
        load_monthly(spark, data_dir), DEFAULT_FIELDS, output_dir
    )
    lines = analysis.read_result_text(
        spark, output_dir, result_text.AVERAGES_TEXT, DEFAULT_FIELDS
    )
    return result_text.read_vectors(lines, DEFAULT_FIELDS, *LOCATION)


WRITE_LOCATION_TEXT_SQL = (
    f"SELECT * EXCLUDE (month) FROM ({LOCATION_MONTHLY_SERIES_SQL})"
)


def location_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-run mean of the default fields per location, weighting every month equally."""
    return load_means(spark, data_dir)


LOCATION_MEANS_SQL = f"""
SELECT lat, lon, count(*)::INT AS months, avg(dry) AS dry, avg(wet) AS wet, avg(wind) AS wind
FROM ({MONTHLY_AVERAGES_SQL}) GROUP BY ALL
"""


def unpivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the long-run means to one row per location and field, keeping nulls."""
    return averages.unpivot_fields(load_means(spark, data_dir), DEFAULT_FIELDS)


UNPIVOT_FIELDS_SQL = f"WITH {MEANS_CTES} SELECT lat, lon, field, value FROM means"


def monthly_field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, median and max of each hourly field per location and month."""
    readings = load_readings(spark, data_dir, HOURLY_FIELDS)
    return distributions.spread_statistics(
        readings, HOURLY_FIELDS, [*LOCATION, "month"]
    )


MONTHLY_FIELD_STATISTICS_SQL = f"""
WITH {READINGS_CTES}
SELECT lat, lon, month, field, count(*) AS numbers, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS low, median(value) AS median, max(value) AS high
FROM {unpivot_sql("dated", HOURLY_FIELDS)} WHERE value IS NOT NULL GROUP BY ALL
"""


def clipped_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean temperatures after iterative sigma clipping at three standard deviations."""
    keys = [*LOCATION, "month"]
    return distributions.clipped_means(
        averages.unpivot_non_null_fields(
            load_readings(spark, data_dir, [DRY]), [DRY], keys
        ),
        keys,
    )


CLIPPED_MONTHLY_MEANS_SQL = f"""
WITH RECURSIVE {READINGS_CTES},
clipped AS (
    SELECT lat, lon, month, count(*) AS numbers, list(dry) AS kept, 0 AS rounds
    FROM dated WHERE dry IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT lat, lon, month, numbers, [v FOR v IN kept IF abs(v - mean) <= reach], rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-6 AS reach FROM clipped)
    WHERE list_max(kept) - mean > reach OR mean - list_min(kept) > reach)
SELECT lat, lon, month, numbers, min(len(kept)) AS kept, arg_max(list_avg(kept), rounds) AS clipped_mean,
       max(rounds) AS rounds
FROM clipped GROUP BY ALL
"""


def approx_field_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each hourly field across all stations, for colour scales that ignore outliers."""
    return estimates.approximate_quantiles(
        load_readings(spark, data_dir, HOURLY_FIELDS), HOURLY_FIELDS
    )


def approx_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of stations and station-hours per month, per year and overall."""
    return estimates.approximate_coverage(load_readings(spark, data_dir))


def sampled_monthly_estimate(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate monthly means across all stations from a 10% random sample of readings, with standard errors."""
    # Duplicate lines share a line_id, so include the file row index to sample each one independently.
    sample_keys = ["line_id", col("_metadata.row_index").alias("place")]
    readings = dated_readings(
        load_rows(spark, data_dir, DEFAULT_FIELDS, ["line_id"]),
        DEFAULT_FIELDS,
        sample_keys,
    )
    return estimates.sampled_monthly_means(
        readings, DEFAULT_FIELDS, ["line_id", "place"], seed
    )
