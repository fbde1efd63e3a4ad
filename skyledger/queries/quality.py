"""Data quality checks for the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import quality
from skyledger.operators.readings import VERSION_COLUMNS, clean_readings
from skyledger.queries.inputs import load_raw_readings, load_readings, load_rows
from skyledger.queries.terms import READINGS_CTES, parse_number_sql
from skyledger.schema import DRY, HOURLY_FIELDS

_POINTS = f"""{READINGS_CTES},
points AS (SELECT station, ts, arg_max(dry, line_id) AS dry FROM dated WHERE dry IS NOT NULL GROUP BY ALL)"""


def _load_temperature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.temperature_points(
        load_readings(spark, data_dir, [DRY], ["line_id"])
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable numeric, empty, flagged and unparseable values per station and hourly field."""
    return quality.field_quality_profile(
        load_raw_readings(spark, data_dir, HOURLY_FIELDS), HOURLY_FIELDS
    )


FIELD_QUALITY_PROFILE_SQL = f"""
WITH {READINGS_CTES},
cells AS (
    SELECT station, unnest({[field.label for field in HOURLY_FIELDS]}) AS field,
           coalesce(unnest([{", ".join(field.column for field in HOURLY_FIELDS)}]), '') AS cell
    FROM readings)
SELECT station, field, count(*) FILTER (cell = '') AS empty_cells, count({parse_number_sql("cell")}) AS numbers,
       count({parse_number_sql("cell[:-2]")}) FILTER (cell LIKE '%s') AS flagged,
       count(*) - empty_cells - numbers - flagged AS other_cells, numbers / count(*) AS usable_share
FROM cells GROUP BY station, field
"""


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly coverage and late arrivals over each station's active period, including months with no data."""
    return quality.monthly_completeness(
        load_readings(spark, data_dir, [DRY], VERSION_COLUMNS)
    )


MONTHLY_COMPLETENESS_SQL = f"""
WITH {READINGS_CTES},
months AS (
    SELECT station, unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS start
    FROM dated GROUP BY station)
SELECT station, month, count(DISTINCT day)::INT AS days_reported,
       (count(DISTINCT hour) FILTER (dry IS NOT NULL))::INT AS hours_with_dry,
       hours_with_dry / (24 * day(last_day(start))) AS coverage,
       count(DISTINCT line_id) FILTER (received_at > ts + INTERVAL 48 HOUR) AS late_lines
FROM (SELECT *, strftime(start, '%Y-%m') AS month FROM months) LEFT JOIN dated USING (station, month)
GROUP BY station, month, start
"""


def physical_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range or inconsistent measurements and return one row per line and violated rule."""
    observations = load_rows(spark, data_dir, quality.CHECKED_FIELDS, ["line_id"])
    return quality.physical_consistency_checks(
        clean_readings(observations, quality.CHECKED_FIELDS, keep=["line_id"])
    )


PHYSICAL_CONSISTENCY_CHECKS_SQL = f"""
WITH {READINGS_CTES},
findings AS (
    SELECT line_id, station, unnest([
        if(dry NOT BETWEEN -130 AND 135 OR wet NOT BETWEEN -130 AND 135 OR dew NOT BETWEEN -130 AND 135,
           'temperature_range', NULL),
        if(humidity NOT BETWEEN 0 AND 100, 'humidity_range', NULL),
        if(direction NOT BETWEEN 0 AND 360, 'direction_range', NULL),
        if(wet > dry + 1, 'wet_above_dry', NULL),
        if(dew > dry + 1, 'dew_above_dry', NULL),
        if(gust < wind, 'gust_below_wind', NULL)]) AS rule
    FROM readings)
SELECT DISTINCT line_id, rule, station FROM findings WHERE rule IS NOT NULL
"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated temperatures more than 20 degrees above or below both the previous and next readings."""
    return quality.temperature_spikes(_load_temperature_points(spark, data_dir))


TEMPERATURE_SPIKES_SQL = f"""
WITH {_POINTS}
SELECT station, ts, dry, lag(dry) OVER series AS previous_dry, lead(dry) OVER series AS next_dry
FROM points WINDOW series AS (PARTITION BY station ORDER BY ts)
QUALIFY lag(ts) OVER series >= ts - INTERVAL 6 HOUR AND lead(ts) OVER series <= ts + INTERVAL 6 HOUR
    AND (dry - greatest(previous_dry, next_dry) > 20 OR least(previous_dry, next_dry) - dry > 20)
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a station reported the same temperature for at least 24 hours."""
    return quality.stuck_sensor_runs(_load_temperature_points(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
WITH {_POINTS},
marked AS (
    SELECT *, lag(dry) OVER series <> dry OR lag(ts) OVER series < ts - INTERVAL 6 HOUR AS breaks
    FROM points WINDOW series AS (PARTITION BY station ORDER BY ts)),
runs AS (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY station ORDER BY ts) AS run FROM marked)
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, min(dry) AS dry, count(*) AS points
FROM runs GROUP BY station, run HAVING last_ts >= first_ts + INTERVAL 24 HOUR
"""


def daily_summary_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a station's daily summary is inconsistent with its hourly temperatures."""
    extra_columns = [
        *VERSION_COLUMNS,
        "REPORT_TYPE",
        quality.REPORTED_HIGH,
        quality.REPORTED_LOW,
    ]
    return quality.daily_summary_mismatches(
        load_readings(spark, data_dir, [DRY], extra_columns)
    )


DAILY_SUMMARY_MISMATCHES_SQL = f"""
WITH {READINGS_CTES},
summaries AS (
    SELECT station, day, {parse_number_sql(quality.REPORTED_HIGH)} AS reported_high,
           {parse_number_sql(quality.REPORTED_LOW)} AS reported_low
    FROM dated WHERE trim(REPORT_TYPE, ' ') = 'SOD'
    QUALIFY row_number() OVER (PARTITION BY station, day ORDER BY received_at DESC, line_id DESC) = 1),
hourly AS (SELECT station, day, max(dry) AS hourly_high, min(dry) AS hourly_low FROM dated GROUP BY ALL)
SELECT * FROM summaries JOIN hourly USING (station, day)
WHERE hourly_high > reported_high + 2 OR hourly_low < reported_low - 2
"""


def monthly_summary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's reported monthly mean temperature with the mean of its hourly readings."""
    extra_columns = [*VERSION_COLUMNS, "REPORT_TYPE", quality.REPORTED_MEAN]
    return quality.check_monthly_summaries(
        load_readings(spark, data_dir, [DRY], extra_columns)
    )


MONTHLY_SUMMARY_CHECK_SQL = f"""
WITH {READINGS_CTES},
summaries AS (
    SELECT station, month, {parse_number_sql(quality.REPORTED_MEAN)} AS reported_mean
    FROM dated WHERE trim(REPORT_TYPE, ' ') = 'SOM'
    QUALIFY row_number() OVER (PARTITION BY station, month ORDER BY received_at DESC, line_id DESC) = 1),
hourly AS (
    SELECT station, month, avg(dry) AS hourly_mean, count(DISTINCT day) / day(last_day(min(day))) AS coverage
    FROM dated WHERE dry IS NOT NULL GROUP BY ALL)
SELECT *, hourly_mean - reported_mean AS difference
FROM summaries JOIN hourly USING (station, month) WHERE reported_mean IS NOT NULL
"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month's readings that arrived late, for delay thresholds from 1 to 365 days."""
    return quality.arrival_delays(load_readings(spark, data_dir, keep=["received_at"]))


ARRIVAL_DELAYS_SQL = f"""
WITH {READINGS_CTES}
SELECT month, limit_days, count(*) FILTER (date_diff('second', ts, received_at) > limit_days * 86400) AS late,
       count(*) AS readings, late / count(*) AS late_share
FROM (SELECT *, unnest([1, 2, 7, 30, 90, 365]) AS limit_days FROM dated) GROUP BY month, limit_days
"""


def screened_monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly mean temperatures before and after corrections, range checks and equal weighting per hour."""
    return quality.screened_monthly_averages(
        load_readings(spark, data_dir, [DRY], [*VERSION_COLUMNS, "REPORT_TYPE"])
    )


SCREENED_MONTHLY_AVERAGES_SQL = f"""
WITH {READINGS_CTES},
raw AS (SELECT lat, lon, month, avg(dry) AS raw_mean FROM dated WHERE dry IS NOT NULL GROUP BY ALL),
corrected AS (
    SELECT * FROM dated QUALIFY row_number() OVER (
        PARTITION BY station, ts, coalesce(REPORT_TYPE, '') ORDER BY received_at DESC, line_id DESC) = 1),
hourly AS (SELECT lat, lon, month, hour, avg(dry) AS dry FROM corrected WHERE dry BETWEEN -130 AND 135 GROUP BY ALL)
SELECT lat, lon, month, raw_mean, count(dry)::INT AS hours, avg(dry) AS screened_mean, avg(dry) - raw_mean AS shift
FROM raw LEFT JOIN hourly USING (lat, lon, month) GROUP BY lat, lon, month, raw_mean
"""
