"""Per-station time series queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import series
from skyledger.queries.inputs import load_readings
from skyledger.queries.terms import READINGS_CTES
from skyledger.schema import DRY
from skyledger.workspace import new_scratch_path, write_table


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to hourly intervals, interpolating gaps of up to six hours."""
    return series.hourly_resample(load_readings(spark, data_dir, [DRY]))


HOURLY_RESAMPLE_SQL = f"""
WITH {READINGS_CTES},
observed AS (SELECT station, hour, avg(dry) AS dry FROM dated WHERE dry IS NOT NULL GROUP BY ALL),
segments AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER later) AS gap, lead(dry) OVER later AS next_dry
    FROM observed WINDOW later AS (PARTITION BY station ORDER BY hour))
SELECT station, hour, dry, false AS filled FROM observed
UNION ALL
SELECT station, hour + to_hours(step), dry + (next_dry - dry) * step / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM segments WHERE gap <= 6)
"""


def rolling_day_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour temperature statistics for each station and hour."""
    return series.rolling_statistics(load_readings(spark, data_dir, [DRY]))


ROLLING_DAY_STATISTICS_SQL = f"""
WITH {READINGS_CTES},
hourly AS (SELECT station, hour, avg(dry) AS own FROM dated WHERE dry IS NOT NULL GROUP BY ALL),
windows AS (SELECT station, hour + to_hours(unnest(range(24))) AS hour, dry FROM dated)
SELECT station, hour, count(dry) AS numbers, avg(dry) AS mean, min(dry) AS low, max(dry) AS high,
       own - earlier AS day_change
FROM hourly JOIN windows USING (station, hour)
LEFT JOIN (SELECT station, hour + INTERVAL 24 HOUR AS hour, own AS earlier FROM hourly) USING (station, hour)
GROUP BY ALL
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than twelve hours for each station."""
    return series.reporting_gaps(load_readings(spark, data_dir))


REPORTING_GAPS_SQL = f"""
WITH {READINGS_CTES}
SELECT station, lag(ts) OVER (PARTITION BY station ORDER BY ts) AS last_before, ts AS first_after,
       date_diff('second', last_before, ts) AS gap_seconds
FROM dated QUALIFY gap_seconds > 12 * 3600
"""


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each station's name, coordinates and elevation."""
    history_df = series.station_history(
        load_readings(spark, data_dir, keep=["line_id", "NAME", "ELEVATION"])
    )
    return write_table(history_df, new_scratch_path(spark, "station-history"))


STATION_HISTORY_SQL = f"""
WITH {READINGS_CTES},
points AS (
    SELECT station, ts, arg_max([coalesce(NAME, ''), lat, lon, coalesce(ELEVATION, '')], line_id) AS texts
    FROM dated WHERE station <> '' GROUP BY ALL),
changes AS (SELECT * FROM points QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY station ORDER BY ts))
SELECT station, (row_number() OVER later)::INT AS version, texts[1] AS name, texts[2] AS lat, texts[3] AS lon,
       texts[4] AS elevation, ts AS valid_from, lead(ts) OVER later AS valid_to
FROM changes WINDOW later AS (PARTITION BY station ORDER BY ts)
"""
