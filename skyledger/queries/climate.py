"""Climate summaries of the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, wind
from skyledger.operators.averages import monthly_values
from skyledger.queries.inputs import load_readings
from skyledger.queries.terms import MEANS_CTES, READINGS_CTES, unpivot_sql
from skyledger.schema import (
    DEFAULT_FIELDS,
    DIRECTION,
    DRY,
    GUST,
    PRECIPITATION,
    SKY,
    WEATHER,
    WIND,
)
from skyledger.sources.tables import load_table


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and wind readings to one row per station and day."""
    return climate.daily_summaries(load_readings(spark, data_dir, [DRY, GUST, WIND]))


DAILY_SUMMARIES_SQL = f"""
WITH {READINGS_CTES}
SELECT station, day, count(*) AS readings, min(dry) AS low, max(dry) AS high, avg(dry) AS mean,
       first(ts ORDER BY dry DESC, ts) FILTER (dry IS NOT NULL) AS high_at,
       avg(wind) AS mean_wind, max(greatest(wind, gust)) AS peak_wind
FROM dated GROUP BY ALL
"""


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and wind by hour of day for each location and calendar month."""
    return climate.diurnal_cycle(
        load_readings(spark, data_dir, DEFAULT_FIELDS), DEFAULT_FIELDS
    )


DIURNAL_CYCLE_SQL = f"""
WITH {READINGS_CTES}
SELECT *, dry - avg(dry) OVER (PARTITION BY lat, lon, calendar_month) AS dry_departure
FROM (SELECT lat, lon, month(ts)::INT AS calendar_month, hour(ts)::INT AS hour, count(*) AS readings,
             avg(dry) AS dry, avg(wet) AS wet, avg(wind) AS wind
      FROM dated GROUP BY ALL)
"""


def weekday_weekend_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend means for each location and field."""
    day_activities = load_table(spark, data_dir, "day_activities")
    return climate.weekday_weekend_means(
        load_readings(spark, data_dir, DEFAULT_FIELDS), DEFAULT_FIELDS, day_activities
    )


WEEKDAY_WEEKEND_MEANS_SQL = f"""
WITH {READINGS_CTES},
daily AS (
    SELECT lat, lon, field, day, avg(value) AS value FROM {unpivot_sql("dated")} WHERE value IS NOT NULL GROUP BY ALL)
SELECT lat, lon, field, count_if(is_weekday)::INT AS weekdays, count_if(NOT is_weekday)::INT AS weekend_days,
       avg(value) FILTER (is_weekday) AS weekday_mean, avg(value) FILTER (NOT is_weekday) AS weekend_mean,
       weekend_mean - weekday_mean AS difference
FROM daily JOIN day_activities ON day_name = lower(dayname(day)) GROUP BY lat, lon, field
"""


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly average's anomaly from its calendar-month normal, and its year-over-year change."""
    return climate.monthly_anomalies(
        monthly_values(load_readings(spark, data_dir, DEFAULT_FIELDS), DEFAULT_FIELDS)
    )


MONTHLY_ANOMALIES_SQL = f"""
WITH {MEANS_CTES},
known AS (SELECT *, month[:4]::INT AS year, month[6:] AS season FROM monthly WHERE value IS NOT NULL)
SELECT lat, lon, field, month, value, CASE WHEN count(*) OVER same >= 2 THEN avg(value) OVER same END AS normal,
       value - normal AS anomaly, value - earlier AS year_change
FROM known LEFT JOIN (SELECT lat, lon, field, season, year + 1 AS year, value AS earlier FROM known)
           USING (lat, lon, field, season, year)
WINDOW same AS (PARTITION BY lat, lon, field, season)
"""


def global_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area-weighted global temperature anomaly for each month."""
    return climate.global_anomaly_series(load_readings(spark, data_dir, [DRY]))


GLOBAL_ANOMALY_SERIES_SQL = f"""
WITH {READINGS_CTES},
monthly AS (SELECT lat, lon, x, y, month, avg(dry) AS value FROM globe WHERE dry IS NOT NULL GROUP BY ALL),
anomalies AS (
    SELECT *, value - avg(value) OVER same AS anomaly FROM monthly
    WINDOW same AS (PARTITION BY lat, lon, month[6:]) QUALIFY count(*) OVER same >= 2),
cells AS (
    SELECT month, least(floor((x + 180) / 5), 71), least(floor((y + 90) / 5), 35) * 5 - 87.5 AS centre,
           count(*) AS locations, avg(anomaly) AS anomaly
    FROM anomalies GROUP BY ALL)
SELECT month, sum(locations)::BIGINT AS locations, count(*)::INT AS cells,
       weighted_avg(anomaly, cos(radians(centre))) AS anomaly
FROM cells GROUP BY month
"""


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days for each station."""
    return climate.degree_days(load_readings(spark, data_dir, [DRY]))


DEGREE_DAYS_SQL = f"""
WITH {READINGS_CTES},
daily AS (SELECT station, month, day, (min(dry) + max(dry)) / 2 AS mid FROM dated WHERE dry IS NOT NULL GROUP BY ALL),
monthly AS (
    SELECT station, month, count(*)::INT AS days, sum(greatest(65 - mid, 0)) AS heating,
           sum(greatest(mid - 65, 0)) AS cooling
    FROM daily GROUP BY ALL)
SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM monthly WINDOW so_far AS (PARTITION BY station, month[:4] ORDER BY month)
"""


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of two or more consecutive days with highs at or above the station's 85th percentile."""
    return climate.heat_waves(load_readings(spark, data_dir, [DRY]))


HEAT_WAVES_SQL = f"""
WITH {READINGS_CTES},
highs AS (SELECT station, day, max(dry) AS high FROM dated WHERE dry IS NOT NULL GROUP BY ALL),
limits AS (SELECT station, list_sort(list(high))[(85 * count(*) + 99) // 100] AS threshold FROM highs GROUP BY station),
hot AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station ORDER BY day))::INT AS wave
    FROM highs JOIN limits USING (station) WHERE high >= threshold)
SELECT station, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, max(high) AS peak, threshold
FROM hot GROUP BY station, wave, threshold HAVING count(*) >= 2
"""


def precipitation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's hours of precipitation into events, with their duration and amount."""
    return climate.precipitation_events(load_readings(spark, data_dir, [PRECIPITATION]))


PRECIPITATION_EVENTS_SQL = f"""
WITH {READINGS_CTES},
wet_hours AS (
    SELECT station, hour, max(precipitation) AS amount, lag(hour) OVER (PARTITION BY station ORDER BY hour) AS before
    FROM dated GROUP BY station, hour HAVING amount > 0),
events AS (
    SELECT *, count(*) FILTER (hour > before + INTERVAL 6 HOUR) OVER (PARTITION BY station ORDER BY hour) AS event
    FROM wet_hours)
SELECT station, min(hour) AS first_hour, max(hour) AS last_hour, count(*)::INT AS wet_hours, sum(amount) AS total,
       max(amount) AS peak
FROM events GROUP BY station, event
"""


def weather_type_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours and days of each weather code (rain, snow, fog, etc.) per station and month."""
    return climate.weather_type_hours(
        load_readings(spark, data_dir, keep=[WEATHER.column])
    )


WEATHER_TYPE_HOURS_SQL = f"""
WITH {READINGS_CTES},
tokens AS (SELECT *, unnest(string_split(split_part(HourlyPresentWeatherType, '|', 1), ' ')) AS token FROM dated)
SELECT station, month, regexp_extract(token, '[A-Z]+') AS code, count(DISTINCT hour)::INT AS hours,
       count(DISTINCT day)::INT AS days, (count(DISTINCT hour) FILTER (token LIKE '+%'))::INT AS heavy_hours
FROM tokens WHERE regexp_full_match(token, '[+-]?[A-Z][A-Z]:[0-9]+') GROUP BY ALL
"""


def sky_cover_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and low-ceiling hours for each cloud cover category per station and month."""
    return climate.sky_cover_hours(load_readings(spark, data_dir, keep=[SKY.column]))


SKY_COVER_HOURS_SQL = f"""
WITH {READINGS_CTES},
reports AS (SELECT station, month, hour, string_split(HourlySkyConditions, ' ') AS words FROM dated),
layers AS (
    SELECT *, list_position({list(climate.SKY_COVERS)}, regexp_extract(word, '^([A-Z]+):[0-9]+$', 1)) AS rank
    FROM (SELECT *, unnest(words) AS word, unnest(words[2:]) AS base FROM reports)),
hourly AS (
    SELECT station, month, hour, arg_max(split_part(word, ':', 1), rank) AS cover,
           min(TRY_CAST(base AS SMALLINT)::INT * 100) FILTER (rank >= 4 AND base SIMILAR TO '[0-9]{{1,3}}') AS ceiling
    FROM layers WHERE rank IS NOT NULL GROUP BY ALL)
SELECT station, month, cover, count(*)::INT AS hours, (count(*) FILTER (ceiling < 1000))::INT AS low_ceiling_hours,
       min(ceiling) AS lowest_ceiling
FROM hourly GROUP BY ALL
"""


def monthly_vector_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevailing wind per location and month as a vector mean."""
    return wind.monthly_vector_wind(load_readings(spark, data_dir, [DIRECTION, WIND]))


MONTHLY_VECTOR_WIND_SQL = f"""
WITH {READINGS_CTES},
vectors AS (
    SELECT lat, lon, month, count(*) AS readings, avg(wind) AS mean_speed,
           avg(wind * sin(radians(direction))) AS east, avg(wind * cos(radians(direction))) AS north
    FROM dated WHERE wind >= 0 AND direction BETWEEN 0 AND 360 GROUP BY ALL)
SELECT lat, lon, month, readings, mean_speed,
       if(sqrt(east ^ 2 + north ^ 2) < 1e-6, 0, sqrt(east ^ 2 + north ^ 2)) AS vector_speed,
       if(vector_speed = 0, NULL, (floor(degrees(atan2(east, north)) + 0.5 + 1e-9)::INT + 359) % 360 + 1) AS direction
FROM vectors
"""


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind frequency distribution by direction sector and speed bin."""
    return wind.wind_rose(
        load_readings(spark, data_dir, [DIRECTION, WIND], [DIRECTION.column])
    )


WIND_ROSE_SQL = f"""
WITH {READINGS_CTES},
classed AS (
    SELECT station, (least(floor(wind / 10), 3) * 10)::INT AS speed_from,
           CASE WHEN wind = 0 THEN 'calm' WHEN HourlyWindDirection = 'VRB' THEN 'variable'
                WHEN direction BETWEEN 0 AND 360
                THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][floor((direction + 22.5) / 45)::INT + 1]
           END AS sector
    FROM dated WHERE wind >= 0)
SELECT station, sector, speed_from, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY station) AS share
FROM classed WHERE sector IS NOT NULL GROUP BY station, sector, speed_from
"""
