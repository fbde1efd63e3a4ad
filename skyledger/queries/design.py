"""Queries for weather statistics used in engineering design."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import design
from skyledger.queries.inputs import load_readings
from skyledger.queries.terms import READINGS_CTES
from skyledger.schema import DEFAULT_FIELDS, PRECIPITATION


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's design rainfall for 1- to 24-hour durations and 2-, 10- and 100-year return periods."""
    return design.rainfall_return_levels(
        load_readings(spark, data_dir, [PRECIPITATION])
    )


RAINFALL_RETURN_LEVELS_SQL = f"""
WITH {READINGS_CTES},
amounts AS (SELECT station, hour, max(precipitation) AS amount FROM dated WHERE precipitation >= 0 GROUP BY ALL),
totals AS (
    SELECT last.station, hours, last.hour, sum(part.amount) AS total
    FROM (SELECT *, unnest([1, 3, 6, 12, 24]) AS hours FROM amounts) AS last
    JOIN amounts AS part
      ON part.station = last.station AND date_diff('hour', part.hour, last.hour) BETWEEN 0 AND hours - 1
    GROUP BY ALL),
maxima AS (SELECT station, hours, year(hour) AS year, max(total) AS maximum FROM totals GROUP BY ALL)
SELECT station, hours, return_years, count(*)::INT AS years, max(maximum) AS record,
       avg(maximum) - stddev_samp(maximum) * sqrt(6) / pi() * (0.5772156649 + ln(-ln(1 - 1 / return_years))) AS level
FROM (SELECT *, unnest([2, 10, 100]) AS return_years FROM maxima)
GROUP BY station, hours, return_years HAVING count(*) >= 2
"""


def typical_weather_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly typical meteorological year for each station from its most representative observed months."""
    return design.typical_weather_year(load_readings(spark, data_dir, DEFAULT_FIELDS))


TYPICAL_WEATHER_YEAR_SQL = f"""
WITH {READINGS_CTES},
usable AS (
    SELECT station, month(day)::INT AS calendar_month, month, [max(dry), min(dry), max(wind)] AS measures
    FROM dated GROUP BY station, month, day HAVING count(dry) > 0 AND count(wind) > 0),
gaps AS (
    SELECT station, calendar_month, month,
           abs(cume_dist() OVER (PARTITION BY station, month, measure ORDER BY value)
               - cume_dist() OVER (PARTITION BY station, calendar_month, measure ORDER BY value)) AS gap
    FROM (SELECT *, unnest(measures) AS value, unnest([1, 2, 3]) AS measure FROM usable)),
scored AS (SELECT station, calendar_month, month, count(*) AS size, avg(gap) AS score FROM gaps GROUP BY ALL),
candidates AS (FROM scored QUALIFY 2 * size >= max(size) OVER (PARTITION BY station, calendar_month)),
best AS (FROM candidates QUALIFY score <= min(score) OVER (PARTITION BY station, calendar_month) + 1e-9),
chosen AS (FROM best QUALIFY month = min(month) OVER (PARTITION BY station, calendar_month))
SELECT station, hour, calendar_month, score, avg(dry) AS dry, avg(wet) AS wet, avg(wind) AS wind
FROM dated JOIN chosen USING (station, month) GROUP BY ALL
"""
