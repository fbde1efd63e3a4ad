"""Queries that fit models to the observations."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    forecast,
    homogenization,
    kriging,
    patterns,
    suspects,
    trends,
    wet_bulb,
    zones,
)
from skyledger.queries.inputs import load_monthly, load_readings
from skyledger.schema import DRY, WIND
from skyledger.sources.tables import load_table
from skyledger.workspace import new_scratch_path, write_table

# Training cutoff: predictive models are trained on readings before this date and applied to the rest.
LEARN_BEFORE = datetime.date(2004, 1, 1)

# Reference date for the intercept of each station's fitted temperature trend.
TREND_ORIGIN = datetime.date(2003, 1, 1)


def impute_wet_bulb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute wet-bulb temperatures from the other measurements for readings outside the training set."""
    return wet_bulb.impute_wet_bulb(
        load_readings(spark, data_dir, wet_bulb.FIELDS, ["line_id"]), LEARN_BEFORE
    )


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's mean temperature one day ahead."""
    return forecast.forecast_next_day(
        load_readings(spark, data_dir, [DRY]), LEARN_BEFORE
    )


def detect_suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each temperature is to be suspect, using a model trained on the source's suspect flags."""
    readings = load_readings(spark, data_dir, suspects.FIELDS, ["line_id", DRY.column])
    return suspects.detect_suspect_readings(readings, LEARN_BEFORE)


def climate_zones(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster locations into five climate zones by temperature, seasonal range and wind."""
    return zones.climate_zones(load_monthly(spark, data_dir, [DRY, WIND]), seed=seed)


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature cycle and long-term trend for each station."""
    return trends.fit_seasonal_trend(
        load_readings(spark, data_dir, [DRY]), TREND_ORIGIN
    )


def station_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a combined temperature series from stations that cover different years."""
    return trends.station_month_effects(load_readings(spark, data_dir, [DRY]))


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly station temperatures, adjusted for level shifts not seen at neighbouring stations."""
    adjusted = homogenization.homogenize_station_series(
        load_readings(spark, data_dir, [DRY])
    )
    return write_table(adjusted, new_scratch_path(spark, "homogenized"))


def kriged_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly temperatures onto a one-degree grid by kriging, with a standard error for each cell."""
    readings = load_readings(spark, data_dir, [DRY], ["ELEVATION"])
    return kriging.kriged_surface(
        readings, load_table(spark, data_dir, "cell_elevations")
    )


def temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of daily temperature anomalies and their explained variance ratios."""
    return patterns.temperature_patterns(load_readings(spark, data_dir, [DRY]))
