"""Tests for model accuracy on held-out data and for data leakage."""

import math
import random
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from skyledger.models import (
    forecast,
    homogenization,
    kriging,
    linear,
    suspects,
    wet_bulb,
    zones,
)
from skyledger.operators.proximity import join_within_distance
from skyledger.operators.readings import dated_readings
from skyledger.queries.inputs import load_monthly, load_readings
from skyledger.queries.models import LEARN_BEFORE
from skyledger.schema import DRY, WET, WIND
from skyledger.sources.tables import load_table
from skyledger.workspace import materialize
from tests import properties
from tests.building import timestamp_at, readings, make_row, make_dataframe
from tests.comparing import assert_dataframe_rows, assert_rows_equal, collect_rows


def replace_field_from_day(spark, data_dir, start_date, field, replacement):
    """Load the observations, replacing the values of ``field`` on or after ``start_date``."""
    updated_col = when(col("DATE") >= start_date, replacement).otherwise(
        col(field.column)
    )
    return load_table(spark, data_dir, "observations").withColumn(
        field.column, updated_col
    )


def error_ratio(errors):
    model_errors, baseline_errors = zip(*errors)
    return fmean(model_errors) / fmean(baseline_errors)


def test_wet_bulb_imputation_is_accurate_without_target_leakage(spark, sample_dir):
    def run_imputation(replacement):
        observations_df = replace_field_from_day(
            spark, sample_dir, "2004", WET, replacement
        )
        return collect_rows(
            wet_bulb.impute_wet_bulb(
                dated_readings(observations_df, wet_bulb.FIELDS, ["line_id"]),
                LEARN_BEFORE,
            )
        )

    result = run_imputation(col(WET.column))
    assert error_ratio(properties.check_impute_wet_bulb(result, sample_dir)) < 0.2
    assert_rows_equal(
        [row[::2] for row in run_imputation(lit("0"))], [row[::2] for row in result]
    )


def test_forecast_beats_persistence_without_lookahead_bias(spark, sample_dir):
    def run_forecast(replacement):
        observations_df = replace_field_from_day(
            spark, sample_dir, "2004-07-01", DRY, replacement
        )
        return collect_rows(
            forecast.forecast_next_day(
                dated_readings(observations_df, [DRY]), LEARN_BEFORE
            )
        )

    def get_predictions_through_cutoff(rows):
        return [
            (station, day, predicted)
            for station, day, _, _, predicted in rows
            if day.isoformat() <= "2004-07-01"
        ]

    result = run_forecast(col(DRY.column))
    assert error_ratio(properties.check_forecast_next_day(result, sample_dir)) < 0.8
    assert_rows_equal(
        get_predictions_through_cutoff(run_forecast(lit("120"))),
        get_predictions_through_cutoff(result),
    )


def test_suspect_scores_predict_flags_without_target_leakage(spark, sample_dir):
    def score_readings(replacement):
        observations_df = replace_field_from_day(
            spark, sample_dir, "2004", DRY, replacement
        )
        readings_df = dated_readings(
            observations_df, suspects.FIELDS, ["line_id", DRY.column]
        )
        return collect_rows(suspects.detect_suspect_readings(readings_df, LEARN_BEFORE))

    result = score_readings(col(DRY.column))
    assert properties.area_under_roc(result) > 0.9
    assert_rows_equal(
        [row[::3] for row in score_readings(regexp_replace(DRY.column, "s$", ""))],
        [row[::3] for row in result],
    )


def test_training_data_is_repartitioned_to_limit_partition_size(spark, monkeypatch):
    train_df = spark.range(1000, numPartitions=1).selectExpr(
        "double(id % 10) AS gap", "id % 10 + id % 7 > 9 AS flag"
    )
    expected = collect_rows(
        train_df.select(
            linear.fit_probability(train_df, ["gap"], col("flag"), ridge=1e-3)
        )
    )
    original_fit = linear.LogisticRegression.fit
    partition_sizes = []

    def record_sizes_and_fit(estimator, df):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(linear, "_EXAMPLES_PER_TASK", 250, raising=False)
    monkeypatch.setattr(linear.LogisticRegression, "fit", record_sizes_and_fit)
    assert_dataframe_rows(
        train_df.select(
            linear.fit_probability(train_df, ["gap"], col("flag"), ridge=1e-3)
        ),
        expected,
    )
    assert partition_sizes == [250] * 4


def test_climate_zones_are_independent_of_input_partitioning(spark, sample_dir):
    monthly_df = materialize(load_monthly(spark, sample_dir, [DRY, WIND]))
    assert_dataframe_rows(
        zones.climate_zones(monthly_df.repartition(5)),
        collect_rows(zones.climate_zones(monthly_df)),
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_zones_are_non_empty_and_duplicate_points_share_a_zone(spark, distinct):
    rows = [(str(n), "0", float(min(n, distinct - 1)), 4.0) for n in range(40)]
    assignments = zones.climate_zones(
        spark.createDataFrame(rows, ["lat", "lon", "dry", "wind"])
    ).collect()
    assert {row.zone for row in assignments} == set(range(min(distinct, 5)))
    assert len({(row.dry, row.zone) for row in assignments}) == distinct


def test_homogenization_detects_and_corrects_shifts_at_affected_station(spark):
    rng, rows = random.Random(1), []
    for month in range(36):
        for day in range(1, 7):
            date = f"{2002 + month // 12}-{month % 12 + 1:02}-{day:02}T12:00:00"
            regional_temp = rng.gauss(50, 15)
            for station in range(6):
                shift = (3.0 * (month >= 12) - 5.0 * (month >= 27)) * (station == 2)
                rows.append(
                    make_row(
                        date,
                        station,
                        40 + station / 5,
                        dry=regional_temp + station + shift + rng.gauss(0, 0.6),
                    )
                )
        rows.append(make_row(date, "alone", -40, dry=50 + 9 * (month >= 18)))
    series = homogenization.homogenize_station_series(
        readings(spark, rows, [DRY])
    ).collect()

    shifts = {
        (row.station, row.month): row["shift"]
        for row in series
        if row["shift"] is not None
    }
    assert shifts == pytest.approx(
        {("2", "2003-01"): 3.0, ("2", "2004-04"): -5.0}, abs=0.4
    )
    adjusted = {(row.station, row.month): row.adjusted for row in series}
    # After both shifts, station 2 reads one degree below station 1. Its whole adjusted series must have that offset.
    assert all(
        abs(adjusted["2", month] - adjusted["1", month] + 1) < 1.3
        for _, month in adjusted
    )


def test_small_shift_is_detected_only_for_relocated_station(spark):
    rows = []
    for month in range(36):
        date, is_after_shift = (
            f"{2002 + month // 12}-{month % 12 + 1:02}-01T12:00:00",
            month >= 18,
        )
        shifted_temp = 50 + (-1) ** month + is_after_shift
        rows += [
            make_row(date, "moved", 40.01 if is_after_shift else 40, dry=shifted_temp),
            make_row(date, "stayed", -40, dry=shifted_temp),
        ]
        rows += [
            make_row(date, f"steady {lat}", lat, dry=50)
            for lat in (40.2, 40.4, 40.6, -40.2, -40.4, -40.6)
        ]
    series_df = homogenization.homogenize_station_series(readings(spark, rows, [DRY]))
    assert_dataframe_rows(
        series_df.select("station", "month", "shift").dropna(),
        [("moved", "2003-07", 1.0)],
    )


def compute_holdout_errors(sites_df):
    """Fit on about 75% of sites. Return the model and holdout (error, std_error) for raw and sea-level estimates."""
    is_holdout = pmod(xxhash64("clump"), 4) == 0
    train_df = sites_df.filter(~is_holdout)
    holdout_df = sites_df.filter(is_holdout)
    model = kriging.fit_spatial_model(train_df, 500)
    ground_truth = struct(
        "dry", (col("dry") - col("elevation") * model.lapse).alias("sea_level_dry")
    ).alias("truth")
    neighbours_df = join_within_distance(holdout_df, train_df, 250, ["month"]).select(
        "month",
        col("clump").alias("site"),
        ground_truth,
        col("position").alias("target"),
        "near.*",
    )
    estimates_df = materialize(
        kriging.krige(neighbours_df, ["month", "site", "truth"], model)
    )
    error_dfs = (
        estimates_df.selectExpr(
            f"{prefix}dry - truth.{prefix}dry AS error", f"{prefix}std_error"
        )
        for prefix in ("", "sea_level_")
    )
    return model, *(collect_rows(df.dropna()) for df in error_dfs)


def interval_coverage(errors):
    """Return the fraction of errors that fall within their 95% prediction interval."""
    return fmean(abs(error) <= 1.96 * std_error for error, std_error in errors)


def test_kriging_fits_lapse_rate_and_predicts_holdout_sites_across_elevations(spark):
    rng, rows = random.Random(2), []
    for _ in range(500):
        lat = rng.uniform(40, 48)
        lon_offset = rng.uniform(-6, 6)
        elevation = rng.uniform(0, 1500)
        dry = (
            60
            + 6 * math.sin(lat / 1.5)
            + 4 * math.cos(lon_offset / 2)
            - 0.02 * elevation
            + rng.gauss(0, 0.5)
        )
        rows.append(
            make_row(
                timestamp_at(),
                lat=lat,
                lon=lon_offset % 360 - 180,
                dry=dry,
                ELEVATION=elevation,
            )
        )
    # Half of these plateau stations have no elevation. Defaulting to sea level would bias the lapse rate towards zero.
    rows += [
        make_row(
            timestamp_at(),
            lat=n // 10,
            lon=n % 10,
            dry=20,
            ELEVATION=2000 if n % 2 else "",
        )
        for n in range(20)
    ]
    sites_df = materialize(
        kriging.monthly_sites(readings(spark, rows, [DRY], ["ELEVATION"]))
    )
    model, raw_errors, sea_level_errors = compute_holdout_errors(sites_df)
    assert model.lapse == pytest.approx(-0.02, abs=0.001)
    assert (
        len(sea_level_errors) > 50
        and math.sqrt(fmean(error**2 for error, _ in sea_level_errors)) < 1
    )
    assert (
        interval_coverage(raw_errors) >= 0.9
        and interval_coverage(sea_level_errors) >= 0.9
    )


def test_kriging_standard_errors_are_calibrated(spark, sample_dir):
    sites_df = kriging.monthly_sites(
        load_readings(spark, sample_dir, [DRY], ["ELEVATION"])
    )
    _, raw_errors, sea_level_errors = compute_holdout_errors(materialize(sites_df))
    for errors in (raw_errors, sea_level_errors):
        assert (
            len(errors) > 30
            and 0.5
            < math.sqrt(fmean((error / std_error) ** 2 for error, std_error in errors))
            < 1.5
        )
    assert interval_coverage(raw_errors) >= 0.9


def test_kriged_surface_adjusts_temperature_to_known_cell_elevation(spark):
    readings_df = readings(
        spark,
        [make_row(lat=0.5, lon=0.5, dry=50, ELEVATION=1000)],
        [DRY],
        ["ELEVATION"],
    )
    elevations = [
        (180 * 720 + 360 + offset, elevation)
        for offset, elevation in [(0, 2e3), (1, 4e3), (720, math.nan), (721, None)]
    ]
    surface_df = kriging.kriged_surface(
        readings_df, make_dataframe(spark, "cell_elevations", elevations)
    )
    expected = [(0.5, 0.5, 50.0, 3000.0, 50 + 2000 * kriging.STANDARD_LAPSE_RATE)]
    assert_dataframe_rows(
        surface_df.dropna().select("x", "y", "dry", "ground_elevation", "ground_dry"),
        expected,
    )


def test_farthest_point_is_reassigned_to_empty_zone(spark):
    points_df = spark.createDataFrame(
        [([x, 0.0, 0.0], int(x > 50)) for x in (0.0, 1.0, 9.0, 99.0)]
    )
    points_df = points_df.toDF("point", "prediction")
    model = SimpleNamespace(
        summary=SimpleNamespace(clusterSizes=[3, 1, 0]),
        clusterCenters=lambda: np.zeros((3, 3)),
        transform=lambda df: df,
    )
    assert collect_rows(points_df.select(zones._assign_zone(model, points_df, 4))) == [
        (0,),
        (3,),
        (2,),
        (1,),
    ]
