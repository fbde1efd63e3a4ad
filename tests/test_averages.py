"""Tests for monthly averages and heatmap layers, using a small dataset with hand-computed results."""

import pytest
from pyspark.errors import PySparkException

from skyledger.operators import averages, layers
from skyledger.operators.readings import dated_readings
from skyledger.schema import DEFAULT_FIELDS, DRY, FILE_COLUMNS, LOCATION, WET, WIND
from tests.building import make_row, make_dataframe
from tests.comparing import assert_dataframe_rows

ROWS = [
    dict(zip(FILE_COLUMNS, FILE_COLUMNS)),
    make_row("2004-01-01T00:00:00", dry=10, wet=8, wind=0),
    make_row("2004-01-15T12:00:00", dry=20, wet="", wind=6),
    make_row("2004-01-31T23:59:00", dry="91s"),
    make_row("2004-03-01T00:00:00", dry=45, wind=9),
    make_row("2004-02-29T06:00:00", "B", "-5.25", "100.0", dry=-4, wind=2),
    make_row("2004-02-29T06:00:00", "C", "-5.25", "100.0", dry=-6, wind=4),
    make_row("2004-04-04T02:30:00", "C", "-5.25", "100.0"),
    make_row("2004-01-02T00:00:00", "D", "10.50", dry=12.5, wet=10, wind="T"),
]


@pytest.fixture
def monthly(spark):
    readings_df = dated_readings(
        make_dataframe(spark, "observations", ROWS), DEFAULT_FIELDS, strict=True
    )
    return averages.monthly_averages(readings_df, DEFAULT_FIELDS)


def test_monthly_averages_skip_non_numeric_values_per_field(monthly):
    expected = [
        ("10.5", "20.5", "2004-01", 3, 15.0, 8.0, 3.0),
        ("10.5", "20.5", "2004-03", 1, 45.0, None, 9.0),
        ("-5.25", "100.0", "2004-02", 2, -5.0, None, 3.0),
        ("-5.25", "100.0", "2004-04", 1, None, None, None),
        ("10.50", "20.5", "2004-01", 1, 12.5, 10.0, None),
    ]
    assert_dataframe_rows(monthly, expected)


def test_heatmap_weights_months_equally_and_normalizes_each_field(monthly):
    expected = [
        (DRY.label, "10.5", 30.0, 1.0),
        (DRY.label, "-5.25", -5.0, 0.0),
        (DRY.label, "10.50", 12.5, 0.5),
        (WET.label, "10.5", 8.0, 0.0),
        (WET.label, "10.50", 10.0, 1.0),
        (WIND.label, "10.5", 6.0, 1.0),
        (WIND.label, "-5.25", 3.0, 0.0),
    ]
    points_df = layers.heatmap_from_monthly_averages(monthly, DEFAULT_FIELDS)
    assert_dataframe_rows(
        points_df.select("field", "lat", "value", "intensity"), expected
    )


def test_heatmap_intensity_ignores_floating_point_error(spark):
    values_df = spark.createDataFrame(
        [("1", "1", "f", 0.1 + 0.2), ("2", "2", "f", 0.3)],
        ["lat", "lon", "field", "value"],
    )
    assert_dataframe_rows(
        layers.heatmap_points(values_df).select("intensity"), [(0.0,), (0.0,)]
    )


def test_nest_layers_returns_one_row_per_layer_for_any_part_size(monthly):
    means_df = layers.assign_layer_positions(averages.location_means(monthly, [WET]))
    points_df = averages.unpivot_fields(means_df, [WET], ["position", *LOCATION])
    for part_size in (1, 2, 1000):
        assert_dataframe_rows(
            layers.nest_layers(points_df, part_size).select("points.value"),
            [([None, 8.0, 10.0],)],
        )
    assert_dataframe_rows(
        layers.build_layer_parts(points_df, 2).select("part", "points.lat"),
        [(1, ["-5.25", "10.5"]), (2, ["10.50"])],
    )


@pytest.mark.parametrize("date", ["2004-02-30T00:00:00", None])
def test_strict_mode_fails_on_an_invalid_date(spark, date):
    observations_df = make_dataframe(
        spark, "observations", [*ROWS, make_row(date, "broken")]
    )
    assert dated_readings(observations_df).count() == len(ROWS) - 1
    with pytest.raises(PySparkException, match="invalid DATE .* at station 'broken'"):
        averages.monthly_averages(
            dated_readings(observations_df, DEFAULT_FIELDS, strict=True), DEFAULT_FIELDS
        ).collect()
