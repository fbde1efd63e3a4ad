"""Tests for the physical plan properties that most affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.functions.clock import from_epoch_hours
from skyledger.operators import quality, timeline
from skyledger.queries import averages, listings, maps, neighbours


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.rsplit("\n+- == Initial Plan ==", 1)[0]


def test_monthly_averages_use_column_pruning_partial_aggregation_and_one_shuffle(
    spark, sample_dir, capsys
):
    result_df = averages.monthly_averages(spark, sample_dir)
    result_df.explain("formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    plan = get_executed_plan(result_df, capsys)
    assert len(read_schema.split(",")) == 6
    assert (
        plan.count("Exchange") == 1 and "partial_avg" in plan and "Python" not in plan
    )


def test_heatmap_colour_scale_reuses_exchange(spark, sample_dir, capsys):
    plan = get_executed_plan(maps.heatmap_points(spark, sample_dir), capsys)
    assert "ReusedExchange" in plan and "Window" not in plan and "Python" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_executed_plan(maps.monthly_extreme_locations(spark, sample_dir), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_stuck_sensor_detection_shuffles_readings_once_into_bounded_partitions(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(timeline, "_READINGS_PER_TASK", 2000, raising=False)
    columns = (
        "string(id div 15000) AS station",
        "id AS line_id",
        "double(id div 100) AS dry",
    )
    readings_df = spark.range(20_000).selectExpr(*columns)
    points_df = quality.temperature_points(
        readings_df.withColumn("ts", from_epoch_hours("line_id"))
    )
    assert (
        max(
            size
            for _, size in points_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4000
    )
    runs_df = quality.stuck_sensor_runs(points_df)
    _, _, pre_shuffle_plan = get_executed_plan(runs_df, capsys).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert [run.points for run in runs_df.collect()] == [100] * 200


def test_year_filter_uses_partition_pruning(spark, sample_dir, capsys):
    assert re.search(
        r"PartitionFilters: \[[^]]*2002",
        get_executed_plan(listings.filter_year(spark, sample_dir), capsys),
    )


@pytest.mark.parametrize(
    "query", [neighbours.neighbour_check, neighbours.nearest_locations, maps.land_means]
)
def test_spatial_joins_are_equi_joins(spark, sample_dir, capsys, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(query(spark, sample_dir), capsys)
    )
