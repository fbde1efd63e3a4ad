"""Tests for persisted tables and the checkpoint directory, covering batch replays and crash recovery."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from skyledger import workspace
from skyledger.sources import stores
from skyledger.sources.files import exists
from skyledger.sources.stores import AppendedTable, MergedTable
from tests.comparing import assert_dataframe_rows

SCHEMA = "key string, amount bigint, year int"


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def add_up(changes):
    return changes.groupBy("key", "year").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def totals(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "totals"), SCHEMA, "year", add_up)
    table.merge(0, spark.createDataFrame([("a", 1, 2003), ("b", 1, 2004)], SCHEMA))
    return table


def test_merge_is_idempotent_and_writes_only_batch_rows(spark, totals):
    original_files = set(totals.read().inputFiles())
    changes_df = spark.createDataFrame([("b", 5, 2004)], SCHEMA)
    for batch_id in (1, 1, 2, 1, 0):
        totals.merge(batch_id, changes_df)
    assert_dataframe_rows(totals.read(), [("a", 1, 2003), ("b", 11, 2004)])
    assert (
        original_files < set(totals.read().inputFiles())
        and totals.changes.read().count() == 4
    )


def test_failed_merge_leaves_table_unchanged(spark, totals):
    changes_df = spark.createDataFrame([("b", 5, 2004)], SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        totals.merge(
            1, changes_df.withColumn("key", raise_error("lost").cast("string"))
        )
    assert_dataframe_rows(totals.read(), [("a", 1, 2003), ("b", 1, 2004)])
    totals.merge(1, changes_df)
    assert_dataframe_rows(totals.read(), [("a", 1, 2003), ("b", 6, 2004)])


def test_partially_published_batch_must_be_replayed_before_next_batch(
    spark, totals, monkeypatch
):
    def crash_during_append(batch_id, df):
        AppendedTable.append(totals.changes, batch_id, df.filter(col("year") == 2003))
        raise SimulatedCrash

    changes_df = spark.createDataFrame([("a", 5, 2003), ("b", 5, 2004)], SCHEMA)
    monkeypatch.setattr(totals.changes, "append", crash_during_append)
    with pytest.raises(SimulatedCrash):
        totals.merge(1, changes_df)

    reopened_table = MergedTable(spark, totals.path, SCHEMA, "year", add_up)
    with pytest.raises(RuntimeError, match="batch 1 .* was interrupted"):
        reopened_table.merge(2, changes_df)
    for batch_id in (1, 2):
        reopened_table.merge(batch_id, changes_df)
    assert_dataframe_rows(reopened_table.read(), [("a", 11, 2003), ("b", 11, 2004)])


@pytest.mark.parametrize(("next_batch", "expected"), [(2, 11), (3, 16)])
def test_interrupted_compaction_completes_on_next_merge(
    spark, totals, monkeypatch, next_batch, expected
):
    def crash_during_write(df, path, *partition_by):
        workspace.write_table(df.limit(0), path, *partition_by)
        raise SimulatedCrash

    original_files = totals.read([2003]).inputFiles()
    changes_df = spark.createDataFrame([("b", 5, 2004)], SCHEMA)
    monkeypatch.setattr(stores, "COMPACT_AFTER", 3)
    totals.merge(1, changes_df)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(stores, "write_table", crash_during_write)
        totals.merge(2, changes_df)
    for batch_id in (next_batch, 1):
        totals.merge(batch_id, changes_df)
    assert_dataframe_rows(totals.read(), [("a", 1, 2003), ("b", expected, 2004)])
    assert (
        totals.changes.read([2004]).count() == next_batch - 1
        and totals.read([2003]).inputFiles() == original_files
    )


def test_append_new_returns_same_rows_on_replay(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path / "log"), SCHEMA, "year")
    table.append_new(0, spark.createDataFrame([("a", 1, 2003)] * 2, SCHEMA), "key")
    for _ in range(2):
        inserted_df = table.append_new(
            1, spark.createDataFrame([("a", 1, 2003), ("b", 2, 2003)], SCHEMA), "key"
        )
        assert_dataframe_rows(inserted_df, [("b", 2, 2003)])
    assert_dataframe_rows(table.read(), [("a", 1, 2003, 0), ("b", 2, 2003, 1)])


@pytest.mark.parametrize("arriving", [20, 1000])
def test_append_new_deduplicates_in_bounded_partitions(
    spark, tmp_path, monkeypatch, arriving
):
    def make_range_df(start, end):
        return spark.range(start, end).selectExpr(
            "string(id) AS key", "id AS amount", "if(id < 990, 2003, 2004) year"
        )

    monkeypatch.setattr(stores, "_ROWS_PER_TASK", 200, raising=False)
    table = AppendedTable(spark, str(tmp_path / "log"), SCHEMA, "year")
    end = 985 + arriving
    table.append_new(0, make_range_df(0, 1000), "key")
    inserted_df = table.append_new(
        1, make_range_df(985, end).union(make_range_df(985, end)), "key"
    )
    assert_dataframe_rows(inserted_df, [(str(n), n, 2004) for n in range(1000, end)])
    rows_per_file = [
        count
        for _, count in table.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert (
        sum(rows_per_file) == end
        and max(rows_per_file) < 260
        and len(rows_per_file) < 25
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_with_cleanup_removes_intermediate_tables(spark):
    existing_df = workspace.materialize(spark.range(3))
    intermediate_dfs = []

    def run_steps():
        intermediate_dfs.extend(
            workspace.run_concurrently(
                spark, lambda: workspace.materialize(existing_df)
            )
        )
        return intermediate_dfs[0]

    assert (
        workspace.materialize_with_cleanup(spark, run_steps).count()
        == existing_df.count()
        == 3
    )
    assert not exists(spark, intermediate_dfs[0].inputFiles()[0])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
