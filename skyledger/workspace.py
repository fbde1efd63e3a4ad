"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import make_temporary_folder, temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"
_HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_EXCLUDED_RULES_SETTING = "spark.sql.adaptive.optimizer.excludedRules"
_HASH_JOIN_RULE = "org.apache.spark.sql.execution.adaptive.DynamicJoinSelection"
_DICTIONARY_SETTING = "parquet.enable.dictionary"

_scoped_temp_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)
_active_conf_overrides: list[tuple[SparkSession, str]] = []
_conf_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@functools.cache
def _get_app_temp_dir(spark: SparkSession, parent: str) -> str:
    return make_temporary_folder(spark, parent)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the checkpoint directory.

    Data written there is kept until the enclosing :func:`temporary_tables` block exits, or else the application ends.
    """
    return f"{_scoped_temp_dir.get() or _get_app_temp_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete temporary tables created in this context on exit, so they don't accumulate in long-running jobs."""
    with temporary_folder(
        spark, _get_app_temp_dir(spark, get_checkpoint_dir(spark))
    ) as temp_dir:
        token = _scoped_temp_dir.set(temp_dir)
        try:
            yield
        finally:
            _scoped_temp_dir.reset(token)


@contextmanager
def _with_default_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config unless the session already sets it. Contexts may overlap across threads."""
    override_key = (spark, name)
    with _conf_lock:
        should_override = (
            override_key in _active_conf_overrides or spark.conf.get(name, None) is None
        )
        if should_override:
            _active_conf_overrides.append(override_key)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            if should_override:
                _active_conf_overrides.remove(override_key)
                if override_key not in _active_conf_overrides:
                    spark.conf.unset(name)


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each query, unless configured otherwise."""
    return _with_default_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def enable_concurrent_writers(
    spark: SparkSession, max_open_files: int
) -> AbstractContextManager[None]:
    """Temporarily let partitioned writes keep one file open per partition, unless configured otherwise.

    This avoids sorting each task's rows by partition. A task that reaches ``max_open_files`` still sorts the rest.
    """
    return _with_default_conf(spark, _OPEN_FILES_SETTING, str(max_open_files))


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins when all partitions on one side are small, unless configured otherwise.

    Spark still uses a sort-merge join if both sides have a partition above the session's advisory partition size.
    """
    return _with_default_conf(
        spark, _HASH_JOIN_SETTING, spark.conf.get(_PARTITION_BYTES_SETTING)
    )


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit generated methods to a size the JVM will JIT-compile, unless configured otherwise.

    Whole-stage codegen fuses wide expressions into one method, and the JVM only interprets methods over 8000 bytes.
    """
    return _with_default_conf(spark, _METHOD_BYTES_SETTING, "8000")


def disable_parquet_dictionary(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable Parquet dictionary encoding, unless configured otherwise.

    By default, Parquet builds a dictionary for every hash column in every file, even though it saves no space.
    """
    return _with_default_conf(spark, _DICTIONARY_SETTING, "false")


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back.

    This truncates the lineage and frees upstream shuffle files. It also gives the optimizer accurate size statistics,
    so the result is broadcast only if it is small.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_coalesced(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Materialize ``rows`` with at most ``num_partitions`` final-stage tasks and output files.

    Shuffled joins use sort-merge here, even within :func:`prefer_shuffled_hash_join`. A task cannot spill its hash
    tables and frees them only on completion, so it would hold one for every partition coalesced into it.
    """
    with _with_default_conf(
        rows.sparkSession, _EXCLUDED_RULES_SETTING, _HASH_JOIN_RULE
    ):
        return materialize(rows.coalesce(num_partitions))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any temporary tables it created."""
    path = new_scratch_path(spark, "step")
    with temporary_tables(spark):
        return _write_and_reload(build_df(), path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within this context. Cached partitions are recomputed if an executor is lost."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
