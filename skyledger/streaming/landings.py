"""Expose new and overwritten archives in a landing path as a stream of archive versions.

Spark's file source tracks files by path, never rereads them, and skips empty files. This module logs a row whenever
a file is new or its timestamp or size has changed, and jobs that consume archives stream from that log instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, xxhash64

from skyledger.functions.clock import from_epoch_seconds
from skyledger.sources.archives import ARCHIVE_SUFFIX
from skyledger.sources.files import file_table, list_files, make_folder
from skyledger.streaming.job import IncrementalJob

FILES_PER_BATCH = 100_000


class ArchiveArrivalLog:
    """An append-only log of archive metadata (archive_id, path, landed_at, file). File contents are not copied.

    ``landed_at`` is when a version was first detected, so a file restored with an older timestamp still counts as the
    latest version.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self.spark = spark
        self.path = path
        self.files_per_batch = files_per_batch
        self.schema = self._stamped(file_table(spark, [])).schema
        make_folder(spark, path)

    @staticmethod
    def _stamped(files_df: DataFrame) -> DataFrame:
        now = from_epoch_seconds(lit(time.time())).alias("landed_at")
        return files_df.select(
            xxhash64("file", now).alias("archive_id"), "file.path", now, "file"
        )

    def record(self, source_path: str) -> None:
        """Log new or modified ``*.zip`` files at a file path, directory or glob, which need not exist yet."""
        log_df = self.spark.read.schema(self.schema).parquet(self.path)
        latest_versions_df = log_df.groupBy("path").agg(
            max_by("file", "landed_at").alias("file")
        )
        current_files_df = file_table(
            self.spark,
            list_files(self.spark, source_path, ARCHIVE_SUFFIX, recursive=True),
        )
        new_df = self._stamped(
            current_files_df.join(latest_versions_df, "file", "left_anti")
        )
        if not new_df.isEmpty():
            new_df.hint("rebalance").write.option(
                "maxRecordsPerFile", self.files_per_batch
            ).parquet(self.path, "append")

    def stream(self) -> DataFrame:
        """Read the log as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.options(maxFilesPerTrigger=1, maxFileAge="36500d").parquet(
            self.path
        )


def watch_archives[Job: IncrementalJob](
    job: Job,
    source_path: str,
    poll_seconds: float | None = 60,
    files_per_batch: int = FILES_PER_BATCH,
) -> Job:
    """Run a job on the archives at a file path, directory or glob, polling every ``poll_seconds``, or once if None."""
    arrival_log = ArchiveArrivalLog(
        job.spark, f"{job.folder}/landings", files_per_batch
    )
    while True:
        arrival_log.record(source_path)
        job.catch_up(arrival_log.stream())
        if poll_seconds is None:
            return job
        time.sleep(poll_seconds)
