"""Streaming jobs that track pending work: requests waiting for an archive and files queued for download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from skyledger.operators.listings import extract_distinct_data_urls
from skyledger.operators.requests import match_archives, with_defaults
from skyledger.sources.stores import AppendedTable, MergedTable
from skyledger.streaming.job import BucketedJob, latest_batch_wins
from skyledger.workspace import materialize


def union_requests_and_arrivals(
    requests_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Union the two input streams of :class:`RequestArchiveMatcher`, dropping requests with a null ``requested_at``."""
    valid_requests_df = with_defaults(requests_df).filter(
        col("requested_at").isNotNull()
    )
    return valid_requests_df.select(
        "request_id", col("archive_path").alias("path"), "requested_at"
    ).unionByName(
        arrivals_df.select("archive_id", "path", "landed_at"), allowMissingColumns=True
    )


class RequestArchiveMatcher(BucketedJob):
    """Maintains each request in ``requests`` with its matched archive, or as pending until one is available.

    A stream-stream join can neither select a single archive nor retract a match when a better one arrives late.
    Instead, each batch matches its new requests, plus any stored requests its archives may affect, against
    ``landings`` by path. Both tables are bucketed by path, and only rows for the batch's paths are shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        super().__init__(spark, folder, buckets)
        arrival_schema = (
            "archive_id bigint, path string, landed_at timestamp_ntz, bucket int"
        )
        request_schema = "request_id bigint, path string, requested_at timestamp_ntz"
        match_schema = (
            "status string, archive_id bigint, waited_seconds bigint, bucket int"
        )
        resolver = latest_batch_wins("request_id", "path")
        self.landings = AppendedTable(
            spark, f"{folder}/landings", arrival_schema, "bucket"
        )
        self.requests = MergedTable(
            spark,
            f"{folder}/requests",
            f"{request_schema}, {match_schema}",
            "bucket",
            resolver,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.with_bucket(stream_df, "path")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        arrivals_df = batch_df.filter(col("request_id").isNull()).select(
            "archive_id", "path", "landed_at", "bucket"
        )
        self.landings.append(batch_id, arrivals_df.hint("rebalance", "bucket"))

        request_cols = ["request_id", "path", "requested_at"]
        affected_df = (
            self.requests.read(self.landings.partitions_of(arrivals_df))
            .join(arrivals_df, "path", "left_semi")
            .join(
                arrivals_df.groupBy("path").agg(F.min("landed_at").alias("since")),
                "path",
            )
            .filter((col("status") != "ready") | (col("requested_at") >= col("since")))
        )
        requests_df = affected_df.select(request_cols).union(
            batch_df.filter(col("request_id").isNotNull()).select(request_cols)
        )
        archives_df = self.landings.read(self.landings.partitions_of(batch_df)).join(
            batch_df, "path", "left_semi"
        )
        self.requests.merge(
            batch_id, self.with_bucket(match_archives(requests_df, archives_df), "path")
        )

    def result(self) -> DataFrame:
        return self.requests.read().drop("bucket")


class NewFiles(BucketedJob):
    """Adds each data URL from a stream of listing pages to ``queue`` once; ``sightings`` records when it was seen."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        super().__init__(spark, folder, buckets)
        schema = "url string, first_seen timestamp_ntz, last_seen timestamp_ntz, pages bigint, bucket int"
        self.sightings = MergedTable(
            spark,
            f"{folder}/sightings",
            schema,
            "bucket",
            latest_batch_wins("url", "bucket"),
        )
        self.queue = AppendedTable(
            spark, f"{folder}/queue", "url string, bucket int", "bucket"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        seen_aggs = F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias(
            "last_seen"
        )
        urls_df = (
            extract_distinct_data_urls(stream_df)
            .groupBy("url")
            .agg(*seen_aggs, count("*").alias("pages"))
        )
        # Bucket by parent directory so that a page touches one bucket instead of all of them.
        return self.with_bucket(urls_df, regexp_extract("url", "(?s).*/", 0))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.queue.append_new(batch_id, batch_df.select("url", "bucket"), "url")
        self.sightings.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.sightings.read().drop("bucket")
