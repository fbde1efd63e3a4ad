"""Download files on the executors and record the outcome of every attempt.

A *fetcher* maps a DataFrame of distinct ``url`` values to rows of url, outcome, http_status and content. The outcome is
'ok', 'not_found', 'no_answer', 'http_error' or 'no_body', and only 'ok' rows have content.
"""

from __future__ import annotations

import http.client
import math
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.sources.files import make_folder
from skyledger.sources.stores import hash_bucket
from skyledger.workspace import materialize, write_table

Fetcher = Callable[[DataFrame], DataFrame]

OK = "ok"
DEFAULT_CONNECTIONS = 8

# Downloads are committed in batches of about this size, so an interruption loses at most one batch.
URLS_PER_BATCH = 1_000_000

_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "outcome": pa.string(),
        "http_status": pa.int32(),
        "content": pa.binary(),
    }
)
_ATTEMPT_SCHEMA = "url string, outcome string, http_status int, content binary, size_bytes bigint, sha256 string, at timestamp"


def is_successful_response() -> Column:
    """Return a predicate that is true for HTTP 200 responses with a body. It never evaluates to null."""
    return col("http_status").eqNullSafe(200) & col("content").isNotNull()


def successful_response_texts(responses_df: DataFrame) -> DataFrame:
    """Return the url and text of each successful response."""
    return responses_df.where(is_successful_response()).select(
        "url", col("content").alias("text")
    )


def table_fetcher(responses_df: DataFrame) -> Fetcher:
    """Create a fetcher that looks up URLs in a table of recorded responses (url, http_status, content)."""
    outcome = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != 200, "http_error")
        .when(col("content").isNull(), "no_body")
        .otherwise(OK)
    )
    body = when(is_successful_response(), col("content").cast("binary"))
    results_df = responses_df.select(
        "url", outcome.alias("outcome"), "http_status", body.alias("content")
    )

    def fetch(urls_df: DataFrame) -> DataFrame:
        # Unlike an outer join, the anti and semi joins avoid shuffling response bodies when the URL list is small.
        unmatched_df = urls_df.join(
            responses_df.select("url"), "url", "left_anti"
        ).withColumn("outcome", lit("not_found"))
        return results_df.join(urls_df, "url", "left_semi").unionByName(
            unmatched_df, allowMissingColumns=True
        )

    return fetch


def request_url(
    url: str, timeout: float, schemes: Sequence[str]
) -> tuple[str, int | None, bytes | None]:
    """Request a URL and return (outcome, status, body). Failures are returned as outcomes rather than raised."""
    try:
        if urllib.parse.urlsplit(url).scheme not in schemes:
            return "not_found", None, None
        with urllib.request.urlopen(
            urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;="), timeout=timeout
        ) as response:
            status = response.status or 200
            return (
                (OK, status, response.read())
                if status == 200
                else ("http_error", status, None)
            )
    except urllib.error.HTTPError as error:
        return "http_error", error.code, None
    except (OSError, ValueError, http.client.HTTPException) as error:
        is_missing = isinstance(getattr(error, "reason", None), FileNotFoundError)
        return "not_found" if is_missing else "no_answer", None, None


def network_fetcher(
    connections: int = DEFAULT_CONNECTIONS,
    timeout: float = 60.0,
    schemes: Sequence[str] = ("http", "https"),
) -> Fetcher:
    """Create a fetcher with up to ``connections`` concurrent requests. Allow the 'file' scheme for a mounted mirror."""

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch["url"].to_pylist():
                yield pa.record_batch(
                    [[value] for value in (url, *request_url(url, timeout, schemes))],
                    schema=_RESPONSE_SCHEMA,
                )

    return lambda urls_df: urls_df.repartition(connections, "url").mapInArrow(
        fetch_batches, from_arrow_schema(_RESPONSE_SCHEMA)
    )


class DownloadStore:
    """An append-only log of download attempts, stored in a folder.

    Each outcome shares a Parquet row with its body, so the two are written atomically, and column pruning skips the
    bodies when reading outcomes. Paths are never derived from URLs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        make_folder(spark, f"{folder}/attempts")

    def attempts(self) -> DataFrame:
        """Return all recorded download attempts."""
        return self.spark.read.schema(_ATTEMPT_SCHEMA).parquet(
            f"{self.folder}/attempts"
        )

    def bodies(self) -> DataFrame:
        """Return one row per successfully downloaded file: url, size_bytes and content."""
        return (
            self.attempts()
            .where(col("outcome") == OK)
            .select("url", "size_bytes", "content")
        )

    def download(
        self,
        urls_df: DataFrame,
        fetcher: Fetcher,
        retries: int = 1,
        per_wave: int = URLS_PER_BATCH,
    ) -> None:
        """Fetch URLs not yet downloaded in batches of about ``per_wave``, retrying failures up to ``retries`` times."""
        pending_df = urls_df.select("url").distinct()
        for _ in range(1 + retries):
            pending_df = materialize(pending_df.join(self.bodies(), "url", "left_anti"))
            num_batches = math.ceil(pending_df.count() / per_wave)
            for batch_index in range(num_batches):
                self._record(
                    fetcher(
                        pending_df.where(hash_bucket("url", num_batches) == batch_index)
                    )
                )

    def _record(self, results_df: DataFrame) -> None:
        attempts_df = results_df.withColumns(
            {
                "size_bytes": octet_length("content").cast("bigint"),
                "sha256": sha2("content", 256),
                "at": current_timestamp(),
            }
        )
        attempts_df.write.parquet(f"{self.folder}/attempts", mode="append")

    def outcomes(self) -> DataFrame:
        """Return one row per URL with its final outcome, http_status, size_bytes, sha256 and attempt count."""
        precedence = struct(col("outcome") == OK, "at")
        final_attempt = max_by(
            struct("outcome", "http_status", "size_bytes", "sha256"), precedence
        )
        outcomes_df = (
            self.attempts()
            .groupBy("url")
            .agg(final_attempt.alias("final"), count("*").alias("attempts"))
        )
        return outcomes_df.select("url", "final.*", "attempts")

    def write_ledger(self) -> DataFrame:
        """Write :meth:`outcomes` to the store's ``ledger`` table and return that table."""
        return write_table(self.outcomes(), f"{self.folder}/ledger")
