"""Batch processing of user requests: defaults, field selection, directory listings and archive matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from skyledger.functions.clock import to_epoch_seconds
from skyledger.functions.labels import (
    field_label,
    layer_title,
    plot_name,
    selected_columns,
)
from skyledger.functions.links import strip_trailing_slashes
from skyledger.operators.listings import get_latest_pages, with_listed_urls
from skyledger.operators.sampling import sample_indexes

# Defaults for omitted request parameters, and the allowed year range.
DEFAULT_YEAR = 2002
DEFAULT_NUM_FILES = 2
DEFAULT_ARCHIVE_PATH = "/tmp/archives/2004.zip"
ALLOWED_YEARS = (1901, 2024)


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null year, num_files and archive_path values with their defaults."""
    defaults = {
        "year": DEFAULT_YEAR,
        "num_files": DEFAULT_NUM_FILES,
        "archive_path": DEFAULT_ARCHIVE_PATH,
    }
    return requests.fillna(
        {name: value for name, value in defaults.items() if name in requests.columns}
    )


def requested_fields(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per request and field matching its keywords, in file order, or a null field if none match."""
    selected = requests.select(
        "request_id",
        *passthrough_cols,
        posexplode_outer(selected_columns("req_fields")).alias(
            "position", "column_name"
        ),
    )
    labelled = selected.withColumns(
        {"position": col("position") + 1, "field": field_label("column_name")}
    )
    return labelled.withColumns(
        {"title": layer_title("field"), "plot_name": plot_name("field")}
    )


def folder_listings(pages: DataFrame) -> DataFrame:
    """Return the ``urls`` in the latest listing of each ``folder``, ignoring trailing slashes in the page URL."""
    latest_pages = get_latest_pages(
        pages.withColumn("folder", strip_trailing_slashes("page_url")), "folder"
    )
    return with_listed_urls(latest_pages).select(
        "folder", "urls", size("urls").cast("bigint").alias("available")
    )


def validate_fetch_requests(
    requests: DataFrame,
    listings: DataFrame,
    year_range: tuple[int, int] = ALLOWED_YEARS,
) -> DataFrame:
    """Return each fetch request with its folder, available file count and status ('ok' or a rejection reason)."""
    folder = concat(strip_trailing_slashes("url"), lit("/"), col("year").cast("string"))
    status = (
        when(~col("year").between(*year_range), "bad_year")
        .when(col("num_files") < 0, "bad_count")
        .when(col("available").isNull(), "no_listing")
        .when(col("num_files") > col("available"), "too_few_files")
        .otherwise("ok")
    )
    return (
        with_defaults(requests)
        .select("request_id", "year", "num_files", folder.alias("folder"))
        .join(listings.select("folder", "available"), "folder", "left")
        .withColumn("status", status)
    )


def sample_requested_files(
    validated_requests: DataFrame, listings: DataFrame, seed: int
) -> DataFrame:
    """Sample files for each valid request, returning (request_id, url) rows.

    Sampling indices and joining on them avoids replicating a popular site's full URL list for every request.
    """
    sampled_indices = validated_requests.filter(
        (col("status") == "ok") & (col("num_files") > 0)
    ).select(
        "request_id",
        "folder",
        explode(sample_indexes("request_id", "num_files", "available", seed)).alias(
            "index"
        ),
    )
    entries = listings.select("folder", posexplode("urls").alias("index", "url"))
    return sampled_indices.join(entries, ["folder", "index"]).select(
        "request_id", "url"
    )


def match_archives(requests: DataFrame, landings: DataFrame) -> DataFrame:
    """Match each request to the latest archive at its path as of the request time, or else the first to land later.

    Takes (request_id, path, requested_at) and (archive_id, path, landed_at), and adds status, archive_id and
    waited_seconds to the requests. This as-of join sorts within (path, minute) partitions and forward-fills earlier
    archives from a per-minute aggregate.
    """
    versions = landings.groupBy("path", col("landed_at").alias("at")).agg(
        F.max("archive_id").alias("archive_id")
    )
    landing = struct("at", "archive_id").alias("landing")
    events = (
        requests.select("request_id", "path", col("requested_at").alias("at"))
        .unionByName(versions.select("path", "at", landing), allowMissingColumns=True)
        .withColumn("minute", floor(to_epoch_seconds("at") / 60))
    )
    path_window = Window.partitionBy("path")
    preceding_window = path_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    minute_summaries = events.groupBy("path", "minute").agg(
        F.max(F.max("landing")).over(preceding_window).alias("carried"),
        F.min(F.min("landing")).over(path_window).alias("earliest"),
    )
    latest_in_minute = F.max("landing").over(
        Window.partitionBy("path", "minute").orderBy("at")
    )
    matched = events.join(minute_summaries, ["path", "minute"]).withColumn(
        "present", coalesce(latest_in_minute, "carried")
    )
    is_ready = col("present").isNotNull()
    return matched.filter(col("request_id").isNotNull()).select(
        "request_id",
        "path",
        col("at").alias("requested_at"),
        when(is_ready, "ready")
        .when(col("earliest").isNotNull(), "waited")
        .otherwise("pending")
        .alias("status"),
        coalesce("present", "earliest")["archive_id"].alias("archive_id"),
        when(is_ready, 0)
        .otherwise((col("earliest.at") - col("at")).cast("bigint"))
        .alias("waited_seconds"),
    )
