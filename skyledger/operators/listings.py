"""Parse download site listings. A ``pages`` DataFrame has page_id, page_url, year, fetched_at and html columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from skyledger.functions.expressions import evaluate_once
from skyledger.functions.links import anchor_targets, build_data_urls, url_file_name
from skyledger.operators.skew import top_n_per_key, with_row_number
from skyledger.workspace import materialize


def get_latest_pages(pages: DataFrame, key: str = "page_url") -> DataFrame:
    """Return the latest fetch of each page, even if the response was an error page or empty."""
    return top_n_per_key(pages, [key], [desc("fetched_at"), desc("page_id")], 1).drop(
        "rank"
    )


def _with_links(pages: DataFrame) -> DataFrame:
    return pages.select("*", evaluate_once(links=anchor_targets("html"))).drop("html")


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per link, with the page's columns, the link's 1-based position and its href."""
    links = (
        _with_links(pages)
        .select("*", posexplode("links").alias("position", "href"))
        .drop("links")
    )
    return links.withColumn("position", col("position") + 1)


def extract_data_links(pages: DataFrame) -> DataFrame:
    """Return one row per data file link, with the page's columns and the file's url. Duplicate links are preserved."""
    return (
        _with_links(pages)
        .withColumn("url", explode(build_data_urls("page_url", "links")))
        .drop("links")
    )


def with_listed_urls(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``links`` and ``urls``, the page's distinct data URLs in ascending order."""
    return _with_links(pages).withColumn(
        "urls", sort_array(array_distinct(build_data_urls("page_url", "links")))
    )


def extract_distinct_data_urls(pages: DataFrame) -> DataFrame:
    """Return one row per page and data URL, with the page's columns and the url. Deduplicates without a shuffle."""
    distinct_urls = array_distinct(build_data_urls("page_url", "links"))
    return _with_links(pages).withColumn("url", explode(distinct_urls)).drop("links")


def file_manifest(pages: DataFrame) -> DataFrame:
    """List the data files in the latest fetch of each page, with their file names and link counts."""
    return (
        extract_data_links(get_latest_pages(pages))
        .groupBy("page_url", "url", "year")
        .agg(count("*").cast("int").alias("times_listed"))
        .select(
            "page_url",
            "url",
            "year",
            url_file_name("url").alias("file_name"),
            "times_listed",
        )
    )


def listing_changes(pages: DataFrame) -> DataFrame:
    """Return the data URLs added or removed in each fetch of a page. Fetches with no links are skipped as failures."""
    listings = (
        with_listed_urls(pages)
        .filter(size("links") > 0)
        .select("page_url", "page_id", "fetched_at", "urls")
    )
    fetches = with_row_number(
        materialize(listings), ["page_url"], ["fetched_at", "page_id"], "fetch"
    )
    previous_fetches = fetches.select(
        "page_url",
        (col("fetch") + 1).alias("fetch"),
        col("page_id").alias("previous_page_id"),
        col("urls").alias("previous_urls"),
    )
    added = array_except("urls", "previous_urls")
    removed = array_except("previous_urls", "urls")
    changes = create_map(lit("added"), added, lit("removed"), removed)
    return (
        fetches.join(previous_fetches, ["page_url", "fetch"])
        .select(
            "page_id",
            "fetched_at",
            "previous_page_id",
            explode(changes).alias("change", "changed"),
        )
        .select(
            "page_id",
            explode("changed").alias("url"),
            "change",
            "fetched_at",
            "previous_page_id",
        )
    )
