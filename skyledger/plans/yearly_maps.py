"""End-to-end ingestion and analysis: download the listed files, archive them by year and build yearly heatmaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    floor,
    format_string,
    pmod,
    regexp_extract,
    xxhash64,
)

from skyledger.operators import averages, layers, listings
from skyledger.operators.readings import required_columns, dated_readings
from skyledger.schema import DEFAULT_KEYWORDS, LOCATION, Field, select_fields
from skyledger.sources import archives, station_csv
from skyledger.sources.archive_writer import write_archives
from skyledger.sources.bundles import filter_years
from skyledger.sources.downloads import DownloadStore, Fetcher
from skyledger.sources.files import read_marker, write_marker
from skyledger.workspace import materialize, run_concurrently, write_table

# Target uncompressed size of each shard of a yearly archive.
SHARD_BYTES = 32 * 2**20


def listing_to_heatmap(
    pages: DataFrame,
    fetcher: Fetcher,
    output_dir: str,
    req_fields: str = DEFAULT_KEYWORDS,
    refetch: bool = False,
) -> DataFrame:
    """Archive every listed file by year, build each year's heatmap from its archives, and return the layer points.

    Writes ``downloads`` (with a ledger that also records dead links), ``archives`` and ``layers`` under ``output_dir``.
    Downloading is skipped if an earlier run finished archiving the same listed files, unless ``refetch`` is set.
    Either way, only files not yet stored are downloaded, and heatmaps are built only for the currently listed years.
    """
    spark = pages.sparkSession
    fields = select_fields(req_fields)
    pages = materialize(listings.get_latest_pages(pages))
    marker_path = f"{output_dir}/archives/_STATE"
    digests_df = (
        _distinct_listed_files(pages)
        .groupBy("year")
        .agg(count("*"), bit_xor(xxhash64("url")))
    )
    digests = sorted(map(tuple, digests_df.collect()))
    if refetch or read_marker(spark, marker_path) != f"published {digests}":
        write_marker(spark, marker_path, "publishing")
        publish_year_archives(pages, fetcher, output_dir)
        write_marker(spark, marker_path, f"published {digests}")
    years = [year for year, _, _ in digests]
    points = layers.with_layer_names(
        map_year_archives(spark, f"{output_dir}/archives", fields, years)
    )
    return write_table(points, f"{output_dir}/layers", "year")


def _distinct_listed_files(pages: DataFrame) -> DataFrame:
    return (
        listings.extract_distinct_data_urls(listings.get_latest_pages(pages))
        .select("year", "url")
        .distinct()
    )


def publish_year_archives(
    pages: DataFrame, fetcher: Fetcher, output_dir: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Download the files listed on the latest pages and publish them as ``archives/year=<year>/part-<n>.zip``."""
    spark = pages.sparkSession
    archive_dir = f"{output_dir}/archives"
    listed_files = materialize(_distinct_listed_files(pages))
    store = DownloadStore(spark, f"{output_dir}/downloads")
    store.download(listed_files, fetcher)

    stored = listed_files.join(store.bodies().select("url", "size_bytes"), "url")
    shard_counts = stored.groupBy("year").agg(
        (floor(F.sum("size_bytes") / shard_bytes) + 1).alias("shards")
    )
    archive = format_string(
        "year=%d/part-%05d.zip", "year", pmod(xxhash64("url"), "shards")
    ).alias("archive")
    manifest, _ = run_concurrently(
        spark,
        lambda: materialize(
            stored.join(shard_counts, "year").select("year", "url", archive)
        ),
        store.write_ledger,
    )
    # Writing the manifest overwrites each year's partition, which removes stale shards from earlier runs.
    manifest.write.option("partitionOverwriteMode", "dynamic").parquet(
        archive_dir, "overwrite", "year"
    )
    write_archives(manifest.join(store.bodies(), "url"), archive_dir)


def map_year_archives(
    spark: SparkSession,
    folder: str,
    fields: Sequence[Field],
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build heatmap points from the published archives for ``years`` (default: all), scaling each year separately."""
    year = regexp_extract("archive", r"/year=(-?[0-9]+)/[^/]+\z", 1).cast("int")
    members = archives.unpack(
        filter_years(
            archives.find_archives(spark, folder).withColumn("year", year), years
        )
    )
    rows = station_csv.filter_valid_rows(
        station_csv.parse_files(
            archives.station_texts(members, "year"), required_columns(fields)
        )
    )
    monthly = averages.monthly_averages(
        dated_readings(rows, fields, keep=["year"]), fields, ["year", *LOCATION]
    )
    return layers.heatmap_from_monthly_averages(materialize(monthly), fields, ["year"])
