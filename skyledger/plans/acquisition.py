"""Jobs that fetch station files from the download sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    localtimestamp,
    make_valid_utf8,
    posexplode_outer,
    size,
    xxhash64,
)

from skyledger.functions.links import url_file_name
from skyledger.operators import listings, requests
from skyledger.operators.requests import ALLOWED_YEARS, DEFAULT_NUM_FILES, DEFAULT_YEAR
from skyledger.operators.sampling import sample_url_array
from skyledger.sources.archive_writer import short_digest, write_archives
from skyledger.sources.downloads import OK, DownloadStore, Fetcher, network_fetcher
from skyledger.workspace import (
    materialize,
    run_concurrently,
    new_scratch_path,
    write_table,
)


def fetch_listings(
    spark: SparkSession, url: str, years: Sequence[int], fetcher: Fetcher
) -> DataFrame:
    """Lazily fetch the index pages of a site's year directories. Failed fetches have null html."""
    year_urls = [(f"{url.rstrip('/')}/{year}/", year) for year in set(years)]
    folders = spark.createDataFrame(year_urls, "url string, year int")
    return folders.join(fetcher(folders.select("url")), "url").select(
        xxhash64("url", localtimestamp()).alias("page_id"),
        col("url").alias("page_url"),
        "year",
        localtimestamp().alias("fetched_at"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )


def acquire_site_archive(
    spark: SparkSession,
    url: str,
    archive_dir: str,
    year: int = DEFAULT_YEAR,
    num_files: int = DEFAULT_NUM_FILES,
    seed: int = 0,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Fetch one site's listing for ``year``, and publish a sample of its files as ``<archive_dir>/<year>.zip``.

    Raises ``ValueError`` if the site lists fewer than ``num_files`` files. See :func:`acquire_year_archives`.
    """
    fetcher = fetcher or network_fetcher()
    pages = fetch_listings(spark, url, [year], fetcher)
    files = acquire_year_archives(
        pages, fetcher, archive_dir, year, num_files, seed, folder_per_site=False
    )
    if num_files and files.isEmpty():
        raise ValueError(
            f"{url} did not answer, or lists fewer than {num_files} files for {year}"
        )
    return files


def acquire_year_archives(
    pages: DataFrame,
    fetcher: Fetcher,
    archive_dir: str,
    year: int = DEFAULT_YEAR,
    num_files: int = DEFAULT_NUM_FILES,
    seed: int = 0,
    folder_per_site: bool = True,
) -> DataFrame:
    """For each site that lists ``year``, sample ``num_files`` files, download them and publish them as a ZIP.

    A site's archive is ``<archive_dir>/<digest of its page URL>/<year>.zip``. Sites with too few files and failed
    downloads do not fail the job; they are reported under ``<archive_dir>/reports``. Returns one row per sampled file.
    """
    spark = pages.sparkSession
    archive_name = f"{year:d}.zip"
    reports_dir = f"{archive_dir}/reports/{year}"
    latest_pages = listings.with_listed_urls(
        listings.get_latest_pages(pages).filter(col("year") == year)
    )
    sampled_urls = sample_url_array("urls", num_files, seed).alias("chosen")
    site_samples = materialize(
        latest_pages.select("page_url", size("urls").alias("listed"), sampled_urls)
    )
    has_enough_files = col("listed") >= num_files
    site_folder = short_digest("page_url") if folder_per_site else lit(None)
    # The outer explode keeps a row for a site with an empty sample, so it still produces an empty archive.
    sampled_files = site_samples.filter(has_enough_files).select(
        "page_url",
        concat_ws("/", site_folder, lit(archive_name)).alias("archive"),
        posexplode_outer("chosen").alias("index", "url"),
    )
    files_to_download = sampled_files.filter(col("url").isNotNull())

    store = DownloadStore(spark, new_scratch_path(spark, "downloads"))
    store.download(files_to_download, fetcher)
    contents = files_to_download.join(store.bodies(), "url").unionByName(
        sampled_files.select("archive"), allowMissingColumns=True
    )
    members, _, _ = run_concurrently(
        spark,
        lambda: write_archives(contents, archive_dir),
        lambda: write_table(
            site_samples.filter(~has_enough_files).select("page_url", "listed"),
            f"{reports_dir}/too_few_files",
        ),
        lambda: write_table(
            store.outcomes().filter(col("outcome") != OK),
            f"{reports_dir}/failed_downloads",
        ),
    )
    files = files_to_download.join(members, ["archive", "url"], "left").select(
        "page_url",
        (col("index") + 1).alias("draw"),
        lit(archive_name).alias("archive_name"),
        "url",
        url_file_name("url").alias("file_name"),
        col("member").isNotNull().alias("stored"),
        "size_bytes",
        "archive",
        "member",
    )
    return write_table(files, f"{reports_dir}/files")


def backfill_downloads(pages: DataFrame, fetcher: Fetcher, folder: str) -> DataFrame:
    """Download every file ever listed on any page into ``folder``, and return the download ledger with file names.

    Safe to rerun after an interruption or when new pages arrive: only files that are not yet stored are fetched.
    """
    store = DownloadStore(pages.sparkSession, folder)
    store.download(
        listings.extract_distinct_data_urls(pages.select("page_url", "html")), fetcher
    )
    return store.write_ledger().withColumn("file_name", url_file_name("url"))


def build_file_manifest(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the currently listed files to the ``manifest`` table, partitioned by year, and return it."""
    return write_table(listings.file_manifest(pages), f"{output_dir}/manifest", "year")


def plan_fetch_requests(
    fetch_requests: DataFrame,
    pages: DataFrame,
    output_dir: str,
    seed: int = 0,
    years: tuple[int, int] = ALLOWED_YEARS,
) -> DataFrame:
    """Validate requests against the listings, write valid requests' samples to ``manifest``, and report on all."""
    folder_listings = materialize(requests.folder_listings(pages))
    validated = requests.validate_fetch_requests(fetch_requests, folder_listings, years)
    manifest = write_table(
        requests.sample_requested_files(validated, folder_listings, seed),
        f"{output_dir}/manifest",
    )
    sample_counts = manifest.groupBy("request_id").agg(count("*").alias("drawn"))
    return (
        validated.drop("folder")
        .join(sample_counts, "request_id", "left")
        .fillna({"drawn": 0})
    )
