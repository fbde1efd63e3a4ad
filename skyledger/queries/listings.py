"""Queries that parse listing pages and download the listed files. The station_files table simulates the network."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from skyledger.functions import links
from skyledger.operators import listings, sampling
from skyledger.operators.requests import DEFAULT_YEAR
from skyledger.plans import acquisition, yearly_maps
from skyledger.schema import LOCATION
from skyledger.sources.bundles import filter_years
from skyledger.sources.downloads import Fetcher, table_fetcher
from skyledger.sources.tables import load_table, scan_table
from skyledger.workspace import materialize, new_scratch_path

_VALUE = r"""(?:"[^"]*"|''[^'']*''|[^\s>]*)"""

LINKS = rf"""
anchors AS (
    SELECT *, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'g'),
        '(?is)<a(?:\s+[^\s=>]+(?:\s*=\s*{_VALUE})?)*?\s+href\s*=\s*({_VALUE})', 1) AS targets,
        row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, page_id DESC) = 1 AS is_current
    FROM listing_pages),
links AS (
    SELECT *, array_to_string([
        CASE WHEN part SIMILAR TO '&#[xX][0-9a-fA-F]+;' THEN chr(('0x' || part[4:-2])::INT)
             WHEN part SIMILAR TO '&#[0-9]+;' THEN chr(part[3:-2]::INT)
             ELSE coalesce(MAP(['&amp;', '&lt;', '&gt;', '&quot;'], ['&', '<', '>', '"'])[part], part) END
        FOR part IN regexp_extract_all(if(target[1] IN ('"', ''''), target[2:-2], target), '&#?\w+;|&|[^&]*')
    ], '') AS href
    FROM (SELECT *, unnest(targets) AS target, generate_subscripts(targets, 1)::INT AS position FROM anchors)),
data_links AS (
    SELECT *, rtrim(page_url, '/') || '/' || ltrim(href, '/') AS url FROM links WHERE contains(href, '.csv'))"""

_OUTCOME = """CASE WHEN station_files.url IS NULL THEN 'not_found' WHEN http_status IS NULL THEN 'no_answer'
     WHEN http_status <> 200 THEN 'http_error' WHEN content IS NULL THEN 'no_body' ELSE 'ok' END"""


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listing_pages")


def _build_mirror_fetcher(spark: SparkSession, data_dir: str) -> Fetcher:
    return table_fetcher(scan_table(spark, data_dir, "station_files"))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the href of every anchor on each fetched page, in document order."""
    return listings.extract_links(
        _load_pages(spark, data_dir).select("page_id", "html")
    )


EXTRACT_LINKS_SQL = f"WITH {LINKS} SELECT page_id, position, href FROM links"


def filter_data_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of every data file link on each fetched page."""
    return listings.extract_data_links(_load_pages(spark, data_dir)).select(
        "page_id", "url"
    )


FILTER_DATA_LINKS_SQL = f"WITH {LINKS} SELECT page_id, url FROM data_links"


def url_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded file name of each URL in station_files."""
    return load_table(spark, data_dir, "station_files", ["url"]).withColumn(
        "file_name", links.url_file_name("url")
    )


URL_FILE_NAME_SQL = (
    "SELECT url, url_decode(split_part(url, '/', -1)) AS file_name FROM station_files"
)


def build_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the manifest of currently listed data files, partitioned by year."""
    return acquisition.build_file_manifest(
        _load_pages(spark, data_dir), new_scratch_path(spark, "manifest")
    )


BUILD_FILE_MANIFEST_SQL = f"""
WITH {LINKS}
SELECT page_url, url, year, url_decode(split_part(url, '/', -1)) AS file_name, count(*)::INT AS times_listed
FROM data_links WHERE is_current GROUP BY ALL
"""


def filter_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the full manifest and read back one year using partition pruning."""
    return filter_years(build_file_manifest(spark, data_dir), [year])


FILTER_YEAR_SQL = (
    f"SELECT * FROM ({BUILD_FILE_MANIFEST_SQL}) WHERE year = {DEFAULT_YEAR}"
)


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every currently listed file and return its download outcome and size."""
    urls = materialize(
        listings.file_manifest(_load_pages(spark, data_dir)).select("url").distinct()
    )
    responses = _build_mirror_fetcher(spark, data_dir)(urls)
    return responses.select(
        "url",
        "outcome",
        "http_status",
        octet_length("content").cast("bigint").alias("size_bytes"),
    )


LOAD_MANIFEST_SQL = f"""
WITH {LINKS}
SELECT url, {_OUTCOME} AS outcome, http_status, if(outcome = 'ok', strlen(content), NULL) AS size_bytes
FROM (SELECT DISTINCT url FROM data_links WHERE is_current) LEFT JOIN station_files USING (url)
"""


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added or removed between consecutive fetches of each listing page."""
    return listings.listing_changes(_load_pages(spark, data_dir))


LISTING_CHANGES_SQL = f"""
WITH {LINKS},
steps AS (
    SELECT page_id AS later, fetched_at AS time,
           lag(page_id) OVER (PARTITION BY page_url ORDER BY fetched_at, page_id) AS earlier
    FROM anchors WHERE len(targets) > 0 QUALIFY earlier IS NOT NULL)
SELECT later AS page_id, url, if(min(page_id) = later, 'added', 'removed') AS change, time AS fetched_at,
       earlier AS previous_page_id
FROM steps JOIN data_links ON page_id IN (earlier, later)
GROUP BY later, url, time, earlier HAVING count(DISTINCT page_id) = 1
"""


def sample_files(
    spark: SparkSession,
    data_dir: str,
    size: int | Fraction = Fraction(1, 10),
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of each year's listed files across all sites (exactly 10% by default)."""
    return sampling.sample_files(
        listings.extract_distinct_data_urls(
            listings.get_latest_pages(_load_pages(spark, data_dir))
        ),
        size,
        seed,
    )


def acquire_year_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a ZIP of two randomly sampled station files for each site that lists the default year."""
    output_dir = new_scratch_path(spark, "acquired")
    files = acquisition.acquire_year_archives(
        _load_pages(spark, data_dir), _build_mirror_fetcher(spark, data_dir), output_dir
    )
    return files.drop("archive", "member")


def resume_download_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all files from current and historical listings and return the ledger of download outcomes."""
    output_dir = new_scratch_path(spark, "backfill")
    ledger = acquisition.backfill_downloads(
        _load_pages(spark, data_dir), _build_mirror_fetcher(spark, data_dir), output_dir
    )
    return ledger.select("url", "file_name", "outcome", "size_bytes", "sha256")


RESUME_DOWNLOAD_BACKFILL_SQL = f"""
WITH {LINKS}
SELECT url, url_decode(split_part(url, '/', -1)) AS file_name, {_OUTCOME} AS outcome,
       if(outcome = 'ok', strlen(content), NULL) AS size_bytes, if(outcome = 'ok', sha256(content), NULL) AS sha256
FROM (SELECT DISTINCT url FROM data_links) LEFT JOIN station_files USING (url)
"""


def listing_to_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all listed station files by year, then build each year's heatmaps from its archives."""
    output_dir = new_scratch_path(spark, "yearly-maps")
    points = yearly_maps.listing_to_heatmap(
        _load_pages(spark, data_dir), _build_mirror_fetcher(spark, data_dir), output_dir
    )
    return points.select("year", "field", *LOCATION, "value", "intensity")
