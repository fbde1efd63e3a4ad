"""Command-line interface. Each subcommand is a function whose parameters define its options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.operators.requests import (
    DEFAULT_ARCHIVE_PATH,
    DEFAULT_NUM_FILES,
    DEFAULT_YEAR,
)
from skyledger.plans import acquisition, analysis, ingestion
from skyledger.plans.yearly_maps import listing_to_heatmap
from skyledger.queries.catalog import QUERIES
from skyledger.schema import DEFAULT_KEYWORDS, select_fields
from skyledger.session import build_session
from skyledger.sources.downloads import DEFAULT_CONNECTIONS, network_fetcher
from skyledger.sources.station_csv import read_station_folder, filter_valid_rows
from skyledger.streaming.archives import ArchiveIngest, WatchedRuns
from skyledger.streaming.landings import watch_archives

# Public base URL of the Local Climatological Data station files, with one directory per year.
DEFAULT_URL = "https://www.ncei.noaa.gov/data/local-climatological-data/access/"

OPTIONS = {
    "url": {
        "default": DEFAULT_URL,
        "help": "the site's base folder, which holds one folder per year",
    },
    "year": {"type": int, "default": DEFAULT_YEAR, "help": "the year to draw from"},
    "years": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "the years to fetch",
    },
    "num_files": {
        "type": int,
        "default": DEFAULT_NUM_FILES,
        "help": "how many station files to draw",
    },
    "seed": {"type": int, "default": 0, "help": "the same seed draws the same files"},
    "connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "how many downloads run at a time",
    },
    "archive_dir": {"required": True, "help": "the folder of ZIP archives"},
    "archive_path": {
        "default": DEFAULT_ARCHIVE_PATH,
        "help": "a ZIP archive, or a folder or glob of them",
    },
    "csv_dir": {"required": True, "help": "a folder or glob of station CSV files"},
    "run_dirs": {
        "nargs": "+",
        "required": True,
        "help": "the folders in which runs saved their averages text",
    },
    "output_dir": {"required": True, "help": "the folder for the job's outputs"},
    "req_fields": {
        "default": DEFAULT_KEYWORDS,
        "help": "comma-separated keywords that select hourly fields",
    },
    "lands": {"help": "a Parquet table of land outlines to draw the maps on"},
    "strict": {
        "action": "store_true",
        "help": "fail on an invalid DATE instead of skipping the reading",
    },
    "refetch": {
        "action": "store_true",
        "help": "look for new files even if the archives are complete",
    },
    "seconds": {
        "type": int,
        "default": 60,
        "help": "how often to look for new archives",
    },
    "once": {"action": "store_true", "help": "process what is there, and stop"},
    "name": {
        "required": True,
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "see the command 'list'",
    },
    "data_dir": {"required": True, "help": "the folder that holds the Parquet tables"},
    "save_as": {
        "help": "a new Parquet table for the result; without it the first rows are shown"
    },
}


def acquire(
    spark: SparkSession,
    url: str,
    year: int,
    num_files: int,
    archive_dir: str,
    seed: int,
    connections: int,
) -> None:
    """Download a sample of a year's station files and publish them as a ZIP archive."""
    files = acquisition.acquire_site_archive(
        spark, url, archive_dir, year, num_files, seed, network_fetcher(connections)
    )
    files.select("archive", "url", "stored").show(truncate=False)


def analyze(
    spark: SparkSession,
    archive_path: str,
    req_fields: str,
    output_dir: str,
    lands: str | None,
    strict: bool,
) -> None:
    """Process ZIP archives into readings per location, monthly averages, map layers and heatmaps."""
    points = analysis.analyze_archives(
        spark, archive_path, output_dir, req_fields, strict
    )
    analysis.write_heatmaps(
        points,
        select_fields(req_fields),
        spark.read.parquet(lands) if lands else None,
        output_dir,
    )


def yearly_maps(
    spark: SparkSession,
    url: str,
    years: list[int],
    req_fields: str,
    output_dir: str,
    refetch: bool,
    connections: int,
) -> None:
    """Download and archive all station files for the given years, and map each year. Resumes interrupted runs."""
    pages = acquisition.fetch_listings(spark, url, years, network_fetcher(connections))
    listing_to_heatmap(
        pages, network_fetcher(connections), output_dir, req_fields, refetch
    )


def backfill(
    spark: SparkSession, url: str, years: list[int], output_dir: str, connections: int
) -> None:
    """Download missing station files for the given years and record the outcomes in a ledger."""
    pages = acquisition.fetch_listings(spark, url, years, network_fetcher(connections))
    ledger = acquisition.backfill_downloads(
        pages, network_fetcher(connections), output_dir
    )
    ledger.groupBy("outcome").count().show()


def export_readings(
    spark: SparkSession, csv_dir: str, req_fields: str, output_dir: str
) -> None:
    """Write one text line of raw readings per location from station files."""
    analysis.export_location_readings(spark, csv_dir, output_dir, req_fields)


def export_averages(
    spark: SparkSession, csv_dir: str, req_fields: str, output_dir: str, strict: bool
) -> None:
    """Write one text line of monthly averages per location from station files."""
    analysis.export_monthly_series(spark, csv_dir, output_dir, req_fields, strict)


def map_averages(
    spark: SparkSession, run_dirs: list[str], req_fields: str, output_dir: str
) -> None:
    """Build map layers from the averages exported as text by previous runs."""
    analysis.map_saved_averages(
        analysis.collect_saved_averages(spark, run_dirs), output_dir, req_fields
    )


def load_store(spark: SparkSession, csv_dir: str, output_dir: str) -> None:
    """Convert station files into a typed Parquet table partitioned by year."""
    raw_df = read_station_folder(
        spark, csv_dir, ingestion.STORE_COLUMNS
    ).withColumnRenamed("file", "url")
    ingestion.load_observation_store(raw_df, output_dir)


def bundle(spark: SparkSession, csv_dir: str, output_dir: str) -> None:
    """Republish station files as compressed CSV bundles and ZIP shards, one folder per year."""
    ingestion.write_year_bundles(
        filter_valid_rows(read_station_folder(spark, csv_dir)),
        output_dir,
        zip_shards=True,
    )


def watch(
    spark: SparkSession, archive_dir: str, output_dir: str, seconds: int, once: bool
) -> None:
    """Watch a folder for new archives and append their readings to a table exactly once."""
    watch_archives(
        ArchiveIngest(spark, output_dir), archive_dir, None if once else seconds
    )


def watch_maps(
    spark: SparkSession,
    archive_path: str,
    req_fields: str,
    output_dir: str,
    seconds: int,
    once: bool,
) -> None:
    """Watch for new or overwritten archives and regenerate their exported readings, averages and map layers."""
    watch_archives(
        WatchedRuns(spark, output_dir, select_fields(req_fields)),
        archive_path,
        None if once else seconds,
    )


def query(spark: SparkSession, name: str, data_dir: str, save_as: str | None) -> None:
    """Run a predefined query on a folder of tables."""
    result = QUERIES[name].run(spark, data_dir)
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show()


COMMANDS = (
    acquire,
    analyze,
    yearly_maps,
    backfill,
    export_readings,
    export_averages,
    map_averages,
    load_store,
    bundle,
    watch,
    watch_maps,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Acquire, check, average and map weather data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        command_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(_build_parser().parse_args(argv))
    if command := options.pop("command"):
        command(build_session(), **options)
    else:
        for name, query_spec in QUERIES.items():
            print(f"{name:32}{query_spec.summary}")
