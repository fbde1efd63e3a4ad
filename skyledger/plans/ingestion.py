"""Jobs that validate raw station files and store their readings for downstream use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, substring, when

from skyledger.functions.cells import number, text
from skyledger.functions.clock import is_observation_time
from skyledger.operators.readings import (
    required_columns,
    dated_readings,
    drop_header_rows,
    is_header_row,
)
from skyledger.schema import HOURLY_FIELDS
from skyledger.sources import archives, bundles, station_csv
from skyledger.sources.downloads import is_successful_response
from skyledger.sources.station_csv import LINE_FAULTS
from skyledger.workspace import materialize, run_concurrently, write_table

INVALID_DATE = "invalid_date"
STORE_COLUMNS = required_columns(HOURLY_FIELDS, "ELEVATION", "NAME", "REPORT_TYPE")


def _has_invalid_date() -> Column:
    return col("fault").isNull() & ~is_header_row() & ~is_observation_time("DATE")


def validate_station_files(responses: DataFrame, output_dir: str) -> DataFrame:
    """Return a status for each response (url, http_status, content) and, if accepted, its line counts by category.

    Malformed lines are written to ``bad_lines`` with their URL, line number and reason.
    """
    files = responses.select(
        "url",
        when(~is_successful_response(), "not_served").alias("fault"),
        col("content").alias("text"),
    )
    fault = col("fault")
    line_category = (
        when(fault.isin(*LINE_FAULTS), "bad_lines")
        .when(fault.isNotNull(), "rejected")
        .when(is_header_row(), "header_rows")
        .when(is_observation_time("DATE"), "dated_readings")
        .otherwise("bad_dates")
    )
    # Well-formed lines are aggregated to counts, so this holds only a few rows per file plus the malformed lines.
    line_counts = materialize(
        station_csv.parse_files(files, ["DATE", "LATITUDE"])
        .withColumns(
            {
                "kind": line_category,
                "line_number": when(fault.isNotNull(), col("line_number")),
            }
        )
        .groupBy("url", "kind", "fault", "line_number", "line")
        .count()
    )
    bad_lines = station_csv.select_quarantine_rows(
        line_counts.filter(col("kind") == "bad_lines"), "url", "line_number"
    )
    write_table(bad_lines, f"{output_dir}/bad_lines")

    rejection_reason = F.max(when(col("kind") == "rejected", fault))

    def count_lines(category: str, num_excluded: int = 0) -> Column:
        total = F.sum(when(col("kind") == category, col("count")).otherwise(0))
        return when(rejection_reason.isNull(), total - num_excluded).alias(category)

    return line_counts.groupBy("url").agg(
        coalesce(rejection_reason, lit("accepted")).alias("status"),
        count_lines("bad_lines"),
        count_lines("header_rows", num_excluded=1),
        count_lines("bad_dates"),
        count_lines("dated_readings"),
    )


def audit_archives(spark: SparkSession, archive_path: str) -> DataFrame:
    """Report status, size, reading count and bad line count per member of the ZIPs at a file path, directory or glob.

    The status is 'read', 'bad_header' or, for members that are not station files, 'ignored'. An unreadable archive
    produces a single row with that fault as its status and an empty member name.
    """
    members = archives.unpack(archives.find_archives(spark, archive_path))
    fault = col("fault")
    files = members.filter(col("member").isNotNull() | fault.isNotNull()).select(
        "archive",
        text("member").alias("member"),
        "size_bytes",
        coalesce(fault, when(col("text").isNull(), "ignored")).alias("fault"),
        "skipped_lines",
        "text",
    )
    status = (
        when(fault.isNull() | fault.isin(*LINE_FAULTS), "read")
        .when(fault == station_csv.EMPTY, station_csv.BAD_HEADER)
        .otherwise(fault)
    )
    was_read = col("status") == "read"
    return (
        station_csv.parse_files(files, ["LATITUDE"])
        .withColumn("status", status)
        .groupBy("archive", "member", "status", "size_bytes")
        .agg(
            when(was_read, count_if(fault.isNull() & ~is_header_row())).alias(
                "readings"
            ),
            when(was_read, count(fault)).alias("bad_lines"),
        )
    )


def load_observation_store(lines: DataFrame, store_dir: str) -> DataFrame:
    """Load station files into the typed ``readings`` table, partitioned by year, and return it.

    ``lines`` holds the parsed lines, with ``url`` and the :data:`STORE_COLUMNS`. The table has the dated readings
    columns, so operators can use it directly. Rejected files, malformed lines and readings with an invalid DATE go to
    ``quarantine``. Reloading overwrites both tables.
    """
    lines = materialize(lines)
    metadata_cols = [
        "url",
        text("NAME").alias("name"),
        number("ELEVATION").alias("elevation"),
        text("REPORT_TYPE").alias("report_type"),
    ]
    readings = dated_readings(
        station_csv.filter_valid_rows(lines), HOURLY_FIELDS, metadata_cols
    ).withColumn("year", F.year("day"))
    fault = when(_has_invalid_date(), INVALID_DATE).otherwise(col("fault"))
    flagged = lines.withColumns({"fault": fault, "line": coalesce("line", "DATE")})
    return run_concurrently(
        lines.sparkSession,
        lambda: write_table(readings, f"{store_dir}/readings", "year"),
        lambda: write_table(
            station_csv.select_quarantine_rows(flagged, "url", "line_number"),
            f"{store_dir}/quarantine",
        ),
    )[0]


def read_observation_store(
    spark: SparkSession, store_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read the stored readings for ``years``, or all years by default. Only the requested partitions are scanned."""
    table_path = f"{store_dir}/readings"
    paths = (
        [table_path]
        if years is None
        else [f"{table_path}/year={year:d}" for year in years]
    )
    return spark.read.option("basePath", table_path).parquet(*paths)


def write_year_bundles(
    rows: DataFrame, output_dir: str, zip_shards: bool = False
) -> DataFrame:
    """Write the dated readings in ``rows`` to ``bundles``, and return the full contents of the updated bundles.

    Only the years present in ``rows`` are overwritten. With ``zip_shards``, they are also published as ZIP files under
    ``zip``. Readings with an invalid DATE cannot be assigned a year and are written to ``undated``.
    """
    spark = rows.sparkSession
    readings = drop_header_rows(rows)
    bundles_dir = f"{output_dir}/bundles"
    dated = readings.filter(is_observation_time("DATE")).withColumn(
        "year", substring("DATE", 1, 4).cast("int")
    )
    run_concurrently(
        spark,
        lambda: bundles.write_bundles(dated, bundles_dir),
        lambda: readings.filter(~is_observation_time("DATE")).write.parquet(
            f"{output_dir}/undated", "overwrite"
        ),
    )
    if zip_shards:
        years = [row.year for row in dated.select("year").distinct().collect()]
        bundles.write_zip_shards(spark, bundles_dir, f"{output_dir}/zip", years)
    return bundles.read_bundles(spark, bundles_dir)
