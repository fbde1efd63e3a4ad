"""Queries over landed ZIP archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import members
from skyledger.operators.averages import monthly_averages_by_source
from skyledger.operators.readings import required_columns, dated_readings
from skyledger.plans import analysis, ingestion, recovery
from skyledger.queries.inputs import export_archives_to_temp_dir, extract_archive_id
from skyledger.schema import DEFAULT_FIELDS, LOCATION
from skyledger.sources import archives, station_csv
from skyledger.sources.downloads import successful_response_texts
from skyledger.sources.tables import load_table
from skyledger.workspace import new_scratch_path


def _current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    current = archives.read_current(
        load_table(spark, data_dir, "year_archives"), archives.list_members
    )
    return current.rows.filter(archives.is_station_member())


def read_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all archives to a directory, unpack them, and audit every member and line."""
    audit = ingestion.audit_archives(
        spark, export_archives_to_temp_dir(load_table(spark, data_dir, "year_archives"))
    )
    return audit.select(extract_archive_id("archive"), "*").drop("archive")


def analyze_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archives that have not been superseded, run the full analysis, and return the heatmap points."""
    landed = load_table(spark, data_dir, "year_archives")
    archive_dir = export_archives_to_temp_dir(
        landed.join(archives.replaced_archives(landed), "archive_id", "anti")
    )
    return analysis.analyze_archives(
        spark, archive_dir, new_scratch_path(spark, "analysis")
    ).drop("title", "layer")


def union_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly averages over standalone and archived station files combined, with each source's contribution."""
    columns = required_columns(DEFAULT_FIELDS)
    lines = {
        "from_files": station_csv.parse_files(
            successful_response_texts(load_table(spark, data_dir, "station_files")),
            columns,
        ),
        "from_archives": archives.current_lines(
            load_table(spark, data_dir, "year_archives"), columns
        ).rows,
    }
    sources = {
        name: dated_readings(station_csv.filter_valid_rows(df), DEFAULT_FIELDS)
        for name, df in lines.items()
    }
    return monthly_averages_by_source(sources, DEFAULT_FIELDS)


def duplicate_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station files in the current archives, which would be double-counted in the averages."""
    return members.duplicate_members(_current_members(spark, data_dir))


def archive_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archived station file is up to date or has since changed at the source."""
    return members.member_freshness(
        _current_members(spark, data_dir), load_table(spark, data_dir, "station_files")
    )


def recover_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from downloaded and archived files with a non-standard schema or a missing header."""
    downloaded = successful_response_texts(load_table(spark, data_dir, "station_files"))
    standalone = downloaded.selectExpr("'file'", "url", "''", "bigint(NULL)", "text")

    def read_rejected_members(df: DataFrame) -> DataFrame:
        return recovery.filter_rejected_files(
            archives.station_texts(archives.unpack(df), "archive_id", "path", "member")
        )

    archived = archives.read_current(
        load_table(spark, data_dir, "year_archives"), read_rejected_members
    ).rows
    files = standalone.union(
        archived.selectExpr("'archive'", "path", "member", "skipped_lines", "text")
    )
    files = files.toDF("origin", "file", "member", "skipped_lines", "text")
    recovered = recovery.recover_files(files, new_scratch_path(spark, "recovered"))
    lineage_columns = ["origin", "file", "member", "position", "repair"]
    return (
        dated_readings(recovered, DEFAULT_FIELDS, lineage_columns)
        .select(
            *lineage_columns,
            "station",
            "ts",
            *LOCATION,
            *(field.name for field in DEFAULT_FIELDS),
        )
        .withColumnRenamed("file", "source")
    )
