"""Load tables from a data directory and prepare them as inputs for operators and jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from skyledger.operators.averages import location_means, monthly_averages
from skyledger.operators.readings import required_columns, dated_readings, raw_readings
from skyledger.schema import DEFAULT_FIELDS, Field
from skyledger.sources.downloads import successful_response_texts
from skyledger.sources.files import export_files
from skyledger.sources.tables import load_table
from skyledger.workspace import new_scratch_path


def load_rows(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[Field] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Load the observations, selecting only the columns required for readings of ``fields`` and those in ``keep``."""
    return load_table(
        spark,
        data_dir,
        "observations",
        list(dict.fromkeys(required_columns(fields, *keep))),
    )


def load_readings(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[Field] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Load readings with a valid DATE, parsing ``fields`` as numbers and passing through the ``keep`` columns."""
    return dated_readings(load_rows(spark, data_dir, fields, keep), fields, keep)


def load_raw_readings(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = ()
) -> DataFrame:
    """Load all readings, including those with an invalid DATE, with ``fields`` as raw strings."""
    return raw_readings(load_rows(spark, data_dir, fields), fields)


def load_monthly(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = DEFAULT_FIELDS
) -> DataFrame:
    """Load the observations and compute monthly averages per location."""
    return monthly_averages(load_readings(spark, data_dir, fields), fields)


def load_means(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = DEFAULT_FIELDS
) -> DataFrame:
    """Load the observations and compute long-run means per location."""
    return location_means(load_monthly(spark, data_dir, fields), fields)


def export_station_files_to_temp_dir(spark: SparkSession, data_dir: str) -> str:
    """Export successfully downloaded station files, unchanged, to a scratch directory and return its path."""
    temp_dir = new_scratch_path(spark, "station-files")
    files = successful_response_texts(load_table(spark, data_dir, "station_files"))
    export_files(
        files.selectExpr("sha2(url, 256) || '.csv' AS name", "text AS content"),
        temp_dir,
    )
    return temp_dir


def export_archives_to_temp_dir(archives: DataFrame) -> str:
    """Export archives, unchanged, to a scratch directory as ``<archive_id>.zip`` and return the directory path."""
    temp_dir = new_scratch_path(archives.sparkSession, "archives")
    export_files(
        archives.selectExpr("archive_id || '.zip' AS name", "content"), temp_dir
    )
    return temp_dir


def extract_archive_id(path_column: str) -> Column:
    """Extract the archive_id from the path of a file written by :func:`export_archives_to_temp_dir`."""
    return (
        regexp_extract(path_column, r"/(-?[0-9]+)\.zip\z", 1)
        .cast("bigint")
        .alias("archive_id")
    )
