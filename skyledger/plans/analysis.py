"""Jobs that transform station files and archives into readings, monthly averages and map layers."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, size

from skyledger.operators import averages, layers, pictures
from skyledger.operators.readings import required_columns, dated_readings, raw_readings
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.schema import DEFAULT_KEYWORDS, LOCATION, Field, select_fields
from skyledger.sources import archives, result_text, station_csv
from skyledger.sources.files import export_files
from skyledger.sources.result_text import (
    ALL_ESCAPES,
    AVERAGES_TEXT,
    QUOTE_ESCAPES,
    READINGS_TEXT,
)
from skyledger.workspace import materialize, run_concurrently, write_table


def _write_readings_text(
    rows: DataFrame, fields: Sequence[Field], output_dir: str
) -> None:
    result_text.write_text(
        result_text.readings_pieces(raw_readings(rows, fields), fields),
        output_dir,
        READINGS_TEXT,
    )


def write_averages_text(
    monthly: DataFrame, fields: Sequence[Field], output_dir: str
) -> None:
    """Write monthly averages in the averages text format, one line per location."""
    fragments = result_text.averages_pieces(
        averages.monthly_series(monthly, fields), fields
    )
    result_text.write_text(fragments, output_dir, AVERAGES_TEXT)


def read_result_text(
    spark: SparkSession, output_dir: str, file_name: str, fields: Sequence[Field]
) -> DataFrame:
    """Read and validate the lines of a job's readings or averages text output."""
    return result_text.check_lines(
        result_text.read_lines(spark, output_dir, file_name), len(fields), ALL_ESCAPES
    )


def write_heatmaps(
    points: DataFrame, fields: Sequence[Field], lands: DataFrame | None, output_dir: str
) -> DataFrame:
    """Render each field's heatmap over the outlines of ``lands``, write the files to ``plots`` and return them."""
    heatmaps = materialize(pictures.draw_heatmaps(points, fields, lands))
    export_files(
        heatmaps.selectExpr("file_name AS name", "svg AS content"),
        f"{output_dir}/plots",
    )
    return heatmaps


def analyze_archives(
    spark: SparkSession,
    archive_path: str,
    output_dir: str,
    req_fields: str = DEFAULT_KEYWORDS,
    strict: bool = False,
) -> DataFrame:
    """Analyze the ZIP archives at a file path, directory or glob, and return the map layer points.

    Writes the following under ``output_dir``, overwriting any previous run's outputs:

    ``result.txt``    raw readings per location
    ``averages.txt``  monthly averages per location
    ``layers``        one titled, plot-ready layer per field
    ``quarantine``    unreadable archives, rejected members and malformed lines, each with its reason

    The archives are extracted and parsed once for all four outputs. With ``strict``, an invalid DATE fails the job.
    """
    fields = select_fields(req_fields)
    members = archives.unpack(archives.find_archives(spark, archive_path))
    files = archives.station_texts(members, "archive", "member")
    lines = materialize(station_csv.parse_files(files, required_columns(fields)))
    valid_rows = station_csv.filter_valid_rows(lines)
    monthly = materialize(
        averages.monthly_averages(
            dated_readings(valid_rows, fields, strict=strict), fields
        )
    )
    points = layers.with_layer_names(
        layers.heatmap_from_monthly_averages(monthly, fields)
    )
    return run_concurrently(
        spark,
        lambda: write_table(points, f"{output_dir}/layers", "layer"),
        lambda: _write_readings_text(valid_rows, fields, output_dir),
        lambda: write_averages_text(monthly, fields, output_dir),
        lambda: write_table(
            station_csv.select_quarantine_rows(lines, "archive", "member"),
            f"{output_dir}/quarantine",
        ),
    )[0]


def export_location_readings(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    req_fields: str = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Export raw readings from a directory of station files to ``result.txt``, and return the written lines.

    Lines of any length can be written, but Spark cannot hold a value over 2 GB, so evaluating the returned DataFrame
    fails if a line exceeds that limit.
    """
    fields = select_fields(req_fields)
    valid_rows = station_csv.filter_valid_rows(
        station_csv.read_station_folder(spark, csv_dir, required_columns(fields))
    )
    _write_readings_text(materialize(valid_rows.drop("file")), fields, output_dir)
    return read_result_text(spark, output_dir, READINGS_TEXT, fields).select(
        *LOCATION,
        size(result_text.vector_texts()).cast("bigint").alias("readings"),
        "line",
    )


def export_monthly_series(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    req_fields: str = DEFAULT_KEYWORDS,
    strict: bool = False,
) -> DataFrame:
    """Write the monthly averages of a folder of station files as ``averages.txt``, and return its vectors as written.

    With ``strict``, an invalid DATE fails the job.
    """
    fields = select_fields(req_fields)
    valid_rows = station_csv.filter_valid_rows(
        station_csv.read_station_folder(spark, csv_dir, required_columns(fields))
    )
    monthly = averages.monthly_averages(
        dated_readings(valid_rows, fields, strict=strict), fields
    )
    write_averages_text(monthly, fields, output_dir)
    return result_text.read_vectors(
        read_result_text(spark, output_dir, AVERAGES_TEXT, fields), fields, *LOCATION
    )


def collect_saved_averages(spark: SparkSession, run_dirs: Sequence[str]) -> DataFrame:
    """Read the averages shards in ``run_dirs`` as saved lines, using each directory's 1-based index as its run_id."""
    run_dfs = (
        result_text.read_lines(spark, run_dir, AVERAGES_TEXT).withColumn(
            "run_id", lit(run_id).cast("bigint")
        )
        for run_id, run_dir in enumerate(run_dirs, 1)
    )
    return materialize(
        functools.reduce(DataFrame.union, run_dfs).withColumn(
            "saved_id", monotonically_increasing_id()
        )
    )


def read_saved_text(
    saved_lines: DataFrame, output_dir: str, req_fields: str = DEFAULT_KEYWORDS
) -> DataFrame:
    """Parse saved lines (saved_id, file_name, line) into a typed row per vector. Invalid lines go to ``quarantine``."""
    fields = select_fields(req_fields)
    validated = result_text.check_lines(saved_lines, len(fields), QUOTE_ESCAPES)
    write_table(result_text.invalid_lines(validated), f"{output_dir}/quarantine")
    vectors = result_text.read_vectors(validated, fields, "saved_id", "kind", *LOCATION)
    return vectors.select(
        "saved_id", "position", "kind", *LOCATION, *(field.name for field in fields)
    )


def map_saved_averages(
    saved_lines: DataFrame, output_dir: str, req_fields: str = DEFAULT_KEYWORDS
) -> DataFrame:
    """Build each run's map layers from its saved averages text, given as (saved_id, run_id, file_name, line).

    Writes ``layers``, partitioned by run and layer, and sends invalid lines to ``quarantine``. Returns the points.
    """
    spark = saved_lines.sparkSession
    fields = select_fields(req_fields)
    validated = result_text.check_lines(
        saved_lines.filter(col("file_name").startswith(AVERAGES_TEXT)), len(fields)
    )
    keys = ["run_id", "saved_id", *LOCATION]
    means = (
        result_text.read_vectors(validated, fields, *keys)
        .groupBy(*keys)
        .agg(*averages.field_means(fields))
    )
    means, _ = run_concurrently(
        spark,
        lambda: materialize(means),
        lambda: write_table(
            result_text.invalid_lines(validated), f"{output_dir}/quarantine"
        ),
    )
    points = layers.with_layer_names(
        layers.heatmap_points(
            averages.unpivot_non_null_fields(means, fields, keys), ["run_id"]
        )
    )
    # Range partitioning writes one file per layer for small runs while still distributing large runs across tasks.
    partitioned = points.repartitionByRange(
        get_shuffle_partitions(points), "run_id", "layer", "saved_id"
    )
    writer = partitioned.write.option("partitionOverwriteMode", "static")
    writer.parquet(f"{output_dir}/layers", "overwrite", ["run_id", "layer"])
    return points.select(
        "run_id", "saved_id", "field", "title", "x", "y", "value", "intensity"
    )
