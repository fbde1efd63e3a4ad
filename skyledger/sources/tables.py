"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import FILE_COLUMNS
from skyledger.sources.files import file_size

TABLES = {
    "observations": {
        "line_id": "bigint",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(FILE_COLUMNS, "string"),
    },
    "station_files": {
        "url": "string",
        "http_status": "int",
        "modified_at": "timestamp_ntz",
        "content": "string",
    },
    "listing_pages": {
        "page_id": "bigint",
        "page_url": "string",
        "year": "int",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "year_archives": {
        "archive_id": "bigint",
        "path": "string",
        "landed_at": "timestamp_ntz",
        "content": "binary",
    },
    "run_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "url": "string",
        "year": "int",
        "num_files": "int",
        "archive_dir": "string",
        "archive_path": "string",
        "req_fields": "string",
    },
    "saved_lines": {
        "saved_id": "bigint",
        "run_id": "bigint",
        "file_name": "string",
        "line": "string",
    },
    "order_documents": {
        "doc_id": "bigint",
        "issued_at": "timestamp_ntz",
        "payload": "string",
    },
    "day_activities": {
        "day_name": "string",
        "is_weekday": "boolean",
        "activity": "string",
    },
    "land_outlines": {
        "land_id": "bigint",
        "land_name": "string",
        "ring": "array<struct<lon: double, lat: double>>",
    },
    "cell_elevations": {"cell_id": "bigint", "elevation": "double"},
}

# Columns that hold entire documents. They compress about 20x and are expensive to parse, so the target input size
# per task is far below Spark's minimum split size.
DOCUMENT_COLUMNS = frozenset({"content", "html", "line", "payload"})
_CPU_BOUND_BYTES_PER_TASK = 2**17
_MIN_SPLIT_BYTES = 2**22


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def table_schema(table_name: str, columns: Sequence[str] | None = None) -> str:
    """Return a table's schema as a DDL string, optionally limited to ``columns``."""
    column_types = TABLES[table_name]
    return ", ".join(
        f"`{column}` {column_types[column]}" for column in columns or column_types
    )


def scan_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema, optionally limited to ``columns``."""
    return spark.read.schema(table_schema(table_name, columns)).parquet(
        table_path(data_dir, table_name)
    )


def load_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with :func:`scan_table`, repartitioning if needed to parse document columns in parallel."""
    df = scan_table(spark, data_dir, table_name, columns)
    return (
        ensure_min_parallelism(df) if DOCUMENT_COLUMNS.intersection(df.columns) else df
    )


def _estimate_tasks_by_size(df: DataFrame, bytes_per_task: int) -> int:
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= num_cores:
        return num_cores
    return max(
        1,
        min(
            num_cores,
            sum(max(1, file_size(spark, file) // bytes_per_task) for file in files),
        ),
    )


def estimate_parallelism(df: DataFrame) -> int:
    """Estimate how many cluster cores can be used for CPU-bound processing of a file-backed table."""
    return _estimate_tasks_by_size(df, _CPU_BOUND_BYTES_PER_TASK)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition by the first column if the scan has too few splits for CPU-bound work. Large scans are unchanged."""
    num_tasks = estimate_parallelism(df)
    return (
        df.repartition(num_tasks, df.columns[0])
        if num_tasks >= 2 * _estimate_tasks_by_size(df, _MIN_SPLIT_BYTES)
        else df
    )
