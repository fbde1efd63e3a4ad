"""Yearly bundles: compressed, fully quoted CSV files with headers, partitioned by year."""

from __future__ import annotations

import gzip
import io
import shutil
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract

from skyledger.schema import FILE_COLUMNS, raw_schema
from skyledger.sources.archive_writer import new_archive
from skyledger.sources.files import qualify_path
from skyledger.workspace import enable_concurrent_writers

ROWS_PER_FILE = 500_000
# CSV writers use little memory, so a task can keep one open for every year of weather records.
_MAX_OPEN_FILES = 400

# Without charToEscapeQuoteEscaping set to the quote, the parser defaults it to NUL and drops NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_SCHEMA = f"{raw_schema()}, year int"


def write_bundles(df: DataFrame, folder: str) -> None:
    """Write rows partitioned by ``year``, overwriting only the partitions present in ``df``.

    Concurrent writers avoid sorting by year, which would spill several times the output size.
    """
    with enable_concurrent_writers(df.sparkSession, _MAX_OPEN_FILES):
        df.selectExpr(
            *(f"`{name}`" for name in FILE_COLUMNS), "year"
        ).write.partitionBy("year").options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=ROWS_PER_FILE
        ).csv(
            folder,
            mode="overwrite",
            compression="gzip",
            quoteAll=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_CSV_OPTIONS,
        )


def filter_years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Filter to ``years``, or keep all rows if it is None. Allows partition pruning on tables partitioned by year."""
    return df if years is None else df.filter(col("year").isin(list(years)))


def read_bundles(
    spark: SparkSession, folder: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read the bundles, including ``year``. The read fails if a file's header does not match the schema."""
    df = spark.read.schema(_SCHEMA).csv(
        folder, multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    )
    return filter_years(df, years)


def write_zip_shards(
    spark: SparkSession,
    bundles_path: str,
    folder: str,
    years: Sequence[int] | None = None,
) -> None:
    """Repack each bundle file as a ZIP archive in ``folder``, partitioned by year.

    Each partition is first overwritten with a manifest of its shards. This removes stale shards from earlier runs
    and lets readers check that the partition is complete.
    """
    output_path = qualify_path(spark, folder)
    files_df = spark.read.format("binaryFile").load(
        bundles_path, pathGlobFilter="*.csv.gz"
    )
    if "year" not in files_df.columns:
        return
    stem = regexp_extract("path", r"([^/]+)\.csv\.gz\z", 1)
    parts_df = filter_years(files_df, years).select(
        "year", stem.alias("stem"), "content"
    )
    manifest_df = parts_df.select("year", concat("stem", lit(".zip")))
    manifest_df.write.partitionBy("year").option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").text(folder)

    def repack_as_zip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                entry = zipfile.ZipInfo(f"{row['stem']}.csv")
                entry.compress_type = zipfile.ZIP_DEFLATED
                with new_archive(
                    f"{output_path}/year={row['year']}/{row['stem']}.zip"
                ) as archive:
                    with archive.open(entry, "w", force_zip64=True) as member:
                        shutil.copyfileobj(
                            gzip.open(io.BytesIO(row["content"])), member
                        )
            yield batch.select(["stem"])

    parts_df.mapInArrow(repack_as_zip, "stem string").write.format("noop").mode(
        "append"
    ).save()
