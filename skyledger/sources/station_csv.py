"""Parse and validate station CSV text without silently dropping malformed files or lines.

Spark's CSV reader pads short lines, ignores extra cells after column pruning and cannot reject an individual file for
an invalid header. Headers and lines are therefore validated with a regex, and ``from_csv`` parses the valid lines.

A *files* DataFrame has ``text``, an optional upstream error in ``fault``, and any key columns. A *lines* DataFrame has
the key columns, ``line_number``, ``fault`` and the parsed cells; a malformed line has its raw text in ``line`` instead
of cells. A rejected file produces a single error row.

A large file may span several rows, one per chunk from :func:`iter_text_chunks`, with an extra ``skipped_lines`` column.
"""

from __future__ import annotations

import re
import urllib.parse
from collections.abc import Iterator, Sequence
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    from_json,
    left,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    startswith,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from skyledger.functions.expressions import evaluate_once
from skyledger.operators.readings import drop_header_rows
from skyledger.schema import FILE_COLUMNS, raw_schema
from skyledger.sources.files import FileVersion, file_table, list_files, open_file
from skyledger.workspace import materialize

STATION_SUFFIX = ".csv"

EMPTY = "empty"
BAD_HEADER = "bad_header"
UNCLOSED_QUOTE = "unclosed_quote"
WRONG_CELL_COUNT = "wrong_cell_count"
LINE_FAULTS = (UNCLOSED_QUOTE, WRONG_CELL_COUNT)

# Files above this size are read in splits across multiple tasks.
WHOLE_FILE_BYTES = 32 * 2**20
CHUNK_BYTES = 8 * 2**20

# Matches paths that Spark skips as hidden or metadata files.
_HIDDEN_FILE_PATTERN = re.compile(r"/(\.[^/]*|_[^/=]*)$")

# By default, from_csv drops NUL as an escape character and ends the record at the non-character U+FFFF.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\n"}
_END_OF_RECORD = "\uffff"

_BYTE_ORDER_MARK = "\ufeff"
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'
# Most cells are empty, so trying that alternative first halves the matching time per line.
_CELL_AND_COMMA_PATTERN = rf'(?:"",|{_CELL_PATTERN},)'
_CLOSED_QUOTES_PATTERN = rf"\A{_CELL_AND_COMMA_PATTERN}*+{_CELL_PATTERN}\z"
_HEADER_PATTERN = (
    r"\A" + ",".join(f'(?:"{name}"|{name})' for name in FILE_COLUMNS) + r"\r?\z"
)


def _cells_pattern(start: int, stop: int) -> str:
    """Build a regex for the cells in ``[start, stop)``, with a fast path for all-empty summary columns."""
    summary_start = FILE_COLUMNS.index("Sunrise")
    summary_end = FILE_COLUMNS.index("REM")
    if start <= summary_start and summary_end < stop:
        all_empty = '"",' * (summary_end - summary_start)
        summary_pattern = f"(?>{all_empty}|{_CELL_AND_COMMA_PATTERN}{{{summary_end - summary_start}}}+)"
        return f"{_CELL_AND_COMMA_PATTERN}{{{summary_start - start}}}+{summary_pattern}{_cells_pattern(summary_end, stop)}"
    return f"{_CELL_AND_COMMA_PATTERN}{{{stop - start - 1}}}+{_CELL_PATTERN}"


def _line_pattern(num_captured: int) -> str:
    """Build a regex that validates a line's cell count and captures its first ``num_captured`` cells."""
    rest = (
        f",{_cells_pattern(num_captured, len(FILE_COLUMNS))}"
        if num_captured < len(FILE_COLUMNS)
        else ""
    )
    return rf"\A({_cells_pattern(0, num_captured)}){rest}\z"


def _header_error(first_line: Column) -> Column:
    return when(first_line.isin("", "\r"), EMPTY).when(
        ~first_line.rlike(_HEADER_PATTERN), BAD_HEADER
    )


def iter_text_chunks(
    stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int | None, str]]:
    """Yield (skipped_lines, text) chunks of bounded size, each parseable as a standalone station file.

    ``skipped_lines`` is None for the first chunk. Later chunks repeat the header, and ``skipped_lines`` counts the
    lines between the header and the start of the chunk.
    """
    chunk = stream.read(chunk_bytes) + stream.readline()
    while not chunk.strip(b"\xef\xbb\xbf\r\n") and (
        next_block := stream.read(chunk_bytes)
    ):
        chunk += next_block + stream.readline()
    first_line = re.match(rb"(?:\xef\xbb\xbf)?(?:\r?\n)*[^\n]*\n?", chunk).group()
    yield None, chunk.decode(errors="replace")
    skipped_lines = chunk.count(b"\n") - first_line.count(b"\n")
    while chunk := stream.read(chunk_bytes) + stream.readline():
        yield skipped_lines, (first_line + chunk).decode(errors="replace")
        skipped_lines += chunk.count(b"\n")


def split_cells(line: Column) -> Column:
    """Split a CSV line into any number of cells, with null for empty cells. Return null if a quote is unclosed."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(
            ~cell.isin("", '""'),
            when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell),
        )

    cells = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_CELL_PATTERN}),"), 1)
    return when(line.rlike(_CLOSED_QUOTES_PATTERN), transform(cells, unquote))


def check_headers(files_df: DataFrame) -> DataFrame:
    """Strip any byte-order mark from ``text``, add ``first_line``, and set ``fault`` if it is not a valid header."""
    existing_error = col("fault") if "fault" in files_df.columns else lit(None)
    text = when(
        startswith("text", lit(_BYTE_ORDER_MARK)), substr("text", lit(2))
    ).otherwise(col("text"))
    return (
        files_df.withColumn("text", text)
        .withColumn("first_line", regexp_extract("text", r"\A(?:\r?\n)*+([^\n]*+)", 1))
        .withColumn("fault", coalesce(existing_error, _header_error(col("first_line"))))
    )


def _split_files(files_df: DataFrame) -> DataFrame:
    keys = [
        column
        for column in files_df.columns
        if column not in ("text", "fault", "skipped_lines")
    ]
    skipped_lines = (
        col("skipped_lines")
        if "skipped_lines" in files_df.columns
        else lit(None).cast("bigint")
    )
    lines = when(col("fault").isNull(), split("text", "\n")).otherwise(
        array("first_line")
    )
    return (
        check_headers(files_df)
        .filter(when(skipped_lines.isNull(), True).otherwise(col("fault").isNull()))
        .select(
            *keys,
            "fault",
            coalesce(skipped_lines, lit(0)).alias("skipped"),
            posexplode(lines).alias("at", "line"),
        )
        .select(
            *keys,
            "fault",
            (col("skipped") + col("at") + 1).alias("line_number"),
            "line",
        )
    )


def _parse_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    keys = [column for column in lines_df.columns if column not in ("fault", "line")]
    # Capture at least two cells so that a valid line never has an empty prefix.
    prefix_columns = FILE_COLUMNS[: max(1, *map(FILE_COLUMNS.index, columns)) + 1]
    line = col("line")
    error = col("fault")
    prefix = col("sound")
    captured = regexp_extract(line, _line_pattern(len(prefix_columns)), 1)
    validated_df = (
        lines_df.filter(error.isNotNull() | ~line.isin("", "\r"))
        .withColumn(
            "line",
            when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line),
        )
        .select("*", evaluate_once(sound=when(error.isNull(), captured)))
    )
    # from_csv truncates the rare lines containing U+FFFF, so split those by regex and convert to a struct via JSON.
    cells_json = to_json(
        map_from_arrays(split(lit(",".join(prefix_columns)), ","), split_cells(prefix))
    )
    cells = when(
        prefix.contains(_END_OF_RECORD),
        from_json(cells_json, raw_schema(prefix_columns)),
    ).otherwise(from_csv(prefix, raw_schema(prefix_columns), _CSV_OPTIONS))
    reason = when(line.rlike(_CLOSED_QUOTES_PATTERN), WRONG_CELL_COUNT).otherwise(
        UNCLOSED_QUOTE
    )
    parsed_df = validated_df.select(
        *keys,
        evaluate_once(
            fault=when(prefix == "", reason).otherwise(error),
            line=when(prefix != "", None).otherwise(line),
            cells=when(prefix != "", cells),
        ),
    )
    return parsed_df.selectExpr(
        *keys, "fault", "line", *(f"cells.`{name}`" for name in columns)
    )


def parse_files(
    files_df: DataFrame, columns: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Parse files into one row per line, validating all 125 cells but parsing only the prefix ``columns`` requires."""
    return _parse_lines(_split_files(files_df), columns)


def _split_large_files(spark: SparkSession, folder: str, min_bytes: int) -> DataFrame:
    """Read the lines of files larger than ``min_bytes``. A first pass finds headers and counts the lines per split.

    Both passes scan the same splits in the same tasks, so each line gets the same monotonically increasing ID in both.
    """
    lines_df = (
        spark.read.text(folder, lineSep="\n", pathGlobFilter=f"*{STATION_SUFFIX}")
        .filter(col("_metadata.file_size") > min_bytes)
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "value AS line",
        )
        .withColumn("serial", monotonically_increasing_id())
    )
    non_empty_line = when(
        ~col("line").isin("", "\r"), struct("start", "serial", "line")
    )
    file_window = Window.partitionBy("file")
    splits_df = materialize(
        lines_df.groupBy("file", "start")
        .agg(
            count("*").alias("lines"),
            F.max("serial").alias("last"),
            F.min(non_empty_line).alias("first"),
        )
        .select(
            "file",
            "start",
            (F.sum("lines").over(file_window.orderBy("start")) - col("last")).alias(
                "shift"
            ),
            coalesce(F.min("first").over(file_window)["line"], lit("")).alias("header"),
        )
        .withColumn("fault", _header_error(col("header")))
    )
    accepted_df = lines_df.join(
        splits_df.filter(col("fault").isNull()).drop("header"), ["file", "start"]
    )
    rejected_df = splits_df.filter(col("fault").isNotNull() & (col("start") == 0))
    return (
        accepted_df.selectExpr("file", "fault", "serial + shift AS line_number", "line")
        .union(rejected_df.selectExpr("file", "fault", "1", "header"))
        .withColumn("line", make_valid_utf8("line"))
    )


def _read_skipped_files(spark: SparkSession, files: Sequence[FileVersion]) -> DataFrame:
    """Read files that Spark's readers skip, with one row per chunk from :func:`iter_text_chunks`."""
    schema = pa.schema(
        {"file": pa.string(), "skipped_lines": pa.int64(), "text": pa.string()}
    )

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with BufferedReader(open_file(path)) as stream:
                for skipped_lines, text in iter_text_chunks(stream):
                    yield pa.record_batch(
                        [[urllib.parse.quote(path, "/:=")], [skipped_lines], [text]],
                        schema=schema,
                    )

    return (
        file_table(spark, files)
        .select("file.path")
        .mapInArrow(read_chunks, "file string, skipped_lines long, text string")
    )


def read_station_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] = FILE_COLUMNS,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse all ``*.csv`` files in a folder or glob into lines keyed by ``file``, regardless of file size or name."""
    listed_files = list_files(spark, folder, STATION_SUFFIX)
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"*{STATION_SUFFIX}"
    )
    small_files_df = files_df.filter(col("length") <= whole_file_bytes)
    lines_df = _split_files(
        small_files_df.selectExpr(
            "_metadata.file_path AS file", "string(content) AS text"
        )
    )
    if any(file.length > whole_file_bytes for file in listed_files):
        lines_df = lines_df.unionByName(
            _split_large_files(spark, folder, whole_file_bytes)
        )
    if skipped_files := [
        file
        for file in listed_files
        if not file.length or _HIDDEN_FILE_PATTERN.search(file.path)
    ]:
        lines_df = lines_df.unionByName(
            _split_files(_read_skipped_files(spark, skipped_files))
        )
    return _parse_lines(lines_df, columns)


def filter_valid_rows(lines_df: DataFrame) -> DataFrame:
    """Drop malformed lines and header rows, returning only the key columns and parsed cells."""
    return drop_header_rows(lines_df.filter(col("fault").isNull())).drop(
        "fault", "line", "line_number"
    )


def select_quarantine_rows(lines_df: DataFrame, *keys: str) -> DataFrame:
    """Select malformed lines and rejected files for a quarantine table: ``keys``, the reason and the raw line."""
    return lines_df.filter(col("fault").isNotNull()).select(
        *keys, col("fault").alias("reason"), "line"
    )
