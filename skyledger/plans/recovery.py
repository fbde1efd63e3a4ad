"""Recover readings from station files that fail header validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from skyledger.functions.clock import is_observation_time
from skyledger.functions.expressions import evaluate_once
from skyledger.operators.readings import is_header_row
from skyledger.operators.skew import with_row_number
from skyledger.plans.ingestion import INVALID_DATE
from skyledger.schema import FILE_COLUMNS
from skyledger.sources import station_csv
from skyledger.workspace import materialize, run_concurrently, write_table

BY_NAME = "by_name"
HEADERLESS = "headerless"

# Needed to determine a reading's station, timestamp and location.
REQUIRED_COLUMNS = ("STATION", "DATE", "LATITUDE", "LONGITUDE")


def filter_rejected_files(files: DataFrame) -> DataFrame:
    """Validate headers and return the files with a ``fault``, whether pre-existing or found in the header."""
    return station_csv.check_headers(files).filter(col("fault").isNotNull())


def _with_repair_strategy(files: DataFrame) -> DataFrame:
    """Return the rejected files with the metadata needed to repair them.

    Adds ``repair`` (the strategy, or null), ``width`` (the cell count) and ``places`` (the standard column positions).
    """
    first_line_cells = station_csv.split_cells(
        regexp_replace("first_line", r"\r\z", "")
    )
    names = col("names")
    standard_names = split(lit(",".join(FILE_COLUMNS)), ",")
    has_required_columns = size(array_except(lit(list(REQUIRED_COLUMNS)), names)) == 0
    can_match_by_name = has_required_columns & (
        size(array_distinct(names)) == size(names)
    )
    is_headerless = (size(names) == len(FILE_COLUMNS)) & is_observation_time(
        get(names, 1)
    )
    layout = when(col("repair") == BY_NAME, names).otherwise(standard_names)
    return (
        filter_rejected_files(files)
        .select("*", evaluate_once(names=first_line_cells))
        .select(
            "*",
            evaluate_once(
                repair=when(can_match_by_name, BY_NAME).when(is_headerless, HEADERLESS)
            ),
        )
        .withColumn("width", size(names))
        .withColumn(
            "places",
            transform(standard_names, lambda name: array_position(layout, name)),
        )
    )


def _repaired_lines(files: DataFrame, keys: list[str]) -> DataFrame:
    """Parse the lines of rejected files into the standard schema. An unrecoverable file yields a single error row."""
    repair = col("repair")
    cells = col("cells")
    is_first_chunk = col("skipped_lines").isNull()
    # Treat the first line as data only in the first chunk of a headerless file, since later chunks repeat it.
    leading_blank_count = regexp_count(
        regexp_extract("text", r"\A(?:\r?\n)*+", 0), lit("\n")
    )
    data_start_index = leading_blank_count + when(
        (repair == HEADERLESS) & is_first_chunk, 0
    ).otherwise(1)
    raw_lines = when(repair.isNotNull(), split("text", r"\r?\n|\r\z")).otherwise(
        array("first_line")
    )
    error_reason = (
        when(repair.isNull(), col("fault"))
        .when(cells.isNull(), station_csv.UNCLOSED_QUOTE)
        .when(size(cells) != col("width"), station_csv.WRONG_CELL_COUNT)
    )
    lines = (
        _with_repair_strategy(files)
        .filter(repair.isNotNull() | is_first_chunk)
        .withColumn("data_from", data_start_index)
        .select("*", posexplode(raw_lines).alias("at", "line"))
        .filter(
            repair.isNull() | ((col("at") >= col("data_from")) & (col("line") != ""))
        )
        .select(
            "*",
            evaluate_once(
                cells=when(repair.isNotNull(), station_csv.split_cells(col("line")))
            ),
        )
        .withColumns(
            {
                "fault": error_reason,
                "line_number": coalesce("skipped_lines", lit(0)) + col("at") + 1,
            }
        )
    )
    column_exprs = (
        f"get(cells, int(places[{index}]) - 1) AS `{name}`"
        for index, name in enumerate(FILE_COLUMNS)
    )
    return lines.selectExpr(
        *keys, "repair", "line_number", "fault", "line", *column_exprs
    )


def recover_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Recover and return readings from the rejected files in ``files`` (key columns, skipped_lines, text).

    If the header has all required columns and no duplicates, columns are matched by name: unknown columns are dropped
    and missing ones are null. If the first line is itself a 125-cell reading, the standard column order is assumed.

    Writes ``readings`` (dated readings with all 125 cells, the file keys, the ``repair`` strategy and the ``position``
    within the file) and ``quarantine`` (unrecoverable files and lines, each with its rejection reason).
    """
    keys = files.drop("skipped_lines", "text").columns
    reason = coalesce("fault", when(~is_observation_time("DATE"), INVALID_DATE))
    lines = _repaired_lines(files, keys).filter(
        col("fault").isNotNull() | ~is_header_row()
    )
    lines = materialize(
        lines.withColumns(
            {"fault": reason, "line": when(reason.isNotNull(), col("line"))}
        )
    )
    valid_rows = lines.filter(col("fault").isNull()).drop("fault", "line")
    return run_concurrently(
        files.sparkSession,
        lambda: write_table(
            with_row_number(valid_rows, keys, ["line_number"]), f"{output_dir}/readings"
        ),
        lambda: write_table(
            station_csv.select_quarantine_rows(lines, *keys, "line_number"),
            f"{output_dir}/quarantine",
        ),
    )[0]
