"""Builders for small test inputs. All stations, sites and corrupt files in the tests are synthetic."""

import datetime
import io
import warnings
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.operators.readings import dated_readings
from skyledger.schema import FILE_COLUMNS, HOURLY_FIELDS
from skyledger.sources.tables import TABLES, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLES["land_outlines"]["ring"]: pa.list_(
        pa.struct({"lon": pa.float64(), "lat": pa.float64()})
    ),
}
COLUMN_BY_FIELD = {field.name: field.column for field in HOURLY_FIELDS}
START_TIME = datetime.datetime(2004, 1, 1)


def timestamp_at(**offset) -> datetime.datetime:
    """Return the start of 2004 plus an offset given as timedelta keyword arguments."""
    return START_TIME + datetime.timedelta(**offset)


def make_row(
    date="2004-01-01T00:00:00", station="A", lat="10.5", lon="20.5", **cells
) -> dict:
    """Build a raw row, accepting short names for hourly fields and converting CSV column values to strings."""
    row = {"STATION": station, "DATE": date, "LATITUDE": lat, "LONGITUDE": lon}
    row |= {COLUMN_BY_FIELD.get(name, name): value for name, value in cells.items()}
    return {
        name: _to_optional_str(value) if name in FILE_COLUMNS else value
        for name, value in row.items()
    }


def _to_optional_str(value) -> str | None:
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    return None if value is None else str(value)


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Observations get a default line_id and received_at if omitted."""
    rows = [
        row if isinstance(row, dict) else dict(zip(TABLES[name], row)) for row in rows
    ]
    if name == "observations":
        rows = [
            {"line_id": line_id, "received_at": START_TIME, **row}
            for line_id, row in enumerate(rows, 1)
        ]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
        ),
    )


def make_dataframe(spark, name: str, rows):
    """Build a DataFrame with the named table's schema, using the same defaults as make_arrow_table."""
    return spark.createDataFrame(
        make_arrow_table(name, rows),
        ", ".join(f"`{c}` {t}" for c, t in TABLES[name].items()),
    )


def readings(spark, rows, fields=(), keep=()):
    """Build a DataFrame of dated readings from raw rows."""
    return dated_readings(make_dataframe(spark, "observations", rows), fields, keep)


def write_tables(folder: Path, **tables) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def make_csv_line(cells) -> str:
    """Format a raw row or a list of cells as a CSV line with every cell quoted."""
    cells = (
        [cells.get(name) for name in FILE_COLUMNS] if isinstance(cells, dict) else cells
    )
    return ",".join('"{}"'.format((cell or "").replace('"', '""')) for cell in cells)


def make_csv_text(rows, header=FILE_COLUMNS, newline="\n") -> str:
    """Build the text of a station CSV file. Rows given as strings are included verbatim."""
    return "".join(
        (row if isinstance(row, str) else make_csv_line(row)) + newline
        for row in [header, *rows]
    )


def make_zip(members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive from a dict, or from (name, content) pairs to allow duplicate names."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_corrupt_zip(members: dict) -> bytes:
    """Build a ZIP archive with the given members followed by one that fails its checksum."""
    return make_zip({**members, "last.txt": "sound text"}, zipfile.ZIP_STORED).replace(
        b"sound text", b"wrong text"
    )
