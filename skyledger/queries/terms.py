"""DuckDB SQL fragments shared across queries. The ``*_CTES`` constants are common table expressions."""

from __future__ import annotations

from collections.abc import Sequence

from skyledger.schema import DEFAULT_FIELDS, FILE_COLUMNS, HOURLY_FIELDS, Field

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_number_sql(column: str) -> str:
    """Return SQL that parses a column as a finite double, yielding null for invalid values."""
    value = rf"TRY_CAST(regexp_extract({column}, '^[ \t-\r]*({DECIMAL_PATTERN})[ \t-\r]*$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a column as a timestamp, yielding null for invalid values."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"if(regexp_full_match({column}, '{pattern}') AND {column} >= '0001', TRY_CAST({column} AS TIMESTAMP), NULL)"


def distance_sql(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in km between two rows with x and y columns."""
    return (
        f"2 * 6371 * asin(least(1, sqrt(sin(radians({a}.y - {b}.y) / 2) ^ 2"
        f" + cos(radians({a}.y)) * cos(radians({b}.y)) * sin(radians({a}.x - {b}.x) / 2) ^ 2)))"
    )


def unpivot_sql(table: str, fields: Sequence[Field] = DEFAULT_FIELDS) -> str:
    """Return SQL that unpivots each row into one row per field, adding the field's label and value."""
    selects = (
        f"SELECT *, '{field.label}' AS field, {field.name} AS value FROM {table}"
        for field in fields
    )
    return f"({' UNION ALL '.join(selects)})"


def build_readings_ctes(table: str) -> str:
    """Build the ``readings``, ``dated`` and ``globe`` (dated readings with valid coordinates) CTEs from a raw table."""
    return f"""
timed AS (SELECT *, {parse_timestamp_sql("DATE")} AS ts FROM {table} WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'),
readings AS (
    SELECT * EXCLUDE (STATION), coalesce(STATION, '') AS station,
           coalesce(LATITUDE, '') AS lat, coalesce(LONGITUDE, '') AS lon,
           {parse_number_sql("LONGITUDE")} AS x, {parse_number_sql("LATITUDE")} AS y, abs(x) <= 180 AND abs(y) <= 90 AS on_globe,
           ts::DATE AS day, date_trunc('hour', ts) AS hour, strftime(ts, '%Y-%m') AS month,
           {", ".join(f"{parse_number_sql(field.column)} AS {field.name}" for field in HOURLY_FIELDS)}
    FROM timed),
dated AS (SELECT * FROM readings WHERE ts IS NOT NULL),
globe AS (SELECT * FROM dated WHERE on_globe)"""


def intensity_sql(keys: str) -> str:
    """Return SQL that min-max normalizes ``value`` within each group of ``keys``."""
    min_value, max_value = (
        f"{agg}(value) OVER (PARTITION BY {keys})" for agg in ("min", "max")
    )
    return f"coalesce((value - {min_value}) / nullif({max_value} - {min_value}, 0), 0) AS intensity"


READINGS_CTES = build_readings_ctes("observations")

MEANS_CTES = f"""{READINGS_CTES},
monthly AS (SELECT lat, lon, x, y, on_globe, month, field, avg(value) AS value FROM {unpivot_sql("dated")} GROUP BY ALL),
means AS (SELECT lat, lon, x, y, on_globe, field, avg(value) AS value FROM monthly GROUP BY ALL)"""

_CELL_PATTERN = r'(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'

FILE_LINES_CTES = rf"""
served AS (
    SELECT url, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n|\r$') AS texts
    FROM station_files WHERE http_status = 200 AND content IS NOT NULL),
file_lines AS (
    SELECT url, row_number() OVER (PARTITION BY url ORDER BY place) AS rank,
           CASE WHEN regexp_full_match(line, '{_CELL_PATTERN}(?:,{_CELL_PATTERN})*') THEN [
               CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(line || ',', '({_CELL_PATTERN}),', 1)] END AS cells
    FROM (SELECT url, unnest(texts) AS line, generate_subscripts(texts, 1) AS place FROM served) WHERE line <> ''),
accepted AS (SELECT url FROM file_lines WHERE rank = 1 AND cells = {list(FILE_COLUMNS)}),
file_rows AS (
    SELECT url, {", ".join(f"cells[{index}] AS {name}" for index, name in enumerate(FILE_COLUMNS, 1))}
    FROM file_lines SEMI JOIN accepted USING (url) WHERE rank > 1 AND len(cells) = {len(FILE_COLUMNS)})"""

FILE_READINGS_CTES = f"{FILE_LINES_CTES}, {build_readings_ctes('file_rows')}"
