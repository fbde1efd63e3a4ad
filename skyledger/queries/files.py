"""Queries that read and write station CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    count,
    count_distinct,
    expr,
    length,
    size,
)

from skyledger.functions.cells import text
from skyledger.plans import analysis, ingestion
from skyledger.queries.inputs import export_station_files_to_temp_dir
from skyledger.queries.terms import (
    FILE_LINES_CTES,
    FILE_READINGS_CTES,
    READINGS_CTES,
    parse_timestamp_sql,
)
from skyledger.schema import DEFAULT_FIELDS, FILE_COLUMNS
from skyledger.sources import station_csv
from skyledger.sources.downloads import successful_response_texts
from skyledger.sources.tables import load_table, ensure_min_parallelism
from skyledger.workspace import new_scratch_path


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all 125 columns of every reading from a directory of downloaded station files, with empty cells as null."""
    rows = station_csv.filter_valid_rows(
        station_csv.read_station_folder(
            spark, export_station_files_to_temp_dir(spark, data_dir)
        )
    )
    return rows.drop("file")


READ_OBSERVATIONS_SQL = f"""
WITH {FILE_LINES_CTES} SELECT nullif(COLUMNS(* EXCLUDE (url)), '') FROM file_rows WHERE LATITUDE <> 'LATITUDE'
"""


def validate_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded station file against the schema, count its errors, and write out its invalid lines."""
    responses = load_table(spark, data_dir, "station_files")
    return ingestion.validate_station_files(
        responses, new_scratch_path(spark, "validation")
    )


VALIDATE_STATION_FILES_SQL = f"""
WITH {FILE_LINES_CTES},
kinds AS (
    SELECT url, CASE WHEN rank = 1 THEN 'first' WHEN len(cells) IS DISTINCT FROM {len(FILE_COLUMNS)} THEN 'bad'
                     WHEN cells[3] = 'LATITUDE' THEN 'header' WHEN {parse_timestamp_sql("cells[2]")} IS NULL THEN 'undated'
                     ELSE 'dated' END AS kind
    FROM file_lines SEMI JOIN accepted USING (url)),
counts AS (
    SELECT url, count(*) FILTER (kind = 'bad') AS bad_lines, count(*) FILTER (kind = 'header') AS header_rows,
           count(*) FILTER (kind = 'undated') AS bad_dates, count(*) FILTER (kind = 'dated') AS dated_readings
    FROM kinds GROUP BY url)
SELECT url, CASE WHEN url NOT IN (SELECT url FROM served) THEN 'not_served'
                 WHEN url NOT IN (SELECT url FROM file_lines) THEN 'empty'
                 WHEN bad_lines IS NULL THEN 'bad_header' ELSE 'accepted' END AS status,
       bad_lines, header_rows, bad_dates, dated_readings
FROM station_files LEFT JOIN counts USING (url)
"""


def load_observation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load downloaded station files into a typed table partitioned by year, and summarise it by year and station."""
    files = successful_response_texts(load_table(spark, data_dir, "station_files"))
    lines = station_csv.parse_files(files, ingestion.STORE_COLUMNS)
    store = ingestion.load_observation_store(lines, new_scratch_path(spark, "store"))
    return store.groupBy("year", "station").agg(
        count_distinct("url").alias("files"),
        count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *(count(field.name).alias(f"{field.name}_numbers") for field in DEFAULT_FIELDS),
    )


LOAD_OBSERVATION_STORE_SQL = f"""
WITH {FILE_READINGS_CTES}
SELECT year(ts)::INT AS year, station, count(DISTINCT url) AS files, count(*) AS readings, min(ts) AS first_ts,
       max(ts) AS last_ts, count(dry) AS dry_numbers, count(wet) AS wet_numbers, count(wind) AS wind_numbers
FROM dated GROUP BY ALL
"""


def export_location_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw readings from the downloaded station files as one text line per location, and return the lines."""
    input_dir = export_station_files_to_temp_dir(spark, data_dir)
    return analysis.export_location_readings(
        spark, input_dir, new_scratch_path(spark, "readings-text")
    )


def _quote_sql(column: str) -> str:
    return rf"'''' || regexp_replace({column}, '([''\\])', '\\\1', 'g') || ''''"


EXPORT_LOCATION_READINGS_SQL = f"""
WITH {FILE_READINGS_CTES}
SELECT lat, lon, count(*) AS readings,
       '(' || {_quote_sql("lat")} || ', ' || {_quote_sql("lon")} || ', [' || string_agg(
           '[' || concat_ws(', ', {", ".join(_quote_sql(field.column) for field in DEFAULT_FIELDS)}) || ']', ', '
           ORDER BY DATE, {", ".join(field.column for field in DEFAULT_FIELDS)}
       ) || '])' AS line
FROM readings GROUP BY lat, lon
"""


def export_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly averages from the downloaded station files as one text line per location, and read them back."""
    input_dir = export_station_files_to_temp_dir(spark, data_dir)
    return analysis.export_monthly_series(
        spark, input_dir, new_scratch_path(spark, "averages-text")
    )


EXPORT_MONTHLY_SERIES_SQL = f"""
WITH {FILE_READINGS_CTES}
SELECT lat, lon, (row_number() OVER (PARTITION BY lat, lon ORDER BY month))::INT AS position,
       avg(dry) AS dry, avg(wet) AS wet, avg(wind) AS wind
FROM dated GROUP BY lat, lon, month
"""


def write_year_bundles(
    spark: SparkSession, data_dir: str, zip_shards: bool = False
) -> DataFrame:
    """Write observations as yearly CSV bundles, then read them back and count rows, non-empty cells and characters."""
    observations = ensure_min_parallelism(load_table(spark, data_dir, "observations"))
    published = ingestion.write_year_bundles(
        observations, new_scratch_path(spark, "bundles"), zip_shards
    )
    cells = expr(
        "array({})".format(
            ", ".join(f"coalesce(`{name}`, '')" for name in FILE_COLUMNS)
        )
    )
    return published.groupBy("year", text("STATION").alias("station")).agg(
        count("*").alias("readings"),
        F.sum(size(array_remove(cells, ""))).alias("filled_cells"),
        F.sum(length(array_join(cells, ""))).alias("characters"),
    )


WRITE_YEAR_BUNDLES_SQL = f"""
WITH {READINGS_CTES}
SELECT year(ts)::INT AS year, station, count(*) AS readings, sum(len(lengths))::BIGINT AS filled_cells,
       sum(list_sum(lengths))::BIGINT AS characters
FROM (SELECT ts, station, [length(cell) FOR cell IN [{", ".join(FILE_COLUMNS)}] IF cell <> ''] AS lengths FROM dated)
GROUP BY ALL
"""
