"""Queries on the text output saved by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays, posexplode, split

from skyledger.functions.cells import nan_to_null
from skyledger.plans import analysis
from skyledger.queries.terms import (
    DECIMAL_PATTERN,
    intensity_sql,
    unpivot_sql,
    parse_number_sql,
)
from skyledger.schema import DEFAULT_FIELDS
from skyledger.sources import result_text
from skyledger.sources.tables import load_table
from skyledger.workspace import new_scratch_path

_PLAIN_TEXT = r"""''[^''\\]*''"""
_ESCAPED_TEXT = r"""''(?:[^''\\]|\\[''\\])*''"""
_BARE = f"(?:{DECIMAL_PATTERN}|nan)"


def _vectors_cte(text: str) -> str:
    """Build the CTEs that parse valid lines into ``vectors``, using ``text`` as the regex for quoted strings."""

    def build_line_predicate(file_prefix: str, item_pattern: str) -> str:
        vector_pattern = rf"\[{item_pattern}, {item_pattern}, {item_pattern}\]"
        line_pattern = (
            rf"\({text}, {text}, \[({vector_pattern}(, {vector_pattern})*)?\]\)"
        )
        return f"starts_with(file_name, '{file_prefix}') AND regexp_full_match(line, '{line_pattern}')"

    return rf"""
checked AS (
    SELECT *, [if(item LIKE '''%', regexp_replace(item[2:-2], '\\(.)', '\1', 'g'), item)
               FOR item IN regexp_extract_all(line, '{text}|{_BARE}')] AS texts,
           texts[1] AS lat, texts[2] AS lon, texts[3:] AS items,
           CASE WHEN {build_line_predicate("averages.txt", _BARE)} THEN 'averages'
                WHEN {build_line_predicate("result.txt", text)} THEN 'readings' END AS kind
    FROM saved_lines),
vectors AS (
    SELECT run_id, saved_id, (place // 3 + 1)::INT AS position, kind, lat, lon, {parse_number_sql("items[place + 1]")} AS dry,
           {parse_number_sql("items[place + 2]")} AS wet, {parse_number_sql("items[place + 3]")} AS wind
    FROM (SELECT * EXCLUDE (texts), unnest(range(0, len(items), 3)) AS place FROM checked WHERE kind IS NOT NULL))"""


_VECTORS = _vectors_cte(_PLAIN_TEXT)


def read_location_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved readings and averages text into typed rows, one per vector. Invalid lines are quarantined."""
    return analysis.read_saved_text(
        load_table(spark, data_dir, "saved_lines"),
        new_scratch_path(spark, "saved-text"),
    )


READ_LOCATION_TEXT_SQL = (
    f"WITH {_vectors_cte(_ESCAPED_TEXT)} SELECT * EXCLUDE (run_id) FROM vectors"
)


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each saved monthly vector into one row per field, replacing NaN with null so aggregates skip it."""
    lines = result_text.check_lines(load_table(spark, data_dir, "saved_lines")).filter(
        col("kind") == "averages"
    )
    vectors = lines.select(
        "saved_id", posexplode(result_text.vector_texts()).alias("index", "vector")
    )
    values = nan_to_null(split("vector", ",").cast("array<double>"))
    exploded_fields = explode(
        map_from_arrays(lit([field.label for field in DEFAULT_FIELDS]), values)
    )
    return vectors.select(
        "saved_id",
        (col("index") + 1).alias("position"),
        exploded_fields.alias("field", "value"),
    )


NORMALIZE_MISSING_SQL = f"""
WITH {_VECTORS} SELECT saved_id, position, field, value FROM {unpivot_sql("vectors")} WHERE kind = 'averages'
"""


def map_saved_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write titled heatmap layers for every run from its saved averages text, and return their points."""
    saved_lines = load_table(spark, data_dir, "saved_lines")
    return analysis.map_saved_averages(
        saved_lines, new_scratch_path(spark, "saved-maps")
    )


MAP_SAVED_AVERAGES_SQL = f"""
WITH {_VECTORS},
points AS (
    SELECT run_id, saved_id, field, {parse_number_sql("lon")} AS x, {parse_number_sql("lat")} AS y, avg(value) AS value
    FROM {unpivot_sql("vectors")} WHERE kind = 'averages' GROUP BY ALL)
SELECT run_id, saved_id, field, field || ' Heatmap' AS title, x, y, value, {intensity_sql("run_id, field")}
FROM points WHERE x + y + value IS NOT NULL
"""
