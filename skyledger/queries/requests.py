"""Queries on the parameters of user-submitted run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from skyledger.operators import requests, routing
from skyledger.plans import acquisition, serving
from skyledger.queries.listings import LINKS
from skyledger.schema import DEFAULT_KEYWORDS, HOURLY_FIELDS
from skyledger.sources.tables import load_table
from skyledger.workspace import new_scratch_path


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "run_requests")


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's keywords to hourly columns and layer names, and report requests with no matches."""
    return serving.resolve_fields(
        _load_requests(spark, data_dir), new_scratch_path(spark, "fields")
    )


SELECT_FIELDS_SQL = rf"""
WITH keywords AS (
    SELECT request_id, unnest(string_split(coalesce(req_fields, '{DEFAULT_KEYWORDS}'), ',')) AS word FROM run_requests),
wanted AS (SELECT request_id, regexp_replace(word, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS word FROM keywords),
hourly AS (SELECT unnest({[field.column for field in HOURLY_FIELDS]}) AS column_name, unnest(range(16)) AS place)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS position, column_name,
       column_name[7:] AS field, field || ' Heatmap' AS title, field || '_heatmap_plot.png' AS plot_name
FROM wanted JOIN hourly ON word SIMILAR TO '[A-Za-z]+' AND contains(lower(column_name), lower(word))
GROUP BY request_id, column_name, place
"""


def field_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, title, plot file name and request count of each requested field."""
    selected_fields = requests.requested_fields(_load_requests(spark, data_dir)).filter(
        col("field").isNotNull()
    )
    return selected_fields.groupBy("column_name", "field", "title", "plot_name").agg(
        count("*").alias("requests")
    )


FIELD_LABEL_SQL = f"""
SELECT column_name, field, title, plot_name, count(*) AS requests FROM ({SELECT_FIELDS_SQL}) GROUP BY ALL
"""


def plan_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetch request against the listings and write a manifest of sampled files for valid requests."""
    pages = load_table(spark, data_dir, "listing_pages")
    return acquisition.plan_fetch_requests(
        _load_requests(spark, data_dir), pages, new_scratch_path(spark, "fetch-plans")
    )


PLAN_FETCH_REQUESTS_SQL = f"""
WITH {LINKS},
folders AS (
    SELECT rtrim(page_url, '/') AS folder,
           (SELECT count(DISTINCT url) FROM data_links WHERE data_links.page_id = listing_pages.page_id) AS available
    FROM listing_pages QUALIFY row_number() OVER (PARTITION BY folder ORDER BY fetched_at DESC, page_id DESC) = 1),
asked AS (SELECT request_id, url, coalesce(year, 2002) AS year, coalesce(num_files, 2) AS num_files FROM run_requests),
checked AS (
    SELECT request_id, year, num_files, available,
           CASE WHEN year NOT BETWEEN 1901 AND 2024 THEN 'bad_year' WHEN num_files < 0 THEN 'bad_count'
                WHEN available IS NULL THEN 'no_listing' WHEN num_files > available THEN 'too_few_files'
                ELSE 'ok' END AS status
    FROM asked LEFT JOIN folders ON folder = rtrim(url, '/') || '/' || year)
SELECT *, if(status = 'ok', num_files, 0)::BIGINT AS drawn FROM checked
"""


def serve_analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each analysis request from the current archive at its path and report requests that cannot be served."""
    archives = load_table(spark, data_dir, "year_archives")
    return serving.serve_analysis_requests(
        _load_requests(spark, data_dir), archives, new_scratch_path(spark, "answers")
    )


def route_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run to the weekday or weekend branch based on its request time."""
    return routing.with_day_type(
        _load_requests(spark, data_dir), "requested_at"
    ).select("request_id", "day_type")


def lookup_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the weekday flag and activity for each run's day of the week."""
    day_activities = load_table(spark, data_dir, "day_activities")
    runs = routing.lookup_day_activity(
        _load_requests(spark, data_dir), day_activities, "requested_at"
    )
    return runs.select("request_id", "day_name", "is_weekday", "activity")


def day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day name, route and message for each run."""
    return routing.with_day_labels(lookup_day_activity(spark, data_dir)).drop(
        "is_weekday", "activity"
    )


def route_runs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run to the weekday or weekend output with its activity, route and message, and return all runs."""
    day_activities = load_table(spark, data_dir, "day_activities")
    return serving.route_runs_by_day(
        _load_requests(spark, data_dir),
        day_activities,
        new_scratch_path(spark, "routes"),
    )


_ROUTED = """(
SELECT *, CASE isodow(requested_at) > 5 WHEN true THEN 'weekend' WHEN false THEN 'weekday' END AS day_type,
       if(is_weekday, 'weekday_activities.', 'weekend_activities.') || replace(activity, ' ', '_') AS route,
       if(is_weekday, 'It''s ' || dayname(requested_at) || ' and I''m busy with ' || activity || '.', NULL) AS message
FROM (SELECT *, lower(dayname(requested_at)) AS day_name FROM run_requests)
LEFT JOIN day_activities USING (day_name))"""

ROUTE_BY_DAY_TYPE_SQL = f"SELECT request_id, day_type FROM {_ROUTED}"
LOOKUP_DAY_ACTIVITY_SQL = (
    f"SELECT request_id, day_name, is_weekday, activity FROM {_ROUTED}"
)
DAY_LABELS_SQL = f"SELECT request_id, day_name, route, message FROM {_ROUTED}"
ROUTE_RUNS_BY_DAY_SQL = (
    f"SELECT request_id, day_name, day_type, activity, route, message FROM {_ROUTED}"
)
