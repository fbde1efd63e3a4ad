"""Jobs that process a table of run requests as a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from skyledger.operators import averages, requests, routing
from skyledger.operators.readings import required_columns, dated_readings
from skyledger.operators.skew import salt_skewed_keys
from skyledger.schema import DEFAULT_FIELDS, HOURLY_FIELDS, LOCATION
from skyledger.sources import archives, station_csv
from skyledger.workspace import materialize, run_concurrently, write_table

REQUESTS_PER_SHARD = 1000


def resolve_fields(run_requests: DataFrame, output_dir: str) -> DataFrame:
    """Resolve the fields and layer names for each request. Requests matching no field are written to ``unmatched``."""
    resolved = requests.requested_fields(run_requests, "req_fields")
    write_table(
        resolved.filter(col("field").isNull()).select("request_id", "req_fields"),
        f"{output_dir}/unmatched",
    )
    return resolved.filter(col("field").isNotNull()).drop("req_fields")


def serve_analysis_requests(
    run_requests: DataFrame, landed_archives: DataFrame, output_dir: str
) -> DataFrame:
    """Return the long-run means of each request's fields, computed from the current archive at the requested path.

    Each archive is analysed once, regardless of how many requests reference it. Requests that cannot be served are
    written to ``unanswered`` with the reason.
    """
    requested = requests.requested_fields(
        requests.with_defaults(run_requests), "archive_path"
    )
    requested = materialize(
        requested.select("request_id", col("archive_path").alias("path"), "field")
    )
    # Parse only the requested subset of the 16 hourly fields.
    requested_labels = {
        row.field for row in requested.select("field").distinct().collect()
    }
    fields = [
        field for field in HOURLY_FIELDS if field.label in requested_labels
    ] or DEFAULT_FIELDS

    requested_archives = landed_archives.join(
        requested.select("path").distinct(), "path", "left_semi"
    )
    current = archives.current_lines(requested_archives, required_columns(fields))
    valid_rows = station_csv.filter_valid_rows(current.rows)
    group_keys = ["path", *LOCATION]
    monthly = averages.monthly_averages(
        dated_readings(valid_rows, fields, keep=["path"]), fields, group_keys
    )

    readable = current.versions.select("path", lit(True).alias("present"))
    reason = when(col("present").isNull(), "no_readable_archive").when(
        col("field").isNull(), "no_matching_field"
    )
    unanswered = (
        requested.join(readable, "path", "left")
        .select("request_id", "path", reason.alias("reason"))
        .dropna()
    )

    means, _ = run_concurrently(
        landed_archives.sparkSession,
        lambda: materialize(averages.location_means(monthly, fields, group_keys)),
        lambda: write_table(unanswered.distinct(), f"{output_dir}/unanswered"),
    )
    unpivoted_means = averages.unpivot_fields(means, fields, group_keys)
    salted_reqs, salted_means = salt_skewed_keys(
        requested, unpivoted_means, ["path", "field"], REQUESTS_PER_SHARD
    )
    return salted_reqs.join(salted_means, ["path", "field", "shard"]).select(
        "request_id", "field", *LOCATION, "value"
    )


def route_runs_by_day(
    run_requests: DataFrame, day_activities: DataFrame, output_dir: str
) -> DataFrame:
    """Return every run with the activity, route and message for its day of the week.

    Writes the ``runs`` table partitioned by branch: weekday, weekend, or set_aside (missing timestamp or unknown day).
    """
    classified = routing.with_day_type(
        run_requests.select("request_id", "requested_at"), "requested_at"
    )
    routed = routing.with_day_labels(
        routing.lookup_day_activity(classified, day_activities, "requested_at")
    )
    branch = when(col("activity").isNotNull(), col("day_type")).otherwise("set_aside")
    runs = routed.select(
        "request_id",
        "day_name",
        "day_type",
        "activity",
        "route",
        "message",
        branch.alias("branch"),
    )
    return write_table(runs, f"{output_dir}/runs", "branch").drop("branch")
