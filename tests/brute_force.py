"""Python reference implementations of queries with exact results but no reference SQL. Each takes the data directory."""

import csv
import datetime
import io
import math
import re
import urllib.parse
import zipfile
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

from skyledger.queries.listings import BUILD_FILE_MANIFEST_SQL
from skyledger.queries.requests import SELECT_FIELDS_SQL
from skyledger.queries.terms import READINGS_CTES
from skyledger.schema import DEFAULT_FIELDS, FILE_COLUMNS, HOURLY_FIELDS
from skyledger.sources.tables import table_path
from tests.comparing import connect_duckdb


def load(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def select(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def number(cell):
    is_decimal = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", cell or "", re.ASCII
    )
    return float(cell) if is_decimal and math.isfinite(float(cell)) else None


def parse_timestamp(cell):
    try:
        timestamp = datetime.datetime.strptime(cell or "", "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat() == cell else None


def mean(values):
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = (math.radians(float(degrees)) for degrees in (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def parse_csv_line(line):
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return []


def parse(content):
    """Return a station file's readings and malformed line count, or None if its header is missing or invalid."""
    text = content.decode(errors="replace") if isinstance(content, bytes) else content
    lines = [
        parse_csv_line(line)
        for line in re.split(r"\r?\n", text.removeprefix("\ufeff"))
        if line
    ]
    if lines[:1] != [list(FILE_COLUMNS)]:
        return None
    rows = [
        dict(zip(FILE_COLUMNS, cells))
        for cells in lines
        if len(cells) == len(FILE_COLUMNS)
    ]
    return [row for row in rows if row["LATITUDE"] != "LATITUDE"], len(lines) - len(
        rows
    )


def parse_readings(contents):
    return [row for parsed in map(parse, contents) if parsed for row in parsed[0]]


def unzip(content):
    """Return an archive's member contents keyed by name, or None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            entry.filename: archive.read(entry)
            for entry in archive.infolist()
            if not entry.is_dir()
        }
    except Exception:
        return None


def is_station_name(name):
    return name.endswith(".csv") and "/" not in name


def load_versions_by_path(data_dir):
    """Return each path's readable archive versions, oldest first, with their station CSV members."""
    archives = sorted(
        load(data_dir, "year_archives"),
        key=lambda row: (row["landed_at"], row["archive_id"]),
    )
    return group_by_key(
        (
            archive["path"],
            archive
            | {
                "members": {
                    name: members[name] for name in filter(is_station_name, members)
                }
            },
        )
        for archive in archives
        if (members := unzip(archive["content"])) is not None
    )


def load_latest_readings(data_dir):
    return {
        path: parse_readings(latest["members"].values())
        for path, (*_, latest) in load_versions_by_path(data_dir).items()
    }


def served(data_dir):
    return dict(
        select(
            data_dir,
            "SELECT url, content FROM station_files WHERE http_status = 200 AND content NOTNULL",
        )
    )


def group_by_location_month(rows):
    return group_by_key(
        ((row["LATITUDE"], row["LONGITUDE"], row["DATE"][:7]), row)
        for row in rows
        if parse_timestamp(row["DATE"])
    )


def compute_monthly_means(rows, field):
    return group_by_key(
        (key[:2], mean(number(row[field.column]) for row in month_rows))
        for key, month_rows in group_by_location_month(rows).items()
    )


def compute_heatmap(rows):
    """Yield (field, lat, lon, months, value, intensity) rows."""
    for field in DEFAULT_FIELDS:
        monthly_means = compute_monthly_means(rows, field)
        location_means = {
            location: mean(means)
            for location, means in monthly_means.items()
            if None not in map(number, location)
        }
        values = {
            location: value
            for location, value in location_means.items()
            if value is not None
        }
        for location, value in values.items():
            low = min(values.values())
            high = max(values.values())
            n_months = sum(
                month_mean is not None for month_mean in monthly_means[location]
            )
            yield field.label, *location, n_months, value, (
                (value - low) / (high - low) if high > low else 0.0
            )


def read_zip_csv(data_dir):
    for archive in load(data_dir, "year_archives"):
        members = unzip(archive["content"])
        if members is None:
            yield archive["archive_id"], "", "unreadable", None, None, None
        for name, content in (members or {}).items():
            parsed = is_station_name(name) and parse(content)
            status = (
                "read"
                if parsed
                else "bad_header" if is_station_name(name) else "ignored"
            )
            counts = (len(parsed[0]), parsed[1]) if parsed else (None, None)
            yield archive["archive_id"], name, status, len(content), *counts


def analyze_archives(data_dir):
    points = compute_heatmap(
        [row for rows in load_latest_readings(data_dir).values() for row in rows]
    )
    return [
        (field, lat, lon, float(lon), float(lat), *rest)
        for field, lat, lon, _, *rest in points
    ]


def stream_archive_heatmaps(data_dir):
    return [
        (path, *point)
        for path, rows in load_latest_readings(data_dir).items()
        for point in compute_heatmap(rows)
    ]


def listing_to_heatmap(data_dir):
    content_by_url = served(data_dir)
    texts_by_year = group_by_key(
        (year, content_by_url[url])
        for year, url in select(
            data_dir, f"SELECT DISTINCT year, url FROM ({BUILD_FILE_MANIFEST_SQL})"
        )
        if url in content_by_url
        and is_station_name(urllib.parse.unquote(url.rsplit("/", 1)[1]))
    )
    return [
        (year, *point[:3], *point[4:])
        for year, texts in texts_by_year.items()
        for point in compute_heatmap(parse_readings(texts))
    ]


def union_station_files(data_dir):
    file_rows = group_by_location_month(parse_readings(served(data_dir).values()))
    archive_rows = group_by_location_month(
        row for rows in load_latest_readings(data_dir).values() for row in rows
    )
    for key in {*file_rows, *archive_rows}:
        means = (
            mean(
                number(row[field.column]) for row in file_rows[key] + archive_rows[key]
            )
            for field in DEFAULT_FIELDS
        )
        yield *key, len(file_rows[key]), len(archive_rows[key]), *means


def duplicate_archive_members(data_dir):
    members_by_content = group_by_key(
        (content, (latest["landed_at"], latest["archive_id"], name, path))
        for path, (*_, latest) in load_versions_by_path(data_dir).items()
        for name, content in latest["members"].items()
    )
    for content, group in members_by_content.items():
        if content and len(group) > 1:
            *_, first_member, first_path = min(group)
            yield from (
                (path, name, first_path, first_member, len(group), len(content))
                for *_, name, path in group
            )


def serve_analysis_requests(data_dir):
    path_by_request = {
        row["request_id"]: row["archive_path"] for row in load(data_dir, "run_requests")
    }
    monthly_means = {
        (path, field.label): compute_monthly_means(rows, field)
        for path, rows in load_latest_readings(data_dir).items()
        for field in HOURLY_FIELDS
    }
    for request_id, field in select(
        data_dir, f"SELECT request_id, field FROM ({SELECT_FIELDS_SQL})"
    ):
        path = (
            "/tmp/archives/2004.zip"
            if path_by_request[request_id] is None
            else path_by_request[request_id]
        )
        yield from (
            (request_id, field, *location, mean(means))
            for location, means in monthly_means.get((path, field), {}).items()
        )


def stream_archives(data_dir):
    for archive in (
        archive
        for versions in load_versions_by_path(data_dir).values()
        for archive in versions
    ):
        rows = parse_readings(archive["members"].values())
        for station, times in group_by_key(
            (row["STATION"], parse_timestamp(row["DATE"])) for row in rows
        ).items():
            valid_times = sorted(filter(None, times)) or [None]
            yield archive["archive_id"], station, len(times), valid_times[
                0
            ], valid_times[-1]


def replace_republished_archives(data_dir):
    for path, versions in load_versions_by_path(data_dir).items():
        previous, latest = [{}, *(version["members"] for version in versions)][-2:]
        for name in {*previous, *latest}:
            content_status = (
                "same" if previous.get(name) == latest.get(name) else "changed"
            )
            change_type = (
                "added"
                if name not in previous
                else "removed" if name not in latest else content_status
            )
            yield path, name, versions[-1]["archive_id"], change_type, len(
                parse_readings([latest.get(name, "")])
            )


def watch_archive_runs(data_dir):
    columns = [field.column for field in DEFAULT_FIELDS]
    for path, rows in load_latest_readings(data_dir).items():
        for location, location_rows in group_by_key(
            ((row["LATITUDE"], row["LONGITUDE"]), row) for row in rows
        ).items():
            sorted_rows = sorted(
                [row[name] for name in ["DATE", *columns]] for row in location_rows
            )
            for position, (_, *cells) in enumerate(sorted_rows, 1):
                yield path, "readings", *location, position, *map(number, cells)
            for position, (_, month_rows) in enumerate(
                sorted(group_by_location_month(location_rows).items()), 1
            ):
                means = (
                    mean(number(row[name]) for row in month_rows) for name in columns
                )
                yield path, "averages", *location, position, *means


def archive_freshness(data_dir):
    content_by_url = served(data_dir)
    files = [
        file
        for file in load(data_dir, "station_files")
        if file["url"] in content_by_url
    ]
    files.sort(
        key=lambda file: (
            datetime.datetime.max - (file["modified_at"] or datetime.datetime.min),
            file["url"],
        )
    )
    url_suffixes = (["", *file["url"].split("/")][-2:] for file in files)
    files_by_suffix = group_by_key(
        ((folder, urllib.parse.unquote(name)), file)
        for (folder, name), file in zip(url_suffixes, files)
    )
    for path, (*_, latest) in load_versions_by_path(data_dir).items():
        year_match = re.match("[0-9]{4}", path.split("/")[-1])
        for name, content in latest["members"].items():
            sources = files_by_suffix[year_match and year_match[0], name]
            identical = [
                file for file in sources if file["content"].encode() == content
            ]
            newer = [
                file
                for file in sources
                if (file["modified_at"] or datetime.datetime.min) > latest["landed_at"]
            ]
            status = (
                "no_source"
                if not sources
                else "current" if identical else "stale" if newer else "differs"
            )
            best_source = (identical or sources or [{}])[0]
            yield path, name, latest["archive_id"], len(
                sources
            ), status, best_source.get("url"), best_source.get("modified_at")


def recover_station_file(text):
    """Yield (position, repair, station, ts, lat, lon, *default fields) rows from a rejected but recoverable file."""
    first_line, *remaining_lines = [
        parse_csv_line(line)
        for line in re.split(r"\r?\n", text.removeprefix("\ufeff"))
        if line
    ] or [[]]
    if {"STATION", "DATE", "LATITUDE", "LONGITUDE"} <= set(first_line) and len(
        set(first_line)
    ) == len(first_line):
        repair, columns, lines = (
            "by_name",
            first_line,
            [] if parse(text) else remaining_lines,
        )
    elif len(first_line) == len(FILE_COLUMNS) and parse_timestamp(first_line[1]):
        repair, columns, lines = (
            "headerless",
            FILE_COLUMNS,
            [first_line, *remaining_lines],
        )
    else:
        return
    rows = (dict(zip(columns, cells)) for cells in lines if len(cells) == len(columns))
    for position, row in enumerate(
        (
            row
            for row in rows
            if row["LATITUDE"] != "LATITUDE" and parse_timestamp(row["DATE"])
        ),
        1,
    ):
        values = (number(row.get(field.column)) for field in DEFAULT_FIELDS)
        yield position, repair, row["STATION"], parse_timestamp(row["DATE"]), row[
            "LATITUDE"
        ], row["LONGITUDE"], *values


def recover_rejected_files(data_dir):
    for url, text in served(data_dir).items():
        yield from (("file", url, "", *row) for row in recover_station_file(text))
    for path, (*_, latest) in load_versions_by_path(data_dir).items():
        for name, content in latest["members"].items():
            yield from (
                ("archive", path, name, *row)
                for row in recover_station_file(content.decode(errors="replace"))
            )


def thin_locations(counts: Counter):
    markers = []
    for location in sorted(counts, key=lambda location: (-counts[location], location)):
        marker = next(
            (
                candidate
                for candidate in markers
                if haversine_km(location, candidate) <= 50
            ),
            location,
        )
        if marker == location:
            markers.append(location)
        yield *location, counts[location], marker == location, *marker


def thin_map_points(data_dir):
    return thin_locations(
        Counter(select(data_dir, f"WITH {READINGS_CTES} SELECT lat, lon FROM globe"))
    )


def query_mean_temperatures(data_dir, period):
    means_sql = (
        f"SELECT station, {period}, avg(dry) FROM dated WHERE dry NOTNULL GROUP BY ALL"
    )
    return select(data_dir, f"WITH {READINGS_CTES} {means_sql}")


def seasonal_trend_fit(data_dir):
    for station, series in group_by_key(
        (station, rest) for station, *rest in query_mean_temperatures(data_dir, "day")
    ).items():
        days, means = zip(*series)
        if (
            len(days) >= 12
            and len({day.month for day in days}) >= 3
            and len({day.year for day in days}) >= 2
        ):
            t = np.array(
                [(day - datetime.date(2003, 1, 1)).days / 365.25 for day in days]
            )
            design = np.column_stack(
                [np.ones_like(t), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
            )
            level, trend, a, b = coefficients = np.linalg.lstsq(design, means)[
                0
            ].tolist()
            yield station, len(days), level, trend, math.hypot(a, b), math.sqrt(
                fmean((design @ coefficients - means) ** 2)
            )


def station_month_effects(data_dir):
    means = query_mean_temperatures(data_dir, "month")
    stations_per_month = Counter(month for _, month, _ in means)
    effect_keys = [
        *stations_per_month,
        *{(station, month[5:]) for station, month, _ in means},
    ]
    design = [
        [key in (month, (station, month[5:])) for key in effect_keys]
        for station, month, _ in means
    ]
    design += [[key == month for key in effect_keys] for month in stations_per_month]
    targets = [value for *_, value in means] + [0] * len(stations_per_month)
    effects = (
        np.linalg.lstsq(np.array(design, dtype=float), targets)[0].tolist()
        if means
        else []
    )
    return zip(stations_per_month, stations_per_month.values(), effects)
