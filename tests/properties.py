"""Property checks for randomized, approximate and ML queries. Each check takes the result rows and data directory."""

import bisect
import math
import urllib.parse
import xml.etree.ElementTree as ElementTree
from statistics import fmean

import numpy as np

from skyledger.queries.listings import BUILD_FILE_MANIFEST_SQL
from skyledger.queries.maps import HEATMAP_POINTS_SQL
from skyledger.queries.terms import READINGS_CTES, unpivot_sql, parse_number_sql
from skyledger.schema import HOURLY_FIELDS
from tests.brute_force import group_by_key, select, served
from tests.comparing import assert_rows_equal


def dated(data_dir, sql):
    return select(data_dir, f"WITH {READINGS_CTES} {sql}")


def check_sample_files(rows, data_dir):
    candidates = group_by_key(
        select(data_dir, f"SELECT DISTINCT year, url FROM ({BUILD_FILE_MANIFEST_SQL})")
    )
    sampled = group_by_key((year, url) for year, _, url, _ in rows)
    assert {year: len(set(urls)) for year, urls in sampled.items()} == {
        year: math.ceil(len(urls) / 10) for year, urls in candidates.items()
    }
    for year, rank, url, count in rows:
        assert (
            url in candidates[year]
            and count == len(candidates[year])
            and sorted(sampled[year])[rank - 1] == url
        )


def check_acquire_year_archives(rows, data_dir):
    candidates = group_by_key(
        select(
            data_dir,
            f"SELECT page_url, url FROM ({BUILD_FILE_MANIFEST_SQL}) WHERE year = 2002",
        )
    )
    sampled = group_by_key((row[0], row[3]) for row in rows)
    sizes = {url: len(body.encode()) for url, body in served(data_dir).items()}
    assert set(sampled) == {page for page, urls in candidates.items() if len(urls) >= 2}
    assert all(
        len(set(urls) & set(candidates[page])) == 2 for page, urls in sampled.items()
    )
    expected = [
        (
            page,
            rank,
            "2002.zip",
            url,
            urllib.parse.unquote(url.rsplit("/", 1)[1]),
            url in sizes,
            sizes.get(url),
        )
        for page, urls in sampled.items()
        for rank, url in enumerate(sorted(set(urls)), 1)
    ]
    assert_rows_equal(rows, expected)


def check_approx_field_quantiles(rows, data_dir):
    values_sql = f"SELECT field, coalesce(month, 'all'), list_sort(list(value)) FROM {unpivot_sql('dated', HOURLY_FIELDS)}"
    exact = {
        row[:2]: row[2]
        for row in dated(
            data_dir, f"{values_sql} WHERE value NOTNULL GROUP BY field, ROLLUP (month)"
        )
    }
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, percentile) for key in exact for percentile in (2, 25, 50, 75, 98)],
    )
    for field, period, percentile, count, value in rows:
        values = exact[field, period]
        assert count == len(values)
        assert bisect.bisect_left(values, value) * 100 <= (percentile + 1) * count
        assert bisect.bisect_right(values, value) * 100 >= (percentile - 1) * count


def check_approx_station_hours(rows, data_dir):
    counts_sql = "count(*), count(DISTINCT station), count(DISTINCT (station, hour))"
    periods_sql = "(SELECT *, unnest([month, month[:4], 'all']) AS period FROM dated)"
    exact = sorted(
        dated(
            data_dir, f"SELECT period, {counts_sql} FROM {periods_sql} GROUP BY period"
        )
    )
    for actual, expected in zip(sorted(rows), exact, strict=True):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def check_sampled_monthly_estimate(rows, data_dir):
    stats_sql = f"SELECT field, month, count(*), avg(value), stddev_pop(value) FROM {unpivot_sql('dated')}"
    exact = sorted(dated(data_dir, f"{stats_sql} WHERE value NOTNULL GROUP BY ALL"))
    outlier_count = 0
    for (*key, sample_size, estimate, error), (*expected_key, mean, stddev) in zip(
        sorted(rows), exact, strict=True
    ):
        assert key == expected_key
        if key[2] <= 500:
            assert_rows_equal([(sample_size, estimate, error)], [(key[2], mean, 0.0)])
        else:
            assert 0.04 <= sample_size / key[2] <= 0.2 and error > 0
            outlier_count += abs(estimate - mean) > 4 * stddev / math.sqrt(sample_size)
    assert outlier_count <= 0.05 * len(rows)


def check_similar_station_months(rows, data_dir):
    means_sql = ", ".join(
        f"avg({name}) FILTER (hour(ts) // 6 = {bucket})"
        for name in ("dry", "wind")
        for bucket in range(4)
    )
    profile_rows = dated(
        data_dir, f"SELECT station, month, {means_sql} FROM dated GROUP BY ALL"
    )
    profiles = {row[:2]: row[2:] for row in profile_rows if None not in row}
    nearest = []
    for key, profile in profiles.items():
        distances = sorted(
            math.dist(profile, other)
            for (station, _), other in profiles.items()
            if station != key[0]
        )
        nearest += [
            (*key, rank, distance) for rank, distance in enumerate(distances[:5], 1)
        ]
    assert_rows_equal([(*row[:3], row[5]) for row in rows], nearest)
    assert_rows_equal(
        rows,
        [(*row[:5], math.dist(profiles[row[:2]], profiles[row[3:5]])) for row in rows],
    )
    assert len({row[:2] + row[3:5] for row in rows if row[0] != row[3]}) == len(rows)


def _compute_inertia(points, labels):
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def _fit_kmeans_inertia(points, centroids):
    for _ in range(20):
        labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return _compute_inertia(points, labels)


def check_climate_zones(rows, data_dir):
    monthly_sql = "(SELECT lat, lon, month, avg(dry) AS dry, avg(wind) AS wind FROM dated GROUP BY ALL)"
    features = dated(
        data_dir,
        f"SELECT lat, lon, avg(dry), max(dry) - min(dry), avg(wind) FROM {monthly_sql} GROUP BY ALL",
    )
    assert_rows_equal(
        [row[:5] for row in rows], [row for row in features if None not in row]
    )
    if rows:
        points, labels = np.array([row[2:5] for row in rows]), np.array(
            [row[5] for row in rows]
        )
        points /= points.std(axis=0)
        rng = np.random.default_rng(0)
        best_inertia = min(
            _fit_kmeans_inertia(points, rng.choice(points, 5, replace=False))
            for _ in range(200)
        )
        assert (
            set(labels) == set(range(5))
            and _compute_inertia(points, labels) <= 1.5 * best_inertia
        )


def check_impute_wet_bulb(rows, data_dir):
    predicate = (
        "dry NOTNULL AND humidity NOTNULL AND (ts >= '2004-01-01' OR wet ISNULL)"
    )
    readings = {
        line_id: values
        for line_id, *values in dated(
            data_dir, f"SELECT line_id, wet, dry FROM dated WHERE {predicate}"
        )
    }
    assert_rows_equal(
        [row[:2] for row in rows],
        [(line_id, wet) for line_id, (wet, _) in readings.items()],
    )
    assert all(math.isfinite(predicted) for *_, predicted in rows)
    return [
        (abs(predicted - wet), abs(readings[line_id][1] - wet))
        for line_id, wet, predicted in rows
        if wet is not None
    ]


def check_forecast_next_day(rows, data_dir):
    daily_sql = "(SELECT station, day, avg(dry) AS dry FROM dated WHERE dry NOTNULL GROUP BY ALL)"
    next_day_join = f"{daily_sql} a LEFT JOIN {daily_sql} b ON a.station = b.station AND a.day + 1 = b.day"
    expected = dated(
        data_dir,
        f"SELECT a.station, a.day + 1, a.dry, b.dry FROM {next_day_join} WHERE a.day > '2003-12-30'",
    )
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(math.isfinite(predicted) for *_, predicted in rows)
    return [
        (abs(predicted - actual), abs(previous - actual))
        for _, _, previous, actual, predicted in rows
        if actual is not None
    ]


def check_detect_suspect_readings(rows, data_dir):
    value_sql = parse_number_sql("regexp_replace(HourlyDryBulbTemperature, 's$', '')")
    expected_sql = f"SELECT DISTINCT line_id, {value_sql} AS value, dry ISNULL FROM dated WHERE value NOTNULL AND year(ts) >= 2004"
    assert_rows_equal([row[:3] for row in rows], dated(data_dir, expected_sql))
    assert all(0 <= score <= 1 for *_, score in rows)


def area_under_roc(rows):
    negative_scores = sorted(score for *_, flagged, score in rows if not flagged)
    positive_scores = [score for *_, flagged, score in rows if flagged]
    ranks = (
        (
            bisect.bisect_left(negative_scores, score)
            + bisect.bisect(negative_scores, score)
        )
        / 2
        for score in positive_scores
    )
    return fmean(ranks) / len(negative_scores)


def check_homogenize_station_series(rows, data_dir):
    predicate = "station <> '' AND dry BETWEEN -130 AND 135"
    means = dated(
        data_dir,
        f"SELECT station, month, avg(dry) FROM dated WHERE {predicate} GROUP BY ALL",
    )
    assert_rows_equal([row[:3] for row in rows], means)
    shifts = group_by_key(
        (station, (month, shift))
        for station, month, _, _, shift, _, _ in rows
        if shift is not None
    )
    for station, month, dry, _, _, adjustment, adjusted in rows:
        expected_adjustment = math.fsum(
            shift for start, shift in shifts[station] if start > month
        )
        assert_rows_equal(
            [(adjustment, adjusted)], [(expected_adjustment, dry + expected_adjustment)]
        )


def check_kriged_surface(rows, data_dir):
    months = dated(
        data_dir, "SELECT DISTINCT month FROM globe WHERE dry BETWEEN -130 AND 135"
    )
    assert {row[:1] for row in rows} == set(months) and len(
        {row[:3] for row in rows}
    ) == len(rows)
    for (
        _,
        cell_x,
        cell_y,
        location_count,
        dry,
        std_error,
        *elevation_metrics,
        x,
        y,
    ) in rows:
        assert 0 <= cell_x < 360 and 0 <= cell_y < 180 and location_count > 0
        assert all(
            map(
                math.isfinite,
                [
                    dry,
                    std_error,
                    x,
                    y,
                    *(value for value in elevation_metrics if value is not None),
                ],
            )
        )


def check_temperature_patterns(rows, data_dir):
    daily_sql = "SELECT lat, lon, day, avg(dry) AS dry FROM globe WHERE dry IS NOT NULL GROUP BY ALL"
    normal_sql = "avg(dry) OVER (PARTITION BY lat, lon, month(day))"
    anomalies = dated(
        data_dir, f"SELECT lat, lon, day, dry - {normal_sql} FROM ({daily_sql})"
    )
    location_index = {
        location: index for index, location in enumerate({row[:2] for row in anomalies})
    }
    day_index = {day: index for index, day in enumerate({row[2] for row in anomalies})}
    matrix = np.zeros((len(location_index), len(day_index)))
    for lat, lon, day, anomaly in anomalies:
        matrix[location_index[lat, lon], day_index[day]] = anomaly
    eigenvalues = [
        value
        for value in np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:3]
        if value >= 1e-6
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (n + 1, *location)
        for n in range(len(eigenvalues))
        for location in location_index
    )
    patterns = np.zeros((len(location_index), len(eigenvalues)))
    for pattern, lat, lon, loading, variance_ratio in rows:
        patterns[location_index[lat, lon], pattern - 1] = loading
        assert math.isclose(
            variance_ratio,
            eigenvalues[pattern - 1] / np.square(matrix).sum(),
            rel_tol=1e-6,
        )
    assert np.allclose(
        patterns.T @ patterns, np.eye(len(eigenvalues)), rtol=0, atol=1e-6
    )
    assert (
        np.linalg.norm(matrix @ (matrix.T @ patterns) - patterns * eigenvalues, axis=0)
        <= 1e-3 * np.array(eigenvalues)
    ).all()


def check_heatmap_pictures(rows, data_dir):
    point_counts = dict(
        select(
            data_dir,
            f"SELECT field, count(*) FROM ({HEATMAP_POINTS_SQL}) GROUP BY field",
        )
    )
    assert sorted(row[0] for row in rows) == sorted(point_counts)
    for field, file_name, marker_count, svg in rows:
        root = ElementTree.fromstring(svg)
        assert (
            file_name == f"{field}_heatmap_plot.svg"
            and root.findtext("{*}text") == f"{field} Heatmap"
        )
        assert 0 < len(root.findall("{*}circle")) == marker_count <= point_counts[
            field
        ] and root.findall("{*}path")
