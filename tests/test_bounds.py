"""Boundary tests with hand-computed results for inputs at and just beyond each query's thresholds."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from skyledger.operators.pictures import draw_heatmaps
from skyledger.queries.catalog import QUERIES
from skyledger.schema import DRY
from tests.building import (
    timestamp_at,
    make_csv_line,
    make_csv_text,
    make_row,
    write_tables,
    make_zip,
)
from tests.comparing import assert_dataframe_rows


class BoundaryCase(NamedTuple):
    """A query's input tables and its ``expected`` rows after filtering by ``where`` and selecting ``columns``."""

    observations: list[dict]
    columns: str
    expected: list[tuple]
    where: str = "true"
    tables: dict | None = None


def day(offset):
    return timestamp_at(days=offset).date()


def make_station_series(station, *points, field="dry"):
    """Build observation rows for a station from (hour offset, value) pairs."""
    return [
        make_row(timestamp_at(hours=hours), station, **{field: value})
        for hours, value in points
    ]


SECOND_IN_HOURS = 1 / 3600
# A degree of a great circle is 111.195 km, so 0.899 degrees are within 100 km and 0.9 degrees are not.
JUST_WITHIN, JUST_BEYOND = 0.899, 0.9
SQUARE = [
    {"lon": lon, "lat": lat}
    for lon, lat in [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
]

CASES = {
    "reporting_gaps": BoundaryCase(
        make_station_series(
            "A", (-12, 1), (0, 1), (0, 2), (12 + SECOND_IN_HOURS, None)
        ),
        "last_before, first_after, gap_seconds",
        [(timestamp_at(), timestamp_at(hours=12, seconds=1), 43_201)],
    ),
    "precipitation_events": BoundaryCase(
        make_station_series(
            "A",
            (-1, 0.1),
            (-0.5, 0.25),
            (2, "T"),
            (5.9, 0.5),
            (8, 0),
            (12, 1),
            field="precipitation",
        ),
        "first_hour, last_hour, wet_hours, total, peak",
        [
            (timestamp_at(hours=-1), timestamp_at(hours=5), 2, 0.75, 0.5),
            (timestamp_at(hours=12), timestamp_at(hours=12), 1, 1.0, 1.0),
        ],
    ),
    "temperature_spikes": BoundaryCase(
        make_station_series("exactly 20", (0, 50), (1, 70), (2, 49))
        + make_station_series("six hours", (-6, 50), (0, 29.5), (6, 51))
        + make_station_series("too late", (0, 50), (1, 99), (7 + SECOND_IN_HOURS, 50))
        + make_station_series("a ramp", (0, 0), (1, 30), (2, 60)),
        "*",
        [("six hours", timestamp_at(), 29.5, 50.0, 51.0)],
    ),
    "stuck_sensor_runs": BoundaryCase(
        make_station_series(
            "a day", (-12, 5), (-6, "5.0"), (-1, "9s"), (0, 5), (6, 5), (12, 5)
        )
        + make_station_series(
            "too short", (0, 5), (6, 5), (12, 5), (18, 5), (24 - SECOND_IN_HOURS, 5)
        )
        + make_station_series(
            "a pause", (0, 5), (6, 5), (12 + SECOND_IN_HOURS, 5), (18, 5), (24, 5)
        ),
        "*",
        [("a day", timestamp_at(hours=-12), timestamp_at(hours=12), 5.0, 5)],
    ),
    "physical_consistency_checks": BoundaryCase(
        [
            make_row(dry=135, wet=-130, humidity=100, direction=360, wind=5, gust=5),
            make_row(
                dry=50, wet=51, dew=51, humidity=0, direction="VRB", wind=9, gust="1s"
            ),
            make_row(dry=50, wet=51.5, dew=-130.5, humidity=100.5),
            make_row(dry=50, dew=51.5, direction=-1, wind=5, gust=4.5),
        ],
        "line_id, rule",
        [(3, rule) for rule in ("temperature_range", "humidity_range", "wet_above_dry")]
        + [
            (4, rule)
            for rule in ("dew_above_dry", "direction_range", "gust_below_wind")
        ],
    ),
    "monthly_completeness": BoundaryCase(
        [
            make_row(timestamp_at(), dry=1, received_at=timestamp_at(hours=48)),
            make_row(
                timestamp_at(minutes=59), dry=1, received_at=timestamp_at(hours=49)
            ),
            make_row("2004-03-31T23:59:59", dry="1s"),
        ],
        "month, days_reported, hours_with_dry, coverage, late_lines",
        [
            ("2004-01", 1, 1, 1 / 744, 1),
            ("2004-02", 0, 0, 0.0, 0),
            ("2004-03", 1, 0, 0.0, 0),
        ],
    ),
    "daily_summary_mismatches": BoundaryCase(
        [
            make_row(
                timestamp_at(days=n),
                REPORT_TYPE="SOD  ",
                DailyMaximumDryBulbTemperature=60,
                DailyMinimumDryBulbTemperature=40,
            )
            for n in (0, 1)
        ]
        + make_station_series("A", (1, 62), (2, 38), (25, 62.5), (49, 99)),
        "day, reported_high, reported_low, hourly_high, hourly_low",
        [(day(1), 60.0, 40.0, 62.5, 62.5)],
    ),
    "monthly_vector_wind": BoundaryCase(
        [
            make_row(lat=lat, wind=10, direction=bearing)
            for lat, bearing in [(1, 350), (1, 10), (1, 361), (2, 90), (2, 270), (3, 0)]
        ],
        "lat, readings, mean_speed, vector_speed, direction",
        [
            ("1", 2, 10.0, 9.84807753012208, 360),
            ("2", 2, 10.0, 0.0, None),
            ("3", 1, 10.0, 10.0, 360),
        ],
    ),
    "wind_rose": BoundaryCase(
        [
            make_row(wind=speed, direction=bearing)
            for speed, bearing in [
                (10, 22.5),
                (9.9, 22.4),
                (1, 337.5),
                (0, 999),
                (30, "VRB"),
                (5, 361),
                (-1, 0),
            ]
        ],
        "sector, speed_from, readings, share",
        [
            ("NE", 10, 1, 0.2),
            ("N", 0, 2, 0.4),
            ("calm", 0, 1, 0.2),
            ("variable", 30, 1, 0.2),
        ],
    ),
    "daily_summaries": BoundaryCase(
        [
            *make_station_series("A", (1, 9), (2, 3), (24 - SECOND_IN_HOURS, 9)),
            make_row(timestamp_at(), wind=4, gust=20),
            make_row(timestamp_at(days=1), dry="9s"),
        ],
        "day, readings, low, high, mean, high_at, mean_wind, peak_wind",
        [
            (day(0), 4, 3.0, 9.0, 7.0, timestamp_at(hours=1), 4.0, 20.0),
            (day(1), 1, *[None] * 6),
        ],
    ),
    "degree_days": BoundaryCase(
        make_station_series(
            "A", (-1, 60), (0, 60), (1, 61), (2, 70), (24, 64), (25, 67), (31 * 24, 55)
        ),
        "month, days, heating, cooling, heating_to_date, cooling_to_date",
        [
            ("2003-12", 1, 5.0, 0.0, 5.0, 0.0),
            ("2004-01", 2, 0.0, 0.5, 0.0, 0.5),
            ("2004-02", 1, 10.0, 0.0, 10.0, 0.5),
        ],
    ),
    # With 20 daily highs, the 17th lowest is exactly the 85th percentile.
    "heat_waves": BoundaryCase(
        make_station_series(
            "A",
            *((24 * (10 + n), n) for n in range(16)),
            (-24, 80),
            (0, 90),
            (48, 91),
            (96, 92),
        ),
        "first_day, last_day, days, peak, threshold",
        [(day(-1), day(0), 2, 90.0, 80.0)],
    ),
    "monthly_anomalies": BoundaryCase(
        [
            make_row(f"{month}-01T00:00:00", dry=dry)
            for month, dry in [("2001-01", 0), ("2003-01", 2), ("2004-01", 7)]
        ]
        + [make_row("2004-02-01T00:00:00", dry=1)],
        "month, normal, anomaly, year_change",
        [
            ("2001-01", 3.0, -3.0, None),
            ("2003-01", 3.0, -1.0, None),
            ("2004-01", 3.0, 4.0, 5.0),
        ]
        + [("2004-02", None, None, None)],
    ),
    "weather_type_hours": BoundaryCase(
        make_station_series(
            "A",
            (0, "-RA:02 BR:1 |SN:03 |"),
            (0.5, "+RA:02 ra:1 FG: TSRA:9"),
            (24, "RA:02 RA:02"),
            field="weather",
        ),
        "code, hours, days, heavy_hours",
        [("RA", 2, 2, 1), ("BR", 1, 1, 0)],
    ),
    "hourly_resample": BoundaryCase(
        make_station_series("A", (-3, 0), (3, 4), (3.9, 8), (10, 1)),
        "hour, dry, filled",
        [(timestamp_at(hours=n - 3), float(n), 0 < n < 6) for n in range(7)]
        + [(timestamp_at(hours=10), 1.0, False)],
    ),
    "rolling_day_statistics": BoundaryCase(
        make_station_series("A", (0, 0), (0.5, 3), (23.9, 9), (24, 5)),
        "hour, numbers, mean, low, high, day_change",
        [
            (timestamp_at(), 2, 1.5, 0.0, 3.0, None),
            (timestamp_at(hours=23), 3, 4.0, 0.0, 9.0, None),
            (timestamp_at(hours=24), 2, 7.0, 5.0, 9.0, 3.5),
        ],
    ),
    "station_history": BoundaryCase(
        [
            make_row(timestamp_at(), lat="9"),
            make_row(timestamp_at()),
            make_row(timestamp_at(days=1), NAME=""),
            make_row(timestamp_at(days=2), lat="10.50"),
            make_row(timestamp_at(days=3)),
        ],
        "version, lat, valid_from, valid_to",
        [
            (1, "10.5", timestamp_at(), timestamp_at(days=2)),
            (2, "10.50", timestamp_at(days=2), timestamp_at(days=3)),
            (3, "10.5", timestamp_at(days=3), None),
        ],
    ),
    "heatmap_grid_pyramid": BoundaryCase(
        [
            make_row(lat=lat, lon=lon, dry=dry)
            for lat, lon, dry in [
                (90, 180, 1),
                (0, 90, 3),
                (-90, -180, 5),
                (0, 180.5, 9),
            ]
        ],
        "level, cell_x, cell_y, locations, mean",
        [
            (0, 3, 1, 2, 2.0),
            (0, 0, 0, 1, 5.0),
            (8, 1023, 511, 1, 1.0),
            (8, 768, 256, 1, 3.0),
            (8, 0, 0, 1, 5.0),
        ],
        where="level IN (0, 8)",
    ),
    "land_means": BoundaryCase(
        [
            make_row(lat=y, lon=x, dry=dry)
            for y, x, dry in [
                (10, 5, 1),
                (5, 10, 2),
                (0, 0, 6),
                (10, -1, 9),
                (5, 10.001, 9),
            ]
        ],
        "locations, mean",
        [(3, 3.0), (0, None), (0, None)],
        tables={"land_outlines": [(1, "square", SQUARE)]},
    ),
    # One location is at the cell centre and has weight 1. The other is across the antimeridian, 55.597 km away.
    "interpolated_surface": BoundaryCase(
        [
            make_row(lat=0.25, lon=179.75, dry=0),
            make_row(lat=0.25, lon=-179.75, dry=55.597**2 + 1),
        ],
        "locations, round(value, 4)",
        [(2, 1.0)],
        where="cell_x = 719 AND cell_y = 180",
    ),
    "neighbour_check": BoundaryCase(
        [
            make_row("2004-12-31T00:00:00", lat=lat, lon=lon, dry=dry)
            for lat, lon, dry in [
                (0, 180, 10),
                (0, -180, 1),
                (JUST_WITHIN, 180, 4),
                (-JUST_BEYOND, 180, 99),
            ]
        ]
        + [make_row(lat=0, lon=lon, dry=1) for lon in (180, -180)],
        "day, dry, neighbours, neighbour_median, difference",
        [
            (day(365), 10.0, 2, 2.5, 7.5),
            (day(365), 1.0, 2, 7.0, -6.0),
            (day(365), 4.0, 2, 5.5, -1.5),
        ],
    ),
    "neighbour_correlation": BoundaryCase(
        [
            make_row(timestamp_at(days=n - 2), lat=lat, lon=0, dry=dry)
            for lat, values in {
                0: "12345",
                JUST_WITHIN: "21435",
                -0.5: "77777",
                "0.0": "1234",
                -1.5: "12345",
            }.items()
            for n, dry in enumerate(values)
        ],
        "lat_a, lat_b, days, correlation, mean_difference",
        [("0", "0.899", 5, 0.8, 0.0), ("-0.5", "0", 5, None, 4.0)],
    ),
    # The three-hour maxima are 1 in 2003 and 3 in 2004, giving a mean of 2 and a standard deviation of sqrt(2).
    "rainfall_return_levels": BoundaryCase(
        make_station_series(
            "A",
            (-1, 1),
            (1, 0.5),
            (1.5, 2),
            (4, 2.5),
            (5, -9),
            (6, "T"),
            field="precipitation",
        ),
        "years, record, round(level, 4)",
        [(2, 3.0, round(2 + math.sqrt(2) * 3.13667, 4))],
        where="hours = 3 AND return_years = 100",
    ),
    # The years have interleaved highs and lows and equal winds. The later year is closer to the pooled distribution.
    "typical_weather_year": BoundaryCase(
        [
            make_row(f"{year}-01-0{n}T06:30:00", dry=2 * n + year - 2003, wind=1)
            for year in (2003, 2004)
            for n in (1, 2)
        ],
        "hour, score, dry",
        [(timestamp_at(hours=6), 0.0, 3.0), (timestamp_at(days=1, hours=6), 0.0, 5.0)],
    ),
    "archive_freshness": BoundaryCase(
        [],
        "member, sources, status, url",
        [
            ("a b.csv", 2, "current", "s/2004/a%20b.csv"),
            ("b.csv", 2, "stale", "t/2004/b.csv"),
        ]
        + [("c.csv", 1, "differs", "s/2004/c.csv"), ("d.csv", 0, "no_source", None)],
        tables={
            "year_archives": [
                (
                    1,
                    "in/2004.zip",
                    timestamp_at(),
                    make_zip({f"{name}.csv": "x\n" for name in ("a b", *"bcd")}),
                )
            ],
            "station_files": [
                ("s/2004/a%20b.csv", 200, None, "x\n"),
                ("t/2004/a b.csv", 200, timestamp_at(days=1), "y"),
                ("s/2004/b.csv", 200, None, "y"),
                ("t/2004/b.csv", 200, timestamp_at(seconds=1), "y"),
                ("s/2004/c.csv", 200, timestamp_at(), "x\r\n"),
                ("s/2003/d.csv", 200, timestamp_at(), "x\n"),
            ],
        },
    ),
    "recover_rejected_files": BoundaryCase(
        [],
        "source, position, repair, station, lat, dry",
        [
            ("a", 1, "by_name", 'q"r', "", 7.0),
            *(("b", n, "headerless", "A", "10.5", float(n)) for n in (1, 2)),
        ],
        tables={
            "station_files": [
                (url, 200, None, text)
                for url, text in {
                    "a": f"\ufeff\r\n{DRY.column},x,LONGITUDE,LATITUDE,DATE,STATION\r\n"
                    f'7,,1,,{timestamp_at().isoformat()},"q""r"\n1,2',
                    "b": make_csv_text(
                        [make_row("soon"), '"open', make_row(dry=2)],
                        header=make_csv_line(make_row(dry=1)),
                    ),
                    "twice": f"STATION,DATE,LATITUDE,LONGITUDE,DATE\nA,{timestamp_at().isoformat()},1,2,3",
                    "accepted": make_csv_text([make_row()]),
                }.items()
            ]
        },
    ),
}


@pytest.fixture(scope="module")
def checks(spark, tmp_path_factory):
    """Yield a future per case. Cases run concurrently because small Spark jobs spend most of their time waiting."""

    def run_case(name, data_dir):
        case = CASES[name]
        result_df = QUERIES[name].run(
            spark,
            write_tables(data_dir, observations=case.observations, **case.tables or {}),
        )
        assert_dataframe_rows(
            result_df.filter(case.where).selectExpr(
                *re.split(r", (?!\d)", case.columns)
            ),
            case.expected,
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_boundary_conditions(checks, name):
    checks[name].result()


def test_heatmap_marker_positions_and_colours(spark):
    points = [
        (DRY.label, -180.0, 90.0, 0.0, 0.0),
        (DRY.label, 90.0, -45.0, 1.0, 0.5),
        (DRY.label, 0.0, 0.0, 2.0, 1.0),
    ]
    svg = (
        draw_heatmaps(
            spark.createDataFrame(points, ["field", "x", "y", "value", "intensity"]),
            [DRY],
        )
        .first()
        .svg
    )
    markers = re.findall(
        r'<circle cx="(\d+)" cy="(\d+)" r="6" fill="rgb\((.*?)\)"', svg
    )
    assert sorted(markers) == [
        ("0", "0", "68,1,84"),
        ("540", "270", "253,231,37"),
        ("810", "405", "33,145,140"),
    ]
