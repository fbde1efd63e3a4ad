"""Synthetic edge-case tables: malformed values and dates, boundary coordinates, long chains, skew and corrupt files."""

import datetime
import math
import random
from pathlib import Path

from skyledger.schema import FILE_COLUMNS
from tests.building import (
    timestamp_at,
    make_csv_line,
    make_csv_text,
    make_corrupt_zip,
    make_row,
    write_tables,
    make_zip,
)

EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "91s",
    "s",
    "7 s",
    "T",
    "VRB",
    "NaN",
    "inf",
    "5d",
    "0x1p3",
    "1e999",
    "1,000",
    "４２",
    "1\x01",
]
EDGE_CASE_NUMBERS = [
    " 7 ",
    "7\n",
    "\t-3",
    "+5",
    ".5",
    "5.",
    "1e2",
    "-0",
    "007",
    "999",
    "-9999",
]
INVALID_DATES = [
    None,
    "",
    "2004",
    "2003-02-29T00:00:00",
    "2004-01-01T24:00:00",
    "2004-01-01T00:00:60",
]
INVALID_DATES += [
    "0000-01-01T00:00:00",
    "2004-01-01 00:00:00",
    "2004-01-01T00:00:00Z",
    "2004-01-01T00:00:00\n",
]
INVALID_DATES += [" 2004-01-01T00:00:0"]
EDGE_CASE_DATES = [
    "0001-01-02T00:00:00",
    "1582-10-10T12:00:00",
    "1969-12-31T23:59:59",
    "2004-04-04T02:30:00",
]
EDGE_CASE_DATES += ["2004-10-31T01:30:00", "2004-02-29T23:59:59", "9999-12-30T23:59:59"]
EDGE_CASE_COORDINATES = [
    ("90", "0"),
    ("89.7", "-120"),
    ("89.6", "100"),
    ("-90", "180"),
    ("-89.5", "33"),
]
EDGE_CASE_COORDINATES += [
    ("0", "180"),
    ("0", "-180"),
    ("0.2", "179.8"),
    ("-0.1", "-179.7"),
]
EDGE_CASE_COORDINATES += [
    ("10.5", "20.5"),
    ("10.50", "20.5"),
    (" 10.5", "+20.5"),
    ("0", "0"),
]
EDGE_CASE_COORDINATES += [
    ("91", "0"),
    ("10", "181"),
    (None, ""),
    ("", "5"),
    ("N'1\\", "e"),
    ("\U0001f600", "1"),
    ("１", "1"),
]
WEATHER_CODES = [
    "-RA:02 BR:1 |SN:03 |RA",
    "+RA:02 RA:1",
    "+SN:3  FG:2",
    "ra:1 RAX:1 RA: -+RA:1",
    "|RA:1",
    "TS:7\n",
    None,
]
SKY_CONDITIONS = [
    "CLR:00",
    "FEW:02 5 BKN:07 50",
    "OVC:08 9 BKN:07 10",
    "VV:09 1s",
    "SCT:04s 3",
    "OVC:08",
    "XBKN:07 1",
    None,
]
BASE_URL = "https://stations.example/data"


def _generate_observations(rng: random.Random) -> list[dict]:
    def maybe_edge_case(value):
        return (
            rng.choice(EDGE_CASE_CELLS + EDGE_CASE_NUMBERS)
            if rng.random() < 0.06
            else value
        )

    def make_observation(time, station, lat, lon, **overrides):
        seasonal_offset = (
            25 * math.sin(time.toordinal() / 58)
            if isinstance(time, datetime.datetime)
            else 0
        )
        dry = round(
            40 + seasonal_offset + rng.gauss(0, 4) + rng.choice([0] * 30 + [45])
        )
        defaults = {
            "dry": maybe_edge_case(dry),
            "wet": maybe_edge_case(dry - rng.randint(-2, 9)),
            "dew": maybe_edge_case(dry - rng.randint(-2, 15)),
            "humidity": maybe_edge_case(rng.randint(0, 100)),
            "wind": maybe_edge_case(rng.choice([0, 5, 10, 12.5, 25, 30])),
            "gust": maybe_edge_case(rng.choice([None, 20, 45])),
            "direction": maybe_edge_case(
                rng.choice([0, 22.5, 90, 180, 337.5, 350, 360, "VRB"])
            ),
            "precipitation": maybe_edge_case(rng.choice(["0.00", "T", "0.02", "0.3"])),
            "weather": rng.choice(WEATHER_CODES),
            "sky": rng.choice(SKY_CONDITIONS),
            "REPORT_TYPE": rng.choice(
                ["FM-15", "FM-15", "FM-15 ", None, "", " SOD ", "sod", "SOM  "]
            ),
            "NAME": rng.choice(['NORTH, "OLD" FIELD'] * 30 + [None, "", "north"]),
            "ELEVATION": "12.5",
            "DailyMaximumDryBulbTemperature": maybe_edge_case(dry + rng.randint(-3, 9)),
            "DailyMinimumDryBulbTemperature": maybe_edge_case(dry - rng.randint(-3, 9)),
            "MonthlyMeanTemperature": maybe_edge_case(dry),
            "REM": rng.choice(
                [None] * 9 + [' a,"b"\\', "two\r\nlines\n", "é\U0001f600\0"]
            ),
        }
        return make_row(time, station, lat, lon, **defaults | overrides)

    rows = [make_observation(date, "undated", "1", "1") for date in INVALID_DATES]
    rows += [
        make_observation(date, date, "2", "2", dry=10, wind=30)
        for date in EDGE_CASE_DATES
    ]
    days = [*range(-370, -362), *range(-300, -297), *range(-4, 5), 94]
    for index, (lat, lon) in enumerate(EDGE_CASE_COORDINATES):
        station = [None, "", f"S{index // 2}"][min(index, 2)]
        times = (
            timestamp_at(days=day, hours=hour)
            for day in days
            for hour in (0, 6, 12, 18)
            if rng.random() < 0.9
        )
        rows += [make_observation(time, station, lat, lon) for time in times]
    # One station is a hot key with a third of the rows; another has a temperature sensor stuck for weeks.
    rows += [
        make_observation(
            timestamp_at(days=-10, minutes=rng.randrange(30_000)),
            "busy",
            "10.6",
            "20.6",
        )
        for _ in range(1500)
    ]
    stuck_values = (
        ["5"] * 70 + ["5.0", None, "5", "5"] + ["6"] * 5 + ["7"] * 4 + ["5"] * 33
    )
    rows += [
        make_observation(timestamp_at(hours=6 * step), "stuck", "45", "45", dry=dry)
        for step, dry in enumerate(stuck_values)
    ]
    # Chains of locations spaced just under 1, 50 and 100 km apart.
    rows += [
        make_observation(timestamp_at(), None, f"{30 + step * 0.0089:.4f}", "-60")
        for step in range(150)
    ]
    rows += [
        make_observation(timestamp_at(), f"C{step}", f"{10 + step * 0.44:.2f}", "-100")
        for step in range(120)
    ]
    rows += [
        make_observation(
            timestamp_at(days=n // 3),
            f"R{n}",
            "0",
            f"{n * 0.89 + 20:.2f}",
            precipitation=1,
        )
        for n in range(100)
    ]
    rows += [
        make_observation(timestamp_at(), "respelt", "-20." + "0" * zeros, "7")
        for zeros in range(12)
    ]
    rows += [dict(zip(FILE_COLUMNS, FILE_COLUMNS))] * 3
    rows += rng.sample(rows, 100) + [
        row | {"HourlyDryBulbTemperature": maybe_edge_case("1")}
        for row in rng.sample(rows, 100)
    ]
    rng.shuffle(rows)
    arrival_times = [
        timestamp_at(days=-400),
        timestamp_at(seconds=-1),
        timestamp_at(),
        timestamp_at(hours=48),
        timestamp_at(hours=48, microseconds=1),
        timestamp_at(days=200),
    ]
    rows = [
        row | {"line_id": line_id, "received_at": rng.choice(arrival_times)}
        for line_id, row in enumerate(rows)
    ]
    return (
        rows
        + rng.sample(rows, 50)
        + [next(row for row in rows if row["STATION"] == "busy")] * 700
    )


def _generate_station_csvs(rng: random.Random, rows: list[dict]) -> list[str]:
    single_line_rows = [row for row in rows if "\n" not in make_csv_line(row)]

    def sample_rows():
        return rng.sample(single_line_rows, 40)

    line = make_csv_line(make_row(dry=3))
    unquoted_line = ",".join(
        ["A", "2004-01-01T00:00:00", "1'", "2\\", *[""] * 6, "it's", *[""] * 114]
    )
    return [
        *(make_csv_text(sample_rows()) for _ in range(4)),
        "\ufeff\r\n\n" + make_csv_text(["", *sample_rows(), ""], newline="\r\n"),
        make_csv_text(
            [
                unquoted_line,
                line + ",",
                line[:-3],
                " ",
                FILE_COLUMNS,
                *sample_rows(),
                line[:-1],
            ],
            ",".join(FILE_COLUMNS),
        )[:-1],
        make_csv_text([]),
        make_csv_text(
            sample_rows(), [FILE_COLUMNS[1], FILE_COLUMNS[0], *FILE_COLUMNS[2:]]
        ),
        make_csv_text(sample_rows(), [name.lower() for name in FILE_COLUMNS]),
        " \n" + make_csv_text(sample_rows()),
        "<html>Not found</html>",
        "\ufeff\n\r\n",
        "",
    ]


def _build_files_and_listings(csv_texts: list[str]) -> tuple[list[tuple], list[tuple]]:
    names = [
        "a+b%20c.csv",
        "up%2F..%2Fx.csv",
        "%C3%B6_50%.csv",
        "q.csv?v=1&w=2",
        *(f"{n}.csv" for n in range(9)),
    ]
    files = [
        (f"{BASE_URL}/2002/{name}", 200, None, text)
        for name, text in zip(names, csv_texts)
    ]
    files += [
        (f"{BASE_URL}/2002/old/0.csv", 200, None, csv_texts[1]),
        (f"{BASE_URL}/2003/0.csv", 200, None, csv_texts[2]),
    ]
    files += [
        (f"{BASE_URL}/2003/{n}.csv", status, None, csv_texts[0])
        for n, status in [(1, 404), (2, None)]
    ]
    files += [(f"{BASE_URL}/2003/3.csv", 200, None, None)]

    def render_page(*links):
        return "".join(
            f'<a href="{link.replace("&", "&amp;")}">file</a>\n' for link in links
        )

    decoy_html = '<!-- <a href="no.csv"> --><abbr href="no.csv"><a name=top><a data-href="no.csv" HREF = /old/0.csv>'
    pages = [
        (
            1,
            f"{BASE_URL}/2002/",
            2002,
            timestamp_at(days=1),
            render_page("0.csv", "gone.csv"),
        ),
        (2, f"{BASE_URL}/2002/", 2002, timestamp_at(days=2), None),
        (3, f"{BASE_URL}/2002/", 2002, timestamp_at(days=3), render_page("readme.txt")),
        (
            4,
            f"{BASE_URL}/2002/",
            2002,
            timestamp_at(days=3),
            render_page(*names, "0.csv", "x.CSV", "x.csv.gz", "", "gone.csv")
            + decoy_html,
        ),
        (5, f"{BASE_URL}/2002", 2002, timestamp_at(), render_page("0.csv")),
        (
            6,
            f"{BASE_URL}/2003//",
            2003,
            timestamp_at(),
            render_page(*(f"{n}.csv" for n in range(5))),
        ),
        (7, f"{BASE_URL}/2004/", 2004, timestamp_at(), render_page("0.csv")),
        (8, f"{BASE_URL}/2004/", 2004, timestamp_at(days=1), None),
        (
            9,
            "https://dead.example/2002",
            2002,
            timestamp_at(),
            render_page("1.csv", "2.csv"),
        ),
    ]
    return files, pages


def _build_archives(csv_texts: list[str]) -> list[tuple]:
    all_members = [(f"{n}.csv", text) for n, text in enumerate(csv_texts)]
    all_members += [
        ("0.csv", csv_texts[1]),
        ("sub/", ""),
        ("sub/0.csv", csv_texts[0]),
        ("X.CSV", csv_texts[0]),
        ("also.csv", ""),
    ]
    all_members += [
        (
            "latin.csv",
            make_csv_text([make_row(station="Ö", lat="1", lon="1", dry=3)]).encode(
                "latin-1"
            ),
        )
    ]
    one_file_zip = make_zip({"0.csv": csv_texts[0]})
    two_file_zip = make_zip({"0.csv": csv_texts[0], "1.csv": csv_texts[1]})
    contents_by_path = {
        "/tmp/archives/2004.zip": [
            two_file_zip,
            one_file_zip,
            make_zip(all_members),
            make_corrupt_zip({"0.csv": csv_texts[3]}),
        ],
        "/in/emptied.zip": [two_file_zip, make_zip({})],
        "/in/refilled.zip": [
            two_file_zip,
            make_zip({"notes.txt": "none"}),
            one_file_zip,
        ],
        "/in/back.zip": [
            one_file_zip,
            make_zip({"0.csv": csv_texts[2], "2.csv": csv_texts[2]}),
            None,
            two_file_zip,
        ],
        "/in/broken.zip": [None, b"", b"not a zip", two_file_zip[:-9]],
        "/in/../odd name=%.zip": [one_file_zip, one_file_zip],
    }
    versions = [
        (path, timestamp_at(days=n // 2), content)
        for path, contents in contents_by_path.items()
        for n, content in enumerate(contents)
    ]
    return [(archive_id, *version) for archive_id, version in enumerate(versions, -1)]


def _generate_requests(rng: random.Random, paths: list[str]) -> list[tuple]:
    keywords = [
        None,
        "",
        " , ",
        "wind",
        "\tPRESSURE ,Bulb,bulb",
        "hourly",
        "Wind Speed",
        ".*",
        "%",
        "sKy",
        "sky",
    ]
    times = [
        None,
        timestamp_at(),
        timestamp_at(microseconds=-1),
        timestamp_at(days=1),
        timestamp_at(days=94, hours=2.5),
        *(timestamp_at(days=-n / 2) for n in range(14)),
    ]
    return [
        (
            request_id,
            rng.choice(times),
            rng.choice([None, BASE_URL, f"{BASE_URL}//", "https://unknown.example"]),
            rng.choice([None, 1900, 2002, 2003, 2004, 2025]),
            rng.choice([None, -1, 0, 1, 5, 16, 2**31 - 1]),
            None,
            rng.choice([None, "/in/never.zip", *paths]),
            rng.choice(keywords),
        )
        for request_id in range(300)
    ]


def _build_saved_lines() -> list[tuple]:
    lines = [
        "('1', '2', [[1.5, nan, -2e1], [.5, nan, 3.]])",
        "('1', '2', [[4, nan, -8.5]])",
        "('', '2', [[9.0, 9.0, 9.0]])",
        "('[1]', ', ', [[1, 2, 3]])",
        "('1', '2', [])",
        "('1', '2', [['91s', '', ' 7 '], [', ', '], [', 'nan']])",
        "('1', '2', [[1, 2, 3], [1, 2]])",
        "('1', '2', [[1,2,3]])",
        "('1', '2', [[1, inf, 3]])",
        "('1\\'', '2', [[1, 2, 3]])",
        "('1', '2', [[1, 2, 3]])\n",
        "('1', '2', [[1, 2, 3]]",
        "('3', '4', [{}])".format(", ".join(["['1', '2', '3']"] * 20_000)),
        "",
        None,
    ]
    files = [
        (1, "averages.txt-00000-of-00002"),
        (2, "averages.txt"),
        (1, "result.txt-0"),
        (1, "old-averages.txt"),
    ]
    return [
        (n, run, name, line)
        for n, (run, name, line) in enumerate(
            (*f, line) for f in files for line in lines
        )
    ]


def _generate_order_documents(rng: random.Random) -> list[tuple]:
    payloads = [
        '{"a": 1, "\\u0061": 2.5, "A ": -1e1}',
        '{"a": null, "a": 3}',
        '{"": -0.001}',
        " {}\n",
        '{"end": 7}',
    ]
    payloads += [
        '{"a": "1"}',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1, "a": true}',
        '{"a": [1]}',
        "[{}]",
        "1",
    ]
    payloads += [
        '{"a": 1,}',
        '{"a": 1',
        "",
        None,
        "{" + ", ".join(f'"{n % 2500}": {n}' for n in range(3000)) + "}",
    ]
    times = [
        None,
        timestamp_at(),
        timestamp_at(seconds=-1),
        timestamp_at(days=94, hours=2.5),
    ]
    documents = [
        (doc_id, rng.choice(times), payload)
        for doc_id, payload in enumerate(payloads * 3)
    ]
    return documents + rng.sample(documents, 20)


def _build_land_polygons() -> list[tuple]:
    def make_ring(*vertices):
        return [vertex and {"lon": vertex[0], "lat": vertex[1]} for vertex in vertices]

    return [
        (
            1,
            "edges and corners",
            make_ring((0, 0), (20.5, 0), (20.5, 45), (45, 45), (0, 45), (0, 0)),
        ),
        (
            2,
            "open, crossing itself",
            make_ring((-120, 5), (-50, 70), (-50, 5), (-120, 70)),
        ),
        (3, None, make_ring((-200, -100), (200, -100), (200, 100), (-200, 100))),
        (4, "no ring", None),
        (5, "two vertices", make_ring((0, 0), (2, 2))),
        (6, "null vertex", make_ring((0, 0), (50, 0), None, (0, 50))),
        (7, "null coordinate", make_ring((0, 0), (50, 0), (50, None), (0, 50))),
    ]


def write_edge_case_tables(folder: Path) -> str:
    """Write the edge-case tables using a fixed seed and return the directory path."""
    rng = random.Random(1)
    observations = _generate_observations(rng)
    csv_texts = _generate_station_csvs(rng, observations)
    (files, pages), archives = _build_files_and_listings(csv_texts), _build_archives(
        csv_texts
    )
    return write_tables(
        folder,
        observations=observations,
        station_files=files,
        listing_pages=pages,
        year_archives=rng.sample(archives, len(archives)),
        run_requests=_generate_requests(rng, [path for _, path, _, _ in archives]),
        saved_lines=_build_saved_lines(),
        order_documents=_generate_order_documents(rng),
        day_activities=[
            ("monday", True, "Mast  check"),
            ("thursday", False, "day off"),
            ("saturday", True, "50% duty"),
            ("sunday", False, ""),
            ("Friday", True, "misspelt"),
        ],
        land_outlines=_build_land_polygons(),
    )
