"""Tests for column expressions, using hand-picked cases and fuzzing against Python's standard library."""

import datetime
import html.parser
import itertools
import json
import math
import random
import urllib.parse

import pytest
from pyspark.sql.functions import col, struct

from skyledger.functions import amounts, cells, clock, links, sphere
from skyledger.schema import FILE_COLUMNS, HOURLY_FIELDS, select_fields
from tests import brute_force
from tests.awkward import (
    INVALID_DATES,
    EDGE_CASE_CELLS,
    EDGE_CASE_DATES,
    EDGE_CASE_NUMBERS,
)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.fixture(params=[("UTC", "true"), ("Pacific/Kiritimati", "false")])
def any_session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param[0])
    session.conf.set("spark.sql.ansi.enabled", request.param[1])
    return session


def test_hourly_fields_match_hourly_columns_in_order():
    assert len(set(FILE_COLUMNS)) == 125
    assert [field.column for field in HOURLY_FIELDS] == [
        name for name in FILE_COLUMNS if name.startswith("Hourly")
    ]


def test_number_parsing_accepts_only_finite_decimals(any_session):
    short_strings = (
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("19.-e df/:", repeat=length)
    )
    texts = [*EDGE_CASE_CELLS, *EDGE_CASE_NUMBERS, "9" * 400, "1e308", *short_strings]
    assert evaluate_column_function(any_session, cells.number, texts) == [
        brute_force.number(text) for text in texts
    ]


def test_flagged_numbers(spark):
    texts = ["91s", "-1.5 s", "91", "91S", "91s ", "91ss", "s", None]
    assert (
        evaluate_column_function(spark, cells.flagged_number, texts)
        == [91, -1.5] + [None] * 6
    )


def test_timestamp_parsing_is_strict_and_timezone_independent(any_session):
    texts = [*INVALID_DATES, *EDGE_CASE_DATES, "1994-12-31T12:00:00"]
    timestamps = [brute_force.parse_timestamp(text) for text in texts]

    def derive_time_columns(column):
        ts = clock.observation_time(column)
        return struct(
            ts,
            clock.from_epoch_hours(clock.to_epoch_hours(ts)),
            clock.month_label(ts),
            clock.day_name(ts),
        )

    df = any_session.createDataFrame([(text,) for text in texts], "cell string")
    derived_df = df.select(derive_time_columns("cell").alias("all"))
    actual_rows = zip(
        *(column.to_pylist() for column in derived_df.select("all.*").toArrow().columns)
    )
    for timestamp, actual in zip(timestamps, actual_rows, strict=True):
        expected = timestamp and (
            timestamp,
            timestamp.replace(minute=0, second=0),
            timestamp.isoformat()[:7],
            f"{timestamp:%A}".lower(),
        )
        assert actual == (expected or (None,) * 4)


def test_day_types(spark):
    days = [datetime.date(2024, 1, day) for day in (5, 6, 7, 8)] + [None]
    assert evaluate_column_function(spark, clock.day_type, days, "date") == [
        "weekday",
        "weekend",
        "weekend",
        "weekday",
        None,
    ]


def test_distances_across_antimeridian_and_pole(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 0.0, 180.0),
    ]

    def compute_distance(pair):
        return sphere.distance_km(
            sphere.to_cartesian(pair[0], pair[1]), sphere.to_cartesian(pair[2], pair[3])
        )

    km_per_degree = math.radians(6371)
    assert evaluate_column_function(
        spark, compute_distance, pairs, "array<double>"
    ) == pytest.approx([km_per_degree, km_per_degree, 0, 180 * km_per_degree])


class AnchorParser(html.parser.HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.targets = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.targets += [
            value or "" for name, value in attrs if (tag, name) == ("a", "href")
        ][:1]


def test_link_extraction_matches_html_parser(spark):
    rng = random.Random(1)
    attributes = [
        'href="a.csv"',
        "HREF='b\"c'",
        "href=c/d.csv",
        'href = \n"x>y"',
        'href=""',
        "href",
        'href=" p "',
    ]
    attributes += [
        'data-href="n"',
        'title="href=z"',
        "title='<a href=q>'",
        "x",
        "hreflang=en",
        'href="<!--"',
    ]
    attributes += ['href="&amp;amp;&#x2e;&ouml;"', "href=a=b&c", "href=it's"]
    templates = [
        "{}",
        "{}",
        "{}",
        "<!-- {} -->",
        "<script>{}</script>",
        '<STYLE type="x">{}</STYLE >',
        "a < b{}",
    ]
    templates += ["it's</a>{}", "<!-- <script> -->{}", "<scripts>{}"]

    def generate_tag():
        attrs = "".join(
            rng.choice(" \n") + attr
            for attr in rng.choices(attributes, k=rng.randrange(4))
        )
        return f"<{rng.choice(['a', 'A', 'a', 'abbr', 'link'])}{attrs}{rng.choice(['>', ' >', ' />'])}"

    pages = [
        "".join(
            rng.choice(templates).format(generate_tag())
            for _ in range(rng.randrange(5))
        )
        for _ in range(3000)
    ]
    pages += [generate_tag() * 50_000, '<a href="1"><a href="cut off']
    assert evaluate_column_function(spark, links.anchor_targets, pages) == [
        AnchorParser(page).targets for page in pages
    ]


def test_url_file_name_matches_urllib_unquote(spark):
    rng = random.Random(2)
    parts = (
        "% %20 + a / é %2F %25 %2 %-1 %C3 %B6 %ED %A0 %80 %F0 %9F %e2 %82 %FF".split()
    )
    urls = ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(5000)]
    assert evaluate_column_function(spark, links.url_file_name, urls) == [
        urllib.parse.unquote(url.split("/")[-1]) for url in urls
    ]


def parse_amounts_strict(payload):
    try:
        document = json.loads(
            payload, parse_int=float, parse_constant=lambda name: float("not " + name)
        )
    except ValueError:
        return None
    is_valid = isinstance(document, dict) and all(
        type(v) is float and math.isfinite(v) for v in document.values()
    )
    return document if is_valid else None


def test_parse_amounts_matches_strict_json_parser(spark):
    rng = random.Random(3)
    keys = [
        '"a"',
        '"b"',
        r'"\u0061"',
        '""',
        '"end"',
        '"$"',
        r'"a\"b"',
        r'"\\"',
        '"é"',
    ] * 4
    keys += ["'a'", "a", r'"\x"', '"\t"']
    values = ["1", "2.5", "-0", "1e2", "1" * 40] * 8 + [
        "1E+400",
        "null",
        "true",
        '"5"',
        "[1]",
        '{"a":1,"a":2}',
    ]
    values += ["NaN", "Infinity", "01", "+1", ".5", "5.", '""']
    # Tokens inserted at the start, end or a random offset to simulate corrupt payloads.
    noise_tokens = [
        "]",
        "[",
        ",",
        " ",
        "\n",
        "}",
        "{}",
        ",{}",
        ',{"end":0}]',
        '"',
        "\\",
        "x",
        "/*c*/",
        "null",
        ",1",
    ]

    def generate_payload():
        text = (
            "{"
            + ", ".join(
                f"{rng.choice(keys)}:{rng.choice(values)}"
                for _ in range(rng.randrange(4))
            )
            + "}"
        )
        offset = rng.choice([0, len(text), rng.randrange(len(text))])
        return (
            text
            if rng.random() < 0.6
            else text[:offset] + rng.choice(noise_tokens) + text[offset:]
        )

    payloads = [generate_payload() for _ in range(5000)]
    parsed = [
        None if orders is None else dict(orders)
        for orders in evaluate_column_function(spark, amounts.parse_amounts, payloads)
    ]
    assert parsed == [parse_amounts_strict(payload) for payload in payloads]


def test_report_lines(spark):
    lines = evaluate_column_function(
        spark, amounts.report_line, [1236.7, -0.004, -0.25, 12345678.0, None], "double"
    )
    expected_totals = ["1236.70", "0.00", "-0.25", "12345678.00"]
    assert lines == [
        *(f"Total order value is: {total}" for total in expected_totals),
        None,
    ]
