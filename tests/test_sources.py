"""Tests for readers and writers, covering lossless round trips and large-file code paths."""

import csv
import gzip
import hashlib
import io
import random
import re
import time
import urllib.error
import urllib.request
import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from skyledger.operators.readings import required_columns
from skyledger.plans.analysis import read_result_text, write_averages_text
from skyledger.plans.ingestion import write_year_bundles
from skyledger.schema import DRY, FILE_COLUMNS
from skyledger.sources import bundles, downloads, station_csv
from skyledger.sources.files import export_files
from tests.building import (
    timestamp_at,
    make_csv_line,
    make_csv_text,
    make_row,
    make_dataframe,
)
from tests.comparing import assert_dataframe_rows, collect_rows

SPECIAL_CHARACTERS = "\",\\' \t\r\0#aé\U0001f600\ufeff\x85\u2028\ufffe\uffff"


def generate_special_character_rows(count, characters):
    rng = random.Random(1)
    column_names = [FILE_COLUMNS[0], "NAME", *FILE_COLUMNS[-2:]]
    return [
        make_row(timestamp_at(hours=n))
        | {
            name: "".join(rng.choices(characters, k=rng.randrange(5)))
            for name in column_names
        }
        for n in range(count)
    ]


def to_cell_lists(rows):
    return [[row.get(name) or None for name in FILE_COLUMNS] for row in rows]


def test_parsing_preserves_special_characters(spark):
    rows = generate_special_character_rows(500, SPECIAL_CHARACTERS)
    files_df = spark.createDataFrame(
        [(make_csv_text(rows),), (make_csv_text(rows, newline="\r\n"),)], "text string"
    )
    assert_dataframe_rows(
        station_csv.filter_valid_rows(station_csv.parse_files(files_df)),
        to_cell_lists(rows * 2),
    )


def test_quarantined_rows_include_line_number_and_reason(spark):
    line = make_csv_line(make_row())
    files = [
        ("a", "\n" + make_csv_text([line, "", line + ",", line[:-1], "x"])),
        ("b", "Not found\n" + line),
        ("c", "\r\n"),
    ]
    parsed_df = station_csv.parse_files(
        spark.createDataFrame(files, "url string, text string"), ["STATION"]
    )
    expected = [
        ("a", 5, "wrong_cell_count", line + ","),
        ("a", 6, "unclosed_quote", line[:-1]),
        ("a", 7, "wrong_cell_count", "x"),
        ("b", 1, "bad_header", "Not found"),
        ("c", 1, "empty", ""),
    ]
    assert_dataframe_rows(
        station_csv.select_quarantine_rows(parsed_df, "url", "line_number"), expected
    )


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    rows = [make_row(timestamp_at(hours=n), "Ö", dry=n) for n in range(300)]
    (tmp_path / "good one.csv").write_text(
        "\ufeff\r\n" + make_csv_text([*rows, "bad"], newline="\r\n")
    )
    (tmp_path / "latin.csv").write_text(make_csv_text(rows), encoding="latin-1")
    (tmp_path / "late-header.csv").write_text(
        make_csv_text(rows, header="notes") + make_csv_text(rows)
    )
    (tmp_path / "blank.csv").write_text("\r\n" * 20_000)
    (tmp_path / "small.csv").write_text(make_csv_text(rows[:1]))
    (tmp_path / "other.txt").write_text(make_csv_text(rows))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "30000")

    def read_folder(**options):
        return station_csv.read_station_folder(
            session, str(tmp_path), required_columns([DRY]), **options
        )

    assert station_csv.filter_valid_rows(read_folder()).count() == 601
    assert_dataframe_rows(
        read_folder(whole_file_bytes=10_000), collect_rows(read_folder())
    )


def test_export_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a plain file name"):
        export_files(
            spark.createDataFrame([("../a.csv", "text")], ["name", "content"]),
            str(tmp_path / "out"),
        )


def test_bundles_preserve_values_and_overwrite_only_affected_years(spark, tmp_path):
    prior_year_row = make_row("2003-06-01T00:00:00")
    rows = generate_special_character_rows(300, SPECIAL_CHARACTERS + "\n")
    initial_rows = [
        prior_year_row,
        *(make_row(timestamp_at(days=n), "replaced") for n in range(9)),
    ]
    write_year_bundles(
        make_dataframe(spark, "observations", initial_rows),
        str(tmp_path),
        zip_shards=True,
    )
    published_df = write_year_bundles(
        make_dataframe(spark, "observations", [*rows, make_row("soon")]),
        str(tmp_path),
        zip_shards=True,
    )

    assert_dataframe_rows(
        published_df.drop("year"), to_cell_lists([prior_year_row, *rows])
    )
    assert_dataframe_rows(
        spark.read.parquet(str(tmp_path / "undated")).select("DATE"), [("soon",)]
    )
    (bundle,) = (tmp_path / "bundles/year=2003").glob("*.csv.gz")
    assert gzip.decompress(bundle.read_bytes()).decode() == make_csv_text(
        [prior_year_row]
    )
    shards = [zipfile.ZipFile(path) for path in tmp_path.glob("zip/year=*/*.zip")]
    csv_texts = [
        shard.read(name).decode() for shard in shards for name in shard.namelist()
    ]
    archived_rows = [
        row
        for text in csv_texts
        for row in list(csv.reader(io.StringIO(text, newline="")))[1:]
    ]
    assert sorted(archived_rows) == sorted(
        [row.get(name, "") for name in FILE_COLUMNS] for row in [prior_year_row, *rows]
    )


def test_bundle_writer_starts_before_input_is_exhausted(spark, tmp_path):
    def yield_then_wait_for_output_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(tmp_path.rglob("*.csv.gz"))) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("the rows are held back")
            time.sleep(0.1)

    ids_df = spark.range(200_000, numPartitions=1).mapInArrow(
        yield_then_wait_for_output_files, "id long"
    )
    columns = (f"string(id) AS `{name}`" for name in FILE_COLUMNS)
    bundles.write_bundles(
        ids_df.filter("id < 10").selectExpr(*columns, "int(2003 + id % 2) AS year"),
        str(tmp_path),
    )
    published_rows = bundles.read_bundles(spark, str(tmp_path)).collect()
    assert sorted((row.STATION, row.year) for row in published_rows) == [
        (str(n), 2003 + n % 2) for n in range(10)
    ]


def test_executors_fetch_only_from_allowed_schemes(spark, tmp_path):
    (tmp_path / "a b.csv").write_bytes(b"body")
    existing_url = (tmp_path / "a b.csv").as_uri()
    missing_url = (tmp_path / "none.csv").as_uri()
    urls_df = spark.createDataFrame([(existing_url,), (missing_url,)], "url string")
    responses_df = downloads.network_fetcher(2, schemes=["file"])(urls_df)
    assert_dataframe_rows(
        responses_df,
        [(existing_url, "ok", 200, b"body"), (missing_url, "not_found", None, None)],
    )
    assert (
        downloads.network_fetcher(2)(urls_df)
        .filter(col("content").isNotNull())
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (
            urllib.error.HTTPError("url", 503, "busy", None, None),
            ("http_error", 503, None),
        ),
        (urllib.error.URLError("unknown host"), ("no_answer", None, None)),
        (TimeoutError(), ("no_answer", None, None)),
    ],
)
def test_request_errors_are_mapped_to_outcomes(monkeypatch, failure, answer):
    def raise_error(url, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    assert (
        downloads.request_url("https://stations.example/a.csv", 1, ["https"]) == answer
    )
