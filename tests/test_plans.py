"""Tests for batch job outputs, failure handling and reruns."""

import zipfile
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from skyledger.operators.sampling import sample_files
from skyledger.plans import (
    acquisition,
    analysis,
    ingestion,
    orders,
    serving,
    yearly_maps,
)
from skyledger.schema import DRY
from skyledger.sources import station_csv
from skyledger.sources.downloads import DownloadStore, table_fetcher
from tests.building import (
    timestamp_at,
    make_csv_text,
    make_row,
    make_dataframe,
    make_zip,
)
from tests.comparing import assert_dataframe_rows, collect_rows

BASE_URL = "https://stations.example/data"


def make_listing_html(*names):
    return "".join(f'<a href="{name}">' for name in names)


def read_table(spark, folder, name):
    return spark.read.parquet(str(folder / name))


class FakeFetcher:
    """A fake fetcher that returns predefined response bodies and counts requests per URL."""

    def __init__(self, spark, bodies):
        responses = [(url, 200, None, text) for url, text in bodies.items()]
        self.fetch = table_fetcher(make_dataframe(spark, "station_files", responses))
        self.asked = Counter()

    def __call__(self, urls_df):
        self.asked.update(row.url for row in urls_df.collect())
        return self.fetch(urls_df)


def test_acquisition_fetches_only_sampled_files_and_rerun_overwrites_archive(
    spark, tmp_path
):
    names = [f"{n}.csv" for n in range(20)]
    fetcher = FakeFetcher(
        spark,
        {
            f"{BASE_URL}/2004/": make_listing_html(*names),
            **{f"{BASE_URL}/2004/{name}": f"é {name}" for name in names},
        },
    )
    acquisition.acquire_site_archive(
        spark, BASE_URL, str(tmp_path), 2004, 5, 1, fetcher
    )
    fetcher.asked.clear()
    files = acquisition.acquire_site_archive(
        spark, BASE_URL, str(tmp_path), 2004, 3, 2, fetcher
    ).collect()

    assert (
        fetcher.asked == Counter([f"{BASE_URL}/2004/", *(file.url for file in files)])
        and len(files) == 3
    )
    archive = zipfile.ZipFile(tmp_path / "2004.zip")
    contents = {name: archive.read(name).decode() for name in archive.namelist()}
    assert contents == {file.file_name: f"é {file.file_name}" for file in files}
    for invalid_size in (-1, 21):
        with pytest.raises(ValueError, match=f"{invalid_size} files"):
            acquisition.acquire_site_archive(
                spark, BASE_URL, str(tmp_path), 2004, invalid_size, 0, fetcher
            )


def test_acquisition_reports_insufficient_files_and_failed_downloads(spark, tmp_path):
    pages = [
        (1, "a", 2002, timestamp_at(), make_listing_html("1.csv", "dead.csv")),
        (2, "b", 2002, timestamp_at(), make_listing_html("1.csv", "1.csv")),
    ]
    acquisition.acquire_year_archives(
        make_dataframe(spark, "listing_pages", pages),
        FakeFetcher(spark, {"a/1.csv": ""}),
        str(tmp_path),
    )
    assert_dataframe_rows(
        read_table(spark, tmp_path, "reports/2002/too_few_files"), [("b", 1)]
    )
    failed_df = read_table(spark, tmp_path, "reports/2002/failed_downloads")
    assert_dataframe_rows(
        failed_df.select("url", "outcome", "attempts"), [("a/dead.csv", "not_found", 2)]
    )
    assert [zipfile.ZipFile(path).namelist() for path in tmp_path.glob("*/*.zip")] == [
        ["1.csv"]
    ]


def test_backfill_resumes_missing_downloads_and_retries_once(spark, tmp_path):
    bodies = {f"s/{n}.csv": str(n) for n in range(9)}
    pages_df = make_dataframe(
        spark,
        "listing_pages",
        [
            (
                1,
                "s",
                2002,
                timestamp_at(),
                make_listing_html(*(f"{n}.csv" for n in range(10))),
            )
        ],
    )
    initial_fetcher = FakeFetcher(spark, bodies)
    backfill_fetcher = FakeFetcher(spark, bodies)
    store = DownloadStore(spark, str(tmp_path))

    def interrupt_after_first_batch(urls_df):
        if initial_fetcher.asked:
            raise KeyboardInterrupt
        return initial_fetcher(urls_df)

    with pytest.raises(KeyboardInterrupt):
        store.download(
            spark.createDataFrame([(url,) for url in bodies], "url string"),
            interrupt_after_first_batch,
            per_wave=4,
        )
    ledger_df = acquisition.backfill_downloads(
        pages_df, backfill_fetcher, str(tmp_path)
    )

    assert 0 < len(
        initial_fetcher.asked
    ) < 9 and initial_fetcher.asked + backfill_fetcher.asked == Counter(
        [*bodies, "s/9.csv", "s/9.csv"]
    )
    assert_dataframe_rows(
        ledger_df.select("url", "outcome"),
        [*((url, "ok") for url in bodies), ("s/9.csv", "not_found")],
    )
    assert_dataframe_rows(
        store.bodies().select("url", "content"),
        [(url, body.encode()) for url, body in bodies.items()],
    )


def test_yearly_maps_reuse_archives_without_refetching(spark, tmp_path):
    bodies = {
        f"s/{n}.csv": make_csv_text([make_row(dry=n, wind=2 * n)]) for n in range(6)
    }
    pages_df = make_dataframe(
        spark,
        "listing_pages",
        [
            (
                1,
                "s",
                2002,
                timestamp_at(),
                make_listing_html(*(f"{n}.csv" for n in range(7))),
            )
        ],
    )
    fetcher = FakeFetcher(spark, bodies)
    archive_dir = str(tmp_path / "archives")
    yearly_maps.publish_year_archives(
        pages_df, fetcher, str(tmp_path), shard_bytes=5000
    )
    assert len(list(tmp_path.glob("archives/year=2002/*.zip"))) > 1
    assert_dataframe_rows(
        yearly_maps.map_year_archives(spark, archive_dir, [DRY]).select(
            "year", "value"
        ),
        [(2002, 2.5)],
    )

    yearly_maps.listing_to_heatmap(pages_df, fetcher, str(tmp_path))
    assert len(list(tmp_path.glob("archives/year=2002/*.zip"))) == 1 and all(
        fetcher.asked[url] == 1 for url in bodies
    )
    assert ("s/6.csv", "not_found") in collect_rows(
        read_table(spark, tmp_path, "downloads/ledger").select("url", "outcome")
    )
    fetcher.asked.clear()
    yearly_maps.listing_to_heatmap(pages_df, fetcher, str(tmp_path), "WindSpeed")
    assert not fetcher.asked
    assert_dataframe_rows(
        read_table(spark, tmp_path, "layers/year=2002").select("title", "value"),
        [("WindSpeed Heatmap", 5.0)],
    )

    other_year_df = yearly_maps.listing_to_heatmap(
        pages_df.replace(2002, 2003, ["year"]), fetcher, str(tmp_path), "WindSpeed"
    )
    assert_dataframe_rows(other_year_df.select("year", "value"), [(2003, 5.0)])


def test_requests_sample_files_uniformly_and_independently(spark, tmp_path):
    pages_df = make_dataframe(
        spark,
        "listing_pages",
        [
            (
                1,
                f"{BASE_URL}/2002",
                2002,
                timestamp_at(),
                make_listing_html(*(f"{n}.csv" for n in range(5))),
            )
        ],
    )
    requests_df = make_dataframe(
        spark, "run_requests", [(n, None, BASE_URL) for n in range(1000)]
    )
    acquisition.plan_fetch_requests(requests_df, pages_df, str(tmp_path))
    manifest = collect_rows(read_table(spark, tmp_path, "manifest"))
    assert len(set(manifest)) == 2000
    assert all(
        340 < count < 460 for count in Counter(url for _, url in manifest).values()
    )


def test_sampling_is_deterministic_and_unbiased_and_validates_size(spark):
    urls = [(2002, f"{site}/{n}.csv") for site in "ab" for n in range(500)]
    files_df, duplicated_df = (
        spark.createDataFrame(rows, "year int, url string")
        for rows in (urls, urls[::-1] + urls[:500])
    )
    sample = collect_rows(sample_files(files_df, 200, seed=1))
    assert_dataframe_rows(sample_files(duplicated_df, Fraction(1, 5), seed=1), sample)
    assert 75 < sum(url.startswith("a") for _, _, url, _ in sample) < 125
    assert (
        len(
            {row[2] for row in sample}
            & {row.url for row in sample_files(files_df, 200, seed=2).collect()}
        )
        < 70
    )
    for invalid_size in (-1, 1001, Fraction(3, 2)):
        with pytest.raises(ValueError, match="draw"):
            sample_files(files_df, invalid_size, seed=1)


def test_analysis_writes_all_outputs_and_rerun_overwrites_them(spark, tmp_path):
    rows = [
        make_row(timestamp_at(), dry=10, wind=1),
        make_row(timestamp_at(days=1), dry=20),
        make_row(timestamp_at(days=70), dry=45),
        make_row("undated", dry="91s"),
    ]
    (tmp_path / "2004.zip").write_bytes(
        make_zip(
            {"a.csv": make_csv_text([*rows, "short"]), "b.csv": "x", "notes.txt": ""}
        )
    )
    (tmp_path / "broken.zip").write_bytes(b"made-up damage")
    output_dir = tmp_path / "out"
    analysis.analyze_archives(
        spark, str(tmp_path / "2004.zip"), str(output_dir), "Pressure"
    )
    analysis.analyze_archives(
        spark, str(tmp_path / "*.zip"), str(output_dir), "WindSpeed, DryBulb"
    )

    def read_text_output(name):
        return "".join(path.read_text() for path in (output_dir / name).glob("part-*"))

    assert (
        read_text_output("result.txt")
        == "('10.5', '20.5', [['10', '1'], ['20', ''], ['45', ''], ['91s', '']])\n"
    )
    assert (
        read_text_output("averages.txt")
        == "('10.5', '20.5', [[15.0, 1.0], [45.0, nan]])\n"
    )
    expected_layers = [
        ("DryBulbTemperature_heatmap_plot", 30.0),
        ("WindSpeed_heatmap_plot", 1.0),
    ]
    assert_dataframe_rows(
        read_table(spark, output_dir, "layers").select("layer", "value"),
        expected_layers,
    )
    expected_errors = [
        (None, "unreadable"),
        ("a.csv", "wrong_cell_count"),
        ("b.csv", "bad_header"),
    ]
    assert_dataframe_rows(
        read_table(spark, output_dir, "quarantine").select("member", "reason"),
        expected_errors,
    )
    assert not list(tmp_path.rglob("*.csv"))

    with pytest.raises(ValueError, match="no hourly field"):
        analysis.analyze_archives(
            spark, str(tmp_path / "2004.zip"), str(output_dir), "Snowfall"
        )
    with pytest.raises(PySparkException, match="invalid DATE 'undated'"):
        analysis.analyze_archives(
            spark, str(tmp_path / "2004.zip"), str(output_dir), strict=True
        )


def test_saved_averages_produce_one_layer_per_run_and_field(spark, tmp_path):
    line = "('1', '2', [[1.0, nan, 3.0]])"
    saved_lines = [
        (1, 7, "averages.txt-0", line),
        (2, 7, "averages.txt-1", line[:-1]),
        (3, 7, "result.txt", "not read"),
    ]
    analysis.map_saved_averages(
        make_dataframe(spark, "saved_lines", saved_lines), str(tmp_path)
    )
    layers = sorted(path.name for path in tmp_path.glob("layers/run_id=7/*"))
    assert layers == [
        "layer=DryBulbTemperature_heatmap_plot",
        "layer=WindSpeed_heatmap_plot",
    ]
    assert_dataframe_rows(read_table(spark, tmp_path, "quarantine"), saved_lines[1:2])
    analysis.read_saved_text(
        make_dataframe(spark, "saved_lines", saved_lines), str(tmp_path)
    )
    assert_dataframe_rows(read_table(spark, tmp_path, "quarantine"), saved_lines[1:])


def test_observation_store_is_partitioned_by_year_and_load_is_idempotent(
    spark, tmp_path
):
    text = make_csv_text(
        [
            make_row(timestamp_at(days=-1), dry=1),
            make_row(timestamp_at(), dry=2),
            make_row("soon"),
            "short",
        ]
    )
    files_df = spark.createDataFrame(
        [("a", text), ("b", "error page")], "url string, text string"
    )
    for _ in range(2):
        ingestion.load_observation_store(
            station_csv.parse_files(files_df, ingestion.STORE_COLUMNS), str(tmp_path)
        )
    year_df = ingestion.read_observation_store(spark, str(tmp_path), [2004])
    assert_dataframe_rows(
        year_df.select("url", "ts", "dry"), [("a", timestamp_at(), 2.0)]
    )
    assert all("year=2004" in file for file in year_df.inputFiles())
    expected_errors = [
        ("a", 4, "invalid_date", "soon"),
        ("a", 5, "wrong_cell_count", "short"),
        ("b", 1, "bad_header", "error page"),
    ]
    assert_dataframe_rows(read_table(spark, tmp_path, "quarantine"), expected_errors)


def test_validation_writes_malformed_lines(spark, tmp_path):
    responses_df = make_dataframe(
        spark,
        "station_files",
        [("a", 200, None, make_csv_text([make_row(), '"open'])), ("b", 200, None, "x")],
    )
    ingestion.validate_station_files(responses_df, str(tmp_path))
    assert_dataframe_rows(
        read_table(spark, tmp_path, "bad_lines"), [("a", 3, "unclosed_quote", '"open')]
    )


def test_unfulfilled_requests_are_reported(spark, tmp_path):
    archives_df = make_dataframe(
        spark,
        "year_archives",
        [(1, "good", timestamp_at(), make_zip({})), (2, "bad", timestamp_at(), b"")],
    )
    request_params = [("good", None), ("good", "snow"), ("bad", None), ("none", None)]
    requests_df = make_dataframe(
        spark,
        "run_requests",
        [(n, *[None] * 5, *params) for n, params in enumerate(request_params)],
    )
    serving.serve_analysis_requests(requests_df, archives_df, str(tmp_path))
    serving.resolve_fields(requests_df, str(tmp_path))
    expected_errors = [
        (1, "good", "no_matching_field"),
        (2, "bad", "no_readable_archive"),
        (3, "none", "no_readable_archive"),
    ]
    assert_dataframe_rows(read_table(spark, tmp_path, "unanswered"), expected_errors)
    assert_dataframe_rows(read_table(spark, tmp_path, "unmatched"), [(1, "snow")])


def test_runs_are_partitioned_by_branch(spark, tmp_path):
    requests_df = make_dataframe(
        spark,
        "run_requests",
        [
            (1, timestamp_at(days=1)),
            (2, timestamp_at(days=3)),
            (3, timestamp_at(days=4)),
            (4, None),
        ],
    )
    activities_df = make_dataframe(
        spark,
        "day_activities",
        [("friday", True, "balloon launch"), ("sunday", False, "standby")],
    )
    serving.route_runs_by_day(requests_df, activities_df, str(tmp_path))
    for branch, expected in {
        "weekday": [(1,)],
        "weekend": [(2,)],
        "set_aside": [(3,), (4,)],
    }.items():
        assert_dataframe_rows(
            read_table(spark, tmp_path, f"runs/branch={branch}").select("request_id"),
            expected,
        )


def test_order_report_writes_lines_grand_total_and_quarantine(spark, tmp_path):
    documents = [(1, None, '{"a": 1.5, "b": 2}')] * 2 + [
        (2, None, '{"a": -1}'),
        (3, None, '{"a": null}'),
    ]
    orders.order_totals_report(
        make_dataframe(spark, "order_documents", documents), str(tmp_path)
    )
    expected_lines = [("Total order value is: 3.50",), ("Total order value is: -1.00",)]
    assert_dataframe_rows(spark.read.text(str(tmp_path / "report")), expected_lines)
    assert_dataframe_rows(
        read_table(spark, tmp_path, "grand_total"),
        [(2, 2.5, "Total order value is: 2.50")],
    )
    assert_dataframe_rows(
        read_table(spark, tmp_path, "quarantine"), [(3, '{"a": null}')]
    )
