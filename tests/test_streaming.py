"""Tests for streaming jobs with late data, including micro-batches that are applied, fail before commit and are replayed."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from skyledger.sources.tables import table_schema
from skyledger.streaming.conditions import FrostSpells, LatestConditions, WindAlerts
from skyledger.streaming.orders import DailyOrderTotals, OrderAmounts
from skyledger.streaming.readings import CorrectedReadings, DistinctReadings
from skyledger.streaming.requests import (
    NewFiles,
    RequestArchiveMatcher,
    union_requests_and_arrivals,
)
from tests.building import (
    make_arrow_table,
    timestamp_at,
    make_csv_text,
    make_row,
    make_dataframe,
    make_zip,
)
from tests.comparing import assert_dataframe_rows


class StreamingJobHarness:
    """Writes rows to streaming source directories and processes them with a new job instance on each run."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def deliver(self, table_name, rows):
        (self.folder / table_name).mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), self.folder / "unfinished")
        (self.folder / "unfinished").rename(
            self.folder / table_name / f"{uuid.uuid4()}.parquet"
        )
        return self.spark.readStream.schema(table_schema(table_name)).parquet(
            str(self.folder / table_name)
        )

    def run(self, job_class, stream_df, **options):
        return job_class(self.spark, str(self.folder / "job"), **options).catch_up(
            stream_df
        )

    def run_with_a_stop(self, job_class, stream_df):
        class FailingJob(job_class):
            def apply(self, batch_df, batch_id):
                super().apply(batch_df, batch_id)
                raise RuntimeError("stopped on purpose")

        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            self.run(FailingJob, stream_df)
        return self.run(job_class, stream_df)

    def both(self, job_class, table_name, first_batch, second_batch):
        self.run(job_class, self.deliver(table_name, first_batch))
        return self.run_with_a_stop(job_class, self.deliver(table_name, second_batch))


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def make_station_archive(**members):
    return make_zip(
        {
            f"{name}.csv": make_csv_text([make_row(lat=dry, dry=dry)])
            for name, dry in members.items()
        }
    )


def test_running_job_processes_new_files(spark, feed, tmp_path):
    job = CorrectedReadings(spark, str(tmp_path / "job"))
    query = job.start(
        feed.deliver("observations", [make_row(timestamp_at())]), interval="1 second"
    )
    try:
        query.processAllAvailable()
        feed.deliver("observations", [make_row(timestamp_at(hours=1))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_dataframe_rows(
        job.result().select("ts"), [(timestamp_at(),), (timestamp_at(hours=1),)]
    )


def test_older_version_does_not_overwrite_newer_version(feed):
    first_batch = [
        make_row(timestamp_at(), dry=1, received_at=timestamp_at(days=5)),
        make_row(timestamp_at(days=40), dry=2, received_at=timestamp_at(days=41)),
    ]
    second_batch = [
        make_row(timestamp_at(), dry=9, received_at=timestamp_at(days=4)),
        make_row(timestamp_at(days=40), dry="", received_at=timestamp_at(days=42)),
    ]
    job = feed.both(CorrectedReadings, "observations", first_batch, second_batch)
    assert_dataframe_rows(
        job.result().select("ts", "dry"),
        [(timestamp_at(), 1.0), (timestamp_at(days=40), None)],
    )


@pytest.mark.parametrize("kind", [CorrectedReadings, DistinctReadings])
def test_unaffected_daily_partitions_are_not_rewritten(feed, kind):
    job = feed.run(
        kind,
        feed.deliver(
            "observations", [make_row(timestamp_at()), make_row(timestamp_at(days=1))]
        ),
        period="day",
    )
    original_files = job.readings.read(["2004-01-01"]).inputFiles()
    job = feed.run(
        kind,
        feed.deliver(
            "observations",
            [make_row(timestamp_at(days=1)), make_row(timestamp_at(hours=30))],
        ),
        period="day",
    )
    assert job.result().count() == 3
    assert (
        original_files
        and job.readings.read(["2004-01-01"]).inputFiles() == original_files
    )


def test_deduplicates_across_restarts(feed):
    job = feed.both(
        DistinctReadings,
        "observations",
        [make_row(dry=1)],
        [make_row(dry=1, REM=""), make_row(dry="1 "), make_row(dew=1)],
    )
    assert_dataframe_rows(
        job.result().select("HourlyDryBulbTemperature"), [("1",), ("1 ",), ("",)]
    )


def test_distinct_readings_preserve_special_characters(feed):
    remarks = [
        '","',
        "\\",
        "\\u0041",
        "a\r\nb\0\x1f",
        " é\U0001f600\ufeff\u2028\uffff ",
        "null",
        '["1"]',
        "1.0",
        "",
    ]
    job = feed.run(
        DistinctReadings,
        feed.deliver(
            "observations", [make_row(dry=1, REM=remark) for remark in remarks * 2]
        ),
    )
    assert_dataframe_rows(
        job.result().select("HourlyDryBulbTemperature", "REM"),
        [("1", remark) for remark in remarks],
    )


def test_missing_or_late_values_do_not_overwrite_latest_conditions(feed):
    second_batch = [
        make_row(timestamp_at(hours=1), dry=9),
        make_row(timestamp_at(hours=3), dry="91s", wind=4),
    ]
    job = feed.both(
        LatestConditions,
        "observations",
        [make_row(timestamp_at(hours=2), dry=1, wind=2)],
        second_batch,
    )
    assert_dataframe_rows(
        job.result().select("ts", "value"),
        [(timestamp_at(hours=2), 1.0), (timestamp_at(hours=3), 4.0)],
    )


def test_late_reading_creates_and_updates_alerts(feed):
    first_batch = [
        make_row(timestamp_at(hours=1), wind=30),
        make_row(timestamp_at(hours=7), wind=5),
    ]
    second_batch = [make_row(timestamp_at(hours=3), wind=25)]
    job = feed.both(WindAlerts, "observations", first_batch, second_batch)
    alerts_df = job.result().select("window_start", "numbers", "mean_wind")
    assert_dataframe_rows(
        alerts_df,
        [
            (timestamp_at(hours=-3), 1, 30.0),
            (timestamp_at(), 2, 27.5),
            (timestamp_at(hours=3), 2, 15.0),
        ],
    )


def test_max_delay_drops_readings_for_expired_windows(feed):
    for rows in (
        [make_row(timestamp_at(days=30), wind=1)],
        [make_row(timestamp_at(), wind=30), make_row(timestamp_at(days=29), wind=30)],
    ):
        job = feed.run(
            WindAlerts, feed.deliver("observations", rows), max_delay="7 days"
        )
    assert_dataframe_rows(
        job.result().select("window_start"),
        [(timestamp_at(days=29, hours=-3),), (timestamp_at(days=29),)],
    )


def test_late_reading_merges_two_frost_spells(feed):
    first_batch = [
        make_row(timestamp_at(hours=-1), dry=31),
        make_row(timestamp_at(), dry=30),
        make_row(timestamp_at(hours=24), dry=20),
    ]
    second_batch = [
        make_row(timestamp_at(hours=12), dry=32),
        make_row(timestamp_at(hours=30), dry=33),
    ]
    spells_df = feed.both(
        FrostSpells, "observations", first_batch, second_batch
    ).result()
    assert_dataframe_rows(
        spells_df, [("A", timestamp_at(hours=-1), timestamp_at(hours=24), 4, 20.0)]
    )


def test_bucket_count_cannot_change_after_first_run(spark, tmp_path):
    NewFiles(spark, str(tmp_path), buckets=3)
    assert NewFiles(spark, str(tmp_path)).buckets == 3
    with pytest.raises(ValueError, match="3 buckets, not 4"):
        NewFiles(spark, str(tmp_path), buckets=4)


def test_each_url_is_queued_once(feed):
    first_batch = [(1, "s", 2002, timestamp_at(days=1), "<a href=1.csv><a href=1.csv>")]
    job = feed.both(
        NewFiles,
        "listing_pages",
        first_batch,
        [(2, "s/", 2002, timestamp_at(), "<a href=1.csv><a href=2.csv>")],
    )
    assert_dataframe_rows(
        job.queue.read().drop("bucket"), [("s/1.csv", 0), ("s/2.csv", 1)]
    )
    assert_dataframe_rows(
        job.result(),
        [
            ("s/1.csv", timestamp_at(), timestamp_at(days=1), 2),
            ("s/2.csv", timestamp_at(), timestamp_at(), 1),
        ],
    )


def test_pending_requests_persist_across_restarts(feed):
    requests_df = feed.deliver(
        "run_requests",
        [(n, timestamp_at(days=5), *[None] * 4, path) for n, path in enumerate("abc")],
    )
    archives_df = feed.deliver("year_archives", [(1, "a", timestamp_at(days=6))])
    job = feed.run(
        RequestArchiveMatcher, union_requests_and_arrivals(requests_df, archives_df)
    )
    assert_dataframe_rows(
        job.result().select("path", "status"),
        [("a", "waited"), ("b", "pending"), ("c", "pending")],
    )

    archives_df = feed.deliver(
        "year_archives",
        [(2, "a", timestamp_at()), (3, "b", timestamp_at(days=5, seconds=1.9))],
    )
    job = feed.run_with_a_stop(
        RequestArchiveMatcher, union_requests_and_arrivals(requests_df, archives_df)
    )
    expected = [
        ("a", "ready", 2, 0),
        ("b", "waited", 3, 1),
        ("c", "pending", None, None),
    ]
    assert_dataframe_rows(
        job.result().select("path", "status", "archive_id", "waited_seconds"), expected
    )


@pytest.mark.parametrize(
    ("kind", "name", "delivery", "table_of"),
    [
        (
            OrderAmounts,
            "order_documents",
            lambda n: (n, timestamp_at(), f'{{"{n % 50}": 1}}'),
            lambda job: job.orders,
        ),
        (
            CorrectedReadings,
            "observations",
            lambda n: make_row(timestamp_at(hours=n % 50)),
            lambda job: job.readings,
        ),
        (
            LatestConditions,
            "observations",
            lambda n: make_row(timestamp_at(hours=n), n % 50, dry=n),
            lambda job: job.latest,
        ),
        (
            NewFiles,
            "listing_pages",
            lambda n: (n, "s", 0, timestamp_at(), f"<a href={n % 50}.csv>"),
            lambda job: job.sightings,
        ),
    ],
)
def test_small_batch_does_not_rewrite_existing_rows(
    feed, kind, name, delivery, table_of
):
    job = feed.run(kind, feed.deliver(name, [delivery(n) for n in range(50)]))
    original_files = set(table_of(job).read().inputFiles())
    table = table_of(feed.run(kind, feed.deliver(name, [delivery(50)])))
    assert original_files < set(table.read().inputFiles())
    assert (table.changes.read().count(), table.read().count()) == (51, 50)


REDELIVERED_DOCUMENT = (1, timestamp_at(hours=5), '{"a": 1, "b": 2}')
DOCUMENT_BATCHES = [REDELIVERED_DOCUMENT], [
    REDELIVERED_DOCUMENT,
    (2, timestamp_at(), '{"a": 7}'),
    (3, timestamp_at(), ""),
]


def test_redelivered_document_is_not_double_counted_in_daily_totals(feed):
    assert_dataframe_rows(
        feed.both(DailyOrderTotals, "order_documents", *DOCUMENT_BATCHES).result(),
        [(timestamp_at().date(), 3, 1, 10.0)],
    )


def test_late_document_is_counted_but_does_not_overwrite_latest_amount(feed):
    latest_df = (
        feed.both(OrderAmounts, "order_documents", *DOCUMENT_BATCHES)
        .result()
        .drop("issued_at")
    )
    assert_dataframe_rows(latest_df, [("a", 1.0, 1, 2), ("b", 2.0, 1, 1)])
