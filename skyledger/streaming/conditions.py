"""Streaming jobs for each station's latest conditions, wind alerts and frost spells. All consume raw observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
    year,
)

from skyledger.functions.clock import HOUR, from_epoch_seconds, to_epoch_seconds
from skyledger.functions.expressions import evaluate_once
from skyledger.operators.averages import unpivot_fields
from skyledger.operators.readings import VERSION_COLUMNS, dated_readings
from skyledger.operators.timeline import merge_intervals
from skyledger.schema import DEFAULT_FIELDS, DRY, LOCATION, STATION, WIND, Field
from skyledger.sources.stores import MergedTable
from skyledger.streaming.job import IncrementalJob, latest_batch_wins

FREEZING_POINT = 32.0


class LatestConditions(IncrementalJob):
    """Maintains the latest non-null value per station and field in ``latest``. State is one row per station."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, fields: Sequence[Field] = DEFAULT_FIELDS
    ):
        super().__init__(spark, folder)
        self.fields = fields
        schema = "station string, field string, ts timestamp_ntz, value double, lat string, lon string"
        self.latest = MergedTable(
            spark,
            f"{folder}/latest",
            schema,
            "field",
            latest_batch_wins("station", "field"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_aggs = []
        for field in self.fields:
            value = col(field.name)
            reading = struct("ts", *VERSION_COLUMNS, value.alias("value"), *LOCATION)
            latest_aggs.append(
                F.max(when(value.isNotNull(), reading)).alias(field.name)
            )
        stations_df = (
            dated_readings(stream_df, self.fields, keep=VERSION_COLUMNS)
            .groupBy("station")
            .agg(*latest_aggs)
        )
        non_null_df = unpivot_fields(stations_df, self.fields, STATION).filter(
            col("value").isNotNull()
        )
        return non_null_df.select("station", "field", "value.*").drop(*VERSION_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.latest.read().select(self.latest.schema.names)


class WindAlerts(IncrementalJob):
    """Maintains a row in ``alerts`` for each station and sliding window in which the wind reached ``min_speed``.

    By default there is no watermark, so every window accepts late readings. Setting ``max_delay``, such as "90 days",
    adds a watermark with that delay; once it passes a window, the window is closed and its state evicted.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_speed: float = 25.0,
        length: str = "6 hours",
        slide: str = "3 hours",
        max_delay: str | None = None,
    ):
        super().__init__(spark, folder)
        self.min_speed = min_speed
        self.length = length
        self.slide = slide
        self.max_delay = max_delay
        metrics_schema = "numbers bigint, mean_wind double, peak_wind double"
        schema = (
            f"station string, window_start timestamp_ntz, {metrics_schema}, year int"
        )
        resolver = latest_batch_wins("station", "window_start", "year")
        self.alerts = MergedTable(spark, f"{folder}/alerts", schema, "year", resolver)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Watermarks need an absolute timestamp, so treat station local time as UTC here and convert it back below.
        event_time = timestamp_seconds(to_epoch_seconds("ts"))
        wind_df = dated_readings(stream_df, [WIND]).select(
            "station", evaluate_once(instant=event_time, wind=col("wind"))
        )
        if self.max_delay:
            wind_df = wind_df.withWatermark("instant", self.max_delay)
        return (
            wind_df.filter(col("wind").isNotNull())
            .groupBy("station", window("instant", self.length, self.slide))
            .agg(
                count("*").alias("numbers"),
                avg("wind").alias("mean_wind"),
                F.max("wind").alias("peak_wind"),
            )
            .filter(col("peak_wind") >= self.min_speed)
            .withColumn(
                "window_start", from_epoch_seconds(unix_seconds("window.start"))
            )
            .withColumn("year", year("window_start"))
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("year")


class FrostSpells(IncrementalJob):
    """Sessionizes each station's readings at or below freezing into spells with gaps of at most ``max_gap_hours``.

    Spark's session windows cannot retract a session that a late reading has merged into another, so state is stored
    in the ``spans`` table instead. Stored spells are split at year boundaries, so a batch touches only its own years.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_hours: int = 12):
        super().__init__(spark, folder)
        self.max_pause = max_gap_hours * HOUR
        schema = "station string, first bigint, last bigint, readings bigint, low double, year int"
        self.spans = MergedTable(
            spark, f"{folder}/spans", schema, "year", lambda df: self._join(df, "year")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        freezing_df = dated_readings(stream_df, [DRY]).filter(
            col("dry") <= FREEZING_POINT
        )
        return freezing_df.select(
            "station",
            year("day").alias("year"),
            to_epoch_seconds("ts").alias("second"),
            "dry",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into time buckets as wide as the maximum gap, since readings in one bucket always share a spell.
        intervals_df = batch_df.groupBy(
            "station", "year", floor(col("second") / self.max_pause).alias("slot")
        ).agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("readings"),
            F.min("dry").alias("low"),
        )
        self.spans.merge(batch_id, intervals_df.drop("slot"))

    def _join(self, intervals_df: DataFrame, *group_cols: str) -> DataFrame:
        aggs = F.sum("readings").alias("readings"), F.min("low").alias("low")
        return merge_intervals(
            intervals_df, ["station", *group_cols], self.max_pause, *aggs
        )

    def result(self) -> DataFrame:
        return self._join(self.spans.changes.read()).select(
            "station",
            from_epoch_seconds("first").alias("first_ts"),
            from_epoch_seconds("last").alias("last_ts"),
            "readings",
            "low",
        )
