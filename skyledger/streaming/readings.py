"""Streaming jobs that remove duplicate and superseded readings. Both consume raw observations.

Tables are partitioned by period, and a batch touches only the partitions that its readings fall in. The period cannot
change after a table is created; choose "day" if a month of readings is too large to process in one batch.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, sha2, unhex

from skyledger.functions.cells import text
from skyledger.operators.readings import (
    REPORT_KEY,
    VERSION_COLUMNS,
    dated_readings,
    newest_per_key,
)
from skyledger.schema import (
    DEFAULT_FIELDS,
    FILE_COLUMNS,
    Field,
    raw_schema,
    value_schema,
)
from skyledger.sources.stores import AppendedTable, MergedTable
from skyledger.streaming.job import IncrementalJob

Period = Literal["month", "day"]


class CorrectedReadings(IncrementalJob):
    """Maintains the latest version of each report in ``readings``, even when versions arrive out of order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Sequence[Field] = DEFAULT_FIELDS,
        period: Period = "month",
    ):
        super().__init__(spark, folder)
        self.fields = fields
        report_schema = "station string, ts timestamp_ntz, report_type string, line_id bigint, received_at timestamp_ntz"
        schema = f"{report_schema}, {value_schema(fields)}, {period} string"
        resolver = functools.partial(newest_per_key, keys=(*REPORT_KEY, period))
        self.readings = MergedTable(
            spark, f"{folder}/readings", schema, period, resolver
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = dated_readings(
            stream_df,
            self.fields,
            keep=[text("REPORT_TYPE").alias("report_type"), *VERSION_COLUMNS],
        )
        return readings_df.to(self.readings.schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.readings.read().drop(self.readings.partition)


class DistinctReadings(IncrementalJob):
    """Deduplicates readings and appends them to ``readings`` with all their raw columns.

    Duplicates share the same DATE, so each row is checked only against the stored digests for its period. Unlike the
    state of a streaming ``dropDuplicates``, this lookup does not grow with the full history.
    """

    def __init__(self, spark: SparkSession, folder: str, period: Period = "month"):
        super().__init__(spark, folder)
        schema = f"digest binary, cells struct<{raw_schema()}>, {period} string"
        self.readings = AppendedTable(spark, f"{folder}/readings", schema, period)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        cells = expr(
            "struct({})".format(
                ", ".join(
                    f"coalesce(`{name}`, '') AS `{name}`" for name in FILE_COLUMNS
                )
            )
        )
        readings_df = dated_readings(stream_df, keep=[cells.alias("cells")])
        return readings_df.select("cells", col(self.readings.partition).cast("string"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Most cells are empty, so serializing a row to one JSON string more than halves its size in a shuffle or sort.
        serialized_df = batch_df.withColumn("cells", expr("to_json(array(cells.*))"))
        hashed_df = serialized_df.select(unhex(sha2("cells", 256)).alias("digest"), "*")
        self.readings.append_new(batch_id, hashed_df, "digest", self._unpack)

    def _unpack(self, serialized_df: DataFrame) -> DataFrame:
        """Deserialize ``cells``. Sorting the JSON first orders rows by station and DATE, which compresses best."""
        sorted_df = serialized_df.sortWithinPartitions(self.readings.partition, "cells")
        cells = expr(
            "struct({})".format(
                ", ".join(
                    f"cells[{i}] AS `{name}`" for i, name in enumerate(FILE_COLUMNS)
                )
            )
        )
        return sorted_df.withColumn(
            "cells", from_json("cells", "array<string>")
        ).withColumn("cells", cells)

    def result(self) -> DataFrame:
        return self.readings.read().select("cells.*")
