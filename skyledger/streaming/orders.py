"""Tables maintained incrementally from a stream of JSON order documents (doc_id, issued_at, payload)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, inline, lit, struct

from skyledger.functions.amounts import parse_amounts, total_amount
from skyledger.sources.stores import AppendedTable, MergedTable
from skyledger.streaming.job import BucketedJob, IncrementalJob
from skyledger.workspace import materialize


class DailyOrderTotals(IncrementalJob):
    """Maintains daily order totals in ``daily``, using the ``documents`` table to deduplicate redeliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        documents_schema = "doc_id bigint, day date, total double, year int"
        self.documents = AppendedTable(
            spark, f"{folder}/documents", documents_schema, "year"
        )
        daily_schema = (
            "day date, documents bigint, invalid bigint, total double, year int"
        )
        self.daily = MergedTable(
            spark, f"{folder}/daily", daily_schema, "year", self._add_up
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("issued_at").isNotNull()).select(
            "doc_id",
            col("issued_at").cast("date").alias("day"),
            total_amount(parse_amounts("payload")).alias("total"),
            F.year("issued_at").alias("year"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = (
            self.documents.append_new(batch_id, materialize(batch_df), "doc_id")
            .groupBy("day", "year")
            .agg(
                count("*").alias("documents"),
                count_if(col("total").isNull()).alias("invalid"),
                coalesce(F.sum("total"), lit(0.0)).alias("total"),
            )
        )
        self.daily.merge(batch_id, daily_df)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "year").agg(
            *(F.sum(name).alias(name) for name in ("documents", "invalid", "total"))
        )

    def result(self) -> DataFrame:
        return self.daily.read().drop("year")


class OrderAmounts(BucketedJob):
    """Maintains each order's latest amount in ``orders``, using the ``documents`` table to deduplicate redeliveries."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        super().__init__(spark, folder, buckets)
        source_schema = "doc_id bigint, issued_at timestamp_ntz"
        documents_schema = f"{source_schema}, amounts array<struct<order_id: string, amount: double>>, year int"
        self.documents = AppendedTable(
            spark, f"{folder}/documents", documents_schema, "year"
        )
        orders_schema = f"order_id string, amount double, {source_schema}, documents bigint, bucket int"
        self.orders = MergedTable(
            spark, f"{folder}/orders", orders_schema, "bucket", self._keep_latest
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        year = coalesce(F.year("issued_at"), lit(0))
        return stream_df.select(
            "doc_id",
            "issued_at",
            parse_amounts("payload").alias("amounts"),
            year.alias("year"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.documents.append_new(
            batch_id, materialize(batch_df.filter(col("amounts").isNotNull())), "doc_id"
        )
        orders_df = new_df.select(
            "doc_id", "issued_at", lit(1).alias("documents"), inline("amounts")
        )
        self.orders.merge(batch_id, self.with_bucket(orders_df, "order_id"))

    @staticmethod
    def _keep_latest(orders_df: DataFrame) -> DataFrame:
        latest = F.max(struct("issued_at", "doc_id", "amount"))
        return (
            orders_df.groupBy("order_id", "bucket")
            .agg(latest.alias("latest"), F.sum("documents").alias("documents"))
            .select("order_id", "bucket", "latest.*", "documents")
        )

    def result(self) -> DataFrame:
        return self.orders.read().drop("bucket")
