"""Order totals report built from JSON order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, when

from skyledger.functions.amounts import parse_amounts, report_line, total_amount
from skyledger.workspace import materialize, run_concurrently, write_table


def order_totals_report(documents: DataFrame, output_dir: str) -> DataFrame:
    """Return the order total for each document (doc_id, payload), deduplicating repeated deliveries.

    Writes ``report`` (the report lines as text), ``quarantine`` (invalid documents) and ``grand_total`` (the sum over
    valid documents). Totals are computed before deduplication, so valid payloads are never shuffled.
    """
    is_invalid = col("amounts").isNull()
    totals = materialize(
        documents.withColumn("amounts", parse_amounts("payload"))
        .select(
            "doc_id",
            array_size("amounts").alias("orders"),
            total_amount("amounts").alias("total"),
            when(is_invalid, col("payload")).alias("payload"),
        )
        .distinct()
    )
    message = report_line(col("total")).alias("message")
    report = totals.select("doc_id", "orders", "total", message)
    grand_total = totals.agg(
        count("total").alias("documents"),
        coalesce(F.sum("total"), lit(0.0)).alias("total"),
    )
    report_lines = report.filter(col("total").isNotNull()).select("message")
    invalid_documents = totals.filter(col("total").isNull()).select("doc_id", "payload")
    run_concurrently(
        documents.sparkSession,
        lambda: report_lines.write.mode("overwrite").text(f"{output_dir}/report"),
        lambda: write_table(invalid_documents, f"{output_dir}/quarantine"),
        lambda: write_table(
            grand_total.select("*", message), f"{output_dir}/grand_total"
        ),
    )
    return report
