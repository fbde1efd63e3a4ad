"""Queries on the JSON order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from skyledger.functions.amounts import parse_amounts, report_line, total_amount
from skyledger.plans import orders
from skyledger.sources.tables import load_table
from skyledger.streaming.orders import DailyOrderTotals, OrderAmounts
from skyledger.streaming.replay import replay_table
from skyledger.workspace import new_scratch_path

_ORDERS = r"""
deliveries AS (
    SELECT DISTINCT doc_id, issued_at,
           CASE WHEN json_valid(payload) AND regexp_full_match(payload, '(?s)\s*\{(.*[^,\s])?\s*\}\s*')
                THEN payload END AS object
    FROM order_documents),
entries AS (
    SELECT doc_id, order_id, arg_max_null(item, place) AS item
    FROM (SELECT doc_id, unnest(json_keys(object)) AS order_id, unnest(json_extract(object, '$.*')) AS item,
                 generate_subscripts(json_keys(object), 1) AS place FROM deliveries)
    GROUP BY ALL),
amounts AS (
    SELECT doc_id, order_id,
           CASE WHEN json_type(item) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(item AS DOUBLE) END AS amount
    FROM entries),
totals AS (
    SELECT doc_id, issued_at, object IS NOT NULL AND count(order_id) = count(*) FILTER (isfinite(amount)) AS valid,
           if(valid, count(order_id)::INT, NULL) AS orders, if(valid, coalesce(sum(amount), 0), NULL) AS total
    FROM deliveries LEFT JOIN amounts USING (doc_id) GROUP BY doc_id, issued_at, object)"""

_MESSAGE = "'Total order value is: ' || replace(printf('%.2f', total), '-0.00', '0.00') AS message"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_documents")


def parse_json_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid document into rows of order IDs and amounts."""
    return (
        _load_documents(spark, data_dir)
        .select("doc_id", inline(parse_amounts("payload")))
        .distinct()
    )


PARSE_JSON_MAP_SQL = f"""
WITH {_ORDERS} SELECT doc_id, order_id, amount FROM amounts JOIN totals USING (doc_id) WHERE valid
"""


def map_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total amount, or null if the document is invalid."""
    total = total_amount(parse_amounts("payload"))
    return (
        _load_documents(spark, data_dir)
        .select("doc_id", total.alias("total"))
        .distinct()
    )


MAP_VALUE_TOTALS_SQL = f"WITH {_ORDERS} SELECT doc_id, total FROM totals"


def format_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total formatted as a report line, or null if the document is invalid."""
    return map_value_totals(spark, data_dir).select(
        "doc_id", report_line(col("total")).alias("message")
    )


FORMAT_TOTAL_SQL = f"WITH {_ORDERS} SELECT doc_id, {_MESSAGE} FROM totals"


def order_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's total and write the report lines, grand total and invalid documents."""
    return orders.order_totals_report(
        _load_documents(spark, data_dir), new_scratch_path(spark, "order-report")
    )


ORDER_TOTALS_REPORT_SQL = (
    f"WITH {_ORDERS} SELECT doc_id, orders, total, {_MESSAGE} FROM totals"
)


def upsert_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of documents into a table of the latest amount per order and return the table."""
    job = OrderAmounts(spark, new_scratch_path(spark, "order-amounts"))
    return (
        job.catch_up(replay_table(spark, data_dir, "order_documents"))
        .result()
        .drop("issued_at")
    )


UPSERT_ORDER_AMOUNTS_SQL = f"""
WITH {_ORDERS}
SELECT order_id, amount, doc_id, count(*) OVER (PARTITION BY order_id) AS documents
FROM amounts JOIN totals USING (doc_id) WHERE valid
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY issued_at DESC NULLS LAST, doc_id DESC) = 1
"""


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents into a table of daily totals, deduplicating redeliveries, and return the table."""
    job = DailyOrderTotals(spark, new_scratch_path(spark, "order-totals"))
    return job.catch_up(replay_table(spark, data_dir, "order_documents")).result()


STREAM_ORDER_TOTALS_SQL = f"""
WITH {_ORDERS}
SELECT issued_at::DATE AS day, count(*) AS documents, count(*) FILTER (NOT valid) AS invalid,
       coalesce(sum(total), 0) AS total
FROM totals WHERE issued_at IS NOT NULL GROUP BY ALL
"""
