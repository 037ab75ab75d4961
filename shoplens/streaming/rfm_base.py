"""Per-customer recency, frequency and monetary base kept current as lines stream in.

Each micro-batch reduces its lines to the net revenue per order, with no
join.  Reading the result merges the per-order state of all batches,
attaches each order's customer and date from the orders table (re-sent
order rows multiply as stored), and aggregates per customer: an order
seen in several batches counts once toward frequency, while every line
adds to monetary.  Customer attributes are attached at customer grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date
from shoplens.functions.money import net, r2
from shoplens.operators.dealing import dealt
from shoplens.streaming.incremental import process_available, read_line_stream

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def order_partials(lines: DataFrame) -> DataFrame:
    """Net revenue of one batch of order lines per order."""
    return dealt(lines, "order_id").groupBy("order_id").agg(F.sum(net()).cast("decimal(38,4)").alias("net"))


def rfm_from_partials(partials: DataFrame, customers: DataFrame, orders: DataFrame,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    per_order = dealt(partials, "order_id").groupBy("order_id").agg(F.sum("net").alias("net"))
    joined = per_order.join(orders.select("order_id", "customer_id", "order_date"), "order_id")
    # One row per order and customer first: a plain count then replaces a distinct one, which holds all order ids.
    joined = joined.groupBy("order_id", "customer_id").agg(F.sum("net").alias("net"), F.max("order_date").alias("order_date"))
    per_customer = joined.groupBy("customer_id").agg(
        F.count("order_id").alias("frequency"), F.sum("net").alias("net"), F.max("order_date").alias("last_order_date"))
    return per_customer.join(customers.select("customer_id", "customer_name", "segment"), "customer_id").select(
        "customer_id", "customer_name", "segment",
        F.datediff(F.lit(as_date(as_of)), F.col("last_order_date")).alias("recency_days"),
        "frequency", r2("net").alias("monetary"))


def run_rfm_base(spark: SparkSession, source: str, customers: DataFrame, orders: DataFrame,
                 store: str, checkpoint: str, as_of=DEFAULT_AS_OF, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    lines = read_line_stream(spark, source, file_glob, max_files_per_trigger)
    process_available(lines, order_partials, store, checkpoint)
    return rfm_from_partials(spark.read.parquet(store), customers, orders, as_of)
