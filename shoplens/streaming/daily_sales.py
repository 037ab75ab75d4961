"""Daily sales totals kept current as order lines stream in.

Each micro-batch only reduces its lines to partial sums per
(order_id, product_id): units, net revenue, and the units of lines whose
revenue is known.  No static table is touched per batch, so a batch costs
the same however large the order and product tables grow.  Reading the
result merges the partials of all batches, joins orders (for the date;
re-sent order rows multiply as stored) and products (for the cost) once,
and totals per day, counting each order once per day.

Profit is exact: with cost_price c constant per product, the sum of line
profits (net - quantity x c, null when a term is null) over a group equals
sum(net) - c x (units of lines with a known net), and null when c is null
or no line has a known net.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import net, r2
from shoplens.streaming.incremental import process_available, read_line_stream


def line_partials(lines: DataFrame) -> DataFrame:
    """Partial sums of one batch of order lines per (order_id, product_id)."""
    priced = net().isNotNull()
    return lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(net()).cast("decimal(38,4)").alias("net"),
        F.sum(F.when(priced, F.col("quantity"))).cast("bigint").alias("units_priced"))


def daily_totals(partials: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    merged = partials.groupBy("order_id", "product_id").agg(
        F.sum("units").alias("units"), F.sum("net").alias("net"), F.sum("units_priced").alias("units_priced"))
    joined = (merged.join(orders.select("order_id", "order_date"), "order_id")
              .join(products.select("product_id", "cost_price"), "product_id"))
    gain = F.col("net") - F.col("cost_price") * F.col("units_priced").cast("decimal(20,0)")
    per_order = joined.groupBy("order_date", "order_id").agg(
        F.sum("units").alias("units"), F.sum("net").alias("net"), F.sum(gain).alias("gain"))
    return per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("units").cast("bigint").alias("total_units_sold"),
        r2(F.sum("net")).alias("total_revenue"),
        r2(F.sum("gain")).alias("total_profit"))


def run_daily_sales(spark: SparkSession, source: str, orders: DataFrame, products: DataFrame,
                    store: str, checkpoint: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the available lines, then return the current daily totals."""
    lines = read_line_stream(spark, source, file_glob, max_files_per_trigger)
    process_available(lines, line_partials, store, checkpoint)
    return daily_totals(spark.read.parquet(store), orders, products)
