"""Reports on whole orders: returns, loyalty, baskets, and lines that never reach the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import CALENDAR_END, CALENDAR_START, as_date
from shoplens.functions.money import net, r2
from shoplens.functions.text import title_case
from shoplens.operators.duplicates import repeat_rows
from shoplens.operators.materialize import materialize
from shoplens.plans import sales, scoring
from shoplens.sources.tables import Tables

OUTCOMES = ["resent_copy", "no_order", "no_customer", "no_product", "repeated_line", "invalid_revenue",
            "invalid_quantity", "kept"]


def returns_by_reason(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned orders and their lines per standardised reason and month of return.

    Several records of one order with the same reason and month count once.
    """
    lines = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    records = returns.select("order_id", title_case("reason").alias("reason"),
                             F.trunc("return_date", "month").alias("return_month")).distinct()
    return records.join(lines, "order_id").groupBy("reason", "return_month").agg(
        F.count(F.lit(1)).alias("returned_orders"), F.sum("lines").alias("returned_lines"))


def customer_cohort_retention(t: Tables, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Share of each month's new customers who order again in each later quarter.

    Counts dated orders of known customers that have a line.
    """
    orders = (t.orders.where(F.col("order_date").isNotNull())
              .join(t.items.select("order_id"), "order_id", "left_semi")
              .join(t.customers.select("customer_id"), "customer_id", "left_semi"))
    quarters = orders.groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter")).agg(
        F.min("order_date").alias("first"))
    customers = quarters.groupBy("customer_id").agg(
        F.min("first").alias("first"), F.collect_list("quarter").alias("quarters"))
    new = customers.where(F.col("first").between(F.lit(as_date(start)), F.lit(as_date(end))))
    counts = new.select(F.trunc("first", "month").alias("cohort_month"), F.explode("quarters").alias("quarter")).groupBy(
        "cohort_month", "quarter").agg(F.count(F.lit(1)).alias("active"))
    # One row per cohort holds its counts by quarter, of which there are as many as the calendar has.
    cohorts = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("quarter", "active"))).alias("active"))
    own = F.trunc("cohort_month", "quarter")
    later = F.sequence(own, F.trunc(F.lit(as_date(end)), "quarter"), F.expr("interval 3 months"))
    rows = cohorts.select("cohort_month", "active", F.try_element_at("active", own).alias("cohort_customers"),
                          F.posexplode(later).alias("quarters_after", "quarter_start"))
    active = F.coalesce(F.try_element_at("active", F.col("quarter_start")), F.lit(0))
    return rows.select("cohort_month", "quarter_start", "quarters_after", "cohort_customers",
                       active.alias("active_customers"), (active / F.col("cohort_customers") * 100).alias("retention_pct"))


def line_outcomes(t: Tables) -> DataFrame:
    """Each order line once, with its ``revenue``, how often it was sent (``copies``) and its ``outcome``.

    Lines are dealt by content, which brings both the copies of a line and the lines that repeat it together.
    """
    lines = t.items.repartition(*sales.LINE_CONTENT).groupBy(*t.items.columns).agg(F.count(F.lit(1)).alias("copies"))
    first = F.min("item_id").over(Window.partitionBy(*sales.LINE_CONTENT))
    lines = lines.withColumn("_first", F.col("item_id") == first)
    customers = t.customers.select("customer_id", F.lit(True).alias("_customer"))
    orders = t.orders.select("order_id", "customer_id").distinct().join(customers, "customer_id", "left").select(
        "order_id", F.lit(True).alias("_order"), "_customer")
    products = t.products.select("product_id", F.lit(True).alias("_product"))
    joined = lines.join(orders, "order_id", "left").join(products, "product_id", "left")
    revenue = r2(net())
    outcome = (F.when(F.col("_order").isNull(), "no_order").when(F.col("_customer").isNull(), "no_customer")
               .when(F.col("_product").isNull(), "no_product").when(~F.col("_first"), "repeated_line")
               .when(F.coalesce(revenue < 0, F.lit(True)), "invalid_revenue")
               .when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), "invalid_quantity").otherwise("kept"))
    return joined.select(
        *t.items.columns, revenue.alias("revenue"), "copies", outcome.alias("outcome"))


def order_line_reconciliation(t: Tables, lost_lines: str) -> DataFrame:
    """Lines and revenue per outcome; every line that is not kept is written to the folder ``lost_lines``."""
    lines = materialize(line_outcomes(t))
    copies = repeat_rows(lines.withColumn("copies", F.col("copies") - 1), "copies").withColumn(
        "outcome", F.lit("resent_copy"))
    lines.where("outcome <> 'kept'").drop("copies").unionByName(copies).write.parquet(lost_lines)

    resent = F.col("copies") - 1
    entries = F.array(
        F.struct("outcome", F.lit(1).cast("long").alias("lines"), "revenue"),
        F.struct(F.lit("resent_copy").alias("outcome"), resent.alias("lines"),
                 F.when(resent > 0, F.col("revenue") * resent).cast("decimal(38,2)").alias("revenue")))
    none = t.items.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"), F.lit(0).cast("long").alias("lines"),
        F.lit(None).cast("decimal(38,2)").alias("revenue"))
    return lines.select(F.inline(entries)).unionAll(none).groupBy("outcome").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (``lift``)."""
    baskets = materialize(fact.select("order_id", "product_id").distinct())
    orders = baskets.agg(F.countDistinct("order_id")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    one = baskets.withColumnRenamed("product_id", "product_a")
    other = baskets.withColumnRenamed("product_id", "product_b")
    pairs = one.join(other, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    counted = pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                          (F.col("orders_together").cast("double") * orders / chance).alias("lift"))


def rfm_segment_moves(t: Tables, from_date=dt.date(2023, 12, 31), to_date=dt.date(2024, 12, 31)) -> DataFrame:
    """Each customer's RFM score and segment at two dates, each from the orders up to that date alone."""
    def scored(date, prefix: str) -> DataFrame:
        past = t.replace(orders=t.orders.where(F.col("order_date") <= F.lit(as_date(date))))
        return scoring.rfm_segmentation(sales.rfm_base(past, date)).select(
            "customer_id", F.col("RFM_score").alias(f"{prefix}_score"), F.col("rfm_segment").alias(f"{prefix}_segment"))

    return scored(to_date, "to").join(scored(from_date, "from"), "customer_id", "left").select(
        "customer_id", "from_score", "from_segment", "to_score", "to_segment")
