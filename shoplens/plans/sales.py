"""Analytical queries over the raw base tables.

These read the tables as stored: repeated rows add to sums, returned
orders still count as revenue, and joins are inner unless stated.  Money
is exact decimal and rounded (half away from zero, two places) only where
each query rounds.

Join layout.  Order lines are the large side.  Orders are joined to their
customer first (an order-grain join), and lines to their product while they
are narrow.  Lines then meet orders and returns on order_id, so the wide
joined rows are never shuffled.  Where a query groups by product or customer the lines are
aggregated before the dimension is attached, so a hot product or customer
is collapsed by map-side partial aggregation instead of being shuffled
row by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import as_date, month_name
from shoplens.functions.money import MONEY, cost, gain, gross, net, r2, ratio_r2, unit_net
from shoplens.functions.text import title_case
from shoplens.operators.dealing import dealt
from shoplens.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2024, 12, 31)

CUSTOMER_ATTRS = ["customer_id", "customer_name", "gender", "age", "city", "state", "segment"]
PRODUCT_ATTRS = ["product_id", "product_name", "category", "sub_category", "brand", "cost_price"]
PRODUCT_TEXTS = ["product_name", "category", "sub_category", "brand"]

SALES_FACT_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode", "region",
    "order_year", "order_month", "month_name", "order_quarter", "shipping_days",
    "customer_id", "customer_name", "gender", "age", "city", "state", "segment",
    "product_id", "product_name", "category", "sub_category", "brand", "cost_price",
    "quantity", "selling_price", "discount",
    "net_price", "revenue", "total_cost", "profit", "profit_margin_pct", "order_status",
]


def joined_lines(t: Tables, with_returns: bool = True) -> DataFrame:
    """Order lines joined to order, customer and product, plus one row per matching return.

    Inner joins to orders, customers and products; a left join to returns,
    so a line of an order with k return records appears k times.  The
    column ``_returned`` is true when a return matched.
    """
    orders = t.orders.join(t.customers.select(*CUSTOMER_ATTRS), "customer_id")
    lines = t.items.select("order_id", "product_id", "quantity", "unit_price", "discount")
    joined = lines.join(t.products.select(*PRODUCT_ATTRS), "product_id").join(orders, "order_id")
    if with_returns:
        returns = t.returns.where(F.col("order_id").isNotNull()).select(
            "order_id", F.lit(True).alias("_returned"))
        joined = joined.join(returns, "order_id", "left")
    return joined


def fact_columns() -> list:
    """The sales-fact columns from joined lines carrying a ``_returned`` flag."""
    return [
        "order_id", "order_date", "ship_date", "ship_mode", "region",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        month_name("order_date").alias("month_name"),
        F.quarter("order_date").alias("order_quarter"),
        F.datediff("ship_date", "order_date").alias("shipping_days"),
        "customer_id", "customer_name", "gender", "age", "city", "state", "segment",
        "product_id", "product_name", "category", "sub_category", "brand", "cost_price",
        "quantity",
        F.col("unit_price").alias("selling_price"),
        "discount",
        r2(unit_net()).alias("net_price"),
        r2(net()).alias("revenue"),
        r2(cost()).alias("total_cost"),
        r2(gain()).alias("profit"),
        ratio_r2(unit_net() - F.col("cost_price"), F.col("cost_price"), 100).alias("profit_margin_pct"),
        F.when(F.col("_returned"), F.lit("Returned")).otherwise(F.lit("Completed")).alias("order_status"),
    ]


def sales_fact(t: Tables) -> DataFrame:
    """The raw sales fact: one row per joined order line (and per matching return).

    Calendar parts come from order_date, shipping_days is ship_date minus
    order_date, money columns are rounded per line, the line margin divides
    by cost, and order_status says whether a return matched.
    """
    return joined_lines(t).select(*fact_columns())


LINE_CONTENT = ["order_id", "product_id", "quantity", "unit_price", "discount"]
STANDARD_PREFIX = "_std_"


def standardized(*columns: str) -> list:
    """Standardised copies of label columns, named _std_<column>."""
    return [title_case(c).alias(STANDARD_PREFIX + c) for c in columns]


def distinct_sales_fact(t: Tables, copies: str = "_copies", scores: DataFrame | None = None,
                        product_texts: Sequence[str] = PRODUCT_TEXTS) -> DataFrame:
    """The distinct rows of the sales fact, each with how many raw fact rows equal it.

    Every fact column is a function of a line's content (order, product,
    quantity, price, discount), of an order row, or of a customer or
    product key, and customers and products have unique keys.  So equal
    fact rows are exactly equal (line content, order row) pairs, and the
    raw multiplicity is line copies x order copies x max(1, returns of the
    order).  Deduplicating lines on five narrow columns and orders on their
    own columns before the joins replaces a whole-row aggregate over the
    wide joined fact, and the joins then see each distinct row once.

    The standardised form of each label (``_std_<column>``) is computed on
    the customer, order and product rows before the joins and carried
    along, so cleaning does not re-run text functions on every fact row.
    So are the columns of ``scores``, one row per ``customer_id``, if given.

    Lines meet their product while they are narrow and are then dealt by order.  That serves the
    count of copies, the joins with orders and returns, and later groupings by order.  Copies are
    told by all columns of a line, so those that nobody reads are shuffled too: reports name the
    ``product_texts`` they read, and the fact has no others.
    """
    left_out = set(PRODUCT_TEXTS) - set(product_texts)
    labels = [c for c in ("category", "sub_category") if c not in left_out]
    products = t.products.select(*[c for c in PRODUCT_ATTRS if c not in left_out], *standardized(*labels))
    lines = t.items.where(F.col("order_id").isNotNull()).select(*LINE_CONTENT).join(products, "product_id")
    lines = dealt(lines, "order_id", t.items)
    lines = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_line_copies"))
    orders = t.orders.groupBy(*t.orders.columns).agg(F.count(F.lit(1)).alias("_order_copies"))
    customers = t.customers.select(*CUSTOMER_ATTRS, *standardized("gender", "segment"))
    attached = [c for c in scores.columns if c != "customer_id"] if scores else []
    if scores:
        customers = customers.join(scores, "customer_id", "left")
    orders = orders.select("*", *standardized("region", "ship_mode")).join(customers, "customer_id")
    returns = (t.returns.where(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("_returns")))
    joined = (lines.join(orders, "order_id")
              .join(returns, "order_id", "left")
              .withColumn("_returned", F.col("_returns").isNotNull()))
    multiplicity = (F.col("_line_copies") * F.col("_order_copies")
                    * F.greatest(F.coalesce(F.col("_returns"), F.lit(0)), F.lit(1)))
    carried = [c for c in joined.columns if c.startswith(STANDARD_PREFIX) or c in attached]
    columns = [c for c in fact_columns() if not isinstance(c, str) or c not in left_out]
    return joined.select(*columns, multiplicity.cast("bigint").alias(copies), *carried)


def sales_fact_compact(t: Tables) -> DataFrame:
    """Thirteen reporting columns per joined line, same rows as the sales fact."""
    j = joined_lines(t)
    return j.select(
        "order_id", "order_date", "ship_mode", "region", "customer_name", "segment", "city",
        "product_name", "category", "brand", "quantity",
        r2(net()).alias("revenue"), r2(gain()).alias("profit"))


def customer_totals(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer with at least one joined line: every customer-grain measure.

    Lines are joined to their order (for customer and date) and aggregated
    per customer before the customer attributes are attached, so the
    customer join happens at customer grain.
    """
    lines = t.items.select("order_id", net().alias("_net"), gross().alias("_gross"))
    orders = t.orders.select("order_id", "customer_id", "order_date")
    per_customer = lines.join(orders, "order_id").groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("_net").alias("_sum_net"),
        F.count("_net").alias("_n_net"),
        F.sum("_gross").alias("_sum_gross"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customers = t.customers.select(*CUSTOMER_ATTRS)
    per_customer = per_customer.join(customers, "customer_id")
    return per_customer.select(
        *CUSTOMER_ATTRS,
        "total_orders",
        r2("_sum_net").alias("total_revenue"),
        ratio_r2("_sum_net", "_n_net").alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_lifespan_days"),
        ratio_r2("_sum_net", "total_orders").alias("clv_estimate"),
        F.datediff(F.lit(as_date(as_of)), F.col("last_order_date")).alias("recency_days"),
        F.col("_sum_gross").cast(MONEY).alias("gross_monetary"),
    )


CLV_COLUMNS = ["customer_id", "customer_name", "segment", "city", "state", "gender", "age", "total_orders", "total_revenue",
               "avg_order_value", "first_order_date", "last_order_date", "customer_lifespan_days", "clv_estimate"]
RFM_COLUMNS = ["customer_id", "customer_name", "segment", "recency_days", "frequency", "monetary"]


def customer_clv(t: Tables) -> DataFrame:
    """Customer lifetime value base: orders, revenue, mean line value, dates, lifespan, revenue per order."""
    return customer_totals(t).select(*CLV_COLUMNS)


def rfm_base(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency (days since the last order as of a date), frequency and net monetary value."""
    totals = customer_totals(t, as_of)
    return totals.withColumns({"frequency": F.col("total_orders"), "monetary": F.col("total_revenue")}).select(*RFM_COLUMNS)


def rfm_base_gross(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Second RFM base: monetary is quantity x unit price before discount, unrounded."""
    return customer_totals(t, as_of).select(
        "customer_id", "recency_days", F.col("total_orders").alias("frequency"),
        F.col("gross_monetary").alias("monetary"))


def customer_lifetime_revenue(t: Tables) -> DataFrame:
    """Second CLV definition: total net revenue per customer, not divided by orders."""
    return customer_totals(t).select(
        "customer_name", "total_orders", F.col("total_revenue").alias("clv_estimate"))


def top_customers(t: Tables, n: int = 10) -> DataFrame:
    """The n customers with the highest net revenue; ties go to the smaller customer_id."""
    ranked = customer_totals(t).orderBy(F.col("total_revenue").desc_nulls_last(),
                                        F.col("customer_id").asc())
    return ranked.limit(n).select("customer_name", "segment", "city", "total_orders", "total_revenue")


def monthly_sales(t: Tables) -> DataFrame:
    """Per calendar month of order date: distinct orders, units, revenue and profit."""
    lines = (t.items.select("order_id", "product_id", "quantity", "unit_price", "discount")
             .join(t.orders.select("order_id", "order_date"), "order_id")
             .join(t.products.select("product_id", "cost_price"), "product_id"))
    return lines.groupBy(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        month_name("order_date").alias("month_name"),
    ).agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
        r2(F.sum(net())).alias("total_revenue"),
        r2(F.sum(gain())).alias("total_profit"),
    )


def product_performance(t: Tables) -> DataFrame:
    """Per product sold at least once: units, revenue, profit and revenue-based margin.

    Lines are summed per product_id before the product table is joined;
    profit uses sum(net) - cost_price x sum(quantity of lines with a net),
    which equals the sum of line profits because cost_price is constant
    per product.
    """
    per_product = t.items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum(net()).alias("_sum_net"),
        F.sum(F.when(net().isNotNull(), F.col("quantity"))).alias("_units_priced"),
    )
    products = t.products.select(*PRODUCT_ATTRS)
    joined = per_product.join(products, "product_id")
    sum_gain = F.col("_sum_net") - F.col("cost_price") * F.col("_units_priced").cast("decimal(20,0)")
    return joined.select(
        "product_id", "product_name", "category", "sub_category", "brand",
        "total_units_sold",
        r2("_sum_net").alias("total_revenue"),
        r2(sum_gain).alias("total_profit"),
        ratio_r2(sum_gain, F.col("_sum_net"), 100).alias("profit_margin_pct"),
    )


def regional_performance(t: Tables) -> DataFrame:
    """Per order region and customer state as stored: distinct orders, revenue and profit."""
    j = joined_lines(t, with_returns=False)
    return j.groupBy("region", "state").agg(
        F.countDistinct("order_id").alias("total_orders"),
        r2(F.sum(net())).alias("total_revenue"),
        r2(F.sum(gain())).alias("total_profit"),
    )


def category_share(t: Tables) -> DataFrame:
    """Per category: orders, units, revenue, profit and share of all line revenue.

    The share's denominator is the net revenue of every order line, joined
    or not, so shares can add to less than 100.  It is a scalar subquery,
    computed once.
    """
    lines = (t.items.select("order_id", "product_id", "quantity", "unit_price", "discount")
             .join(t.products.select("product_id", "category", "cost_price"), "product_id")
             .join(t.orders.select("order_id"), "order_id"))
    per_category = lines.groupBy("category").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_units"),
        F.sum(net()).alias("_sum_net"),
        F.sum(gain()).alias("_sum_gain"),
    )
    grand = t.items.agg(F.sum(net())).scalar()
    return per_category.select(
        "category", "total_orders", "total_units",
        r2("_sum_net").alias("total_revenue"),
        r2("_sum_gain").alias("total_profit"),
        ratio_r2(F.col("_sum_net"), grand, 100).alias("revenue_share_pct"),
    )
