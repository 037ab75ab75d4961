"""Typed scan of the five base tables.

Each table is read with its declared schema, never inferred.  A stored
value that does not fit its declared type makes the scan fail instead of
turning into null (the Parquet reader rejects the mismatch, and ANSI mode
rejects bad casts).  Filters and projections applied by later operators
reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("join_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("cost_price", T.DecimalType(10, 2)),
    T.StructField("selling_price", T.DecimalType(10, 2)),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("region", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount", T.DecimalType(4, 2)),
])

RETURNS = T.StructType([
    T.StructField("return_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("return_date", T.DateType()),
    T.StructField("reason", T.StringType()),
])

# Stored table name -> declared schema.
SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_returns": RETURNS,
}


@dataclass(frozen=True)
class Tables:
    """The five base tables as DataFrames."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    returns: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "shop_orders": self.orders,
            "order_items": self.items,
            "order_returns": self.returns,
        }

    def replace(self, **frames) -> "Tables":
        values = {"customers": self.customers, "products": self.products, "orders": self.orders,
                  "items": self.items, "returns": self.returns}
        values.update(frames)
        return Tables(**values)


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table: <path>/<name>.<fmt> when that exists, else <path>/<name>."""
    candidate = os.path.join(path, f"{name}.{fmt}")
    if "://" in path or os.path.exists(candidate):
        return candidate
    return os.path.join(path, name)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one base table with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":  # a value that isn't of its declared type fails the load instead of becoming null
        reader = reader.option("header", True).option("mode", "FAILFAST")
    return reader.load(table_path(path, name, fmt))


def read_tables(spark: SparkSession, path: str, fmt: str = "parquet",
                register: bool = False) -> Tables:
    """Read the five base tables; optionally register each as a temp view for SQL."""
    frames = {name: read_table(spark, path, name, fmt) for name in SCHEMAS}
    if register:
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
    return Tables(customers=frames["customers"], products=frames["products"],
                  orders=frames["shop_orders"], items=frames["order_items"],
                  returns=frames["order_returns"])
