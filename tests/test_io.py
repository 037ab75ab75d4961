"""Loading rules, row numbering, CSV round trips, batch run and audit on built or stored tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import customer, item, order, product, ret, tables
from shoplens.plans.audit import integrity_audit
from shoplens.sources.conform import conform_order_items
from shoplens.sources.load_report import load_report
from shoplens.sources.tables import read_tables


def test_conform_fills_missing_columns_in_delivery_order(spark, scratch):
    rows = [(f"O{i}", "P1", i, Decimal("1.50")) for i in range(50)]
    df = spark.createDataFrame(rows, "order_id string, product_id string, quantity int, unit_price decimal(10,2)")
    path = os.path.join(scratch, "lines")
    df.repartition(5).write.parquet(path)
    delivered = spark.read.parquet(path)
    placed = delivered.select("order_id", "_metadata.file_path", "_metadata.row_index").collect()
    expected_order = [r.order_id for r in sorted(placed, key=lambda r: (r.file_path, r.row_index))]
    out = conform_order_items(delivered).collect()
    assert [r.item_id for r in out] and sorted(r.item_id for r in out) == list(range(1, 51))
    by_id = sorted(out, key=lambda r: r.item_id)
    assert [r.order_id for r in by_id] == expected_order
    assert {r.discount for r in out} == {Decimal("0.00")}


def test_conform_keeps_explicit_null_discount(spark):
    df = spark.createDataFrame([(7, "O1", "P1", 1, Decimal("2.00"), None)],
                               "item_id long, order_id string, product_id string, quantity int, "
                               "unit_price decimal(10,2), discount decimal(4,2)")
    row = conform_order_items(df).first()
    assert row.item_id == 7 and row.discount is None


def test_integrity_audit_counts_each_rule(spark):
    long_name = "n" * 101
    t = tables(
        spark,
        [customer(1), customer(1, name=long_name), customer(2, gender="M", segment=" consumer")],
        [product("P1"), product("P2", category=None)],
        [order("O1", 1), order("O2", 99, mode="Same Day"), order("O3", None, mode="same day")],
        [item(1, "O1", "P1"), item(2, "O9", "P1"), item(3, "O1", "PX"), item(3, "O1", "P1")],
        [ret(1, "O1"), ret(2, None), ret(3, "O8")])
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in integrity_audit(t).collect()}
    assert got[("customers", "primary_key", "customer_id")] == 1
    assert got[("customers", "length", "customer_name")] == 1
    assert got[("customers", "enum", "gender")] == 1
    assert got[("customers", "enum", "segment")] == 1
    assert got[("shop_orders", "enum", "ship_mode")] == 1
    assert got[("shop_orders", "foreign_key", "customer_id")] == 1
    assert got[("order_items", "foreign_key", "order_id")] == 1
    assert got[("order_items", "foreign_key", "product_id")] == 1
    assert got[("order_items", "primary_key", "item_id")] == 1
    assert got[("order_returns", "foreign_key", "order_id")] == 1
    assert got[("products", "not_null", "product_name")] == 0
    assert len(got) == 30


def test_load_report_counts_nulls_and_repeats(spark):
    t = tables(spark, [customer(1), customer(2)], [product("P1")], [order("O1", 1), order("O1", 1)],
               [item(1, "O1", "P1", disc=None)])
    got = {r.table_name: r for r in load_report(t).collect()}
    assert got["shop_orders"].rows == 2 and got["shop_orders"].repeated_rows == 1
    assert got["order_items"].null_cells == 1
    # Each built customer has null email and join_date.
    assert got["customers"].null_cells == 4


def test_declared_types_reject_mismatched_files(spark, scratch):
    bad = spark.createDataFrame([("1", "x")], "customer_id string, customer_name string")
    bad.write.parquet(os.path.join(scratch, "customers.parquet"))
    with pytest.raises(Exception):
        read_tables(spark, scratch).customers.collect()


def test_ids_follow_file_names_and_not_file_sizes(spark, scratch):
    schema = "order_id string, product_id string, quantity int, unit_price decimal(10,2)"
    for number, rows in enumerate([3, 5000, 40]):
        lines = [(f"{number}-{i:05}", "P1", 1, Decimal("1.50")) for i in range(rows)]
        spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{scratch}/lines/part={number}")
    delivered = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/lines")
    out = sorted(conform_order_items(delivered).collect(), key=lambda r: r.item_id)
    assert [r.item_id for r in out] == list(range(1, 5044))
    assert [r.order_id for r in out] == sorted(r.order_id for r in out)


def test_conform_customers_defaults_country_and_numbers_ids(spark, scratch):
    from shoplens.sources.conform import conform_table

    df = spark.createDataFrame([("A", "Female", 30), ("B", None, None)],
                               "customer_name string, gender string, age int")
    for c in ["email", "city", "state", "segment"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("join_date", F.lit(None).cast("date"))
    df.coalesce(1).write.parquet(f"{scratch}/customers")
    df = spark.read.parquet(f"{scratch}/customers")
    rows = sorted(conform_table(df, "customers").collect(), key=lambda r: r.customer_id)
    assert [r.customer_id for r in rows] == [1, 2]
    assert {r.country for r in rows} == {"India"}


def test_parse_dates_rejects_bad_text(spark):
    from shoplens.plans.cleaning import parse_dates

    good = spark.createDataFrame([("2024-02-29", "2024-03-01")], "order_date string, ship_date string")
    assert parse_dates(good).first().order_date == dt.date(2024, 2, 29)
    bad = spark.createDataFrame([("not a date", None)], "order_date string, ship_date string")
    with pytest.raises(Exception):
        parse_dates(bad).collect()
