"""Large tables: tasks stay small, wide rows stay where they are, and shared rows are computed once."""

import pytest

from builders import customer, item, order, product, tables
from shoplens.plans import cleaning, orders, sales


@pytest.fixture()
def shuffled_joins(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def shop(spark):
    return tables(spark, [customer(1), customer(2)], [product("P1"), product("P2")], [order("A", 1), order("B", 2)],
                  [item(1, "A", "P1"), item(2, "A", "P2"), item(3, "B", "P1"), item(4, "B", "P2", qty=3)])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fact", [sales.sales_fact, sales.distinct_sales_fact])
def test_joined_lines_already_lie_by_order(spark, shuffled_joins, fact):
    assert "Exchange" not in plan(fact(shop(spark)).groupBy("order_id").count()).split("Join")[0]


@pytest.mark.parametrize("report", [orders.products_bought_together])
def test_reports_compute_the_fact_once(spark, report):
    found = report(cleaning.valid_lines(sales.distinct_sales_fact(shop(spark))))
    assert "ExistingRDD" not in plan(found) and "LocalTableScan" not in plan(found)
    assert not found.isEmpty()


def test_the_fact_leaves_out_product_texts_that_nobody_reads(spark):
    t = shop(spark)
    some, every = sales.distinct_sales_fact(t, product_texts=["category"]), sales.distinct_sales_fact(t)
    assert set(every.columns) - set(some.columns) == {"product_name", "sub_category", "brand", "_std_sub_category"}
    assert sorted(some.collect(), key=str) == sorted(every.select(*some.columns).collect(), key=str)
