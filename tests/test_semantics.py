"""Edge cases of the sales, cleaning, scoring and measure semantics on small built tables."""

from decimal import Decimal

import os
import pytest
from pyspark.sql import functions as F

from builders import customer, item, order, product, ret, tables
from shoplens.functions.dates import date_dimension
from shoplens.plans import cleaning, measures, reports, sales, scoring


def test_returns_fan_out_then_dedup(spark):
    t = tables(spark, [customer(1)], [product("P1"), product("P2")], [order("O1", 1)],
               [item(1, "O1", "P1"), item(2, "O1", "P2")], [ret(1, "O1"), ret(2, "O1")])
    assert sales.sales_fact(t).count() == 4
    clean = cleaning.clean_sales_fact(sales.distinct_sales_fact(t))
    assert clean.count() == 2
    assert {r.order_status for r in clean.collect()} == {"Returned"}


def test_identical_lines_merge_in_cleaning(spark):
    t = tables(spark, [customer(1)], [product("P1")], [order("O1", 1)],
               [item(1, "O1", "P1"), item(2, "O1", "P1")])
    assert sales.sales_fact(t).count() == 2
    assert cleaning.clean_sales_fact(sales.distinct_sales_fact(t)).count() == 1
    rejected = cleaning.rejected_sales_lines(sales.distinct_sales_fact(t)).collect()
    assert [r.reject_reason for r in rejected] == ["duplicate"]


def test_full_discount_gives_null_margin(spark):
    t = tables(spark, [customer(1)], [product("P1")], [order("O1", 1)],
               [item(1, "O1", "P1", disc="1.00"), item(2, "O1", "P1", qty=2, disc="1.00")])
    row = sales.product_performance(t).first()
    assert row.total_revenue == Decimal("0.00") and row.profit_margin_pct is None


def test_unknown_product_line_lowers_share(spark):
    t = tables(spark, [customer(1)], [product("P1")], [order("O1", 1)],
               [item(1, "O1", "P1"), item(2, "O1", None)])
    row = sales.category_share(t).first()
    assert row.revenue_share_pct == Decimal("50.00")


def test_cleaning_fills_caps_and_bins(spark):
    ages = [0, 17, 25, 26, 60, 61, 100, 101]
    customers = [customer(i + 1, age=a) for i, a in enumerate(ages)]
    orders = [order(f"O{i + 1}", i + 1, date="2023-01-01", ship=None if i == 0 else f"2023-01-0{1 + i % 4}")
              for i in range(len(ages))]
    items = [item(i + 1, f"O{i + 1}", "P1", disc=None if i == 7 else "0.05") for i in range(len(ages))]
    t = tables(spark, customers, [product("P1")], orders, items)
    clean = cleaning.clean_sales_fact(sales.distinct_sales_fact(t))
    rows = {r.customer_id: r for r in clean.collect()}
    # A null discount makes revenue null, so that line is removed before the fill.
    assert 8 not in rows
    assert [rows[i + 1].age_group for i in range(7)] == [None, "18-25", "18-25", "26-35", "46-60", "60+", "60+"]
    median = sorted(r.shipping_days for r in rows.values() if r.customer_id != 1)
    assert rows[1].shipping_days == float((median[2] + median[3]) / 2)
    assert {r.discount_pct for r in rows.values()} == {5.0}


def test_rfm_segment_labels(spark):
    df = spark.createDataFrame([(s,) for s in [3, 4, 6, 8, 10, None]], "s int")
    got = [r[0] for r in df.select(scoring.rfm_segment(F.col("s"))).collect()]
    assert got == ["Lost Customers", "At Risk", "Potential Loyalists", "Loyal Customers", "Champions", None]


def test_frequency_ties_favour_bigger_spender(spark):
    # Equal frequency: the customer spending 900 takes position 1 (bin 1), the one spending 100
    # position 2 (bin 4 of two rows).
    rows = [(1, "A", "Consumer", 10, 1, Decimal("100.00")), (2, "B", "Consumer", 10, 1, Decimal("900.00"))]
    rfm = spark.createDataFrame(rows, "customer_id long, customer_name string, segment string, "
                                      "recency_days int, frequency long, monetary decimal(38,2)")
    scores = {r.customer_id: r.F_score for r in scoring.rfm_segmentation(rfm).collect()}
    assert (scores[2], scores[1]) == (1, 4)


def _fact_with_days(spark, days_and_revenue):
    customers = [customer(1)]
    products = [product(f"P{i}", name=f"Name {i % 7}") for i in range(len(days_and_revenue))]
    orders = [order(f"O{i}", 1, date=d) for i, (d, _) in enumerate(days_and_revenue)]
    items = [item(i, f"O{i}", f"P{i}", price=p) for i, (_, p) in enumerate(days_and_revenue)]
    t = tables(spark, customers, products, orders, items)
    return cleaning.clean_sales_fact(sales.distinct_sales_fact(t))


def test_growth_without_prior_or_current_sales(spark):
    fact = _fact_with_days(spark, [("2023-03-05", "20.00"), ("2022-04-01", "30.00")])
    months = {(r.year, r.month): r for r in measures.yoy(fact, "month").collect()}
    assert months[(2023, 3)].yoy_revenue_growth_pct == 0.0
    assert months[(2023, 4)].yoy_revenue_growth_pct == -100.0
    assert months[(2023, 4)].revenue_py == Decimal("30.00")
    assert months[(2023, 4)].orders == 0 and months[(2023, 4)].orders_py == 1


def test_year_to_date_restarts(spark):
    fact = _fact_with_days(spark, [("2022-12-31", "20.00"), ("2023-01-02", "30.00")])
    daily = {r.Date.isoformat(): r for r in measures.revenue_to_date_daily(fact).collect()}
    assert daily["2022-12-31"].revenue_ytd == Decimal("20.00")
    assert daily["2023-01-01"].revenue_ytd is None
    assert daily["2023-01-02"].revenue_ytd == Decimal("30.00")
    monthly = {(r.year, r.month): r for r in measures.running_totals_monthly(fact).collect()}
    assert monthly[(2022, 12)].revenue_ytd == Decimal("20.00")


def test_top_names_include_ties_at_the_cut(spark):
    prices = ["60.00", "50.00", "40.00", "30.00", "20.00", "20.00", "10.00"]
    fact = _fact_with_days(spark, [("2023-02-01", p) for p in prices])
    row = {r.year: r for r in measures.top_names_revenue(fact, "product_name", 5).collect()}[2023]
    assert row.names_included == 6 and row.top_revenue == Decimal("220.00")
    empty = {r.year: r for r in measures.top_names_revenue(fact, "product_name", 5).collect()}[2022]
    assert empty.names_included == 0 and empty.top_revenue is None


def test_calendar_has_every_day(spark):
    cal = date_dimension(spark)
    assert cal.count() == 1096
    first = cal.orderBy("Date").first()
    assert (first.MonthName, first.Quarter, first.MonthYear) == ("Jan", "Q1", "Jan 2022")


def test_category_tree_levels_add_up(spark):
    fact = _fact_with_days(spark, [("2023-02-01", "10.00"), ("2023-02-02", "15.00")])
    tree = reports.category_tree(fact).collect()
    total = [r.revenue for r in tree if r.level == "total"][0]
    assert total == sum(r.revenue for r in tree if r.level == "category") == Decimal("25.00")


@pytest.mark.parametrize("years,expected", [((2023,), 100.0), ((2022,), 0.0)])
def test_sliced_kpis_prior_follows_years(spark, years, expected):
    fact = _fact_with_days(spark, [("2022-05-01", "10.00"), ("2023-05-01", "20.00")])
    row = reports.sales_kpis_sliced(fact, years=years, regions=("North",)).first()
    assert row.yoy_revenue_growth_pct == expected


def test_daily_yoy_maps_leap_day_to_the_28th(spark):
    fact = _fact_with_days(spark, [("2023-02-28", "10.00"), ("2024-02-29", "30.00"), ("2024-02-28", "5.00")])
    days = {r.Date.isoformat(): r for r in measures.yoy(fact, "day").collect()}
    assert days["2024-02-29"].revenue_py == Decimal("10.00")
    assert days["2024-02-29"].yoy_revenue_growth_pct == 200.0
    assert days["2024-02-28"].revenue_py == Decimal("10.00")
    assert days["2023-02-28"].revenue_py is None and days["2023-02-28"].orders_py == 0
    assert len(days) == 1096
