"""Approximate statistics stay inside their stated error bounds (checked against exact values)."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import approx, cleaning, sales
from shoplens.sources.tables import read_tables


def rank_error_ok(value, ordered, q, tolerance):
    """Some 1-based position p holding value satisfies |p - q n| <= tolerance n (at least one rank)."""
    n = len(ordered)
    lo = bisect.bisect_left(ordered, value) + 1
    hi = bisect.bisect_right(ordered, value)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= max(tolerance * n, 1)


@pytest.fixture(scope="module")
def tables_01(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.01"))


def test_quartile_edges_within_one_percent(spark, tables_01):
    rfm = sales.rfm_base(tables_01)
    edges = approx.approx_quartile_edges(rfm).collect()
    values = {"recency_days": sorted(float(r[0]) for r in rfm.select("recency_days").collect() if r[0] is not None),
              "monetary": sorted(float(r[0]) for r in rfm.select("monetary").collect() if r[0] is not None)}
    assert len(edges) == 6
    for row in edges:
        assert rank_error_ok(row.approx_value, values[row.measure], row.quantile, 0.01)


def test_distinct_customers_within_five_percent(spark, tables_01):
    got = approx.approx_distinct_customers_by_month(tables_01.orders, tables_01.items)
    lines = tables_01.items.select("order_id").join(tables_01.orders, "order_id")
    exact = lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.countDistinct("customer_id").alias("e"))
    cond = got["year"].eqNullSafe(exact["year"]) & got["month"].eqNullSafe(exact["month"])
    rows = got.join(exact, cond, "full").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert abs(r.approx_customers - r.e) <= 0.05 * r.e


def test_cleaning_statistics_counts_exact_values_close(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    exact = jobs.cleaning_statistics(spark, path).first()
    rough = jobs.approx_cleaning_statistics(spark, path).first()
    assert (rough.rows_in, rough.rows_after_dedup, rough.rows_kept) == (
        exact.rows_in, exact.rows_after_dedup, exact.rows_kept)
    kept = cleaning.deduplicated(sales.distinct_sales_fact(read_tables(spark, path))).where(
        cleaning.keep_condition())
    days = sorted(float(r[0]) for r in kept.select("shipping_days").collect() if r[0] is not None)
    margins = sorted(float(r[0]) for r in kept.select("profit_margin_pct").collect() if r[0] is not None)
    assert rank_error_ok(rough.shipping_days_median, days, 0.5, 0.001)
    assert rank_error_ok(rough.margin_cap, margins, 0.99, 0.001)


def test_approx_tiers_are_monotone(spark, data_dir):
    tiers = jobs.approx_clv_tiers(spark, os.path.join(data_dir, "sf0.01"))
    order = {"Bronze": 1, "Silver": 2, "Gold": 3, "Platinum": 4}
    rows = sorted((r.clv_estimate, order[r.clv_tier]) for r in tiers.collect())
    assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))
    counts = [sum(1 for _, t in rows if t == k) for k in (1, 2, 3, 4)]
    assert all(abs(c - len(rows) / 4) <= 0.02 * len(rows) + 1 for c in counts[:3])
