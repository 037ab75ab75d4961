"""Order reports on small made-up tables, with results worked out by hand."""

from decimal import Decimal

from builders import customer, item, order, product, ret, tables
from shoplens.plans import orders


def small_shop(spark):
    return tables(
        spark, [customer(1), customer(2)], [product("P1"), product("P2")],
        [order("A", 1, "2023-02-10"), order("B", 1, "2024-02-10"), order("C", 2, "2024-02-20"), order("D", 9)],
        [item(1, "A", "P1"), item(1, "A", "P1"), item(2, "A", "P1"), item(3, "A", "P2"), item(4, "B", "P1", qty=3),
         item(5, "C", "P1", qty=0), item(6, "C", "P2", price=None), item(7, None, "P1"), item(8, "D", "P1"),
         item(9, "B", "P9"), item(10, "C", "P2")],
        [ret(1, "A", reason=" damaged "), ret(2, "A", reason="Damaged"), ret(3, "Z")])


def test_every_line_has_one_outcome(spark, scratch):
    found = orders.order_line_reconciliation(small_shop(spark), f"{scratch}/lost")
    assert {r.outcome: (r.lines, r.revenue) for r in found.collect()} == {
        "resent_copy": (1, Decimal("20.00")), "no_order": (1, Decimal("20.00")), "no_customer": (1, Decimal("20.00")),
        "no_product": (1, Decimal("20.00")), "repeated_line": (1, Decimal("20.00")), "invalid_revenue": (1, None),
        "invalid_quantity": (1, Decimal("0.00")), "kept": (4, Decimal("120.00"))}
    assert spark.read.parquet(f"{scratch}/lost").count() == 7


def test_a_cohort_is_whole_in_its_own_quarter(spark):
    rows = orders.customer_cohort_retention(small_shop(spark)).where("cohort_month = '2023-02-01'").collect()
    assert {r.quarters_after: r.retention_pct for r in rows} == {k: 100.0 if k in (0, 4) else 0.0 for k in range(8)}
