"""Exact decimal money arithmetic and rounding."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shoplens.functions.money import growth_pct, r2, ratio_r2, safe_ratio


def exact_r2(a: Decimal, b: Decimal, scale: int) -> Decimal:
    return (a / b * scale).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if b != 0 else None


def test_ratio_r2_matches_exact_rounding(spark):
    random.seed(7)
    rows = [(Decimal(random.randint(-10**9, 10**9)) / 10000, Decimal(random.randint(-10**6, 10**6)) / 100)
            for _ in range(3000)]
    # Half-cent ties that limited-precision division would round wrongly.
    rows += [(Decimal("1.0000"), Decimal("8.00")), (Decimal("-1.0000"), Decimal("8.00")),
             (Decimal("0.0001"), Decimal("0.02")), (Decimal("5"), Decimal("0")), (Decimal("7"), None)]
    df = spark.createDataFrame(rows, "a decimal(20,4), b decimal(12,2)")
    got = df.select("a", "b", ratio_r2("a", "b", 100).alias("r")).collect()
    for row in got:
        expected = None if row.b is None else exact_r2(row.a, row.b, 100)
        assert row.r == expected, (row.a, row.b, row.r, expected)


def test_r2_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.345"),), (Decimal("-2.345"),), (Decimal("2.344"),)], "x decimal(10,3)")
    assert [r[0] for r in df.select(r2("x")).collect()] == [Decimal("2.35"), Decimal("-2.35"), Decimal("2.34")]


def test_safe_ratio_and_growth(spark):
    df = spark.createDataFrame([(10.0, 0.0), (None, 5.0), (5.0, None), (30.0, 20.0)], "a double, b double")
    rows = df.select(safe_ratio("a", "b", 100.0).alias("s"), growth_pct("a", "b").alias("g")).collect()
    assert [r.s for r in rows] == [0.0, 0.0, 0.0, 150.0]
    # No prior: 0; prior but no current: -100.
    assert [r.g for r in rows] == [0.0, -100.0, 0.0, 50.0]
    assert spark.range(1).select(growth_pct(F.lit(None), F.lit(3.0))).first()[0] == -100.0
