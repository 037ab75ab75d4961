"""Exact order statistics against brute force on small built inputs."""

import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.operators import order_stats
from shoplens.operators.order_stats import (Ranking, SortKey, edges_of, histogram, median_of, median_positions, position_bin, quantile_of,
                                            quantile_positions, quartile_positions, rank_bin, rows_at_positions)
from shoplens.plans.scoring import quartile_bins


def qcut_bins(values):
    """Quartile bin by minimum rank: max(1, ceil(4 (r - 1) / (n - 1))), 1 when n = 1."""
    s = pd.Series(values)
    ranks = s.rank(method="min")
    n = s.notna().sum()
    out = []
    for v, r in zip(values, ranks):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append(None)
        elif n == 1:
            out.append(1)
        else:
            out.append(max(1, math.ceil(4 * (r - 1) / (n - 1))))
    return out


@pytest.fixture()
def narrow(monkeypatch):
    """Force many passes even on small inputs."""
    monkeypatch.setattr(order_stats, "LOCAL_ROWS", 60)
    monkeypatch.setattr(order_stats, "SAMPLE_ROWS", 64)


def located(df, positions, weight=None):
    return rows_at_positions(df, {"v": Ranking([SortKey("v")], positions, weight)})["v"]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("weighted", [False, True])
def test_positions_match_a_sort(spark, narrow, seed, weighted):
    random.seed(seed)
    values = [random.choice([random.randint(-50, 50), 7, 7, 7]) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    df, weight = (histogram(df, "v"), F.col("w")) if weighted else (df, None)
    ordered = sorted(values)
    wanted = [0, 1, 57, 199, 200, 333, 399]
    n, found = located(df.cache(), lambda n: wanted, weight)
    assert n == 400
    for p in wanted:
        assert found[p].value == (ordered[p],)
        assert found[p].below == sum(1 for x in values if x < ordered[p])
        assert found[p].at == values.count(ordered[p])


@pytest.mark.parametrize("values", [
    [1, 2, 2, 2, 3, 4, 5, 6],
    [1, 2, 3, 4, 5, 6],
    [1, 1, 1, 1, 1, 2, 3, 4],
    [5],
    [3, None, 1, None, 2],
    [None, None],
    [],
])
def test_rank_bins_follow_rank_formula(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r.b for r in df.select(quartile_bins(df, ["v"])[0].alias("b")).collect()]
    assert got == qcut_bins(values)


def test_known_bins(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 2, 2, 3, 4, 5, 6]], "v int")
    edges = [row[0] for row in edges_of(*located(df, quartile_positions))]
    assert [r.b for r in df.select(rank_bin(df["v"], edges).alias("b")).collect()] == [1, 1, 1, 1, 3, 3, 4, 4]


def test_median_and_interpolated_quantile(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "v double")
    assert quantile_of(*located(df, quantile_positions(0.99)), 0.99) == pytest.approx(96.16)
    df2 = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "v double")
    assert median_of(*located(df2, median_positions)) == 2.5


def test_random_quantiles_match_numpy(spark, narrow):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(20, 15, 700), 2)
    df = spark.createDataFrame([(Decimal(str(v)),) for v in values], "v decimal(10,2)").cache()
    wanted = {q: Ranking([SortKey("v")], quantile_positions(q)) for q in (0.5, 0.9, 0.99)}
    got = [quantile_of(*found, q) for q, found in rows_at_positions(df, wanted).items()]
    assert got == pytest.approx(list(np.quantile(values, list(wanted))), rel=1e-12)


def test_columns_and_positions_share_their_passes(spark):
    rows = [(i, i * 7919 % 10_007, -i) for i in range(60_000)]
    df = spark.createDataFrame(rows, "a long, b long, c long").repartition(8).cache()
    df.count()
    jobs = lambda: spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
    before = jobs()
    bins = quartile_bins(df, ["a", "b", "c"], [SortKey("b"), SortKey("a", ascending=False)])
    assert jobs() - before <= 12
    got = {r.a: (r.x, r.y, r.z) for r in df.select("a", bins[0].alias("x"), bins[1].alias("y"), bins[2].alias("z")).where("a % 1009 = 0").collect()}
    expected = list(zip(*(qcut_bins([row[i] for row in rows]) for i in range(3))))
    assert got == {i: expected[i] for i in range(0, 60_000, 1009)}


def test_multi_column_positions_match_a_sort(spark, narrow):
    random.seed(11)
    rows = [(i, random.randint(1, 3), random.choice([None, Decimal(random.randint(0, 6))])) for i in range(120)]
    df = spark.createDataFrame(rows, "customer_id long, frequency long, monetary decimal(10,0)").cache()
    keys = [SortKey("frequency"), SortKey("monetary", ascending=False, nulls_last=True), SortKey("customer_id")]
    ordered = sorted(rows, key=lambda r: (r[1], r[2] is None, -(r[2] or 0), r[0]))
    n = len(rows)
    wanted = [(k * (n - 1)) // 4 for k in (1, 2, 3)]
    found = {p: row.value for p, row in rows_at_positions(df, {"rows": Ranking(keys, lambda n: wanted)})["rows"][1].items()}
    bins = {r.customer_id: r.b for r in df.select("customer_id", position_bin(keys, [found[p] for p in wanted]).alias("b")).collect()}
    for position, row in enumerate(ordered, start=1):
        expected = max(1, math.ceil(4 * (position - 1) / (n - 1)))
        assert bins[row[0]] == expected


def test_ordinal_rank_matches_a_sort(spark):
    from shoplens.operators.order_stats import ordinal_rank

    random.seed(21)
    # A hot leading value (frequency 1 on half the rows) must still be split across partitions.
    rows = [(i, 1 if i % 2 else random.randint(1, 4), random.choice([None, Decimal(random.randint(0, 9))]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id long, frequency long, monetary decimal(10,0)")
    order = [F.col("frequency").asc(), F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()]
    ranked = {r.customer_id: r.rank for r in ordinal_rank(df, order, partitions=6).collect()}
    expected = sorted(rows, key=lambda r: (r[1], r[2] is None, -(r[2] or 0), r[0]))
    assert [ranked[r[0]] for r in expected] == list(range(1, len(rows) + 1))
