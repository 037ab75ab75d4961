"""Whole-row copies: counting and re-emitting, including the chunked path for hot rows."""

from pyspark.sql import functions as F

from shoplens.operators.duplicates import count_copies, repeat_rows


def test_count_copies_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "x"), (2, "x"), (3, "y")], "a int, b string")
    got = sorted((r.a, r.b, r._copies) for r in count_copies(df).collect())
    assert got == [(1, None, 2), (2, "x", 3), (3, "y", 1)]


def test_repeat_rows_small_and_chunked(spark):
    df = spark.createDataFrame([("hot", 23), ("warm", 4), ("none", 0)], "k string, n long")
    out = repeat_rows(df, "n", chunk_rows=5)
    counts = {r.k: r.c for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert counts == {"hot": 23, "warm": 4}
    assert out.columns == ["k"]


def test_multiset_mismatch_counts_unpartnered_rows(spark):
    from shoplens.operators.duplicates import multiset_mismatch

    left = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "a int, b string")
    right = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (4, "z")], "a int, b string")
    row = multiset_mismatch(left, right).first()
    # Unmatched: one (1, null) left, one (2, x) right, (3, y) left, (4, z) right.
    assert (row.rows_right, row.unmatched) == (4, 4)
    assert multiset_mismatch(left, left).first().unmatched == 0
