"""Label standardisation."""

from pyspark.sql import functions as F

from shoplens.functions.text import title_case

CASES = {
    "\tt-shirts ": "T-Shirts",
    "men's wear": "Men'S Wear",
    "4k TV": "4K Tv",
    "a_b": "A_B",
    "children's shoes": "Children'S Shoes",
    "  HOME office\t": "Home Office",
    "ready-to-cook": "Ready-To-Cook",
    "école élan": "École Élan",
    "": "",
    None: None,
}


def test_title_case_cases(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "s string")
    got = {r.s: r.t for r in df.select("s", title_case("s").alias("t")).collect()}
    assert got == CASES


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([(k,) for k in CASES if k is not None], "s string")
    once = df.select(title_case("s").alias("s"))
    twice = once.select(F.col("s").alias("a"), title_case("s").alias("b"))
    assert twice.where("a <> b").count() == 0
