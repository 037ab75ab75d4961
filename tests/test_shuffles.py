"""How often rows are shuffled and stored: plans that decide whether large tables fit on disk."""

import glob
import os
import time

from pyspark.sql import functions as F

from builders import customer, item, order, product, tables
from shoplens.operators.duplicates import multiset_mismatch
from shoplens.operators.materialize import materialize
from shoplens.plans import cleaning, orders, sales
from shoplens.plans.report_store import _written_by_year
from shoplens.sources.load_report import table_report


def shop(spark):
    return tables(spark, [customer(1), customer(2, segment=" consumer ")], [product("P1"), product("P2")],
                  [order("A", 1), order("B", 2, ship="2023-05-04")],
                  [item(1, "A", "P1"), item(2, "A", "P1"), item(2, "A", "P1"), item(3, "B", "P2", qty=-1), item(4, "X", "P1"),
                   item(5, None, "P1"), item(6, "B", "P2")])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaned_fact_is_read_from_storage_without_joins(spark):
    fact = cleaning.clean_sales_fact(sales.distinct_sales_fact(shop(spark)))
    assert "Join" not in plan(fact) and "Exchange" not in plan(fact)
    assert {(r.order_id, r.segment, r.shipping_days) for r in fact.collect()} == {("A", "Consumer", 3.0), ("B", "Consumer", 3.0)}


def test_scores_travel_with_customers(spark):
    scores = spark.createDataFrame([(1, "Gold")], "customer_id long, clv_tier string")
    fact = sales.distinct_sales_fact(shop(spark), scores=scores)
    assert {(r.order_id, r.clv_tier) for r in fact.collect()} == {("A", "Gold"), ("B", None)}


def test_stored_tables_are_compressed_and_keep_their_rows(spark):
    rows = spark.range(50_000).select("id", F.lit("the same text in every row").alias("text"))
    before = set(glob.glob(_checkpoints(spark) + "/shoplens/stored-*"))
    kept = materialize(rows)
    (folder,) = set(glob.glob(_checkpoints(spark) + "/shoplens/stored-*")) - before
    assert sum(os.path.getsize(f) for f in glob.glob(folder + "/*.parquet")) < 500_000
    assert kept.dtypes == rows.dtypes
    assert multiset_mismatch(rows, kept).first().unmatched == 0


def _checkpoints(spark) -> str:
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def test_lines_meet_their_copies_and_repeats_in_one_shuffle(spark):
    found = orders.line_outcomes(shop(spark))
    assert {(r.item_id, r.copies, r.outcome) for r in found.collect()} == {
        (1, 1, "kept"), (2, 2, "repeated_line"), (3, 1, "invalid_revenue"), (4, 1, "no_order"), (5, 1, "no_order"), (6, 1, "kept")}
    assert "item_id" not in "".join(line for line in plan(found).splitlines() if "Join" in line)


def test_a_null_moved_to_another_column_makes_another_row(spark):
    rows = spark.createDataFrame([("x", None), (None, "x"), (None, "x")], "a string, b string")
    assert table_report("rows", rows).first().repeated_rows == 1
    assert multiset_mismatch(rows.limit(1), rows.selectExpr("b AS a", "a AS b").limit(1)).first().unmatched == 2


def test_rows_are_written_by_year_from_where_they_are(spark, scratch):
    rows = spark.range(0, 40, 1, 4).withColumn("order_year", F.lit(2024))
    stored = _written_by_year(rows, f"{scratch}/rows")
    assert len(glob.glob(f"{scratch}/rows/order_year=2024/*.parquet")) == 4
    assert stored.count() == 40 and stored.columns == ["id", "order_year"]


def test_stored_results_leave_no_shuffle_files(spark):
    def files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (found.apply(i).getName() for i in range(found.size())) if name.startswith("shuffle_")}

    before = files()
    stored = materialize(spark.range(1000).repartition(3).groupBy((F.col("id") % 7).alias("key")).count())
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:  # Spark deletes them in the background
        time.sleep(0.2)
    assert not files() - before
    assert sum(r["count"] for r in stored.collect()) == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
