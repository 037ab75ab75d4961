"""Streaming jobs: any split into batches, late lines and a restart give the batch result."""

import os

from pyspark.sql import functions as F

from compare import diff_rows
from shoplens.plans import sales
from shoplens.sources.tables import read_tables
from shoplens.streaming.daily_sales import run_daily_sales
from shoplens.streaming.rfm_base import run_rfm_base


def _split_lines(spark, t, folder, parts):
    """Write the order lines as separate files, in a shuffled order, to arrive one per batch."""
    lines = t.items.withColumn("_part", F.pmod(F.xxhash64("item_id", F.rand(3)), F.lit(parts)))
    for k in range(parts):
        lines.where(F.col("_part") == k).drop("_part").write.mode("overwrite").parquet(os.path.join(folder, f"part{k}"))
    return [os.path.join(folder, f"part{k}") for k in range(parts)]


def _stage(paths, inbox, upto):
    """Move the first ``upto`` prepared parts into the watched folder as single files."""
    for k, path in enumerate(paths[:upto]):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"lines-{k}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_daily_sales_stream_matches_batch_after_restart(spark, data_dir, scratch):
    t = read_tables(spark, os.path.join(data_dir, "sf0.001"))
    parts = _split_lines(spark, t, os.path.join(scratch, "prepared"), 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")
    _stage(parts, inbox, 2)
    run_daily_sales(spark, inbox, t.orders, t.products, store, checkpoint)
    _stage(parts, inbox, 4)
    result = run_daily_sales(spark, inbox, t.orders, t.products, store, checkpoint)
    lines = (t.items.join(t.orders.select("order_id", "order_date"), "order_id")
             .join(t.products.select("product_id", "cost_price"), "product_id"))
    expected = lines.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("total_orders"), F.sum("quantity").cast("bigint").alias("u"),
        sales.r2(F.sum(sales.net())).alias("r"), sales.r2(F.sum(sales.gain())).alias("p"))
    problems = diff_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])
    assert not problems, "\n".join(problems)


def test_rfm_stream_matches_batch(spark, data_dir, scratch):
    t = read_tables(spark, os.path.join(data_dir, "sf0.001"))
    parts = _split_lines(spark, t, os.path.join(scratch, "prepared"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")
    _stage(parts, inbox, 1)
    run_rfm_base(spark, inbox, t.customers, t.orders, store, checkpoint)
    _stage(parts, inbox, 3)
    result = run_rfm_base(spark, inbox, t.customers, t.orders, store, checkpoint)
    expected = sales.rfm_base(t)
    problems = diff_rows([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])
    assert not problems, "\n".join(problems)
