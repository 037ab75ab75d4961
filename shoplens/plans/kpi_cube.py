"""Core KPIs for every combination of the report's slicers, from small cells that add up.

Sums add up over groups, distinct counts do not: an order may hold several categories, and
a customer buys in several years.  So each cell, the rows of one year, region, segment and
category, keeps bitmaps of its orders and customers beside its sums.  Merging the bitmaps
of several cells counts every order and customer once, exactly, without going back to the
order lines.

Bits are dense because orders are numbered in the order of year, region and segment, and
customers in the order of their segment: a cell's numbers lie close together, and the
bitmaps of all cells take about one bit for each order and category.
"""

from __future__ import annotations

from itertools import combinations
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.materialize import materialize
from shoplens.operators.order_stats import ordinal_rank
from shoplens.plans.measures import kpi_ratios

DIMENSIONS = ["order_year", "region", "segment", "category"]
SUMS = ["total_revenue", "total_profit", "total_units_sold", "_returned_rows"]
_PAGE = 32768  # bits of a bitmap


def kpi_cells(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sums of every cell, and the bitmaps of its orders and customers (``counted``), page by page."""
    lines = materialize(fact.groupBy("order_id", "customer_id", *DIMENSIONS).agg(
        F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit"),
        F.sum("quantity").alias("total_units_sold"), F.count_if(F.col("is_returned") == 1).alias("_returned_rows")))
    sums = lines.groupBy(*DIMENSIONS).agg(*(F.sum(c).alias(c) for c in SUMS))

    def numbered(key: str, *by: str) -> DataFrame:
        rows = lines.select(*by, key).distinct()
        return ordinal_rank(rows, [F.col(c) for c in (*by, key)], f"{key}_number").select(key, f"{key}_number")

    ids = lines.select("order_id", "customer_id", *DIMENSIONS)
    for key, by in (("order_id", ["order_year", "region", "segment"]), ("customer_id", ["segment"])):
        ids = ids.join(numbered(key, *by), key)
    entries = F.array(*(F.struct(F.lit(name).alias("counted"), (F.col(f"{key}_number") - 1).alias("n"))
                        for name, key in (("orders", "order_id"), ("customers", "customer_id"))))
    ids = ids.select(*DIMENSIONS, F.inline(entries))
    maps = ids.groupBy(*DIMENSIONS, "counted", F.floor(F.col("n") / _PAGE).alias("page")).agg(
        F.bitmap_construct_agg(F.col("n") % _PAGE).alias("bits"))
    return sums, maps


def merged_kpis(sums: DataFrame, maps: DataFrame, groupings: Sequence[Sequence[str]]) -> DataFrame:
    """KPIs for each grouping of the cells; ``grouped_by`` names its dimensions, the others are null."""
    types = dict(sums.dtypes)
    choices = F.array(*(
        F.struct(F.lit(",".join(by)).alias("grouped_by"), *((F.col(d) if d in by else F.lit(None).cast(types[d])).alias(d) for d in DIMENSIONS))
        for by in groupings))
    key = ["grouped_by", *DIMENSIONS]

    def regrouped(cells: DataFrame, *others: str) -> DataFrame:
        return cells.select(F.explode(choices).alias("_to"), *others).select("_to.*", *others)

    totals = regrouped(sums, *SUMS).groupBy(*key).agg(*(F.sum(c).alias(c) for c in SUMS))
    pages = regrouped(maps, "counted", "page", "bits").groupBy(*key, "counted", "page").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    count = lambda name: F.sum(F.when(F.col("counted") == name, F.col("n")).otherwise(0))
    counts = pages.groupBy(*key).agg(count("orders").alias("total_orders"), count("customers").alias("total_customers"))
    same = None
    for c in key:
        equal = totals[c].eqNullSafe(counts[c])
        same = equal if same is None else same & equal
    return totals.join(counts, same).select(
        *(totals[c] for c in key), F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.col("total_profit").cast("decimal(38,2)").alias("total_profit"), "total_orders", "total_customers", "total_units_sold", "_returned_rows",
    ).select(*key, "total_revenue", "total_profit", "total_orders", "total_customers", "total_units_sold", *kpi_ratios())


def every_grouping() -> list[list[str]]:
    """All subsets of the dimensions, from the grand total to single cells."""
    return [list(by) for count in range(len(DIMENSIONS) + 1) for by in combinations(DIMENSIONS, count)]


def sales_kpi_cube(fact: DataFrame) -> DataFrame:
    """The KPIs of every combination of year, region, segment and category found in the fact, with all subtotals.

    A cleaned fact without rows has none, not even a grand total.
    """
    sums, maps = kpi_cells(fact)
    return merged_kpis(materialize(sums), materialize(maps), every_grouping())
