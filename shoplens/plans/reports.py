"""Datasets behind the report pages, over the cleaned fact.

Each function returns the table a visual draws: one grouped aggregate of
the cleaned fact (values as cleaned), with shares and margins computed
from the group sums, so the fact is read once.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import CALENDAR_END, CALENDAR_START, as_date
from shoplens.functions.money import growth_pct, safe_ratio
from shoplens.plans.measures import in_calendar, period_totals, with_prior_year, yoy
from shoplens.plans.model import Slicers, slice_rows


def _shift_year(d, years: int) -> dt.date:
    d = as_date(d)
    try:
        return d.replace(year=d.year + years)
    except ValueError:  # 29 February
        return d.replace(year=d.year + years, day=28)


def _between(start, end) -> Column:
    return F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end)))


def _headline(fact: DataFrame, current: Column, before: Column) -> DataFrame:
    """Headline cards over the current rows, with the revenue of the rows before; both come from one scan."""
    now = lambda column: F.when(current, F.col(column))
    totals = fact.where(current | before).agg(
        F.sum(now("revenue")).alias("total_revenue"),
        F.sum(now("profit")).alias("total_profit"),
        F.countDistinct(now("order_id")).alias("total_orders"),
        F.count_if(current & (F.col("is_returned") == 1)).alias("_returned_rows"),
        F.sum(F.when(before, F.col("revenue"))).alias("_prior"),
    )
    return totals.select(
        "total_revenue", "total_profit",
        growth_pct("total_revenue", "_prior").alias("yoy_revenue_growth_pct"),
        "total_orders",
        safe_ratio("total_revenue", "total_orders").alias("avg_order_value"),
        safe_ratio("_returned_rows", "total_orders", 100.0).alias("return_rate_pct"),
    )


def sales_kpis(fact: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Headline cards over every row; growth compares with the calendar shifted back a year."""
    return _headline(fact, F.lit(True), _between(start, _shift_year(end, -1)))


def sales_kpis_sliced(fact: DataFrame, years: Sequence[int] = (2024,),
                      regions: Sequence[str] = ("North", "South"), segments: Sequence[str] = (),
                      start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Headline cards under year, region and segment slicers.

    The prior value is the revenue of rows passing the region and segment
    slicers whose order date lies in the chosen years shifted back one year
    and inside the calendar.
    """
    fact = slice_rows(fact, Slicers(regions=regions, segments=segments))
    if not years:
        return _headline(fact, F.lit(True), _between(start, _shift_year(end, -1)))
    chosen = lambda shift: F.coalesce(F.col("order_year").isin([y + shift for y in years]), F.lit(False))
    return _headline(fact, chosen(0), _between(start, end) & chosen(-1))


def revenue_by(fact: DataFrame, column: str, with_share: bool = False) -> DataFrame:
    """Revenue per value of a column (null is its own value), optionally with its share of the total."""
    grouped = fact.groupBy(column).agg(F.sum("revenue").alias("revenue"))
    if not with_share:
        return grouped
    total = grouped.agg(F.sum("revenue")).scalar()  # reads the sums above again, not the fact
    return grouped.select(column, "revenue", safe_ratio(F.col("revenue"), total, 100.0).alias("share_pct"))


def revenue_trend(fact: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Monthly revenue beside the same month one year earlier."""
    months = period_totals(fact, "month", [F.sum("revenue").alias("revenue")], start, end)
    joined = with_prior_year(months, ["year", "month"], ["revenue"])
    return joined.select(F.make_date("year", "month", F.lit(1)).alias("month_start"),
                         "revenue", "revenue_py")


def top_products(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n product names with the highest revenue, with profit; ties by name (code point order)."""
    per_name = fact.groupBy("product_name").agg(F.sum("revenue").alias("revenue"),
                                                F.sum("profit").alias("profit"))
    return per_name.orderBy(F.col("revenue").desc_nulls_last(),
                            F.col("product_name").asc_nulls_last()).limit(n)


def category_tree(fact: DataFrame) -> DataFrame:
    """Revenue by category and sub-category with category subtotals and a grand total."""
    sums = fact.groupBy("category", "sub_category").agg(F.sum("revenue").alias("revenue"))
    rolled = sums.rollup("category", "sub_category").agg(
        F.sum("revenue").alias("revenue"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "sub_category")
             .when(F.col("_gid") == 1, "category").otherwise("total"))
    return rolled.select(level.alias("level"), "category", "sub_category", "revenue")


def product_detail(fact: DataFrame) -> DataFrame:
    """Per (product_name, category): units, revenue, profit and revenue-weighted margin."""
    grouped = fact.groupBy("product_name", "category").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"))
    return grouped.withColumn("margin_pct", safe_ratio("profit", "revenue", 100.0))


def margin_by_category(fact: DataFrame) -> DataFrame:
    """Revenue-weighted margin per category, ranked so rank 1 is the best margin.

    The rank runs over one row per category, a catalogue-sized table.
    """
    grouped = fact.groupBy("category").agg(F.sum("revenue").alias("revenue"),
                                           F.sum("profit").alias("profit"))
    with_margin = grouped.withColumn("margin_pct", safe_ratio("profit", "revenue", 100.0))
    rank = F.rank().over(Window.orderBy(F.col("margin_pct").desc()))
    return with_margin.withColumn("margin_rank", rank.cast("int"))


def subcategory_volume(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sub_category").agg(F.sum("quantity").alias("units"))


def profit_waterfall(fact: DataFrame) -> DataFrame:
    """Revenue, cost and profit steps per category."""
    grouped = fact.groupBy("category").agg(
        F.sum("revenue").alias("revenue"), F.sum("total_cost").alias("cost"),
        F.sum("profit").alias("profit"))
    return grouped.unpivot("category", ["revenue", "cost", "profit"], "step", "amount")


def monthly_revenue_margin(fact: DataFrame) -> DataFrame:
    grouped = fact.groupBy("month_year").agg(F.sum("revenue").alias("revenue"),
                                             F.sum("profit").alias("profit"))
    return grouped.select("month_year", "revenue", safe_ratio("profit", "revenue", 100.0).alias("margin_pct"))


def _calendar_years(start=CALENDAR_START, end=CALENDAR_END) -> list[int]:
    return list(range(as_date(start).year, as_date(end).year + 1))


def profit_matrix(fact: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Profit of each category by calendar year (one column per year)."""
    years = _calendar_years(start, end)
    rows = in_calendar(fact, start, end).withColumn("_year", F.year("order_date"))
    pivoted = rows.groupBy("category").pivot("_year", years).agg(F.sum("profit"))
    return pivoted.select("category", *[F.col(str(y)).alias(f"profit_{y}") for y in years])


def category_profit_yoy(fact: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Per category and calendar year: profit, prior-year profit and growth.

    Every category with rows in the calendar gets a row for each calendar
    year; null is a category of its own, so keys are matched null-safely.
    """
    per_year = in_calendar(fact, start, end).groupBy("category", F.year("order_date").alias("year")).agg(F.sum("profit").alias("profit"))
    years = F.explode(F.array(*[F.lit(y) for y in _calendar_years(start, end)]))
    profits = per_year.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("year", "profit"))).alias("_profits"))
    grid = profits.select("category", years.alias("year"), "_profits")
    return grid.select("category", "year", F.try_element_at("_profits", F.col("year")).alias("profit"),
                       F.try_element_at("_profits", F.col("year") - 1).alias("profit_py")).withColumn(
        "yoy_profit_growth_pct", growth_pct("profit", "profit_py"))


def yearly_comparison(fact: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    return yoy(fact, "year", start, end)


def profit_kpis(fact: DataFrame, target: float = 30.0, start=CALENDAR_START,
                end=CALENDAR_END) -> DataFrame:
    """Margin against a target, year-over-year profit growth, and total cost against revenue."""
    totals = fact.agg(F.sum("revenue").alias("total_revenue"), F.sum("total_cost").alias("total_cost"),
                      F.sum("profit").alias("_profit"), F.sum(F.when(_between(start, _shift_year(end, -1)), F.col("profit"))).alias("_prior"))
    margin = safe_ratio("_profit", "total_revenue", 100.0)
    return totals.select(
        margin.alias("avg_profit_margin_pct"),
        F.lit(float(target)).alias("target_pct"),
        (margin - F.lit(float(target))).alias("margin_gap_pct"),
        growth_pct("_profit", "_prior").alias("yoy_profit_growth_pct"),
        "total_cost", "total_revenue")


def customers_by_gender(fact: DataFrame) -> DataFrame:
    return fact.groupBy("gender").agg(F.countDistinct("customer_id").alias("customers"))
