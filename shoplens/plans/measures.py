"""Report measures over the cleaned fact.

Totals are exact decimal sums of the per-line rounded revenue and profit.
Ratios follow the report's DIVIDE rule: 0 on a zero or null denominator,
a null numerator counting as 0.  Distinct counts are recounted at each
grain (they do not add across groups).

Time measures use the calendar: periods come from the date dimension, so
periods without sales still appear; rows dated outside the calendar or
undated belong to no period.  Period totals are computed first (a grouped
aggregate over the fact) and every comparison or running total then works
on that small per-period table, whose size is fixed by the calendar.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import CALENDAR_END, CALENDAR_START, as_date, date_dimension
from shoplens.functions.money import growth_pct, safe_ratio

# Grain name -> period key columns derived from a date column.
GRAINS = {
    "year": lambda d: [F.year(d).alias("year")],
    "quarter": lambda d: [F.year(d).alias("year"), F.quarter(d).alias("quarter")],
    "month": lambda d: [F.year(d).alias("year"), F.month(d).alias("month")],
    "day": lambda d: [F.col(d).alias("Date")],
}


def kpi_ratios() -> list[Column]:
    return [
        safe_ratio("total_revenue", "total_orders").alias("avg_order_value"),
        safe_ratio("total_profit", "total_revenue", 100.0).alias("avg_profit_margin_pct"),
        safe_ratio("_returned_rows", "total_orders", 100.0).alias("return_rate_pct"),
    ]


def kpis(fact: DataFrame, by: Sequence[str], slicers=None) -> DataFrame:
    """Revenue, profit, orders, customers, units, order value, margin and return rate per group.

    ``slicers`` (a ``model.Slicers``) restricts the rows first; the
    customer-level slicers need the flattened report model.
    """
    if slicers is not None:
        from shoplens.plans.model import slice_rows
        fact = slice_rows(fact, slicers)
    # An order has one customer, so a row per group and order leaves one distinct count instead of two.
    per_order = fact.groupBy(*by, "order_id", "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"),
        F.count_if(F.col("is_returned") == 1).alias("returned"))
    grouped = per_order.groupBy(*by).agg(
        F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit"),
        F.count("order_id").alias("total_orders"), F.countDistinct("customer_id").alias("total_customers"),
        F.sum("quantity").alias("total_units_sold"), F.sum("returned").alias("_returned_rows"))
    return grouped.select(
        *by, "total_revenue", "total_profit", "total_orders", "total_customers", "total_units_sold",
        *kpi_ratios())


def in_calendar(fact: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    return fact.where(F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def period_grid(fact: DataFrame, grain: str, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Distinct periods of the calendar at a grain (a small, fixed-size table)."""
    days = date_dimension(fact.sparkSession, start, end)
    return days.select(*GRAINS[grain]("Date")).distinct()


def period_totals(fact: DataFrame, grain: str, measures: Sequence[Column],
                  start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Measures per calendar period, every period present (null measures where no sales)."""
    per_period = in_calendar(fact, start, end).groupBy(*GRAINS[grain]("order_date")).agg(*measures)
    grid = period_grid(fact, grain, start, end)
    key_names = grid.columns
    return F.broadcast(grid).join(per_period, key_names, "left")


def with_prior_year(periods: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Attach each value for the same period one year earlier as <value>_py.

    At day grain the prior period is the same date a year earlier, so
    29 February reads 28 February of the year before.
    """
    if list(keys) == ["Date"]:
        prior = periods.select(F.col("Date").alias("_prior_date"),
                               *[F.col(v).alias(f"{v}_py") for v in values])
        shifted = periods.withColumn("_prior_date", F.add_months("Date", -12))
        return shifted.join(prior, "_prior_date", "left").drop("_prior_date")
    prior = periods.select(
        (F.col("year") + 1).alias("year"), *[k for k in keys if k != "year"],
        *[F.col(v).alias(f"{v}_py") for v in values])
    return periods.join(prior, list(keys), "left")


def yoy(fact: DataFrame, grain: str, start=CALENDAR_START, end=CALENDAR_END, slicers=None) -> DataFrame:
    """Revenue, profit and orders per period beside the same period a year earlier, with growth.

    With ``slicers``, every slicer but the year one filters the rows before
    periods are formed; the year slicer then only selects which periods are
    returned, so each prior-year value still comes from the year before.
    """
    if slicers is not None:
        from dataclasses import replace

        from shoplens.plans.model import slice_rows
        fact = slice_rows(fact, replace(slicers, years=()))
        years = list(slicers.years)
        result = yoy(fact, grain, start, end)
        year = F.year("Date") if grain == "day" else F.col("year")
        return result.where(year.isin(years)) if years else result
    measures = [F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
                F.countDistinct("order_id").alias("orders")]
    periods = period_totals(fact, grain, measures, start, end).withColumn(
        "orders", F.coalesce("orders", F.lit(0)).cast("bigint"))
    keys = [c for c in periods.columns if c in ("year", "quarter", "month", "Date")]
    joined = with_prior_year(periods, keys, ["revenue", "profit", "orders"])
    return joined.select(
        *keys,
        "revenue", "revenue_py", growth_pct("revenue", "revenue_py").alias("yoy_revenue_growth_pct"),
        "profit", "profit_py", growth_pct("profit", "profit_py").alias("yoy_profit_growth_pct"),
        "orders", F.coalesce("orders_py", F.lit(0)).cast("bigint").alias("orders_py"),
        growth_pct("orders", "orders_py").alias("yoy_orders_growth_pct"),
    )


def running_totals_monthly(fact: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Year-to-date revenue and profit at the end of each month, restarting every January."""
    months = period_totals(fact, "month", [F.sum("revenue").alias("revenue"),
                                           F.sum("profit").alias("profit")], start, end)
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("year", "month", "revenue",
                         F.sum("revenue").over(ytd).alias("revenue_ytd"),
                         F.sum("profit").over(ytd).alias("profit_ytd"))


def revenue_to_date_daily(fact: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Daily revenue with month-, quarter- and year-to-date running totals over the calendar."""
    days = period_totals(fact, "day", [F.sum("revenue").alias("revenue")], start, end)

    def to_date(period: str) -> Column:
        w = (Window.partitionBy(F.trunc("Date", period)).orderBy("Date")
             .rowsBetween(Window.unboundedPreceding, 0))
        return F.sum("revenue").over(w)

    return days.select("Date", "revenue", to_date("month").alias("revenue_mtd"),
                       to_date("quarter").alias("revenue_qtd"), to_date("year").alias("revenue_ytd"))


def top_names_revenue(fact: DataFrame, name: str, n: int, start=CALENDAR_START,
                      end=CALENDAR_END) -> DataFrame:
    """Per calendar year, revenue of the n best names with ties at the cut, and how many names that is.

    Spark limits each year's ranking to the top candidates before the
    shuffle (window group limit), so a year's task never sorts every name.
    """
    per_name = (in_calendar(fact, start, end)
                .groupBy(F.year("order_date").alias("year"), F.col(name))
                .agg(F.sum("revenue").alias("_revenue")))
    ranked = per_name.withColumn(
        "_rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("_revenue").desc_nulls_last())))
    top = ranked.where(F.col("_rank") <= n).groupBy("year").agg(
        F.sum("_revenue").alias("top_revenue"), F.count(F.lit(1)).alias("names_included"))
    grid = period_grid(fact, "year", start, end)
    return F.broadcast(grid).join(top, "year", "left").select(
        "year", "top_revenue", F.coalesce("names_included", F.lit(0)).cast("bigint").alias("names_included"))
