"""Calendar parts and the report date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_name(c) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(c, "MMMM")


def date_dimension(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive.

    Columns: Date, Year, Month, MonthName (Jan), Quarter (Q1),
    MonthYear (Jan 2024).  Its size is fixed by the two dates, so joins may
    broadcast it.
    """
    start, end = as_date(start), as_date(end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("Date"))
    return days.select(
        "Date",
        F.year("Date").alias("Year"),
        F.month("Date").alias("Month"),
        F.date_format("Date", "MMM").alias("MonthName"),
        F.concat(F.lit("Q"), F.quarter("Date").cast("string")).alias("Quarter"),
        F.date_format("Date", "MMM yyyy").alias("MonthYear"),
    )
