"""Consecutive row numbers in delivery order without a single-task sort.

A delivery is one or more files; its order is that of the file names and, inside
a file, of the rows.  Spark knows each row's place in its file, so only the rows
of each file are counted, and a row's number is the rows of earlier files plus
its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Append ``name`` numbering the rows 1..n by file name and place; df must be read from Parquet files."""
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    counts = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return placed.join(offsets, "_file").select(
        *df.columns, (F.col("_offset") + F.col("_place") + 1).cast("bigint").alias(name))
