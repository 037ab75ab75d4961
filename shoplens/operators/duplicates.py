"""Whole-row duplicates: count copies, and emit extra copies without a hot task.

Duplicate detection groups on every column, so map-side partial
aggregation collapses a heavily repeated row before the shuffle.  To emit
the extra copies of a row again, each row's copies are first split into
chunks that are spread over tasks, and each chunk is expanded there,
so no single task generates all copies of a hot row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 100_000


def count_copies(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """One row per distinct row (nulls compare equal), with how many times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def repeat_rows(df: DataFrame, times: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``times`` times (0 or less drops it); the count column is removed."""
    cols = [c for c in df.columns if c != times]
    n = F.col(times)
    chunk_count = F.ceil(n / F.lit(chunk_rows)).cast("int")
    chunks = df.where(n > 0).select(
        *cols, n.alias("_n"),
        F.explode(F.sequence(F.lit(0), chunk_count - 1)).alias("_chunk"))
    spread = chunks.repartition("_chunk", *cols)
    size = F.least(F.lit(chunk_rows), F.col("_n") - F.col("_chunk") * F.lit(chunk_rows)).cast("int")
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(1), size)).alias("_one")).drop("_one")


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that stand for a row's values (nulls equal), so wide rows need not be shuffled or held.

    Different rows among n share both with a chance of about n^2 / 2^128.
    """
    # A hash passes over nulls, so each value is followed by whether it is there.
    content = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*content).alias("_one"), F.xxhash64(F.lit(1), *content).alias("_two")]


def multiset_mismatch(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows of ``right`` and rows of either side without an equal partner in the other.

    Rows are matched as multisets over all columns (nulls equal) in one
    grouped aggregate: each distinct row contributes |copies on the left -
    copies on the right| unmatched rows.
    """
    row = row_hashes(left.columns)
    tagged = left.select(*row, F.lit(1).alias("_side")).unionAll(right.select(*row, F.lit(-1).alias("_side")))
    per_row = tagged.groupBy("_one", "_two").agg(
        F.sum("_side").alias("_balance"), F.count_if(F.col("_side") < 0).alias("_right"))
    return per_row.agg(F.sum("_right").cast("bigint").alias("rows_right"),
                       F.sum(F.abs("_balance")).cast("bigint").alias("unmatched"))
