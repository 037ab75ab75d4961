"""Per-table load report: rows, null cells and whole-row repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.duplicates import row_hashes
from shoplens.sources.tables import Tables


def table_report(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, rows, null_cells and repeated_rows (rows minus distinct rows)."""
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    counts = df.agg(F.count(F.lit(1)).alias("rows"), null_cells.cast("bigint").alias("null_cells"))
    distinct = df.select(*row_hashes(df.columns)).distinct().agg(F.count(F.lit(1))).scalar()
    return counts.select(
        F.lit(name).alias("table_name"), "rows", "null_cells",
        (F.col("rows") - distinct).alias("repeated_rows"))


def load_report(t: Tables) -> DataFrame:
    parts = [table_report(name, df) for name, df in t.by_name().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
