"""Approximate statistics for very large inputs.

These trade exactness for a single mergeable pass: quantile sketches
(``percentile_approx``) and HyperLogLog++ distinct counts are built per
partition and merged, so no value histogram or selection pass is needed.
Rank error of a quantile sketch is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.duplicates import count_copies
from shoplens.plans.cleaning import MARGIN_CAP_QUANTILE, keep_condition
from shoplens.plans.scoring import CLV_TIERS

QUARTILES = [0.25, 0.5, 0.75]
# Sketch accuracy: rank error at most n / 10,000 (0.01% of the rows).
ACCURACY = 10_000


def approx_quartile_edges(rfm: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate quartiles of recency_days and monetary, one row per (measure, quantile)."""
    row = rfm.agg(
        F.percentile_approx(F.col("recency_days").cast("double"), QUARTILES, accuracy).alias("r"),
        F.percentile_approx(F.col("monetary").cast("double"), QUARTILES, accuracy).alias("m"),
    )
    entries = []
    for measure, column in (("recency_days", "r"), ("monetary", "m")):
        for i, q in enumerate(QUARTILES):
            entries.append(F.struct(F.lit(measure).alias("measure"), F.lit(q).alias("quantile"),
                                    F.col(column)[i].alias("approx_value")))
    return row.select(F.inline(F.array(*entries)))


def approx_distinct_customers_by_month(orders: DataFrame, items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per year and month of order date."""
    lines = items.select("order_id").join(orders.select("order_id", "customer_id", "order_date"), "order_id")
    return lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))


def approx_cleaning_statistics(fact: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Exact stage row counts with sketch-based shipping-days median and margin cap, in one pass."""
    grouped = fact if "_copies" in fact.columns else count_copies(fact)
    kept = keep_condition()
    return grouped.agg(
        F.sum("_copies").cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after_dedup"),
        F.count_if(kept).cast("bigint").alias("rows_kept"),
        F.percentile_approx(F.when(kept, F.col("shipping_days").cast("double")), 0.5, accuracy)
        .alias("shipping_days_median"),
        F.percentile_approx(F.when(kept, F.col("profit_margin_pct").cast("double")),
                            MARGIN_CAP_QUANTILE, accuracy).alias("margin_cap"),
    )


def approx_clv_tiers(clv: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """CLV tiers from sketch quartile edges: <= e1 Bronze, <= e2 Silver, <= e3 Gold, else Platinum.

    The edges are values of the column itself, so comparisons stay exact
    decimals and equal values share a tier.
    """
    filled = clv.withColumn("clv_estimate",
                            F.coalesce("clv_estimate", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)"))
    edges = filled.agg(F.percentile_approx("clv_estimate", QUARTILES, accuracy).alias("e")).first()["e"]
    value = F.col("clv_estimate")
    if edges is None:
        tier = F.lit(None).cast("string")
    else:
        tier = (F.when(value <= F.lit(edges[0]), CLV_TIERS[0]).when(value <= F.lit(edges[1]), CLV_TIERS[1])
                .when(value <= F.lit(edges[2]), CLV_TIERS[2]).otherwise(CLV_TIERS[3]))
    return filled.select("customer_id", "clv_estimate", tier.alias("clv_tier"))
