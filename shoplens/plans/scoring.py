"""Customer scoring: CLV quartile tiers and RFM scores and segments.

Quartile bins follow the rank formula q(r) = max(1, ceil(4 (r - 1) / (n - 1)))
(1 when n = 1), which equals 1 + the number of quartile edges
x[floor(k (n - 1) / 4)] a value exceeds.  The three edges are exact order
statistics found without a global sort (``operators.order_stats``), so
the customer table is never funnelled through one task; each row's bin is
then a plain column expression against frozen literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.materialize import materialize
from shoplens.operators.order_stats import Ranking, SortKey, edges_of, position_bin, quartile_positions, rank_bin, rows_at_positions
from shoplens.plans.sales import CLV_COLUMNS, RFM_COLUMNS

CLV_TIERS = ["Bronze", "Silver", "Gold", "Platinum"]
RFM_SEGMENTS = ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost Customers"]
# Lowest RFM score (3 to 12) for each segment, best first.
RFM_THRESHOLDS = [(10, "Champions"), (8, "Loyal Customers"), (6, "Potential Loyalists"), (4, "At Risk")]
FREQUENCY_ORDER = [SortKey("frequency", True), SortKey("monetary", False, True), SortKey("customer_id", True)]


def _label(bin_col: Column, labels: list[str]) -> Column:
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(bin_col == i, label) if expr is None else expr.when(bin_col == i, label)
    return expr


def quartile_bins(stored: DataFrame, columns: Sequence[str], order: Sequence[SortKey] = ()) -> list[Column]:
    """Quartile bins 1-4 of several columns, and of the rows' positions in ``order`` if one is given.

    A column's bin follows the minimum rank among its non-null values, and null stays
    null.  All edges are found together; ``stored`` is read a few times.
    """
    rankings = {c: Ranking([SortKey(c)], quartile_positions, F.when(F.col(c).isNotNull(), 1)) for c in columns}
    if order:
        rankings["rows in order"] = Ranking(order, quartile_positions)
    edges = {name: edges_of(*found) for name, found in rows_at_positions(stored, rankings).items()}
    bins = [rank_bin(F.col(c), [e and e[0] for e in edges[c]]) for c in columns]
    if order:
        rows = edges["rows in order"]
        bins.append(F.lit(None).cast("int") if None in rows else position_bin(order, rows))
    return bins


def _clv_filled(clv: DataFrame) -> DataFrame:
    return clv.withColumns({
        "clv_estimate": F.coalesce("clv_estimate", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)"),
        "customer_lifespan_days": F.coalesce("customer_lifespan_days", F.lit(0)).cast("int"),
    })


def customer_clv_tiers(clv: DataFrame) -> DataFrame:
    """CLV table with nulls filled and each customer in a Bronze/Silver/Gold/Platinum quartile."""
    stored = materialize(_clv_filled(clv))
    return stored.withColumn("clv_tier", _label(quartile_bins(stored, ["clv_estimate"])[0], CLV_TIERS))


def rfm_segment(score: Column) -> Column:
    expr = None
    for low, label in RFM_THRESHOLDS:
        expr = F.when(score >= low, label) if expr is None else expr.when(score >= low, label)
    return F.when(score.isNotNull(), expr.otherwise("Lost Customers"))


def _with_rfm(stored: DataFrame, recency: Column, monetary: Column, frequency: Column) -> DataFrame:
    scored = stored.withColumns({"R_score": (F.lit(5) - recency).cast("int"), "F_score": frequency, "M_score": monetary.cast("int")})
    total = (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int")
    return scored.withColumn("RFM_score", total).withColumn("rfm_segment", rfm_segment(F.col("RFM_score")))


def rfm_segmentation(rfm: DataFrame) -> DataFrame:
    """R, F and M scores 1-4, their sum and the segment label for every customer.

    R: recency quartile reversed (most recent scores 4).  M: monetary
    quartile.  F: quartile of the row's position ordered by frequency,
    then monetary descending (nulls last), then customer_id.
    """
    stored = materialize(rfm)
    return _with_rfm(stored, *quartile_bins(stored, ["recency_days", "monetary"], FREQUENCY_ORDER))


def customer_scores(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CLV tiers and RFM segmentation from one pass over the customer totals (``sales.customer_totals``)."""
    totals = totals.withColumns({"frequency": F.col("total_orders"), "monetary": F.col("total_revenue")})
    stored = materialize(_clv_filled(totals))
    tier, *rfm = quartile_bins(stored, ["clv_estimate", "recency_days", "monetary"], FREQUENCY_ORDER)
    tiers = stored.select(*CLV_COLUMNS, _label(tier, CLV_TIERS).alias("clv_tier"))
    return tiers, _with_rfm(stored.select(*RFM_COLUMNS), *rfm)


def label_counts(df: DataFrame, column: str, labels: list[str], spark: SparkSession,
                 count_name: str = "customers") -> DataFrame:
    """Rows per label for a fixed label list, 0 for an empty label; other values are not counted."""
    counts = df.where(F.col(column).isin(labels)).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    domain = spark.createDataFrame([(label, i) for i, label in enumerate(labels)],
                                   f"{column} string, _order int")
    return (domain.join(counts, column, "left")
            .select(column, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def clv_tier_counts(tiers: DataFrame) -> DataFrame:
    return label_counts(tiers, "clv_tier", CLV_TIERS, tiers.sparkSession)


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    return label_counts(rfm, "rfm_segment", RFM_SEGMENTS, rfm.sparkSession)


def clv_cards(tiers: DataFrame) -> DataFrame:
    """Mean and highest CLV and the number of Platinum customers."""
    return tiers.agg(
        F.avg(F.col("clv_estimate").cast("double")).alias("avg_clv"),
        F.max("clv_estimate").alias("top_customer_clv"),
        F.count_if(F.col("clv_tier") == "Platinum").cast("bigint").alias("clv_platinum_count"),
    )


def rfm_segment_cards(rfm: DataFrame) -> DataFrame:
    """Counts of Champions, At Risk and Loyal Customers."""
    return rfm.agg(
        F.count_if(F.col("rfm_segment") == "Champions").cast("bigint").alias("champions_count"),
        F.count_if(F.col("rfm_segment") == "At Risk").cast("bigint").alias("at_risk_count"),
        F.count_if(F.col("rfm_segment") == "Loyal Customers").cast("bigint").alias("loyal_customers_count"),
    )


def rfm_scatter(rfm: DataFrame) -> DataFrame:
    return rfm.select("customer_id", "frequency", "monetary", "recency_days", "rfm_segment")


def top_customers_by_clv(tiers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest CLV estimate; ties go to the smaller customer_id."""
    return (tiers.orderBy(F.col("clv_estimate").desc_nulls_last(), F.col("customer_id").asc())
            .limit(n).select("customer_id", "customer_name", "segment", "clv_estimate", "clv_tier"))


def customer_table(tiers: DataFrame, rfm: DataFrame) -> DataFrame:
    """Customer detail: CLV table rows with the RFM segment attached (null when missing)."""
    return tiers.join(rfm.select("customer_id", "rfm_segment"), "customer_id", "left").select(
        "customer_id", "customer_name", "segment", "total_orders", "total_revenue", "clv_tier",
        "rfm_segment", "city")
