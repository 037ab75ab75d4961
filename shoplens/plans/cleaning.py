"""Cleaning the raw sales fact into the report fact.

Steps, in order: drop extra copies of rows equal in every column (nulls
equal); keep rows with revenue >= 0 and quantity > 0 (null fails); a null
discount becomes 0; a null shipping_days becomes the median of the kept
rows; profit_margin_pct above the kept rows' interpolated 99th percentile
is capped there; enum-like labels are stripped and title-cased; and four
report features are appended.

Both statistics are global, so they are computed once, exactly, from a
histogram of the kept rows (see ``operators.order_stats``) and frozen as
literals in the output plan.  The histogram pass also yields the row
counts through each stage, so one aggregate job gives every figure that
cleaning depends on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import title_case
from shoplens.operators.duplicates import count_copies, repeat_rows
from shoplens.operators.materialize import materialize
from shoplens.operators.order_stats import Ranking, SortKey, median_of, median_positions, quantile_of, quantile_positions, rows_at_positions
from shoplens.plans.sales import STANDARD_PREFIX

TEXT_COLUMNS = ["gender", "segment", "region", "ship_mode", "category", "sub_category", "order_status"]
MARGIN_CAP_QUANTILE = 0.99
# What the rules, the statistics and the report features are computed from.
CLEANING_READS = ["order_date", "shipping_days", "age", "quantity", "discount", "revenue", "profit_margin_pct", "order_status", "_copies"]

# Age bins, right-closed: (0, 25], (25, 35], (35, 45], (45, 60], (60, 100].
AGE_EDGES = [0, 25, 35, 45, 60, 100]
AGE_LABELS = ["18-25", "26-35", "36-45", "46-60", "60+"]


@dataclass(frozen=True)
class CleaningStats:
    rows_in: int
    rows_after_dedup: int
    rows_kept: int
    shipping_days_median: float | None
    margin_cap: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows_in, self.rows_after_dedup, self.rows_kept,
              self.shipping_days_median, self.margin_cap)],
            "rows_in bigint, rows_after_dedup bigint, rows_kept bigint, "
            "shipping_days_median double, margin_cap double")


def parse_dates(df: DataFrame, columns=("order_date", "ship_date"), fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Dates delivered as text become dates; under ANSI mode text that is not a date fails the job."""
    return df.withColumns({c: F.to_date(F.col(c), fmt) if dict(df.dtypes)[c] == "string" else F.col(c)
                           for c in columns})


def keep_condition() -> Column:
    """Valid line: revenue >= 0 and quantity > 0; a null fails."""
    return F.coalesce((F.col("revenue") >= 0) & (F.col("quantity") > 0), F.lit(False))


def stage_histogram(grouped: DataFrame) -> DataFrame:
    """Weights per (measure, value) over the distinct rows, in one aggregate.

    Entries: ``in`` weighs each distinct row by its copies, ``dedup`` counts
    distinct rows, ``kept`` counts valid ones, and ``sd`` / ``pm`` are the
    kept rows' shipping_days and profit_margin_pct values.  Histograms of
    separate rows add up to the histogram of all of them.
    """
    kept = keep_condition()
    one = F.lit(1).cast("bigint")

    def entry(measure: str, value: Column, weight: Column) -> Column:
        return F.struct(F.lit(measure).alias("m"), value.cast("double").alias("v"),
                        weight.cast("bigint").alias("w"))

    no_value = F.lit(None)
    entries = F.array(
        entry("in", no_value, F.col("_copies")),
        entry("dedup", no_value, one),
        entry("kept", no_value, F.when(kept, one).otherwise(0)),
        entry("sd", F.when(kept, F.col("shipping_days")), F.when(kept, one).otherwise(0)),
        entry("pm", F.when(kept, F.col("profit_margin_pct")), F.when(kept, one).otherwise(0)),
    )
    return merged_histogram(grouped.select(F.inline(entries)))


def merged_histogram(parts: DataFrame) -> DataFrame:
    """One weight per measure and value from the histograms of several parts."""
    return parts.groupBy("m", "v").agg(F.sum("w").alias("w"))


def stats_of(hist: DataFrame) -> CleaningStats:
    """Row counts through each stage, the shipping-days median and the margin cap from a histogram."""
    hist = materialize(hist, reliable=False)
    of = lambda name: F.col("m") == name
    values = lambda name: F.when(of(name) & F.col("v").isNotNull(), F.col("w"))
    key, nowhere = [SortKey("v")], lambda n: []
    found = rows_at_positions(hist, {
        "in": Ranking(key, nowhere, F.when(of("in"), F.col("w"))),
        "dedup": Ranking(key, nowhere, F.when(of("dedup"), F.col("w"))),
        "kept": Ranking(key, nowhere, F.when(of("kept"), F.col("w"))),
        "sd": Ranking(key, median_positions, values("sd")),
        "pm": Ranking(key, quantile_positions(MARGIN_CAP_QUANTILE), values("pm")),
    })
    hist.unpersist()
    return CleaningStats(found["in"][0], found["dedup"][0], found["kept"][0], median_of(*found["sd"]),
                         quantile_of(*found["pm"], MARGIN_CAP_QUANTILE))


def cleaning_stats(grouped: DataFrame) -> CleaningStats:
    """Row counts through each stage, the shipping-days median and the margin cap."""
    return stats_of(stage_histogram(grouped))


def age_group(age: Column) -> Column:
    expr = None
    for low, high, label in zip(AGE_EDGES[:-1], AGE_EDGES[1:], AGE_LABELS):
        cond = (age > low) & (age <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def apply_cleaning(kept: DataFrame, stats: CleaningStats, labelled: bool = False) -> DataFrame:
    """Fill, cap, standardise and append features to the deduplicated valid rows; ``labelled`` rows have standard labels."""
    margin = F.col("profit_margin_pct").cast("double")
    if stats.margin_cap is not None:
        margin = F.when(margin > F.lit(stats.margin_cap), F.lit(stats.margin_cap)).otherwise(margin)
    shipping = F.col("shipping_days").cast("double")
    if stats.shipping_days_median is not None:
        shipping = F.coalesce(shipping, F.lit(stats.shipping_days_median))
    filled = kept.withColumns({"shipping_days": shipping, "profit_margin_pct": margin})
    return with_features(filled if labelled else with_standard_labels(filled))


def with_standard_labels(fact: DataFrame) -> DataFrame:
    """Labels in their standard form, taken from the columns that carry it where there are any."""
    replaced = {c: F.col(STANDARD_PREFIX + c) if STANDARD_PREFIX + c in fact.columns else title_case(c) for c in TEXT_COLUMNS}
    return fact.select(*[replaced.get(c, F.col(c)).alias(c) for c in fact.columns if not c.startswith(STANDARD_PREFIX)])


def with_features(kept: DataFrame) -> DataFrame:
    """Fill discounts and append the report features to rows with standard labels; needs no statistics."""
    discount = F.coalesce(F.col("discount"), F.lit(Decimal("0.00"))).cast("decimal(4,2)")
    return kept.withColumn("discount", discount).select(
        "*",
        F.bround(F.col("discount") * 100, 1).cast("double").alias("discount_pct"),
        age_group(F.col("age")).alias("age_group"),
        F.when(F.col("order_status") == "Returned", 1).otherwise(0).alias("is_returned"),
        F.date_format("order_date", "yyyy-MM").alias("month_year"),
    )


def deduplicated(fact: DataFrame) -> DataFrame:
    """Distinct rows of a sales fact with their copy counts.

    ``fact`` is either raw sales-fact rows, deduplicated here by a
    whole-row aggregate, or already distinct rows carrying ``_copies``
    (see ``sales.distinct_sales_fact``).
    """
    return fact if "_copies" in fact.columns else count_copies(fact)


def clean_with_stats(fact: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, CleaningStats]:
    """The cleaned fact, or ``columns`` of it, and its statistics; the distinct rows are stored, as both read them."""
    grouped = with_standard_labels(deduplicated(fact))
    if columns is None:
        return _clean_stored(materialize(grouped), labelled=True)
    needed = grouped.select(*[c for c in grouped.columns if c in columns or c in CLEANING_READS])
    cleaned, stats = _clean_stored(materialize(needed), labelled=True)
    return cleaned.select(*columns), stats


def _clean_stored(grouped: DataFrame, labelled: bool = False) -> tuple[DataFrame, CleaningStats]:
    stats = cleaning_stats(grouped)
    kept = grouped.where(keep_condition()).drop("_copies")
    return apply_cleaning(kept, stats, labelled), stats


def valid_lines(fact: DataFrame) -> DataFrame:
    """The cleaned fact without ``shipping_days`` and ``profit_margin_pct``.

    Only those two columns depend on statistics over all rows.  Reports that
    read neither start here: no job runs while their plan is built, and their
    scans read only the columns they use.
    """
    kept = deduplicated(fact).where(keep_condition())
    return with_features(with_standard_labels(kept.drop("_copies", "shipping_days", "profit_margin_pct")))


def clean_sales_fact(fact: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The cleaned report fact, or ``columns`` of it, from sales-fact rows (raw, or distinct with ``_copies``)."""
    return clean_with_stats(fact, columns)[0]


def rejected_sales_lines(fact: DataFrame) -> DataFrame:
    """Rows that cleaning removes, unchanged, each with the rule that removed it.

    Extra copies of a repeated row are ``duplicate``; of the remaining rows,
    a null or negative revenue is ``invalid_revenue``, otherwise a null or
    non-positive quantity is ``invalid_quantity``.  With the cleaned fact,
    these rows account for every input row.
    """
    grouped = deduplicated(fact)
    grouped = grouped.drop(*[c for c in grouped.columns if c.startswith(STANDARD_PREFIX)])
    extra = repeat_rows(grouped.withColumn("_copies", F.col("_copies") - 1), "_copies")
    duplicates = extra.withColumn("reject_reason", F.lit("duplicate"))
    revenue_bad = F.coalesce(F.col("revenue") < 0, F.lit(True))
    quantity_bad = F.coalesce(F.col("quantity") <= 0, F.lit(True))
    invalid = grouped.drop("_copies").where(revenue_bad | quantity_bad).withColumn(
        "reject_reason",
        F.when(revenue_bad, F.lit("invalid_revenue")).otherwise(F.lit("invalid_quantity")))
    return duplicates.unionByName(invalid)


def store_cleaned(spark: SparkSession, fact: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned fact and, beside it, the lines that cleaning rejects; returns both as stored."""
    grouped = materialize(deduplicated(fact))
    tables = {"clean_sales_fact": _clean_stored(grouped)[0], "rejected_sales_lines": rejected_sales_lines(grouped)}
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
    cleaned, rejected = (spark.read.parquet(f"{folder}/{name}") for name in tables)
    return cleaned, rejected


def cleaning_statistics(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """One row: rows in, after dedup and kept; the shipping-days median and the margin cap."""
    return cleaning_stats(deduplicated(fact)).to_frame(spark)


def standardized_labels(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored variant of each enum-like label, its standard form and how many rows carry it."""
    sources = [
        ("customers", customers, "gender"), ("customers", customers, "segment"),
        ("shop_orders", orders, "region"), ("shop_orders", orders, "ship_mode"),
        ("products", products, "category"), ("products", products, "sub_category"),
    ]
    parts = [
        df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(f"{table}.{column}").alias("column_name"), "raw_value",
                title_case("raw_value").alias("clean_value"), "rows")
        for table, df, column in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
