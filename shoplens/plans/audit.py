"""Integrity audit of the raw tables against their declared rules.

One row per check, also when it finds nothing: primary keys (rows minus
distinct non-null keys), foreign keys (non-null values matching no key;
null passes), required columns, allowed enum values (exact text) and text
lengths in characters.  Single-table checks of a table are computed in one
aggregate pass; each foreign key is checked on its distinct values (a hot
value is collapsed by partial aggregation before the anti join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.dealing import dealt
from shoplens.sources.tables import Tables

# Allowed values of the enum-like columns.
GENDERS = ["Male", "Female", "Other"]
SEGMENTS = ["Consumer", "Corporate", "Home Office"]
SHIP_MODES = ["Standard Class", "Second Class", "First Class", "Same Day"]

# Declared maximum text lengths, in characters.
LENGTH_LIMITS = {
    "customers": {"customer_name": 100, "email": 150, "city": 100, "state": 100, "country": 100},
    "products": {"product_id": 20, "product_name": 200, "category": 100, "sub_category": 100, "brand": 100},
    "shop_orders": {"order_id": 20, "region": 50},
    "order_items": {"order_id": 20, "product_id": 20},
    "order_returns": {"order_id": 20, "reason": 200},
}
PRIMARY_KEYS = {"customers": "customer_id", "products": "product_id", "shop_orders": "order_id",
                "order_items": "item_id", "order_returns": "return_id"}
NOT_NULL = {"customers": ["customer_name"], "products": ["product_name"]}
ENUMS = {"customers": {"gender": GENDERS, "segment": SEGMENTS}, "shop_orders": {"ship_mode": SHIP_MODES}}
# (child table, column) -> (parent table, key)
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_returns", "order_id", "shop_orders", "order_id"),
]


def _single_table_checks(name: str, df: DataFrame) -> DataFrame:
    broken: list[tuple[str, str, Column]] = []
    key = PRIMARY_KEYS[name]
    for c in NOT_NULL.get(name, []):
        broken.append(("not_null", c, F.col(c).isNull()))
    for c, allowed in ENUMS.get(name, {}).items():
        broken.append(("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(allowed)))
    for c, limit in LENGTH_LIMITS.get(name, {}).items():
        broken.append(("length", c, F.length(c) > limit))
    # Rows are dealt by key with a flag for each rule, not with their texts.
    flags = df.select(F.col(key).alias("_key"), *[rule.alias(f"_b{i}") for i, (_, _, rule) in enumerate(broken, 1)])
    per_key = dealt(flags, "_key", df).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(f"_b{i}").alias(f"_b{i}") for i in range(1, len(broken) + 1)])
    found = [F.sum("_rows") - F.count("_key"), *[F.sum(f"_b{i}") for i in range(1, len(broken) + 1)]]
    counts = per_key.agg(*[F.coalesce(n, F.lit(0)).cast("bigint").alias(f"_c{i}") for i, n in enumerate(found)])
    checks = [("primary_key", key, None), *broken]
    rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                              F.lit(col).alias("column_name"), F.col(f"_c{i}").alias("violations"))
                     for i, (rule, col, _) in enumerate(checks)])
    return counts.select(F.inline(rows))


def _foreign_key_check(child_name: str, child: DataFrame, column: str,
                       parent: DataFrame, key: str) -> DataFrame:
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("_v")).distinct()
    orphans = values.join(keys, "_v", "left_anti").agg(F.sum("_n").alias("_orphans"))
    return orphans.select(F.lit(child_name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                          F.lit(column).alias("column_name"),
                          F.coalesce(F.col("_orphans"), F.lit(0)).cast("bigint").alias("violations"))


def integrity_audit(t: Tables) -> DataFrame:
    frames = t.by_name()
    parts = [_single_table_checks(name, df) for name, df in frames.items()]
    parts += [_foreign_key_check(child, frames[child], column, frames[parent], key)
              for child, column, parent, key in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
