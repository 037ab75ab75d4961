"""Load-time table rules for tables delivered without every column.

Columns are cast to their declared types.  A column with a declared
default that the delivery omits takes that default on every row
(customers.country 'India', order_items.discount 0.00), while an explicit
null in a delivered column stays null.  An omitted auto-numbered key
(customer_id, item_id, return_id) numbers the rows 1..n in delivery order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.numbering import with_row_numbers
from shoplens.sources.tables import SCHEMAS

# Declared defaults applied when a delivery omits the column.
DEFAULTS = {
    "customers": {"country": "India"},
    "order_items": {"discount": Decimal("0.00")},
}
# Keys numbered 1..n in delivery order when a delivery omits them.
AUTO_NUMBERED = {"customers": "customer_id", "order_items": "item_id", "order_returns": "return_id"}


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Apply the declared types, defaults and key numbering of one base table."""
    schema = SCHEMAS[table]
    present = set(df.columns)
    for column, value in DEFAULTS.get(table, {}).items():
        if column not in present:
            df = df.withColumn(column, F.lit(value))
    key = AUTO_NUMBERED.get(table)
    if key and key not in present:
        df = with_row_numbers(df, key)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_order_items(df: DataFrame) -> DataFrame:
    return conform_table(df, "order_items")
