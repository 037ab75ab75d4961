"""shoplens: retail order analytics as composable Spark DataFrame jobs.

The package turns five raw order-management tables (customers, products,
orders, order lines and returns) into a sales fact, customer value and RFM
scores, product/region/month rollups, sliceable KPI measures and the
datasets behind sales, product, customer and profit reports.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan per job and can push filters and prune columns
down to the Parquet scan.
"""

from shoplens.sources.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
