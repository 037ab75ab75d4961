"""Reading the base tables from the operational relational database.

Reads go through Spark's JDBC source with partitioned parallel reads: the
numeric partition column's range is split into ``num_partitions`` strides,
each read by its own task, and filters and projections are pushed into the
database query.  Connection settings come from arguments or from the
``DB_HOST``, ``DB_USER``, ``DB_PASSWORD`` and ``DB_NAME`` environment
variables.  A JDBC driver for the database must be on Spark's classpath.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.tables import SCHEMAS, Tables


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    @staticmethod
    def from_environment(scheme: str = "mysql", port: int = 3306) -> "Connection":
        host = os.environ.get("DB_HOST", "localhost")
        name = os.environ.get("DB_NAME", "")
        return Connection(url=f"jdbc:{scheme}://{host}:{port}/{name}",
                          user=os.environ.get("DB_USER"), password=os.environ.get("DB_PASSWORD"))

    def options(self) -> dict:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        return opts


def read_jdbc(spark: SparkSession, conn: Connection, table_or_query: str,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """A table, or a query given as ``(SELECT ...) AS q``, read in parallel strides."""
    reader = spark.read.format("jdbc").options(**conn.options()).option("dbtable", table_or_query)
    reader = reader.option("fetchsize", str(fetch_size))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def read_tables_jdbc(spark: SparkSession, conn: Connection, num_partitions: int = 8) -> Tables:
    """The five base tables from the database, cast to their declared schemas.

    Tables with a numeric key are read in parallel strides over that key's
    range; the bounds come from one MIN/MAX query per table.
    """
    numeric_keys = {"customers": "customer_id", "order_items": "item_id", "order_returns": "return_id"}
    frames = {}
    for name, schema in SCHEMAS.items():
        key = numeric_keys.get(name)
        if key:
            bounds = read_jdbc(spark, conn, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b").first()
            df = read_jdbc(spark, conn, name, key, bounds["lo"] or 0, (bounds["hi"] or 0) + 1, num_partitions)
        else:
            df = read_jdbc(spark, conn, name)
        frames[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return Tables(customers=frames["customers"], products=frames["products"],
                  orders=frames["shop_orders"], items=frames["order_items"],
                  returns=frames["order_returns"])
