"""The stored report: one version of the report model and of the datasets behind all pages.

A refresh builds the cleaned fact and the customer scores once, from one state of the
tables, and stores them; every page dataset is then computed from the stored fact.  The
fact is kept in one folder for each order year, so a report for some years reads only
those.  All of it is published together (see ``sources.versions``).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.dates import date_dimension
from shoplens.operators.materialize import freed_shuffles
from shoplens.plans import reports, sales, scoring
from shoplens.plans.model import star_model
from shoplens.sources.tables import Tables
from shoplens.sources.versions import data_folder, publish, read_dataset

AT_ONCE = 4  # page datasets

#: Page -> dataset -> how it is computed from the stored fact, CLV tiers and RFM segments.
PAGES: dict[str, dict[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]]] = {
    "sales_overview": {
        "sales_kpis": lambda fact, tiers, rfm: reports.sales_kpis(fact),
        "revenue_trend": lambda fact, tiers, rfm: reports.revenue_trend(fact),
        "revenue_by_region": lambda fact, tiers, rfm: reports.revenue_by(fact, "region"),
        "revenue_by_segment": lambda fact, tiers, rfm: reports.revenue_by(fact, "segment", with_share=True),
        "revenue_by_ship_mode": lambda fact, tiers, rfm: reports.revenue_by(fact, "ship_mode"),
    },
    "product_performance": {
        "top_products": lambda fact, tiers, rfm: reports.top_products(fact),
        "category_tree": lambda fact, tiers, rfm: reports.category_tree(fact),
        "product_detail": lambda fact, tiers, rfm: reports.product_detail(fact),
        "margin_by_category": lambda fact, tiers, rfm: reports.margin_by_category(fact),
    },
    "customer_segmentation": {
        "rfm_segment_counts": lambda fact, tiers, rfm: scoring.rfm_segment_counts(rfm),
        "rfm_scatter": lambda fact, tiers, rfm: scoring.rfm_scatter(rfm),
        "revenue_by_age_group": lambda fact, tiers, rfm: reports.revenue_by(fact, "age_group"),
        "customers_by_gender": lambda fact, tiers, rfm: reports.customers_by_gender(fact),
        "top_customers_by_clv": lambda fact, tiers, rfm: scoring.top_customers_by_clv(tiers),
        "clv_cards": lambda fact, tiers, rfm: scoring.clv_cards(tiers),
        "customer_table": lambda fact, tiers, rfm: scoring.customer_table(tiers, rfm),
    },
    "profit_analysis": {
        "profit_waterfall": lambda fact, tiers, rfm: reports.profit_waterfall(fact),
        "monthly_revenue_margin": lambda fact, tiers, rfm: reports.monthly_revenue_margin(fact),
        "profit_matrix": lambda fact, tiers, rfm: reports.profit_matrix(fact),
        "category_profit_yoy": lambda fact, tiers, rfm: reports.category_profit_yoy(fact),
        "profit_kpis": lambda fact, tiers, rfm: reports.profit_kpis(fact),
    },
}


def _written_by_year(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows into a folder for each order year and read them back.

    Each task writes its own rows, a file for each year, so the wide rows are not shuffled.
    """
    rows.write.partitionBy("order_year").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def store_model(spark: SparkSession, t: Tables, folder: str) -> tuple[dict[str, list[str]], DataFrame, DataFrame, DataFrame]:
    """Write the flattened report model and the customer scores; returns their folders, and all three as stored."""
    tiers, rfm = scoring.customer_scores(sales.customer_totals(t))
    stored = []
    for name, rows in (("customer_clv", tiers), ("rfm_segmentation", rfm)):
        rows.write.parquet(f"{folder}/{name}")
        stored.append(spark.read.schema(rows.schema).parquet(f"{folder}/{name}"))
    rows = _written_by_year(star_model(t, *stored, date_dimension(spark)), f"{folder}/report_model")
    return {name: [f"{folder}/{name}"] for name in ("report_model", "customer_clv", "rfm_segmentation")}, rows, *stored


def refresh_model(spark: SparkSession, t: Tables, root: str) -> int:
    """Publish the report model of the current tables as a new version of the store at ``root``."""
    with freed_shuffles(spark):
        return publish(spark, root, store_model(spark, t, data_folder(root))[0])


def read_model(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The published report model; conditions on ``order_year`` read only the files of those years."""
    rows = read_dataset(spark, root, "report_model", version=version)
    # Folder names carry the year, which Spark puts last.
    columns = [c for c in rows.columns if c != "order_year"]
    columns.insert(columns.index("region") + 1, "order_year")
    return rows.select(*columns)


def refresh_pages(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Build the model and all page datasets from one state of the tables and publish them as one version.

    One row for each dataset: its page, its name and the number of rows published.
    """
    with freed_shuffles(spark):
        return _refresh_pages(spark, t, root)


def _refresh_pages(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    folder = data_folder(root)
    folders, fact, tiers, rfm = store_model(spark, t, folder)

    def store(page: str, name: str) -> tuple[str, str, int]:
        path = f"{folder}/pages/{name}"
        PAGES[page][name](fact, tiers, rfm).write.parquet(path)
        return page, name, spark.read.parquet(path).count()

    # The datasets are small and do not depend on each other, so several are computed side by side.
    with ThreadPoolExecutor(AT_ONCE) as pool:
        rows = list(pool.map(lambda each: store(*each), [(page, name) for page, datasets in PAGES.items() for name in datasets]))
    publish(spark, root, folders | {name: [f"{folder}/pages/{name}"] for _, name, _ in rows})
    return spark.createDataFrame(rows, "page string, dataset string, rows bigint")
