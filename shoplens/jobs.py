"""Ready-to-run jobs: each takes a session and the folder holding the five tables.

A job reads the tables with their declared schemas, builds one lazy plan
and returns the result DataFrame; nothing is collected.  Jobs that need
global statistics (quartile edges, median, percentile cap) compute those
first with bounded, distributed passes and freeze them into the plan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.dates import date_dimension
from shoplens.operators.materialize import standing_folder, work_folder
from shoplens.plans import approx, audit, cleaning, forecasts, groups, insights, kpi_cube, measures, model, orders, pipeline, report_store, reports, sales, scoring
from shoplens.sources import conform, load_report
from shoplens.sources.tables import read_tables, table_path
from shoplens.sources.versions import data_folder, publish, read_dataset, versions
from shoplens.streaming.daily_sales import run_daily_sales
from shoplens.streaming.rfm_base import run_rfm_base


LOG = logging.getLogger("shoplens")


def _tables(spark: SparkSession, path: str):
    return read_tables(spark, path)


# -- raw-table queries -------------------------------------------------------------------

def build_sales_fact(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_fact(_tables(spark, path))


def sales_fact_compact(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_fact_compact(_tables(spark, path))


def customer_clv(spark: SparkSession, path: str) -> DataFrame:
    return sales.customer_clv(_tables(spark, path))


def monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_sales(_tables(spark, path))


def product_performance(spark: SparkSession, path: str) -> DataFrame:
    return sales.product_performance(_tables(spark, path))


def regional_performance(spark: SparkSession, path: str) -> DataFrame:
    return sales.regional_performance(_tables(spark, path))


def rfm_base(spark: SparkSession, path: str) -> DataFrame:
    return sales.rfm_base(_tables(spark, path))


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_customers(_tables(spark, path))


def category_share(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_share(_tables(spark, path))


def customer_lifetime_revenue(spark: SparkSession, path: str) -> DataFrame:
    return sales.customer_lifetime_revenue(_tables(spark, path))


def rfm_base_gross(spark: SparkSession, path: str) -> DataFrame:
    return sales.rfm_base_gross(_tables(spark, path))


# -- cleaning ----------------------------------------------------------------------------

def _distinct_fact(spark: SparkSession, path: str) -> DataFrame:
    return sales.distinct_sales_fact(_tables(spark, path))


def _report_lines(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.valid_lines(_distinct_fact(spark, path))


def clean_fact(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.clean_sales_fact(_distinct_fact(spark, path))


def rejected_sales_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines that cleaning removes, as written beside the cleaned fact."""
    folder = work_folder(spark, "cleaned_fact")
    return cleaning.store_cleaned(spark, _distinct_fact(spark, path), folder)[1]


def cleaning_statistics(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.cleaning_statistics(spark, _distinct_fact(spark, path))


def standardized_labels(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    return cleaning.standardized_labels(t.customers, t.orders, t.products)


# -- scoring -----------------------------------------------------------------------------

def customer_clv_tiers(spark: SparkSession, path: str) -> DataFrame:
    return scoring.customer_clv_tiers(customer_clv(spark, path))


def rfm_segmentation(spark: SparkSession, path: str) -> DataFrame:
    return scoring.rfm_segmentation(rfm_base(spark, path))


def clv_tier_counts(spark: SparkSession, path: str) -> DataFrame:
    return scoring.clv_tier_counts(customer_clv_tiers(spark, path))


def rfm_segment_counts(spark: SparkSession, path: str) -> DataFrame:
    return scoring.rfm_segment_counts(rfm_segmentation(spark, path))


def clv_cards(spark: SparkSession, path: str) -> DataFrame:
    return scoring.clv_cards(customer_clv_tiers(spark, path))


def rfm_segment_cards(spark: SparkSession, path: str) -> DataFrame:
    return scoring.rfm_segment_cards(rfm_segmentation(spark, path))


def rfm_scatter(spark: SparkSession, path: str) -> DataFrame:
    return scoring.rfm_scatter(rfm_segmentation(spark, path))


def top_customers_by_clv(spark: SparkSession, path: str) -> DataFrame:
    return scoring.top_customers_by_clv(customer_clv_tiers(spark, path))


def _customer_scores(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return scoring.customer_scores(sales.customer_totals(_tables(spark, path)))


def customer_table(spark: SparkSession, path: str) -> DataFrame:
    return scoring.customer_table(*_customer_scores(spark, path))


# -- report model ------------------------------------------------------------------------

def star_model_join(spark: SparkSession, path: str) -> DataFrame:
    return model.star_model(_tables(spark, path), *_customer_scores(spark, path), date_dimension(spark))


def sliced_fact(spark: SparkSession, path: str, slicers: model.Slicers | None = None, store: str | None = None) -> DataFrame:
    """Rows of the stored report model; without a published ``store`` the model of the current tables is stored first."""
    slicers = slicers or model.Slicers(years=(2023, 2024), regions=("North", "West"),
                                       clv_tiers=("Gold", "Platinum"))
    store = store or work_folder(spark, "report")
    if not versions(spark, store):
        report_store.refresh_model(spark, _tables(spark, path), store)
    return model.slice_rows(report_store.read_model(spark, store), slicers)


def customer_drill_through(spark: SparkSession, path: str, slicers: model.Slicers | None = None) -> DataFrame:
    slicers = slicers or model.Slicers(categories=("Computing",), years=(2024,))
    # Customer slicers pick rows of the customer table, so the fact needs no scores.
    of_customers = model.Slicers(rfm_segments=slicers.rfm_segments, clv_tiers=slicers.clv_tiers)
    of_lines = replace(slicers, rfm_segments=(), clv_tiers=())
    return model.customer_drill_through(model.slice_rows(customer_table(spark, path), of_customers),
                                        model.slice_rows(_report_lines(spark, path), of_lines))


# -- measures ----------------------------------------------------------------------------

def kpi_by_year(spark: SparkSession, path: str) -> DataFrame:
    return measures.kpis(_report_lines(spark, path), ["order_year"])


def kpi_by_region_category(spark: SparkSession, path: str) -> DataFrame:
    return measures.kpis(_report_lines(spark, path), ["region", "category"])


def yoy_monthly(spark: SparkSession, path: str) -> DataFrame:
    return measures.yoy(_report_lines(spark, path), "month")


def yoy_quarterly(spark: SparkSession, path: str) -> DataFrame:
    return measures.yoy(_report_lines(spark, path), "quarter")


def running_totals_monthly(spark: SparkSession, path: str) -> DataFrame:
    return measures.running_totals_monthly(_report_lines(spark, path))


def revenue_to_date_daily(spark: SparkSession, path: str) -> DataFrame:
    return measures.revenue_to_date_daily(_report_lines(spark, path))


def top_products_revenue_ties(spark: SparkSession, path: str) -> DataFrame:
    return measures.top_names_revenue(_report_lines(spark, path), "product_name", 5)


def top_customer_revenue_ties(spark: SparkSession, path: str) -> DataFrame:
    return measures.top_names_revenue(_report_lines(spark, path), "customer_name", 1)


def revenue_by_month_and_region(spark: SparkSession, path: str) -> DataFrame:
    return groups.revenue_by_month_and_region(_report_lines(spark, path))


def yoy_by_group(spark: SparkSession, path: str) -> DataFrame:
    return groups.yoy_by_group(_report_lines(spark, path))


def running_totals_by_group(spark: SparkSession, path: str) -> DataFrame:
    return groups.running_totals_by_group(_report_lines(spark, path))


def top_names_by_group(spark: SparkSession, path: str) -> DataFrame:
    return groups.top_names_by_group(_report_lines(spark, path))


# -- orders ------------------------------------------------------------------------------

def returns_by_reason(spark: SparkSession, path: str) -> DataFrame:
    return orders.returns_by_reason(_report_lines(spark, path), _tables(spark, path).returns)


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return orders.customer_cohort_retention(_tables(spark, path))


def order_line_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return orders.order_line_reconciliation(_tables(spark, path), work_folder(spark, "lost_order_lines"))


def products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    return orders.products_bought_together(_report_lines(spark, path))


def rfm_segment_moves(spark: SparkSession, path: str) -> DataFrame:
    return orders.rfm_segment_moves(_tables(spark, path))


def customer_order_rhythm(spark: SparkSession, path: str) -> DataFrame:
    return insights.customer_order_rhythm(_tables(spark, path))


def revenue_concentration(spark: SparkSession, path: str) -> DataFrame:
    return insights.revenue_concentration(_report_lines(spark, path))


def revenue_change_drivers(spark: SparkSession, path: str) -> DataFrame:
    return insights.revenue_change_drivers(_report_lines(spark, path))


def next_product_offers(spark: SparkSession, path: str) -> DataFrame:
    return insights.next_product_offers(_report_lines(spark, path))


def customer_value_forecast(spark: SparkSession, path: str, as_of: dt.date = forecasts.AS_OF) -> DataFrame:
    return forecasts.customer_value_forecast(_report_lines(spark, path), as_of)


def product_demand_forecast(spark: SparkSession, path: str, start: dt.date = forecasts.START) -> DataFrame:
    return forecasts.product_demand_forecast(_report_lines(spark, path), start)


# -- report datasets ---------------------------------------------------------------------

def sales_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.sales_kpis(_report_lines(spark, path))


def sales_kpis_sliced(spark: SparkSession, path: str) -> DataFrame:
    return reports.sales_kpis_sliced(_report_lines(spark, path))


def revenue_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_trend(_report_lines(spark, path))


def revenue_by_region(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by(_report_lines(spark, path), "region")


def revenue_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by(_report_lines(spark, path), "segment", with_share=True)


def revenue_by_ship_mode(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by(_report_lines(spark, path), "ship_mode")


def revenue_by_category(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by(_report_lines(spark, path), "category", with_share=True)


def revenue_by_age_group(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by(_report_lines(spark, path), "age_group")


def customers_by_gender(spark: SparkSession, path: str) -> DataFrame:
    return reports.customers_by_gender(_report_lines(spark, path))


def top_products(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_products(_report_lines(spark, path))


def category_tree(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_tree(_report_lines(spark, path))


def product_detail(spark: SparkSession, path: str) -> DataFrame:
    return reports.product_detail(_report_lines(spark, path))


def margin_by_category(spark: SparkSession, path: str) -> DataFrame:
    return reports.margin_by_category(_report_lines(spark, path))


def subcategory_volume(spark: SparkSession, path: str) -> DataFrame:
    return reports.subcategory_volume(_report_lines(spark, path))


def profit_waterfall(spark: SparkSession, path: str) -> DataFrame:
    return reports.profit_waterfall(_report_lines(spark, path))


def monthly_revenue_margin(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_revenue_margin(_report_lines(spark, path))


def profit_matrix(spark: SparkSession, path: str) -> DataFrame:
    return reports.profit_matrix(_report_lines(spark, path))


def category_profit_yoy(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_profit_yoy(_report_lines(spark, path))


def yearly_comparison(spark: SparkSession, path: str) -> DataFrame:
    return reports.yearly_comparison(_report_lines(spark, path))


def profit_kpis(spark: SparkSession, path: str) -> DataFrame:
    return reports.profit_kpis(_report_lines(spark, path))


def sales_kpi_cube(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """KPIs of every combination of slicers, stored as a table of their own in the folder ``out``."""
    out = out or work_folder(spark, "kpi_cube")
    lines = cleaning.valid_lines(sales.distinct_sales_fact(_tables(spark, path), product_texts=["category"]))
    cube, folder = kpi_cube.sales_kpi_cube(lines), data_folder(out)
    cube.write.parquet(folder)
    publish(spark, out, {"sales_kpi_cube": [folder]})
    return read_dataset(spark, out, "sales_kpi_cube")


def report_pages_refresh(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish the datasets of all report pages together; readers of ``out`` keep the last version until then."""
    return report_store.refresh_pages(spark, _tables(spark, path), out or standing_folder(spark, "report_pages"))


# -- loading, rules and audits -----------------------------------------------------------

def load_base_tables(spark: SparkSession, path: str) -> DataFrame:
    return load_report.load_report(read_tables(spark, path, register=True))


def conform_base_tables(spark: SparkSession, path: str) -> DataFrame:
    delivered = spark.read.parquet(table_path(path, "order_items"))
    return conform.conform_order_items(delivered)


def integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    return audit.integrity_audit(_tables(spark, path))


# -- batch run and exports ---------------------------------------------------------------

def retail_batch_run(spark: SparkSession, path: str, out_dir: str | None = None, run_date: dt.date | None = None,
                     as_of: dt.date = sales.DEFAULT_AS_OF) -> DataFrame:
    """Write the four datasets under their run date; a rerun for the same date replaces them."""
    written, summary = pipeline.retail_batch_run(
        spark, _tables(spark, path), out_dir or standing_folder(spark, "cleaned_data"), run_date, as_of)
    LOG.info("run summary: %s", summary.first().asDict())
    return written


def run_summary(spark: SparkSession, path: str) -> DataFrame:
    fact = cleaning.clean_sales_fact(_distinct_fact(spark, path), pipeline.SUMMARY_READS)
    return pipeline.run_summary(fact, customer_clv_tiers(spark, path))


def export_round_trip(spark: SparkSession, path: str) -> DataFrame:
    return pipeline.export_round_trip(spark, _tables(spark, path), work_folder(spark, "export"))


def cleaning_audit(spark: SparkSession, path: str) -> DataFrame:
    return pipeline.cleaning_audit(spark, _tables(spark, path))


# -- streaming ---------------------------------------------------------------------------

def _line_files(path: str) -> str:
    """Order lines as the stream finds them, be the table one file or a folder of part files."""
    return f"{path.rstrip('/')}/order_items*"


def _stream_state(spark: SparkSession, job: str, path: str) -> str:
    return standing_folder(spark, f"streams/{job}-{hashlib.sha256(path.encode()).hexdigest()[:16]}")


def streaming_daily_sales(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Read the lines that arrived since the last call; progress is kept in ``state``, by default a folder for each source."""
    t = _tables(spark, path)
    work = state or _stream_state(spark, "daily_sales", path)
    return run_daily_sales(spark, _line_files(path), t.orders, t.products, f"{work}/partials", f"{work}/checkpoint")


def streaming_rfm_base(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Read the lines that arrived since the last call; progress is kept in ``state``, by default a folder for each source."""
    t = _tables(spark, path)
    work = state or _stream_state(spark, "rfm_base", path)
    return run_rfm_base(spark, _line_files(path), t.customers, t.orders, f"{work}/partials", f"{work}/checkpoint")


# -- approximate statistics --------------------------------------------------------------

def approx_rfm_quartile_edges(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_quartile_edges(rfm_base(spark, path))


def approx_distinct_customers_by_month(spark: SparkSession, path: str) -> DataFrame:
    t = _tables(spark, path)
    return approx.approx_distinct_customers_by_month(t.orders, t.items)


def approx_cleaning_statistics(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_cleaning_statistics(_distinct_fact(spark, path))


def approx_clv_tiers(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_clv_tiers(customer_clv(spark, path))
