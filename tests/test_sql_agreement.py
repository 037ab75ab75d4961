"""Each job with a SQL statement returns the same rows as DuckDB running that statement."""

import os

import pytest

from compare import diff_rows, duck_connection
from shoplens import jobs
from shoplens.plans.oracle_sql import STATEMENTS

JOBS = {
    "build_sales_fact": jobs.build_sales_fact,
    "sales_fact_compact": jobs.sales_fact_compact,
    "customer_clv": jobs.customer_clv,
    "rfm_base": jobs.rfm_base,
    "rfm_base_gross": jobs.rfm_base_gross,
    "customer_lifetime_revenue": jobs.customer_lifetime_revenue,
    "top_customers": jobs.top_customers,
    "monthly_sales": jobs.monthly_sales,
    "product_performance": jobs.product_performance,
    "regional_performance": jobs.regional_performance,
    "category_share": jobs.category_share,
    "clean_sales_fact": jobs.clean_fact,
    "cleaning_statistics": jobs.cleaning_statistics,
    "standardized_labels": jobs.standardized_labels,
    "customer_clv_tiers": jobs.customer_clv_tiers,
    "rfm_segmentation": jobs.rfm_segmentation,
    "kpi_by_year": jobs.kpi_by_year,
    "revenue_by_region": jobs.revenue_by_region,
    "revenue_by_ship_mode": jobs.revenue_by_ship_mode,
    "revenue_by_age_group": jobs.revenue_by_age_group,
    "subcategory_volume": jobs.subcategory_volume,
    "customers_by_gender": jobs.customers_by_gender,
    "revenue_to_date_daily": jobs.revenue_to_date_daily,
    "sales_kpis": jobs.sales_kpis,
    "sales_kpis_sliced": jobs.sales_kpis_sliced,
    "revenue_by_segment": jobs.revenue_by_segment,
    "revenue_by_category": jobs.revenue_by_category,
    "top_products": jobs.top_products,
    "category_tree": jobs.category_tree,
    "product_detail": jobs.product_detail,
    "margin_by_category": jobs.margin_by_category,
    "profit_waterfall": jobs.profit_waterfall,
    "monthly_revenue_margin": jobs.monthly_revenue_margin,
    "profit_matrix": jobs.profit_matrix,
    "category_profit_yoy": jobs.category_profit_yoy,
    "yoy_monthly": jobs.yoy_monthly,
    "yoy_quarterly": jobs.yoy_quarterly,
    "yearly_comparison": jobs.yearly_comparison,
    "running_totals_monthly": jobs.running_totals_monthly,
    "revenue_trend": jobs.revenue_trend,
    "top_products_revenue_ties": jobs.top_products_revenue_ties,
    "top_customer_revenue_ties": jobs.top_customer_revenue_ties,
    "profit_kpis": jobs.profit_kpis,
    "kpi_by_region_category": jobs.kpi_by_region_category,
    "clv_cards": jobs.clv_cards,
    "clv_tier_counts": jobs.clv_tier_counts,
    "rfm_segment_counts": jobs.rfm_segment_counts,
    "rfm_segment_cards": jobs.rfm_segment_cards,
    "rfm_scatter": jobs.rfm_scatter,
    "top_customers_by_clv": jobs.top_customers_by_clv,
    "customer_table": jobs.customer_table,
    "star_model_join": jobs.star_model_join,
    "sliced_fact": jobs.sliced_fact,
    "customer_drill_through": jobs.customer_drill_through,
    "rejected_sales_lines": jobs.rejected_sales_lines,
    "run_summary": jobs.run_summary,
    "conform_base_tables": jobs.conform_base_tables,
    "load_base_tables": jobs.load_base_tables,
    "integrity_audit": jobs.integrity_audit,
    "cleaning_audit": jobs.cleaning_audit,
    "export_round_trip": jobs.export_round_trip,
    "revenue_by_month_and_region": jobs.revenue_by_month_and_region,
    "yoy_by_group": jobs.yoy_by_group,
    "running_totals_by_group": jobs.running_totals_by_group,
    "top_names_by_group": jobs.top_names_by_group,
    "returns_by_reason": jobs.returns_by_reason,
    "customer_cohort_retention": jobs.customer_cohort_retention,
    "order_line_reconciliation": jobs.order_line_reconciliation,
    "products_bought_together": jobs.products_bought_together,
    "rfm_segment_moves": jobs.rfm_segment_moves,
}

# Streaming results are checked against batch results in test_streaming.py.
CHECKED_ELSEWHERE = {"streaming_daily_sales", "streaming_rfm_base"}


def test_every_statement_has_a_job():
    assert set(STATEMENTS) == set(JOBS) | CHECKED_ELSEWHERE


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, table_set, name):
    folder = os.path.join(data_dir, table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {table_set}")
    df = JOBS[name](spark, folder)
    cursor = duck_connection(folder).execute(STATEMENTS[name])
    assert df.columns == [d[0] for d in cursor.description]
    problems = diff_rows([tuple(r) for r in df.collect()], cursor.fetchall())
    assert not problems, "\n".join(problems)
