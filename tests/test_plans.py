"""Plan checks: jobs stay JVM-side and never funnel fact or customer rows through one task."""

import contextlib
import io
import os

import pytest

from shoplens import jobs

# Jobs that only build plans (writers and streams run elsewhere in the tests).
PLANNED = [
    "build_sales_fact", "sales_fact_compact", "customer_clv", "monthly_sales", "product_performance",
    "regional_performance", "rfm_base", "top_customers", "category_share", "customer_lifetime_revenue",
    "rfm_base_gross", "clean_fact", "rejected_sales_lines", "standardized_labels", "customer_clv_tiers",
    "rfm_segmentation", "clv_tier_counts", "rfm_segment_counts", "clv_cards", "rfm_segment_cards",
    "rfm_scatter", "top_customers_by_clv", "customer_table", "star_model_join", "sliced_fact",
    "customer_drill_through", "kpi_by_year", "kpi_by_region_category", "yoy_monthly", "yoy_quarterly",
    "running_totals_monthly", "revenue_to_date_daily", "top_products_revenue_ties",
    "top_customer_revenue_ties", "sales_kpis", "sales_kpis_sliced", "revenue_trend", "revenue_by_region",
    "revenue_by_segment", "revenue_by_ship_mode", "revenue_by_category", "revenue_by_age_group",
    "customers_by_gender", "top_products", "category_tree", "product_detail", "margin_by_category",
    "subcategory_volume", "profit_waterfall", "monthly_revenue_margin", "profit_matrix",
    "category_profit_yoy", "yearly_comparison", "profit_kpis", "load_base_tables", "conform_base_tables",
    "integrity_audit", "run_summary", "revenue_by_month_and_region", "yoy_by_group", "running_totals_by_group",
    "top_names_by_group", "returns_by_reason", "customer_cohort_retention", "products_bought_together",
    "rfm_segment_moves", "approx_rfm_quartile_edges", "approx_distinct_customers_by_month",
    "approx_cleaning_statistics", "approx_clv_tiers",
]
# Ranks one row per product category, a catalogue-sized table.
SINGLE_TASK_WINDOW_ALLOWED = {"margin_by_category"}
PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF"]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def windows_over_one_partition(plan: str) -> int:
    lines = plan.splitlines()
    count = 0
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            above = [l for l in lines[max(0, i - 3):i]]
            if any("Window [" in l for l in above):
                count += 1
    return count


@pytest.mark.parametrize("name", PLANNED)
def test_plan_is_jvm_side_and_partitioned(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = physical_plan(df)
    assert not [op for op in PYTHON_OPERATORS if op in plan]
    if name not in SINGLE_TASK_WINDOW_ALLOWED:
        assert windows_over_one_partition(plan) == 0, plan
