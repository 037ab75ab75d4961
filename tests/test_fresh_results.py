"""Jobs follow the tables: nothing of an earlier run in the same session comes back."""

import os

import pytest

from shoplens import jobs
from shoplens.sources.tables import SCHEMAS, read_table


@pytest.fixture()
def changing_tables(spark, data_dir, scratch):
    """The smallest tables as folders of part files, and a function that halves the order lines."""
    source = os.path.join(data_dir, "sf0.001")
    for name in SCHEMAS:
        read_table(spark, source, name).repartition(2).write.parquet(f"{scratch}/{name}.parquet")

    def halve():
        lines = read_table(spark, source, "order_items").where("item_id % 2 = 0")
        lines.write.mode("overwrite").parquet(f"{scratch}/order_items.parquet")

    return scratch, halve


@pytest.mark.parametrize("job", ["customer_clv", "rfm_base", "clean_fact", "kpi_by_year", "rfm_segmentation",
                                 "customer_clv_tiers", "cleaning_statistics", "rejected_sales_lines"])
def test_results_change_with_the_tables(spark, changing_tables, job):
    folder, halve = changing_tables
    before = sorted(map(str, getattr(jobs, job)(spark, folder).collect()))
    halve()
    assert sorted(map(str, getattr(jobs, job)(spark, folder).collect())) != before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_streams_read_a_folder_of_part_files(spark, changing_tables):
    folder, _ = changing_tables
    assert jobs.streaming_daily_sales(spark, folder).count() > 0
    assert jobs.streaming_rfm_base(spark, folder).count() > 0
