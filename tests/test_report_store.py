"""The stored report: versions that readers see whole, years read alone, and KPIs that add up."""

import os

import pytest

from shoplens import jobs
from shoplens.plans import kpi_cube, measures


def test_the_flattened_model_needs_few_jobs(spark, data_dir):
    count = lambda: spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
    before = count()
    jobs.star_model_join(spark, os.path.join(data_dir, "sf0.001")).write.format("noop").mode("overwrite").save()
    assert count() - before < 40


@pytest.mark.parametrize("table_set", ["odd"])
def test_merged_cells_equal_direct_counts(spark, data_dir, table_set):
    fact = jobs._report_lines(spark, os.path.join(data_dir, table_set)).cache()
    cells = [part.cache() for part in kpi_cube.kpi_cells(fact)]
    for by in ([], ["order_year"], ["region", "category"], kpi_cube.DIMENSIONS):
        merged, direct = kpi_cube.merged_kpis(*cells, [by]).drop("grouped_by"), measures.kpis(fact, by)
        merged = merged.select(*direct.columns)
        assert merged.count() == direct.count() > 0
        assert merged.exceptAll(direct).isEmpty()
    fact.unpersist()
