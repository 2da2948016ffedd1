"""Laws the published tables keep, on the whole test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from immunis.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_grains_sum_to_resolved_rows(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    resolved = jobs.deduplicate_events(spark, data_dir).count()
    totals = {r.summary_type: r.n for r in jobs.mart_vaccination_summary(spark, data_dir)
              .groupBy("summary_type").agg(F.sum("event_count").alias("n")).collect()}
    assert totals == {"site_date": resolved, "vaccine_type": resolved}
    by_product = jobs.events_by_product(spark, data_dir).agg(F.sum("event_count")).first()[0]
    assert by_product == jobs.fct_vaccination_events(spark, data_dir).count() == resolved


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reloads_account_for_every_extra_row(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = jobs.stage_records(spark, data_dir)
    extra = jobs.reloaded_rows(spark, data_dir).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert extra == raw.count() - raw.select("_source_file", "_line_no").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_counts_per_file_add_up(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    by_file = jobs.validation_status_by_file(spark, data_dir).groupBy("_source_file").agg(
        F.sum("record_count").alias("n"))
    raw = jobs.stage_records(spark, data_dir).groupBy("_source_file").agg(F.count(F.lit(1)).alias("n"))
    assert by_file.exceptAll(raw).count() == 0 and raw.exceptAll(by_file).count() == 0
