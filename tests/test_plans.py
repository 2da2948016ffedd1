"""Physical plans stay on the JVM and pre-limit hot keys before shuffling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from immunis.operators.records import load_order_desc
from immunis.plans import jobs

LAZY_JOBS = [
    "stage_records", "parse_records", "validate_records", "deduplicate_events", "live_records",
    "events_by_product", "check_nhs_number", "check_postcode", "check_mandatory_not_blank",
    "check_mandatory_present", "check_no_delimiter", "duplicate_keys", "multiple_active_rows",
    "staging_scorecard", "parsed_scorecard", "uniqueness_scorecard", "nhs_check_digits",
    "validation_status_by_file", "event_version_history", "deleted_but_live_events",
    "reloaded_rows", "patient_identity_conflicts", "load_latency_by_site",
    "load_latency_quantiles", "approx_unique_patients_by_site_date", "unprocessed_files",
    "summary_by_site_date", "summary_by_vaccine", "compact_dates", "compact_datetimes",
    "lenient_numbers", "normalise_flags",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_version_resolution_limits_before_the_exchange(spark, sf0001):
    """One limit, on rows that are dealt by event already: whole records are not sorted to limit them before that."""
    resolved, read = _plan(jobs.deduplicate_events(spark, sf0001)).split("Exchange")
    assert "WindowGroupLimit" in resolved and "Final" in resolved
    assert "Sort" not in read and "WindowGroupLimit" not in read


def test_patient_top_one_limits_before_the_exchange(spark, sf0001):
    deduped = jobs.deduplicate_events(spark, sf0001)
    w = Window.partitionBy("nhs_number").orderBy(*load_order_desc())
    latest = deduped.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1")
    plan = _plan(latest)
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan


def test_checks_read_only_their_columns(spark, sf0001):
    plan = _plan(jobs.check_postcode(spark, sf0001))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert schema.count(":") == 2 and "PERSON_POSTCODE" in schema and "_source_file" in schema


def test_vaccine_summary_does_not_copy_events_for_each_distinct_count(spark, sf0001):
    assert "Expand" not in _plan(jobs.summary_by_vaccine(spark, sf0001))


@pytest.mark.parametrize("name", ["deduplicate_events", "fact_change_feed"])
def test_whole_records_are_sorted_only_after_the_exchange(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]


def test_a_task_reads_a_bounded_share_of_large_tables(spark, tmp_path):
    """Records are many times as large in memory as in files, whatever the number of cores."""
    path = str(tmp_path / "numbers")
    spark.range(0, 3_000_000, numPartitions=4).select(F.rand(1)).write.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
