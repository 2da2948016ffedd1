"""The quality suite's counts equal the counts of the individual checks."""

from __future__ import annotations

import os

from immunis.plans import jobs


def test_suite_agrees_with_each_check(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    suite = {(r.check_name, r.model, r.column_name): (r.failure_count, r.passed)
             for r in jobs.quality_suite(spark, data_dir).collect()}
    for name in ("check_nhs_number", "check_dob", "check_recorded_date", "check_expiry_date",
                 "check_datetime", "check_postcode", "check_snomed_code", "check_gender_code",
                 "check_action_flag", "check_primary_source", "check_dose_sequence",
                 "check_dose_amount", "check_site_uri", "check_action_flag_untrimmed",
                 "check_mandatory_not_blank"):
        count = getattr(jobs, name)(spark, data_dir).count()
        assert suite[(name, "stg_vaccinations", None)] == (count, count == 0), name
    for name in ("check_mandatory_present", "check_no_delimiter"):
        count = getattr(jobs, name)(spark, data_dir).count()
        assert suite[(name, "raw_vaccinations", None)] == (count, count == 0), name
    for r in jobs.check_not_null(spark, data_dir).collect():
        assert suite[("not_null", r.model, r.column_name)] == (r.failure_count, r.failure_count == 0)
    multiple = jobs.multiple_active_rows(spark, data_dir).count()
    assert multiple > 0
    assert suite[("multiple_active_rows", "fct_vaccination_events", "vaccination_event_id")] == (0, True)
    for r in jobs.staging_scorecard(spark, data_dir).collect():
        assert suite[(f"staging_scorecard: {r.check_name}", "stg_vaccinations", None)][0] == r.failure_count
