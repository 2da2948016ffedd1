"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from immunis.operators import analytics_sql, audit_sql, history_sql, patients_sql, quality_sql, records_sql, suppliers_sql
from immunis.plans import jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.stage_records, records_sql.STAGED_RECORDS_SQL),
    (jobs.parse_records, records_sql.PARSED_RECORDS_SQL),
    (jobs.validate_records, records_sql.VALIDATED_RECORDS_SQL),
    (jobs.deduplicate_events, records_sql.DEDUPLICATED_EVENTS_SQL),
    (jobs.fct_vaccination_events, records_sql.VACCINATION_FACT_SQL),
    (jobs.dim_patient, records_sql.PATIENT_DIMENSION_SQL),
    (jobs.dim_site, records_sql.SITE_DIMENSION_SQL),
    (jobs.dim_vaccine, records_sql.VACCINE_DIMENSION_SQL),
    (jobs.mart_vaccination_summary, records_sql.VACCINATION_SUMMARY_SQL),
    (jobs.events_by_product, records_sql.EVENTS_BY_PRODUCT_SQL),
    (jobs.multiple_active_rows, records_sql.UNRESOLVED_MULTIPLE_ACTIVE_SQL),
    (jobs.event_version_history, records_sql.VERSION_HISTORY_SQL),
    (jobs.deleted_but_live_events, records_sql.DELETED_BUT_LIVE_SQL),
    (jobs.patient_identity_conflicts, records_sql.IDENTITY_CONFLICTS_SQL),
    (jobs.patient_dose_history, records_sql.DOSE_HISTORY_SQL),
    (jobs.load_latency_by_site, records_sql.LATENCY_BY_SITE_SQL),
    (jobs.site_day_latency_sla, records_sql.ON_TIME_BY_SITE_DAY_SQL),
    (jobs.batch_recall_summary, records_sql.BATCH_RECALL_SQL),
    (jobs.dose_course_gaps, records_sql.COURSE_GAPS_SQL),
    (jobs.weekly_uptake, records_sql.WEEKLY_UPTAKE_SQL),
    (jobs.fact_change_feed, history_sql.FACT_CHANGE_FEED_SQL),
    (jobs.dim_patient_history, history_sql.PATIENT_HISTORY_SQL),
    (jobs.rejection_report, suppliers_sql.REJECTION_REPORT_SQL),
    (jobs.delete_requests_by_supplier, suppliers_sql.DELETE_REQUESTS_SQL),
    (jobs.validation_status_by_file, records_sql.STATUS_BY_FILE_SQL),
    (jobs.check_nhs_number, quality_sql.NHS_NUMBER_VIOLATIONS_SQL),
    (jobs.check_dob, quality_sql.DOB_VIOLATIONS_SQL),
    (jobs.check_recorded_date, quality_sql.RECORDED_DATE_VIOLATIONS_SQL),
    (jobs.check_expiry_date, quality_sql.EXPIRY_DATE_VIOLATIONS_SQL),
    (jobs.check_datetime, quality_sql.DATETIME_VIOLATIONS_SQL),
    (jobs.check_postcode, quality_sql.POSTCODE_VIOLATIONS_SQL),
    (jobs.check_snomed_code, quality_sql.SNOMED_CODE_VIOLATIONS_SQL),
    (jobs.check_gender_code, quality_sql.GENDER_CODE_VIOLATIONS_SQL),
    (jobs.check_action_flag, quality_sql.ACTION_FLAG_VIOLATIONS_SQL),
    (jobs.check_action_flag_untrimmed, quality_sql.UNTRIMMED_ACTION_ROWS_SQL),
    (jobs.check_primary_source, quality_sql.PRIMARY_SOURCE_VIOLATIONS_SQL),
    (jobs.check_dose_sequence, quality_sql.DOSE_SEQUENCE_VIOLATIONS_SQL),
    (jobs.check_dose_amount, quality_sql.DOSE_AMOUNT_VIOLATIONS_SQL),
    (jobs.check_site_uri, quality_sql.SITE_URI_VIOLATIONS_SQL),
    (jobs.check_mandatory_not_blank, quality_sql.BLANK_MANDATORY_ROWS_SQL),
    (jobs.check_mandatory_present, quality_sql.MISSING_MANDATORY_ROWS_SQL),
    (jobs.duplicate_keys, quality_sql.DUPLICATE_EVENT_KEYS_SQL),
    (jobs.staging_scorecard, quality_sql.STAGING_SCORECARD_SQL),
    (jobs.parsed_scorecard, quality_sql.PARSED_SCORECARD_SQL),
    (jobs.nhs_check_digits, analytics_sql.NHS_CHECK_DIGITS_SQL),
    (jobs.reloaded_rows, analytics_sql.RELOADED_ROWS_SQL),
    (jobs.publish_layers, records_sql.PUBLISHED_COUNTS_SQL),
    (jobs.table_row_counts, records_sql.TABLE_ROW_COUNTS_SQL),
    (jobs.uniqueness_scorecard, records_sql.UNIQUENESS_SCORECARD_SQL),
    (jobs.table_page, records_sql.PATIENT_PAGE_SQL),
    (jobs.table_preview, records_sql.FACT_PREVIEW_SQL),
    (jobs.check_not_null, quality_sql.NOT_NULL_REPORT_SQL),
    (jobs.check_unique, quality_sql.UNIQUE_REPORT_SQL),
    (jobs.check_accepted_values, quality_sql.ACCEPTED_VALUES_REPORT_SQL),
    (jobs.file_audit, audit_sql.FILE_AUDIT_SQL),
    (jobs.unprocessed_files, audit_sql.UNPROCESSED_FILES_SQL),
    (jobs.live_records, records_sql.LIVE_RECORDS_SQL),
    (jobs.summary_by_site_date, records_sql.SUMMARY_BY_SITE_DATE_SQL),
    (jobs.summary_by_vaccine, records_sql.SUMMARY_BY_VACCINE_SQL),
    (jobs.surrogate_keys, records_sql.EVENT_KEYS_SQL),
    (jobs.compact_dates, records_sql.COMPACT_DATES_SQL),
    (jobs.compact_datetimes, records_sql.COMPACT_DATETIMES_SQL),
    (jobs.lenient_numbers, records_sql.LENIENT_NUMBERS_SQL),
    (jobs.normalise_flags, records_sql.NORMALISED_FLAGS_SQL),
    (jobs.double_vaccinations, patients_sql.DOUBLE_VACCINATIONS_SQL),
    (jobs.second_dose_waiting_curve, patients_sql.WAITING_CURVE_SQL),
    (jobs.next_dose_call_list, patients_sql.NEXT_DOSE_CALL_LIST_SQL),
    (jobs.distinct_patients_any_period, patients_sql.DISTINCT_PATIENTS_SQL),
    (jobs.check_no_delimiter, quality_sql.DELIMITER_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    n = assert_same(job(spark, data_dir), duck(data_dir), sql)
    assert n > 0, "an empty result proves nothing"
