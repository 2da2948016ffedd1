"""Version resolution, validation order and typing on hand-made records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immunis.operators import marts as M
from immunis.operators import records as R
from immunis.operators.analytics import nhs_check_digits
from tests.rows import LOADED, raw, record

AS_OF = dt.datetime(2024, 4, 1)


def _deduped(spark, rows):
    return R.deduplicate(R.validate(R.parse(R.stage(raw(spark, rows)))))


def _statuses(spark, rows):
    return [r.validation_status for r in
            R.validate(R.parse(R.stage(raw(spark, rows)))).orderBy("_line_no").collect()]


def test_update_beats_new_even_when_earlier(spark):
    rows = [record(2, DATE_AND_TIME="20240301T10000000"),
            record(3, ACTION_FLAG="update", DATE_AND_TIME="20240301T09000000", BATCH_NUMBER="U")]
    out = _deduped(spark, rows).collect()
    assert len(out) == 1 and out[0].action_flag == "update" and out[0].batch_number == "U"


def test_delete_does_not_retract(spark):
    out = _deduped(spark, [record(2), record(3, ACTION_FLAG="delete")]).collect()
    assert [r.action_flag for r in out] == ["new"]


def test_delete_alone_leaves_nothing(spark):
    assert _deduped(spark, [record(2, ACTION_FLAG="delete")]).count() == 0


def test_invalid_update_loses_to_valid_new(spark):
    rows = [record(2), record(3, ACTION_FLAG="update", PERSON_SURNAME="")]
    assert [r.action_flag for r in _deduped(spark, rows).collect()] == ["new"]


def test_equal_updates_take_the_later_line(spark):
    rows = [record(2, ACTION_FLAG="update", BATCH_NUMBER="first"),
            record(3, ACTION_FLAG="update", BATCH_NUMBER="second")]
    assert [r.batch_number for r in _deduped(spark, rows).collect()] == ["second"]


def test_id_uri_is_not_part_of_the_key(spark):
    rows = [record(2, UNIQUE_ID_URI="urn:a"), record(3, UNIQUE_ID_URI="urn:b")]
    out = _deduped(spark, rows).collect()
    assert len(out) == 1 and out[0]._row_rank == 1


def test_deduplicate_is_idempotent(spark, sf0001):
    from immunis.sources import tables
    once = R.deduplicate(R.validate(R.parse(R.stage(tables.vacc_raw(spark, sf0001)))))
    twice = R.deduplicate(once.drop("_row_rank"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    from immunis.sources import tables
    raw_df = tables.vacc_raw(spark, sf0001)
    a = R.deduplicate(R.validate(R.parse(R.stage(raw_df))))
    b = R.deduplicate(R.validate(R.parse(R.stage(raw_df.repartition(7, "_line_no")))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_patient_details_come_from_latest_load_not_latest_vaccination(spark):
    rows = [
        record(2, UNIQUE_ID="E1", DATE_AND_TIME="20240310T10000000", PERSON_POSTCODE="NEW 1AA",
               loaded_at=LOADED),
        record(2, UNIQUE_ID="E2", DATE_AND_TIME="20240101T10000000", PERSON_POSTCODE="OLD 1AA",
               loaded_at=LOADED + dt.timedelta(days=1), source="late.csv"),
    ]
    out = M.dim_patient(_deduped(spark, rows), AS_OF).collect()
    assert len(out) == 1 and out[0].person_postcode == "OLD 1AA" and out[0].patient_id == 1


def test_validation_order_and_null_handling(spark):
    rows = [
        record(2, NHS_NUMBER="943476591", PERSON_SURNAME=""),
        record(3, NHS_NUMBER="ABCDEFGHIJ"),
        record(4, PERSON_GENDER_CODE=None),
        record(5, ACTION_FLAG=None),
        record(6, PERSON_DOB="20240231"),
        record(7, DATE_AND_TIME="unknown"),
        record(8, ACTION_FLAG=" new"),
        record(9, PRIMARY_SOURCE=None),
        record(10, DOSE_SEQUENCE="x"),
        record(11, PERSON_GENDER_CODE="3"),
        record(12, DOSE_SEQUENCE="1.5"),
    ]
    assert _statuses(spark, rows) == [
        "invalid_nhs_number_length", "valid", "valid", "valid", "invalid_dob",
        "invalid_datetime", "invalid_action_flag", "invalid_primary_source",
        "invalid_dose_sequence", "invalid_gender_code", "valid",
    ]
    assert _deduped(spark, [record(2, ACTION_FLAG=None)]).count() == 0


@pytest.mark.parametrize("text,expected", [
    ("20240331T01300001", dt.datetime(2024, 3, 31, 1, 30, 0)),
    ("20240331T01300000", dt.datetime(2024, 3, 31, 1, 30, 0)),
    ("20240331", dt.datetime(2024, 3, 31)),
    ("20240331T01", None),
    ("20240331T24000000", None),
    ("20240331T01306000", None),
    ("20240231T10000000", None),
    ("2026-03-31 16:00", None),
])
def test_vaccination_time_is_wall_clock(spark, text, expected):
    for zone in ("UTC", "Europe/London", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = R.parse(R.stage(raw(spark, [record(DATE_AND_TIME=text)]))).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got.vaccination_datetime == expected


@pytest.mark.parametrize("field,text,column,expected", [
    ("PERSON_DOB", "20240231", "person_dob", None),
    ("EXPIRY_DATE", "", "expiry_date", None),
    ("EXPIRY_DATE", "20261331", "expiry_date", None),
    ("RECORDED_DATE", " 20240301", "recorded_date", None),
    ("DOSE_SEQUENCE", "1.0", "dose_sequence", 1),
    ("DOSE_SEQUENCE", " 2 ", "dose_sequence", 2),
    ("DOSE_SEQUENCE", "2.5", "dose_sequence", 3),
    ("DOSE_SEQUENCE", "-2.5", "dose_sequence", -3),
    ("DOSE_SEQUENCE", "2.49999999999999999999", "dose_sequence", 2),
    ("DOSE_SEQUENCE", "99999999999", "dose_sequence", None),
    ("DOSE_SEQUENCE", "1e2", "dose_sequence", None),
    ("DOSE_AMOUNT", "0.50", "dose_amount", 0.5),
    ("DOSE_AMOUNT", "5e-1", "dose_amount", 0.5),
    ("DOSE_AMOUNT", "half", "dose_amount", None),
    ("DOSE_AMOUNT", "0.5d", "dose_amount", None),
    ("PRIMARY_SOURCE", "true", "primary_source", True),
    ("PRIMARY_SOURCE", "yes", "primary_source", False),
    ("ACTION_FLAG", "UPDATE", "action_flag", "update"),
])
def test_typing(spark, field, text, column, expected):
    got = R.parse(R.stage(raw(spark, [record(**{field: text})]))).first()[column]
    assert got == expected


def test_strict_parse_raises_on_bad_dates(spark):
    df = R.parse(R.stage(raw(spark, [record(PERSON_DOB="20240231")])), strict=True)
    with pytest.raises(Exception):
        df.collect()


def test_check_digits(spark):
    rows = [record(2, NHS_NUMBER="9434765919"), record(3, NHS_NUMBER="9000000300"),
            record(4, NHS_NUMBER="1234567890"), record(5, NHS_NUMBER="9434765918"),
            record(6, NHS_NUMBER="943 476 5919"), record(7, NHS_NUMBER=None)]
    out = {r.nhs_number: (r.expected_digit, r.is_valid, r.record_count)
           for r in nhs_check_digits(raw(spark, rows)).collect()}
    assert out == {
        "9434765919": (9, True, 1),
        "9000000300": (0, True, 1),
        "1234567890": (None, False, 1),
        "9434765918": (9, False, 1),
    }


def test_site_and_vaccine_dimensions(spark):
    rows = [
        record(2, UNIQUE_ID="E1", LOCATION_CODE="L1"),
        record(3, UNIQUE_ID="E2", LOCATION_CODE="L2"),
        record(4, UNIQUE_ID="E3", VACCINE_PRODUCT_CODE=""),
        record(5, UNIQUE_ID="E4", VACCINE_PRODUCT_CODE=None),
        record(6, UNIQUE_ID="E5", VACCINE_PRODUCT_TERM="Influenza vacc"),
    ]
    deduped = _deduped(spark, rows)
    sites = M.dim_site(deduped, AS_OF).orderBy("site_id").collect()
    assert [(s.site_id, s.location_code) for s in sites] == [(1, "L1"), (2, "L2"), (3, "Z1A2B")]
    vaccines = M.dim_vaccine(deduped, AS_OF).orderBy("vaccine_id").collect()
    assert [(v.vaccine_id, v.vaccine_product_code, v.vaccine_product_term) for v in vaccines] == [
        (1, "", "Influenza vaccine"), (2, "910000000000101", "Influenza vacc"),
        (3, "910000000000101", "Influenza vaccine")]
    summary = M.vaccination_summary(deduped, AS_OF)
    by_type = summary.filter(F.col("summary_type") == "vaccine_type")
    assert by_type.filter(F.col("vaccine_product_code") == "910000000000101").count() == 2
    totals = {r.summary_type: r.n for r in summary.groupBy("summary_type")
              .agg(F.sum("event_count").alias("n")).collect()}
    assert totals == {"site_date": 5, "vaccine_type": 5}


def test_dense_ids_survive_repartitioning(spark, sf0001):
    from immunis.sources import tables
    deduped = R.deduplicate(R.validate(R.parse(R.stage(
        tables.vacc_raw(spark, sf0001).repartition(5)))))
    ids = [r.patient_id for r in M.dim_patient(deduped, AS_OF).orderBy("nhs_number").collect()]
    assert ids == list(range(1, len(ids) + 1))
