"""Check options relax exactly the rule they name."""

from __future__ import annotations

from immunis.operators import quality as Q
from immunis.operators import records as R
from tests.rows import raw, record


def _failing(spark, name, field, values, **options):
    rows = [record(i + 2, **{field: v}) for i, v in enumerate(values)]
    staged = R.stage(raw(spark, rows))
    return sorted(r.value for r in Q.check(staged, name, **options).collect())


def test_loose_birth_date(spark):
    values = ["20240115", "20241399", "2024011", "1979-11-20"]
    assert _failing(spark, "check_dob", "PERSON_DOB", values) == ["1979-11-20", "2024011", "20241399"]
    assert _failing(spark, "check_dob", "PERSON_DOB", values, loose=True) == ["1979-11-20", "2024011"]


def test_loose_date_time(spark):
    values = ["20240115T10000000", "20240115T100000", "20241399T1000000", "20240115"]
    assert _failing(spark, "check_datetime", "DATE_AND_TIME", values) == [
        "20240115", "20240115T100000", "20241399T1000000"]
    assert _failing(spark, "check_datetime", "DATE_AND_TIME", values, loose=True) == ["20240115"]


def test_postcode_separator(spark):
    values = ["AB1 2CD", "AB1\t2CD", "AB12CD", "ab1 2cd"]
    assert _failing(spark, "check_postcode", "PERSON_POSTCODE", values) == sorted(
        ["AB12CD", "AB1\t2CD", "ab1 2cd"])
    assert _failing(spark, "check_postcode", "PERSON_POSTCODE", values, any_space=True) == [
        "AB12CD", "ab1 2cd"]


def test_primary_source_case(spark):
    values = ["TRUE", "true", "False", "yes", ""]
    assert _failing(spark, "check_primary_source", "PRIMARY_SOURCE", values) == ["", "False", "true", "yes"]
    assert _failing(spark, "check_primary_source", "PRIMARY_SOURCE", values, ignore_case=True) == ["", "yes"]


def test_null_passes_every_format_check(spark):
    staged = R.stage(raw(spark, [record(2, **{f: None for f in (
        "NHS_NUMBER", "PERSON_DOB", "DATE_AND_TIME", "PERSON_POSTCODE", "PERSON_GENDER_CODE",
        "ACTION_FLAG", "PRIMARY_SOURCE", "DOSE_SEQUENCE", "DOSE_AMOUNT", "EXPIRY_DATE",
        "RECORDED_DATE", "VACCINATION_PROCEDURE_CODE", "SITE_CODE_TYPE_URI")})]))
    for name in Q.format_rules():
        assert Q.check(staged, name).count() == 0, name
