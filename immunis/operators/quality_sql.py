"""DuckDB SQL stating what the record-level checks and scorecards return."""

from __future__ import annotations

from immunis.operators.records_sql import STAGED_RECORDS_SQL, _PARSED_BODY

_STAGED = f"WITH staged AS ({STAGED_RECORDS_SQL}) "


def _violations(column: str, fails: str, message: str) -> str:
    return (
        _STAGED + f"SELECT _source_file, {column} AS value, '{message}' AS violation "
        f"FROM staged WHERE {column} IS NOT NULL AND ({fails})"
    )


_DATE = "[0-9]{4}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])"

NHS_NUMBER_VIOLATIONS_SQL = _violations(
    "nhs_number", "length(trim(nhs_number)) <> 10 OR NOT regexp_full_match(nhs_number, '[0-9]{10}')",
    "NHS number must be 10 digits")
DOB_VIOLATIONS_SQL = _violations(
    "person_dob_raw", f"NOT regexp_full_match(person_dob_raw, '{_DATE}')",
    "PERSON_DOB must be YYYYMMDD format")
RECORDED_DATE_VIOLATIONS_SQL = _violations(
    "recorded_date_raw", f"NOT regexp_full_match(recorded_date_raw, '{_DATE}')",
    "RECORDED_DATE must be YYYYMMDD format")
EXPIRY_DATE_VIOLATIONS_SQL = _violations(
    "expiry_date_raw", f"trim(expiry_date_raw) <> '' AND NOT regexp_full_match(expiry_date_raw, '{_DATE}')",
    "EXPIRY_DATE must be YYYYMMDD format")
DATETIME_VIOLATIONS_SQL = _violations(
    "date_and_time_raw", f"NOT regexp_full_match(date_and_time_raw, '{_DATE}T[0-9]{{8}}')",
    "DATE_AND_TIME must be YYYYMMDDThhmmsszz format")
POSTCODE_VIOLATIONS_SQL = _violations(
    "person_postcode",
    "NOT regexp_full_match(person_postcode, '[A-Z]{1,2}[0-9][0-9A-Z]? [0-9][A-Z]{2}')",
    "PERSON_POSTCODE must match UK postcode format")
SNOMED_CODE_VIOLATIONS_SQL = _violations(
    "vaccination_procedure_code", "NOT regexp_full_match(vaccination_procedure_code, '[0-9]+')",
    "VACCINATION_PROCEDURE_CODE must be numeric SNOMED code")
GENDER_CODE_VIOLATIONS_SQL = _violations(
    "person_gender_code", "person_gender_code NOT IN ('0', '1', '2', '9')",
    "PERSON_GENDER_CODE must be 0, 1, 2, or 9")
ACTION_FLAG_VIOLATIONS_SQL = _violations(
    "action_flag", "lower(trim(action_flag)) NOT IN ('new', 'update', 'delete')",
    "ACTION_FLAG must be new, update, or delete")
PRIMARY_SOURCE_VIOLATIONS_SQL = _violations(
    "primary_source_raw", "primary_source_raw NOT IN ('TRUE', 'FALSE')",
    "PRIMARY_SOURCE must be TRUE or FALSE (case-sensitive)")
DOSE_SEQUENCE_VIOLATIONS_SQL = _violations(
    "dose_sequence_raw", "dose_sequence_raw NOT IN ('1', '2', '3', '4', '5', '6', '7', '8', '9')",
    "DOSE_SEQUENCE must be 1-9")
DOSE_AMOUNT_VIOLATIONS_SQL = _violations(
    "dose_amount_raw",
    "trim(dose_amount_raw) <> '' AND NOT regexp_full_match(dose_amount_raw, "
    "' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')",
    "DOSE_AMOUNT must be a valid decimal number")
SITE_URI_VIOLATIONS_SQL = _violations(
    "site_code_type_uri", "NOT starts_with(site_code_type_uri, 'https://fhir.nhs.uk/Id/ods-organization-code')",
    "SITE_CODE_TYPE_URI should be NHS ODS URI")

UNTRIMMED_ACTION_ROWS_SQL = _STAGED + (
    "SELECT * FROM staged WHERE action_flag IS NOT NULL "
    "AND lower(action_flag) NOT IN ('new', 'update', 'delete')"
)

_NOT_BLANK = (
    "nhs_number", "person_forename", "person_surname", "person_dob_raw", "person_gender_code",
    "person_postcode", "date_and_time_raw", "site_code", "unique_id", "unique_id_uri",
    "action_flag", "recorded_date_raw", "primary_source_raw", "vaccination_procedure_code",
    "location_code", "location_code_type_uri",
)

BLANK_MANDATORY_ROWS_SQL = _STAGED + (
    "SELECT _source_file, " + ", ".join(_NOT_BLANK) + " FROM staged WHERE "
    + " OR ".join(f"coalesce(trim({c}) = '', FALSE)" for c in _NOT_BLANK)
)

_PRESENT = (
    "NHS_NUMBER", "PERSON_FORENAME", "PERSON_SURNAME", "PERSON_DOB", "PERSON_GENDER_CODE",
    "PERSON_POSTCODE", "DATE_AND_TIME", "SITE_CODE", "UNIQUE_ID", "ACTION_FLAG",
    "RECORDED_DATE", "PRIMARY_SOURCE", "VACCINATION_PROCEDURE_CODE", "LOCATION_CODE",
)

MISSING_MANDATORY_ROWS_SQL = "SELECT * FROM vacc_raw WHERE " + " OR ".join(
    f"({c} IS NULL OR trim({c}) = '')" for c in _PRESENT
)

DUPLICATE_EVENT_KEYS_SQL = _STAGED + (
    "SELECT unique_id, unique_id_uri, count(*) AS record_count FROM staged "
    "WHERE unique_id IS NOT NULL AND unique_id_uri IS NOT NULL "
    "GROUP BY unique_id, unique_id_uri HAVING count(*) > 1"
)


def _scorecard(name_col: str, checks: list[tuple[str, str]], source: str) -> str:
    arms = " UNION ALL ".join(
        f"SELECT '{name}' AS {name_col}, count(*) FILTER (WHERE coalesce({test}, FALSE)) AS failure_count "
        f"FROM {source}"
        for name, test in checks
    )
    return f"SELECT * FROM ({arms}) WHERE failure_count > 0"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


STAGING_SCORECARD_SQL = _STAGED + _scorecard("check_name", [
    ("NHS number length", "length(nhs_number) <> 10 OR NOT regexp_full_match(nhs_number, '[0-9]{10}')"),
    ("Gender code values", "person_gender_code NOT IN ('0', '1', '2', '9')"),
    ("Action flag values", "lower(action_flag) NOT IN ('new', 'update', 'delete')"),
    ("Primary source values", "upper(primary_source_raw) NOT IN ('TRUE', 'FALSE')"),
    ("Missing mandatory fields", " OR ".join(_blank(c) for c in (
        "nhs_number", "person_forename", "person_surname", "person_dob_raw", "date_and_time_raw",
        "site_code", "unique_id", "action_flag"))),
], "staged")

PARSED_SCORECARD_SQL = f"WITH staged AS ({STAGED_RECORDS_SQL}), parsed AS ({_PARSED_BODY}) " + _scorecard(
    "validation_rule", [
        ("NHS number not 10 digits", "length(nhs_number) <> 10"),
        ("DOB not YYYYMMDD (parse failed)", "person_dob IS NULL"),
        ("Invalid vaccine procedure code (not numeric)",
         "NOT regexp_full_match(vaccination_procedure_code, '[0-9]+')"),
        ("Dose sequence out of range (1-9)", "dose_sequence NOT BETWEEN 1 AND 9"),
        ("Site code empty for primary source", f"primary_source AND {_blank('site_code')}"),
    ], "parsed")

from immunis.operators.quality import ACCEPTED_USES, NOT_NULL_USES, UNIQUE_USES
from immunis.schema import FIELD_NAMES
from immunis.operators.records_sql import MODELS_PREFIX

NOT_NULL_REPORT_SQL = MODELS_PREFIX + " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failure_count "
    f"FROM {m}"
    for m, c in NOT_NULL_USES
)

UNIQUE_REPORT_SQL = MODELS_PREFIX + " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE_USES
)

ACCEPTED_VALUES_REPORT_SQL = MODELS_PREFIX + " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for m, c, vals in ACCEPTED_USES
)

DELIMITER_ROWS_SQL = "SELECT * FROM vacc_raw WHERE " + " OR ".join(
    f"coalesce(contains({c}, '|'), FALSE)" for c in ("_source_file",) + tuple(f'"{f}"' for f in FIELD_NAMES)
)
