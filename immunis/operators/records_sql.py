"""DuckDB SQL stating what the record layers and marts return.

Each constant is a complete query over the raw table ``vacc_raw``; tests run
it in DuckDB and compare with the Spark job. The record layers build on each
other as common table expressions, like the models they describe.
"""

from __future__ import annotations

from immunis import schema as S

AS_OF_SQL = "TIMESTAMP '2026-05-01 00:00:00'"

_STAGED_COLS = ", ".join(f'"{f}" AS {S.staged_name(f)}' for f in S.FIELD_NAMES)

STAGED_RECORDS_SQL = f"SELECT _source_file, _loaded_at, _line_no, {_STAGED_COLS} FROM vacc_raw"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"


_DATETIME = (
    "CASE WHEN length(date_and_time_raw) >= 15 THEN "
    "CASE WHEN regexp_full_match(substr(date_and_time_raw, 1, 15), "
    "'[0-9]{8}T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]') "
    "THEN try_strptime(substr(date_and_time_raw, 1, 15), '%Y%m%dT%H%M%S') END "
    "ELSE CAST(" + _date("date_and_time_raw") + " AS TIMESTAMP) END"
)

_DOSE_SEQ = (
    "CASE WHEN regexp_full_match(trim(dose_sequence_raw), '[+-]?[0-9]+(\\.[0-9]+)?') THEN "
    "(SELECT CASE WHEN v BETWEEN -2147483648 AND 2147483647 THEN CAST(v AS INTEGER) END FROM ("
    "SELECT (CASE WHEN starts_with(trim(dose_sequence_raw), '-') THEN -1 ELSE 1 END) * "
    "(TRY_CAST(regexp_extract(trim(dose_sequence_raw), '([0-9]+)', 1) AS BIGINT) + "
    "CASE WHEN regexp_extract(trim(dose_sequence_raw), '\\.([0-9])', 1) >= '5' THEN 1 ELSE 0 END) AS v)) END"
)

_DOSE_AMOUNT = (
    "CASE WHEN regexp_full_match(trim(dose_amount_raw), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(dose_amount_raw) AS DOUBLE) END"
)


def _parsed_col(field: str) -> str:
    staged = S.staged_name(field)
    name = S.parsed_name(field)
    if field in ("PERSON_DOB", "RECORDED_DATE", "EXPIRY_DATE"):
        return f"{_date(staged)} AS {name}"
    if field == "DATE_AND_TIME":
        return f"{_DATETIME} AS {name}"
    if field == "PRIMARY_SOURCE":
        return f"upper({staged}) = 'TRUE' AS {name}"
    if field == "DOSE_SEQUENCE":
        return f"{_DOSE_SEQ} AS {name}"
    if field == "DOSE_AMOUNT":
        return f"{_DOSE_AMOUNT} AS {name}"
    if field == "ACTION_FLAG":
        return f"lower({staged}) AS {name}"
    return staged


_PARSED_BODY = (
    "SELECT _source_file, _loaded_at, _line_no, "
    + ", ".join(_parsed_col(f) for f in S.FIELD_NAMES)
    + " FROM staged"
)

PARSED_RECORDS_SQL = f"WITH staged AS ({STAGED_RECORDS_SQL}) {_PARSED_BODY}"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


_RULES = (
    (_blank("nhs_number"), "missing_mandatory"),
    ("length(nhs_number) <> 10", "invalid_nhs_number_length"),
    (_blank("person_forename"), "missing_mandatory"),
    (_blank("person_surname"), "missing_mandatory"),
    ("person_dob IS NULL", "invalid_dob"),
    ("person_gender_code NOT IN ('0', '1', '2', '9')", "invalid_gender_code"),
    (_blank("person_postcode"), "missing_mandatory"),
    ("vaccination_datetime IS NULL", "invalid_datetime"),
    (_blank("site_code"), "missing_mandatory"),
    (_blank("unique_id"), "missing_mandatory"),
    ("action_flag NOT IN ('new', 'update', 'delete')", "invalid_action_flag"),
    ("primary_source IS NULL", "invalid_primary_source"),
    (_blank("vaccination_procedure_code"), "missing_mandatory"),
    ("dose_sequence IS NULL", "invalid_dose_sequence"),
    (_blank("location_code"), "missing_mandatory"),
)

# The condition of each validation rule, in the order in which they are tried.
RULE_TESTS = tuple(test for test, _ in _RULES)

_STATUS = "CASE " + " ".join(f"WHEN {test} THEN '{status}'" for test, status in _RULES) + " ELSE 'valid' END"

_LAYERS = (
    f"WITH staged AS ({STAGED_RECORDS_SQL}), "
    f"parsed AS ({_PARSED_BODY}), "
    f"validated AS (SELECT *, {_STATUS} AS validation_status FROM parsed), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "
    "CASE WHEN action_flag = 'update' THEN 0 ELSE 1 END, vaccination_datetime DESC NULLS LAST, "
    "_loaded_at DESC, _source_file DESC, _line_no DESC) AS _rn "
    "FROM validated WHERE validation_status = 'valid' AND action_flag <> 'delete'), "
    "deduped AS (SELECT * EXCLUDE (_rn), CAST(1 AS BIGINT) AS _row_rank FROM ranked WHERE _rn = 1), "
    "fact AS (SELECT unique_id AS vaccination_event_id, "
    + ", ".join(S.FACT_FIELD_NAMES)
    + f", {AS_OF_SQL} AS _valid_from, TRUE AS _is_current, _loaded_at FROM deduped) "
)

VALIDATED_RECORDS_SQL = _LAYERS + "SELECT * FROM validated"

DEDUPLICATED_EVENTS_SQL = _LAYERS + "SELECT * FROM deduped"

VACCINATION_FACT_SQL = _LAYERS + "SELECT * FROM fact"

PATIENT_DIMENSION_SQL = _LAYERS + (
    "SELECT row_number() OVER (ORDER BY nhs_number) AS patient_id, nhs_number, person_forename, "
    "person_surname, person_dob, person_gender_code, person_postcode, "
    f"{AS_OF_SQL} AS _valid_from, TRUE AS _is_current FROM ("
    "SELECT *, row_number() OVER (PARTITION BY nhs_number ORDER BY _loaded_at DESC, "
    "_source_file DESC, _line_no DESC) AS _pick FROM deduped) WHERE _pick = 1"
)

SITE_DIMENSION_SQL = _LAYERS + (
    "SELECT row_number() OVER (ORDER BY site_code NULLS LAST, site_code_type_uri NULLS LAST, "
    "location_code NULLS LAST, location_code_type_uri NULLS LAST) AS site_id, "
    "site_code, site_code_type_uri, location_code, location_code_type_uri, "
    f"{AS_OF_SQL} AS _valid_from, TRUE AS _is_current FROM ("
    "SELECT DISTINCT site_code, site_code_type_uri, location_code, location_code_type_uri FROM deduped)"
)

VACCINE_DIMENSION_SQL = _LAYERS + (
    "SELECT row_number() OVER (ORDER BY vaccine_product_code NULLS LAST, vaccine_product_term NULLS LAST, "
    "vaccine_manufacturer NULLS LAST, dose_unit_code NULLS LAST, dose_unit_term NULLS LAST) AS vaccine_id, "
    "vaccine_product_code, vaccine_product_term, vaccine_manufacturer, dose_unit_code, dose_unit_term, "
    f"{AS_OF_SQL} AS _valid_from, TRUE AS _is_current FROM ("
    "SELECT DISTINCT vaccine_product_code, vaccine_product_term, vaccine_manufacturer, dose_unit_code, "
    "dose_unit_term FROM deduped WHERE vaccine_product_code IS NOT NULL)"
)

VACCINATION_SUMMARY_SQL = _LAYERS + (
    "SELECT 'site_date' AS summary_type, site_code, site_code_type_uri, location_code, "
    "location_code_type_uri, CAST(vaccination_datetime AS DATE) AS vaccination_date, "
    "vaccination_procedure_code, CAST(NULL AS VARCHAR) AS vaccine_product_code, "
    "CAST(NULL AS VARCHAR) AS vaccine_manufacturer, dose_sequence, count(*) AS event_count, "
    "count(DISTINCT nhs_number) AS unique_patients, CAST(NULL AS BIGINT) AS unique_sites, "
    f"{AS_OF_SQL} AS _valid_from, TRUE AS _is_current FROM deduped "
    "GROUP BY site_code, site_code_type_uri, location_code, location_code_type_uri, "
    "CAST(vaccination_datetime AS DATE), vaccination_procedure_code, dose_sequence "
    "UNION ALL "
    "SELECT 'vaccine_type', NULL, NULL, NULL, NULL, CAST(vaccination_datetime AS DATE), "
    "vaccination_procedure_code, vaccine_product_code, vaccine_manufacturer, dose_sequence, count(*), "
    "count(DISTINCT nhs_number), count(DISTINCT site_code), "
    f"{AS_OF_SQL}, TRUE FROM deduped "
    "GROUP BY vaccination_procedure_code, vaccination_procedure_term, vaccine_product_code, "
    "vaccine_product_term, vaccine_manufacturer, dose_sequence, CAST(vaccination_datetime AS DATE)"
)

EVENTS_BY_PRODUCT_SQL = _LAYERS + (
    "SELECT vaccine_product_term, count(*) AS event_count FROM fact GROUP BY vaccine_product_term"
)

UNRESOLVED_MULTIPLE_ACTIVE_SQL = _LAYERS + (
    "SELECT * FROM (SELECT unique_id AS vaccination_event_id, "
    + ", ".join(S.FACT_FIELD_NAMES)
    + f", {AS_OF_SQL} AS _valid_from, TRUE AS _is_current, _loaded_at FROM validated "
    "WHERE validation_status = 'valid' AND action_flag <> 'delete') f "
    "WHERE vaccination_event_id IN (SELECT unique_id FROM validated "
    "WHERE validation_status = 'valid' AND action_flag <> 'delete' "
    "GROUP BY unique_id HAVING count(*) > 1)"
)

VERSION_HISTORY_SQL = _LAYERS + (
    "SELECT v.unique_id, count(*) AS versions, "
    "count(*) FILTER (WHERE action_flag = 'new') AS new_count, "
    "count(*) FILTER (WHERE action_flag = 'update') AS update_count, "
    "count(*) FILTER (WHERE action_flag = 'delete') AS delete_count, "
    "count(*) FILTER (WHERE validation_status <> 'valid') AS invalid_count, "
    "any_value(w.winner_action) AS winner_action, any_value(w.winner_loaded_at) AS winner_loaded_at, "
    "any_value(w.winner_source_file) AS winner_source_file, any_value(w.winner_line_no) AS winner_line_no "
    "FROM validated v LEFT JOIN (SELECT unique_id, action_flag AS winner_action, "
    "_loaded_at AS winner_loaded_at, _source_file AS winner_source_file, _line_no AS winner_line_no "
    "FROM deduped) w ON v.unique_id = w.unique_id "
    "WHERE v.unique_id IS NOT NULL AND trim(v.unique_id) <> '' GROUP BY v.unique_id"
)

DELETED_BUT_LIVE_SQL = _LAYERS + (
    "SELECT f.vaccination_event_id, f.nhs_number, f.site_code, f.vaccination_datetime, "
    "f.action_flag AS live_action, f._loaded_at AS live_loaded_at, d.delete_count, "
    "d.latest_delete_loaded_at, d.latest_delete_loaded_at > f._loaded_at AS delete_after_live "
    "FROM fact f JOIN (SELECT unique_id, count(*) AS delete_count, max(_loaded_at) AS "
    "latest_delete_loaded_at FROM validated WHERE validation_status = 'valid' AND action_flag = 'delete' "
    "GROUP BY unique_id) d ON f.vaccination_event_id = d.unique_id"
)

IDENTITY_CONFLICTS_SQL = _LAYERS + (
    "SELECT * FROM (SELECT nhs_number, count(*) AS events, count(DISTINCT person_dob) AS dob_values, "
    "count(DISTINCT person_gender_code) AS gender_values, "
    "count(DISTINCT CASE WHEN person_forename IS NOT NULL OR person_surname IS NOT NULL THEN "
    "[upper(trim(person_forename)), upper(trim(person_surname))] END) AS name_values "
    "FROM deduped GROUP BY nhs_number) WHERE dob_values > 1 OR gender_values > 1 OR name_values > 1"
)

DOSE_HISTORY_SQL = _LAYERS + (
    "SELECT vaccination_event_id, nhs_number, indication_code, vaccination_datetime, dose_sequence, "
    "course_position, days_since_previous, dose_sequence <> course_position AS sequence_mismatch FROM ("
    "SELECT *, row_number() OVER w AS course_position, "
    "CAST(CAST(vaccination_datetime AS DATE) - CAST(lag(vaccination_datetime) OVER w AS DATE) AS INTEGER) "
    "AS days_since_previous FROM fact "
    "WHERE regexp_full_match(nhs_number, '[0-9]{10}') AND nhs_number <> '0000000000' "
    "WINDOW w AS (PARTITION BY nhs_number, indication_code ORDER BY vaccination_datetime, "
    "vaccination_event_id))"
)

COURSE_GAPS_SQL = _LAYERS + (
    ", courses AS (SELECT *, lag(vaccination_event_id) OVER w AS previous_event_id, "
    "CAST(CAST(vaccination_datetime AS DATE) - CAST(lag(vaccination_datetime) OVER w AS DATE) AS INTEGER) "
    "AS days_since_previous FROM fact "
    "WHERE regexp_full_match(nhs_number, '[0-9]{10}') AND nhs_number <> '0000000000' "
    "WINDOW w AS (PARTITION BY nhs_number, indication_code ORDER BY vaccination_datetime, vaccination_event_id)) "
    "SELECT vaccination_event_id, nhs_number, c.indication_code, vaccination_datetime, dose_sequence, "
    "previous_event_id, days_since_previous, min_interval_days, min_interval_days - days_since_previous AS days_early "
    "FROM courses c JOIN (SELECT DISTINCT indication_code, dose_number, min_interval_days FROM dose_intervals) i "
    "ON c.indication_code = i.indication_code AND dose_sequence = dose_number "
    "WHERE days_since_previous < min_interval_days"
)

WEEKLY_UPTAKE_SQL = _LAYERS + (
    ", reached AS (SELECT indication_code, CAST(vaccination_datetime AS DATE) AS given, person_dob FROM fact "
    "WHERE regexp_full_match(nhs_number, '[0-9]{10}') AND nhs_number <> '0000000000' "
    "QUALIFY row_number() OVER (PARTITION BY nhs_number, indication_code "
    "ORDER BY vaccination_datetime, vaccination_event_id) = 1), "
    "weeks AS (SELECT indication_code, CASE WHEN person_dob <= given THEN "
    "CAST((CAST(strftime(given, '%Y%m%d') AS INTEGER) - CAST(strftime(person_dob, '%Y%m%d') AS INTEGER)) "
    "// 100000 * 10 AS INTEGER) END AS age_band, CAST(date_trunc('week', given) AS DATE) AS week_start, "
    "count(*) AS new_patients FROM reached GROUP BY 1, 2, 3) "
    "SELECT *, CAST(sum(new_patients) OVER (PARTITION BY indication_code, age_band ORDER BY week_start) AS BIGINT) "
    "AS cumulative_patients FROM weeks"
)

LATENCY_BY_SITE_SQL = (
    f"WITH staged AS ({STAGED_RECORDS_SQL}), parsed AS ({_PARSED_BODY}), "
    "lat AS (SELECT site_code, date_diff('microsecond', vaccination_datetime, _loaded_at) / 3600000000.0 AS h "
    "FROM parsed WHERE vaccination_datetime IS NOT NULL) "
    "SELECT site_code, count(*) AS records, min(h) AS min_latency_hours, max(h) AS max_latency_hours, "
    "avg(h) AS avg_latency_hours, count(*) FILTER (WHERE h > 14 * 24) AS late_records "
    "FROM lat GROUP BY site_code"
)

ON_TIME_BY_SITE_DAY_SQL = (
    f"WITH staged AS ({STAGED_RECORDS_SQL}), parsed AS ({_PARSED_BODY}), "
    "firsts AS (SELECT site_code, vaccination_datetime, _loaded_at, row_number() OVER "
    "(PARTITION BY _source_file, _line_no ORDER BY _loaded_at) AS turn FROM parsed) "
    "SELECT site_code, CAST(vaccination_datetime AS DATE) AS vaccination_date, count(*) AS records, "
    "count(*) FILTER (WHERE _loaded_at <= vaccination_datetime + INTERVAL 336 HOUR) AS on_time_records, "
    "count(*) FILTER (WHERE _loaded_at <= vaccination_datetime + INTERVAL 336 HOUR) / count(*) AS on_time_share "
    "FROM firsts WHERE turn = 1 AND vaccination_datetime IS NOT NULL GROUP BY 1, 2"
)

BATCH_RECALL_SQL = _LAYERS + (
    "SELECT vaccine_product_code, nullif(upper(trim(batch_number)), '') AS batch_number, count(*) AS vaccinations, "
    "count(DISTINCT nhs_number) AS patients, count(DISTINCT site_code) AS sites, "
    "min(CAST(vaccination_datetime AS DATE)) AS first_used, max(CAST(vaccination_datetime AS DATE)) AS last_used, "
    "count(*) FILTER (WHERE CAST(vaccination_datetime AS DATE) > expiry_date) AS given_after_expiry "
    "FROM fact GROUP BY 1, 2"
)

STATUS_BY_FILE_SQL = _LAYERS + (
    "SELECT _source_file, validation_status, count(*) AS record_count, "
    "count(DISTINCT _line_no) AS distinct_lines FROM validated GROUP BY _source_file, validation_status"
)

_MODEL_CTES = (
    ", dim_patient AS (" + PATIENT_DIMENSION_SQL.removeprefix(_LAYERS) + ")"
    ", dim_site AS (" + SITE_DIMENSION_SQL.removeprefix(_LAYERS) + ")"
    ", dim_vaccine AS (" + VACCINE_DIMENSION_SQL.removeprefix(_LAYERS) + ")"
    ", mart_vaccination_summary AS (" + VACCINATION_SUMMARY_SQL.removeprefix(_LAYERS) + ") "
)

# Every model as a common table expression named like its published table.
MODELS_PREFIX = (
    _LAYERS.rstrip()
    + _MODEL_CTES
    + ", stg_vaccinations AS (SELECT * FROM staged)"
    ", int_vaccinations_parsed AS (SELECT * FROM parsed)"
    ", int_vaccinations_validated AS (SELECT * FROM validated)"
    ", int_vaccinations_deduplicated AS (SELECT * FROM deduped)"
    ", fct_vaccination_events AS (SELECT * FROM fact) "
)

_PUBLISHED = (
    ("staging", "stg_vaccinations"),
    ("intermediate", "int_vaccinations_parsed"),
    ("intermediate", "int_vaccinations_validated"),
    ("intermediate", "int_vaccinations_deduplicated"),
    ("marts", "fct_vaccination_events"),
    ("marts", "dim_patient"),
    ("marts", "dim_site"),
    ("marts", "dim_vaccine"),
    ("marts", "mart_vaccination_summary"),
)

PUBLISHED_COUNTS_SQL = MODELS_PREFIX + " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for layer, name in _PUBLISHED
)

TABLE_ROW_COUNTS_SQL = MODELS_PREFIX + (
    "SELECT * FROM (SELECT 'staging' AS layer, 'raw_vaccinations' AS table_name, count(*) AS row_count "
    "FROM vacc_raw UNION ALL "
    + " UNION ALL ".join(
        f"SELECT '{layer}', '{name}', count(*) FROM {name}" for layer, name in _PUBLISHED)
    + ") WHERE row_count > 0 ORDER BY layer, table_name"
)

UNIQUENESS_SCORECARD_SQL = _LAYERS + (
    ", d AS (SELECT * FROM validated WHERE validation_status = 'valid' AND action_flag <> 'delete') "
    "SELECT * FROM ("
    "SELECT 'Duplicate unique_id' AS check_name, count(*) AS failure_count FROM "
    "(SELECT unique_id FROM d GROUP BY unique_id HAVING count(*) > 1) "
    "UNION ALL "
    "SELECT 'Multiple active records for same unique_id', coalesce(sum(n), 0) FROM "
    "(SELECT count(*) AS n FROM d WHERE unique_id IS NOT NULL GROUP BY unique_id HAVING count(*) > 1)"
    ") WHERE failure_count > 0"
)


def _text(c: str, chars: int, kind: str) -> str:
    if kind == "date":
        return f"left(strftime({c}, '%Y-%m-%d'), {chars}) AS {c}"
    if kind == "ts":
        return f"left(strftime({c}, '%Y-%m-%d %H:%M:%S'), {chars}) AS {c}"
    if kind == "bool":
        return f"CASE WHEN {c} THEN 'true' WHEN NOT {c} THEN 'false' END AS {c}"
    if kind == "num":
        return c
    return f"left(CAST({c} AS VARCHAR), {chars}) AS {c}"


PATIENT_PAGE_SQL = MODELS_PREFIX + (
    "SELECT row_number() OVER (ORDER BY patient_id) AS position, count(*) OVER () AS total, "
    + ", ".join([
        _text("patient_id", 200, "num"), _text("nhs_number", 200, "str"),
        _text("person_forename", 200, "str"), _text("person_surname", 200, "str"),
        _text("person_dob", 200, "date"), _text("person_gender_code", 200, "str"),
        _text("person_postcode", 200, "str"), _text("_valid_from", 200, "ts"),
        _text("_is_current", 200, "bool"),
    ])
    + " FROM dim_patient QUALIFY position <= 50"
)

FACT_PREVIEW_SQL = MODELS_PREFIX + (
    "SELECT "
    + ", ".join([
        _text("vaccination_event_id", 50, "str"), _text("nhs_number", 50, "str"),
        _text("person_forename", 50, "str"), _text("person_surname", 50, "str"),
        _text("person_dob", 50, "date"), _text("person_gender_code", 50, "str"),
        _text("person_postcode", 50, "str"), _text("vaccination_datetime", 50, "ts"),
    ])
    + " FROM fct_vaccination_events ORDER BY fct_vaccination_events.vaccination_event_id LIMIT 5"
)

LIVE_RECORDS_SQL = _LAYERS + (
    "SELECT * FROM validated WHERE validation_status = 'valid' AND action_flag <> 'delete'"
)

SUMMARY_BY_SITE_DATE_SQL = _LAYERS + (
    "SELECT site_code, site_code_type_uri, location_code, location_code_type_uri, "
    "CAST(vaccination_datetime AS DATE) AS vaccination_date, vaccination_procedure_code, dose_sequence, "
    "count(*) AS event_count, count(DISTINCT nhs_number) AS unique_patients FROM deduped "
    "GROUP BY ALL"
)

SUMMARY_BY_VACCINE_SQL = _LAYERS + (
    "SELECT vaccination_procedure_code, vaccination_procedure_term, vaccine_product_code, "
    "vaccine_product_term, vaccine_manufacturer, dose_sequence, "
    "CAST(vaccination_datetime AS DATE) AS vaccination_date, count(*) AS event_count, "
    "count(DISTINCT nhs_number) AS unique_patients, count(DISTINCT site_code) AS unique_sites "
    "FROM deduped GROUP BY ALL"
)

EVENT_KEYS_SQL = _LAYERS + (
    "SELECT row_number() OVER (ORDER BY unique_id) AS event_key, unique_id FROM "
    "(SELECT DISTINCT unique_id FROM validated WHERE validation_status = 'valid' AND action_flag <> 'delete')"
)


def _inline(pairs: list[tuple[str, str]]) -> str:
    cols = []
    for raw, typed in pairs:
        field = next(f for f in S.FIELD_NAMES if S.staged_name(f) == raw)
        expr = _parsed_col(field).rsplit(" AS ", 1)[0] if " AS " in _parsed_col(field) else raw
        out_raw = f"{typed}_raw" if raw == typed else raw
        cols.append(f"{raw} AS {out_raw}, {expr} AS {typed}")
    return (
        f"WITH staged AS ({STAGED_RECORDS_SQL}) "
        f"SELECT _source_file, _loaded_at, _line_no, {', '.join(cols)} FROM staged"
    )


COMPACT_DATES_SQL = _inline([
    ("person_dob_raw", "person_dob"), ("recorded_date_raw", "recorded_date"),
    ("expiry_date_raw", "expiry_date")])
COMPACT_DATETIMES_SQL = _inline([("date_and_time_raw", "vaccination_datetime")])
LENIENT_NUMBERS_SQL = _inline([("dose_sequence_raw", "dose_sequence"), ("dose_amount_raw", "dose_amount")])
NORMALISED_FLAGS_SQL = _inline([("action_flag", "action_flag"), ("primary_source_raw", "primary_source")])
