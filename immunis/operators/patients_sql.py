"""DuckDB SQL stating the reports on repeated vaccinations, waits for a second dose, doses due and distinct patients."""

from __future__ import annotations

from immunis.operators.records_sql import (
    DEDUPLICATED_EVENTS_SQL, DOSE_HISTORY_SQL, PATIENT_DIMENSION_SQL, VACCINATION_FACT_SQL,
)

DOUBLE_VACCINATIONS_SQL = (
    f"WITH given AS (SELECT *, CAST(vaccination_datetime AS DATE) AS day FROM ({VACCINATION_FACT_SQL}) "
    "WHERE regexp_full_match(nhs_number, '[0-9]{10}') AND nhs_number <> '0000000000' AND trim(vaccine_product_code) <> ''), "
    "pairs AS (SELECT b.vaccination_event_id, b.nhs_number, b.vaccine_product_code, b.site_code, b.day - a.day AS days, "
    "a.vaccination_event_id AS earlier_id, a.site_code AS earlier_site, a.vaccination_datetime AS earlier_time "
    "FROM given a JOIN given b USING (nhs_number, vaccine_product_code) WHERE b.day - a.day <= 14 AND "
    "(a.vaccination_datetime, a.vaccination_event_id) < (b.vaccination_datetime, b.vaccination_event_id)) "
    "SELECT vaccination_event_id, nhs_number, vaccine_product_code, site_code, earlier_id AS previous_event_id, "
    "earlier_site AS previous_site_code, CAST(days AS INTEGER) AS days_since_previous, "
    "count(*) OVER (PARTITION BY vaccination_event_id) AS earlier_count FROM pairs "
    "QUALIFY row_number() OVER (PARTITION BY vaccination_event_id ORDER BY earlier_time DESC, earlier_id DESC) = 1"
)

WAITING_CURVE_SQL = (
    f"WITH places AS (SELECT *, CAST(vaccination_datetime AS DATE) AS day FROM ({DOSE_HISTORY_SQL})), "
    "waits AS (SELECT a.indication_code, b.day IS NOT NULL AS ended, "
    "coalesce(b.day, (SELECT max(day) FROM places)) - a.day AS days "
    "FROM places a LEFT JOIN places b ON a.nhs_number = b.nhs_number AND b.course_position = 2 "
    "AND a.indication_code IS NOT DISTINCT FROM b.indication_code WHERE a.course_position = 1), "
    "ends AS (SELECT indication_code, days, count(*) AS second_doses FROM waits WHERE ended GROUP BY ALL), "
    "risks AS (SELECT e.*, (SELECT count(*) FROM waits w WHERE w.days >= e.days "
    "AND w.indication_code IS NOT DISTINCT FROM e.indication_code) AS at_risk FROM ends e) "
    "SELECT indication_code, CAST(days AS INTEGER) AS days, at_risk, second_doses, "
    "product(1 - second_doses / at_risk) OVER (PARTITION BY indication_code ORDER BY days) AS still_waiting_share FROM risks"
)

#: The exact counts; sketches give them up to 16,384 patients and come close beyond.
DISTINCT_PATIENTS_SQL = (
    f"WITH events AS (SELECT site_code, CAST(date_trunc('month', vaccination_datetime) AS DATE) AS month, nhs_number "
    f"FROM ({DEDUPLICATED_EVENTS_SQL})) "
    "SELECT site_code, month, count(*) AS event_count, CAST(count(DISTINCT nhs_number) AS DOUBLE) AS approx_patients "
    "FROM events GROUP BY GROUPING SETS ((site_code, month), (site_code), (month), ())"
)

NEXT_DOSE_CALL_LIST_SQL = (
    f"WITH given AS (SELECT *, CAST(vaccination_datetime AS DATE) AS day FROM ({DOSE_HISTORY_SQL})), "
    "today AS (SELECT max(day) AS today FROM given), "
    "courses AS (SELECT nhs_number, indication_code, max(day) AS last_vaccinated, "
    "CAST(max(dose_sequence) + 1 AS BIGINT) AS next_dose FROM given GROUP BY ALL), "
    "due AS (SELECT c.*, last_vaccinated + CAST(min_interval_days AS INTEGER) AS due_from FROM courses c "
    "JOIN dose_intervals i ON c.indication_code = i.indication_code AND next_dose = dose_number) "
    "SELECT nhs_number, indication_code, next_dose, last_vaccinated, due_from, CAST(today - due_from AS INTEGER) AS days_waiting, "
    "person_forename, person_surname, person_dob, person_postcode "
    f"FROM due JOIN today ON due_from <= today JOIN ({PATIENT_DIMENSION_SQL}) USING (nhs_number)"
)
