"""DuckDB SQL stating what the raw-table reports return."""

from __future__ import annotations

from immunis import schema as S

NHS_CHECK_DIGITS_SQL = (
    "WITH n AS (SELECT NHS_NUMBER AS nhs_number, count(*) AS record_count FROM vacc_raw "
    "WHERE regexp_full_match(NHS_NUMBER, '[0-9]{10}') GROUP BY NHS_NUMBER), "
    "d AS (SELECT *, 11 - ("
    + " + ".join(f"CAST(substr(nhs_number, {i}, 1) AS INTEGER) * {11 - i}" for i in range(1, 10))
    + ") % 11 AS r FROM n), "
    "e AS (SELECT *, CASE WHEN r = 11 THEN 0 WHEN r = 10 THEN NULL ELSE r END AS expected_digit FROM d) "
    "SELECT nhs_number, CAST(expected_digit AS INTEGER) AS expected_digit, "
    "coalesce(expected_digit = CAST(substr(nhs_number, 10, 1) AS INTEGER), FALSE) AS is_valid, record_count "
    "FROM e"
)

RELOADED_ROWS_SQL = (
    "SELECT _source_file, _line_no, count(*) AS copies, count(DISTINCT _loaded_at) AS loads, "
    "min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at, "
    "count(DISTINCT (" + ", ".join(f'"{f}"' for f in S.FIELD_NAMES) + ")) = 1 AS same_content "
    "FROM vacc_raw GROUP BY _source_file, _line_no HAVING count(*) > 1"
)
