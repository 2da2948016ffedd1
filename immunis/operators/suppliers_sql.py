"""DuckDB SQL stating the reports to suppliers."""

from __future__ import annotations

from immunis.operators.records_sql import RULE_TESTS, VACCINATION_FACT_SQL, VALIDATED_RECORDS_SQL

_LINES = (
    f"WITH validated AS MATERIALIZED ({VALIDATED_RECORDS_SQL}), "
    "lines AS (SELECT * FROM validated QUALIFY row_number() OVER "
    "(PARTITION BY _source_file, _line_no ORDER BY _loaded_at) = 1) "
)

_FAILED = ", ".join(f"CASE WHEN {test} THEN {number} END" for number, test in enumerate(RULE_TESTS, 1))

REJECTION_REPORT_SQL = _LINES + (
    "SELECT _source_file, _line_no, _loaded_at AS loaded_at, unique_id, validation_status, "
    f"list_filter([{_FAILED}], lambda rule: rule IS NOT NULL) AS failed_rules, "
    "(SELECT min(v._loaded_at) FROM validated v WHERE v.validation_status = 'valid' "
    "AND v.unique_id = lines.unique_id AND trim(v.unique_id) <> '' AND v._loaded_at > lines._loaded_at) AS corrected_at "
    "FROM lines WHERE validation_status <> 'valid'"
)

DELETE_REQUESTS_SQL = _LINES + (
    f", published AS (SELECT vaccination_event_id FROM ({VACCINATION_FACT_SQL})) "
    "SELECT supplier_name, CAST(date_trunc('month', _loaded_at) AS DATE) AS request_month, "
    "count(*) FILTER (WHERE unique_id IN (FROM published)) AS still_published, "
    "count(*) FILTER (WHERE unique_id NOT IN (FROM published)) AS not_published "
    "FROM lines LEFT JOIN supplier_orgs ON org_code = "
    "CASE WHEN contains(split_part(_source_file, '_Vaccinations_v5_', 2), '_') "
    "THEN split_part(split_part(_source_file, '_Vaccinations_v5_', 2), '_', 1) END "
    "WHERE validation_status = 'valid' AND action_flag = 'delete' GROUP BY 1, 2"
)
