"""DuckDB SQL stating what the transfer-log audit and the unprocessed-file report return."""

from __future__ import annotations

_EVENTS = (
    "WITH lines AS (SELECT DISTINCT line FROM file_log), "
    "parsed AS (SELECT json_extract_string(line, '$.filename') AS filename, "
    "json_extract_string(line, '$.event') AS event, "
    "json_extract_string(line, '$.message_id') AS message_id, "
    "TRY_CAST(json_extract(line, '$.size') AS BIGINT) AS size, "
    "json_extract_string(line, '$.checksum') AS checksum, "
    "json_extract_string(line, '$.received_at') AS received_at, "
    "json_extract_string(line, '$.error') AS error, "
    "TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMP) AS ts "
    "FROM lines WHERE json_valid(line)), "
    "events AS (SELECT * FROM parsed WHERE filename IS NOT NULL AND event IS NOT NULL AND ts IS NOT NULL), "
    "latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY filename ORDER BY ts DESC, "
    "CASE event WHEN 'archive' THEN 0 WHEN 'error' THEN 1 WHEN 'move_to_processing' THEN 2 ELSE 3 END) AS rn "
    "FROM events) WHERE rn = 1), "
    "facts AS (SELECT filename, max(ts) FILTER (WHERE event = 'archive') AS processed_at, "
    "count(*) AS log_events FROM events GROUP BY filename) "
)

FILE_AUDIT_SQL = _EVENTS + (
    ", loaded AS (SELECT _source_file AS filename, count(DISTINCT _line_no) AS record_count "
    "FROM vacc_raw GROUP BY _source_file) "
    "SELECT CAST(row_number() OVER (ORDER BY l.filename) AS INTEGER) AS file_id, l.filename, l.message_id, "
    "l.size AS file_size, l.checksum, TRY_CAST(l.received_at AS TIMESTAMP) AS received_at, f.processed_at, "
    "l.event AS status, CAST(coalesce(r.record_count, 0) AS INTEGER) AS record_count, "
    "CASE WHEN l.event = 'error' THEN l.error END AS error_message "
    "FROM latest l JOIN facts f USING (filename) LEFT JOIN loaded r USING (filename)"
)

UNPROCESSED_FILES_SQL = _EVENTS + (
    ", files AS (SELECT file_name, min(folder) AS folder, count(*) AS lines FROM feed_lines GROUP BY file_name) "
    "SELECT f.file_name, f.folder, f.lines, l.event AS log_status, coalesce(c.log_events, 0) AS log_events "
    "FROM files f LEFT JOIN latest l ON l.filename = f.file_name "
    "LEFT JOIN facts c ON c.filename = f.file_name "
    "WHERE f.file_name NOT IN (SELECT _source_file FROM vacc_raw WHERE _source_file IS NOT NULL)"
)

OVERDUE_FEEDS_SQL = _EVENTS + (
    ", names AS (SELECT split_part(filename, '_Vaccinations_v5_', 1) AS vaccine_type, "
    "substr(filename, strpos(filename, '_Vaccinations_v5_') + 17) AS rest, TRY_CAST(received_at AS TIMESTAMP) AS received_at "
    "FROM events WHERE contains(filename, '_Vaccinations_v5_')), "
    "arrivals AS (SELECT DISTINCT vaccine_type, split_part(rest, '_', 1) AS org_code, received_at FROM names "
    "WHERE contains(rest, '_') AND received_at IS NOT NULL), "
    "gaps AS (SELECT *, received_at + INTERVAL 240 HOUR AS overdue_since, "
    "lead(received_at) OVER (PARTITION BY vaccine_type, org_code ORDER BY received_at) AS resumed_at FROM arrivals) "
    "SELECT g.org_code, vaccine_type, received_at AS last_received_at, overdue_since, resumed_at, supplier_name "
    "FROM gaps g LEFT JOIN supplier_orgs s ON g.org_code = s.org_code "
    "WHERE (resumed_at IS NULL OR resumed_at > overdue_since) AND overdue_since < (SELECT max(received_at) FROM arrivals)"
)
