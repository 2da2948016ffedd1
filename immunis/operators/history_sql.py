"""DuckDB SQL stating the history reports: every state is rebuilt after every load, then compared."""

from __future__ import annotations

from immunis import schema as S
from immunis.operators.records_sql import LIVE_RECORDS_SQL

_FIELDS = ", ".join(S.FACT_FIELD_NAMES)

_DETAILS = "person_forename, person_surname, person_dob, person_gender_code, person_postcode"

_STATES = (
    f"WITH live AS MATERIALIZED ({LIVE_RECORDS_SQL}), "
    "loads AS (SELECT load_time, row_number() OVER (ORDER BY load_time) AS load_no, lead(load_time) OVER (ORDER BY load_time) AS next_at "
    "FROM (SELECT DISTINCT _loaded_at AS load_time FROM vacc_raw)), "
    "states AS (SELECT load_time, load_no, next_at, unnest(arg_max(live, (action_flag = 'update', vaccination_datetime, "
    "_loaded_at, _source_file, _line_no))) FROM loads JOIN live ON _loaded_at <= load_time "
    "GROUP BY load_time, load_no, next_at, unique_id) "
)

FACT_CHANGE_FEED_SQL = _STATES + (
    f", compared AS (SELECT *, ROW({_FIELDS}) AS now, lag(ROW({_FIELDS})) OVER w AS before, "
    "row_number() OVER w AS turn FROM states WINDOW w AS (PARTITION BY unique_id ORDER BY load_time)) "
    "SELECT unique_id AS vaccination_event_id, load_time AS changed_at, "
    f"CASE WHEN turn = 1 THEN 'added' ELSE 'changed' END AS change_type, {_FIELDS} "
    "FROM compared WHERE turn = 1 OR now IS DISTINCT FROM before"
)

PATIENT_HISTORY_SQL = _STATES + (
    ", builds AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY load_time, nhs_number "
    "ORDER BY _loaded_at DESC, _source_file DESC, _line_no DESC) = 1), "
    f"runs AS (SELECT *, load_no - row_number() OVER (PARTITION BY nhs_number, {_DETAILS} ORDER BY load_time) AS run "
    "FROM builds) "
    f"SELECT nhs_number, {_DETAILS}, min(load_time) AS valid_from, "
    "arg_max(ROW(next_at), load_time)[1] AS valid_to, "
    "arg_max(ROW(next_at), load_time)[1] IS NULL AS is_current "
    f"FROM runs GROUP BY nhs_number, {_DETAILS}, run"
)
