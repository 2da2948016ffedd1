"""History reports on events that change number, details and order often.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from immunis.operators import history as H
from immunis.operators import history_sql
from immunis.operators import records as R
from tests.compare import assert_same
from tests.rows import LOADED, raw, record


def _corrected_events(seed: int) -> list[tuple]:
    """Events that are often moved between a few NHS numbers, over many loads."""
    draw = random.Random(seed)
    rows = []
    for line in range(300):
        load = draw.randrange(20)
        rows.append(record(
            line=line, source=f"Flu_Vaccinations_v5_Z1A2B_{load}.csv", loaded_at=LOADED + dt.timedelta(days=load),
            UNIQUE_ID=f"E{draw.randrange(25)}", NHS_NUMBER=draw.choice(["0000000000", "9434765919", "9434765870"]),
            PERSON_FORENAME=draw.choice(["Ada", "Bo"]), ACTION_FLAG=draw.choice(["new", "update", "update", "delete"]),
            DATE_AND_TIME=f"202403{1 + draw.randrange(2) * load // 4:02d}T10000000",
        ))
    return rows + rows[:20]


@pytest.mark.parametrize("seed", [1, 2])
def test_histories_equal_a_rebuild_after_every_load(spark, tmp_path, seed):
    rows = raw(spark, _corrected_events(seed))
    rows.coalesce(1).write.parquet(str(tmp_path / "vacc_raw"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW vacc_raw AS SELECT * FROM read_parquet('{tmp_path}/vacc_raw/*.parquet')")
    validated = R.validate(R.parse(R.stage(rows)))
    assert H._stays(validated).filter("_left IS NOT NULL").count() > 20
    assert assert_same(H.dim_patient_history(validated), con, history_sql.PATIENT_HISTORY_SQL) > 5
    assert assert_same(H.fact_change_feed(validated), con, history_sql.FACT_CHANGE_FEED_SQL) > 25


def test_histories_of_no_records_are_empty(spark):
    validated = R.validate(R.parse(R.stage(raw(spark, []))))
    assert H.dim_patient_history(validated).isEmpty()
    assert H.fact_change_feed(validated).isEmpty()
