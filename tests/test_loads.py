"""Loads that fail or stop part-way are taken up again without losing or repeating records.

The feed files are written by the tests into fresh temporary folders; their
records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from immunis import schema as S
from immunis.plans import lake, loads
from immunis.plans.ingest import load_feed
from immunis.streaming import intake as ST
from tests.rows import VALID, raw, record

WHEN = dt.datetime(2026, 1, 1, 2)


def _feed(names: dict[str, list[str]]) -> str:
    folder = tempfile.mkdtemp(prefix="loads-")
    for name, ids in names.items():
        rows = [list(S.FIELD_NAMES)] + [[dict(VALID, UNIQUE_ID=i)[f] for f in S.FIELD_NAMES] for i in ids]
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join("|".join(f'"{v}"' for v in row) + "\r\n" for row in rows))
    return folder


def _ids(spark, table) -> list[tuple]:
    return sorted((r._source_file, r.UNIQUE_ID) for r in lake.read_table(spark, *table).collect())


def _report(df) -> dict:
    return {r.file_name: (r.records, r.status) for r in df.collect()}


def test_a_failed_first_load_does_not_block_the_next(spark, monkeypatch):
    table = ("staging", "raw_first_load_fails")
    folder = _feed({"a.csv": ["E1", "E2"]})

    def failing(df, *where):
        raise OSError("made-up write error")

    monkeypatch.setattr(lake, "append_table", failing)
    with pytest.raises(OSError):
        load_feed(spark, folder, WHEN, table)
    monkeypatch.undo()
    assert _report(load_feed(spark, folder, WHEN + dt.timedelta(days=1), table)) == {"a.csv": (2, "loaded")}
    assert _ids(spark, table) == [("a.csv", "E1"), ("a.csv", "E2")]


def test_a_failed_build_is_not_taken_for_a_table(spark, monkeypatch):
    table = ("staging", "raw_failed_build")
    rows = raw(spark, [record()])
    broken = rows.selectExpr("*", "raise_error('made-up') AS x")
    with pytest.raises(Exception, match="made-up"):
        lake.append_table(broken, *table)
    lake.append_table(rows, *table)
    assert lake.read_table(spark, *table).count() == 1


def test_a_load_stopped_after_some_rows_is_completed(spark, monkeypatch):
    table = ("staging", "raw_stopped_load")
    folder = _feed({"a.csv": ["E1", "E2", "E3"], "b.csv": ["E4"]})
    whole = lake.append_table

    def partly(df, *where):  # only some lines reach the table before the load stops
        whole(df.where("_line_no = 3"), *where)
        raise OSError("made-up stop")

    monkeypatch.setattr(lake, "append_table", partly)
    with pytest.raises(OSError):
        load_feed(spark, folder, WHEN, table)
    monkeypatch.undo()
    assert [r.interrupted for r in loads.loaded_files(spark, table).collect()] == [[WHEN], [WHEN]]
    report = _report(load_feed(spark, folder, WHEN + dt.timedelta(hours=1), table))
    assert report == {"a.csv": (3, "loaded"), "b.csv": (1, "loaded")}
    assert _ids(spark, table) == [("a.csv", "E1"), ("a.csv", "E2"), ("a.csv", "E3"), ("b.csv", "E4")]
    assert _report(load_feed(spark, folder, WHEN, table)) == {"a.csv": (0, "already_loaded"), "b.csv": (0, "already_loaded")}


def test_rows_that_came_by_other_ways_count_as_loaded(spark):
    table = ("staging", "raw_found_rows")
    lake.replace_table(raw(spark, [record(source="a.csv"), record(3, source="a.csv")]), *table)
    folder = _feed({"a.csv": ["E1"], "b.csv": ["E2"]})
    assert _report(load_feed(spark, folder, WHEN, table)) == {"a.csv": (0, "already_loaded"), "b.csv": (1, "loaded")}
    held = {r.file_name: (r.records, r.interrupted) for r in loads.loaded_files(spark, table).collect()}
    assert held == {"a.csv": (2, []), "b.csv": (1, [])}
    lake.replace_table(raw(spark, []), *table)  # a new table starts a new record
    assert _report(load_feed(spark, folder, WHEN, table)) == {"a.csv": (1, "loaded"), "b.csv": (1, "loaded")}


def test_a_file_that_cannot_be_archived_is_reported(spark):
    table, audit = ("staging", "raw_unmoved"), ("reference", "unmoved_events")
    inbox, archive = _feed({"a.csv": ["E1"], "b.csv": ["E2"]}), tempfile.mkdtemp(prefix="archived-")
    with open(os.path.join(archive, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("an earlier file of the same name, made up for the test")
    handler = ST.audit_and_archive(archive, table, audit)
    paths = [os.path.join(inbox, n) for n in ("a.csv", "b.csv")]
    handler(spark, paths, WHEN)
    events = {r.filename: r for r in lake.read_table(spark, *audit).collect()}
    assert events["a.csv"].event == "error" and "exists already" in events["a.csv"].error
    assert events["b.csv"].event == "archive" and events["b.csv"].error is None
    assert "a.csv" in os.listdir(inbox)
    assert _ids(spark, table) == [("a.csv", "E1"), ("b.csv", "E2")]


def test_a_batch_that_stopped_before_its_outcomes_were_recorded(spark, monkeypatch):
    table, audit = ("staging", "raw_unrecorded"), ("reference", "unrecorded_events")
    inbox, archive = _feed({"a.csv": ["E1"]}), tempfile.mkdtemp(prefix="archived-")
    handler = ST.audit_and_archive(archive, table, audit)
    whole = lake.append_table

    def failing(df, *where):
        if where == audit:
            raise OSError("made-up stop")
        whole(df, *where)

    monkeypatch.setattr(lake, "append_table", failing)
    with pytest.raises(OSError):
        handler(spark, [os.path.join(inbox, "a.csv")], WHEN)
    monkeypatch.undo()
    handler(spark, [os.path.join(inbox, "a.csv")], WHEN)
    assert [(r.filename, r.event, r["size"] > 0) for r in lake.read_table(spark, *audit).collect()] == [
        ("a.csv", "archive", True)]
    assert _ids(spark, table) == [("a.csv", "E1")]
