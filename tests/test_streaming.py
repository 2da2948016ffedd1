"""Streaming intake, audit and counts take each file exactly once across restarts.

The feed files are written by the test into fresh temporary folders; their
records are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from immunis import schema as S
from immunis.plans import lake
from immunis.streaming import intake as ST
from tests.rows import VALID

FIELDS = list(S.FIELD_NAMES)


def _file(folder: str, name: str, ids: list[str], action: str = "new", **changes) -> None:
    lines = ["|".join(f'"{f}"' for f in FIELDS)]
    for i in ids:
        values = dict(VALID, UNIQUE_ID=i, ACTION_FLAG=action, **changes)
        lines.append("|".join(f'"{values[f]}"' for f in FIELDS))
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")


def _waves():
    source = tempfile.mkdtemp(prefix="arrivals-")
    _file(source, "a.csv", ["E1", "E2"])
    _file(source, "b.csv", ["E3"])
    _file(source, "c.csv", ["E1"], action="update")
    _file(source, "notes.txt", ["X"])
    return source, [["a.csv", "notes.txt"], ["b.csv", "c.csv"]]


def _run(spark, handler):
    source, waves = _waves()
    work = tempfile.mkdtemp(prefix="stream-")
    inbox, checkpoint = os.path.join(work, "inbox"), os.path.join(work, "checkpoint")
    os.makedirs(inbox)
    for wave in waves:
        for name in wave:
            shutil.copyfile(os.path.join(source, name), os.path.join(inbox, name))
        ST.run_stream(spark, inbox, checkpoint, handler, once=True)
    # A third start with nothing new must not take any file again.
    ST.run_stream(spark, inbox, checkpoint, handler, once=True)
    return work, inbox


def test_intake_takes_each_file_once(spark):
    table = ("staging", "raw_stream_test")
    lake.replace_table(spark.createDataFrame([], S.RAW_SCHEMA), *table)
    _run(spark, ST.append_to_raw(table))
    rows = lake.read_table(spark, *table)
    got = sorted((r._source_file, r._line_no, r.UNIQUE_ID) for r in rows.collect())
    assert got == [("a.csv", 2, "E1"), ("a.csv", 3, "E2"), ("b.csv", 2, "E3"), ("c.csv", 2, "E1")]


def test_batch_replay_appends_nothing(spark):
    table = ("staging", "raw_replay_test")
    lake.replace_table(spark.createDataFrame([], S.RAW_SCHEMA), *table)
    source, _ = _waves()
    handler = ST.append_to_raw(table)
    paths = [os.path.join(source, n) for n in ("a.csv", "b.csv")]
    when = dt.datetime(2024, 1, 1)
    handler(spark, paths, when)
    handler(spark, paths, when + dt.timedelta(minutes=1))
    assert lake.read_table(spark, *table).count() == 3


def test_audit_records_and_archives(spark):
    table = ("staging", "raw_audit_test")
    audit = ("reference", "file_events_test")
    lake.replace_table(spark.createDataFrame([], S.RAW_SCHEMA), *table)
    archive = os.path.join(tempfile.mkdtemp(prefix="archived-"), "archive")
    work, inbox = _run(spark, ST.audit_and_archive(archive, table, audit))
    events = {r.filename: r for r in lake.read_table(spark, *audit).collect()}
    assert set(events) == {"a.csv", "b.csv", "c.csv"}
    assert {r.event for r in events.values()} == {"archive"}
    assert all(len(r.checksum) == 64 and len(r.message_id) == 16 for r in events.values())
    assert {n for n in os.listdir(archive) if not n.startswith(".")} == {"a.csv", "b.csv", "c.csv"}
    assert not [n for n in os.listdir(inbox) if n.endswith(".csv")]


def test_unreadable_file_neither_stops_the_others_nor_gets_archived(spark, monkeypatch):
    table = ("staging", "raw_unreadable_test")
    audit = ("reference", "unreadable_events_test")
    lake.replace_table(spark.createDataFrame([], S.RAW_SCHEMA), *table)
    whole = ST.feed.file_manifest

    def manifest(spark, paths, taken_at):  # stands in for a file that cannot be read
        if any(p.endswith("b.csv") for p in paths):
            raise OSError("made-up read error")
        return whole(spark, paths, taken_at)

    monkeypatch.setattr(ST.feed, "file_manifest", manifest)
    archive = os.path.join(tempfile.mkdtemp(prefix="archived-"), "archive")
    handler = ST.audit_and_archive(archive, table, audit)
    _, inbox = _run(spark, handler)
    events = {r.filename: r.event for r in lake.read_table(spark, *audit).collect()}
    assert events == {"a.csv": "archive", "b.csv": "error", "c.csv": "archive"}
    handler(spark, [os.path.join(inbox, "b.csv")], dt.datetime(2026, 5, 1))  # the batch is replayed
    assert {n for n in os.listdir(archive) if not n.startswith(".")} == {"a.csv", "c.csv"}


def test_small_files_share_a_batch_up_to_its_size(spark, monkeypatch):
    inbox = tempfile.mkdtemp(prefix="many-")
    for number in range(1100):
        with open(os.path.join(inbox, f"{number}.csv"), "w") as fh:
            fh.write("made-up")
    batches = []
    work = tempfile.mkdtemp(prefix="stream-")
    ST.run_stream(spark, inbox, os.path.join(work, "all"), lambda spark, paths, at: batches.append(len(paths)))
    assert batches == [1100]
    monkeypatch.setattr(ST, "BYTES_PER_BATCH", 7 * 600)
    batches.clear()
    ST.run_stream(spark, inbox, os.path.join(work, "some"), lambda spark, paths, at: batches.append(len(paths)))
    assert batches == [600, 500]


def test_validation_counts(spark):
    counts = ("reference", "validation_counts_test")
    _run(spark, ST.count_validation(counts))
    got = sorted((r._source_file, r.validation_status, r.record_count, r.distinct_lines)
                 for r in lake.read_table(spark, *counts).collect())
    assert got == [("a.csv", "valid", 2, 2), ("b.csv", "valid", 1, 1), ("c.csv", "valid", 1, 1)]


def test_site_day_summary_moves_late_versions(spark):
    raw_table = ("staging", "raw_live_test")
    summary = ("marts", "site_day_test")
    lake.replace_table(spark.createDataFrame([], S.RAW_SCHEMA), *raw_table)
    ST.start_site_day_summary(lake.read_table(spark, *raw_table), summary)
    source = tempfile.mkdtemp(prefix="late-")
    _file(source, "first.csv", ["E1", "E2"])
    _file(source, "late.csv", ["E1"], action="update", DATE_AND_TIME="20240305T10000000")
    work = tempfile.mkdtemp(prefix="stream-")
    inbox, checkpoint = os.path.join(work, "inbox"), os.path.join(work, "checkpoint")
    os.makedirs(inbox)
    handler = ST.keep_site_day_summary(raw_table, summary)
    for name in ("first.csv", "late.csv"):
        shutil.copyfile(os.path.join(source, name), os.path.join(inbox, name))
        ST.run_stream(spark, inbox, checkpoint, handler, once=True)
    out = {str(r.vaccination_date): r.event_count for r in lake.read_table(spark, *summary)
           .groupBy("vaccination_date").agg(F.sum("event_count").alias("event_count")).collect()}
    assert out == {"2024-03-01": 1, "2024-03-05": 1}


def test_site_day_summary_drops_a_day_left_empty(spark):
    raw_table = ("staging", "raw_empty_day_test")
    summary = ("marts", "site_day_empty_test")
    winners = ("intermediate", "site_day_winners_empty_test")
    lake.replace_table(spark.createDataFrame([], S.RAW_SCHEMA), *raw_table)
    ST.start_site_day_summary(lake.read_table(spark, *raw_table), summary, winners)
    source = tempfile.mkdtemp(prefix="moved-")
    _file(source, "first.csv", ["E9"])
    _file(source, "moved.csv", ["E9"], action="update", DATE_AND_TIME="20240307T10000000")
    work = tempfile.mkdtemp(prefix="stream-")
    inbox, checkpoint = os.path.join(work, "inbox"), os.path.join(work, "checkpoint")
    os.makedirs(inbox)
    handler = ST.keep_site_day_summary(raw_table, summary, winners)
    for name in ("first.csv", "moved.csv"):
        shutil.copyfile(os.path.join(source, name), os.path.join(inbox, name))
        ST.run_stream(spark, inbox, checkpoint, handler, once=True)
    rows = lake.read_table(spark, *summary).collect()
    assert [(str(r.vaccination_date), r.event_count) for r in rows] == [("2024-03-07", 1)]


@pytest.mark.parametrize("step", ["add_winners", "versions", "current", "_write_days"])
def test_site_day_summary_survives_a_stop_at_any_step(spark, monkeypatch, step):
    raw_table = ("staging", f"raw_stopped_{step}")
    tables = ("marts", f"site_day_stopped_{step}"), ("intermediate", f"winners_stopped_{step}")
    lake.replace_table(spark.createDataFrame([], S.RAW_SCHEMA), *raw_table)
    ST.start_site_day_summary(lake.read_table(spark, *raw_table), *tables)
    source = tempfile.mkdtemp(prefix="stopped-")
    _file(source, "first.csv", ["E1", "E2"])
    _file(source, "late.csv", ["E1", "E2"], action="update", DATE_AND_TIME="20240305T10000000")
    handler = ST.keep_site_day_summary(raw_table, *tables)
    handler(spark, [os.path.join(source, "first.csv")], dt.datetime(2024, 4, 1))
    place = ST if step == "_write_days" else ST.incremental
    with monkeypatch.context() as stopped:
        def stop(*args):  # stands in for a job that dies here
            raise RuntimeError("made-up stop")
        stopped.setattr(place, step, stop)
        with pytest.raises(RuntimeError):
            handler(spark, [os.path.join(source, "late.csv")], dt.datetime(2024, 4, 2))
    handler(spark, [os.path.join(source, "late.csv")], dt.datetime(2024, 4, 3))
    rows = lake.read_table(spark, *tables[0]).collect()
    assert [(str(r.vaccination_date), r.event_count) for r in rows] == [("2024-03-05", 2)]
