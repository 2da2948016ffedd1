"""Folding the transfer log: bad lines are skipped, repeats count once, ties rank."""

from __future__ import annotations

import datetime as dt
import json

from immunis.operators import audit as AU
from tests.rows import raw, record


def _line(**fields):
    return json.dumps(fields)


def test_latest_event_and_counts(spark):
    # Made-up log lines and file names for the test.
    base = {"message_id": "m1", "filename": "a.csv", "size": 10, "checksum": "c" * 64,
            "received_at": "2024-01-01T00:00:00"}
    lines = [
        _line(timestamp="2024-01-01T00:00:01.000001", event="move_to_processing", **base),
        _line(timestamp="2024-01-01T00:00:02", event="error", error="boom", **base),
        _line(timestamp="2024-01-01T00:00:02", event="error", error="boom", **base),
        _line(timestamp="2024-01-01T00:00:05", event="move_to_processing", **base),
        _line(timestamp="2024-01-01T00:00:05", event="archive", **base),
        '{"timestamp": "2024-01-01T00:00:09", "event": "archive", "filename": "a.c',
        _line(event="archive", filename="b.csv"),
        _line(timestamp="2024-01-02T00:00:00", event="error", filename="b.csv", error="late"),
    ]
    log = spark.createDataFrame([("transfer_20240101.jsonl", l) for l in lines], "log_file string, line string")
    loaded = raw(spark, [record(2, source="a.csv"), record(3, source="a.csv"), record(3, source="a.csv")])
    rows = {r.filename: r for r in AU.file_audit(log, loaded).collect()}
    assert set(rows) == {"a.csv", "b.csv"}
    a, b = rows["a.csv"], rows["b.csv"]
    assert (a.file_id, a.status, a.record_count, a.error_message) == (1, "archive", 2, None)
    assert a.processed_at == dt.datetime(2024, 1, 1, 0, 0, 5)
    assert a.received_at == dt.datetime(2024, 1, 1) and a.file_size == 10
    assert (b.file_id, b.status, b.record_count, b.error_message) == (2, "error", 0, "late")
    events = {r.filename: r.log_events for r in AU.latest_events(AU.parse_log(log)).collect()}
    assert events == {"a.csv": 4, "b.csv": 1}
