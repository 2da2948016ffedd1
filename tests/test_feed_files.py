"""Reading, loading, listing, previewing and exporting feed files.

The files are written by the tests into a fresh temporary folder; their
records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

import pytest

from immunis import schema as S
from immunis.plans import lake
from immunis.plans.ingest import load_feed
from immunis.sources import feed

FIELDS = list(S.FIELD_NAMES)


def _q(values):
    return "|".join(f'"{v}"' for v in values)


def _write(folder, name, text, encoding="utf-8"):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text.encode(encoding))


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="feed-")


def _row(**changes):
    base = {f: f"{f.lower()}-v" for f in FIELDS}
    base.update(changes)
    return base


def test_binding_by_header_name(spark, folder):
    reordered = list(reversed(FIELDS))
    text = _q(reordered) + "\r\n" + _q([_row()[f] for f in reordered]) + "\r\n"
    _write(folder, "reordered.csv", text)
    unknown = FIELDS + ["EXTRA"]
    _write(folder, "unknown.csv", _q(unknown) + "\n" + _q([_row()[f] for f in FIELDS] + ["x"]) + "\n")
    missing = [f for f in FIELDS if f != "BATCH_NUMBER"]
    _write(folder, "missing.csv", "﻿" + _q(missing) + "\r\n" + _q([_row()[f] for f in missing]))
    out = {r._source_file: r for r in feed.read_feed(spark, folder).collect()}
    assert out["reordered.csv"].NHS_NUMBER == "nhs_number-v"
    assert out["reordered.csv"]._line_no == 2
    assert out["unknown.csv"].LOCATION_CODE_TYPE_URI == "location_code_type_uri-v"
    assert out["missing.csv"].BATCH_NUMBER == ""
    assert out["missing.csv"].NHS_NUMBER == "nhs_number-v"


def test_line_shapes(spark, folder):
    header = _q(FIELDS)
    short = _q(["a", "b"])
    long = _q([f"v{i}" for i in range(40)])
    unquoted = '"a"|b|"c"'
    piped = '"x|y"|"z"'
    text = "\r\n".join(["", "  ", header, short, "", long, unquoted, piped, "   ", ""])
    _write(folder, "space name+plus.csv", text)
    _write(folder, "ignored.CSV", header + "\r\n" + short)
    _write(folder, "ignored.txt", header + "\r\n" + short)
    _write(folder, "header_only.csv", header + "\r\n")
    _write(folder, "blank.csv", "\r\n\r\n  \r\n")
    rows = feed.read_feed(spark, folder).orderBy("_line_no").collect()
    assert {r._source_file for r in rows} == {"space name+plus.csv"}
    by_line = {r._line_no: r for r in rows}
    assert sorted(by_line) == [4, 6, 7, 8]
    assert (by_line[4].NHS_NUMBER, by_line[4].PERSON_FORENAME, by_line[4].PERSON_SURNAME) == ("a", "b", "")
    assert by_line[6].LOCATION_CODE_TYPE_URI == "v33"
    assert (by_line[7].NHS_NUMBER, by_line[7].PERSON_FORENAME) == ("a", "c")
    assert (by_line[8].NHS_NUMBER, by_line[8].PERSON_FORENAME) == ("x|y", "z")


def test_line_numbers_across_splits(spark, folder):
    header = _q(FIELDS)
    lines = [header] + [_q([str(i)] + ["v"] * 33) if i % 7 else "" for i in range(1, 3000)]
    _write(folder, "big.csv", "\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = feed.read_feed(spark, folder).select("_line_no", "NHS_NUMBER").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert {(r._line_no, r.NHS_NUMBER) for r in rows} == {
        (i + 1, str(i)) for i in range(1, 3000) if i % 7}


def test_load_skips_loaded_files_and_reports(spark, folder):
    header = _q(FIELDS)
    _write(folder, "a.csv", header + "\r\n" + _q([_row()[f] for f in FIELDS]) + "\r\n")
    _write(folder, "b.csv", header + "\r\n")
    table = ("staging", "raw_for_load_test")
    lake.replace_table(spark.createDataFrame([], S.RAW_SCHEMA), *table)
    when = dt.datetime(2024, 1, 1, 2, 0)
    first = {r.file_name: (r.records, r.status) for r in load_feed(spark, folder, when, table).collect()}
    assert first == {"a.csv": (1, "loaded"), "b.csv": (0, "no_records")}
    second = {r.file_name: (r.records, r.status)
              for r in load_feed(spark, folder, when + dt.timedelta(days=1), table).collect()}
    assert second == {"a.csv": (0, "already_loaded"), "b.csv": (0, "no_records")}
    assert lake.read_table(spark, *table).count() == 1
    load_feed(spark, folder, when + dt.timedelta(days=2), table, reload=True).collect()
    assert lake.read_table(spark, *table).count() == 2
    empty = tempfile.mkdtemp(prefix="empty-")
    assert load_feed(spark, empty, when, table).count() == 0
    assert load_feed(spark, os.path.join(empty, "missing"), when, table).count() == 0


def test_manifest_and_inventory(spark, folder):
    header = _q(FIELDS)
    body = header + "\r\n" + _q([_row()[f] for f in FIELDS]) + "\r\n\r\n"
    _write(folder, "Flu_one.csv", body)
    _write(folder, "Flu_copy.csv", body)
    _write(folder, "zero.csv", "")
    _write(folder, "notes.txt", "x")
    received = dt.datetime(2024, 1, 2, 3, 4, 5)
    manifest = {r.filename: r for r in feed.file_manifest(spark, folder, received).collect()}
    digest = hashlib.sha256(body.encode()).hexdigest()
    assert manifest["Flu_one.csv"].checksum == manifest["Flu_copy.csv"].checksum == digest
    assert manifest["zero.csv"].size == 0
    assert manifest["zero.csv"].checksum == hashlib.sha256(b"").hexdigest()
    assert manifest["notes.txt"].size == 1
    expected_id = hashlib.sha256(b"Flu_one.csv2024-01-02T03:04:05").hexdigest()[:16]
    assert manifest["Flu_one.csv"].message_id == expected_id
    inventory = {r.filename: r for r in feed.file_inventory(spark, {"archive": folder}).collect()}
    assert set(inventory) == {"Flu_one.csv", "Flu_copy.csv", "zero.csv"}
    assert inventory["Flu_one.csv"].rows == 2 and inventory["Flu_one.csv"].vaccine_type == "Flu"
    assert inventory["zero.csv"].rows == 0 and inventory["zero.csv"].size == 0


def test_preview(spark, folder):
    header = _q(FIELDS)
    lines = [header] + [_q([str(i)] + ["v"] * 33) for i in range(1, 61)]
    _write(folder, "b.csv", "\r\n".join(lines))
    _write(folder, "a.csv", "\r\n".join(lines[:3]))
    inbox = tempfile.mkdtemp(prefix="inbox-")
    default = feed.preview_feed(spark, {"inbox": inbox, "archive": folder}).collect()
    assert {r.file_name for r in default} == {"a.csv"}
    assert len(default) == 2 * 10 and {r.total_rows for r in default} == {2}
    named = feed.preview_feed(spark, {"inbox": inbox, "archive": folder}, file="b.csv").collect()
    assert len(named) == 50 * 34 and {r.total_rows for r in named} == {60}
    first = {r.column_name: r.value for r in named if r.row_number == 1}
    assert first["NHS_NUMBER"] == "1"
    with pytest.raises(FileNotFoundError):
        feed.preview_feed(spark, {"inbox": inbox, "archive": folder}, file="nope.csv")


def test_large_files_are_hashed_without_being_held_whole(spark, folder):
    bodies = {
        "ended.csv": b"a|b\r\n" + b"1|2\r\n" * 5000,
        "open.csv": b"x\n" * 5000 + b"last",
        "marked +1.csv": b"\xef\xbb\xbfa\n\n\n" + b"\xff\xfe|\n" * 5000,
        "marked_open.csv": b"\xef\xbb\xbf" + b"y\n" * 5000 + b"z",
        "small.csv": b"s",
        "none.csv": b"",
    }
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = feed.file_manifest(spark, folder, dt.datetime(2024, 1, 1), whole_file_bytes=1000).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert {r.filename: (r.size, r.checksum) for r in rows} == {
        name: (len(body), hashlib.sha256(body).hexdigest()) for name, body in bodies.items()}
