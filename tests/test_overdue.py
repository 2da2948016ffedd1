"""Silent feeds are reported in time, whatever the order of the log's lines. The log lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from immunis.plans import lake
from immunis.streaming import overdue


def _line(name: str, received: str, event: str = "archive") -> str:
    return json.dumps({"timestamp": received, "event": event, "filename": name, "received_at": received})


def test_alerts_follow_late_lines_and_survive_restarts(spark):
    folder = tempfile.mkdtemp(prefix="transfer-log-")
    suppliers = spark.createDataFrame([("A1", "Mill Surgery", None)], "org_code string, supplier_name string, region string")
    arrivals, alerts = ("reference", "arrivals_test"), ("reference", "overdue_test")

    def arrive(*lines: str) -> dict:
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{folder}/log")
        log = spark.readStream.text(f"{folder}/log").withColumnRenamed("value", "line")
        overdue.watch_feeds(log, suppliers, f"{folder}/checkpoint", arrivals_table=arrivals, overdue_table=alerts)
        return {(x["org_code"], x["last_received_at"].day): (x["resumed_at"], x["supplier_name"]) for x in lake.read_table(spark, *alerts).collect()}

    flu, other = "Flu_Vaccinations_v5_A1_x.csv", "Flu_Vaccinations_v5_B2_x.csv"
    assert arrive(_line(flu, "2026-01-01T02:00:00"), "{cut", _line("notes.txt", "2026-03-01T02:00:00"), _line(other, "2026-01-11T02:00:00")) == {}
    # One microsecond later than ten days.
    silent = arrive(_line(other, "2026-01-11T02:00:00.000001"))
    assert silent == {("A1", 1): (None, "Mill Surgery")}
    assert arrive(_line(other, "2026-01-11T02:00:00.000001"), _line(flu, "broken")) == silent
    resumed = dt.datetime(2026, 1, 20)
    assert arrive(_line(flu, "2026-01-20T00:00:00")) == {("A1", 1): (resumed, "Mill Surgery")}
    # A line that comes late shows that the feed was never silent for so long.
    assert arrive(_line(flu, "2026-01-10T12:00:00")) == {}
