"""Feed lines stay where they are read, and readers publish only what they need."""

from __future__ import annotations

import os
import tempfile

from immunis import schema as S
from immunis.plans import jobs, lake
from immunis.sources import feed


def _folder() -> str:
    folder = tempfile.mkdtemp(prefix="feed-plan-")
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("|".join(f'"{f}"' for f in S.FIELD_NAMES) + "\n" + '"x"\n' * 3)
    return folder


def _joins(df) -> tuple[int, int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")


def test_lines_are_not_shuffled_to_few_headers(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        broadcast, shuffled = _joins(feed.read_feed(spark, _folder()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert broadcast >= 2 and shuffled == 0


def test_many_files_give_the_same_records_without_broadcasts(spark, monkeypatch):
    folder = _folder()
    few = feed.read_feed(spark, folder)
    monkeypatch.setattr(feed, "BROADCAST_ENTRIES", 0)
    many = feed.read_feed(spark, folder)
    assert few.count() == 6 and few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()


def test_a_preview_builds_only_its_table(spark, sf0001):
    jobs.publish_layers(spark, sf0001)
    before = {t: lake.newest_build(spark, *t) for t in lake.MODEL_TABLES}
    jobs.table_preview(spark, sf0001)
    changed = {t for t in lake.MODEL_TABLES if lake.newest_build(spark, *t) != before[t]}
    assert changed == {("marts", "fct_vaccination_events")}


def test_many_paths_are_listed_by_few_tasks(spark, tmp_path):
    paths = [str(tmp_path / f"{n}.csv") for n in range(200)]
    for path in paths:
        with open(path, "w") as fh:
            fh.write("made-up")
    spark.sparkContext.setJobGroup("many paths", "")
    spark.read.text(paths)
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("many paths") for s in tracker.getJobInfo(j).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 64 for s in stages)
