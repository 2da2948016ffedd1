"""Builds stay readable, and values at the edges of their types survive."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from immunis.functions import parsing as P
from immunis.operators.components import connected_components
from immunis.operators.keys import positions_within_groups
from immunis.operators.quality import ACCEPTED_USES, UNIQUE_USES
from immunis.plans import jobs, lake


@pytest.mark.parametrize("job", [
    "publish_layers", "check_unique", "check_accepted_values", "table_row_counts", "table_preview", "quality_suite"])
def test_result_outlives_the_next_build(spark, data_root, job):
    first = getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001"))
    jobs.publish_layers(spark, os.path.join(data_root, "odd"))
    assert first.count() >= 0


def test_newest_build_is_found_again(spark):
    lake.replace_table(spark.range(3), "staging", "numbers")
    stored = lake.replace_table(spark.range(5), "staging", "numbers")
    spark.sql("DROP TABLE staging.numbers")
    lake.append_table(spark.range(2), "staging", "numbers")
    assert lake.read_table(spark, "staging", "numbers").count() == 7
    assert stored.count() == 5


def test_suite_lists_passing_checks(spark, data_root):
    suite = jobs.quality_suite(spark, os.path.join(data_root, "sf0.001"))
    rows = {(x.check_name, x.model, x.column_name) for x in suite.collect()}
    assert {("unique", *x) for x in UNIQUE_USES} | {("accepted_values", x[0], x[1]) for x in ACCEPTED_USES} <= rows


def test_positions_count_null_groups_across_partitions(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(2000).select("id", F.lit(None).cast("string").alias("kind"))
        found = positions_within_groups(rows, ["kind"], ["id"], "id").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert all(x["_position"] == x["id"] + 1 for x in found)
    assert all(x["_previous"] == (x["id"] - 1 if x["id"] else None) for x in found)


def test_dose_number_beyond_all_types_is_null(spark):
    rows = spark.createDataFrame([("9223372036854775807.5",), ("2.5",)], "dose string")
    assert [x[0] for x in rows.select(P.lenient_int(F.col("dose"))).collect()] == [None, 3]


def test_groups_with_the_same_keys_need_no_rounds_of_their_own(spark, caplog):
    caplog.set_level("INFO")
    nodes = spark.range(60).toDF("node")
    links = nodes.where("node > 9").select("node", F.explode(F.array(F.col("node") % 5, F.col("node") % 5 + 100)).alias("key"))
    labels = {x["node"]: x["label"] for x in connected_components(nodes, links).collect()}
    assert labels == {n: n if n < 10 else 10 + n % 5 for n in range(60)}
    assert [x.args[0] for x in caplog.records if "rounds" in x.message] == [1]


def test_long_chain_settles_in_few_rounds(spark, caplog):
    caplog.set_level("INFO")
    nodes = spark.range(1001).toDF("node")
    links = spark.range(1000).select(F.col("id").alias("key"), F.explode(F.array("id", F.col("id") + 1)).alias("node"))
    assert {x["label"] for x in connected_components(nodes, links).collect()} == {0}
    rounds = next(x.args[0] for x in caplog.records if "rounds" in x.message)
    assert rounds <= 20


def test_synthetic_event_ids_are_distinct(spark, data_root):
    feed = jobs.synthetic_feed(spark, os.path.join(data_root, "sf0.01"))
    assert feed.count() == feed.select("UNIQUE_ID").distinct().count()


def test_tables_are_stored_well_compressed(spark):
    assert all(name.endswith(".zstd.parquet") for name in lake.replace_table(spark.range(3), "staging", "packed").inputFiles())
