"""Loading feed files into the raw table, and the daily load-and-publish cycle.

A load reads every ``.csv`` file of a folder, skips files that the record of
loaded files names (unless ``reload``), and appends the rest in one distributed
write. A load that was stopped can simply be run again: lines that it had
appended are left out, and a failed first load leaves an empty table.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunis import schema as S
from immunis.functions.time import wallclock
from immunis.plans import lake, loads
from immunis.plans.publish import build_models, published_counts
from immunis.plans.session import apply_recommended, require_checkpoint_dir
from immunis.sources import feed

LOADED, NO_RECORDS, ALREADY_LOADED = "loaded", "no_records", "already_loaded"

log = logging.getLogger(__name__)


def _as_raw(records: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    return records.select(
        "_source_file", wallclock(loaded_at).alias("_loaded_at"), "_line_no", *S.FIELD_NAMES
    )


def _files(spark: SparkSession, source: str | list[str], glob: str) -> DataFrame:
    """Names of the files a load considers, one row each."""
    if isinstance(source, list):
        return spark.createDataFrame(
            [(p.rstrip("/").rsplit("/", 1)[-1],) for p in source], "file_name string").distinct()
    return feed.list_files(spark, source, glob).select("file_name").distinct()


def load_feed(spark: SparkSession, source: str | list[str], loaded_at: dt.datetime,
              raw_table: tuple[str, str] = lake.RAW_TABLE, reload: bool = False,
              glob: str = "*.csv") -> DataFrame:
    """Append new feed files to the raw table; report per file.

    ``source`` is a folder or a list of file paths. Returns one row per matching file: ``file_name``, ``records`` appended and
    ``status`` (``loaded``, ``no_records`` or ``already_loaded``). An empty or
    missing folder loads nothing.
    """
    require_checkpoint_dir(spark)
    layer, table = raw_table
    files = _files(spark, source, glob)
    nothing = spark.createDataFrame([], "file_name string, records long")
    known, stopped = nothing.select("file_name"), None
    if lake.register_existing(spark, layer, table) and not reload:
        held = loads.loaded_files(spark, raw_table).join(files, "file_name", "left_semi").checkpoint(eager=True)
        known = held.filter(F.size("interrupted") == 0).select("file_name")
        stopped = held.filter(F.size("interrupted") > 0)
    new_files = files.join(known, "file_name", "left_anti")
    if new_files.isEmpty():
        appended_counts = nothing
    else:
        appended_counts = (
            feed.record_counts(spark, source, glob).join(new_files, "file_name", "left_semi")
            .filter("records > 0").checkpoint(eager=True)
        )
        rows = _as_raw(feed.read_feed(spark, source, glob).join(
            new_files.withColumnRenamed("file_name", "_source_file"), "_source_file", "left_semi"), loaded_at)
        if not lake.table_exists(spark, layer, table):
            lake.replace_table(spark.createDataFrame([], S.RAW_SCHEMA), layer, table)
        there = None if stopped is None else loads.rows_already_there(stopped, raw_table)
        if there is not None:
            rows = rows.join(there, ["_source_file", "_line_no"], "left_anti").select(rows.columns)
        load = loads.start(appended_counts, loaded_at, raw_table)
        lake.append_table(rows, layer, table)
        loads.finish(load, appended_counts, loaded_at, raw_table)
        log.info("appended %d records to %s.%s",
                 total_records(appended_counts).first()[0], layer, table)
    status = (
        F.when(F.col("_known").isNotNull(), F.lit(ALREADY_LOADED))
        .when(F.coalesce("records", F.lit(0)) > 0, F.lit(LOADED))
        .otherwise(F.lit(NO_RECORDS))
    )
    return (
        files.join(known.withColumn("_known", F.lit(True)), "file_name", "left")
        .join(appended_counts, "file_name", "left")
        .select(
            "file_name",
            F.when(F.col("_known").isNotNull(), F.lit(0)).otherwise(F.coalesce("records", F.lit(0)))
            .cast("bigint").alias("records"),
            status.alias("status"),
        )
    )


def total_records(report: DataFrame) -> DataFrame:
    """Total records appended by one load, from its per-file report."""
    return report.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"))


def ingest_and_publish(spark: SparkSession, folder: str, loaded_at: dt.datetime,
                       as_of: dt.datetime, raw_table: tuple[str, str] = lake.RAW_TABLE) -> DataFrame:
    """Load new archive files, then refresh every published table.

    A failing stage is reported as a row with ``row_count`` NULL and the
    stage name in ``table_name``, and later stages still run on what exists.
    Returns one row per published table with its count after the load.
    """
    apply_recommended(spark)
    failures = []
    try:
        load_feed(spark, folder, loaded_at, raw_table).count()
    except Exception as err:
        failures.append(("load", type(err).__name__))
    try:
        build_models(lake.read_table(spark, *raw_table), as_of)
    except Exception as err:
        failures.append(("publish", type(err).__name__))
    counts = published_counts(spark) if all(
        lake.table_exists(spark, layer, name) for layer, name in lake.MODEL_TABLES
    ) else spark.createDataFrame([], "layer string, table_name string, row_count long")
    if failures:
        failed = spark.createDataFrame(
            [("failed:" + stage, err, None) for stage, err in failures],
            "layer string, table_name string, row_count long",
        )
        counts = reduce(lambda a, b: a.unionByName(b), [counts, failed])
    return counts


def load_report(spark: SparkSession, source: str | list[str],
                raw_table: tuple[str, str] = lake.RAW_TABLE, glob: str = "*.csv") -> DataFrame:
    """Records held in the raw table for each feed file of a folder, and the total.

    A file with no records in the raw table is reported as ``skipped``.
    ``total_records`` (the sum over the listed files) repeats on every row.
    """
    files = _files(spark, source, glob)
    counts = (
        lake.read_table(spark, *raw_table)
        .groupBy(F.col("_source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("records"))
        .join(files, "file_name", "left_semi")
        .checkpoint(eager=True)
    )
    total = counts.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    return files.join(counts, "file_name", "left").select(
        "file_name",
        records.alias("records"),
        F.when(records > 0, F.lit(LOADED)).otherwise(F.lit("skipped")).alias("status"),
        F.lit(total).cast("bigint").alias("total_records"),
    )
