"""The record of feed files loaded into a raw table.

It holds one entry when a load of a file starts and one when it ends, in a small
folder beside the raw table's files. A load learns from it which files to skip,
so the raw table itself is never scanned for file names. A file whose load was
stopped shows as started only; the next load takes it up where it broke off.

Replacing the raw table starts a new record, filled once from the table's rows.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunis.functions.time import wallclock
from immunis.plans import lake

_ENTRIES = "load string, file_name string, loaded_at timestamp_ntz, records long"

#: Loads are named by the time they start, so later names are greater; rows found in the table come before all.
_FOUND = "0"


def _folder(spark: SparkSession, raw_table: tuple[str, str]) -> str:
    parent, name = lake.location(spark, *raw_table).rstrip("/").rsplit("/", 1)
    return f"{parent}/loads-{name}"


def _add(entries: DataFrame, folder: str) -> None:
    entries.coalesce(1).write.mode("append").parquet(folder)


def _entries(spark: SparkSession, raw_table: tuple[str, str]) -> DataFrame:
    """All entries; the first call after a table was built enters the files that its rows name."""
    folder = _folder(spark, raw_table)
    if not lake.is_complete(spark, folder):
        found = (
            lake.read_table(spark, *raw_table).groupBy(F.col("_source_file").alias("file_name"))
            .agg(F.max("_loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("records"))
        )
        _add(found.select(F.lit(_FOUND).alias("load"), "file_name", "loaded_at", "records"), folder)
    return spark.read.schema(_ENTRIES).parquet(folder)


def loaded_files(spark: SparkSession, raw_table: tuple[str, str] = lake.RAW_TABLE) -> DataFrame:
    """Each file that the raw table holds: ``file_name``, last ``loaded_at``, its ``records``, and ``interrupted``.

    ``interrupted`` lists the times of loads of the file that were stopped after
    the last complete one; ``records`` is NULL when no load of it was completed.
    """
    loads = _entries(spark, raw_table).groupBy("file_name", "load").agg(
        F.max("loaded_at").alias("loaded_at"), F.max("records").alias("records"))
    last = Window.partitionBy("file_name")
    done = F.max(F.when(F.col("records").isNotNull(), F.col("load"))).over(last)
    return (
        loads.withColumn("_done", done)
        .groupBy("file_name")
        .agg(F.max("loaded_at").alias("loaded_at"),
             F.max_by("records", F.when(F.col("records").isNotNull(), F.col("load"))).alias("records"),
             F.collect_set(F.when(F.col("_done").isNull() | (F.col("load") > F.col("_done")), F.col("loaded_at")))
             .alias("interrupted"))
    )


def start(files: DataFrame, loaded_at: dt.datetime, raw_table: tuple[str, str]) -> str:
    """Enter that a load of ``files`` (``file_name``) begins; return the load's name."""
    load = f"{time.time_ns():020d}"
    _add(files.select(F.lit(load).alias("load"), "file_name", wallclock(loaded_at).alias("loaded_at"),
                      F.lit(None).cast("long").alias("records")), _folder(files.sparkSession, raw_table))
    return load


def finish(load: str, files: DataFrame, loaded_at: dt.datetime, raw_table: tuple[str, str]) -> None:
    """Enter that the load has appended all ``records`` of each of ``files``."""
    _add(files.select(F.lit(load).alias("load"), "file_name", wallclock(loaded_at).alias("loaded_at"), "records"),
         _folder(files.sparkSession, raw_table))


def rows_already_there(interrupted: DataFrame, raw_table: tuple[str, str]) -> DataFrame | None:
    """Lines that stopped loads of these files had appended: ``_source_file``, ``_line_no``.

    Only rows with the times of the stopped loads are read; None without such loads.
    """
    spark = interrupted.sparkSession
    pairs = interrupted.select(F.col("file_name").alias("_source_file"), F.explode("interrupted").alias("_loaded_at"))
    times = [r[0] for r in pairs.select("_loaded_at").distinct().collect()]
    if not times:
        return None
    rows = lake.read_table(spark, *raw_table).filter(F.col("_loaded_at").isin([wallclock(t) for t in times]))
    return rows.join(pairs, ["_source_file", "_loaded_at"], "left_semi").select(
        "_source_file", "_line_no").distinct().checkpoint(eager=True)


def load_times(files: DataFrame, raw_table: tuple[str, str]) -> list[dt.datetime]:
    """When ``files`` (``_source_file``) were loaded; filtering by these times spares reading the table's other loads."""
    entries = _entries(files.sparkSession, raw_table).join(files, F.col("file_name") == files["_source_file"], "left_semi")
    return [r[0] for r in entries.select("loaded_at").distinct().collect()]
