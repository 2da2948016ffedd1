"""Streaming intake of arriving feed files with Structured Streaming.

The file source watches a folder and records, in its checkpoint, every file
it has handed to a micro-batch, so a restart never hands a file over twice.
Each micro-batch learns which files arrived (only their paths reach the
driver) and loads them with the batch reader. ``foreachBatch`` may replay a
batch after a failure, so every step is idempotent per file: files already
loaded, audited or counted are skipped.

Modes: ``once=True`` drains what is present and stops (``availableNow``);
otherwise the query polls (default every 2 seconds) and is returned running.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunis import schema as S
from immunis.functions.time import wallclock
from immunis.operators import marts as M
from immunis.operators import records as R
from immunis.plans import incremental, lake, loads
from immunis.plans.ingest import load_feed
from immunis.plans.session import apply_recommended
from immunis.sources import feed

#: Bytes of files that one micro-batch takes, so that a backlog is worked off in steps. A batch costs
#: some seconds and a look at the stored tables, however little it loads, so many small files share one.
BYTES_PER_BATCH = 4 * 1024**3

#: Calls to the file system that wait for an answer at the same time.
FILE_CALLS = 16

BatchHandler = Callable[[SparkSession, list[str], dt.datetime], None]

AUDIT_TABLE = ("reference", "file_events")
COUNTS_TABLE = ("reference", "validation_counts_by_file")
SITE_DAY_TABLE = ("marts", "site_day_summary")


def arrivals(spark: SparkSession, inbox: str, glob: str = "*.csv",
             max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of arriving file paths; file contents are not read here.

    A micro-batch is limited by the size of its files, or by their number if that is given.
    """
    limit = (("maxBytesPerTrigger", BYTES_PER_BATCH) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", glob)
        .option(*limit)
    )
    return reader.load(inbox).select("path")


def run_stream(spark: SparkSession, inbox: str, checkpoint: str, handler: BatchHandler,
               once: bool = True, poll: str = "2 seconds", glob: str = "*.csv",
               max_files_per_trigger: int | None = None):
    """Run ``handler(spark, paths, taken_at)`` for every micro-batch of arrivals.

    The recommended runtime settings are applied to the session first.
    """
    apply_recommended(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in df.select("path").distinct().collect())
        if paths:
            handler(spark, paths, dt.datetime.now().replace(microsecond=0))

    writer = (
        arrivals(spark, inbox, glob, max_files_per_trigger)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
    )
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=poll).start()


def append_to_raw(raw_table: tuple[str, str] = lake.RAW_TABLE) -> BatchHandler:
    """Batch handler appending the files to the raw table (files already there are skipped)."""

    def handle(spark: SparkSession, paths: list[str], taken_at: dt.datetime) -> None:
        load_feed(spark, paths, taken_at, raw_table).count()

    return handle


def intake(spark: SparkSession, inbox: str, checkpoint: str,
           raw_table: tuple[str, str] = lake.RAW_TABLE, once: bool = True,
           poll: str = "2 seconds", glob: str = "*.csv"):
    """Take each arriving feed file exactly once into the raw table."""
    return run_stream(spark, inbox, checkpoint, append_to_raw(raw_table), once, poll, glob)


def _new_names(spark: SparkSession, paths: list[str], table: tuple[str, str], column: str) -> list[str]:
    """Paths whose file name is not yet in ``table.column``."""
    if not lake.table_exists(spark, *table):
        return paths
    names = {_name(p): p for p in paths}
    wanted = spark.createDataFrame([(n,) for n in names], f"{column} string")
    seen = {r[0] for r in wanted.join(lake.read_table(spark, *table), column, "left_semi").collect()}
    return [p for n, p in names.items() if n not in seen]


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _for_each(action: Callable[[str], str | None], paths: list[str]) -> list[str | None]:
    """What ``action`` returns for each path, with several calls under way at a time."""
    with ThreadPoolExecutor(FILE_CALLS) as pool:
        return list(pool.map(action, paths))


def _places(spark: SparkSession, paths: list[str], archive_dir: str) -> list[str]:
    """Where arrived files are now: a replayed batch may find them in the archive already."""
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(path: str) -> bool:
        place = Path(path)
        return place.getFileSystem(conf).exists(place)

    def find(path: str) -> str:
        archived = f"{archive_dir.rstrip('/')}/{_name(path)}"
        return archived if not exists(path) and exists(archived) else path

    return _for_each(find, paths)


def _archive(spark: SparkSession, paths: list[str], archive_dir: str) -> dict[str, str]:
    """Move files into the archive folder; return what went wrong, by file name."""
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = Path(archive_dir)

    def move(path: str) -> str | None:
        source = Path(path)
        target = Path(folder, source.getName())
        try:
            fs = source.getFileSystem(conf)
            if fs.makeQualified(source).equals(fs.makeQualified(target)):
                return None
            if fs.exists(target):
                return f"{target} exists already; the file stays in {path}"
            if not fs.rename(source, target):
                return f"the file could not be moved from {path} to {target}"
        except Exception as err:
            return f"the file could not be moved from {path} to {target}: {err}"
        return None

    try:
        folder.getFileSystem(conf).mkdirs(folder)
    except Exception as err:
        return {_name(p): f"the file could not be moved from {p} to {archive_dir}: {err}" for p in paths}
    return {_name(p): problem for p, problem in zip(paths, _for_each(move, paths)) if problem}


COUNTS_SCHEMA = (
    "_source_file string, validation_status string, record_count long, distinct_lines long"
)

AUDIT_SCHEMA = (
    "filename string, event string, message_id string, size long, checksum string, "
    "received_at timestamp_ntz, error string"
)


def _halves(paths: list[str]) -> tuple[list[str], list[str]]:
    return paths[:len(paths) // 2], paths[len(paths) // 2:]


def _manifest(spark: SparkSession, paths: list[str], taken_at: dt.datetime) -> tuple[DataFrame, dict[str, str]]:
    """Manifest of the files, and the error of each one that cannot be read; those have no size or checksum."""
    try:
        return feed.file_manifest(spark, paths, taken_at).checkpoint(eager=True), {}
    except Exception as err:
        if len(paths) > 1:
            (one, failed), (other, more) = (_manifest(spark, half, taken_at) for half in _halves(paths))
            return one.unionByName(other), failed | more
        schema = "filename string, size long, checksum string, received_at timestamp_ntz, message_id string"
        row = (_name(paths[0]), None, None, taken_at.replace(tzinfo=None), None)
        return spark.createDataFrame([row], schema), {_name(paths[0]): f"{type(err).__name__}: {err}"}


def _load(spark: SparkSession, paths: list[str], taken_at: dt.datetime, raw_table: tuple[str, str]) -> dict[str, str]:
    """Load the files; return the error of each one that cannot be loaded."""
    try:
        load_feed(spark, paths, taken_at, raw_table).count()
        return {}
    except Exception as err:
        if len(paths) == 1:
            return {_name(paths[0]): f"{type(err).__name__}: {err}"}
        one, other = (_load(spark, half, taken_at, raw_table) for half in _halves(paths))
        return one | other


def audit_and_archive(archive_dir: str, raw_table: tuple[str, str] = lake.RAW_TABLE,
                      audit_table: tuple[str, str] = AUDIT_TABLE) -> BatchHandler:
    """Batch handler: load each file, move it to the archive, record its outcome.

    The batch is loaded in one job; if that fails, its halves are retried, down to
    single files, so a bad file is recorded as an error and the others still load. A file
    that cannot be moved is recorded as an error too; its records stay loaded.
    A batch that stopped before its outcomes were recorded is worked through
    again; files that it had moved are then read from the archive.
    """

    def handle(spark: SparkSession, paths: list[str], taken_at: dt.datetime) -> None:
        pending = _places(spark, _new_names(spark, paths, audit_table, "filename"), archive_dir)
        if not pending:
            return
        manifest, failed = _manifest(spark, pending, taken_at)
        if readable := [p for p in pending if _name(p) not in failed]:
            failed |= _load(spark, readable, taken_at, raw_table)
        failed |= _archive(spark, [p for p in pending if _name(p) not in failed], archive_dir)
        errors = spark.createDataFrame(list(failed.items()) or [], "filename string, _error string")
        events = manifest.join(errors, "filename", "left").select(
            "filename",
            F.when(F.col("_error").isNull(), F.lit("archive")).otherwise(F.lit("error")).alias("event"),
            "message_id", "size", "checksum", "received_at",
            F.col("_error").alias("error"),
        )
        lake.append_table(events, *audit_table)

    return handle


def count_validation(counts_table: tuple[str, str] = COUNTS_TABLE) -> BatchHandler:
    """Batch handler: records per file and validation status of the arriving files."""

    def handle(spark: SparkSession, paths: list[str], taken_at: dt.datetime) -> None:
        pending = _new_names(spark, paths, counts_table, "_source_file")
        if not pending:
            return
        records = feed.read_feed(spark, pending).select(
            "_source_file", wallclock(taken_at).alias("_loaded_at"), "_line_no", *S.FIELD_NAMES)
        validated = R.validate(R.parse(R.stage(records)))
        counts = validated.groupBy("_source_file", "validation_status").agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("_line_no").alias("distinct_lines"),
        )
        lake.append_table(counts, *counts_table)

    return handle


SITE_DAY_WINNERS = ("intermediate", "site_day_winners")
_DAY = "vaccination_date"


def _site_day(winners: DataFrame) -> DataFrame:
    """Site-day counts from winners that carry ``vaccination_date``."""
    return winners.groupBy(*M.SITE_DATE_GRAIN).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("nhs_number").alias("unique_patients"),
    )


def _live_by_day(raw: DataFrame) -> DataFrame:
    """Live versions with what the summary needs and what decides between versions."""
    return R.live(R.validate(R.parse(R.stage(raw)))).select(
        "unique_id", "action_flag", "vaccination_datetime", *S.LINEAGE, "nhs_number",
        *[c for c in M.SITE_DATE_GRAIN if c != _DAY], F.to_date("vaccination_datetime").alias(_DAY))


def _by_day(rows: DataFrame) -> DataFrame:
    """Few files for each day, while a day with very many rows is still written by several tasks."""
    return rows.hint("rebalance", _DAY)


def _write_days(summary: DataFrame, table: tuple[str, str]) -> None:
    """Replace the days that ``summary`` holds and leave the others."""
    spark = summary.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        columns = lake.read_table(spark, *table).columns
        _by_day(summary.select(*columns)).write.insertInto(".".join(table), overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def start_site_day_summary(raw: DataFrame, summary_table: tuple[str, str] = SITE_DAY_TABLE,
                           winners_table: tuple[str, str] = SITE_DAY_WINNERS) -> None:
    """Initial state: the winners by day, with the few columns the summary needs, and the summary."""
    winners = lake.replace_table(_by_day(R.winning(_live_by_day(raw))), *winners_table, partition_by=(_DAY,))
    lake.replace_table(_by_day(_site_day(winners)), *summary_table, partition_by=(_DAY,))


def keep_site_day_summary(raw_table: tuple[str, str] = lake.RAW_TABLE,
                          summary_table: tuple[str, str] = SITE_DAY_TABLE,
                          winners_table: tuple[str, str] = SITE_DAY_WINNERS) -> BatchHandler:
    """Batch handler: append files, merge their versions, refresh the touched days.

    A late version moves its event from its old day's group to its new one. The
    days to refresh are those of every version that ever won for an event of
    the batch; merges keep them all. So a batch that stopped after any step can
    be replayed: its rows are found by file name and load time, whether or not
    they were loaded before, and the same days are counted again from the winners.
    """

    def handle(spark: SparkSession, paths: list[str], taken_at: dt.datetime) -> None:
        load_feed(spark, paths, taken_at, raw_table).count()
        names = spark.createDataFrame([(_name(p),) for p in paths], "_source_file string").distinct()
        times = [wallclock(t) for t in loads.load_times(names, raw_table)]
        arrived = lake.read_table(spark, *raw_table).filter(F.col("_loaded_at").isin(times)).join(
            names, "_source_file", "left_semi")
        versions = _live_by_day(arrived).checkpoint(eager=True)
        incremental.add_winners(versions, winners_table)
        touched = incremental.versions(spark, winners_table).join(versions.select("unique_id"), "unique_id", "left_semi")
        days = [r[0] for r in touched.select(_DAY).distinct().collect()]
        summary = _site_day(
            incremental.current(spark, winners_table).filter(F.col(_DAY).isin(days))).checkpoint(eager=True)
        _write_days(summary, summary_table)
        for emptied in set(days) - {r[0] for r in summary.select(_DAY).distinct().collect()}:
            spark.sql(f"ALTER TABLE {lake.table_name(*summary_table)} DROP IF EXISTS "
                      f"PARTITION ({_DAY} = DATE'{emptied.isoformat()}')")

    return handle
