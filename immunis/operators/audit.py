"""File-transfer audit: folding the transfer event log into one row per file.

The log is JSON lines, partitioned by day. Lines that do not parse, or lack
a file name, event or timestamp, are skipped without failing the job; a line
written twice counts once. Each file's latest event gives its status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunis.operators.keys import with_dense_id

LOG_SCHEMA = (
    "timestamp string, event string, message_id string, filename string, size long, "
    "checksum string, received_at string, error string"
)

# Tie-break when two events of a file share a timestamp: archive wins, then
# error, then move_to_processing.
EVENT_RANK = {"archive": 0, "error": 1, "move_to_processing": 2}


def parse_log(log: DataFrame) -> DataFrame:
    """Distinct log lines parsed to events; unparseable or incomplete lines dropped."""
    parsed = (
        log.select("line").distinct()
        .select(F.from_json("line", LOG_SCHEMA, {"mode": "PERMISSIVE"}).alias("e"))
        .select("e.*")
        .withColumn("ts", F.col("timestamp").try_cast("timestamp_ntz"))
    )
    return parsed.filter(
        F.col("filename").isNotNull() & F.col("event").isNotNull() & F.col("ts").isNotNull()
    )


def _event_rank() -> F.Column:
    expr = F.lit(len(EVENT_RANK))
    for event, rank in sorted(EVENT_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(F.col("event") == event, F.lit(rank)).otherwise(expr)
    return expr


def latest_events(events: DataFrame) -> DataFrame:
    """Each file's latest event, with its last archive time and event count.

    One grouped aggregation: the latest event is the maximum by (timestamp,
    event precedence), and the same pass takes the last archive time and
    counts the events.
    """
    latest = F.struct("event", "message_id", "size", "checksum", "received_at", "error")
    order = F.struct(F.col("ts"), (-_event_rank()).alias("precedence"))
    return (
        events.groupBy("filename")
        .agg(
            F.max_by(latest, order).alias("_latest"),
            F.max(F.when(F.col("event") == "archive", F.col("ts"))).alias("processed_at"),
            F.count(F.lit(1)).alias("log_events"),
        )
        .select("filename", "_latest.*", "processed_at", "log_events")
    )


def file_audit(log: DataFrame, raw: DataFrame) -> DataFrame:
    """One audit row per file: latest status, size, checksum and records loaded.

    ``record_count`` is the number of distinct line numbers loaded from the
    file; ``file_id`` numbers files 1..N by name without a one-task window.
    """
    loaded = raw.groupBy(F.col("_source_file").alias("filename")).agg(
        F.count_distinct("_line_no").alias("record_count"))
    rows = latest_events(parse_log(log)).join(loaded, "filename", "left").select(
        "filename",
        "message_id",
        F.col("size").alias("file_size"),
        "checksum",
        F.col("received_at").try_cast("timestamp_ntz").alias("received_at"),
        "processed_at",
        F.col("event").alias("status"),
        F.coalesce("record_count", F.lit(0)).cast("int").alias("record_count"),
        F.when(F.col("event") == "error", F.col("error")).alias("error_message"),
    )
    numbered = with_dense_id(rows, [F.col("filename").asc()], "file_id")
    return numbered.withColumn("file_id", F.col("file_id").cast("int"))


def unprocessed_files(feed_lines: DataFrame, log: DataFrame, raw: DataFrame) -> DataFrame:
    """Received or waiting files not yet in the raw table, with their log status."""
    files = feed_lines.groupBy("file_name").agg(
        F.min("folder").alias("folder"), F.count(F.lit(1)).alias("lines"))
    loaded = raw.select(F.col("_source_file").alias("file_name")).distinct()
    status = latest_events(parse_log(log)).select(
        F.col("filename").alias("file_name"),
        F.col("event").alias("log_status"),
        "log_events",
    )
    return (
        files.join(loaded, "file_name", "left_anti")
        .join(status, "file_name", "left")
        .select(
            "file_name", "folder", "lines", "log_status",
            F.coalesce("log_events", F.lit(0)).cast("bigint").alias("log_events"),
        )
    )
