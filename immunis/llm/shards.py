"""Consistent sharding of rows by a stable key.

A key's shard follows from the key and the number of shards alone, by jump
consistent hashing: starting at shard 0, the key jumps ahead to ever higher shards,
each jump drawn from a random stream that belongs to the key, until a jump would
leave the range. No table of shards is kept, and when shards are appended a row
either stays where it is or moves to a new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces in which the rows of one shard are numbered, each by a task of its own.
PIECES = 512


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, that ``key`` belongs to.

    Null is a key like any other. With one more shard, a key keeps its shard or gets the new one.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.floor((at + 1) / draw)
        return F.when(ahead < shards, ahead).otherwise(at)

    # A jump that would leave the range is drawn alike ever after, so further steps change nothing.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), jump).cast("int")


def assign_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Every document's shard, its place in the shard, and its shard once one more is appended.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for the record),
    ``text_crc32``, ``law``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``. A null text counts as empty. Rows that repeat a ``doc_id`` share
    its shard and get places of their own. Other columns are not read.

    Places are numbered in pieces of a shard, and small per-piece totals shift them,
    so no task sees a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    ).select(
        "*",
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.expr(f"CAST(pmod(hash(doc_id, size, text_crc32), {PIECES}) AS INT)").alias("piece"),
    )
    before = "SUM(n) OVER (PARTITION BY shard ORDER BY piece) - n AS before"
    totals = rows.groupBy("shard", "piece").agg(F.count("*").alias("n")).selectExpr("shard", "piece", before)
    place = "ROW_NUMBER() OVER (PARTITION BY shard, piece ORDER BY doc_id, size, text_crc32) - 1 AS place"
    # At most PIECES rows for each shard, whatever the number of documents.
    return (
        rows.selectExpr("*", place)
        .join(F.broadcast(totals), ["shard", "piece"])
        .selectExpr("doc_id", "size", "text_crc32", "law", "shard", "before + place AS slot", "grown_shard")
    )
