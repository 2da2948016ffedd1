"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """The part, from 0 on, that a document belongs to by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, chosen: Column, *, most_rows: int, most_chars: int
) -> tuple[list[str], list[int]]:
    """Texts and labels of documents for which ``chosen`` holds: ``most_rows`` and ``most_chars`` in all, at most.

    Rows are drawn by a hash of their id, so the sample is the same on every run and
    holds short and long texts as the table does. Only a text that would take more than
    a twentieth of ``most_chars`` alone is not drawn; a scorer still reads it whole.
    Null labels and null texts are not drawn either, and of repeated ids the higher label counts.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & chosen)
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(*order).limit(most_rows)
    )
    texts = documents.select("doc_id", "text").where(F.length("text") * 20 <= most_chars)
    # Both the broadcast side and what it finds hold at most most_rows rows, so one task can add up their lengths.
    found = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label").limit(most_rows)
    so_far = F.sum(F.length("text")).over(Window.orderBy(*order, "text").rowsBetween(Window.unboundedPreceding, 0))
    rows = found.withColumn("so_far", so_far).where(F.col("so_far") <= most_chars).select("doc_id", "text", "label").collect()
    rows.sort(key=lambda x: (x["doc_id"], x["text"]))
    return [x["text"] for x in rows], [int(x["label"]) for x in rows]
