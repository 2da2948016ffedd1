"""Ready-to-run jobs over a data folder, one for each operator.

Each takes the session and a folder that holds ``documents.parquet`` and, where
needed, ``benchmark.parquet``, ``labels.parquet`` or ``embeddings.parquet``, and
returns a DataFrame over the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunis.llm import (
    alignment, decontaminate, hard_negatives, mixture, near_duplicates, neighbours, quality, repeats, secrets, shards, tokens, toxicity,
)
from immunis.llm.labelled import fold, labelled_sample

#: Labelled documents that each classifier is fitted on at most, and the characters they have together at most.
TOXICITY_ROWS, TOXICITY_CHARS = 6_000, 24_000_000
QUALITY_ROWS, QUALITY_CHARS = 3_000, 12_000_000
#: Scores from which a document counts as toxic, and as good.
TOXIC, GOOD = 0.7, 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document once passages of 50 words that earlier documents have are taken out."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), with_text=False)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates each document belongs to, and which one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words lie in them."""
    found = decontaminate.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.count_tokens(_table(spark, folder, "documents"), vocabulary)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and where; a third of the labels is held out to test with."""
    documents = _table(spark, folder, "documents")
    sample = labelled_sample(
        documents, _table(spark, folder, "labels"), "toxic", fold(3) != 1, most_rows=TOXICITY_ROWS, most_chars=TOXICITY_CHARS
    )
    scored = toxicity.score_toxicity(documents, toxicity.SentenceModel.fit(*sample))
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences"
    )


def quality_model(spark: SparkSession, documents: DataFrame, folder: str) -> quality.ByteNetwork:
    """The quality network, fitted on labelled documents outside the held-out fifth."""
    labels = _table(spark, folder, "labels")
    sample = labelled_sample(documents, labels, "quality", fold(5) != 0, most_rows=QUALITY_ROWS, most_chars=QUALITY_CHARS)
    return quality.ByteNetwork.fit(*sample)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out to test with."""
    documents = _table(spark, folder, "documents")
    scored = quality.score_quality(documents, quality_model(spark, documents, folder))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document among 40 shards, and its shard among 41."""
    return shards.assign_shards(_table(spark, folder, "documents"), 40)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The schedule that mixes sources by temperature: each document as often as it is taken."""
    documents = _table(spark, folder, "documents")
    return mixture.mix_sources(documents).select("doc_id", "source", "mix_pass", "mix_block")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: how many of each kind patterns find, and all spans, those found by format included."""
    documents = _table(spark, folder, "documents")
    scanned = secrets.scan_secrets(documents, secrets.Formats.fit(secrets.labelled_credentials(documents)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda x: x["score"].isNull())
    return scanned.select("doc_id", *map(number, secrets.KINDS), F.sha2(listed(known), 256).alias("base_sha256"),
                          listed(F.col("spans")).alias("spans"))


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector counts under the next of the ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies in the folder that TOKENIZER_DIR names lie on each other in each document."""
    vocabulary, model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokens(_table(spark, folder, "documents"), vocabulary, model)
