"""From raw documents to sharded training data, in five stages.

Each stage takes the documents that the one before it kept. All but the last return
documents with their columns unchanged; the last returns their places in shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunis.llm import jobs
from immunis.llm.decontaminate import remove_contaminated
from immunis.llm.mixture import mix_sources
from immunis.llm.near_duplicates import drop_near_duplicates
from immunis.llm.quality import score_quality
from immunis.llm.shards import assign_shards
from immunis.plans.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network does not reject; rows that share an id are judged each by its own text."""
    row = F.xxhash64(docs["doc_id"], docs["text"])
    scored = score_quality(docs.select(row.alias("doc_id"), "text"), jobs.quality_model(spark, docs, sf_dir))
    rejected = scored.where(f"score < {jobs.GOOD}").select(F.col("doc_id").alias("rejected"))
    return docs.join(rejected, row == rejected["rejected"], "left_anti").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, every one at least once."""
    return mix_sources(docs).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and place of each row."""
    return assign_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
