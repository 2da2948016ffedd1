"""Pipeline stages judge rows that share an id each by its own text, and keep clean ones. All texts are made up."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from immunis.llm import near_duplicates, quality

ITEM = "which of these seven rivers flows north through the old harbour town today"


def test_stages_keep_clean_rows(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="stages-")
    spark.createDataFrame([("b1", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(1, f"Asked: {ITEM}"), (1, "a clean text"), (None, ITEM), (None, "another clean text"), (2, None), (3, ""), (4, "clean too"), (4, "clean too")]
    docs = spark.createDataFrame([(*row, "s", 0) for row in rows], "doc_id long, text string, source string, n_hit int")
    kept = corpus_pipeline.keep_uncontaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(x) for x in docs.collect() if ITEM not in (x["text"] or ""))

    class Model(quality.ByteNetwork):
        def __init__(self):
            pass

    monkeypatch.setattr(corpus_pipeline.jobs, "quality_model", lambda *args: Model())
    monkeypatch.setattr(corpus_pipeline, "score_quality", lambda rows, model: rows.selectExpr("doc_id", "IF(text LIKE '%Asked%', 0.0, 1.0) AS score"))
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert sorted(map(str, good.collect())) == sorted(str(x) for x in docs.collect() if "Asked" not in (x["text"] or ""))
    assert corpus_pipeline.keep_uncontaminated(spark, docs.limit(0), folder).count() == 0


def test_mix_of_tables_with_clashing_names(spark):
    docs = spark.createDataFrame([(x, "two words", "s", x, "d") for x in range(20)], "doc_id long, text string, source string, of int, dealt string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(x) for x in mixed.collect()} == {tuple(x) for x in docs.collect()}


def test_no_link_rests_on_half_a_hash(spark):
    start = " ".join(f"a{x}" for x in range(1, 10))
    # Two different runs of these texts have hashes with equal upper halves; 5 of 7 runs are common.
    docs = spark.createDataFrame([(1, f"{start} t139840"), (2, f"{start} t62255")], "doc_id long, text string")
    assert {x["component_id"] for x in near_duplicates.near_duplicates(docs).collect()} == {1, 2}


def test_pipeline_places_documents_without_gaps(spark, sf0001):
    placed = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert documents.count() // 2 < placed.select("doc_id").distinct().count() <= documents.count()
    assert placed.join(documents, "doc_id", "left_anti").count() == 0
    shards = placed.groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert all(x["max(slot)"] == x["count(1)"] - 1 for x in shards)
