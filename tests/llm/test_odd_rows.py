"""Every text operator on small tables with nulls, repeats, very long texts, clashing columns and no rows.

All texts, ids and vectors here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from immunis.llm import (
    decontaminate, mixture, near_duplicates, neighbours, quality, repeats, shards, tokens, toxicity, url_lists,
)
from tests.llm import brute_force

WORDS = [f"w{x}é" for x in range(400)]
PASSAGE = " ".join(random.Random(5).choices(WORDS, k=80))
LONG = " ".join(random.Random(6).choices(WORDS, k=150_000))
SCHEMA = "doc_id long, text string, source string, score double, part int, size string, value long, n_words string, tokens int"


def _rows():
    texts = [
        (1, PASSAGE), (2, f"Before {PASSAGE}\tafter"), (3, None), (4, ""), (5, " \n "), (6, "one two"), (7, "ONE  Two"),
        (8, LONG), (9, f"{LONG} {PASSAGE}"), (10, "x" * 2_000_000), (11, PASSAGE), (12, "É é <|endoftext|> it's  12 !!\n\n"),
        (12, "É é <|endoftext|> it's  12 !!\n\n"), (None, "no id"),
    ]
    return [(a, b, None if a == 4 else "one", 1.0, 1, "s", None, "n", 3) for a, b in texts]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def known():
    return [(a, b) for a, b in {x[:2] for x in _rows()} if a is not None]


def _found(frame, *columns):
    return {x["doc_id"]: tuple(x[c] for c in columns) for x in frame.collect() if x["doc_id"] is not None}


def test_repeats(documents, known):
    found = repeats.remove_repeats(documents)
    assert found.count() == 13
    assert _found(found, "n_words", "n_removed", "kept_sha256") == brute_force.remaining_words(known, 50)
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_near_duplicates(documents, known):
    found = near_duplicates.near_duplicates(documents)
    assert _found(found, "n_shingles", "component_id", "kept") == brute_force.duplicate_groups(known)
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.where("doc_id IS NULL").count() == 1
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_long_list_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    draw = random.Random(8)
    texts = []
    for doc_id in range(60):
        words = PASSAGE.split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"edit{doc_id}"
        texts.append((doc_id, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert _found(found, "n_shingles", "component_id", "kept") == brute_force.duplicate_groups(texts)


@pytest.mark.parametrize("n_words", [80, 3_000])
def test_near_copies_of_repeated_rows_and_ids(spark, n_words):
    one, other = (" ".join(random.Random(x).choices(WORDS, k=n_words)) for x in (11, 12))
    rows = [(1, one), (1, one), (2, f"{one} end"), (5, f"{one} stop"), (5, other), (5, other), (7, f"{other} end"), (8, f"{other} end")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = near_duplicates.near_duplicates(documents).collect()
    size = n_words - 4
    assert sorted(map(tuple, found)) == [
        (1, size, 1, True), (1, size, 1, True), (2, size + 1, 1, False),
        (5, size, 5, True), (5, size, 5, True), (5, size + 1, 1, False), (7, size + 1, 5, False), (8, size + 1, 5, False),
    ]
    kept = near_duplicates.drop_near_duplicates(documents)
    assert sorted(map(tuple, kept.collect())) == sorted([(1, one), (1, one), (5, other), (5, other)])


def test_benchmark_overlaps(spark, documents, known):
    items = [("b", " ".join(PASSAGE.split()[5:25])), ("a", "Two"), ("a", "Two"), ("c", None), ("d", ""), (None, PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = brute_force.overlaps(known, [x for x in items if x[0]])
    for block_bytes in (1 << 20, 1):
        found = decontaminate.benchmark_overlaps(documents, benchmark, block_bytes=block_bytes)
        assert _found(found, "n_words", "n_hit", "n_items") == {k: v[:3] for k, v in expected.items()}
    kept = decontaminate.remove_contaminated(documents, benchmark)
    assert {x["doc_id"] for x in kept.collect()} == {None, *(k for k, v in expected.items() if not v[4])}
    assert decontaminate.benchmark_overlaps(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_tokens(documents, known):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = tokens.count_tokens(documents, path)
    assert found.count() == 14
    expected = {k: (len(library.encode(v or "", add_special_tokens=False).ids),) for k, v in known if k != 10}
    assert {k: v for k, v in _found(found, "n_tokens").items() if k != 10} == expected
    assert tokens.count_tokens(documents.limit(0), path).count() == 0


def test_classifiers(documents):
    model = toxicity.SentenceModel.fit(["you fool. fine day", "fine day"] * 20, [1, 0] * 20)
    scored = toxicity.score_toxicity(documents, model).collect()
    assert len(scored) == 14 and all(0 <= x["score"] <= 1 for x in scored)
    bad = documents.limit(1).withColumn("text", F.lit("A fine day. You fool! Fine."))
    assert [x["text"] for x in toxicity.score_toxicity(bad, model, offending=0.3).first()["sentences"]] == ["You fool!"]
    network = quality.ByteNetwork.fit(["plain words here", "LOUD!! LOUD!!"] * 30, [1, 0] * 30)
    scored = quality.score_quality(documents, network).collect()
    assert len(scored) == 14 and all(0 <= x["score"] <= 1 for x in scored)
    for empty in (toxicity.SentenceModel.fit([], []), quality.ByteNetwork.fit([], [])):
        score = toxicity.score_toxicity if isinstance(empty, toxicity.SentenceModel) else quality.score_quality
        assert score(documents.limit(0), empty).count() == 0
        assert score(documents, empty).count() == 14


def test_shards(spark, documents):
    found = shards.assign_shards(documents, 3).collect()
    assert len(found) == 14
    for shard in {x["shard"] for x in found}:
        own = sorted(x["slot"] for x in found if x["shard"] == shard)
        assert own == list(range(len(own)))
    keys = spark.range(20_000).select("id", *[shards.jump_shard(F.col("id"), n).alias(f"n{n}") for n in (1, 9, 10)])
    sizes = {x["n10"]: x["count"] for x in keys.groupBy("n10").count().collect()}
    assert set(sizes) == set(range(10)) and max(sizes.values()) < 1.15 * min(sizes.values())
    assert keys.where("n1 != 0 OR (n10 != n9 AND n10 != 9)").count() == 0
    assert shards.assign_shards(documents.limit(0)).count() == 0


def test_mixture(spark, documents):
    mixed = mixture.mix_sources(documents)
    assert mixed.columns == [*documents.columns, "mix_pass", "mix_block"]
    assert mixed.where("mix_pass = 1").count() == 14
    assert mixture.mix_sources(documents.limit(0)).count() == 0
    rows = spark.range(9000).selectExpr("id AS doc_id", "IF(id < 8000, 'big', 'small') AS source", "'a b c' AS text")
    counts = {x["source"]: x["count"] for x in mixture.mix_sources(rows, most_repeats=2.0).groupBy("source").count().collect()}
    assert counts["big"] == 8000 and counts["small"] == pytest.approx(2000, rel=0.02)
    even = {x["source"]: x["count"] for x in mixture.mix_sources(rows, entropy=0.6931, tokens=12_000).groupBy("source").count().collect()}
    assert even["big"] == pytest.approx(2000, rel=0.05) and even["small"] == pytest.approx(2000, rel=0.05)


@pytest.mark.parametrize("n_words", [22, 31, 48])
def test_mixture_keeps_blocks_without_words(spark, n_words):
    rows = [(0, "big", "a " * n_words), (1, "small", "a b c"), *((x, "big", None) for x in range(2, 60))]
    mixed = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert mixed.where("mix_pass = 1").count() == len(rows)


def test_neighbours(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [None, 1.0]), (8, [1.0, 2.0, 3.0]), (3, [0.0, 2.0]), (9, []), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id IN (1, 4, 8)"), count=2)
    assert [tuple(x) for x in found.orderBy("rank").collect()] == [(1, 1, 2, 0.0), (1, 2, 3, 5**0.5)]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert neighbours.nearest_neighbours(vectors, vectors.limit(0)).count() == 0


def test_neighbours_behind_repeated_rows(spark):
    rows = [(1, [1.0, 0.0]), *[(2, [1.0, 1.0])] * 6, (3, [1.0, 1.0]), *[(4, [1.0, 2.0])] * 6, (5, [1.0, 3.0]), (6, [1.0, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 1"), count=4)
    assert [tuple(x) for x in found.orderBy("rank").collect()] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 2.0), (1, 4, 5, 3.0)]


def test_url_lists(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    changes = spark.createDataFrame(
        [("spam", "Bad.example", True, day(2)), ("spam", "bad.example", False, day(4)), ("adult", "a.bad.example", True, day(3)),
         ("spam", None, True, day(1)), ("spam", "x.example", None, day(1)), ("spam", "bad.example", True, None)],
        "list_name string, domain string, listed boolean, changed_at timestamp",
    )
    captures = spark.createDataFrame(
        [(1, "http://a.BAD.example:80/x", day(1)), (2, "http://a.bad.example/x", day(2)), (3, "https://u@a.bad.example/", day(3)),
         (4, "http://a.bad.example", day(4)), (5, None, day(3)), (6, "not a url", day(3)), (7, "http://notbad.example", day(3)),
         (8, "http://bad.example", None), (2, "http://a.bad.example/x", day(2))],
        "page_id long, url string, fetched_at timestamp",
    ).withColumn("domain", F.lit("x"))
    found = sorted((x["page_id"], x["lists"], x["blocked"]) for x in url_lists.filter_urls(captures, changes).collect())
    lists = {1: [], 2: ["spam"], 3: ["adult", "spam"], 4: ["adult"], 5: [], 6: [], 7: [], 8: []}
    assert found == [(k, lists[k], bool(lists[k])) for k in (1, 2, 2, 3, 4, 5, 6, 7, 8)]
    assert url_lists.filter_urls(captures, changes.limit(0)).where("blocked").count() == 0
