"""The text jobs over whole tables, held against brute force, exact laws and held-out labels."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from immunis.llm import jobs
from tests.llm import brute_force


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(spark, folder, table="documents", columns=("doc_id", "text")):
    return [tuple(x) for x in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def _result(frame, *columns):
    rows = [tuple(x) for x in frame.select("doc_id", *columns).collect()]
    assert len(rows) == len({x[0] for x in rows})
    return {x[0]: x[1:] for x in rows}


def test_repeated_passages(spark, folder):
    found = _result(jobs.repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256")
    assert found == brute_force.remaining_words(_rows(spark, folder), 50)


def test_near_duplicate_groups(spark, folder):
    found = _result(jobs.near_duplicate_groups(spark, folder), "n_shingles", "component_id", "kept")
    assert found == brute_force.duplicate_groups(_rows(spark, folder))


def test_benchmark_contamination(spark, folder):
    found = _result(jobs.benchmark_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    items = [x for x in _rows(spark, folder, "benchmark", ("item_id", "text")) if x[0] is not None]
    assert found == brute_force.overlaps(_rows(spark, folder), items)


def test_token_counts(spark, folder):
    from tokenizers import Tokenizer

    found = _result(jobs.token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in _rows(spark, folder):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id] == (len((text or "").encode()), count, count > 512)


def test_shards(spark, folder):
    rows = jobs.shard_assignment(spark, folder).collect()
    texts = dict(_rows(spark, folder))
    assert sorted(x["doc_id"] for x in rows) == sorted(texts)
    places: dict[int, list[int]] = {}
    for x in rows:
        data = (texts[x["doc_id"]] or "").encode()
        assert (x["size"], x["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        assert x["grown_shard"] in (x["shard"], 40)
        places.setdefault(x["shard"], []).append(x["slot"])
    assert set(places) <= set(range(40))
    assert all(sorted(x) == list(range(len(x))) for x in places.values())


def test_vector_neighbours(spark, folder):
    vectors = {}
    for vec_id, vector in _rows(spark, folder, "embeddings", ("vec_id", "embedding")):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            vectors[vec_id] = np.array(vector, dtype=np.float64)
    found: dict[int, list] = {}
    for x in jobs.vector_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(x["query_id"], []).append((x["score"], x["vec_id"]))
        assert x["rank"] == len(found[x["query_id"]])
        assert x["score"] == pytest.approx(np.linalg.norm(vectors[x["query_id"]] - vectors[x["vec_id"]]), abs=1e-12)
    queries = [x for x in vectors if x % 100 == 0]
    assert set(found) == set(queries)
    right = 0
    for query in queries:
        distance = sorted((np.linalg.norm(vectors[query] - v), k) for k, v in vectors.items() if k != query)[:10]
        assert found[query] == sorted(found[query])
        right += len({k for _, k in distance} & {k for _, k in found[query]})
    assert right >= 0.9 * 10 * len(queries)


@pytest.mark.parametrize(("job", "label", "least"), [("toxicity_scores", "toxic", 0.95), ("quality_scores", "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scored = getattr(jobs, job)(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} IS NOT NULL")
    rows = scored.join(labels, "doc_id").select("score", "predicted", label).collect()
    assert len(rows) > 300
    assert all(0 <= x["score"] <= 1 for x in rows)
    assert np.mean([x["predicted"] == x[label] for x in rows]) >= least


def test_mixture_leaves_nothing_out(spark, folder):
    texts = dict(_rows(spark, folder))
    rows = jobs.source_mix(spark, folder).collect()
    assert {x["doc_id"] for x in rows} == set(texts)
    assert len({(x["doc_id"], x["mix_pass"]) for x in rows}) == len(rows)
