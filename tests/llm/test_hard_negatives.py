"""Hard negatives against a plain search. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from immunis.llm import hard_negatives


def _expected(rows: list[tuple], count: int = 5) -> list[tuple]:
    known = {}
    for number, label, vector in rows:
        if None not in (number, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            known[number] = min(known.get(number, (label, vector)), (label, vector))
    whole = {number: (label, [math.floor(256 * x) for x in vector]) for number, (label, vector) in known.items()}
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, own)), other) for other, (_, own) in whole.items() if len(own) == len(vector))
        same = [(score, x) for score, x in scores if whole[x][0] == label and x != anchor][:count]
        for best, positive in same:
            near = [(score, x) for score, x in scores if whole[x][0] != label and 80 * -best <= 100 * -score <= 100 * -best][:count]
            found += [(anchor, positive, place, x, -best, -score) for place, (score, x) in enumerate(near, 1)]
    return found


def test_matches_a_plain_search(spark):
    draw = random.Random(3)
    rows = [(x, draw.randrange(3), [draw.gauss(0.1, 0.2) for _ in range(70)]) for x in range(400)]
    rows += [(x + 1000, x % 3, rows[10][2]) for x in range(40)]  # many ties
    rows += [(2000 + x, 1, [float(x % 4), 1.0]) for x in range(50)]  # shorter vectors
    rows += [(3000, None, rows[0][2]), (3010, 1, None), (3020, 1, [None] * 70), (3030, 1, [math.nan] * 70), (3040, 2, [math.inf] * 70),
             (3050, 1, [0.0] * 70), (3060, 2, []), (None, 1, rows[0][2]), rows[20], (30, 0, rows[31][2]), (3070, 1, [-0.5] * 70)]
    vectors = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, label int, embedding array<double>, rank int, block string")
    for parts in ({}, {"part_rows": 60, "block_rows": 7, "codes": 2}):
        found = hard_negatives.mine_hard_negatives(vectors.repartition(4), F.col("vec_id") % 10 == 0, **parts)
        assert sorted(map(tuple, found.collect())) == sorted(_expected(rows))
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold():
    rows = np.floor(256 * np.random.default_rng(4).normal(0, 0.3, (500, 100))).astype(np.int64)
    rows[3], rows[4] = 0, rows[5]
    for codes in (1, 4):
        coded = hard_negatives.encode(rows, codes)
        for anchor in (*rows[:20], np.zeros(100, np.int64)):
            low, high = hard_negatives.Anchor(anchor, codes).bounds(*coded)
            assert ((low <= rows @ anchor) & (rows @ anchor <= high)).all()


def test_scores_beyond_64_bits():
    large = np.full((1, 4), 2**61)
    assert hard_negatives._scores(large, large[0]).tolist() == [2**63 - 1]
    assert hard_negatives._scores(large, -large[0]).tolist() == [-(2**63)]
