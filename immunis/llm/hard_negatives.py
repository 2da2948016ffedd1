"""Hard negatives for contrastive training: near rows of another label.

An anchor's positives are its nearest rows of the same label. Its hard negatives for
a positive are the nearest rows of other labels that come close to the positive, but
not beyond it. Nearness is the inner product of integer vectors, so results are exact.

Most rows are ruled out without their vectors. Each vector is rotated and kept as one
sign bit for each dimension, with its alignment: how far it reaches along its own
code. What the code leaves over is rotated and coded again, a few times, and the
length of the last rest is kept. An anchor's inner product with a code comes from
counting bits, and the Cauchy-Schwarz inequality bounds what the rest can add. So each
row gets an interval that surely holds its score, and only rows whose intervals reach
into the results are scored.

Rows and anchors are dealt into parts of bounded size that meet in one task each. No
vector passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunis.plans.session import scratch_dir

#: Bits that an anchor's components are rounded to before bits are counted.
_PLANES = 8
_ROW = "vec_id long, label int, length int, vector array<long>, codes array<long>, alignments array<double>, rest double"
_SCORED = "anchor_id long, positive_id long, vec_id long, score long"
_LONGEST = np.iinfo(np.int64)


def _rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))[0]


def _padded(vectors: np.ndarray) -> np.ndarray:
    """The vectors with zeros added, so that their sign bits fill whole 64-bit numbers."""
    return np.pad(vectors.astype(np.float64), ((0, 0), (0, max(64, -(-vectors.shape[1] // 64) * 64) - vectors.shape[1])))


def _bits(flags: np.ndarray) -> np.ndarray:
    """64 flags in each number, along the last axis."""
    return np.packbits(flags, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits of each rotation, the alignment with each, and the length of what they leave over."""
    rest = _padded(vectors)
    turn = _rotation(rest.shape[1])
    bits, alignments = [], []
    for _ in range(codes):
        rest = rest @ turn
        signs = rest >= 0
        reach = np.abs(rest).sum(axis=1) / np.sqrt(rest.shape[1])
        rest = rest - np.where(signs, 1, -1) * (reach / np.sqrt(rest.shape[1]))[:, None]
        bits.append(_bits(signs))
        alignments.append(reach)
    return np.stack(bits, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


class Anchor:
    """An anchor as the bits that estimate its inner products."""

    def __init__(self, vector: np.ndarray, codes: int) -> None:
        turned = _padded(vector[None])[0]
        self.length = np.linalg.norm(turned)
        turn = _rotation(len(turned))
        self.parts = []
        for _ in range(codes):
            turned = turned @ turn
            low, step = turned.min(), max(np.ptp(turned), 1e-9) / (2**_PLANES - 1)
            levels = np.rint((turned - low) / step).astype(np.int64)
            planes = _bits((levels >> np.arange(_PLANES)[:, None] & 1).astype(bool))
            rounded = low + step * levels
            self.parts.append((low, step, planes, rounded.sum(), np.linalg.norm(turned - rounded), np.sqrt(len(turned))))

    def bounds(self, codes: np.ndarray, alignments: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each coded row can have with the anchor."""
        middle, slack = np.zeros(len(codes)), rest * self.length
        for at, (low, step, planes, total, lost, root) in enumerate(self.parts):
            own = codes[:, at]
            inside = low * np.bitwise_count(own).sum(axis=1, dtype=np.int64)
            for plane, bits in enumerate(planes):
                inside = inside + step * 2**plane * np.bitwise_count(own & bits).sum(axis=1, dtype=np.int64)
            middle += alignments[:, at] * (2 * inside - total) / root
            slack += alignments[:, at] * lost
        # A little more for the rounding of these sums themselves.
        slack += 1e-9 * self.length * (alignments.sum(axis=1) + rest) + 1e-6
        return middle - slack, middle + slack


def _scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits become the nearest 64-bit number."""
    if len(vectors) and float(np.abs(vectors).max(initial=0)) * float(np.abs(anchor).max(initial=0)) * max(len(anchor), 1) >= 2.0**62:
        exact = vectors.astype(object) @ anchor.astype(object)
        return np.array([min(max(int(x), _LONGEST.min), _LONGEST.max) for x in exact], dtype=np.int64)
    return vectors @ anchor


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1) if len(values) else np.empty((0, 0), np.int64)


class _Part:
    """The rows of one part, as arrays."""

    def __init__(self, table: pa.Table, codes: int) -> None:
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors = _matrix(table["vector"])
        self.codes = _matrix(table["codes"]).view(np.uint64).reshape(len(self.ids), codes, -1)
        self.alignments, self.rest = _matrix(table["alignments"]), table["rest"].to_numpy()


def _nearest(part: _Part, anchors: pa.Table, count: int, codes: int) -> Iterator[tuple]:
    """Each anchor's best ``count`` other rows of its label in this part."""
    for number, label, vector in zip(anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"])):
        own = np.flatnonzero((part.labels == label) & (part.ids != number))
        low, high = Anchor(vector, codes).bounds(part.codes[own], part.alignments[own], part.rest[own])
        if len(own) > count:
            own = own[high >= np.partition(low, -count)[-count]]
        scores = _scores(part.vectors[own], vector)
        for at in _best(part.ids[own], scores, count):
            yield number, None, int(part.ids[own[at]]), int(scores[at])


def _negatives(part: _Part, anchors: pa.Table, count: int, codes: int, least_percent: int) -> Iterator[tuple]:
    """For each anchor and positive, the best ``count`` rows of other labels in this part that lie in its range."""
    columns = (anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist(), _matrix(anchors["vector"]))
    for number, label, positives, vector in zip(*columns):
        own = np.flatnonzero(part.labels != label)
        low, high = Anchor(vector, codes).bounds(part.codes[own], part.alignments[own], part.rest[own])
        known = np.full(len(own), _LONGEST.min)
        scored = np.zeros(len(own), dtype=bool)
        for positive in positives:
            most = positive["score"]
            least = -(-least_percent * most // 100)  # the smallest integer that is enough
            use = np.flatnonzero((high >= least) & (low <= most))
            sure = low[use][(low[use] >= least) & (high[use] <= most)]
            if len(sure) > count:
                use = use[high[use] >= np.partition(sure, -count)[-count]]
            fresh = use[~scored[use]]
            known[fresh], scored[fresh] = _scores(part.vectors[own[fresh]], vector), True
            use = use[(known[use] >= least) & (known[use] <= most)]
            for at in use[_best(part.ids[own[use]], known[use], count)]:
                yield number, positive["vec_id"], int(part.ids[own[at]]), int(known[at])


def _meet(rows: DataFrame, anchors: DataFrame, part_rows: int, block_rows: int, find, codes: int) -> DataFrame:
    """``find`` for every part of the rows and every block of the anchors, by length of vector."""
    parts = -(-max(rows.count(), 1) // part_rows)
    blocks = -(-max(anchors.count(), 1) // block_rows)

    def deal(name: str, into: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(into)).cast("int")

    def everywhere(into: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(into - 1)))

    left = rows.withColumn("part", deal("vec_id", parts)).withColumn("block", everywhere(blocks))
    right = anchors.withColumn("block", deal("anchor_id", blocks)).withColumn("part", everywhere(parts))
    keys = ["length", "part", "block"]

    def both(near: pa.Table, asked: pa.Table) -> pa.Table:
        found = list(find(_Part(near, codes), asked)) if len(near) and len(asked) else []
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "positive_id", "vec_id", "score"])

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(both, _SCORED)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    codes: int = 5,
    part_rows: int = 8_192,
    block_rows: int = 4_096,
) -> DataFrame:
    """The nearest rows of other labels that come close to each of an anchor's positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the
    anchors among its rows. Components count as ``floor(scale * x)``, and a score is the
    integer inner product with the anchor. Positives are the anchor's best ``positives``
    other rows of its label. For each, the best ``negatives`` rows of other labels are
    returned whose score is from ``least_percent`` percent of the positive's score up to
    it. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id or label, and vectors
    that are null or hold null or non-finite components take no part. Vectors are
    compared with those of their own length. Where an id stands on several rows, the one
    with the least label, then the least vector counts. Scores beyond 64 bits become the
    nearest 64-bit number.
    """
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad
    clean = vectors.where(usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>").alias("exact"),
        is_anchor.alias("is_anchor"))
    single = clean.groupBy("vec_id").agg(F.min(F.struct("label", "exact", "is_anchor")).alias("row")).select("vec_id", "row.*")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["exact"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                exact = np.floor(scale * own["exact"].flatten().to_numpy().reshape(len(own), length))
                whole = np.clip(exact, -(2.0**62), 2.0**62).astype(np.int64)
                bits, alignments, rest = encode(whole, codes)
                lists = [pa.array(x.reshape(len(own), -1).tolist(), pa.list_(kind))
                         for x, kind in ((whole, pa.int64()), (bits.view(np.int64), pa.int64()), (alignments, pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [own["vec_id"], own["label"], pa.array(np.full(len(own), length, np.int32)), *lists, pa.array(rest), own["is_anchor"]],
                    ["vec_id", "label", "length", "vector", "codes", "alignments", "rest", "is_anchor"])

    folder = scratch_dir(spark, "negatives")
    single.mapInArrow(code, f"{_ROW}, is_anchor boolean").write.parquet(f"{folder}/rows")
    # Both sides are read on their own: grouping them together needs columns of different origin.
    rows = spark.read.parquet(f"{folder}/rows").drop("is_anchor")
    anchors = spark.read.parquet(f"{folder}/rows").where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "length", "vector")

    near = _meet(rows, anchors, part_rows, block_rows, lambda part, asked: _nearest(part, asked, positives, codes), codes)
    order = "ROW_NUMBER() OVER (PARTITION BY {} ORDER BY score DESC, vec_id) AS rank"
    chosen = near.selectExpr("anchor_id", "vec_id", "score", order.format("anchor_id")).where(F.col("rank") <= positives)
    chosen.write.parquet(f"{folder}/positives")
    chosen = spark.read.parquet(f"{folder}/positives")
    with_positives = anchors.join(
        chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "anchor_id")
    found = _meet(rows, with_positives, part_rows, block_rows,
                  lambda part, asked: _negatives(part, asked, negatives, codes, least_percent), codes)
    ranked = found.selectExpr("*", order.format("anchor_id, positive_id")).where(F.col("rank") <= negatives)
    scores = chosen.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return ranked.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
