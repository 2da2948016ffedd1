"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree hashes a vector to a long string of bits, one for each of its random
hyperplanes, and keeps the strings in a sorted array; vectors with a common prefix
are neighbours in it. A query descends to its longest match in every tree, and then
all trees ascend together, a bit at a time, until enough vectors share the prefix.
Those are ranked by their true distance.

Every task indexes the rows of its own input, in parts of bounded size, and answers
all queries on them; only each part's best answers are shuffled. Queries come in
blocks of bounded size, so vectors are never shuffled or collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FOUND = "query_id long, vec_id long, score double"


class PrefixForest:
    """Sorted arrays of hash strings over the rows of one part."""

    def __init__(self, vectors: np.ndarray, *, trees: int, bits: int, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.bits, self.trees = bits, trees
        self.centre = vectors.mean(axis=0)
        self.planes = draw.standard_normal((vectors.shape[1], trees * bits))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        above = (vectors - self.centre) @ self.planes > 0
        places = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return (above.reshape(len(vectors), self.trees, self.bits) @ places).T

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, the rows that share the longest prefix with at least ``enough`` matches over all trees."""
        strings = self._strings(queries)
        low = np.zeros((self.trees, len(queries)), dtype=np.int64)
        high = np.zeros_like(low)
        open_ = np.ones(len(queries), dtype=bool)
        for dropped in range(self.bits + 1):
            begin = strings[:, open_] >> dropped << dropped
            for tree in range(self.trees):
                low[tree, open_] = np.searchsorted(self.sorted[tree], begin[tree])
                high[tree, open_] = np.searchsorted(self.sorted[tree], begin[tree] + (1 << dropped))
            open_ = (high - low).sum(axis=0) < enough
            if not open_.any():
                break
        for query in range(len(queries)):
            near = [self.order[tree, low[tree, query] : high[tree, query]] for tree in range(self.trees)]
            yield np.unique(np.concatenate(near))


def _usable(vector: str) -> F.Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, by the vectors' length."""
    ids, column = batch["vec_id"].to_numpy(), batch["vector"]
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], values[offsets[rows][:, None] + np.arange(length)]


def _nearest(ids: np.ndarray, vectors: np.ndarray, queries: tuple[np.ndarray, np.ndarray], count: int, **forest) -> Iterator[tuple]:
    """Each query's best ``count`` rows of one part."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    fresh = np.ones(len(ids), dtype=bool)
    fresh[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
    # Repeated rows go first, so that they take no other row's place.
    single = fresh | np.r_[True, ids[1:] != ids[:-1]]
    ids, vectors, fresh = ids[single], vectors[single], fresh[single]
    # Of equal vectors only the first by id can be among the nearest, and one may be the query itself.
    at = np.arange(len(ids))
    use = at - np.maximum.accumulate(np.where(fresh, at, 0)) <= count
    ids, vectors = ids[use], vectors[use]
    reach = forest.pop("reach")
    index = PrefixForest(vectors, **forest)
    enough = max(int(reach * len(ids)), 3 * forest["trees"] * count)
    for query, vector, near in zip(*queries, index.candidates(queries[1], enough), strict=True):
        near = near[ids[near] != query]
        scores = np.sqrt(np.square(vectors[near] - vector).sum(axis=1))
        best = np.lexsort((ids[near], scores))[:count]
        yield np.full(len(best), query), ids[near][best], scores[best]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    count: int = 10,
    trees: int = 32,
    bits: int = 24,
    reach: float = 1.5,
    part_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """The ``count`` vectors nearest to each query by Euclidean distance, as far as the forest finds them.

    Both tables have ``vec_id`` and ``embedding``; other columns are not read. A query
    never finds the row with its own id. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the distance in double precision; ties go to the smaller
    id. ``reach`` sets how far the trees ascend: until as many matches as this share of
    a part's rows are found over all trees. More gives higher recall and more work.

    Vectors that are null, all zero, or hold null or non-finite components take no
    part, nor do rows without an id. Vectors are compared with those of their own
    length. Repeated rows are found once.
    """
    spark = vectors.sparkSession
    clean = lambda frame: frame.where(F.col("vec_id").isNotNull() & _usable("embedding")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )

    def search(block: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def answers(parts: dict[int, list]) -> Iterator[pa.RecordBatch]:
            for length, found in parts.items():
                if length in shared.value:
                    ids, rows = (np.concatenate(x) for x in zip(*found, strict=True))
                    best = _nearest(ids, rows, shared.value[length], count, trees=trees, bits=bits, reach=reach)
                    columns = [np.concatenate(x) for x in zip(*best, strict=True)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts: dict[int, list] = {}
            held = 0
            for batch in batches:
                for begin in range(0, batch.num_rows, part_rows):
                    piece = batch.slice(begin, part_rows)
                    if held + piece.num_rows > part_rows:
                        yield from answers(parts)
                        parts, held = {}, 0
                    for ids, rows in _matrices(piece):
                        parts.setdefault(rows.shape[1], []).append((ids, rows))
                    held += piece.num_rows
            yield from answers(parts)

        return clean(vectors).mapInArrow(scan, _FOUND)

    found = None
    for block in _query_blocks(clean(queries), block_rows):
        part = search(block)
        found = part if found is None else found.unionByName(part)
    order = "ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    ranked = found.distinct().selectExpr("query_id", order, "vec_id", "score")
    return ranked.where(F.col("rank") <= count)


def _query_blocks(queries: DataFrame, most: int) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The queries in blocks of ``most`` rows, by length of vector; read one partition at a time."""
    block: list[tuple[int, list[float]]] = []

    def packed() -> dict[int, tuple[np.ndarray, np.ndarray]]:
        lengths = {len(vector) for _, vector in block}
        own = {n: [x for x in block if len(x[1]) == n] for n in sorted(lengths)}
        return {n: (np.array([x[0] for x in rows]), np.array([x[1] for x in rows])) for n, rows in own.items()}

    for row in queries.toLocalIterator():
        block.append((row["vec_id"], row["vector"]))
        if len(block) == most:
            yield packed()
            block = []
    yield packed()
