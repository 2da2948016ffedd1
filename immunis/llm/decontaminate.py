"""Finding benchmark items inside documents by winnowed fingerprints.

A benchmark item leaks into a document when a run of its words occurs there. Both
sides are reduced to fingerprints: the smallest hash among the short word grams of
each window. Equal windows have equal fingerprints, so every shared run of at least
one window is found; hits are then checked and extended on the windows themselves.

The benchmark is read in blocks of bounded size. Each block is broadcast and held
against all documents, so documents are never shuffled, whatever the sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunis.llm.words import ALPHANUMERIC, Texts, Words, mix, rolling, slices

_OVERLAPS = "doc_id long, n_words long, hits array<int>, items array<string>"


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _fingerprints(words: Words, starts: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For each window start, the smallest gram hash in the window."""
    grams = mix(rolling(words.hashes, gram))
    count = max(len(words.hashes) - window + 1, 0)
    smallest = grams[:count]
    for ahead in range(1, window - gram + 1):
        smallest = np.minimum(smallest, grams[ahead : ahead + count])
    return smallest[starts]


@dataclass
class Windows:
    """All item windows of one length: sorted hashes, and the items that hold each."""

    hashes: np.ndarray
    items: np.ndarray


class ItemIndex:
    """Windows and fingerprints of a block of benchmark items.

    An item with fewer words than a window is one window of its own length.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int, gram: int) -> None:
        self.window, self.gram = window, gram
        self.names = np.array([name for name, _ in items], dtype=object)
        words = Texts.of(pa.array([text for _, text in items], pa.string())).words(ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        self.tables: dict[int, Windows] = {}
        for length in np.unique(lengths[lengths > 0]):
            hashes, starts = words.windows(int(length))
            rows = words.documents(starts)
            own = lengths[rows] == length
            order = np.argsort(hashes[own], kind="stable")
            self.tables[int(length)] = Windows(hashes[own][order], rows[own][order])
        self.fingerprints = np.unique(_fingerprints(words, words.starts(window), window, gram))

    def _candidates(self, words: Words, length: int) -> np.ndarray:
        starts = words.starts(length)
        if length < self.window or not len(starts):
            return starts
        smallest = _fingerprints(words, starts, self.window, self.gram)
        fresh = np.ones(len(starts), dtype=bool)  # neighbouring windows mostly share one
        fresh[1:] = smallest[1:] != smallest[:-1]
        return starts[_among(smallest[fresh], self.fingerprints)[np.cumsum(fresh) - 1]]

    def search(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which word positions lie in an item window, and the items found in each text."""
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        found: list[set[str]] = [set() for _ in words.counts]
        for length, table in self.tables.items():
            starts = self._candidates(words, length)
            hashes = words.windows_at(starts, length)
            real = _among(hashes, table.hashes)
            starts, hashes = starts[real], hashes[real]
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            seen = np.unique(np.stack([words.documents(starts).astype(np.uint64), hashes]), axis=1)
            low, high = (np.searchsorted(table.hashes, seen[1], side=side) for side in ("left", "right"))
            for row, begin, end in zip(seen[0].tolist(), low, high, strict=True):
                found[row].update(self.names[table.items[begin:end]])
        return np.cumsum(edges[:-1]) > 0, found


def _item_blocks(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark in blocks of about ``most_bytes``, read one partition at a time."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where("name IS NOT NULL")
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append((row["name"], row["text"]))
        size += len(row["text"] or "")
        if size >= most_bytes:
            yield block
            block, size = [], 0
    yield block


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    gram: int = 5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are not read. Returns ``doc_id``, ``n_words``, ``n_hit``
    (words in an occurring window), ``n_items`` and ``item_ids`` (sorted as strings).

    Null and empty texts have no words and hit nothing; items without an id are
    skipped. Rows that repeat a ``doc_id`` are read as one document: its longest
    text counts for ``n_words``, and hits at the same position count once.
    """
    spark = documents.sparkSession

    def overlaps(block: list[tuple[str, str | None]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemIndex(block, window, gram))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin, count in slices(batch["text"], 4 << 20):
                    words = Texts.of(batch["text"].slice(begin, count)).words(ALPHANUMERIC)
                    covered, items = shared.value.search(words)
                    positions = np.flatnonzero(covered)
                    cuts = np.searchsorted(positions, words.offsets)
                    local = positions - words.offsets[words.documents(positions)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["doc_id"].slice(begin, count),
                            pa.array(words.counts),
                            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(local, pa.int32())),
                            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                        ],
                        ["doc_id", "n_words", "hits", "items"],
                    )

        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _OVERLAPS)

    found = None
    for block in _item_blocks(benchmark, block_bytes):
        part = overlaps(block)
        found = part if found is None else found.unionByName(part)
    return (
        found.groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"),
        )
        .withColumn("n_items", F.size("item_ids").cast("long"))
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, *, least_share: float = 0.0, **options) -> DataFrame:
    """Documents without those in which more than ``least_share`` of the words lie in benchmark windows.

    All columns of ``documents`` are kept. Each row is judged by its own text, also
    where several rows share an id or have none.
    """
    row = F.xxhash64(documents["doc_id"], documents["text"])
    leaks = benchmark_overlaps(documents.select(row.alias("doc_id"), "text"), benchmark, **options).where(
        (F.col("n_hit") > 0) & (F.col("n_hit") > least_share * F.col("n_words"))
    ).select(F.col("doc_id").alias("leak"))
    return documents.join(leaks, row == leaks["leak"], "left_anti").select(documents.columns)
