"""Removing passages that repeat across documents, by fixed-block anchors.

Every document is cut into non-overlapping blocks of words, half as long as the
shortest passage sought. Any such passage contains a whole block wherever it starts,
so when it occurs again, one of the rolling windows of that length there equals the
block. Three steps follow from this:

1. The blocks are indexed, and all rolling windows probe them. Windows that equal a
   block of another document are anchors.
2. Around the anchors, hits are extended to whole passages: each run of words that
   holds an anchor is compared with the same runs elsewhere, and the smallest
   document id that has it keeps it. Neighbouring runs make up the longest repeats.
3. Words in a run that an earlier document has are taken out.

Hashes travel in packed arrays, one row for each input part and hash range. Equal
windows within a part are settled there and sent on once, so a passage that very many
documents share takes one entry for each part, not one for each document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunis.llm.words import EXACT, Texts, Words, mix, rolling, slices

#: Text that is hashed together; larger parts settle more repeats before the shuffle.
PART_BYTES = 8 << 20
_PACKED = "part int, kind int, keys binary, ids binary, counts binary, values binary, places binary"
_NAMES = ["part", "kind", "keys", "ids", "counts", "values", "places"]
_TYPES = (pa.int32(), pa.int32(), *[pa.binary()] * 5)
HITS, PROBES, TEXTS = 0, 1, 2
_UPPER = np.uint64(32)


@dataclass
class Entries:
    """Values that belong to documents, each document known by a key of id and text."""

    keys: np.ndarray
    values: np.ndarray
    ids: np.ndarray | None = None
    places: np.ndarray | None = None

    def packed(self, parts: np.ndarray, kind: int) -> Iterator[tuple]:
        """One row for each part, with its documents and their numbers of values."""
        if not len(parts):
            return
        order = np.lexsort((self.keys, parts))
        parts, keys = parts[order], self.keys[order]
        cuts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]])
        for begin, end in zip(cuts, [*cuts[1:], len(parts)], strict=True):
            own, at = order[begin:end], keys[begin:end]
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            counts = np.diff(np.r_[first, len(at)]).astype(np.uint32)
            yield (
                int(parts[begin]), kind, at[first].tobytes(),
                None if self.ids is None else self.ids[own][first].tobytes(), counts.tobytes(),
                self.values[own].tobytes(), None if self.places is None else self.places[own].tobytes(),
            )

    @classmethod
    def unpacked(cls, rows: list[dict], kind: type) -> Entries:
        def whole(name: str, of: type) -> np.ndarray:
            return np.frombuffer(b"".join(x[name] or b"" for x in rows), of)

        counts, ids = whole("counts", np.uint32), whole("ids", np.int64)
        return cls(
            np.repeat(whole("keys", np.uint64), counts), whole("values", kind),
            np.repeat(ids, counts) if len(ids) else None, whole("places", np.uint32),
        )


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row[2:] if x)
        if size > PART_BYTES:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: batch[name][row].as_py() for name in _NAMES}


def _received(batches: Iterator[pa.RecordBatch], probes: list[dict]) -> Iterator[pa.RecordBatch]:
    """Collects the probes of a task and passes on the hits that were settled before."""
    for batch in batches:
        probes += _rows(iter([batch.filter(pc.equal(batch["kind"], PROBES))]))
        settled = batch.filter(pc.equal(batch["kind"], HITS))
        if settled.num_rows:
            yield settled


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and texts in parts of bounded size, gathered over small batches."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for begin, count in slices(batch["text"], PART_BYTES):
            ids.append(batch["doc_id"].slice(begin, count).to_numpy())
            texts.append(batch["text"].slice(begin, count))
            size += texts[-1].nbytes
            if size >= PART_BYTES:
                yield np.concatenate(ids), pa.concat_arrays(texts)
                ids, texts, size = [], [], 0
    if ids:
        yield np.concatenate(ids), pa.concat_arrays(texts)


def _document_keys(ids: np.ndarray, texts: Texts) -> np.ndarray:
    marks = np.array([zlib.crc32(texts.text(row)) for row in range(len(ids))], dtype=np.uint64)
    return mix(ids.astype(np.uint64)) ^ marks


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal values together, and where each group of them begins in it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else np.empty(0, np.int64)


def _probe(block: int, parts: int) -> Callable:
    """Every rolling window as a probe, marked if it is also one of its document's blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for ids, column in _parts(batches):
                texts = Texts.of(column)
                keys = _document_keys(ids, texts)
                words = texts.words(EXACT)
                hashes, starts = words.windows(block)
                documents = words.documents(starts)
                indexed = (starts - words.offsets[documents]) % block == 0
                order, first = _groups(hashes)
                if not len(order):
                    continue
                sizes = np.diff(np.r_[first, len(order)])
                indexed = np.maximum.reduceat(indexed[order], first)
                chosen = order[first]
                values = (hashes[chosen] >> _UPPER).astype(np.uint32) & ~np.uint32(1) | indexed
                yield from Entries(keys[documents[chosen]], values).packed(hashes[chosen] % np.uint64(parts), PROBES)
                # Windows found twice in this part need no answer from elsewhere.
                twice = order[np.repeat(sizes > 1, sizes)]
                known = Entries(keys[documents[twice]], (hashes[twice] >> _UPPER).astype(np.uint32) & ~np.uint32(1))
                yield from known.packed(known.keys % np.uint64(parts), HITS)

        return _batches(rows())

    return run


def _pack_texts(parts: int) -> Callable:
    """The texts themselves, compressed together for each part they go to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for ids, column in _parts(batches):
                texts = Texts.of(column)
                keys = _document_keys(ids, texts)
                own = keys % np.uint64(parts)
                for part in np.unique(own).tolist():
                    at = np.flatnonzero(own == part)
                    pieces = [texts.text(row) for row in at]
                    lengths = np.array([len(x) for x in pieces], dtype=np.uint32)
                    packed = pa.compress(b"".join(pieces), codec="zstd", asbytes=True)
                    yield int(part), TEXTS, keys[at].tobytes(), ids[at].tobytes(), lengths.tobytes(), packed, None

        return _batches(rows())

    return run


def _answer(parts: int) -> Callable:
    """Anchors: windows that two documents have and that are a block of one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received: list[dict] = []
        yield from _received(batches, received)
        probes = Entries.unpacked(received, np.uint32)
        order, first = _groups(probes.values >> np.uint32(1))
        if len(order):
            sizes = np.diff(np.r_[first, len(order)])
            anchored = np.maximum.reduceat(probes.values[order] & np.uint32(1), first) > 0
            hit = order[np.repeat(anchored & (sizes > 1), sizes)]
            found = Entries(probes.keys[hit], probes.values[hit] & ~np.uint32(1))
            yield from _batches(found.packed(found.keys % np.uint64(parts), HITS))

    return run


def _read_texts(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, Texts]:
    lengths = np.concatenate([np.frombuffer(x["counts"], np.uint32) for x in rows]).astype(np.int64)
    sizes = [int(np.frombuffer(x["counts"], np.uint32).sum(dtype=np.int64)) for x in rows]
    data = b"".join(pa.decompress(x["values"], size, codec="zstd", asbytes=True) if size else b"" for x, size in zip(rows, sizes, strict=True))
    keys, ids = (np.frombuffer(b"".join(x[name] for x in rows), of) for name, of in (("keys", np.uint64), ("ids", np.int64)))
    return keys, ids, Texts(np.frombuffer(data, np.uint8), np.r_[0, np.cumsum(lengths)])


def _with_hits(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[tuple[Entries, np.ndarray, np.ndarray, Texts]]:
    """Texts in parts of bounded size, each with all hits of its task; hits come first in the input."""
    hits, texts, size, found = [], [], 0, None
    for row in _rows(batches):
        if row["kind"] == HITS:
            hits.append(row)
            continue
        if found is None:
            found = Entries.unpacked(hits, kind)
            order = np.lexsort((found.values, found.keys))
            found, hits = Entries(found.keys[order], found.values[order]), []
        texts.append(row)
        size += int(np.frombuffer(row["counts"], np.uint32).sum(dtype=np.int64))
        if size >= PART_BYTES:
            yield found, *_read_texts(texts)
            texts, size = [], 0
    if texts:
        yield found, *_read_texts(texts)


def _own(found: Entries, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hits of these documents: each one's row here, and its value."""
    low, high = (np.searchsorted(found.keys, keys, side=side) for side in ("left", "right"))
    rows = np.repeat(np.arange(len(keys)), high - low)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
    return rows, found.values[at]


def _extend(block: int, passage: int, parts: int) -> Callable:
    """All runs of ``passage`` words that hold an anchor, to be compared with the same runs elsewhere."""

    def candidates(words: Words, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        rolled = mix(rolling(words.hashes, block))
        starts = words.starts(block)
        asked = words.documents(starts).astype(np.uint64) << _UPPER | (rolled[starts] >> _UPPER & ~np.uint64(1))
        known = np.unique(rows.astype(np.uint64) << _UPPER | values)
        if not len(known) or not len(asked):
            return np.empty(0, np.int64)
        anchors = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        anchors[starts + 1] = known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked
        anchors = np.cumsum(anchors)
        runs = words.starts(passage)
        return runs[anchors[runs + passage - block + 1] > anchors[runs]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for found, keys, ids, texts in _with_hits(batches, np.uint32):
                words = texts.words(EXACT)
                starts = candidates(words, *_own(found, keys))
                hashes = mix(rolling(words.hashes, passage))[starts]
                documents = words.documents(starts)
                places = (starts - words.offsets[documents]).astype(np.uint32)
                order = np.lexsort((ids[documents], hashes))
                if not len(order):
                    continue
                ordered = hashes[order]
                first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
                least = np.repeat(ids[documents[order[first]]], np.diff(np.r_[first, len(order)]))
                later = order[ids[documents[order]] > least]
                gone = Entries(keys[documents[later]], places[later])
                yield from gone.packed(gone.keys % np.uint64(parts), HITS)
                rest = np.setdiff1d(np.arange(len(order)), later, assume_unique=True)
                sent = Entries(keys[documents[rest]], hashes[rest], ids[documents[rest]], places[rest])
                yield from sent.packed(hashes[rest] % np.uint64(parts), PROBES)

        return _batches(rows())

    return run


def _settle(parts: int) -> Callable:
    """Of equal runs, all but those of the smallest document id are repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received: list[dict] = []
        yield from _received(batches, received)
        sent = Entries.unpacked(received, np.uint64)
        order, first = _groups(sent.values)
        if len(order):
            ids = sent.ids[order]
            least = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.r_[first, len(order)]))
            later = order[ids > least]
            gone = Entries(sent.keys[later], sent.places[later])
            yield from _batches(gone.packed(gone.keys % np.uint64(parts), HITS))

    return run


def _cut(passage: int, with_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, keys, ids, texts in _with_hits(batches, np.uint32):
            rows, places = _own(found, keys)
            cuts = np.searchsorted(rows, np.arange(len(keys) + 1))
            out = []
            for row, doc_id in enumerate(ids.tolist()):
                words = texts.text(row).split()
                total, starts = len(words), places[cuts[row] : cuts[row + 1]].astype(np.int64)
                if len(starts):
                    edges = np.zeros(total + 1, dtype=np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + passage, -1)
                    words = [words[x] for x in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                kept = b" ".join(words)
                out.append((doc_id, total, total - len(words), hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            arrays = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return run


def remove_repeats(documents: DataFrame, *, passage: int = 50, with_text: bool = True) -> DataFrame:
    """Documents without the words of passages that a document with a smaller id has too.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read. A passage is
    a run of ``passage`` words, parted by ASCII white space, within one document; all
    are judged on the texts as given. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` and, if asked for, ``kept_text``: the kept words joined by spaces.

    Null and empty texts have no words. Rows without an id are left out. Of rows that
    repeat an id, none counts as the earlier one.
    """
    block = (passage + 1) // 2
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")

    def dealt(frame: DataFrame) -> DataFrame:
        return frame.repartitionById(parts, "part")

    def with_texts(hits: DataFrame) -> DataFrame:
        texts = known.mapInArrow(_pack_texts(parts), _PACKED)
        return dealt(hits.unionByName(texts)).sortWithinPartitions("kind")

    probes = known.mapInArrow(_probe(block, parts), _PACKED)
    anchors = dealt(probes).mapInArrow(_answer(parts), _PACKED)
    runs = with_texts(anchors).mapInArrow(_extend(block, passage, parts), _PACKED)
    repeats = dealt(runs).mapInArrow(_settle(parts), _PACKED)
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    kept = with_texts(repeats).mapInArrow(_cut(passage, with_text), schema)
    return kept if with_text else kept.drop("kept_text")
