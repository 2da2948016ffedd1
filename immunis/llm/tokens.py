"""Token counts by byte-pair merging, without producing tokens.

A piece of text starts as one symbol for each byte. The adjacent pair that comes
first in the vocabulary's merge list is merged again and again; each merge takes
one symbol away. So the count is the number of bytes less the number of merges.
Pairs wait in a heap and symbols in a linked list, which makes a piece of n bytes
cost about n log n, however long it is.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunis.llm.words import slices

#: How byte-level vocabularies part a text before merging: contractions, letters, digits, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Counts remembered by a task; beyond it the memory starts afresh.
_REMEMBERED = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it is visible."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(x if x in visible else next(others)) for x in range(256)]


class MergeCounter(dict):
    """Token counts of pieces of text, remembered for pieces seen before."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        whole = json.loads(definition)
        split = whole["pre_tokenizer"] or {}
        if whole["model"]["type"] != "BPE" or whole["normalizer"] or (split.get("type"), split.get("add_prefix_space")) != ("ByteLevel", False):
            raise ValueError("only byte-level byte-pair vocabularies without normalisation are supported")
        ids = whole["model"]["vocab"]
        self.first = [ids[x] for x in byte_letters()]
        self.merges = {}
        for rank, pair in enumerate(whole["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.pieces = regex.compile(PIECES)
        self.special = self._special([x for x in whole["added_tokens"] if x["content"]])

    @staticmethod
    def _special(added: list[dict]) -> regex.Pattern | None:
        """Finds the vocabulary's added tokens, each of which is one token wherever it stands."""
        found = []
        for token in sorted(added, key=lambda x: -len(x["content"])):
            text = regex.escape(token["content"])
            text = rf"(?<!\w){text}(?!\w)" if token["single_word"] else text
            found.append(r"\s*" * token["lstrip"] + text + r"\s*" * token["rstrip"])
        return regex.compile("|".join(found)) if found else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        count = self.merged(piece.encode())
        if len(piece) <= 100:
            self[piece] = count
        return count

    def merged(self, piece: bytes) -> int:
        """Symbols left when no adjacent pair can be merged any more."""
        symbols: list[int | None] = [self.first[x] for x in piece]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        waiting: list[tuple[int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(symbols) and (found := self.merges.get((symbols[at], symbols[after[at]]))):
                heapq.heappush(waiting, (found[0], at))

        for at in range(len(symbols) - 1):
            offer(at)
        left = len(symbols)
        while waiting:
            rank, at = heapq.heappop(waiting)
            if symbols[at] is None or after[at] >= len(symbols):
                continue
            right = after[at]
            found = self.merges.get((symbols[at], symbols[right]))
            if found is None or found[0] != rank:  # a neighbour has changed since
                continue
            symbols[at], symbols[right] = found[1], None
            after[at] = after[right]
            if after[at] < len(symbols):
                before[after[at]] = at
            left -= 1
            offer(before[at])
            offer(at)
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if self.special is None:
            return sum(map(self.__getitem__, self.pieces.findall(text)))
        total, begin = 0, 0
        for token in self.special.finditer(text):
            total += 1 + sum(map(self.__getitem__, self.pieces.findall(text, begin, token.start())))
            begin = token.end()
        return total + sum(map(self.__getitem__, self.pieces.findall(text, begin)))


def count_tokens(documents: DataFrame, vocabulary: str, *, limit: int = 512) -> DataFrame:
    """Tokens of every text under the byte-pair vocabulary in the file ``vocabulary``.

    Returns one row for each row of ``documents``: ``doc_id``, ``n_bytes``,
    ``n_tokens`` and ``over_limit``. Null and empty texts have no bytes and no tokens.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = MergeCounter(shared.value)
        for batch in batches:
            for begin, rows in slices(batch["text"], 4 << 20):
                texts = batch["text"].slice(begin, rows).to_pylist()
                counts = [counter.count(text) if text else 0 for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, rows), batch["n_bytes"].slice(begin, rows), pa.array(counts, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    sized = documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
