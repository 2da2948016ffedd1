"""Text quality by a small convolutional network over bytes.

Every byte value has a few learned numbers, which start from its kind of character, and
learned filters slide over those of a document's bytes. In each of the overlapping chunks that cover the document, every
filter keeps its strongest response. The averages of these over all chunks, with the
highest of them, give one probability. Everything runs in numpy, for fitting and for
scoring, and long documents are read piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from immunis.llm.words import Texts, slices

#: Bytes a filter sees, bytes between its places, and places in half a chunk.
WIDTH, STRIDE, HALF = 12, 2, 64
_PIECE = 1 << 18


#: What stands after the end of a text; its numbers stay zero.
_NOTHING = 256


def _codes(data: np.ndarray) -> np.ndarray:
    """The bytes that the filters see from their first place to their last; the end is padded."""
    places = max(-(-max(len(data) - WIDTH, 0) // STRIDE) + 1, 1)
    codes = np.full((places - 1) * STRIDE + WIDTH, _NOTHING, dtype=np.int64)
    codes[: len(data)] = data[: len(codes)]
    return codes


def _kinds() -> np.ndarray:
    """For each byte value, which kinds of character it belongs to: where its learned numbers begin."""
    kinds = (
        b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r\t",
        b".,;:", b"!?", bytes(x for x in range(33, 127) if not chr(x).isalnum() and chr(x) not in ".,;:!?"), bytes(range(128, 256)),
    )
    return np.stack([np.isin(np.arange(_NOTHING + 1), list(x)) for x in kinds], axis=1).astype(np.float32)


@dataclass
class ByteNetwork:
    """Numbers of each byte value, filters over them with their thresholds, and the weights that turn responses into log-odds."""

    numbers: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def _responses(self, codes: np.ndarray) -> np.ndarray:
        """How strongly each filter responds at each of its places."""
        seen = self.numbers[codes]
        row, width = seen.strides[0], seen.shape[1]
        places = (len(codes) - WIDTH) // STRIDE + 1
        views = np.lib.stride_tricks.as_strided(
            seen, (places, WIDTH * width), (row * STRIDE, seen.strides[1]), writeable=False
        )
        return views @ self.filters + self.thresholds

    def _halves(self, data: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each half chunk."""
        responses = self._responses(_codes(data))
        return np.maximum(np.maximum.reduceat(responses, np.arange(0, len(responses), HALF), axis=0), 0)

    def chunks(self, data: np.ndarray) -> np.ndarray:
        """Pooled responses of all overlapping chunks: each is two neighbouring halves."""
        step = _PIECE // (STRIDE * HALF) * STRIDE * HALF
        pieces = [data[at : at + step + WIDTH - STRIDE] for at in range(0, max(len(data), 1), step)]
        halves = np.concatenate([self._halves(x) for x in pieces if len(x) or len(pieces) == 1])
        return np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves

    def score(self, data: np.ndarray) -> float:
        pooled = self.chunks(data)
        odds = np.r_[pooled.mean(axis=0), pooled.max(axis=0)] @ self.weights + self.bias[0]
        return float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))

    @classmethod
    def fit(
        cls, texts: list[str], labels: list[int], *,
        filters: int = 16, rounds: int = 4, batch: int = 8, rate: float = 0.01, seed: int = 3,
    ) -> ByteNetwork:
        """Adam over small batches; a response's slope reaches bytes and filter only through the place that won its chunk."""
        draw = np.random.default_rng(seed)
        numbers = _kinds()
        values = [
            numbers,
            draw.standard_normal((WIDTH * numbers.shape[1], filters)).astype(np.float32) / np.float32(np.sqrt(WIDTH)),
            np.zeros(filters, np.float32), draw.standard_normal(2 * filters).astype(np.float32) * np.float32(0.1), np.zeros(1, np.float32),
        ]
        model = cls(*values)
        speed, scale = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
        step = 0
        for _ in range(rounds if len(texts) else 0):
            order = draw.permutation(len(texts))
            for begin in range(0, len(order), batch):
                chosen = order[begin : begin + batch]
                slopes = model._slopes([(np.frombuffer(texts[at].encode(), np.uint8), labels[at]) for at in chosen])
                step += 1
                for value, slope, fast, wide in zip(values, slopes, speed, scale, strict=True):
                    slope = slope / len(chosen)
                    fast += 0.1 * (slope - fast)
                    wide += 0.01 * (slope**2 - wide)
                    value -= rate * (fast / (1 - 0.9**step)) / (np.sqrt(wide / (1 - 0.99**step)) + 1e-8)
        return model

    def _slopes(self, documents: list[tuple[np.ndarray, int]]) -> list[np.ndarray]:
        """Slopes of the log loss over some labelled documents, in the order of the fields."""
        count, width = len(self.thresholds), self.numbers.shape[1]
        # How much the loss asks of each byte value at each position under each filter.
        asked = np.zeros((_NOTHING + 1) * WIDTH * count)
        thresholds, weights, bias = np.zeros(count), np.zeros(2 * count), np.zeros(1)
        for data, label in documents:
            codes = _codes(data)
            responses = self._responses(codes)
            winners = np.stack([begin + responses[begin : begin + HALF].argmax(axis=0) for begin in range(0, len(responses), HALF)])
            halves = np.maximum(np.take_along_axis(responses, winners, axis=0), 0)
            pairs = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
            pooled = np.r_[pairs.mean(axis=0), pairs.max(axis=0)]
            miss = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias[0], -40, 40))) - label
            weights += miss * pooled
            bias += miss
            back = np.tile(miss * self.weights[:count] / len(pairs), (len(pairs), 1))
            back[pairs.argmax(axis=0), np.arange(count)] += miss * self.weights[count:]
            to_halves = np.zeros_like(halves)
            if len(halves) > 1:
                left = halves[:-1] >= halves[1:]
                to_halves[:-1] += back * left
                to_halves[1:] += back * ~left
            else:
                to_halves += back
            to_halves *= halves > 0
            thresholds += to_halves.sum(axis=0)
            positions = np.arange(WIDTH)[:, None, None]
            cells = (codes[winners * STRIDE + positions] * WIDTH + positions) * count + np.arange(count)
            asked += np.bincount(cells.ravel(), np.broadcast_to(to_halves, cells.shape).ravel(), minlength=len(asked))
        asked = asked.reshape(_NOTHING + 1, WIDTH * count)
        filters = self.filters.reshape(WIDTH, width, count)
        numbers = asked @ filters.transpose(0, 2, 1).reshape(WIDTH * count, width)
        numbers[_NOTHING] = 0
        by_filter = (self.numbers.T @ asked).reshape(width, WIDTH, count).transpose(1, 0, 2).reshape(WIDTH * width, count)
        return [numbers, by_filter, thresholds, weights, bias]


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """The chance that each whole text is of good quality: ``doc_id`` and ``score``, one row for each row.

    Null and empty texts score as a chunk without characters.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, count in slices(batch["text"], 4 << 20):
                texts = Texts.of(batch["text"].slice(begin, count))
                scores = [shared.value.score(texts.data[a:b]) for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(begin, count), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(score, "doc_id long, score double")
