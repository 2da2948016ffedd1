"""Toxicity of documents, learned from document labels and located in sentences.

Nobody labels sentences, only documents. So each sentence gets a score of its own
from its words, and a document is toxic if at least one of its sentences is: the
sentence scores are combined by noisy-or. Fitting that to the document labels teaches
the sentence scores, which then point to the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from immunis.llm.words import ALPHANUMERIC, Texts, Words, slices

#: Bytes by which inflected and compound forms of a word are known together.
STEM_BYTES = 4
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def _sentences(texts: Texts, words: Words) -> np.ndarray:
    """The number of the sentence that each word is in, counted over the whole batch."""
    if not len(words.hashes):
        return np.empty(0, np.int64)
    ends = np.searchsorted(np.flatnonzero(_ENDS[texts.data]), words.places)
    rows = words.documents(np.arange(len(words.hashes)))
    fresh = (ends[1:] != ends[:-1]) | (rows[1:] != rows[:-1])
    return np.r_[0, np.cumsum(fresh)]


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, values)


def _features(texts: Texts, words: Words, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a sentence is judged by, its words and their stems, and the sentence of each."""
    stems = texts.words(ALPHANUMERIC, stem=STEM_BYTES).hashes
    return np.r_[words.hashes, stems ^ np.uint64(1)], np.r_[sentences, sentences]


def _sentence_features(texts: list[str], step: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature of each sentence once, with the sentence's number; and the text that each sentence is in."""
    found, places, owners, held = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    for begin in range(0, len(texts), step):
        batch = Texts.of(pa.array(texts[begin : begin + step], pa.string()))
        words = batch.words(ALPHANUMERIC)
        if not len(words.hashes):
            continue
        sentences = _sentences(batch, words)
        features, at = _features(batch, words, sentences)
        known, number = np.unique(features, return_inverse=True)
        place, number = np.divmod(np.unique(at * len(known) + number), len(known))
        found.append(known[number])
        places.append(place + held)
        owners.append(begin + words.documents(np.flatnonzero(np.r_[True, sentences[1:] != sentences[:-1]])))
        held += len(owners[-1])
    return np.concatenate(found), np.concatenate(places), np.concatenate(owners)


@dataclass
class SentenceModel:
    """Weights of the words and stems that matter, by hash, and the score of a sentence without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, texts: Texts, words: Words, sentences: np.ndarray) -> np.ndarray:
        """Log-odds of each sentence; a word counts once in a sentence."""
        count = int(sentences[-1]) + 1 if len(sentences) else 0
        if not len(self.words):
            return np.full(count, self.bias)
        features, owners = _features(texts, words, sentences)
        at = np.minimum(np.searchsorted(self.words, features), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == features)
        pairs = np.unique(owners[known] * len(self.words) + at[known])
        sentence, word = np.divmod(pairs, len(self.words))
        return self.bias + np.bincount(sentence, self.weights[word], minlength=count)

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], *, least_documents: int = 4, penalty: float = 1e-4, steps: int = 200) -> SentenceModel:
        """Weights under an absolute penalty, so that only words with real evidence keep one."""
        if not texts:
            return cls(np.empty(0, np.uint64), np.empty(0), -4.0)
        features, sentence, owner = _sentence_features(texts)
        vocabulary, at = np.unique(features, return_inverse=True)
        seen = np.bincount(np.unique(at * len(texts) + owner[sentence]) // len(texts), minlength=len(vocabulary))
        common = seen >= least_documents
        use = common[at]
        size = int(common.sum())
        sentence, word = sentence[use], (np.cumsum(common) - 1)[at[use]]
        del features, at, use
        truth = np.array(labels, dtype=np.float64)
        weights, bias = np.zeros(size), -5.0
        pace, bias_pace = np.full(size, 1e-8), 1e-8
        for _ in range(steps):
            odds = bias + np.bincount(sentence, weights[word], minlength=len(owner))
            clean = np.bincount(owner, _softplus(odds), minlength=len(truth))  # minus the log chance of no toxic sentence
            blame = np.where(truth > 0, -1 / np.expm1(np.maximum(clean, 1e-6)), 1.0)
            slope = blame[owner] / (1 + np.exp(-odds)) / len(truth)
            step = np.bincount(word, slope[sentence], minlength=size)
            pace += step**2
            rate = 0.5 / np.sqrt(pace)
            weights -= rate * step
            weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
            total = slope.sum()
            bias_pace += total**2
            bias -= 0.2 * total / np.sqrt(bias_pace)
        kept = weights != 0
        return cls(vocabulary[common][kept], weights[kept], float(bias))


def score_toxicity(documents: DataFrame, model: SentenceModel, *, offending: float = 0.5) -> DataFrame:
    """The chance that each document is toxic, and its offending sentences.

    Returns one row for each row of ``documents``: ``doc_id``, ``score`` and
    ``sentences`` (number and score of each sentence that scores ``offending`` or more,
    with its text). Sentences end at ``.``, ``!``, ``?`` or a new line. Null and
    empty texts have no sentences and score as a sentence without known words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("number", pa.int32()), ("score", pa.float64()), ("text", pa.string())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, count in slices(batch["text"], 4 << 20):
                texts = Texts.of(batch["text"].slice(begin, count))
                words = texts.words(ALPHANUMERIC)
                sentences = _sentences(texts, words)
                odds = shared.value.sentence_scores(texts, words, sentences)
                first = np.flatnonzero(np.r_[True, sentences[1:] != sentences[:-1]]) if len(sentences) else np.empty(0, np.int64)
                owner = words.documents(first)
                clean = np.bincount(owner, _softplus(odds), minlength=count)
                clean = np.where(words.counts > 0, clean, _softplus(shared.value.bias))
                chances = 1 / (1 + np.exp(-odds))
                found: list[list[dict]] = [[] for _ in range(count)]
                ends = np.flatnonzero(_ENDS[texts.data])
                firsts = np.searchsorted(owner, np.arange(count))
                for at in np.flatnonzero(chances >= offending).tolist():
                    row, place = int(owner[at]), int(words.places[first[at]])
                    stop = np.searchsorted(ends, place)
                    end = min(int(ends[stop]) + 1 if stop < len(ends) else len(texts.data), int(texts.offsets[row + 1]))
                    text = texts.data[place:end].tobytes().decode()
                    found[row].append({"number": at - int(firsts[row]), "score": float(chances[at]), "text": text})
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, count), pa.array(-np.expm1(-clean)), pa.array(found, pa.list_(kind))],
                    ["doc_id", "score", "sentences"],
                )

    schema = "doc_id long, score double, sentences array<struct<number: int, score: double, text: string>>"
    return documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(score, schema)
