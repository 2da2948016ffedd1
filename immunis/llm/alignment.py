"""How the tokens of two tokenizers lie on each other, counted over a whole corpus.

Tokens of both vocabularies cover the same bytes of a text. Where tokens of both end
at the same byte, the text is cut into groups. Most groups hold one token of each
kind with the same bytes. For those a table made once from the vocabularies gives
the second token from the first, so they are counted in vectors as long as the
vocabulary. Only the pairs of the other groups are counted by a shuffle.

No token of either kind reaches across a place where a space follows another visible
character, so texts are aligned word by word, and words seen before are remembered.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from immunis.llm.tokens import PIECES, byte_letters
from immunis.llm.words import slices
from immunis.plans.session import scratch_dir

#: Words remembered by a task; beyond it the memory starts afresh.
_REMEMBERED = 200_000
#: New words given to the tokenizers at a time, as their answers take much memory.
_AT_ONCE = 10_000
#: Up to this many characters a word goes to a library that gives the same tokens faster, but takes long for long words.
_SHORT = 500
#: Bits of a pair that hold the second token; the first one plus 1 stands above them.
_LOW = 32

_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>")


_ODD_SPACE = re.compile(r"\s |\s\Z")


def _words(text: str) -> list[str]:
    """The text, which stands after a space, cut at spaces that follow a visible character; those spaces are left out."""
    parts = text.split(" ")
    if not _ODD_SPACE.search(text) and parts[0]:
        return parts
    found, held = [], None
    for part in parts:
        held = part if held is None else f"{held} {part}"
        if part and not part[-1].isspace():
            found.append(held)
            held = None
    if held is not None:
        found.append(f"{found.pop()} {held}" if found and not held else held)
    return found


def _cumulative(values: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(values, dtype=np.int64)]


class Aligner:
    """Aligns texts word by word and remembers what the tokens of each word look like beside each other."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        values = {letter: value for value, letter in enumerate(byte_letters())}
        entries = json.loads(definition)["model"]["vocab"]
        self.a_bytes = [b""] * (max(entries.values(), default=-1) + 1)
        for entry, number in entries.items():
            if values.keys() >= set(entry):
                self.a_bytes[number] = bytes(map(values.__getitem__, entry))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(self.second.id_to_piece, range(len(self.second))))
        ]
        by_bytes = {piece: number for number, piece in reversed(list(enumerate(self.b_bytes)))}
        #: For each token of the first kind the one of the second kind with the same bytes, or -1.
        self.same = np.array([by_bytes.get(piece, -1) if piece else -1 for piece in self.a_bytes])
        ranks = {piece: number for number, piece in enumerate(self.a_bytes) if piece}
        self.quick = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.lengths = [np.array(list(map(len, pieces))) for pieces in (self.a_bytes, self.b_bytes)]
        numbers = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        self.numbers = np.array([[number + sign for number in numbers] for sign in ",|;\n"], dtype=object)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.empty((0, 4), np.int64)
        self.links, self.ends = np.empty(0, np.int64), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Remember words that are new: their numbers of tokens, groups and links, the links, and the groups as text."""
        a = [self.quick.encode_ordinary(f" {word}") if len(word) <= _SHORT else self.first.encode(f" {word}", add_special_tokens=False).ids
             for word in words]
        b = self.second.encode(words, num_threads=1)
        for at, word in enumerate(words):
            whole = f" {word}".encode()
            if b"".join([self.a_bytes[x] for x in a[at]]) != whole or b"".join([self.b_bytes[x] for x in b[at]]) != whole:
                a[at], b[at] = [], []
        tokens = [np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b)]
        counts = [np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b)]
        ends = [np.cumsum(lengths[x]) for lengths, x in zip(self.lengths, tokens, strict=True)]
        starts = [end - lengths[x] for end, lengths, x in zip(ends, self.lengths, tokens, strict=True)]
        at = np.searchsorted(ends[1], ends[0])
        cuts = ends[0][np.r_[ends[1], -1][at] == ends[0]]
        group = [np.searchsorted(cuts, x) for x in ends]

        low, high = np.searchsorted(ends[1], starts[0], "right"), np.searchsorted(starts[1], ends[0])
        partners = high - low
        left = np.repeat(np.arange(len(low)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - low, partners)
        single = np.bincount(group[0][left], minlength=len(cuts)) == 1
        one, other = tokens[0][left], tokens[1][right]
        links = np.where(single[group[0][left]] & (self.same[one] == other), one, (one + 1) << _LOW | other)

        word = np.repeat(np.arange(len(words)), counts[0])
        n_links = np.bincount(word[left], minlength=len(words))
        closes = np.r_[group[0][1:] != group[0][:-1], True][: len(word)]
        n_groups = np.bincount(word[closes], minlength=len(words))
        sizes = np.stack([np.where(counts[0] > 0, counts[0], -1), counts[1], n_groups, n_links], axis=1)

        last = [np.r_[x[1:] != x[:-1], True][: len(x)] for x in group]
        final = np.zeros(len(tokens[1]), dtype=bool)
        final[np.cumsum(counts[1])[counts[1] > 0] - 1] = True
        signs = np.r_[last[0].astype(int), np.where(final, 3, 2 * last[1])]
        order = np.argsort(np.r_[2 * group[0], 2 * group[1] + 1], kind="stable")
        texts = iter("".join(self.numbers[signs[order], np.r_[tokens[0], tokens[1]][order]].tolist()).split("\n"))

        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += [next(texts) if count > 0 else "" for count in counts[0].tolist()]
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, links])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(n_links)])

    def rows(self, texts: list[str | None]) -> Iterator[tuple]:
        """What ``_ALIGNED`` lists after the id, for each text."""
        if len(self.known) > _REMEMBERED:
            self.forget()
        split = [_words(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        for begin in range(0, len(new), _AT_ONCE):
            self.learn(new[begin : begin + _AT_ONCE])
        for words in split:
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            sizes = self.sizes[at]
            if not words or (sizes[:, 0] < 0).any():
                yield 0, 0, 0, 0, "", [], [], [], []
                continue
            digest = hashlib.sha256(";".join([self.groups[word] for word in at.tolist()]).encode()).hexdigest()
            counts = sizes[:, 3]
            places = np.arange(counts.sum()) + np.repeat(self.ends[at] - np.cumsum(counts) + counts, counts)
            links, times = np.unique(self.links[places], return_counts=True)
            cut = np.searchsorted(links, 1 << _LOW)
            yield *sizes.sum(axis=0).tolist(), digest, links[:cut], times[:cut], links[cut:], times[cut:]


def align_tokens(documents: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Tokens, groups and links of every text under two tokenizers, and how common its links are in all texts.

    ``vocabulary`` is the file of a byte-level byte-pair vocabulary, ``model`` that of a
    sentencepiece model whose pieces hold a space at their start only. Both read a space
    and then the text. A link is a pair of tokens, one of each kind, that share a byte.

    Returns one row for each row of ``documents``: ``doc_id``, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links that no other partner of their second
    token beats in number), ``count_sum`` (over the links, how often all texts hold
    that link), and ``groups_sha256``. Texts that are null or empty, or that either
    tokenizer does not give back byte for byte, have no tokens: zeros and no digest.
    Repeated rows count each time. Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as one, open(model, "rb") as other:
        definition, proto = one.read(), other.read()
    files = spark.sparkContext.broadcast((definition, proto))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
        names = [part.split()[0] for part in _ALIGNED.split(", ")]
        for batch in batches:
            for begin, count in slices(batch["text"], 1 << 20):
                rows = aligner.rows(batch["text"].slice(begin, count).to_pylist())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(begin, count), *columns], names)

    folder = scratch_dir(spark, "alignment")
    (
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/aligned")
    )
    aligned = spark.read.parquet(f"{folder}/aligned")
    same = Aligner(definition, proto).same
    _count_pairs(aligned, same).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    # One row for each token of the first vocabulary at most.
    alike = pairs.where("alike").select("a", "count", "best").collect()
    counts, best = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    for a, count, is_best in alike:
        counts[a], best[a] = count, is_best
    vectors = spark.sparkContext.broadcast((counts, best))
    plain = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = vectors.value
        for batch in batches:
            tokens, times = batch["same"].flatten().to_numpy(), batch["same_times"].flatten().to_numpy()
            offsets = np.r_[0, np.cumsum(batch["same"].value_lengths().to_numpy())]
            sums = [np.diff(np.r_[0, np.cumsum(values[tokens] * times)][offsets]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in plain), *map(pa.array, sums)], [*plain, "n_best", "count_sum"])

    known = aligned.select(*plain, "same", "same_times").mapInArrow(
        look_up, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    # Joined by sorting at every size, so that a table of pairs that grows never has to fit into a task.
    others = (
        _pairs(aligned, "row").join(pairs.select("pair", "count", "best").hint("merge"), "pair")
        .groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more"))
    )
    return known.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256",
    )


def _pairs(aligned: DataFrame, *columns: str) -> DataFrame:
    """The pairs of groups that are not one to one, with how often each row holds them."""
    return aligned.select(*columns, F.explode(F.arrays_zip("pairs", "pair_times")).alias("x")).select(
        *columns, F.col("x.pairs").alias("pair"), F.col("x.pair_times").cast("long").alias("times"))


def _count_pairs(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """Every linked pair with its number of links, whether both tokens are alike, and whether it is its second token's commonest."""
    shared = aligned.sparkSession.sparkContext.broadcast(same)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            tokens, times = batch["same"].flatten().to_numpy(), batch["same_times"].flatten().to_numpy()
            totals += np.bincount(tokens, times, minlength=len(totals)).astype(np.int64)
        found = np.flatnonzero(totals)
        pairs = (found + 1) << _LOW | shared.value[found]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals[found])], ["pair", "times"])

    low = (1 << _LOW) - 1
    a, b = (F.shiftright("pair", _LOW) - 1).cast("int"), F.col("pair").bitwiseAND(F.lit(low)).cast("int")
    alike = aligned.select("same", "same_times").mapInArrow(count, "pair long, times long").withColumn("alike", F.lit(True))
    counted = (
        alike.unionByName(_pairs(aligned).withColumn("alike", F.lit(False)))
        .groupBy("pair").agg(F.sum("times").alias("count"), F.max("alike").alias("alike"))
        .select("pair", a.alias("a"), b.alias("b"), "count", "alike")
    )
    most = counted.groupBy("b").agg(F.max("count").alias("most"))
    return counted.join(most, "b").select("pair", "a", "count", "alike", (F.col("count") == F.col("most")).cast("long").alias("best"))
