"""Credentials in texts: known patterns, and strings in the formats that those patterns teach.

Patterns find credentials that stand beside a telling word or have a telling start.
Those are examples of the formats in which credentials come. From the examples of each
kind a probabilistic automaton is inferred: they form a prefix tree, and states whose
continuations do not differ significantly are merged. A last automaton learns how long
strings look that are no credentials. Then every long string of a text is scored by
all of them. A string is reported if a format explains it about as well as its own
examples, and far better than the ordinary strings do.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunis.llm.words import slices

#: Kinds of credentials that patterns find, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings long enough to be a credential without anything that tells so.
_STRING = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Signs that such strings are made of.
_SIGNS = 66
#: How far, in the mean log-likelihood of a sign, a string may fall behind a format's own examples, and must surpass ordinary strings.
_BEHIND, _AHEAD = 0.1, 1.0

_SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def known_spans(text: str) -> list[tuple[int, str, int, str]]:
    """What the patterns find, by start, then kind: start, kind, end and the credential itself."""
    found = []
    if "=" in text or ":" in text:
        for match in _ASSIGN.finditer(text):
            # A short value is passed over as a whole, so that no later part of it counts.
            if len(match[2]) >= 6:
                found.append((match.start(), 0, match.end(), match[2]))
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        found += [(match.start(), kind, match.end(), match[0]) for match in pattern.finditer(text)]
    return [(start, KINDS[kind], end, value) for start, kind, end, value in sorted(found)]


def other_strings(text: str, known: list[tuple[int, str, int, str]]) -> Iterator[re.Match]:
    """Long strings that no known span touches."""
    starts = [span[0] for span in known]
    ends, furthest = [], 0
    for span in known:
        furthest = max(furthest, span[2])
        ends.append(furthest)
    for match in _STRING.finditer(text):
        before = bisect_left(starts, match.end())
        if not before or ends[before - 1] <= match.start():
            yield match


@dataclass
class Automaton:
    """States with the counts of what followed in the examples: the signs, their next states, and the end."""

    following: list[dict[str, int]] = field(default_factory=lambda: [{}])
    counts: list[dict[str, int]] = field(default_factory=lambda: [{}])
    visits: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])

    @classmethod
    def infer(cls, examples: list[str], *, doubt: float = 0.05) -> Automaton:
        """Merge the states of the examples' prefix tree unless they differ with a chance of error below ``doubt``."""
        made = cls()
        for example in examples:
            made._add(example)
        width = math.sqrt(0.5 * math.log(2 / doubt))
        settled, open_ = [0], [(0, sign) for sign in sorted(made.following[0])]
        while open_:
            # The best-attested state is judged first.
            open_.sort(key=lambda edge: -made.counts[edge[0]][edge[1]])
            state, sign = open_.pop(0)
            new = made.following[state][sign]
            alike = next((old for old in settled if made._alike(old, new, width)), None)
            if alike is None:
                settled.append(new)
            else:
                made.following[state][sign] = alike
                made._fold(alike, new)
            own = set(settled)
            open_ = [(old, sign) for old in settled for sign, after in sorted(made.following[old].items()) if after not in own]
        return made

    def _add(self, example: str) -> None:
        state = 0
        self.visits[0] += 1
        for sign in example:
            self.counts[state][sign] = self.counts[state].get(sign, 0) + 1
            if sign not in self.following[state]:
                self.following[state][sign] = len(self.visits)
                for column, empty in ((self.following, {}), (self.counts, {}), (self.visits, 0), (self.ends, 0)):
                    column.append(empty)
            state = self.following[state][sign]
            self.visits[state] += 1
        self.ends[state] += 1

    def _alike(self, old: int, new: int, width: float) -> bool:
        """Whether nothing speaks against both states having the same continuations."""
        waiting = [(old, new)]
        while waiting:
            one, other = waiting.pop()
            bound = width * (self.visits[one] ** -0.5 + self.visits[other] ** -0.5)
            if bound >= 1:  # too few examples to tell, here and further on
                continue
            shares = [(self.ends[one], self.ends[other])]
            shares += [(self.counts[one].get(sign, 0), self.counts[other].get(sign, 0)) for sign in self.counts[one].keys() | self.counts[other].keys()]
            if any(abs(a / self.visits[one] - b / self.visits[other]) > bound for a, b in shares):
                return False
            waiting += [(self.following[one][sign], after) for sign, after in self.following[other].items() if sign in self.following[one]]
        return True

    def _fold(self, old: int, new: int) -> None:
        """Add the counts of ``new`` and of all that follows it to ``old``."""
        waiting = [(old, new)]
        while waiting:
            one, other = waiting.pop()
            self.visits[one] += self.visits[other]
            self.ends[one] += self.ends[other]
            for sign, after in self.following[other].items():
                self.counts[one][sign] = self.counts[one].get(sign, 0) + self.counts[other][sign]
                if sign in self.following[one]:
                    waiting.append((self.following[one][sign], after))
                else:
                    self.following[one][sign] = after

    def score(self, text: str) -> float:
        """Mean log-likelihood of a string's signs, whatever its length; signs never seen in a state leave it as it is."""
        state, total = 0, 0.0
        for sign in text:
            total += math.log((self.counts[state].get(sign, 0) + 1 / _SIGNS) / (self.visits[state] + 1))
            state = self.following[state].get(sign, state)
        return total / max(len(text), 1)


@dataclass
class Formats:
    """An automaton for each kind of credential with the least score that fits it, and one for other strings."""

    kinds: dict[str, tuple[Automaton, float]]
    ordinary: Automaton

    @classmethod
    def fit(cls, examples: dict[str, list[str]], *, least_examples: int = 20) -> Formats:
        """Learn from credentials by kind, and from ``ordinary`` strings; kinds with too few examples are left out.

        The least score lies a little below what all but the lowest hundredth of a kind's own examples reach.
        """
        kinds = {}
        for kind in sorted(examples.keys() - {ORDINARY}):
            own = sorted(examples[kind])
            if len(own) >= least_examples:
                made = Automaton.infer(own)
                kinds[kind] = (made, sorted(map(made.score, own))[len(own) // 100] - _BEHIND)
        return cls(kinds, Automaton.infer(sorted(examples.get(ORDINARY, []))))

    def judge(self, text: str) -> tuple[str, float] | None:
        """The kind whose format a string has, and its score; None if it has none."""
        scores = [(made.score(text), kind) for kind, (made, least) in self.kinds.items()]
        fitting = [(score, kind) for score, kind in scores if score >= self.kinds[kind][1]]
        if not fitting or max(fitting)[0] < self.ordinary.score(text) + _AHEAD:
            return None
        score, kind = max(fitting)
        return kind, score


def labelled_credentials(documents: DataFrame, *, most: int = 500, most_chars: int = 200) -> dict[str, list[str]]:
    """Different credentials that the patterns find, by kind, and other long strings, ``most`` of each at most.

    All texts are searched; which strings are drawn depends on their hash only. Strings
    above ``most_chars`` are not drawn.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, count in slices(batch["text"], 4 << 20):
                found = set()
                for text in filter(None, batch["text"].slice(begin, count).to_pylist()):
                    known = known_spans(text)
                    found.update((kind, value) for _, kind, _, value in known if len(value) <= most_chars)
                    found.update((ORDINARY, x[0]) for x in other_strings(text, known) if x.end() - x.start() <= most_chars)
                yield pa.RecordBatch.from_pylist([{"kind": kind, "value": value} for kind, value in found],
                                                 pa.schema([("kind", pa.string()), ("value", pa.string())]))

    place = "ROW_NUMBER() OVER (PARTITION BY kind ORDER BY xxhash64(value), value) AS place"
    strings = documents.select("text").mapInArrow(find, "kind string, value string").distinct().selectExpr("*", place)
    examples: dict[str, list[str]] = {}
    for row in strings.where(F.col("place") <= most).collect():  # at most four kinds
        examples.setdefault(row["kind"], []).append(row["value"])
    return examples


def scan_secrets(documents: DataFrame, formats: Formats) -> DataFrame:
    """Where each text holds credentials.

    Returns one row for each row of ``documents``: ``doc_id`` and ``spans``, by start.
    A span has its ``kind``, ``start`` and ``end`` in code points (end exclusive) and, if
    it was found by its format, a ``score``; the kind is then that of the format with
    ``_like`` added. Null and empty texts have no spans. Only ``doc_id`` and ``text`` are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(formats)
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def spans(text: str | None, formats: Formats) -> list[dict]:
        if not text:
            return []
        known = known_spans(text)
        found = [{"kind": kind, "start": start, "end": end, "score": None} for start, kind, end, _ in known]
        for match in other_strings(text, known):
            if judged := formats.judge(match[0]):
                found.append({"kind": f"{judged[0]}_like", "start": match.start(), "end": match.end(), "score": judged[1]})
        return sorted(found, key=lambda span: span["start"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, count in slices(batch["text"], 4 << 20):
                found = [spans(text, shared.value) for text in batch["text"].slice(begin, count).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(begin, count), pa.array(found, kind_of)], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {_SPANS}")
