"""Words of a batch of texts as 64-bit hashes, straight from an Arrow column's bytes.

The operators compare runs of words over whole texts. Here a batch's UTF-8 bytes
are split and hashed with numpy in pieces of bounded size, so that one very long
text costs no more working memory than many short ones. No Python object is made
for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that are hashed at a time; working memory is about forty times this.
PIECE_BYTES = 1 << 19
_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class WordRule:
    """What separates words, and whether A-Z count as a-z."""

    separators: bytes
    fold_case: bool

    @cached_property
    def is_separator(self) -> np.ndarray:
        found = np.zeros(256, dtype=bool)
        found[list(self.separators)] = True
        return found

    @cached_property
    def byte_values(self) -> np.ndarray:
        codes = np.arange(256, dtype=np.uint64)
        if self.fold_case:
            codes[65:91] += np.uint64(32)
        return mix(codes + np.uint64(1))


_SPACES = b"\t\n\x0b\x0c\r "
#: Words as written, parted by ASCII white space.
EXACT = WordRule(_SPACES, fold_case=False)
#: The same words with A-Z lower-cased.
FOLDED = WordRule(_SPACES, fold_case=True)
#: Runs of ASCII letters and digits and of all non-ASCII characters, A-Z lower-cased.
ALPHANUMERIC = WordRule(
    bytes(x for x in range(128) if not chr(x).isalnum()), fold_case=True
)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Tables:
    """Powers of the byte step and of its inverse, grown on demand."""

    size = 0

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > cls.size:
            cls.size = max(count, 2 * PIECE_BYTES)
            cls.up = _powers(_BYTE_STEP, cls.size)
            cls.down = _powers(pow(_BYTE_STEP, -1, 1 << 64), cls.size)
        return cls.up, cls.down


@dataclass
class Texts:
    """A batch of texts: their bytes, and where each begins (nulls are empty)."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
        return cls(whole[at[0] : at[-1]], at - at[0])

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    def _cut(self, at: int, rule: WordRule) -> int:
        """The first place from ``at`` on where no word is split."""
        document = np.searchsorted(self.offsets, at)
        end = int(self.offsets[document]) if document < len(self.offsets) else len(self.data)
        while at < end:
            found = rule.is_separator[self.data[at : min(end, at + 4096)]]
            if found.any():
                return at + int(found.argmax())
            at += len(found)
        return end

    def words(self, rule: WordRule, stem: int | None = None) -> Words:
        """All words of the texts; with ``stem``, each is known by its first so many bytes."""
        hashes, places, counts = [], [], np.zeros(len(self.offsets), dtype=np.int64)
        begin = 0
        while begin < len(self.data):
            end = begin + PIECE_BYTES
            end = len(self.data) if end >= len(self.data) else max(self._cut(end, rule), begin + 1)
            piece = self.data[begin:end]
            inside = ~rule.is_separator[piece]
            first, last = inside.copy(), inside.copy()
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            low, high = np.searchsorted(self.offsets, (begin + 1, end))
            edges = self.offsets[low:high] - begin
            first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            if stem is not None:
                ends = np.minimum(ends, starts + stem)
            up, down = _Tables.upto(len(piece) + 1)
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(rule.byte_values[piece] * up[: len(piece)], out=sums[1:])
            hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
            places.append(starts + begin)
            counts += np.searchsorted(starts, np.clip(self.offsets - begin, 0, len(piece)))
            begin = end
        if not hashes:
            return Words(np.empty(0, np.uint64), counts, np.empty(0, np.int64))
        return Words(np.concatenate(hashes), counts, np.concatenate(places))


@dataclass
class Words:
    """Hashes of all words of a batch, the number of each text's first word, and where words begin in the bytes."""

    hashes: np.ndarray
    offsets: np.ndarray
    places: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def starts(self, length: int) -> np.ndarray:
        """Positions at which a run of ``length`` words lies in one text."""
        whole = np.ones(max(len(self.hashes) - length + 1, 0), dtype=bool)
        for back in range(1, length):
            ends = self.offsets[1:-1] - back
            whole[ends[(ends >= 0) & (ends < len(whole))]] = False
        return np.flatnonzero(whole)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``length`` words that lie in one text, and where they start."""
        starts = self.starts(length)
        return mix(rolling(self.hashes, length)[starts]), starts

    def windows_at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The hashes that ``windows`` gives for these starts alone."""
        total = np.zeros(len(starts), dtype=np.uint64)
        for ahead in range(length):
            total = total * np.uint64(_WORD_STEP) + self.hashes[starts + ahead]
        return mix(total)

    def documents(self, positions: np.ndarray) -> np.ndarray:
        """The row of the text that holds each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def rolling(hashes: np.ndarray, length: int, step: int = _WORD_STEP) -> np.ndarray:
    """Order-sensitive hash of every run of ``length`` consecutive values."""
    count = max(len(hashes) - length + 1, 0)
    if length == 1 or not count:
        return hashes[:count]
    half = length // 2
    part = rolling(hashes, half, step)
    doubled = part[: len(part) - half] * np.uint64(pow(step, half, 1 << 64)) + part[half:]
    if length % 2:
        return doubled[:count] * np.uint64(step) + hashes[length - 1 :]
    return doubled


def slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges (begin, length) of about ``most_bytes`` of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    begin = 0
    while begin < len(column):
        before = ends[begin - 1] if begin else 0
        end = max(int(np.searchsorted(ends, before + most_bytes, side="right")), begin + 1)
        yield begin, end - begin
        begin = end
