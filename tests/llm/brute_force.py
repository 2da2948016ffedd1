"""Plain-Python statements of what the operators compute, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict


def remaining_words(documents: list[tuple[int, str | None]], passage: int) -> dict[int, tuple[int, int, str]]:
    first = {}
    texts = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc_id, text in documents}
    for doc_id in sorted(texts):
        words = texts[doc_id]
        for at in range(len(words) - passage + 1):
            first.setdefault(tuple(words[at : at + passage]), doc_id)
    out = {}
    for doc_id, words in texts.items():
        gone = set()
        for at in range(len(words) - passage + 1):
            if first[tuple(words[at : at + passage])] < doc_id:
                gone.update(range(at, at + passage))
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda x: x[0].lower(), text or "")


def duplicate_groups(documents: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for doc_id, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        sets[doc_id] = {tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()
    root = {x: x for x in sets}

    def find(at: int) -> int:
        while root[at] != at:
            at = root[at]
        return at

    holders = defaultdict(list)
    for doc_id in sorted(sets):
        near = {other for shingle in sets[doc_id] for other in holders[shingle]}
        for other in near:
            common = len(sets[doc_id] & sets[other])
            if 100 * common >= 75 * (len(sets[doc_id]) + len(sets[other]) - common):
                a, b = find(doc_id), find(other)
                root[max(a, b)] = min(a, b)
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    return {x: (len(sets[x]), find(x), find(x) == x) for x in sets}


def overlaps(documents: list[tuple[int, str | None]], items: list[tuple[object, str | None]], window: int = 10) -> dict[int, tuple]:
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    runs = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            runs[tuple(words[at : at + size])].add(str(item_id))
    sizes = {len(x) for x in runs}
    out = {}
    for doc_id, text in documents:
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if names := runs.get(tuple(words[at : at + size])):
                    found |= names
                    hit.update(range(at, at + size))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return out
