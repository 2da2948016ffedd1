"""Token alignment against a plain count over all pairs of tokens. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from immunis.llm import alignment

SIGNS = ["a", "the", "tokenisation", "'s", " ", "  ", "\n", "\t", "é", "ﬁ", "\xa0", "1", "2024", "!?", "<s>", "<|endoftext|>", "漢字", "😀", "\x1c", "\r", "\x00"]


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _expected(rows: list[tuple], files: tuple[str, str]) -> list[tuple]:
    """Each text given whole to both tokenizers, and every pair of its tokens compared."""
    with open(files[0], encoding="utf-8") as one, open(files[1], "rb") as other:
        made = alignment.Aligner(one.read(), other.read())
    texts, counts = [], Counter()
    for number, text in rows:
        a = made.first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = made.second.encode(text) if text else []
        pieces = [made.a_bytes[x] for x in a], [made.b_bytes[x] for x in b]
        if not text or not b"".join(pieces[0]) == b"".join(pieces[1]) == f" {text}".encode():
            texts.append((number, 0, 0, [], [], ""))
            continue
        spans = []
        for tokens, own in zip((a, b), pieces):
            at, found = 0, []
            for token, piece in zip(tokens, own):
                found.append((at, at + len(piece), token))
                at += len(piece)
            spans.append(found)
        links = [(x, y) for begin, end, x in spans[0] for start, stop, y in spans[1] if begin < stop and start < end]
        cuts = sorted({x[1] for x in spans[0]} & {x[1] for x in spans[1]})
        groups = ["|".join(",".join(str(x) for begin, _, x in found if low <= begin < high) for found in spans) for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        texts.append((number, len(a), len(b), groups, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    return [(number, a, b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for number, a, b, groups, links, digest in texts]


def test_matches_a_plain_count(spark, files):
    draw = random.Random(2)
    rows = [(x, "".join(draw.choices(SIGNS, k=draw.randrange(40)))) for x in range(300)]
    rows += [(400, None), (401, ""), (402, " "), (403, "  "), (404, "literal ▁ mark"), rows[7], (None, "no id"), (405, "x" * 3000)]
    documents = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, row int, pairs int").repartition(4)
    found = alignment.align_tokens(documents, *files)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_expected(rows, files), key=str)
    assert alignment.align_tokens(documents.limit(0), *files).count() == 0


def test_long_text_and_forgetting(files, monkeypatch):
    with open(files[0], encoding="utf-8") as one, open(files[1], "rb") as other:
        definition, model = one.read(), other.read()
    monkeypatch.setattr(alignment, "_REMEMBERED", 50)
    monkeypatch.setattr(alignment, "_AT_ONCE", 7)
    text = " ".join(random.Random(1).choices([f"w{x}é" for x in range(400)], k=100_000))
    made = alignment.Aligner(definition, model)
    (long,), (short,), (again,) = (list(made.rows([x])) for x in (text, "one two", text))
    assert long[0] == len(made.first.encode(f" {text}", add_special_tokens=False).ids) and long[1] == len(made.second.encode(text))
    assert [str(x) for x in long] == [str(x) for x in again] and short[0] == 2
