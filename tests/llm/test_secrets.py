"""Credentials by pattern and by format. All credentials here are made up for the tests."""

from __future__ import annotations

import random

from immunis.llm import secrets

HEX, LETTERS = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def _drawn(signs: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(signs, k=length))


def _texts() -> list[str]:
    plain = [f"the {_drawn('aeioulnrst', 18, x)} and {_drawn('0123456789', 16, x)} stay" for x in range(200)]
    return plain + [f"api-key AK{x} token = {_drawn(HEX, 40, x)}; AKIA{_drawn(LETTERS, 16, x)}" for x in range(100)]


def test_known_spans():
    key, access = _drawn(HEX, 40, 1), f"AKIA{_drawn(LETTERS, 16, 1)}"
    text = f'é API_KEY": "{key}" and {access}, Password: abc secret=token=x passwd = short1'
    spans = [(kind, text[start:end]) for start, kind, end, _ in secrets.known_spans(text)]
    assert spans == [("assign", f'API_KEY": "{key}'), ("hex", key), ("access", access), ("assign", "secret=token=x"), ("assign", "passwd = short1")]
    # A value that is too short is passed over with all it holds, and only ASCII letters tell a key.
    assert secrets.known_spans("secret=token: abcdefgh ſecret=abcdefgh " + "f" * 23 + " AKIA123456789012345") == []
    assert secrets.known_spans("secret=ab token=abcdef")[0][2:] == (22, "abcdef")


def test_formats_find_bare_credentials_only(spark):
    documents = spark.createDataFrame([(x, text) for x, text in enumerate(_texts())], "doc_id long, text string").repartition(3)
    examples = secrets.labelled_credentials(documents, most=150)
    assert {kind: len(found) for kind, found in examples.items()} == {"assign": 100, "access": 100, "hex": 100, "ordinary": 150}
    formats = secrets.Formats.fit(examples)
    bare = _drawn(HEX, 20, 999)
    rows = [(1, f"see é {bare} here"), (2, "w" * 2_000_000), (3, None), (4, ""), (5, _texts()[0]), (5, _texts()[0]), (None, _texts()[-1])]
    odd = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], "doc_id long, text string, spans string, start int")
    found = sorted(((x["doc_id"], x["spans"]) for x in secrets.scan_secrets(odd, formats).collect()), key=str)
    kinds = {number: [(span["kind"].removesuffix("_like"), span["start"], span["end"]) for span in spans] for number, spans in found}
    assert len(found) == 7 and [kinds[x] for x in (2, 3, 4, 5)] == [[]] * 4
    assert [span[1:] for span in kinds[1]] == [(6, 26)] and kinds[1][0][0] in ("assign", "hex")
    assert [span[0] for span in kinds[None]] == ["assign", "hex", "access"]
    assert secrets.scan_secrets(odd.limit(0), formats).count() == 0


def test_without_examples(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    formats = secrets.Formats.fit(secrets.labelled_credentials(empty))
    assert formats.judge(_drawn(HEX, 40, 3)) is None


def test_automaton_learns_a_loop_behind_a_start():
    made = secrets.Automaton.infer([f"AKIA{_drawn(LETTERS, 16, x)}" for x in range(300)])
    alike, other = f"AKIA{_drawn(LETTERS, 16, 5000)}", f"BKIA{_drawn(LETTERS, 16, 5000)}"
    assert made.score(alike) > made.score(other) + 0.2
    assert made.score(alike) > made.score(alike.lower()) + 1
