"""The temporal list join against a replay of every list's changes for each capture."""

from __future__ import annotations

import datetime as dt
import random

from immunis.llm.url_lists import filter_urls

DOMAINS = ["example", "a.example", "b.a.example", "c.b.a.example", "other.example", "ba.example"]


def _active(changes, domain, moment):
    """Lists whose latest change for the domain up to this moment put it on the list."""
    found = set()
    for name in {x[0] for x in changes}:
        past = [(at, listed) for other, entry, listed, at in changes if (other, entry) == (name, domain) and at <= moment]
        if past and max(past)[1]:
            found.add(name)
    return found


def test_lists_equal_a_replay_of_their_changes(spark):
    draw = random.Random(11)
    moment = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(hours=draw.randrange(60))
    # Few moments, so that changes and captures often fall together.
    changes = [(draw.choice(["spam", "adult", "malware"]), draw.choice(DOMAINS), draw.random() < 0.5, moment()) for _ in range(150)]
    captures = [(page, draw.choice(DOMAINS), moment()) for page in range(600)]
    found = filter_urls(
        spark.createDataFrame([(page, f"https://{host}/x", at) for page, host, at in captures], "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list_name string, domain string, listed boolean, changed_at timestamp"),
    ).collect()
    expected = {}
    for page, host, at in captures:
        parts = host.split(".")
        expected[page] = sorted(set().union(*(_active(changes, ".".join(parts[n:]), at) for n in range(len(parts)))))
    assert len(found) == len(captures)
    assert {x["page_id"]: x["lists"] for x in found} == expected
    assert all(x["blocked"] == bool(x["lists"]) for x in found)
    assert 0 < sum(x["blocked"] for x in found) < len(found)
