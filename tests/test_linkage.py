"""Record linkage equals a brute-force union-find over the same links."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from immunis.operators import linkage as LK
from immunis.operators import records as R
from immunis.sources import tables


def _union_find(nodes, memberships):
    parent = {u: u for u in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for u, k in memberships:
        if k in first:
            a, b = find(u), find(first[k])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[k] = u
    root = {u: find(u) for u in nodes}
    least = {}
    for u, r in root.items():
        least[r] = min(least.get(r, u), u)
    size = Counter(root.values())
    return {(u, least[root[u]], size[root[u]]) for u in nodes}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_linkage_matches_union_find(spark, data_root, folder):
    raw = tables.vacc_raw(spark, os.path.join(data_root, folder))
    validated = R.validate(R.parse(R.stage(raw)))
    got = {tuple(r) for r in LK.record_linkage(validated).collect()}
    nodes = [r[0] for r in validated.filter("validation_status = 'valid'")
             .select("unique_id").distinct().collect()]
    members = [tuple(r) for r in LK.link_keys(validated).collect()]
    assert got == _union_find(nodes, members)
    assert any(size > 1 for _, _, size in got)


def test_chain_of_links_joins_one_cluster(spark):
    # Made-up rows: a-b share an NHS number, b-c share demographics, c-d share
    # an event id only through a second row of d.
    rows = [
        ("a", "9000000001", "ANN", "LEE", "1990-01-01", "AB1 2CD"),
        ("b", "9000000001", "Bo", "Ray", "1991-01-01", "AB1 2CD"),
        ("c", "9000000009", "bo ", "RAY", "1991-01-01", "ab12cd"),
        ("d", "9000000009", "Di", "Kay", "1992-01-01", "XY1 2ZZ"),
        ("e", "0000000000", "Ed", "Fox", "1993-01-01", "ZZ1 1ZZ"),
        ("f", "0000000000", "Flo", "Gee", "1994-01-01", "ZZ2 2ZZ"),
    ]
    df = spark.createDataFrame(
        [(u, n, f, s, d, p, "valid") for u, n, f, s, d, p in rows],
        "unique_id string, nhs_number string, person_forename string, person_surname string, "
        "person_dob string, person_postcode string, validation_status string",
    ).selectExpr("unique_id", "nhs_number", "person_forename", "person_surname",
                 "cast(person_dob as date) as person_dob", "person_postcode", "validation_status")
    out = {r.unique_id: (r.cluster_id, r.cluster_size) for r in LK.record_linkage(df).collect()}
    assert out["a"] == out["b"] == out["c"] == out["d"] == ("a", 4)
    assert out["e"] == ("e", 1) and out["f"] == ("f", 1)
