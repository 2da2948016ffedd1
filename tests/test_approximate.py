"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from immunis.operators import analytics as A
from immunis.operators import records as R
from immunis.sources import tables


def test_distinct_patients_within_bound(spark, data_root):
    raw = tables.vacc_raw(spark, os.path.join(data_root, "sf0.01"))
    deduped = R.deduplicate(R.validate(R.parse(R.stage(raw))))
    approx = A.approx_unique_patients_by_site_date(deduped)
    exact = (
        deduped.withColumn("vaccination_date", F.to_date("vaccination_datetime"))
        .groupBy("site_code", "vaccination_date")
        .agg(F.count_distinct("nhs_number").alias("exact"), F.count(F.lit(1)).alias("rows"))
    )
    rows = approx.join(exact, ["site_code", "vaccination_date"]).collect()
    assert len(rows) == approx.count() == exact.count() > 0
    for r in rows:
        assert r.event_count == r.rows
        assert r.approx_unique_patients <= r.event_count
        bound = 1 if r.exact < 20 else 0.05 * r.exact
        assert abs(r.approx_unique_patients - r.exact) <= bound


def test_distinct_patients_do_not_depend_on_partitioning(spark, sf0001):
    raw = tables.vacc_raw(spark, sf0001)
    deduped = R.deduplicate(R.validate(R.parse(R.stage(raw))))
    a = A.approx_unique_patients_by_site_date(deduped)
    b = A.approx_unique_patients_by_site_date(deduped.repartition(3, "nhs_number"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latency_quantiles_within_rank_bound(spark, data_root):
    raw = tables.vacc_raw(spark, os.path.join(data_root, "sf0.01"))
    parsed = R.parse(R.stage(raw))
    got = {r.site_code: r for r in A.load_latency_quantiles(parsed).collect()}
    values: dict = {}
    for r in A._latency(parsed).collect():
        values.setdefault(r.site_code, []).append(r.latency_hours)
    assert set(got) == set(values)
    for site, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[site].records == n
        for q, estimate in ((0.5, got[site].p50_latency_hours), (0.95, got[site].p95_latency_hours)):
            assert estimate in xs
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == estimate]
            allowed = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= allowed
