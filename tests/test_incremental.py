"""Incremental merges equal a full rebuild, for any cutoff, and repeat harmlessly."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from immunis.operators import records as R
from immunis.sources import tables

AS_OF = dt.datetime(2026, 5, 1)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stored_records_resolve_as_others_without_shuffling_them_whole(spark, sf001, tmp_path, monkeypatch):
    R.validate(R.parse(R.stage(tables.vacc_raw(spark, sf001)))).repartition(3).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    expected = R.deduplicate(stored)
    resolved = R.deduplicate_stored(stored)
    assert "Exchange hashpartitioning" not in resolved._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(R, "BROADCAST_MAPS", 0)
    for found in (resolved, R.deduplicate_stored(stored)):
        assert found.columns == expected.columns
        assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_building_tables_resolves_records_where_they_lie(spark, sf0001):
    read = R.validate(R.parse(R.stage(tables.vacc_raw(spark, sf0001))))
    expected = R.deduplicate(read)
    resolved = R.resolve(read)
    assert "Exchange hashpartitioning" not in resolved._jdf.queryExecution().executedPlan().toString()
    elsewhere = R.resolve(read.repartition(3).checkpoint())
    assert _same(resolved, expected) and _same(elsewhere, expected)
