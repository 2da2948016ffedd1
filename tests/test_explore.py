"""Browsing the published layers: page bounds, unknown tables, empty queries."""

from __future__ import annotations

import pytest
from immunis.plans import jobs, publish


@pytest.fixture(scope="module")
def published(spark, sf0001):
    jobs.publish_layers(spark, sf0001).collect()
    return spark


def test_an_empty_query_builds_nothing(spark, sf0001, monkeypatch):
    def build(*args):
        raise AssertionError("nothing may be built")

    monkeypatch.setattr(jobs, "build_models", build)
    with pytest.raises(ValueError, match="empty query"):
        jobs.adhoc_sql(spark, sf0001, "  ")


def test_sql_over_the_raw_table(spark, sf0001):
    rows = jobs.adhoc_sql(spark, sf0001, "SELECT count(*) AS n FROM staging.raw_vaccinations").first().n
    assert rows == jobs.stage_records(spark, sf0001).count()


def test_publishing_one_table_computes_no_other_mart(spark, sf0001, monkeypatch):
    def unasked(*_):
        raise AssertionError("a model was computed that nobody asked for")

    for name in ("dim_patient", "dim_site", "dim_vaccine", "mart_vaccination_summary"):
        monkeypatch.setitem(publish._MODELS, name, (*publish._MODELS[name][:2], unasked))
    assert jobs.table_preview(spark, sf0001).count() == 5
    assert jobs.adhoc_sql(spark, sf0001).count() > 0
