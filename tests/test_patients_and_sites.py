"""Repeated vaccinations, similar patients, mergeable patient counts, shifts of sites, and differences between builds.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from immunis.operators import analytics, linkage, reach, records, shifts
from tests.rows import raw, record

AS_OF = dt.datetime(2026, 5, 1)


def _fact(spark, rows):
    return records.fact(records.deduplicate(records.validate(records.parse(records.stage(raw(spark, rows))))), AS_OF)


def _given(number: int, day: str, **changes) -> tuple:
    return record(number, UNIQUE_ID=f"E{number}", DATE_AND_TIME=f"{day}T10000000", **changes)


def test_double_vaccinations(spark):
    rows = [_given(1, "20240301"), _given(2, "20240304"), _given(3, "20240304"), _given(4, "20240318"), _given(5, "20240402"),
            _given(6, "20240403", VACCINE_PRODUCT_CODE="other"), _given(7, "20240301", VACCINE_PRODUCT_CODE=" "),
            _given(8, "20240301", VACCINE_PRODUCT_CODE=" "), _given(9, "20240301", NHS_NUMBER="0000000000"), _given(10, "20240301", NHS_NUMBER="0000000000")]
    found = analytics.double_vaccinations(_fact(spark, rows))
    got = {x["vaccination_event_id"]: (x["previous_event_id"], x["days_since_previous"], x["earlier_count"]) for x in found.collect()}
    # Fourteen days count, fifteen do not.
    assert got == {"E2": ("E1", 3, 1), "E3": ("E2", 0, 2), "E4": ("E3", 14, 2)}


def test_waiting_curve_counts_those_still_waiting(spark):
    second = [("1000000001", 10), ("1000000002", 10), ("1000000003", 30)]
    rows = [_given(x, "20240101", NHS_NUMBER=f"100000000{x}") for x in range(1, 6)]
    rows += [_given(10 + x, f"2024{'0111' if days == 10 else '0131'}", NHS_NUMBER=nhs) for x, (nhs, days) in enumerate(second)]
    rows += [_given(20, "20240121", NHS_NUMBER="1000000006")]  # waits for ten days up to the end of the data
    found = analytics.second_dose_waiting_curve(_fact(spark, rows)).orderBy("days").collect()
    assert [(x["days"], x["at_risk"], x["second_doses"]) for x in found] == [(10, 6, 2), (30, 3, 1)]
    assert [x["still_waiting_share"] for x in found] == pytest.approx([4 / 6, 4 / 6 * 2 / 3])


def test_next_dose_is_due_on_the_day_its_interval_ends(spark):
    rows = [_given(1, "20240101", NHS_NUMBER="1000000001"), _given(2, "20240102", NHS_NUMBER="1000000002"),
            _given(3, "20240101", NHS_NUMBER="1000000003", DOSE_SEQUENCE="2"), _given(4, "20240122", NHS_NUMBER="1000000004")]
    intervals = spark.createDataFrame([("930000101", 2, 21)], "indication_code string, dose_number long, min_interval_days long")
    fact = _fact(spark, rows)
    found = analytics.next_dose_call_list(fact, fact, intervals).collect()
    assert [(x["nhs_number"], x["next_dose"], x["due_from"], x["days_waiting"]) for x in found] == [("1000000001", 2, dt.date(2024, 1, 22), 0)]
    later = analytics.next_dose_call_list(fact, fact, intervals, dt.date(2024, 1, 23)).collect()
    assert {x["nhs_number"]: x["days_waiting"] for x in later} == {"1000000001": 1, "1000000002": 0}


def _edits(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_similar_names_are_all_found(spark, most):
    draw = random.Random(most)
    days = [dt.date(1980, 1, 1), dt.date(1980, 1, 2), None]
    people = [(f"{4000000000 + x}", "".join(draw.choices("aáB ", k=draw.randrange(1, 5))), "".join(draw.choices("xyz", k=draw.randrange(1, 5))), draw.choice(days))
              for x in range(150)]
    people += [("0000000000", "a", "x", days[0]), ("123", "a", "x", days[0]), (None, "a", "x", days[0]), ("5000000000", None, "x", days[0]), ("5000000001", "", "", days[0])]
    patients = spark.createDataFrame(people, "nhs_number string, person_forename string, person_surname string, person_dob date")
    usable = [(n, f"{a.strip(' ')} {b.strip(' ')}".upper(), d) for n, a, b, d in people if n and len(n) == 10 and n != "0000000000" and d and a is not None]
    expected = {(a[0], b[0], a[2], a[1], b[1], _edits(a[1], b[1])) for a, b in itertools.combinations(sorted(usable), 2) if a[2] == b[2]}
    found = linkage.patient_fuzzy_matches(patients, most).collect()
    assert sorted(map(tuple, found)) == sorted(x for x in expected if x[5] <= most)


def test_summaries_merge_in_any_order_and_stay_close(spark):
    visits = spark.range(120_000).select(
        F.concat(F.lit("S"), F.col("id") % 3).alias("site_code"), (F.col("id") * 7919 % 50_000).cast("string").alias("nhs_number"),
        F.expr("timestamp_ntz'2026-01-01 10:00:00' + make_dt_interval(CAST(id % 59 AS INT))").alias("vaccination_datetime"))
    stored = reach.site_day_patients(visits)
    once = {(x[0], x[1]): x[3] for x in reach.patients_by_site_and_month(stored).collect()}
    twice = {(x[0], x[1]): x[3] for x in reach.patients_by_site_and_month(stored.unionByName(stored).orderBy(F.rand(1))).collect()}
    assert once == twice
    exact = visits.select("nhs_number").distinct().count()
    assert abs(once[None, None] / exact - 1) < 0.05 and len(once) == (3 + 1) * (2 + 1)


def _least_cuts(own, total) -> list[int]:
    """Every way to cut the days, tried out."""
    days, best = len(own), None
    for number in range(days):
        for cuts in itertools.combinations(range(1, days), number):
            cost = 2 * np.log(days) * number
            for a, b in zip((0, *cuts), (*cuts, days)):
                count = own[a:b].sum()
                cost += -2 * count * np.log(count / total[a:b].sum()) if count else 0
            if best is None or cost < best[0] - 1e-9:
                best = (cost, list(cuts))
    return best[1]


def test_cuts_are_the_best_of_all():
    draw = np.random.default_rng(2)
    for _ in range(40):
        total = draw.integers(5, 60, 9)
        shift = draw.integers(0, 10)
        own = draw.binomial(total, np.where(np.arange(9) < shift, 0.05, 0.6) * draw.random())
        assert shifts.best_cuts(own, total) == _least_cuts(own, total)


def test_a_site_that_closes(spark):
    rows = [(site, dt.datetime(2026, 1, 1 + day, 9)) for day in range(28) for site in ["a"] * 20 + ["b"] * (20 if day < 14 else 0)]
    found = shifts.site_volume_changes(spark.createDataFrame(rows, "site_code string, vaccination_datetime timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [("a", dt.date(2026, 1, 15), 0.5, 1.0), ("b", dt.date(2026, 1, 15), 0.5, 0.0)]
