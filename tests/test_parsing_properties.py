"""Parsing expressions agree with a plain-Python statement of the same rules.

Inputs are generated strings (made up for the test) that mix valid and
invalid shapes: signs, points, spaces, exponents, letters, impossible dates.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from immunis.functions import parsing as P


def _int_expected(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    value = int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return value if -(2**31) <= value <= 2**31 - 1 else None


def _double_expected(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def _date_expected(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
    except ValueError:
        return None


def _datetime_expected(text):
    if text is None:
        return None
    if len(text) >= 15:
        head = text[:15]
        if not re.fullmatch(r"[0-9]{8}T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]", head):
            return None
        day = _date_expected(head[:8])
        if day is None:
            return None
        return dt.datetime(day.year, day.month, day.day, int(head[9:11]), int(head[11:13]), int(head[13:15]))
    day = _date_expected(text)
    return None if day is None else dt.datetime(day.year, day.month, day.day)


def _numbers(rng):
    parts = ["", "-", "+", " ", "1", "2", "5", "9", "0", ".", ".5", ".49", "e", "E", "x", "12", "99999999999"]
    out = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 5))) for _ in range(1500)]
    return out + ["2.5", "-2.5", "1.0", " 1", "0.4999", "2147483647", "2147483648", "-2147483648",
                  "-2147483649", "1.", ".5", "1e2", "0.50", "half", "", None]


def _dates(rng):
    out = []
    for _ in range(1500):
        year = rng.choice([rng.randint(1900, 2100), rng.randint(1000, 9999)])
        month, day = rng.randint(0, 13), rng.randint(0, 32)
        base = f"{year:04d}{month:02d}{day:02d}"
        kind = rng.random()
        if kind < 0.5:
            out.append(base)
        elif kind < 0.8:
            hh, mm, ss = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
            out.append(f"{base}T{hh:02d}{mm:02d}{ss:02d}" + rng.choice(["00", "01", "", "0"]))
        else:
            out.append(rng.choice([base[:7], base + " ", "T" + base, base.replace("0", "O"), "unknown"]))
    return out + [None, "", "20240231", "20240229", "20230229", "20240331T01300001"]


def test_lenient_numbers_match_python(spark):
    rng = random.Random(7)
    values = _numbers(rng)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", P.lenient_int(F.col("v")).alias("i"), P.lenient_double(F.col("v")).alias("d")).collect()
    for r in got:
        assert r.i == _int_expected(r.v), r.v
        assert r.d == _double_expected(r.v), r.v


def test_compact_dates_and_times_match_python(spark):
    rng = random.Random(11)
    values = _dates(rng)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", P.compact_date(F.col("v")).alias("d"),
                    P.compact_datetime(F.col("v")).alias("t")).collect()
    for r in got:
        assert r.d == _date_expected(r.v), r.v
        assert r.t == _datetime_expected(r.v), r.v
