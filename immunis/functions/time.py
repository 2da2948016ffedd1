"""Time helpers: wall-clock literals and hour differences that ignore zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wallclock(ts: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding exactly this wall-clock time."""
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def stamp(ts: dt.datetime) -> Column:
    """A build-time stamp (TIMESTAMP) for this wall-clock time in the session zone."""
    return wallclock(ts).cast("timestamp")


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double.

    Both are wall-clock TIMESTAMP_NTZ values, so the difference is taken on
    the clock faces; a daylight-saving change in the session zone does not
    add or remove an hour.
    """
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3_600_000_000.0)


def iso_text(ts: dt.datetime) -> str:
    """``YYYY-MM-DDThh:mm:ss``, plus ``.ffffff`` only when there are microseconds."""
    return ts.replace(tzinfo=None).isoformat(sep="T")
