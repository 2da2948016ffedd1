"""Column expressions that type the feed's text values.

Every function maps a string ``Column`` to a typed ``Column`` and yields NULL
where a value does not parse, so one bad value never fails a whole job; the
``strict`` variants raise instead. All of them are built-in JVM expressions
and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value shapes. Java's $ also matches before a final newline, so the
# patterns anchor with \A and \z.
EIGHT_DIGITS = r"\A[0-9]{8}\z"
COMPACT_DATETIME_PREFIX = r"\A[0-9]{8}T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
INTEGER_LIKE = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
DECIMAL_LIKE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def compact_date(c: Column, strict: bool = False) -> Column:
    """``YYYYMMDD`` to a DATE; NULL unless exactly eight digits forming a real day."""
    value = F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))
    if strict:
        failed = F.raise_error(F.concat(F.lit("not a YYYYMMDD date: "), c)).cast("date")
        return F.when(c.isNull() | value.isNotNull(), value).otherwise(failed)
    return value


def compact_datetime(c: Column) -> Column:
    """Vaccination time from ``YYYYMMDDThhmmss`` plus an ignored zone suffix.

    With 15 or more characters the first 15 are read as date and time of day;
    a shorter value is read as a ``YYYYMMDD`` date at midnight. The zone suffix
    is dropped, so the result is the supplier's wall-clock time whatever the
    session time zone. The shape test and the calendar test guard the parse,
    which therefore never fails.
    """
    head = F.substring(c, 1, 15)
    real_day = F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd").isNotNull()
    with_time = F.when(
        head.rlike(COMPACT_DATETIME_PREFIX) & real_day,
        F.to_timestamp_ntz(head, F.lit("yyyyMMdd'T'HHmmss")),
    )
    date_only = compact_date(c).cast("timestamp_ntz")
    return F.when(F.length(c) >= 15, with_time).otherwise(date_only)


def lenient_int(c: Column) -> Column:
    """A decimal number rounded half away from zero to an int, else NULL.

    The value is trimmed of spaces first. Rounding half away from zero only
    needs the integer part and the first fractional digit, so no precision is
    lost on long fractions; a result outside the int range is NULL.
    """
    t = F.trim(c)
    sign = F.when(F.startswith(t, F.lit("-")), F.lit(-1)).otherwise(F.lit(1))
    whole = F.regexp_extract(t, r"([0-9]+)", 1).try_cast("bigint")
    bump = (F.regexp_extract(t, r"\.([5-9])", 1) != F.lit("")).cast("bigint")
    return F.when(t.rlike(INTEGER_LIKE), F.try_multiply(sign, F.try_add(whole, bump)).try_cast("int"))


def lenient_double(c: Column) -> Column:
    """A decimal number, exponent allowed, as a DOUBLE; NULL otherwise."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_LIKE), t.try_cast("double"))


def action(c: Column) -> Column:
    """Action flag lower-cased, not trimmed."""
    return F.lower(c)


def primary_source(c: Column) -> Column:
    """True only for ``TRUE`` in any case, false for anything else, NULL for NULL."""
    return F.upper(c) == F.lit("TRUE")


def is_blank(c: Column) -> Column:
    """NULL, or empty once spaces are trimmed."""
    return c.isNull() | (F.trim(c) == F.lit(""))
