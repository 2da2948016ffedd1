"""Shape rules of the feed specification, as anchored Java regular expressions.

The patterns test shape only (``20240231`` passes the date shape but does not
parse). They anchor with ``\\A`` and ``\\z`` so a whole value must match, and
use ASCII classes only.
"""

from __future__ import annotations

from pyspark.sql import Column

# Shape patterns of the feed specification, unanchored, as written in the spec
# checks: NHS number, numeric code, compact date, compact date-time with zone,
# their loose variants, and the UK postcode shape.
NHS = r"[0-9]{10}"
DIGITS = r"[0-9]+"
DATE = r"[0-9]{4}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])"
DATETIME = DATE + r"T[0-9]{8}"
DATE_LOOSE = r"[0-9]{8}"
DATETIME_LOOSE = r"[0-9]{8}T[0-9]{6,8}"
POSTCODE = r"[A-Z]{1,2}[0-9][0-9A-Z]? [0-9][A-Z]{2}"
POSTCODE_ANY_SPACE = r"[A-Z]{1,2}[0-9][0-9A-Z]?\s[0-9][A-Z]{2}"
DECIMAL = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def whole(pattern: str) -> str:
    """Anchor a pattern so it must match the entire value."""
    return r"\A(?:" + pattern + r")\z"


def matches(c: Column, pattern: str) -> Column:
    """True when the whole value has the shape; NULL for NULL."""
    return c.rlike(whole(pattern))
