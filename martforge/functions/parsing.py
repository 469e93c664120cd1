"""Reading rules for the all-text raw feeds.

The feeds carry numbers and dates as text, often malformed.  These rules are
deliberately strict and engine-independent, so results never depend on the
session's ANSI setting or on the JVM's permissive number parser (which would
accept ``1d``, ``0x1p3`` or ``inf``).  A value that does not follow the rule
reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space.
WHITE_SPACE = " \t\n\r\f\u000b"

# Integer text: optional sign, digits with an optional fraction, or a bare fraction.
INT_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Number text: plain or exponent decimal notation.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Date text: ISO yyyy-mm-dd, optionally followed by 'T' or a space and more.
DATE_TEXT = r"(?s)^\d{4}-\d{2}-\d{2}([T ].*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def int_text(c) -> Column:
    """Integer text truncated toward zero ('2.5' is 2, '.5' is 0, '-0.7' is 0).

    Anything else ('x', '1e2', '1,000') or a value beyond 32 bits is null.
    """
    t = stripped(c)
    # Sign and whole digits; a trailing '0' makes '', '+' and '-' read as 0
    # and is divided away again.  Beyond 18 digits the long cast gives null.
    padded = F.concat(F.regexp_extract(t, r"^[+-]?\d*", 0), F.lit("0")).try_cast("bigint")
    value = (padded / 10).cast("bigint")
    in_range = value.between(-(2 ** 31), 2 ** 31 - 1)
    return F.when(t.rlike(INT_TEXT) & in_range, value.cast("int")).cast("int")


def number_text(c) -> Column:
    """Decimal or exponent text as a double; NaN and Infinity in any case.

    '1,299.00', '$12.50', 'n/a' and the like are null.
    """
    t = stripped(c)
    low = F.lower(t)
    return (F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
            .when(low.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
            .when(low.rlike(r"^\+?infinity$"), F.lit(float("inf")))
            .when(low == "-infinity", F.lit(float("-inf")))
            .cast("double"))


def date_text(c) -> Column:
    """ISO date text (with an optional time suffix) as a date; impossible
    days such as 2026-02-30 and other layouts are null."""
    t = stripped(c)
    return F.when(t.rlike(DATE_TEXT), F.substring(t, 1, 10).try_cast("date")).cast("date")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates), as int."""
    return F.datediff(_col(later), _col(earlier)).cast("int")
