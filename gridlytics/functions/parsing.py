"""Parsing of the text forms that readings travel in.

All of these are built-in Column expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlytics.schema import DATETIME_PATTERN

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent. Words, NaN and infinities do not match.
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A meter serial: digits only.
SERIAL_REGEX = r"^[0-9]+$"
# Leading or trailing white space.
PADDING_REGEX = r"^\s|\s$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """The text without leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def reading_time(c: str | Column) -> Column:
    """`M/d/yyyy H:mm` text as a UTC timestamp; null when absent or unreadable."""
    return F.try_to_timestamp(_col(c), F.lit(DATETIME_PATTERN))


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def decimal_text(c: str | Column) -> Column:
    """The number a text spells after trimming white space, else null.

    Empty text, words such as ``n/a`` or ``ERR``, and ``NaN`` give null.
    """
    s = strip(c)
    return F.when(s.rlike(DECIMAL_REGEX), s.try_cast("double"))


def meter_text(c: str | Column) -> Column:
    """A meter serial (digits, white space trimmed) as a bigint, else null."""
    s = strip(c)
    return F.when(s.rlike(SERIAL_REGEX), s.try_cast("bigint"))


def is_padded(c: str | Column) -> Column:
    """True when a text has leading or trailing white space."""
    return _col(c).rlike(PADDING_REGEX)
