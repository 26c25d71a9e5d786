"""Strict, total parsers for raw feed lines.

Every parser returns Column expressions that are null when the input is
invalid, instead of failing the job, so that bad lines can be set aside
and reported while the rest flows on. Patterns use ``\\A`` and ``\\z``
because ``$`` would also match before a final line feed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns for signed integers, decimal numbers and UTC date-times.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Largest |epoch ms| whose microsecond timestamp fits in 64 bits.
MAX_EPOCH_MS = 9_223_372_036_854_775


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_int(text: Column | str) -> Column:
    """32-bit integer from a whole-text optional sign and ASCII digits."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_long(text: Column | str) -> Column:
    """64-bit integer from a whole-text optional sign and ASCII digits."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def parse_decimal(text: Column | str) -> Column:
    """Double from sign, digits, optional fraction and optional exponent."""
    t = _c(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_datetime(text: Column | str) -> Column:
    """UTC timestamp from exactly ``yyyy-MM-dd HH:mm:ss`` naming a real instant.

    Built from the text's fields with the zone fixed to UTC, so the result
    does not depend on the session time zone; impossible dates and hours
    give null.
    """
    t = _c(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    ts = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2),
                              F.lit("UTC"))
    # make_timestamp would roll a 60th second into the next minute; a real time has none.
    return F.when(t.rlike(DATETIME_TEXT) & (part(18, 2) < 60), ts)


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Timestamp of epoch milliseconds; null outside the timestamp range."""
    m = _c(ms)
    return F.when(m.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(m))


def nth_field(line: Column | str, index: int, delimiter: str = ",") -> Column:
    """1-based field of a delimited line, cut without building an array.

    Only meaningful when the line has at least ``index`` fields; callers
    check that with :func:`has_fields`.
    """
    head = F.substring_index(_c(line), delimiter, index)
    return head if index == 1 else F.substring_index(head, delimiter, -1)


def has_fields(line: Column | str, count: int, delimiter: str = ",",
               drop_trailing_empty: bool = True) -> Column:
    """Whether the line has at least ``count`` fields.

    With ``drop_trailing_empty`` the fields are counted after dropping
    trailing empty ones, as ``String.split`` does.
    """
    d = re.escape(delimiter)
    body = "".join(f"[^{d}]*{d}" for _ in range(count - 1))
    tail = f".*[^{d}]" if drop_trailing_empty else ""
    return _c(line).rlike(f"(?s)\\A{body}{tail}")
