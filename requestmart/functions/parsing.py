"""Tolerant typing of upstream text.

Each function maps a text column to a typed column and yields NULL for text it
cannot read; it never fails the row. Text in a canonical form goes to the cast
as it is; other accepted spellings are first rewritten to that form with
``regexp_replace``, and nothing else reaches the cast. Spark's own lenient casts (which take ``2024``,
``epoch`` or ``1.5d``) therefore never decide what is valid, and an
impossible calendar date such as 2024-02-30 still fails the cast. Everything
is a built-in column expression that runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(\d{4}-\d{2}-\d{2})"
_TIME = r"(\d{2}:\d{2}:\d{2})"
# Up to microseconds are kept; finer digits cannot be stored.
_FRACTION = r"(?:(\.\d{1,6})\d*)?"
_OFFSET = r"(Z|[+-]\d{2}(?::?\d{2})?)"

# Wall-clock text: a date, optionally followed by 'T' or a space, a time, an
# optional fraction and an optional zone offset, which is ignored.
_WALL_WITH_TIME = rf"^{_DATE}[T ]{_TIME}{_FRACTION}{_OFFSET}?\z"
_DATE_ONLY = rf"^{_DATE}\z"
# Most texts are spelled so that the cast takes them as they are; one test tells.
_WALL_AS_IS = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?\z"
_WALL_CANONICAL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"

# Instant text: as above, but the offset is honoured and its absence means UTC.
_INSTANT_NO_OFFSET = rf"^{_DATE}[T ]{_TIME}{_FRACTION}\z"
_INSTANT_WITH_OFFSET = rf"^{_DATE}[T ]{_TIME}{_FRACTION}{_OFFSET}\z"
_INSTANT_CANONICAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}(?::?\d{2})?)\z"

# A decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def wallclock_text(text: Column) -> Column:
    """Canonical ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text, or NULL when not accepted."""
    canon = F.regexp_replace(text, _WALL_WITH_TIME, "$1 $2$3")
    canon = F.regexp_replace(canon, _DATE_ONLY, "$1 00:00:00")
    return F.when(canon.rlike(_WALL_CANONICAL), canon)


def parse_wallclock(text: Column) -> Column:
    """Text to a zone-less timestamp; a date alone means midnight."""
    return F.coalesce(F.when(text.rlike(_WALL_AS_IS), text), wallclock_text(text)).try_cast("timestamp_ntz")


def instant_text(text: Column) -> Column:
    """Canonical ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` text with its offset, or NULL when not accepted."""
    canon = F.regexp_replace(text, _INSTANT_NO_OFFSET, "$1T$2$3+00:00")
    canon = F.regexp_replace(canon, _INSTANT_WITH_OFFSET, "$1T$2$3$4")
    canon = F.regexp_replace(canon, _DATE_ONLY, "$1T00:00:00+00:00")
    return F.when(canon.rlike(_INSTANT_CANONICAL), canon)


def parse_instant(text: Column) -> Column:
    """ISO 8601 text to an instant; without an offset the text is read as UTC."""
    return F.coalesce(F.when(text.rlike(_INSTANT_CANONICAL), text), instant_text(text)).try_cast("timestamp")


def parse_number(text: Column) -> Column:
    """Decimal text to a finite double."""
    value = F.when(text.rlike(NUMBER_PATTERN), text).try_cast("double")
    return F.when(~value.isin(float("inf"), float("-inf")), value)


def parse_day(text: Column) -> Column:
    """``YYYY-MM-DD`` text to a date."""
    return F.when(text.rlike(_DATE_ONLY), text).try_cast("date")


PARSERS = {
    "wallclock": parse_wallclock,
    "number": parse_number,
    "day": parse_day,
    "instant": parse_instant,
}
