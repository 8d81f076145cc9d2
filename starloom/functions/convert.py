"""Lenient text-to-type conversion, as the warehouse applies it to feed text.

Each ``parse_*`` function returns NULL for NULL input and for input that
breaks its rule; ``conversion_failed`` tells the two apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import _col

#: Date meaning "still employed"; whitespace-only date text converts to it.
SENTINEL_DATE = dt.date(1900, 1, 1)

EMP_ID_PATTERN = r"^ *[0-9]{1,18} *\z"
DMY_PATTERN = r"^ *([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4}) *\z"
BLANK_PATTERN = r"^\s*\z"
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
SMALLINT_PATTERN = r"^ *0*[0-9]{1,5} *\z"
SMALLINT_MAX = 32767


def parse_emp_id(c: Column | str) -> Column:
    """Trimmed text of 1 to 18 ASCII digits (leading zeros allowed) as bigint."""
    c = _col(c)
    return F.when(c.rlike(EMP_ID_PATTERN), F.trim(c).cast("bigint"))


def parse_dmy_date(c: Column | str) -> Column:
    """Day/month/year text with '/', '-' or '.' separators to a date.

    Day and month take one or two digits, the year four; the result must be
    a real calendar date. Whitespace-only text is the 1900-01-01 sentinel.
    """
    c = _col(c)
    iso = F.regexp_replace(c, DMY_PATTERN, "$3-$2-$1")
    return F.when(c.rlike(DMY_PATTERN), iso.try_cast("date")).when(c.rlike(BLANK_PATTERN), F.lit(SENTINEL_DATE))


def parse_decimal_comma(c: Column | str) -> Column:
    """Salary text to double: spaces removed, commas become points.

    Empty text (after removing spaces) is 0.0; anything else must be digits,
    optionally a point and more digits. '1 234,56' is 1234.56 and '1,234'
    is 1.234, while '1.234,56' and '1d' fail.
    """
    c = _col(c)
    s = F.translate(c, ", ", ".")
    return F.when(s == "", F.lit(0.0)).when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def parse_smallint(c: Column | str) -> Column:
    """Trimmed digits from 0 to 32767 as smallint."""
    c = _col(c)
    value = F.when(c.rlike(SMALLINT_PATTERN), F.trim(c).cast("int"))
    return F.when(value <= SMALLINT_MAX, value.cast("smallint"))


def conversion_failed(raw: Column | str, converted: Column) -> Column:
    """A failure is non-NULL input whose conversion is NULL."""
    return _col(raw).isNotNull() & converted.isNull()


def names_where(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in the given order."""
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone (no zone shifts)."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), _col(c).cast("timestamp_ntz"))


def from_epoch_micros(c: Column | str) -> Column:
    """The timestamp without time zone that many microseconds after the start of 1970."""
    return F.timestamp_add("MICROSECOND", _col(c), F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")))
