"""Scalar column expressions used by history and publishing jobs.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of a timestamp inside a version id: every fraction digit written out.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Separator between hashed arguments.
HASH_SEPARATOR = "|"

_UNITS = {
    "microsecond": "MICROSECOND", "millisecond": "MILLISECOND", "second": "SECOND",
    "minute": "MINUTE", "hour": "HOUR", "day": "DAY", "week": "WEEK", "month": "MONTH",
    "quarter": "QUARTER", "year": "YEAR",
}


def as_text(c: Column, dtype: T.DataType | None = None) -> Column:
    """Canonical text of a value: timestamps with six fraction digits, others as cast."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def version_hash(*args: Column | tuple[Column, T.DataType]) -> Column:
    """Upper-case hex MD5 of the arguments as text joined by ``|``, NULL counting as ``''``.

    Arguments may be ``(column, type)`` pairs so that timestamps are written in full
    (``yyyy-MM-dd HH:mm:ss.SSSSSS``); a plain column is cast to string.
    """
    parts = []
    for a in args:
        c, t = a if isinstance(a, tuple) else (a, None)
        parts.append(F.coalesce(as_text(c, t), F.lit("")))
    return F.upper(F.md5(F.concat_ws(HASH_SEPARATOR, *parts)))


def run_timestamp(now: _dt.datetime | None = None) -> Column:
    """One clock reading for a whole run, as a ``timestamp_ntz`` literal.

    The clock is read here, on the driver, once; every row of every stage then carries the
    same literal, unlike ``current_timestamp()`` evaluated per query.
    """
    now = now or _dt.datetime.now()
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def timestamp_shift(c: Column | str, number: int = 1, unit: str = "hour") -> Column:
    """``c`` moved back by ``number`` units (the operation subtracts)."""
    c = F.col(c) if isinstance(c, str) else c
    u = _UNITS.get(unit.lower().rstrip("s"))
    if u is None:
        raise ValueError(f"unknown unit {unit!r}")
    return F.timestamp_add(u, F.lit(-int(number)), c)


def string_affix(c: Column | str, value: str, location: str = "append") -> Column:
    """``value`` appended or prepended to ``c`` as text; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    if location == "append":
        return F.concat(c.cast("string"), F.lit(value))
    if location == "prepend":
        return F.concat(F.lit(value), c.cast("string"))
    raise ValueError(f"location must be 'append' or 'prepend', not {location!r}")
