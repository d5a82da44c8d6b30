"""Column expressions shared by the operators.

All of them are Spark built-ins composed into expressions, so they stay
inside whole-stage code generation and never fail on malformed input,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_float32(text: Column | str) -> Column:
    """Text to the nearest 32-bit float; white space, exponents and NaN accepted.

    Anything that is not a number gives null instead of an error.  So do the
    type suffixes and hexadecimal forms of Java numbers, as in ``7d``, which
    a cast alone would accept.
    """
    text = col_of(text)
    # Most numbers end in a zero, which is cheaper to see than that they hold none of these letters.
    plain = text.endswith("0") & ~text.contains("x") & ~text.contains("X")
    return F.when(plain | ~text.rlike("[dDfFxX]"), text.try_cast("float"))


def element(arr: Column | str, index: int) -> Column:
    """Zero-based array element, null when the array is null or too short."""
    return F.get(col_of(arr), F.lit(index))


def symbol_from_key(key: Column | str) -> Column:
    """Pair symbol from a record key: UTF-8 text, trimmed, upper-cased, empty as null."""
    text = F.regexp_replace(col_of(key).cast("string"), r"^\s+|\s+$", "")
    return F.nullif(F.upper(text), F.lit(""))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to the whole hour in UTC, whatever the session zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.timestamp_seconds(F.floor(secs / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def epoch_millis_text(ts: Column | str) -> Column:
    """Whole epoch milliseconds (fraction dropped) as decimal ASCII digits."""
    return F.unix_millis(col_of(ts)).cast("string")


def header_time(headers: Column | str, name: str = "received_at") -> Column:
    """The time that a record header holds as epoch milliseconds in text."""
    named = F.filter(col_of(headers), lambda h: h["key"] == F.lit(name))
    return F.timestamp_millis(F.get(named, F.lit(0))["value"].cast("string").try_cast("long"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in seconds, microseconds kept, as double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def flat_window(window_col: str = "window") -> list[Column]:
    """The start and end of a time-window struct as two columns."""
    return [F.col(f"{window_col}.start").alias("window_start"),
            F.col(f"{window_col}.end").alias("window_end")]
