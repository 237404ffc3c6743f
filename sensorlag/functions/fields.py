"""Column expressions for delimited and fixed-width text.

All expressions are built-in Spark SQL functions, so they run inside whole-stage
codegen with no Python on the executors.  Wide lines are never exploded into one
column per field: leading fields come from one bounded ``split`` and far fields
from ``substring_index``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the ingest rules accept it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Anything else (NaN, Infinity,
# Java-style 1.5f suffixes, hex) is unreadable.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_delims(line: str | Column, delim: str = ",") -> Column:
    """The line without trailing empty fields."""
    return F.rtrim(_col(line), F.lit(delim))


def field_count(line: str | Column, delim: str = ",") -> Column:
    """Number of fields, trailing empty fields not counted (an empty line has 0)."""
    t = strip_trailing_delims(line, delim)
    commas = F.length(t) - F.length(F.replace(t, F.lit(delim), F.lit("")))
    return F.when(F.length(t) == 0, F.lit(0)).otherwise(commas + 1)


def fields_before(line: str | Column, n: int, delim: str = ",") -> Column:
    """Text of the first ``n`` fields (the whole line when it has fewer)."""
    return F.substring_index(_col(line), delim, n)


def has_fields(line: str | Column, n: int, delim: str = ",", prefix: Column | None = None) -> Column:
    """True when the line has at least ``n`` fields, trailing empty fields not counted.

    That holds exactly when the line, less its trailing delimiters, is longer than its first
    ``n - 1`` fields; lengths in bytes compare alike and need no decoding of the line.
    ``prefix`` may pass in ``fields_before(line, n - 1)``.
    """
    c = _col(line)
    head = prefix if prefix is not None else fields_before(c, n - 1, delim)
    return F.octet_length(strip_trailing_delims(c, delim)) > F.octet_length(head)


def head_fields(line: str | Column, n: int, delim: str = ",") -> Column:
    """Array holding the first ``n`` fields (the element after them is the unsplit rest)."""
    return F.split(_col(line), delim, n + 1)


def nth_field(line: str | Column, pos: int, delim: str = ",") -> Column:
    """Field ``pos`` (0-based) of a long line without splitting the whole line.

    Only meaningful when the line has more than ``pos`` fields.
    """
    return F.substring_index(F.substring_index(_col(line), delim, pos + 1), delim, -1)


def lenient_int(text: str | Column) -> Column:
    """Text to int: trim, read as decimal, round to 32-bit float, truncate toward zero.

    Unreadable text, NaN, infinities and values outside the int range give NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float").try_cast("int"))


def readable(text: str | Column) -> Column:
    """True when :func:`lenient_int` yields a value."""
    return lenient_int(text).isNotNull()


def all_digits(text: str | Column, n: int) -> Column:
    return _col(text).rlike(rf"^[0-9]{{{n}}}$")


def compact_timestamp(date_text: str | Column, time_text: str | Column) -> Column:
    """Minute timestamp from ``yyyyMMdd`` and ``HHmm`` text; NULL unless both are valid."""
    d, t = _col(date_text), _col(time_text)
    ts = F.try_make_timestamp_ntz(
        F.substring(d, 1, 4).cast("int"),
        F.substring(d, 5, 2).cast("int"),
        F.substring(d, 7, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 3, 2).cast("int"),
        F.lit(0),
    )
    return F.when(all_digits(d, 8) & all_digits(t, 4), ts)


def sliced_timestamp(text: str | Column) -> Column:
    """Minute timestamp from ``yyyy?MM?dd?HH?mm...`` with any separators; seconds ignored.

    NULL when any of the five slices is not all digits or the date/time is invalid.
    """
    s = _col(text)
    parts = [F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2),
             F.substring(s, 12, 2), F.substring(s, 15, 2)]
    ok = all_digits(parts[0], 4)
    for p in parts[1:]:
        ok = ok & all_digits(p, 2)
    ts = F.try_make_timestamp_ntz(*[p.cast("int") for p in parts], F.lit(0))
    return F.when(ok, ts)


def render_minute(ts: str | Column) -> Column:
    """Timestamp as ``yyyyMMddHHmm`` (24-hour clock)."""
    return F.date_format(_col(ts), "yyyyMMddHHmm")


def before_first(text: str | Column, sep: str = ";") -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(_col(text), sep, 1)


def fixed_width(line: str | Column, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start+length-1`` (1-based) trimmed of spaces; '' becomes NULL."""
    v = F.trim(F.substring(_col(line), start, length))
    return F.when(F.length(v) > 0, v)


def hour_index(ts: str | Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a zone-free timestamp (monotone in ts)."""
    c = _col(ts)
    return F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)


def hour_floor(ts: str | Column) -> Column:
    """The zone-free timestamp truncated to its whole hour."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def timestamp_literal(value) -> Column:
    """A zone-free timestamp literal from a Python datetime (no session-zone conversion)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
