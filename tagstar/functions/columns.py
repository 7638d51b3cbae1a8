"""Built-in column expressions used throughout the library."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit separator placed between the parts of a composite key, so that
# ("AB", "C") and ("A", "BC") hash to different keys.
KEY_SEPARATOR = "\u001f"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_number(c: str | Column, type_name: str = "int", trim: bool = True) -> Column:
    """Text to a number when it is ASCII digits only, else NULL; ``trim`` first drops outer spaces.

    ``' 7'`` and ``'07'`` give 7; ``'A7'``, ``'199x'``, ``'218000.0'`` and values
    that do not fit the type give NULL. Works under ANSI mode.
    """
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(type_name))


def all_equal_own_names(columns: Iterable[str]) -> Column:
    """True when every given column holds its own name (a repeated header line)."""
    cond = None
    for name in columns:
        term = F.col(name) == F.lit(name)
        cond = term if cond is None else cond & term
    return F.coalesce(cond, F.lit(False))


def surrogate_key(*parts: str | Column, sep: str = KEY_SEPARATOR) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of ``parts`` joined by ``sep``.

    NULL when any part is NULL. Case, spaces and Unicode form are significant.
    """
    cols = [_col(p) for p in parts]
    if len(cols) == 1:
        return F.md5(cols[0])
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            pieces.append(F.lit(sep))
        pieces.append(c)
    return F.md5(F.concat(*pieces))


def blank(c: str | Column) -> Column:
    """True when the text is empty after trimming spaces; a NULL is not blank."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(False))


def format_duration(ms: str | Column) -> Column:
    """Milliseconds as ``MM:SS``; minutes never roll into hours (6000000 -> ``100:00``).

    Both parts truncate. NULL stays NULL.
    """
    m = _col(ms)
    minutes = F.floor(m / F.lit(60000))
    seconds = F.pmod(F.floor(m / F.lit(1000)), F.lit(60))
    return F.when(m.isNotNull(), F.format_string("%02d:%02d", minutes, seconds))


def utc_month(ts: str | Column) -> Column:
    """UTC calendar month of a timestamp as ``YYYY-MM``, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def file_extension(path: str | Column, none_value: str | None = None) -> Column:
    """Lower-cased text after the last '.' of the last path segment.

    A segment without '.' has no extension and gives ``none_value``.
    """
    segment = F.substring_index(_col(path), "/", -1)
    ext = F.lower(F.substring_index(segment, ".", -1))
    missing = F.lit(none_value) if none_value is not None else F.lit(None).cast("string")
    return F.when(segment.contains("."), ext).otherwise(missing)


def has_non_ascii(c: str | Column) -> Column:
    """True when the text holds a character above U+007F.

    Exactly the texts that change when their UTF-8 bytes are re-read as Latin-1.
    """
    return _col(c).rlike("[^\\x00-\\x7F]")


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, treating NULL as equal to NULL."""
    return ~_col(a).eqNullSafe(_col(b))
