"""Scalar column expressions used by the trip operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def col_ci(df: DataFrame, name: str) -> str | None:
    """The stored spelling of `name` in `df`, matched case-insensitively."""
    wanted = name.lower()
    for stored in df.columns:
        if stored.lower() == wanted:
            return stored
    return None


def round2(c: ColumnOrName) -> Column:
    """Round half away from zero to two decimals.

    Spark's `round` on a double goes through the value's shortest decimal
    form, so 1.005 gives 1.01 rather than the binary-nearest 1.0.
    """
    return F.round(_col(c), 2)


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since the epoch; fractions of a second are cut."""
    return F.unix_timestamp(_col(ts))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """`end - start` in whole seconds, each endpoint cut to whole seconds first.

    00:00:00.9 to 00:00:01.1 is therefore one second, unlike `timestampdiff`.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Duration in minutes at whole-second precision, rounded to 2 places."""
    return round2(seconds_between(start, end) / F.lit(60))


def guarded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, factor: float | None = None
) -> Column:
    """`numerator / denominator` (times `factor`), 0.0 unless the denominator is > 0.

    The division happens first and the multiplication second. A NULL
    numerator over a positive denominator stays NULL. The CASE keeps the
    division away from zero denominators, which ANSI mode would reject.
    """
    num, den = _col(numerator), _col(denominator)
    ratio = num / den
    if factor is not None:
        ratio = ratio * F.lit(factor)
    return round2(F.when(den > 0, ratio).otherwise(F.lit(0.0)))


def part_at(text: ColumnOrName, separator: str, index: int) -> Column:
    """The `index`-th (0-based) part of `text` split at every `separator`.

    Parts are not trimmed, empty parts count, and a missing part is NULL under
    either ANSI setting (`get` never raises on an index past the end).
    """
    return F.get(F.split(_col(text), re.escape(separator)), index)
