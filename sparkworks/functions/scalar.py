"""Scalar column helpers: checked arithmetic, conditional ratios, text templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def checked_sqrt(col: Column) -> tuple[Column, Column]:
    """Square root and a per-row error: negative input gives no root and a message."""
    root = F.when(col >= 0, F.sqrt(col))
    error = F.when(col < 0, F.concat(F.lit("Received negative number: "), col.cast("string")))
    return root, error


def exact_long_sum(col: Column) -> Column:
    """Aggregate: exact sum of a bigint column, null when outside the signed 64-bit range.

    The sum runs in decimal(38,0), so it cannot overflow for fewer than ~10^19
    inputs; the range check replaces silent wrap-around.
    """
    total = F.sum(col.cast("decimal(38,0)"))
    return F.when((total >= F.lit(LONG_MIN)) & (total <= F.lit(LONG_MAX)), total.cast("long"))


def text_template(fmt: str, *cols: Column) -> Column:
    """Formatted text, ``printf`` style, with null arguments treated as empty."""
    return F.format_string(fmt, *[F.coalesce(c, F.lit("")) for c in cols])


def words_ascii(col: Column) -> Column:
    """Tokens: runs of ASCII letters, digits and underscore, lower-cased."""
    return F.split(F.lower(F.regexp_replace(col, r"[^A-Za-z0-9_]+", " ")), " ")


def words_unicode(col: Column) -> Column:
    """Tokens: runs of Unicode letters, numbers and underscore after lower-casing."""
    return F.split(F.lower(col), r"[^\p{L}\p{N}_]+")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
