"""Reusable JVM-side Column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The blanks trimmed from raw lines: space, tab, carriage return and line feed.
ascii_blanks = " \t\r\n"


def strip_blanks(col: Column) -> Column:
    """Remove ASCII blanks from both ends of a string."""
    return F.trim(col, F.lit(ascii_blanks))


def digits_only(col: Column) -> Column:
    """True when the string is one or more ASCII digits and nothing else.

    ``\\A`` and ``\\z`` anchor at the absolute ends, so a trailing line break
    never sneaks past the check the way ``$`` would let it.
    """
    return col.rlike(r"\A[0-9]+\z")


def half_star_scale(rating: Column) -> Column:
    """True for a multiple of 0.5 from 0.5 to 5, the rating scale."""
    doubled = rating * 2
    return (rating >= 0.5) & (rating <= 5.0) & (doubled == F.floor(doubled))


def leaderboard_key(avg_rating: Column) -> Column:
    """Average rounded to three decimals, as the leaderboard orders it.

    ``format_number`` formats the exact binary value with half-even rounding, the
    same as printf-style ``%.3f``; ``round`` would round the shortest decimal form
    half-up and misorder averages such as 4.0625.
    """
    return F.call_function("format_number", avg_rating, F.lit("0.000")).cast("double")


def epoch_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(epoch_day(ts), "month")


def hash_uniform(*cols: Column) -> Column:
    """A deterministic draw in [0, 1) from the md5 of the joined columns.

    The first 32 bits of the digest, divided by 2**32. The draw depends only on
    the row's values, never on partitioning or task order, so a seeded split or
    sample is the same on every run and on any cluster size.
    """
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bits / F.lit(4294967296.0)


def usable_prediction(prediction: Column) -> Column:
    """True when a stored prediction is neither NULL nor NaN."""
    return prediction.isNotNull() & ~F.isnan(prediction)
