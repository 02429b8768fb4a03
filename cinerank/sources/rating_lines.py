"""Raw rating lines: validation, quarantine, clean ratings and the strict parser.

A raw line reads ``UserID::ItemID::Rating[::Timestamp[::...]]``. Every rule below is
a built-in expression over the split fields, evaluated once per line in a single
projection, so the whole validation runs inside one code-generated stage right after
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import digits_only, half_star_scale, strip_blanks

# Quarantine reasons, in the order the checks are applied; a line gets the first.
REJECT_REASONS = (
    "blank",
    "too_few_fields",
    "bad_user",
    "bad_item",
    "bad_rating",
    "off_scale",
    "bad_time",
    "future_time",
)

RAW_LINE_COLUMNS = ("source", "line_no", "value", "arrived_at")
MAX_EPOCH_SECONDS = 10**11
CLEAN_RATING_COLUMNS = ("user_id", "item_id", "rating", "rated_at")
CLEAN_RATINGS_DDL = "user_id INT, item_id INT, rating DOUBLE, rated_at TIMESTAMP"
RAW_LINES_DDL = "source STRING, line_no INT, value STRING, arrived_at TIMESTAMP"


def _is_digit(ch: Column) -> Column:
    return (ch >= "0") & (ch <= "9")


def _digits(field: Column, as_long: Column) -> Column:
    """True when ``field`` is ASCII digits only, given ``as_long`` = its BIGINT cast.

    A field the cast accepts is digits-only unless it carries a sign or blanks,
    which show at its ends, so two character tests settle it; only fields the
    cast rejects (over-long digit strings, junk) reach the regular expression.
    """
    ends = _is_digit(F.substring(field, 1, 1)) & _is_digit(F.substring(field, -1, 1))
    return F.when(as_long.isNotNull(), ends).otherwise(digits_only(field))


def _positive_int(field: Column, as_long: Column) -> Column:
    """Field as an INT when it is ASCII digits worth 1 to 2147483647, else NULL."""
    ok = _digits(field, as_long) & (as_long >= 1) & (as_long <= 2147483647)
    return F.when(ok, as_long.cast("int"))


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i))


def with_validation(lines: DataFrame, carry=RAW_LINE_COLUMNS) -> DataFrame:
    """Add ``reason`` (NULL for a valid line) and the typed fields of valid lines.

    ``carry`` names the raw columns passed through; jobs that need only the
    typed fields carry none, so the scan reads just ``value`` and ``arrived_at``.

    Rules: after trimming ASCII blanks the line splits on the literal ``::`` into
    at least three fields; fields 1 and 2 are ASCII digits worth 1 to 2147483647;
    field 3 is a plain decimal that is a multiple of 0.5 from 0.5 to 5; field 4,
    when present, is ASCII digits of epoch seconds no later than ``arrived_at``.
    Surplus fields are ignored. ``rated_at`` is NULL for three-field lines.

    The work is staged as successive projections (trim and split, then the typed
    fields, then the reason) so that each field is computed once per line.
    """
    c = F.col
    split = lines.select(
        *RAW_LINE_COLUMNS, F.split(strip_blanks(c("value")), "::", -1).alias("_parts")
    )
    fields = split.select(
        *RAW_LINE_COLUMNS,
        F.size("_parts").alias("_n"),
        *[_field(c("_parts"), i).alias(f"_f{i}") for i in (1, 2, 3, 4)],
    )
    longs = fields.select(
        *RAW_LINE_COLUMNS,
        "_n", "_f1", "_f2", "_f3", "_f4",
        *[c(f"_f{i}").try_cast("bigint").alias(f"_l{i}") for i in (1, 2, 4)],
    )
    plain_decimal = c("_f3").rlike(r"\A(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z")
    typed = longs.select(
        *RAW_LINE_COLUMNS,
        "_n",
        ((c("_n") == 1) & (c("_f1") == "")).alias("_blank"),
        _positive_int(c("_f1"), c("_l1")).alias("user_id"),
        _positive_int(c("_f2"), c("_l2")).alias("item_id"),
        F.when(plain_decimal, c("_f3").try_cast("double")).alias("rating"),
        (c("_n") >= 4).alias("_has_time"),
        _digits(c("_f4"), c("_l4")).alias("_time_digits"),
        # Epoch seconds beyond 10^11 (past the year 5000) are certainly in the
        # future; bounding them keeps the timestamp conversion in range.
        F.when(c("_l4") <= MAX_EPOCH_SECONDS, c("_l4")).alias("_seconds"),
    )
    rated_at = F.timestamp_seconds(c("_seconds"))
    too_late = c("_seconds").isNull() | (rated_at > c("arrived_at"))
    reason = (
        F.when(c("_blank"), "blank")
        .when(c("_n") < 3, "too_few_fields")
        .when(c("user_id").isNull(), "bad_user")
        .when(c("item_id").isNull(), "bad_item")
        .when(c("rating").isNull(), "bad_rating")
        .when(~half_star_scale(c("rating")), "off_scale")
        .when(c("_has_time") & ~c("_time_digits"), "bad_time")
        .when(c("_has_time") & too_late, "future_time")
    )
    checked = F.struct(
        *carry,
        reason.alias("reason"),
        "user_id",
        "item_id",
        "rating",
        F.when(c("_has_time"), rated_at).alias("rated_at"),
    )
    # A one-element ``inline`` is a generator, which predicates on its output
    # cannot cross. Without it the optimizer pushes ``reason IS NULL`` below the
    # staged projections and re-inlines every field into the filter, computing the
    # split some twenty times per line (about fifteen times slower).
    return typed.select(F.inline(F.array(checked)))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines, one row per input row, with their typed fields and origin."""
    checked = with_validation(lines, carry=("source", "line_no", "arrived_at"))
    return checked.where(F.col("reason").isNull()).select(
        "source", "line_no", "arrived_at", *CLEAN_RATING_COLUMNS
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first rule they break; the value is kept untrimmed."""
    checked = with_validation(lines, carry=("source", "line_no", "value"))
    return checked.where(F.col("reason").isNotNull()).select(
        "source", "line_no", "value", "reason"
    )


def clean_ratings(lines: DataFrame) -> DataFrame:
    """Typed clean ratings: one row per distinct (user, item, rating, rated_at).

    A line delivered twice or resent in a later file counts once; a re-rating at
    another time stays. The distinct is a hash aggregate on all four columns, so
    the hot item of a skewed table still spreads over every reducer.
    """
    checked = with_validation(lines, carry=())
    return checked.where(F.col("reason").isNull()).select(*CLEAN_RATING_COLUMNS).distinct()


def file_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines read, valid, rejected and re-delivered.

    One aggregation keyed by source; ``count(DISTINCT line_no)`` measures the
    repeats, and the valid-line time range ignores lines without a timestamp.
    """
    checked = with_validation(lines, carry=("source", "line_no", "arrived_at"))
    valid = F.col("reason").isNull()
    return checked.groupBy("source").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(~valid, 1)).alias("n_rejected"),
        (F.count(F.lit(1)) - F.countDistinct("line_no")).alias("n_redelivered"),
        F.min(F.when(valid, F.col("rated_at"))).alias("min_rated_at"),
        F.max(F.when(valid, F.col("rated_at"))).alias("max_rated_at"),
    ).select(
        "source", "arrived_at", "n_lines", "n_valid", "n_rejected", "n_redelivered",
        "min_rated_at", "max_rated_at",
    )


def parse_strict(lines: DataFrame) -> DataFrame:
    """Typed (user, item, rating) per line, failing the job on any unreadable line.

    The legacy reading: split on ``::``, blanks around a field ignored, timestamp
    and surplus fields dropped, repeats kept. A line with fewer than three fields or
    a non-numeric id or rating raises an error when the rows are computed, whatever
    the session's ANSI setting.
    """
    parts = F.split(F.col("value"), "::", -1)
    fields = lines.select(
        F.col("value"),
        F.size(parts).alias("n_fields"),
        *[F.trim(_field(parts, i)).alias(f"f{i}") for i in (1, 2, 3)],
    )
    typed = fields.select(
        "value",
        "n_fields",
        F.col("f1").try_cast("int").alias("user_id"),
        F.col("f2").try_cast("int").alias("item_id"),
        # The cast alone would take a type suffix, as in 3d or 4f, for part of a number.
        F.when(~F.col("f3").rlike("[0-9.][dDfF]$"), F.col("f3").try_cast("double")).alias("rating"),
    )
    broken = (
        (F.col("n_fields") < 3)
        | F.col("user_id").isNull()
        | F.col("item_id").isNull()
        | F.col("rating").isNull()
    )
    failure = F.raise_error(F.concat(F.lit("unreadable rating line: "), F.col("value")))
    # The check is a filter, not a projected column, so that no action (a count
    # included) can prune it away.
    checked = typed.where(F.when(broken, failure.cast("boolean")).otherwise(F.lit(True)))
    return checked.select("user_id", "item_id", "rating")
