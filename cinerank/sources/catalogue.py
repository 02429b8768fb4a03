"""Catalogue lines: ``ItemID::Title::Genres`` with genres separated by ``|``.

Lines are split on the literal ``::`` with no quoting, so a title that itself
contains ``::`` is cut short and shifts the genres field; the CSV reader is not
used because it would unquote titles and turn empty titles into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import strip_blanks

NO_GENRES = "(no genres listed)"
QUALITY_ISSUES = (
    "duplicate_line",
    "duplicate_id",
    "empty_title",
    "title_has_separator",
    "no_genres",
    "untrimmed",
)


def _parts(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), "::", -1)
    return lines.select(
        "value",
        F.size(parts).alias("n_fields"),
        F.try_element_at(parts, F.lit(1)).alias("f_id"),
        F.try_element_at(parts, F.lit(2)).alias("f_title"),
        F.try_element_at(parts, F.lit(3)).alias("f_genres"),
    )


def parse_titles(lines: DataFrame) -> DataFrame:
    """One (item_id, title) row per catalogue line; fails on an unreadable line.

    ``item_id`` is field 1 with surrounding blanks ignored; ``title`` is field 2
    exactly as written. Repeated ids and repeated lines are kept as they are. A line
    with fewer than two fields or a non-integer id raises when rows are computed.
    """
    p = _parts(lines).select(
        "value", "n_fields", strip_blanks(F.col("f_id")).try_cast("int").alias("item_id"),
        F.col("f_title").alias("title"),
    )
    broken = (F.col("n_fields") < 2) | F.col("item_id").isNull()
    failure = F.raise_error(F.concat(F.lit("unreadable catalogue line: "), F.col("value")))
    # A filter rather than a projected column, so that no action can prune it.
    checked = p.where(F.when(broken, failure.cast("boolean")).otherwise(F.lit(True)))
    return checked.select("item_id", "title")


def item_genres(lines: DataFrame) -> DataFrame:
    """Distinct (item_id, title, genre) rows from the catalogue's third field.

    The field is trimmed and split on ``|``; empty parts and the no-genres marker
    give no genre, and case is kept.
    """
    p = _parts(lines)
    genres = F.split(strip_blanks(F.col("f_genres")), r"\|", -1)
    exploded = p.select(
        strip_blanks(F.col("f_id")).try_cast("int").alias("item_id"),
        F.col("f_title").alias("title"),
        F.explode(genres).alias("genre"),
    )
    return exploded.where(
        F.col("item_id").isNotNull() & (F.col("genre") != "") & (F.col("genre") != NO_GENRES)
    ).distinct()


def quality_report(lines: DataFrame) -> DataFrame:
    """One row per catalogue line and format issue it has; clean lines give none.

    ``duplicate_line`` marks every copy of a repeated line; ``duplicate_id`` marks
    lines whose trimmed id also appears with another value (its smallest and largest
    value differ). Both come from window aggregates over the line and the id.
    """
    p = _parts(lines).withColumn("id_key", strip_blanks(F.col("f_id")))
    by_value = Window.partitionBy("value")
    by_id = Window.partitionBy("id_key")
    title = F.coalesce(F.col("f_title"), F.lit(""))
    blank_edge = r"\A[ \t\r\n]|[ \t\r\n]\z"
    flagged = p.select(
        F.col("id_key").try_cast("int").alias("item_id"),
        "value",
        F.array(
            F.when(F.count(F.lit(1)).over(by_value) > 1, "duplicate_line"),
            F.when(F.min("value").over(by_id) != F.max("value").over(by_id), "duplicate_id"),
            F.when(strip_blanks(title) == "", "empty_title"),
            F.when(F.col("n_fields") > 3, "title_has_separator"),
            F.when((F.col("n_fields") == 2) | (F.col("f_genres") == NO_GENRES), "no_genres"),
            F.when(F.col("value").rlike(blank_edge) | title.rlike(blank_edge), "untrimmed"),
        ).alias("issues"),
    )
    return flagged.select(
        "item_id", "value", F.explode(F.array_compact("issues")).alias("issue")
    )
