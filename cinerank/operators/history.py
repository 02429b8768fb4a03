"""What was known of a rating's user and item at the moment of the rating.

Ratings become known when their file arrives. A rating's past is what arrived strictly
before the rating was given, so nothing from the future reaches a model trained on it.
A user's ratings meet in one task. So do an item's, unless it has very many: those of a busy
item are dealt out by day, and each day starts from the total of the days before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.sinks.workspace import stored
from cinerank.sources.rating_lines import CLEAN_RATING_COLUMNS

# Ratings from which an item is dealt out by day.
BUSY_ITEM = 200_000


def first_arrivals(valid: DataFrame) -> DataFrame:
    """Clean ratings with ``known_at``, the earliest arrival of a line that delivers them.

    The lines of a user are brought together, as :func:`rating_history_features` needs them next.
    """
    lines = valid.select(*CLEAN_RATING_COLUMNS, "arrived_at").repartition("user_id")
    return lines.groupBy(*CLEAN_RATING_COLUMNS).agg(F.min("arrived_at").alias("known_at"))


def _asked_at() -> Column:
    """When a row asks for its past. One without a time gets no answer in the end, so any moment will do."""
    return F.coalesce("rated_at", "known_at")


def _with_past(rows: DataFrame, keys: list[str], name: str, asks: Column, tells: Column) -> DataFrame:
    """Add ``{name}_n`` and ``{name}_total`` of the ratings known before each row of its group.

    A row is kept where ``asks`` holds, and counts for others where ``tells`` does.
    """
    event = lambda holds, at, n: F.when(holds, F.struct(at.alias("at"), F.lit(n).alias("n")))
    events = rows.withColumn("event", F.explode(F.array_compact(F.array(
        event(asks, _asked_at(), 0), event(tells, F.col("known_at"), 1)
    ))))
    # At equal times the question comes first, so a rating known at that instant does not count.
    so_far = Window.partitionBy(*keys).orderBy("event.at", "event.n").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.select(
        *rows.columns, "event",
        F.sum("event.n").over(so_far).alias(f"{name}_n"),
        F.sum(F.col("event.n") * F.col("rating")).over(so_far).alias(f"{name}_total"),
    )
    return counted.where("event.n = 0").drop("event")


def _with_item_past(rows: DataFrame, busy_item: int) -> DataFrame:
    """Add ``item_n`` and ``item_total``; ``rows`` are read several times."""
    busy = stored(
        rows.groupBy("item_id").agg(F.count("*").alias("n")).where(F.col("n") >= busy_item).select("item_id", F.lit(True).alias("busy")),
        "busy_items",
    )
    day = lambda at: F.when(F.col("busy"), F.to_date(at))
    # Most ratings arrive on the day after; one that asks and tells on two days goes to both.
    placed = rows.join(busy, "item_id", "left").select(
        *rows.columns, F.explode(F.array_distinct(F.array(day(_asked_at()), day(F.col("known_at"))))).alias("day")
    )
    asks, tells = [F.col("day").isNull() | (F.to_date(at) == F.col("day")) for at in (_asked_at(), F.col("known_at"))]
    today = _with_past(placed.repartition("item_id", "day"), ["item_id", "day"], "item", asks, tells)

    earlier = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = placed.where("day is not null").groupBy("item_id", "day").agg(
        F.count(F.when(tells, 1)).alias("n"), F.sum(F.when(tells, F.col("rating")).otherwise(0.0)).alias("total")
    )
    before = stored(
        days.select("item_id", "day", F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("total_before")),
        "busy_days",
    )
    return today.join(before, ["item_id", "day"], "left").select(
        *rows.columns,
        (F.col("item_n") + F.coalesce("n_before", F.lit(0))).alias("item_n"),
        (F.col("item_total") + F.coalesce("total_before", F.lit(0.0))).alias("item_total"),
    )


def rating_history_features(known: DataFrame, busy_item: int = BUSY_ITEM) -> DataFrame:
    """Each timed clean rating with the past of its user and of its item.

    Takes the ratings of :func:`first_arrivals`. Those without a time count in the past of
    others, but have no row of their own. Adds ``user_n_ratings``, ``user_avg_rating`` and the
    same for the item: zero and NULL if nothing was known.
    """
    by_user = stored(_with_past(known, ["user_id"], "user", F.lit(True), F.lit(True)), "user_history")
    features = _with_item_past(by_user, busy_item).where("rated_at is not null")
    return features.select(*CLEAN_RATING_COLUMNS, *[
        column
        for name in ("user", "item")
        for column in (
            F.col(f"{name}_n").alias(f"{name}_n_ratings"),
            F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_total") / F.col(f"{name}_n")).alias(f"{name}_avg_rating"),
        )
    ])
