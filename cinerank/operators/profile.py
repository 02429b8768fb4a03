"""Profiles of the clean ratings: users, days, months, lateness and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import epoch_day, month_start
from cinerank.operators.stats import item_stats, min_support


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct items, mean rating, time range, whole stars only."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("item_id").alias("n_items"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        F.bool_and(F.col("rating") == F.floor("rating")).alias("whole_stars_only"),
    )


def ratings_summary(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """One-row profile: rows, users, items, pairs, density, mean and time range.

    The catalogue size is a scalar subquery, so the two inputs never join.
    """
    n_catalogue = titles.select(F.countDistinct("item_id")).scalar()
    profile = ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"),
        F.countDistinct("user_id", "item_id").alias("n_pairs"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return profile.select(
        "n_ratings",
        "n_users",
        "n_items",
        "n_pairs",
        (F.col("n_pairs") / (F.col("n_users").cast("double") * F.col("n_items"))).alias(
            "density"
        ),
        "mean_rating",
        "first_rated_at",
        "last_rated_at",
        n_catalogue.alias("n_catalogue_items"),
    )


def daily_rating_volume(ratings: DataFrame) -> DataFrame:
    """Ratings, distinct raters and mean rating per UTC day of rating time."""
    timed = ratings.where(F.col("rated_at").isNotNull())
    return timed.groupBy(epoch_day(F.col("rated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )


def monthly_item_trend(ratings: DataFrame, min_count: int = 500) -> DataFrame:
    """Per supported item and UTC month: count, mean and running count.

    Support is decided on all clean rows; a semi join keeps the supported items'
    rows before the monthly aggregate, and the running total is a window over at
    most one row per month of an item.
    """
    supported = min_support(item_stats(ratings), min_count).select("item_id")
    timed = ratings.where(F.col("rated_at").isNotNull()).join(
        supported, "item_id", "left_semi"
    )
    monthly = timed.groupBy("item_id", month_start(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    running = Window.partitionBy("item_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("cum_ratings", F.sum("n_ratings").over(running))


def late_arrival_report(valid: DataFrame) -> DataFrame:
    """Whole days between rating time and file arrival over valid timed lines."""
    lag = F.floor(
        (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("rated_at"))) / 86400e6
    ).cast("bigint")
    counts = (
        valid.where(F.col("rated_at").isNotNull())
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    # One row per distinct lag in days: a window total over them is tiny.
    total = F.sum("n_lines").over(Window.partitionBy())
    return counts.select("lag_days", "n_lines", (F.col("n_lines") / total).alias("share"))


def duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """User-item pairs with two or more clean rows and how their ratings differ.

    ``latest_rating`` compares the largest and the smallest rating at the latest
    time through two struct maxima, so one pass decides whether the latest time
    is shared by rows with different ratings. Distinct ratings are bounded by the
    ten half-star values, so a set per pair stays small.
    """
    latest_hi = F.max(F.struct(F.col("rated_at"), F.col("rating")))
    latest_lo = F.max(F.struct(F.col("rated_at"), (-F.col("rating")).alias("neg")))
    grouped = ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("rating")).cast("bigint").alias("n_distinct_ratings"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        latest_hi.alias("hi"),
        latest_lo.alias("lo"),
    )
    unique_latest = F.col("last_rated_at").isNotNull() & (
        F.col("hi.rating") == -F.col("lo.neg")
    )
    return grouped.where(F.col("n_rows") >= 2).select(
        "user_id",
        "item_id",
        "n_rows",
        "n_distinct_ratings",
        "first_rated_at",
        "last_rated_at",
        F.when(unique_latest, F.col("hi.rating")).alias("latest_rating"),
    )


def user_seen_items(ratings: DataFrame) -> DataFrame:
    """Per user, the ascending list of distinct items rated and its length.

    The set is built map-side and merged, and a user's list is bounded by the
    number of distinct items.
    """
    seen = ratings.groupBy("user_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return seen.select("user_id", "items", F.size("items").cast("bigint").alias("n_items"))
