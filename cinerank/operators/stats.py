"""Per-item statistics and the leaderboards built on them.

All aggregates are plain ``groupBy().agg()`` plans: Spark combines map-side, so
the shuffle carries one partial row per item and task even when one item holds a
large share of all ratings. Top-k cuts use ``orderBy().limit()`` (planned as a
bounded ``TakeOrderedAndProject``, never a global sort) or a per-group
``row_number`` filter (planned with a ``WindowGroupLimit`` before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import leaderboard_key

LEADERBOARD_MIN_COUNT = 500
LEADERBOARD_SIZE = 20
SHORTLIST_SIZE = 50
RECOMMEND_MIN_COUNT = 200


def item_stats(ratings: DataFrame) -> DataFrame:
    """Rating count (rows, not distinct users) and mean rating per item."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def with_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Inner join to catalogue titles: unrated and uncatalogued ids vanish, and an
    id listed twice repeats the row once per title."""
    return df.join(titles, "item_id", "inner")


def min_support(stats: DataFrame, min_count: int) -> DataFrame:
    """Items with strictly more than ``min_count`` ratings."""
    return stats.where(F.col("n_ratings") > min_count)


def _leaderboard_order(average: str = "avg_rating") -> list:
    return [
        leaderboard_key(F.col(average)).desc(),
        F.col("title").desc(),
        F.col("item_id").asc(),
    ]


def _positions(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based position.

    ``limit`` over an ordered frame is a bounded top-k; numbering the k survivors
    afterwards needs only a window over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)).cast("bigint")
    )


def top_rated(
    ratings: DataFrame,
    titles: DataFrame,
    min_count: int = LEADERBOARD_MIN_COUNT,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Best-averaged items with more than ``min_count`` ratings, with titles.

    Order: the average rounded to three decimals descending, then the title
    descending in code-point order, then the id ascending. The average itself is
    returned unrounded, so it need not fall monotonically.
    """
    return leaderboard_from_stats(item_stats(ratings), titles, min_count, k)


def leaderboard_from_stats(
    stats: DataFrame,
    titles: DataFrame,
    min_count: int = LEADERBOARD_MIN_COUNT,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """The leaderboard over ready per-item (n_ratings, avg_rating) statistics.

    The support filter runs before the title join, so only the handful of widely
    rated items reach it.
    """
    supported = min_support(stats, min_count).select("item_id", "n_ratings", "avg_rating")
    ranked = _positions(with_titles(supported, titles), _leaderboard_order(), k)
    return ranked.select("position", "item_id", "title", "avg_rating", "n_ratings")


def shrunk_means(ratings: DataFrame) -> DataFrame:
    """Per item, its mean rating drawn towards the mean of all ratings.

    The fewer ratings an item has, the closer ``shrunk_avg`` lies to the overall mean ``m``:
    it is ``(n * avg + k * m) / (n + k)``, where ``k`` is the variance of ratings within items
    divided by the variance between items. Both are estimated from all ratings by the analysis
    of variance for groups of unequal size. Where items do not differ, or no item has two
    ratings, every item gets ``m``.
    """
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.var_pop("rating").alias("spread"),
    )
    n, a = F.col("n_ratings"), F.col("avg_rating")
    totals = per_item.agg(
        F.sum(n).alias("N"), F.count(F.lit(1)).alias("I"), (F.sum(n * a) / F.sum(n)).alias("m"),
        F.sum(n * F.col("spread")).alias("within"), F.sum(n * n).alias("squares"),
        (F.sum(n * a * a) - F.sum(n * a) * F.sum(n * a) / F.sum(n)).alias("between"),
    )
    within = F.try_divide("within", F.col("N") - F.col("I"))
    estimates = totals.select("m", "N", "I", "squares", "between", within.alias("W")).select(
        "m", "W",
        F.try_divide(
            F.col("between") - (F.col("I") - 1) * F.col("W"), F.col("N") - F.col("squares") / F.col("N")
        ).alias("B"),
    )
    k = F.col("W") / F.col("B")
    shrunk = F.when(F.col("B") > 0, (n * a + k * F.col("m")) / (n + k)).otherwise(F.col("m"))
    # ``estimates`` is a single row.
    return per_item.join(F.broadcast(estimates)).select("item_id", shrunk.alias("shrunk_avg"), "avg_rating", "n_ratings")


def shrunk_mean_leaderboard(ratings: DataFrame, titles: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``k`` best items by :func:`shrunk_means`, in leaderboard order, without a minimum of ratings."""
    ranked = _positions(with_titles(shrunk_means(ratings), titles), _leaderboard_order("shrunk_avg"), k)
    return ranked.select("position", "item_id", "title", "shrunk_avg", "avg_rating", "n_ratings")


def trending(recency: DataFrame, min_count: int = LEADERBOARD_MIN_COUNT, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``k`` supported items whose ratings lately come fastest, against their usual pace.

    ``recency`` holds each item's ``n_ratings`` and its ``recent`` and ``usual`` sums of
    weights. Their ratio decides, to six decimals; ties go to the lower id.
    """
    timed = min_support(recency, min_count).where("usual > 0")
    scored = timed.withColumn("trend", F.round(F.col("recent") / F.col("usual"), 6))
    return _positions(scored, [F.col("trend").desc(), F.col("item_id")], k).select(
        "position", "item_id", "trend", "recent", "usual"
    )


def rating_shortlist(
    ratings: DataFrame,
    titles: DataFrame,
    min_count: int = LEADERBOARD_MIN_COUNT,
    k: int = SHORTLIST_SIZE,
) -> DataFrame:
    """The leaderboard ranking cut at ``k`` and carrying item ids, as a list of
    titles offered to a newcomer to rate."""
    board = top_rated(ratings, titles, min_count, k)
    return board.select("position", "avg_rating", "title", "item_id")


def most_rated(ratings: DataFrame, titles: DataFrame, k: int = SHORTLIST_SIZE) -> DataFrame:
    """Titled items by rating count, then average, id and title; positions 1..k."""
    titled = with_titles(item_stats(ratings), titles)
    order = [
        F.col("n_ratings").desc(),
        F.col("avg_rating").desc(),
        F.col("item_id").asc(),
        F.col("title").asc(),
    ]
    return _positions(titled, order, k).select(
        "position", "item_id", "title", "n_ratings", "avg_rating"
    )


def genre_leaderboard(
    ratings: DataFrame,
    genres: DataFrame,
    min_count: int = LEADERBOARD_MIN_COUNT,
    k: int = 10,
) -> DataFrame:
    """Per genre, the ``k`` best-averaged supported items in leaderboard order.

    The support filter runs before the join, so only well-rated items meet the
    (item, title, genre) rows; the per-genre cut is a ``row_number`` filter.
    """
    supported = min_support(item_stats(ratings), min_count)
    joined = supported.join(genres, "item_id", "inner")
    w = Window.partitionBy("genre").orderBy(*_leaderboard_order())
    ranked = joined.withColumn("position", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("position") <= k).select(
        "genre", "position", "item_id", "title", "avg_rating", "n_ratings"
    )


def item_rating_spread(ratings: DataFrame) -> DataFrame:
    """Per item: count, minimum, maximum, sample deviation and share of fives."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.stddev_samp("rating").alias("stddev"),
        F.avg(F.when(F.col("rating") == 5.0, 1.0).otherwise(0.0)).alias("top_share"),
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value and their share of all rows.

    The total is a window sum over the per-value counts (at most ten rows), so
    the ratings are aggregated once and no join is needed.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = F.sum("n_ratings").over(Window.partitionBy())
    return counts.select("rating", "n_ratings", (F.col("n_ratings") / total).alias("share"))


def global_mean(ratings: DataFrame) -> DataFrame:
    """Mean over all rating rows (not a mean of item means) and the row count."""
    return ratings.agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )
