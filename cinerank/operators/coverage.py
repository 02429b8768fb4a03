"""Who and what falls outside the joins: orphans, unrated items, candidate sets.

Membership tests are semi and anti joins on distinct key sets, and any constant a
row needs (the size or the id list of a bounded catalogue subset) is a scalar
subquery rather than a join, so no plan multiplies users by items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.stats import item_stats, min_support


def _ids(df: DataFrame, col: str = "item_id") -> DataFrame:
    return df.select(col).distinct()


def orphan_rated_items(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rated items with no catalogue line, with their rows and distinct raters."""
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct("user_id").alias("n_users")
    )
    return per_item.join(_ids(titles), "item_id", "left_anti")


def unrated_catalogue_items(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Catalogue ids no clean rating mentions, with their smallest title."""
    first_title = titles.groupBy("item_id").agg(F.min("title").alias("title"))
    return first_title.join(_ids(ratings), "item_id", "left_anti")


def unscorable_requests(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requests whose user or item has no clean rating, with which side is unknown.

    Ratings may repeat. Only their ids are read: each task that reads ratings passes on
    every id once, and only the ids requested reach the join back.
    """

    def known(col: str, flag: str) -> DataFrame:
        asked = requests.select(F.col(col).alias("_asked")).distinct()
        ids = ratings.select(F.col(col).cast("bigint").alias(col)).distinct()
        hit = ids.join(asked, ids[col] == asked["_asked"], "left_semi")
        return hit.withColumn(flag, F.lit(True))

    users = known("user_id", "known_user")
    items = known("item_id", "known_item")
    checked = requests.join(users, "user_id", "left").join(items, "item_id", "left")
    reason = (
        F.when(F.col("known_user").isNull() & F.col("known_item").isNull(), "unknown_both")
        .when(F.col("known_user").isNull(), "unknown_user")
        .when(F.col("known_item").isNull(), "unknown_item")
    )
    return checked.where(reason.isNotNull()).select(
        "request_id", "user_id", "item_id", reason.alias("reason")
    )


def supported_catalogue_ids(
    ratings: DataFrame, titles: DataFrame, min_count: int
) -> DataFrame:
    """Distinct catalogue ids with more than ``min_count`` clean ratings."""
    supported = min_support(item_stats(ratings), min_count).select("item_id")
    return supported.join(_ids(titles), "item_id", "left_semi")


def cohort_candidate_counts(
    entries: DataFrame, ratings: DataFrame, titles: DataFrame, min_count: int = 200
) -> DataFrame:
    """Per person who entered ratings: items entered and candidates left to score.

    Candidates are supported catalogue items the person has not entered. Their
    number is the size of the supported set (a scalar) minus the entered items
    that fall in it, so the candidate pairs themselves are never built.
    """
    supported = supported_catalogue_ids(ratings, titles, min_count).select(
        F.col("item_id").cast("bigint").alias("item_id")
    )
    n_supported = supported.select(F.count(F.lit(1))).scalar()
    seen = entries.select("user_id", "item_id").distinct()
    hits = seen.join(supported.withColumn("hit", F.lit(1)), "item_id", "left")
    return hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_seen"),
        (n_supported - F.count("hit")).alias("n_candidates"),
    )


def shortlist_hits(entries: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Per person: distinct rated items, how many were shortlisted, and their mean."""
    listed = shortlist.select(F.col("item_id").cast("bigint").alias("item_id")).distinct()
    rated = entries.where(F.col("rating").isNotNull())
    marked = rated.join(listed.withColumn("listed", F.lit(True)), "item_id", "left")
    on_list = F.col("listed").isNotNull()
    per_user = marked.groupBy("user_id").agg(
        F.countDistinct("item_id").alias("n_rated"),
        F.countDistinct(F.when(on_list, F.col("item_id"))).alias("n_on_shortlist"),
        F.avg(F.when(on_list, F.col("rating"))).alias("avg_shortlist_rating"),
    )
    everyone = entries.select("user_id").distinct()
    return everyone.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("n_rated", F.lit(0)).alias("n_rated"),
        F.coalesce("n_on_shortlist", F.lit(0)).alias("n_on_shortlist"),
        "avg_shortlist_rating",
    )


def unrated_items(users: DataFrame, items: DataFrame, seen: DataFrame) -> DataFrame:
    """Every (user, item) where the user has no ``seen`` row for the item.

    ``users`` hold user_id, ``items`` item_id (a catalogue, bounded in size) and
    ``seen`` (user_id, item_id). The distinct item ids form one sorted array, a
    scalar subquery; each user's seen ids are removed from it with
    ``array_except`` and the rest exploded, so no join of users to items is
    planned. A user's seen set is bounded by the catalogue too.
    """
    catalogue = items.select(F.array_sort(F.collect_set(F.col("item_id").cast("int")))).scalar()
    seen_sets = seen.groupBy("user_id").agg(
        F.collect_set(F.col("item_id").try_cast("int")).alias("seen")
    )
    everyone = users.select("user_id").distinct().join(seen_sets, "user_id", "left")
    remaining = F.array_except(catalogue, F.coalesce("seen", F.array().cast("array<int>")))
    return everyone.select("user_id", F.explode(remaining).alias("item_id"))


def unrated_candidates(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Every catalogue item each person who entered ratings has not entered."""
    return unrated_items(entries, titles, entries.select("user_id", "item_id"))
