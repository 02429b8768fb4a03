"""Jobs over the rating and catalogue tables: parsing, profiles and leaderboards.

Every function takes a session and the folder holding the input tables and
returns a lazy DataFrame. Each job reads the raw tables itself, so its work grows
with them, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import approx, coverage, evaluate, history, merge, profile, resampling, sampling, similarity, stats
from cinerank.operators.stats import RECOMMEND_MIN_COUNT
from cinerank.sinks.workspace import new_run_dir, stored
from cinerank.sources import catalogue, new_ratings, rating_lines, tables


# Inputs shared by the jobs ------------------------------------------------------


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_lines.clean_ratings(tables.rating_lines(spark, data_dir))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.parse_titles(tables.catalogue_lines(spark, data_dir))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.current_ratings(rating_lines.valid_lines(tables.rating_lines(spark, data_dir)))


# Parsing ------------------------------------------------------------------------


def parse_ratings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_lines.parse_strict(tables.rating_lines(spark, data_dir))


def parse_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles(spark, data_dir)


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_lines.quarantine(tables.rating_lines(spark, data_dir))


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_lines.file_report(tables.rating_lines(spark, data_dir))


def catalogue_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.quality_report(tables.catalogue_lines(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.late_arrival_report(
        rating_lines.valid_lines(tables.rating_lines(spark, data_dir))
    )


# Item statistics and leaderboards --------------------------------------------


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_stats(clean(spark, data_dir))


def titled_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    titled = stats.with_titles(stats.item_stats(clean(spark, data_dir)), titles(spark, data_dir))
    return titled.select("item_id", "title", "n_ratings", "avg_rating")


def supported_items(spark: SparkSession, data_dir: str, min_count: int = 200) -> DataFrame:
    return stats.min_support(stats.item_stats(clean(spark, data_dir)), min_count)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.global_mean(clean(spark, data_dir))


def best_rated_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_rated(clean(spark, data_dir), titles(spark, data_dir))


def shrunk_mean_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.shrunk_mean_leaderboard(clean(spark, data_dir), titles(spark, data_dir))


def rating_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_shortlist(clean(spark, data_dir), titles(spark, data_dir))


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.most_rated(clean(spark, data_dir), titles(spark, data_dir))


def genre_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    genres = catalogue.item_genres(tables.catalogue_lines(spark, data_dir))
    return stats.genre_leaderboard(clean(spark, data_dir), genres)


def item_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_rating_spread(clean(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_value_histogram(clean(spark, data_dir))


# Profiles -----------------------------------------------------------------------


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.ratings_summary(clean(spark, data_dir), titles(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_activity(clean(spark, data_dir))


def daily_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_rating_volume(clean(spark, data_dir))


def monthly_item_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_item_trend(clean(spark, data_dir))


def duplicate_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_pairs(clean(spark, data_dir))


def user_seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_seen_items(clean(spark, data_dir))


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_ratings(clean(spark, data_dir), 0.01, seed=0)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_ratings(clean(spark, data_dir), (6, 2, 2), seed=0)


def rating_history_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each rating with what was known of its user and item then, and return the table.

    ``out_dir`` must not exist yet; the default is a fresh folder under the shared
    checkpoint folder.
    """
    valid = rating_lines.valid_lines(tables.rating_lines(spark, data_dir))
    features = history.rating_history_features(history.first_arrivals(valid))
    path = out_dir or new_run_dir(spark, "rating_history")
    features.write.parquet(path)
    return spark.read.schema(features.schema).parquet(path)


# Approximations -----------------------------------------------------------------


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_raters(clean(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_users(clean(spark, data_dir))


def approx_item_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_item_median(clean(spark, data_dir))


def approx_most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_most_rated(clean(spark, data_dir))


# Coverage -----------------------------------------------------------------------


def orphan_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.orphan_rated_items(clean(spark, data_dir), titles(spark, data_dir))


def unrated_catalogue_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.unrated_catalogue_items(clean(spark, data_dir), titles(spark, data_dir))


def unscorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = rating_lines.valid_lines(tables.rating_lines(spark, data_dir))
    return coverage.unscorable_requests(tables.score_requests(spark, data_dir), valid)


def cohort_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.cohort_candidate_counts(
        tables.new_ratings(spark, data_dir), clean(spark, data_dir), titles(spark, data_dir)
    )


def newcomer_shortlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    shortlist = stats.rating_shortlist(clean(spark, data_dir), titles(spark, data_dir))
    return coverage.shortlist_hits(tables.new_ratings(spark, data_dir), shortlist)


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.unrated_candidates(
        tables.new_ratings(spark, data_dir), titles(spark, data_dir)
    )


# Likeness -----------------------------------------------------------------------


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item with over 200 ratings, the twenty that the same people rated alike."""
    # Bringing each user's lines together first serves both the latest ratings and their mean.
    valid = rating_lines.valid_lines(tables.rating_lines(spark, data_dir)).repartition("user_id")
    deviations = stored(
        similarity.deviations(merge.current_ratings(valid)).select("user_id", "item_id", "deviation", "n_versions"), "deviations"
    )
    # The versions of an item's current ratings are its clean ratings.
    counts = deviations.groupBy("item_id").agg(F.sum("n_versions").alias("n_ratings"))
    return similarity.similar_items(deviations, stats.min_support(counts, RECOMMEND_MIN_COUNT))


def lookalike_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users with at least half of their items in common: possible second accounts."""
    return similarity.lookalike_raters(stored(similarity.rated_lists(current(spark, data_dir)), "rated_lists"))


# Newcomers' entries ---------------------------------------------------------


def newcomer_ratings_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and rejected entries to a folder each, and return both.

    The folders are ``status=accepted`` and ``status=rejected`` in ``out_dir``, which must
    not exist yet; the default is a fresh folder under the shared checkpoint folder.
    """
    checked = new_ratings.validate_entries(
        tables.new_ratings(spark, data_dir), titles(spark, data_dir)
    )
    path = out_dir or new_run_dir(spark, "entries")
    checked.write.partitionBy("status").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


def append_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    entered = new_ratings.entered_ratings(tables.new_ratings(spark, data_dir))
    return merge.append_entries(clean(spark, data_dir), entered)


# Stored models' scores ----------------------------------------------------------


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.model_rmse(tables.model_scores(spark, data_dir), current(spark, data_dir))


def model_error_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return resampling.model_error_ranges(tables.model_scores(spark, data_dir), current(spark, data_dir))


def per_user_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.per_user_error(
        tables.model_scores(spark, data_dir), current(spark, data_dir)
    )


def error_by_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.error_by_item_support(
        tables.model_scores(spark, data_dir), stored(current(spark, data_dir), "current_ratings")
    )
