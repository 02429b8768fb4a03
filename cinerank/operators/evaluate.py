"""Prediction error: RMSE against actual ratings, baselines and breakdowns.

Errors are single-pass aggregates (sum of squares and count together) over an
equi-join on (user_id, item_id); only a small metrics table reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import usable_prediction

KEYS = ["user_id", "item_id"]
ITEM_SUPPORT_BANDS = ((10, "1-10"), (50, "11-50"), (200, "51-200"), (500, "201-500"))
USER_ACTIVITY_BANDS = ((10, "1-10"), (50, "11-50"), (200, "51-200"))


def rmse_columns(diff: Column) -> list[Column]:
    """``rmse`` (NULL over no rows) and ``n_pairs`` for a difference column."""
    return [
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.count(diff).alias("n_pairs"),
    ]


def rmse(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """RMSE over predictions joined to actual ratings on (user_id, item_id).

    Unmatched keys are ignored and repeated keys multiply, as a join does; an
    empty join gives ``rmse`` NULL and ``n_pairs`` 0. The measure is symmetric.
    """
    joined = predictions.select(*KEYS, "prediction").join(
        actual.select(*KEYS, "rating"), KEYS
    )
    return joined.agg(*rmse_columns(F.col("prediction") - F.col("rating")))


def scored_rmse(scored: DataFrame) -> DataFrame:
    """RMSE of rows that already carry both ``prediction`` and ``rating``."""
    return scored.agg(*rmse_columns(F.col("prediction") - F.col("rating")))


def mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Error of predicting the mean training rating for every test row.

    The mean is a scalar subquery, evaluated once and used as a constant.
    """
    mean = train.select(F.avg("rating")).scalar()
    err = test.select((F.col("rating") - mean).alias("diff")).agg(*rmse_columns(F.col("diff")))
    return err.select(mean.alias("mean_rating"), "rmse", "n_pairs")


def mean_baseline_of_split(split: DataFrame, train: str = "train", test: str = "test") -> DataFrame:
    """:func:`mean_baseline` over a labelled split in a single pass.

    One aggregation collects count, sum and sum of squares per split; the test
    error of a constant m follows as sqrt(E[r^2] - 2 m E[r] + m^2), so the
    ratings are read once instead of once for the mean and again for the error.
    """
    r = F.col("rating")
    is_train, is_test = F.col("split") == train, F.col("split") == test
    sums = split.agg(
        F.sum(F.when(is_train, r)).alias("s_train"),
        F.count(F.when(is_train, r)).alias("n_train"),
        F.sum(F.when(is_test, r)).alias("s1"),
        F.sum(F.when(is_test, r * r)).alias("s2"),
        F.count(F.when(is_test, r)).alias("n_pairs"),
    )
    m = F.col("s_train") / F.col("n_train")
    mse = F.col("s2") / F.col("n_pairs") - 2 * m * F.col("s1") / F.col("n_pairs") + m * m
    return sums.select(
        m.alias("mean_rating"),
        F.when(F.col("n_pairs") > 0, F.sqrt(F.greatest(mse, F.lit(0.0)))).alias("rmse"),
        "n_pairs",
    )


def band(value: Column, bands: tuple, top: str) -> Column:
    """Label a count by the first band whose upper bound it does not exceed."""
    label = None
    for upper, name in bands:
        label = F.when(value <= upper, name) if label is None else label.when(value <= upper, name)
    return label.otherwise(top)


def stored_scores_vs_actual(scores: DataFrame, actual: DataFrame) -> DataFrame:
    """Usable stored predictions (not NULL, not NaN) joined to actual ratings.

    Stored ids are narrowed to INT with ``try_cast``: an id beyond the INT range
    can have no actual rating, and joining on the actual table's own key types
    lets Spark reuse that side's partitioning.
    """
    usable = scores.where(usable_prediction(F.col("prediction"))).select(
        "model",
        F.col("user_id").try_cast("int").alias("user_id"),
        F.col("item_id").try_cast("int").alias("item_id"),
        "prediction",
    )
    return usable.join(actual.select(*KEYS, "rating"), KEYS, "left")


def model_rmse(scores: DataFrame, actual: DataFrame) -> DataFrame:
    """Per stored model: RMSE and matched pairs, and usable rows with no actual."""
    joined = stored_scores_vs_actual(scores, actual)
    diff = F.col("prediction") - F.col("rating")
    per_model = joined.groupBy("model").agg(
        *rmse_columns(diff),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("n_unmatched"),
    )
    models = scores.select("model").distinct()
    return models.join(per_model, "model", "left").select(
        "model",
        "rmse",
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        F.coalesce("n_unmatched", F.lit(0)).alias("n_unmatched"),
    )


def per_user_error(scores: DataFrame, actual: DataFrame) -> DataFrame:
    """Per stored model and user: RMSE, mean signed error and matched pairs."""
    joined = stored_scores_vs_actual(scores, actual).where(F.col("rating").isNotNull())
    diff = F.col("prediction") - F.col("rating")
    return joined.groupBy("model", F.col("user_id").cast("bigint").alias("user_id")).agg(
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(diff).alias("mean_error"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def error_by_item_support(scores: DataFrame, actual: DataFrame) -> DataFrame:
    """Stored models' error per band of the item's clean rating count.

    ``actual`` are current ratings with ``n_versions``, the clean ratings behind each pair.
    They are read twice, so store them first.
    """
    joined = stored_scores_vs_actual(scores, actual).where(F.col("rating").isNotNull())
    support = actual.groupBy("item_id").agg(F.sum("n_versions").alias("n_ratings"))
    banded = joined.join(support, "item_id", "left").withColumn(
        "support_band", band(F.col("n_ratings"), ITEM_SUPPORT_BANDS, ">500")
    )
    return banded.groupBy("model", "support_band").agg(
        *rmse_columns(F.col("prediction") - F.col("rating"))
    )
