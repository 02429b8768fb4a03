"""How far stored models' errors could differ by chance.

Users are drawn again and again with replacement, each with all of their scored ratings.
How often a user is drawn follows a Poisson distribution with mean one, independently of all
others, so every task draws for its own users and only sums leave it. The draws are hashes of
the user id: reruns agree, and a user counts equally often for every model.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.evaluate import stored_scores_vs_actual
from cinerank.sinks.workspace import pickle_package_by_value

RESAMPLES = 2000
ROWS_AT_ONCE = 2048
# How often a user is drawn, for every value of a 16-bit random number.
COUNTS = np.searchsorted(
    np.cumsum([exp(-1) / factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def draw_counts(users: np.ndarray, resamples: int) -> np.ndarray:
    """How often each user is in each resample: one row per user."""
    blocks = np.arange(-(-resamples // 4), dtype=np.uint64)
    bits = users.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + (
        blocks * np.uint64(0xD1B54A32D192ED03)
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    return COUNTS[bits.view(np.uint16)[:, :resamples]]


def _resampled_sums(resamples: int):
    """A ``mapInPandas`` function summing each model's squared errors and pairs per resample.

    Resample 0 has every user once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                values = part[["squares", "n"]].to_numpy(dtype=np.float64)
                counts = np.empty((len(part), resamples + 1))
                counts[:, 0] = 1
                counts[:, 1:] = draw_counts(part["user_id"].to_numpy(), resamples)
                for model, rows in part.reset_index(drop=True).groupby("model").indices.items():
                    sums[model] = sums.get(model, 0) + counts[rows].T @ values[rows]
        for model, total in sums.items():
            yield pd.DataFrame(
                {"model": model, "draw": np.arange(resamples + 1), "squares": total[:, 0], "n": total[:, 1]}
            )

    return run


def model_error_ranges(scores: DataFrame, actual: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Per stored model: its error, the range of 95% of resamples, and how often it is the best.

    ``rmse`` and ``n_pairs`` are those of all scored ratings. ``best_share`` is the share of
    resamples in which the model has the lowest error, ties to the name first in order. A model
    without a scored rating has ``n_pairs`` 0 and no other figures.
    """
    difference = F.col("prediction") - F.col("rating")
    per_user = (
        stored_scores_vs_actual(scores, actual).where(F.col("rating").isNotNull())
        .groupBy("model", "user_id").agg(F.sum(difference * difference).alias("squares"), F.count(F.lit(1)).alias("n"))
    )
    pickle_package_by_value()
    drawn = per_user.mapInPandas(_resampled_sums(resamples), "model string, draw int, squares double, n double")
    errors = drawn.groupBy("model", "draw").agg(F.sum("squares").alias("squares"), F.sum("n").alias("n"))
    errors = errors.where("n > 0").select("model", "draw", "n", F.sqrt(F.col("squares") / F.col("n")).alias("rmse"))
    best = F.min(F.struct("rmse", "model")).over(Window.partitionBy("draw"))["model"]
    ranked = errors.select("*", (best == F.col("model")).alias("is_best"))
    whole, again = F.col("draw") == 0, F.col("draw") > 0
    at = lambda share: F.round(F.percentile(F.when(again, F.col("rmse")), F.lit(share)), 9)
    figures = ranked.groupBy("model").agg(
        F.max(F.when(whole, F.col("n"))).cast("bigint").alias("n_pairs"),
        F.max(F.when(whole, F.col("rmse"))).alias("rmse"),
        at(0.025).alias("lower"),
        at(0.975).alias("upper"),
        (F.count(F.when(again & F.col("is_best"), 1)) / resamples).alias("best_share"),
    )
    return scores.select("model").distinct().join(figures, "model", "left").select(
        "model", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "rmse", "lower", "upper", "best_share"
    )
