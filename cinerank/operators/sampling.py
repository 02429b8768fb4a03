"""Seeded, partition-independent splits and samples.

A row's draw is a hash of the seed and the row's own values
(:func:`cinerank.functions.columns.hash_uniform`), so it is a narrow per-row
projection: no shuffle, no dependence on partitioning, and the same rows land in
the same split on every run and every cluster size. ``DataFrame.randomSplit``
would change membership with the partitioning and re-sort each input partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import hash_uniform

SPLIT_NAMES = ("train", "validation", "test")


def row_draw(seed: int, salt: str | None = None) -> Column:
    """The uniform draw of a clean rating row for a given seed."""
    keys = [F.lit(seed)]
    if salt:
        keys.append(F.lit(salt))
    keys += [
        F.col("user_id"),
        F.col("item_id"),
        (F.col("rating") * 2).cast("int"),
        F.coalesce(F.unix_seconds(F.col("rated_at")), F.lit(-1)),
    ]
    return hash_uniform(*keys)


def split_ratings(
    ratings: DataFrame,
    weights: tuple[float, ...] = (6, 2, 2),
    seed: int = 0,
    names: tuple[str, ...] = SPLIT_NAMES,
) -> DataFrame:
    """Label each rating ``train``, ``validation`` or ``test`` by a seeded draw."""
    if len(weights) != len(names) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("need one non-negative weight per split name")
    total = float(sum(weights))
    bounds = [w / total for w in accumulate(weights)]
    draw = row_draw(seed)
    label = F.when(draw < bounds[0], names[0])
    for bound, name in zip(bounds[1:-1], names[1:-1]):
        label = label.when(draw < bound, name)
    label = label.otherwise(names[-1])
    return ratings.withColumn("split", label)


def split_part(split: DataFrame, name: str) -> DataFrame:
    return split.where(F.col("split") == name).drop("split")


def sample_ratings(ratings: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Every kept row is an input row unchanged; the draw uses its own salt so the
    sample is independent of the train/validation/test split of the same seed.
    """
    return ratings.where(row_draw(seed, "sample") < fraction)
