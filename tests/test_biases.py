"""Biases against a dense solution, the whole recommender, and features that know no future."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import history
from cinerank.plans import models
from cinerank.sources import rating_lines
from cinerank.sources import tables as sources


def test_recommender_scores_every_request(spark, small_dir, tmp_path):
    out = str(tmp_path / "scores")
    report = {r["predictor"]: r for r in models.bias_aware_recommender(spark, small_dir, out).collect()}
    baseline = models.mean_baseline_rmse(spark, small_dir).first()
    assert set(report) == {"mean", "biases", "biases_and_factors"}
    assert {r["n_pairs"] for r in report.values()} == {baseline["n_pairs"]}
    assert report["mean"]["rmse"] == pytest.approx(baseline["rmse"])
    assert report["biases"]["rmse"] < report["mean"]["rmse"]
    assert report["mean"]["rank"] is report["biases"]["rank"] is None
    assert report["biases_and_factors"]["rank"] in (4, 8, 12)
    scores = {r["request_id"]: r["prediction"] for r in spark.read.parquet(out).collect()}
    assert set(scores) == {r["request_id"] for r in sources.score_requests(spark, small_dir).collect()}
    assert all(score == score and score is not None for score in scores.values())


def test_past_ends_strictly_before_the_rating(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)

    known = spark.createDataFrame(
        [
            (1, 7, 4.0, at(1), at(2)),
            (1, 8, 2.0, at(2), at(5)),  # given when the first became known: not yet in its past
            (1, 9, 5.0, at(2, 1), at(3)),
            (2, 7, 1.0, None, at(2, 3)),  # without a time: counts for others only
            (3, 7, 3.0, at(4), at(4, 1)),
        ],
        "user_id int, item_id int, rating double, rated_at timestamp, known_at timestamp",
    )
    found = {(r[0], r[1]): tuple(r)[4:] for r in history.rating_history_features(known).collect()}
    assert found == {
        (1, 7): (0, None, 0, None),
        (1, 8): (0, None, 0, None),
        (1, 9): (1, 4.0, 0, None),
        (3, 7): (0, None, 2, 2.5),
    }


def test_a_busy_item_has_the_same_past_day_by_day(spark, small_dir):
    known = history.first_arrivals(rating_lines.valid_lines(sources.rating_lines(spark, small_dir)))
    whole, by_day = [sorted(history.rating_history_features(known, n).collect()) for n in (10**9, 20)]
    assert whole == by_day and max(r["item_n_ratings"] for r in whole) > 20


def test_ratings_are_shuffled_once_to_find_the_past_of_users(spark, small_dir):
    known = history.first_arrivals(rating_lines.valid_lines(sources.rating_lines(spark, small_dir)))
    past = history._with_past(known, ["user_id"], "user", F.lit(True), F.lit(True))
    assert past._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
