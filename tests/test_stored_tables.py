"""Merging parts of stored tables, and sums that files add to in any order."""

from __future__ import annotations

import datetime as dt

import pytest
from cinerank.sources.rating_lines import valid_lines

LINES = "source string, line_no int, value string, arrived_at timestamp"


def file(name: str, day: int, *lines: str):
    arrived = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return [(name, n, line, arrived) for n, line in enumerate(lines, 1)]


# Made-up files: the second repeats a rating of the first; the third brings nothing new.
FEBRUARY, JANUARY = 1_706_800_000, 1_704_100_000
FILES = [
    file("a", 0, f"1::10::4::{JANUARY}", f"2::10::3::{FEBRUARY}", "3::10::3"),
    file("b", 1, f"1::10::4::{JANUARY}", f"1::11::5::{JANUARY + 60}"),
    file("c", 2, f"2::10::3::{FEBRUARY}", "3::10::3", "unreadable"),
]


def entries(spark, *rows):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    made_up = [(u, i, r, start + dt.timedelta(minutes=m)) for u, i, r, m in rows]
    return spark.createDataFrame(made_up, "user_id long, item_id long, rating double, entered_at timestamp")


def test_error_ranges_match_a_plain_bootstrap(spark):
    import numpy as np

    from cinerank.operators.resampling import model_error_ranges

    draw = np.random.default_rng(3)
    errors = {m: draw.normal(0, s, (80, 4)) for m, s in (("a", 1.0), ("b", 1.05))}
    actual = [(u, i, 3.0) for u in range(80) for i in range(4)]
    scores = [(m, u, i, 3 + float(e[u, i])) for m, e in errors.items() for u in range(80) for i in range(4)]
    scores += [("none", 999, 1, 2.0), ("none", 1, 1, None)]
    table = spark.createDataFrame(scores, "model string, user_id long, item_id long, prediction double")
    rated = spark.createDataFrame(actual, "user_id int, item_id int, rating double")
    found = {r["model"]: r for r in model_error_ranges(table, rated).collect()}
    again = {r["model"]: r for r in model_error_ranges(table.repartition(5), rated).collect()}
    drawn = draw.integers(0, 80, (4000, 80))
    plain = {m: np.sqrt((e[drawn] ** 2).mean(axis=(1, 2))) for m, e in errors.items()}
    for m, e in errors.items():
        low, high = np.quantile(plain[m], [0.025, 0.975])
        share = (plain[m] == np.minimum(plain["a"], plain["b"])).mean()
        assert found[m]["n_pairs"] == 320 and found[m]["rmse"] == pytest.approx(np.sqrt((e**2).mean()))
        assert abs(found[m]["lower"] - low) < 0.15 * (high - low) and abs(found[m]["upper"] - high) < 0.15 * (high - low)
        assert abs(found[m]["best_share"] - share) < 0.05
        assert found[m][3:] == again[m][3:]
    assert tuple(found["none"]) == ("none", 0, None, None, None, None)
