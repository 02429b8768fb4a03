"""Backtests, list quality and pick reasons, each recomputed by hand."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import pytest
from cinerank.plans import models
from cinerank.sources import tables as sources


def test_reasons_add_up_to_the_prediction(spark, small_dir):
    rows = models.newcomer_pick_reasons(spark, small_dir).collect()
    picks = {(r["user_id"], r["item_id"]): r["prediction"] for r in models.newcomer_top_picks(spark, small_dir).collect()}
    totals, rated = defaultdict(float), defaultdict(set)
    for r in rows:
        totals[r["user_id"], r["item_id"]] += r["contribution"]
        rated[r["user_id"], r["item_id"]].add(r["rated_item_id"])
    assert len(rows) == sum(map(len, rated.values())) and len(totals) == len(picks) > 0
    for pick, total in totals.items():
        assert total == pytest.approx(next(r["prediction"] for r in rows if (r["user_id"], r["item_id"]) == pick), abs=1e-3)
    entered = defaultdict(set)
    for r in sources.new_ratings(spark, small_dir).where("rating is not null").collect():
        entered[r["user_id"]].add(r["item_id"])
    assert all(entered[user] <= items for (user, _), items in rated.items())
