"""Likeness of items and of users against plain loops over small made-up ratings."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from cinerank.plans import tables

DDL = "user_id int, item_id int, rating double"


@pytest.fixture(scope="module")
def ratings():
    """One person who rated everything, people with a few items, and some near-copies of them."""
    draw = random.Random(5)
    rated = {0: {i: draw.randint(1, 10) / 2 for i in range(1, 31)}}
    for user in range(1, 40):
        rated[user] = {i: draw.randint(1, 10) / 2 for i in draw.sample(range(1, 31), draw.randint(1, 9))}
        if user % 3 == 0 and len(rated[user]) > 1:
            rated[user + 100] = dict(list(rated[user].items())[:-1])
    return rated


@pytest.fixture(scope="module")
def table(spark, ratings):
    rows = [(u, i, r) for u, items in ratings.items() for i, r in items.items()]
    return spark.createDataFrame(rows, DDL).cache()


def plain_similarity(ratings):
    mean = {u: sum(r.values()) / len(r) for u, r in ratings.items()}
    items = sorted({i for r in ratings.values() for i in r})
    by_item = {i: {u: r[i] - mean[u] for u, r in ratings.items() if i in r} for i in items}
    size = {i: sum(d * d for d in by_item[i].values()) for i in items}
    found = {}
    for a, b in combinations(items, 2):
        both = by_item[a].keys() & by_item[b].keys()
        if both and size[a] and size[b]:
            product = sum(by_item[a][u] * by_item[b][u] for u in both)
            found[a, b] = found[b, a] = (product / (size[a] * size[b]) ** 0.5, len(both))
    return found


def _groups(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r["item_id"], []).append(r)
    return groups.items()


def test_similar_items_join_small_tables_without_shuffling_pairs(spark, small_dir):
    plan = tables.similar_items(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # Only the blocks of people with very long lists meet in a sorted join.
    assert plan.count("SortMergeJoin") <= 1 and plan.count("BroadcastHashJoin") >= 4
