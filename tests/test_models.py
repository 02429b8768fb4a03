"""Factorisation models: the ALS fixed point, selection, scoring and top-N."""

from __future__ import annotations

import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS, ALSModel

from cinerank.operators import als
from cinerank.operators.als import AlsSettings
from cinerank.plans import models, tables
from cinerank.sinks.workspace import shared_root
from cinerank.sources import tables as sources


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return models.ModelRun(spark, small_dir)


@pytest.fixture(scope="module")
def rank4(spark, run):
    return als.fit(spark, run.train, AlsSettings(rank=4))


def test_user_vectors_solve_their_least_squares(run, rank4):
    items = {r["id"]: np.array(r["features"], dtype=np.float64)
             for r in rank4.itemFactors.collect()}
    users = {r["id"]: np.array(r["features"], dtype=np.float64)
             for r in rank4.userFactors.collect()}
    by_user = {}
    for r in run.train.select("user_id", "item_id", "rating").collect():
        by_user.setdefault(r["user_id"], []).append((r["item_id"], r["rating"]))
    assert set(users) == set(by_user)
    for user in sorted(by_user)[:50]:
        rows = by_user[user]
        y = np.stack([items[i] for i, _ in rows])
        r = np.array([v for _, v in rows])
        a = y.T @ y + 0.1 * len(rows) * np.eye(4)
        x = np.linalg.solve(a, y.T @ r)
        assert np.linalg.norm(x - users[user]) <= 1e-4 * max(1.0, np.linalg.norm(x))


def test_every_factor_has_the_rank(rank4):
    lengths = {len(r["features"]) for r in als.factor_table(rank4).collect()}
    assert lengths == {4}


def test_selection_marks_one_best(spark, small_dir):
    rows = models.rank_selection(spark, small_dir).collect()
    assert [r["rank"] for r in rows] == [4, 8, 12]
    assert sum(r["is_best"] for r in rows) == 1
    best = [r for r in rows if r["is_best"]][0]
    assert best["rmse"] == min(r["rmse"] for r in rows)
    assert len({r["n_pairs"] for r in rows}) == 1


def test_scoring_drops_unknown_ids(spark, small_dir, run, rank4):
    requests = sources.score_requests(spark, small_dir)
    scored = models.score_requests(rank4, requests).collect()
    users = {r["user_id"] for r in run.train.select("user_id").distinct().collect()}
    items = {r["item_id"] for r in run.train.select("item_id").distinct().collect()}
    expected = {r["request_id"] for r in requests.collect()
                if r["user_id"] in users and r["item_id"] in items}
    assert {r["request_id"] for r in scored} == expected
    assert all(r["prediction"] == r["prediction"] for r in scored)


def test_saved_model_scores_the_same(spark, small_dir):
    before = {r["request_id"]: r["prediction"]
              for r in models.score_requests_als(spark, small_dir).collect()}
    after = {r["request_id"]: r["prediction"]
             for r in models.persist_and_rescore(spark, small_dir).collect()}
    assert before == after


def test_saved_settings_are_those_of_the_fit(spark, rank4, tmp_path):
    settings = AlsSettings(rank=4, reg=0.2, max_iter=3, seed=9)
    models.save_model(rank4, settings, str(tmp_path))
    loaded = ALS.load(str(tmp_path / "estimator"))
    assert (loaded.getRank(), loaded.getRegParam(), loaded.getMaxIter(), loaded.getSeed()) == (4, 0.2, 3, 9)
    assert ALSModel.load(str(tmp_path / "model")).rank == 4


def _brute_force(users, items, seen, k):
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    out = {}
    for user, vec in users.items():
        scores = mat @ vec
        ranked = sorted(
            ((-s, i) for s, i in zip(scores, ids) if (user, i) not in seen)
        )[:k]
        out[user] = [(int(i), -s) for s, i in ranked]
    return out


def test_recommendations_exclude_seen_items(spark, small_dir):
    picks = models.recommend_all_users(spark, small_dir)
    clean = tables.clean(spark, small_dir).select("user_id", "item_id")
    assert picks.join(clean, ["user_id", "item_id"]).count() == 0
    assert picks.groupBy("user_id").count().where("count > 20").count() == 0


def _vectors(factors):
    return {r["id"]: np.array(r["features"], dtype=np.float64) for r in factors.collect()}


def _error(model, rows):
    """Root mean squared error over the rows that the model can score, and their number."""
    users, items = _vectors(model.userFactors), _vectors(model.itemFactors)
    errors = [users[r["user_id"]] @ items[r["item_id"]] - r["rating"]
              for r in rows.collect() if r["user_id"] in users and r["item_id"] in items]
    return float(np.sqrt(np.mean(np.square(errors)))), len(errors)


def test_factor_job_returns_the_fitted_vectors(spark, small_dir, rank4):
    found = {(r["kind"], r["id"]): r["features"] for r in models.als_factors(spark, small_dir).collect()}
    want = {("user", i): v for i, v in _vectors(rank4.userFactors).items()}
    want |= {("item", i): v for i, v in _vectors(rank4.itemFactors).items()}
    assert set(found) == set(want)
    assert all(np.allclose(found[key], want[key], atol=1e-4) for key in want)


def test_holdout_error_by_hand(spark, small_dir, run):
    rank, model = run.best()
    row = models.holdout_test_rmse(spark, small_dir).first()
    rmse, n_pairs = _error(model, run.test)
    assert (row["rank"], row["n_pairs"]) == (rank, n_pairs)
    assert row["rmse"] == pytest.approx(rmse, abs=1e-4)
    bands = models.error_by_user_activity(spark, small_dir).collect()
    assert sum(b["n_pairs"] for b in bands) == n_pairs
    assert sum(b["rmse"] ** 2 * b["n_pairs"] for b in bands) == pytest.approx(rmse**2 * n_pairs, rel=1e-3)


def test_newcomers_refit_and_picks_by_hand(spark, small_dir, run):
    rank, model = models.newcomer_model(run)
    row = models.newcomer_retrain_rmse(spark, small_dir).first()
    rmse, n_pairs = _error(model, run.test)
    assert (row["rank"], row["n_pairs"]) == (rank, n_pairs)
    assert row["rmse"] == pytest.approx(rmse, abs=1e-4)

    titles = {r["item_id"] for r in tables.titles(spark, small_dir).collect()}
    counts = Counter(r["item_id"] for r in run.ratings.collect())
    items = {i: v for i, v in _vectors(model.itemFactors).items() if counts[i] > 200 and i in titles}
    entries = {(r["user_id"], r["item_id"]) for r in sources.new_ratings(spark, small_dir).collect()}
    people = {u for u, _ in entries}
    users = {u: v for u, v in _vectors(model.userFactors).items() if u in people}
    want = {(u, position): p for u, ranked in _brute_force(users, items, entries, 20).items()
            for position, (_, p) in enumerate(ranked, 1)}
    picks = models.newcomer_top_picks(spark, small_dir).collect()
    assert picks and {(r["user_id"], r["position"]) for r in picks} == set(want)
    assert all(abs(r["prediction"] - want[r["user_id"], r["position"]]) < 1e-3 for r in picks)


def test_grid_and_iteration_tables(spark, small_dir):
    grid = models.als_grid_search(spark, small_dir).collect()
    assert len({(r["rank"], r["reg"]) for r in grid}) == len(grid) == 9
    assert [r["rmse"] for r in grid if r["is_best"]] == [min(r["rmse"] for r in grid)]
    curve = sorted(models.als_iteration_curve(spark, small_dir).collect())
    assert [r["iterations"] for r in curve] == list(range(1, 21))
    assert all(b["train_rmse"] <= 1.01 * a["train_rmse"] for a, b in zip(curve, curve[1:]))
    assert len({r["n_pairs"] for r in [*grid, *curve]}) == 1


def test_a_fitted_model_is_read_from_the_shared_folder(spark):
    """What a fit shuffled and cached can go, as the model no longer depends on it."""
    ratings = spark.createDataFrame([(1, 1, 4.0), (1, 2, 3.0), (2, 1, 5.0)], "user_id int, item_id int, rating double")
    model = als.fit(spark, ratings, AlsSettings(rank=2, num_blocks=1))
    assert model.userFactors.inputFiles() and model.itemFactors.inputFiles()
    assert als.score(model, ratings).count() == 3


def _run_folders(spark, job):
    return set(Path(shared_root(spark), "runs").glob(f"{job}-*"))


def test_a_model_is_stored_only_where_it_is_wanted(spark, tmp_path):
    before = _run_folders(spark, "model")
    ratings = spark.createDataFrame([(1, 1, 4.0), (2, 1, 5.0)], "user_id int, item_id int, rating double")
    als.fit(spark, ratings, AlsSettings(rank=2, num_blocks=1), str(tmp_path / "mine"))
    assert ALSModel.load(str(tmp_path / "mine")).rank == 2
    assert _run_folders(spark, "model") == before


def test_only_models_with_a_fresh_folder_can_be_removed(spark, tmp_path):
    ratings = spark.createDataFrame([(1, 1, 4.0), (2, 1, 5.0)], "user_id int, item_id int, rating double")
    model = als.fit(spark, ratings, AlsSettings(rank=2, num_blocks=1), str(tmp_path / "mine"))
    with pytest.raises(KeyError):
        als.remove(model)
    assert (tmp_path / "mine").exists()


def test_large_fits_run_one_after_another(spark):
    running, most = [], []

    def one(n):
        running.append(n)
        most.append(len(running))
        time.sleep(0.05)
        running.remove(n)
        return n

    assert als.for_each_fit(spark, als.LARGE_FIT_ROWS, one, [3, 1, 2]) == [3, 1, 2]
    assert max(most) == 1


def test_only_the_chosen_model_stays(spark, small_dir):
    before = _run_folders(spark, "model")
    run = models.ModelRun(spark, small_dir)
    _, model = run.best()
    assert len(_run_folders(spark, "model") - before) == 1
    assert als.score_pairs_rmse(model, run.test).first()["n_pairs"] > 0
    run.release()


def test_measured_models_do_not_stay(spark, small_dir):
    before = _run_folders(spark, "model")
    assert models.als_iteration_curve(spark, small_dir, max_sweeps=2).count() == 2
    assert _run_folders(spark, "model") == before
