"""Hand-derived cases for ordering, thresholds, errors, splits and merges."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from cinerank.operators import evaluate, sampling, stats
from cinerank.plans import tables


def test_leaderboard_orders_by_three_decimal_average(spark):
    # Averages equal to three decimals tie and fall back to reverse title order.
    rows = [(1, "A", 4.0004), (2, "B", 4.0001), (3, "Z", 4.0625), (4, "C", 4.063),
            (5, "B", 4.0001), (6, "a", 4.0)]
    item_stats = spark.createDataFrame(
        [(i, 600, avg) for i, _, avg in rows], "item_id int, n_ratings bigint, avg_rating double"
    )
    titles = spark.createDataFrame([(i, t) for i, t, _ in rows], "item_id int, title string")
    board = stats.leaderboard_from_stats(item_stats, titles, min_count=500, k=20).collect()
    assert [r["item_id"] for r in board] == [4, 3, 6, 2, 5, 1]
    assert [r["position"] for r in board] == [1, 2, 3, 4, 5, 6]


def test_support_threshold_is_strict(spark):
    ratings = spark.createDataFrame(
        [(u, 1, 4.0) for u in range(3)] + [(u, 2, 3.0) for u in range(2)],
        "user_id int, item_id int, rating double",
    )
    kept = [r["item_id"] for r in stats.min_support(stats.item_stats(ratings), 2).collect()]
    assert kept == [1]


def _rmse(spark, predicted, actual):
    p = spark.createDataFrame(predicted, "user_id int, item_id int, prediction double")
    a = spark.createDataFrame(actual, "user_id int, item_id int, rating double")
    row = evaluate.rmse(p, a).first()
    return (None if row["rmse"] is None else round(row["rmse"], 6)), row["n_pairs"]


def test_rmse_ignores_unmatched_keys(spark):
    got = _rmse(spark, [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (9, 9, 1.0)],
                [(1, 1, 4.0), (1, 2, 3.0), (2, 1, 2.0), (8, 8, 5.0)])
    assert got == (1.290994, 3)


def test_rmse_multiplies_repeated_keys(spark):
    got = _rmse(spark, [(1, 1, 3.0), (1, 1, 3.0), (1, 2, 2.0)],
                [(1, 1, 4.0), (1, 1, 5.0), (1, 2, 2.0)])
    assert got == (1.414214, 5)


def test_rmse_without_overlap_is_null(spark):
    assert _rmse(spark, [(1, 1, 3.0)], [(2, 2, 3.0)]) == (None, 0)


def test_split_is_complete_disjoint_and_partition_independent(spark, small_dir):
    clean = tables.clean(spark, small_dir)
    a = sampling.split_ratings(clean.repartition(3), (6, 2, 2), seed=0)
    b = sampling.split_ratings(clean.repartition(11), (6, 2, 2), seed=0)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert len(rows_a) == clean.count()
    assert {r[-1] for r in rows_a} == {"train", "validation", "test"}


def test_split_shares_at_scale(spark, mid_dir):
    split = tables.split_ratings(spark, mid_dir)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert abs(counts["train"] / total - 0.6) < 0.01
    assert abs(counts["validation"] / total - 0.2) < 0.01


def test_sample_size_within_bounds(spark, mid_dir):
    n = tables.clean(spark, mid_dir).count()
    kept = tables.sample_ratings(spark, mid_dir).count()
    assert abs(kept - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5


def test_approximate_distinct_raters_within_bounds(spark, mid_dir):
    true = {r["item_id"]: r["n"] for r in tables.clean(spark, mid_dir).select("item_id", "user_id")
            .distinct().groupBy("item_id").count().withColumnRenamed("count", "n").collect()}
    approx = {r["item_id"]: r["approx_users"]
              for r in tables.approx_distinct_raters(spark, mid_dir).collect()}
    assert set(approx) == set(true)
    errors = sorted(abs(approx[i] - true[i]) / true[i] for i in true)
    assert errors[-1] <= 0.10
    assert errors[int(0.95 * len(errors)) - 1] <= 0.05


def test_approximate_totals_and_most_rated_items(spark, mid_dir):
    ratings = tables.clean(spark, mid_dir).select("user_id", "item_id").collect()
    n = len(ratings)
    row = tables.approx_distinct_users(spark, mid_dir).first()
    assert row["n_ratings"] == n
    for estimate, column in ((row["approx_users"], "user_id"), (row["approx_items"], "item_id")):
        true = len({r[column] for r in ratings})
        assert abs(estimate - true) <= 0.02 * true
    counts = Counter(r["item_id"] for r in ratings)
    top = sorted(tables.approx_most_rated_items(spark, mid_dir).collect())
    assert [r["position"] for r in top] == list(range(1, 51))
    assert all(abs(r["approx_count"] - counts[r["item_id"]]) <= 0.001 * n for r in top)
    fiftieth = sorted(counts.values(), reverse=True)[49]
    assert {i for i, c in counts.items() if c > fiftieth + 0.002 * n} <= {r["item_id"] for r in top}


def test_approximate_median_is_a_central_value(spark, mid_dir):
    ratings = tables.clean(spark, mid_dir)
    per_item = {}
    for r in ratings.select("item_id", "rating").collect():
        per_item.setdefault(r["item_id"], []).append(r["rating"])
    for row in tables.approx_item_median_rating(spark, mid_dir).collect():
        values = sorted(per_item[row["item_id"]])
        n = len(values)
        assert n == row["n_ratings"] and n > 500
        spots = [i for i, v in enumerate(values) if v == row["approx_median"]]
        assert any(abs(i - n / 2) <= 0.01 * n + 1 for i in spots)


def _rows(df):
    rounded = lambda v: round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(map(rounded, r)) for r in df.collect()), key=repr)


def test_validated_entries_are_written_by_status(spark, small_dir, tmp_path):
    folder = str(tmp_path / "entries")
    checked = tables.newcomer_ratings_validation(spark, small_dir, folder)
    accepted = spark.read.parquet(f"{folder}/status=accepted")
    rejected = spark.read.parquet(f"{folder}/status=rejected")
    assert accepted.where("reason is not null").isEmpty() and rejected.where("reason is null").isEmpty()
    assert accepted.count() + rejected.count() == checked.count()


def test_text_files_round_trip(spark, small_dir, tmp_path):
    import os

    from pyspark.sql import functions as F

    from cinerank.sources import catalogue, rating_lines
    from cinerank.sources import tables as sources

    clean = tables.clean(spark, small_dir).where(F.col("rated_at").isNotNull())
    text = clean.select(F.concat_ws("::", "user_id", "item_id", "rating",
                                    F.unix_seconds("rated_at")).alias("value"))
    plain = str(tmp_path / "ratings")
    zipped = str(tmp_path / "ratings_gz")
    text.write.text(plain)
    text.write.option("compression", "gzip").text(zipped)
    assert any(name.endswith(".gz") for name in os.listdir(zipped))
    want = sorted(map(tuple, clean.select("user_id", "item_id", "rating").collect()))
    for folder in (plain, zipped):
        lines = sources.read_text_ratings(spark, folder)
        assert sorted(map(tuple, rating_lines.parse_strict(lines).collect())) == want
        assert rating_lines.quarantine(lines).count() == 0
    titles = tables.titles(spark, small_dir)
    cat = str(tmp_path / "catalogue")
    titles.select(F.concat_ws("::", "item_id", "title", F.lit("Drama")).alias("value")).write.text(cat)
    back = catalogue.parse_titles(sources.read_text_catalogue(spark, cat))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, titles.collect()))


def test_text_deliveries_have_line_numbers_and_arrivals(spark, tmp_path):
    import os

    from cinerank.sources import rating_lines
    from cinerank.sources import tables as sources

    lines = [f"{i}::7::4::1546302758" for i in range(1, 3001)] + ["broken"]
    for name, day in (("a.dat", 1_600_000_000), ("b.dat", 1_700_000_000)):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / name, (day, day))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        read = sources.read_text_ratings(spark, str(tmp_path))
        rows = read.selectExpr("source", "line_no", "value", "unix_seconds(arrived_at) at").collect()
        report = rating_lines.file_report(read).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 2 * len(lines)
    assert all(lines[r["line_no"] - 1] == r["value"] for r in rows)
    assert {(r["source"][-5:], r["at"]) for r in rows} == {("a.dat", 1_600_000_000), ("b.dat", 1_700_000_000)}
    assert [(r["n_lines"], r["n_rejected"], r["n_redelivered"]) for r in report] == [(3001, 1, 0)] * 2


def test_rank_choice_ties_and_gaps():
    from cinerank.plans.models import choose_best

    errors = {4: 0.9, 8: 0.8, 12: 0.8}
    assert [4, 8, 12][choose_best([errors[r] for r in (4, 8, 12)])] == 8
    assert [12, 8, 4][choose_best([errors[r] for r in (12, 8, 4)])] == 12
    assert choose_best([float("nan"), None, 1.5]) == 2


def test_unrated_items_without_pairs_join(spark):
    from cinerank.operators import coverage

    users = spark.createDataFrame([(0,), (1,), (2,)], "user_id bigint")
    items = spark.createDataFrame([(10,), (20,), (30,), (20,)], "item_id int")
    seen = spark.createDataFrame([(0, 10), (0, 99), (1, 10), (1, 20), (1, 30)],
                                 "user_id bigint, item_id bigint")
    got = sorted(map(tuple, coverage.unrated_items(users, items, seen).collect()))
    assert got == [(0, 20), (0, 30), (2, 10), (2, 20), (2, 30)]


def test_shrunk_means_without_differences(spark):
    from cinerank.operators.stats import shrunk_means

    same = spark.createDataFrame([(1, 3.0), (1, 3.0), (2, 3.0), (3, 3.0)], "item_id int, rating double")
    assert {r["shrunk_avg"] for r in shrunk_means(same).collect()} == {3.0}
    single = spark.createDataFrame([(1, 2.0), (2, 4.0)], "item_id int, rating double")
    assert {r["shrunk_avg"] for r in shrunk_means(single).collect()} == {3.0}
    assert shrunk_means(single.limit(0)).count() == 0


def test_unscorable_requests_pass_on_ids_alone(spark, small_dir):
    """Whole ratings are never dealt out to find which users and items have one."""
    plan = tables.unscorable_requests(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert dealt and not any("rating" in line or "rated_at" in line for line in dealt)
