"""Jobs that fit, select, evaluate, save and serve factorisation models.

The split is a seeded per-row draw (6:2:2, seed 0) over the clean ratings; it is
persisted while several fits reuse it. Fits are eager (Spark runs the sweeps);
everything else stays a lazy plan. Only small metric tables (one row per rank or
grid point) are brought to the driver, to choose a rank.
"""

from __future__ import annotations

import os

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import als, biases, coverage, evaluate, reasons, recommend, sampling, varied
from cinerank.operators.als import AlsSettings
from cinerank.plans.tables import clean, titles
from cinerank.sinks.workspace import new_run_dir, stored
from cinerank.sources import catalogue, new_ratings, tables

SPLIT_WEIGHTS = (6, 2, 2)
SPLIT_SEED = 0
RECOMMEND_MIN_COUNT = 200
TOP_N = 20


def choose_best(errors: list[float | None]) -> int:
    """Index of the lowest error; the earliest wins a tie, NULL or NaN never wins."""
    usable = [(err, i) for i, err in enumerate(errors) if err is not None and err == err]
    if not usable:
        raise ValueError("no candidate produced a usable error")
    return min(usable)[1]


class ModelRun:
    """The split, the rank sweep and the chosen model for one set of tables."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: AlsSettings = AlsSettings()):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.split = als.persisted(
            sampling.split_ratings(clean(spark, data_dir), SPLIT_WEIGHTS, seed=SPLIT_SEED)
        )
        self.ratings = self.split.drop("split")
        self.train = sampling.split_part(self.split, "train")
        self.validation = sampling.split_part(self.split, "validation")
        self.test = sampling.split_part(self.split, "test")
        self._sweep: list[tuple[int, float | None, int, ALSModel | None]] | None = None

    def fit(self, rank: int, max_iter: int | None = None, reg: float | None = None) -> ALSModel:
        s = self.settings.with_rank(rank)
        if max_iter is not None or reg is not None:
            s = AlsSettings(rank, max_iter or s.max_iter, s.reg if reg is None else reg,
                            s.seed, s.num_blocks, s.checkpoint_interval)
        return als.fit(self.spark, self.train, s)

    def sweep(self, ranks=als.DEFAULT_RANKS):
        """Fit each rank on train and measure validation RMSE (small rows)."""
        if self._sweep is None:
            grid = [self.settings.with_rank(rank) for rank in ranks]
            measured = als.fit_and_measure(self.spark, self.train, self.validation, grid)
            self._sweep = [(s.rank, rmse, n, model) for s, rmse, n, model in measured]
        return self._sweep

    def best(self):
        """(rank, model) with the lowest validation RMSE; ties to the earlier rank.

        The other models of the sweep are removed.

        The refit the selection calls for uses the same training rows, rank and
        seeded settings as the sweep's fit, so the sweep's model is that refit.
        """
        sweep = self.sweep()
        i = choose_best([err for _, err, _, _ in sweep])
        for j, (rank, err, n, model) in enumerate(sweep):
            if j != i and model is not None:
                als.remove(model)
                sweep[j] = rank, err, n, None
        return sweep[i][0], sweep[i][3]

    def selection_table(self) -> DataFrame:
        best_rank, _ = self.best()
        rows = [(r, e, n, r == best_rank) for r, e, n, _ in self.sweep()]
        return self.spark.createDataFrame(
            rows, "rank int, rmse double, n_pairs bigint, is_best boolean"
        )

    def release(self) -> None:
        """Drop the persisted split once nothing lazy still reads it."""
        self.split.unpersist()

    def finish(self, result: DataFrame, job: str) -> DataFrame:
        """Store a result that still reads the split, then drop the split."""
        kept = stored(result, job)
        self.release()
        return kept


def rank_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelRun(spark, data_dir)
    table = run.selection_table()
    run.release()
    return table


def holdout_test_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelRun(spark, data_dir)
    rank, model = run.best()
    err = als.score_pairs_rmse(model, run.test)
    return run.finish(err.select(F.lit(rank).alias("rank"), "rmse", "n_pairs"), "holdout")


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    split = sampling.split_ratings(clean(spark, data_dir), SPLIT_WEIGHTS, seed=SPLIT_SEED)
    return evaluate.mean_baseline_of_split(split)


def split_cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test rows whose user or item has no training row."""
    split = sampling.split_ratings(clean(spark, data_dir), SPLIT_WEIGHTS, seed=SPLIT_SEED)
    train = sampling.split_part(split, "train")
    users = train.select("user_id").distinct().withColumn("known_user", F.lit(True))
    items = train.select("item_id").distinct().withColumn("known_item", F.lit(True))
    held = split.where(F.col("split") != "train")
    marked = held.join(users, "user_id", "left").join(items, "item_id", "left")
    unknown_user = F.col("known_user").isNull()
    unknown_item = F.col("known_item").isNull()
    return marked.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(unknown_user, 1)).alias("n_unknown_user"),
        F.count(F.when(unknown_item, 1)).alias("n_unknown_item"),
        F.count(F.when(~unknown_user & ~unknown_item, 1)).alias("n_scorable"),
    )


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-4 factors fitted on train; the model is saved beside the run."""
    run = ModelRun(spark, data_dir)
    model = run.fit(4)
    model.write().overwrite().save(os.path.join(new_run_dir(spark, "als_factors"), "model"))
    run.release()
    return als.factor_table(model)


def score_requests(model: ALSModel, requests: DataFrame) -> DataFrame:
    """Requests the model can score, with their prediction."""
    pairs = requests.select(
        "request_id",
        F.col("user_id").try_cast("int").alias("user_id"),
        F.col("item_id").try_cast("int").alias("item_id"),
    )
    scored = als.score(model, pairs)
    return scored.select(
        "request_id",
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        "prediction",
    )


def score_requests_als(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelRun(spark, data_dir)
    _, model = run.best()
    run.release()
    return score_requests(model, tables.score_requests(spark, data_dir))


def save_model(model: ALSModel, settings: AlsSettings, path: str) -> None:
    """Save a model, and beside it the estimator with all settings that it was fitted with."""
    spark = model.userFactors.sparkSession
    als.estimator(spark, settings).save(os.path.join(path, "estimator"))
    model.save(os.path.join(path, "model"))


def persist_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the chosen model, load it back and score the requests with the copy."""
    run = ModelRun(spark, data_dir)
    rank, model = run.best()
    path = new_run_dir(spark, "chosen_model")
    save_model(model, run.settings.with_rank(rank), path)
    run.release()
    reloaded = ALSModel.load(os.path.join(path, "model"))
    scored = score_requests(reloaded, tables.score_requests(spark, data_dir))
    return scored.select("request_id", "prediction", F.lit(reloaded.rank).alias("rank"))


def bias_aware_recommender(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test error of the mean, of the mean with biases, and of both with factors.

    The factors are fitted to what the biases leave of the training ratings, at the rank with
    the lowest validation error of the whole prediction. Every request is scored with all
    three parts and stored in ``out_dir``, which must not exist yet; the default is a fresh
    folder under the shared checkpoint folder.
    """
    run = ModelRun(spark, data_dir)
    found = biases.fit_biases(run.train)
    rated = als.persisted(biases.with_biases(run.split.select("user_id", "item_id", "rating", "split"), found))
    measured = als.fit_and_measure(
        spark,
        sampling.split_part(rated, "train").withColumn("rating", F.col("rating") - F.col("biased")),
        sampling.split_part(rated, "validation"),
        [run.settings.with_rank(rank) for rank in als.DEFAULT_RANKS],
        measure=lambda model, rows: evaluate.scored_rmse(biases.with_factors(rows, model)),
    )
    chosen, _, _, model = measured[choose_best([error for _, error, _, _ in measured])]
    # Rated ids are positive 32-bit numbers; all others are unknown alike.
    requests = tables.score_requests(spark, data_dir).select(
        "request_id", *[F.coalesce(F.col(c).try_cast("int"), F.lit(-1)).alias(c) for c in ("user_id", "item_id")]
    )
    scored = biases.with_factors(biases.with_biases(requests, found), model)
    scored.select("request_id", "prediction").write.parquet(out_dir or new_run_dir(spark, "request_scores"))

    tested = biases.with_factors(sampling.split_part(rated, "test"), model)
    guesses = {
        "mean": (None, F.lit(found.mean)),
        "biases": (None, F.col("biased")),
        "biases_and_factors": (chosen.rank, F.col("prediction")),
    }
    predictors = F.inline(F.array(*[
        F.struct(F.lit(name).alias("predictor"), F.lit(rank).cast("int").alias("rank"), guess.alias("guess"))
        for name, (rank, guess) in guesses.items()
    ]))
    errors = tested.select("rating", predictors).groupBy("predictor", "rank").agg(
        *evaluate.rmse_columns(F.col("guess") - F.col("rating"))
    )
    result = run.finish(errors, "bias_aware")
    rated.unpersist()
    return result


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelRun(spark, data_dir)
    base = run.settings
    grid = [
        AlsSettings(rank, base.max_iter, reg, base.seed, base.num_blocks, base.checkpoint_interval)
        for rank in als.DEFAULT_RANKS
        for reg in (0.01, 0.1, 1.0)
    ]
    measured = als.fit_and_measure(spark, run.train, run.validation, grid, keep=False)
    rows = [(s.rank, s.reg, rmse, n) for s, rmse, n, _ in measured]
    best = choose_best([r[2] for r in rows])
    table = [(*r, i == best) for i, r in enumerate(rows)]
    run.release()
    return spark.createDataFrame(
        table, "rank int, reg double, rmse double, n_pairs bigint, is_best boolean"
    )


def als_iteration_curve(spark: SparkSession, data_dir: str, max_sweeps: int = 20) -> DataFrame:
    run = ModelRun(spark, data_dir)
    base = run.settings.with_rank(4)
    grid = [
        AlsSettings(4, sweeps, base.reg, base.seed, base.num_blocks, base.checkpoint_interval)
        for sweeps in range(1, max_sweeps + 1)
    ]

    def errors(settings: AlsSettings) -> tuple:
        model = als.fit(spark, run.train, settings)
        train, validation = (als.score_pairs_rmse(model, rows).first() for rows in (run.train, run.validation))
        als.remove(model)
        return settings.max_iter, train["rmse"], validation["rmse"], validation["n_pairs"]

    rows = als.for_each_fit(spark, run.train.count(), errors, grid)
    run.release()
    return spark.createDataFrame(
        rows, "iterations int, train_rmse double, validation_rmse double, n_pairs bigint"
    )


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelRun(spark, data_dir)
    _, model = run.best()
    activity = run.train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train"))
    scored = als.score(model, run.test.select("user_id", "item_id", "rating"))
    banded = scored.join(activity, "user_id").withColumn(
        "activity_band", evaluate.band(F.col("n_train"), evaluate.USER_ACTIVITY_BANDS, ">200")
    )
    errors = banded.groupBy("activity_band").agg(*evaluate.rmse_columns(F.col("prediction") - F.col("rating")))
    return run.finish(errors, "error_by_activity")


# Newcomers ------------------------------------------------------------------------


def with_newcomers(run: ModelRun) -> DataFrame:
    """The training rows, and after them every entered rating."""
    entered = new_ratings.entered_ratings(tables.new_ratings(run.spark, run.data_dir))
    return run.train.select("user_id", "item_id", "rating").unionByName(
        entered.select(
            F.col("user_id").cast("int").alias("user_id"),
            F.col("item_id").cast("int").alias("item_id"),
            "rating",
        )
    )


def newcomer_model(run: ModelRun):
    """Refit at the chosen rank after appending every entered rating to train."""
    rank, _ = run.best()
    return rank, als.fit(run.spark, with_newcomers(run), run.settings.with_rank(rank))


def newcomer_picks(run: ModelRun, model: ALSModel, names: DataFrame) -> DataFrame:
    """``user_id, item_id, prediction, position`` of each newcomer's best unseen items."""
    entries = tables.new_ratings(run.spark, run.data_dir)
    people = entries.select(F.col("user_id").cast("int").alias("id")).distinct()
    return recommend.top_k_unseen(
        model.userFactors.join(people, "id", "left_semi"),
        recommend.supported_candidates(model, run.ratings, names, RECOMMEND_MIN_COUNT),
        entries.select("user_id", "item_id"),
        k=TOP_N,
    )


def newcomer_retrain_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelRun(spark, data_dir)
    rank, model = newcomer_model(run)
    err = als.score_pairs_rmse(model, run.test)
    return run.finish(err.select(F.lit(rank).alias("rank"), "rmse", "n_pairs"), "newcomer_rmse")


def newcomer_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ModelRun(spark, data_dir)
    _, model = newcomer_model(run)
    names = titles(spark, data_dir)
    result = recommend.attach_titles(newcomer_picks(run, model, names), names)
    return run.finish(result.withColumn("user_id", F.col("user_id").cast("bigint")), "newcomer_picks")


def newcomer_pick_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of a newcomer's own ratings adds to the prediction of each pick."""
    run = ModelRun(spark, data_dir)
    _, model = newcomer_model(run)
    picks = newcomer_picks(run, model, titles(spark, data_dir))
    found = reasons.pick_reasons(picks, with_newcomers(run), model.itemFactors, run.settings.reg)
    return run.finish(found.withColumn("user_id", F.col("user_id").cast("bigint")), "pick_reasons")


def varied_newcomer_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty picks per newcomer, each weighed against its likeness in genre to earlier ones."""
    run = ModelRun(spark, data_dir)
    _, model = newcomer_model(run)
    entries = tables.new_ratings(spark, data_dir)
    people = entries.select(F.col("user_id").cast("int").alias("id")).distinct()
    found = varied.varied_picks(
        model.userFactors.join(people, "id", "left_semi"),
        recommend.supported_candidates(model, run.ratings, titles(spark, data_dir), RECOMMEND_MIN_COUNT),
        entries.select("user_id", "item_id"),
        catalogue.item_genres(tables.catalogue_lines(spark, data_dir)),
        k=TOP_N,
    )
    return run.finish(found.withColumn("user_id", F.col("user_id").cast("bigint")), "varied_picks")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty unseen supported items for every user, written and read back."""
    run = ModelRun(spark, data_dir)
    _, model = run.best()
    names = titles(spark, data_dir)
    candidates = recommend.supported_candidates(model, run.ratings, names, RECOMMEND_MIN_COUNT)
    named = names.groupBy(F.col("item_id").alias("id")).agg(F.collect_list("title").alias("titles"))
    picks = recommend.top_k_unseen(
        model.userFactors, candidates.join(named, "id"), run.ratings.select("user_id", "item_id"), k=TOP_N
    )
    path = os.path.join(new_run_dir(spark, "recommendations"), "by_user")
    picks.select("user_id", "position", "item_id", F.explode("titles").alias("title"), "prediction").write.parquet(path)
    run.release()
    return spark.read.parquet(path)


def top_n_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    names = titles(spark, data_dir)
    supported = coverage.supported_catalogue_ids(clean(spark, data_dir), names, RECOMMEND_MIN_COUNT)
    return recommend.top_n_from_scores(tables.model_scores(spark, data_dir), supported, names)

