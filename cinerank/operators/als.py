"""Explicit-feedback matrix factorisation with Spark ML's alternating least squares.

Settings follow the classic recipe: a length-``rank`` vector per user and item, no
bias terms, regularisation scaled by each id's rating count (Spark's
weighted-lambda rule), a seeded random start and a fixed number of sweeps; each
sweep solves the item side, then the user side. Fitting shuffles the ratings into
user and item blocks once; unless ``num_blocks`` says otherwise, there are as many
blocks as the session has cores.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.evaluate import scored_rmse
from cinerank.sinks.workspace import enable_checkpoints, free_shuffles, new_run_dir, remove_run_dir

DEFAULT_RANKS = (4, 8, 12)
# Ratings from which on a fit has the cluster to itself.
LARGE_FIT_ROWS = 2_000_000


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 4
    max_iter: int = 5
    reg: float = 0.1
    seed: int = 5
    num_blocks: int | None = None  # default: the session's parallelism
    checkpoint_interval: int = 1  # sweeps after which a fit's shuffle files are removed

    def with_rank(self, rank: int) -> "AlsSettings":
        return AlsSettings(rank, self.max_iter, self.reg, self.seed, self.num_blocks,
                           self.checkpoint_interval)


def estimator(spark: SparkSession, settings: AlsSettings) -> ALS:
    blocks = settings.num_blocks or spark.sparkContext.defaultParallelism
    return ALS(
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg,
        seed=settings.seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=settings.checkpoint_interval,
        implicitPrefs=False,
        nonnegative=False,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    )


def fit(spark: SparkSession, train: DataFrame, settings: AlsSettings, path: str | None = None) -> ALSModel:
    """Fit on (user_id, item_id, rating); ids must fit in 32 bits.

    Checkpoints go to the shared checkpoint folder, so fits cut their lineage, a lost
    executor does not replay every sweep, and a sweep's shuffle files go with the next one.
    The model is stored in ``path``, by default a fresh folder there, and read back: its own
    vectors are then all that stays of a fit on disk, however many fits a job makes.
    """
    enable_checkpoints(spark)
    rows = train.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        F.col("rating").cast("float").alias("rating"),
    )
    path = path or new_run_dir(spark, "model")
    estimator(spark, settings).fit(rows).write().overwrite().save(path)
    free_shuffles(spark)
    model = ALSModel.load(path)
    model.folder = path
    return model


def remove(model: ALSModel) -> None:
    """Remove the stored vectors of a model that :func:`fit` gave a fresh folder in this process."""
    remove_run_dir(model.userFactors.sparkSession, model.folder)


def for_each_fit(spark: SparkSession, n_rows: int, one: Callable, grid: list, parallelism: int = 4) -> list:
    """What ``one`` returns for each element of ``grid``, where every call fits a model.

    Small fits run concurrently from a few driver threads (as Spark ML's tuning does with its
    ``parallelism``), so they share the cluster instead of queueing. A fit of ``n_rows`` that
    are many fills the cluster alone; there, fits at the same time would only add up their
    shuffle files and cached blocks. Each fit is seeded, so results do not depend on the order.
    """
    workers = 1 if n_rows >= LARGE_FIT_ROWS else max(1, min(parallelism, len(grid)))

    def alone(element):
        found = one(element)
        free_shuffles(spark)
        return found

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(inheritable_thread_target(spark)(alone), grid))


def fit_and_measure(
    spark: SparkSession,
    train: DataFrame,
    held_out: DataFrame,
    grid: list[AlsSettings],
    parallelism: int = 4,
    measure: Callable[[ALSModel, DataFrame], DataFrame] | None = None,
    keep: bool = True,
) -> list[tuple[AlsSettings, float | None, int, ALSModel | None]]:
    """Fit every setting on ``train`` and measure RMSE on ``held_out``.

    ``measure`` gives ``rmse, n_pairs`` of a model on the held-out rows; the default is
    :func:`score_pairs_rmse`. Without ``keep``, each model is removed once it is measured.
    ``train`` is counted first, so persist it. See :func:`for_each_fit` for the order of fits.
    """

    def one(settings: AlsSettings):
        model = fit(spark, train, settings)
        row = (measure or score_pairs_rmse)(model, held_out).first()
        if not keep:
            remove(model)
        return settings, row["rmse"], row["n_pairs"], model if keep else None

    return for_each_fit(spark, train.count(), one, grid, parallelism)


def score(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Each row whose user and item both have factors, with a DOUBLE prediction.

    Rows with an unknown user or item are dropped, as the model cannot score
    them; predictions are dot products, not clipped to the rating scale.
    """
    scored = model.transform(rows)
    return scored.withColumn("prediction", F.col("prediction").cast("double"))


def score_pairs_rmse(model: ALSModel, rows: DataFrame) -> DataFrame:
    """RMSE of the model on rating rows: each scorable row counts once."""
    return scored_rmse(score(model, rows.select("user_id", "item_id", "rating")))


def factor_table(model: ALSModel) -> DataFrame:
    """User and item vectors as (kind, id, features)."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), "id", "features")
    return users.unionByName(items)


def persisted(df: DataFrame) -> DataFrame:
    """Keep a frame that several fits reuse; evicted blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
