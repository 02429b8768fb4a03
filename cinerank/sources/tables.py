"""Readers for the input tables, with declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder.
The schema is declared rather than inferred, so a reader never samples files and
a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.sources.catalogue import parse_titles
from cinerank.sources.rating_lines import parse_strict

SCHEMAS = {
    "rating_lines": "source STRING, line_no INT, value STRING, arrived_at TIMESTAMP",
    "catalogue_lines": "value STRING",
    "new_ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, entered_at TIMESTAMP",
    "score_requests": (
        "request_id BIGINT, user_id BIGINT, item_id BIGINT, requested_at TIMESTAMP"
    ),
    "model_scores": "model STRING, user_id BIGINT, item_id BIGINT, prediction DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def catalogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalogue_lines")


def new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_ratings")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def read_text_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``::`` rating text files (plain or gzipped), in the form of ``rating_lines``.

    ``source`` is the file's path and ``arrived_at`` its modification time. Jobs that use
    ``line_no`` sort each file's lines in one task; for all others Spark drops that step.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    in_file = Window.partitionBy("source").orderBy("_block", "_row")
    return lines.select("source", F.row_number().over(in_file).alias("line_no"), "value", "arrived_at")


def read_text_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``::`` catalogue text files as a ``value`` column."""
    return spark.read.text(path)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``UserID::ItemID::Rating[::Timestamp]`` text into (user_id, item_id, rating).

    The strict reading: every line must parse, otherwise the job fails; the
    timestamp and surplus fields are dropped and repeats kept.
    """
    return parse_strict(read_text_ratings(spark, path))


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """``ItemID::Title::Genres`` text into (item_id, title), genres dropped."""
    return parse_titles(read_text_catalogue(spark, path))
