"""Byte-limited shards by extendible hashing.

A shard is a prefix of the document id's hash. The directory starts with the empty
prefix; only a bucket above the byte limit splits on another bit, so small buckets keep
short prefixes and every shard fits. The sizes of all prefixes come from one histogram
of hash cells, and buckets that are too large even as a single cell go another round
with more bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table, stored

SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 60
SPARE_BITS = 4


def _prefix(hashed: Column, bits) -> Column:
    return F.call_function("shiftright", hashed, (F.lit(HASH_BITS) - bits).cast("int"))


def _split(sized: DataFrame, start: int, end: int, limit: int) -> DataFrame:
    """For each hash cell of ``end`` bits, the shortest prefix of at least ``start`` bits that fits.

    Returns ``cell, bits, shard_bytes``; ``bits`` is null where even the cell is too large.
    A single id cannot be split, so it fits whatever its size.
    """
    cells = sized.groupBy(_prefix(F.col("hash"), F.lit(end)).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    levels = cells.withColumn("bits", F.explode(F.sequence(F.lit(start), F.lit(end)))).withColumn(
        "prefix", F.call_function("shiftright", F.col("cell"), F.lit(end) - F.col("bits"))
    )
    buckets = levels.groupBy("bits", "prefix").agg(
        F.sum("n_bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    fitting = buckets.where((F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high")))
    return (
        levels.select("cell", "bits", "prefix")
        .join(fitting.select("bits", "prefix", "shard_bytes"), ["bits", "prefix"], "left")
        .groupBy("cell")
        .agg(F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("bits", "shard_bytes"))).alias("best"))
        .select("cell", "best.bits", "best.shard_bytes")
    )


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document, so that no shard's texts exceed ``limit`` bytes.

    Takes ``doc_id, text``; other columns are ignored. Returns ``doc_id, shard`` (the hash
    prefix as bits, empty if all fits in one), ``n_bytes, shard_bytes``, one row per input
    row. Null texts count 0 bytes. Rows that share an id share a shard, and only such a
    shard of a single id can exceed the limit.
    """
    hashed = F.call_function("shiftrightunsigned", F.xxhash64("doc_id"), F.lit(64 - HASH_BITS))
    sized = stored(
        documents.select(
            "doc_id",
            hashed.alias("hash"),
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        ),
        "shard-sizes",
    )
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    start, end = 0, math.ceil(math.log2(max(1, total / limit))) + SPARE_BITS
    pending, done = sized, []
    while True:
        end = min(end, HASH_BITS)
        directory = stored(_split(pending, start, end, limit), "shard-directory")
        placed = pending.withColumn("cell", _prefix(F.col("hash"), F.lit(end))).join(directory, "cell")
        shard = F.lpad(F.bin(_prefix(F.col("hash"), F.col("bits"))), F.col("bits"), F.lit("0"))
        done.append(
            placed.where("bits is not null").select("doc_id", shard.alias("shard"), "n_bytes", "shard_bytes")
        )
        if directory.where("bits is null").isEmpty():
            break
        pending = placed.where("bits is null").select("doc_id", "hash", "n_bytes")
        start, end = end + 1, end + 2 * SPARE_BITS
    assigned = done[0]
    for more in done[1:]:
        assigned = assigned.unionByName(more)
    return assigned


def with_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The documents with the name of their shard in a last column ``shard``.

    An input column of that name is replaced.
    """
    shards = assign_shards(documents, limit).select("doc_id", "shard").distinct()
    whole = documents.drop("shard").select(F.struct("*").alias("document"))
    return whole.join(shards, F.col("document.doc_id").eqNullSafe(F.col("doc_id"))).select("document.*", "shard")


def write_shards(documents: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write one folder per shard; a shard is one task's work, bounded by the limit."""
    named = with_shards(documents, limit).withColumn("shard", F.concat(F.lit("s"), "shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, data_dir, "documents"))
