"""Near-duplicate embeddings, found through learned binary codes.

Iterative quantisation learns rotations after which the signs of a vector's components make
balanced codes that near vectors largely share. Codes are cut into pieces of 16 bits, each the
key of one of several Hamming tables: vectors that share a piece, and differ in few bits of
their first code, are candidates. Their original vectors decide.

Vectors are never joined pair by pair. Those that might link meet in cells of bounded size:
small groups share a cell, a large one is cut into blocks of which every two meet in a cell.
A cell returns a row per vector, with its number of links and the smallest vector that it is
connected to there. Exact copies count as one vector with a weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.components import component_roots
from cinerank.llm.text import read_table, stored
from cinerank.sinks.workspace import pickle_package_by_value

MIN_COSINE = 0.98
# Vectors whose rotation is learned: those with the smallest hashes of their ids.
MAX_SAMPLE = 10_000
ITERATIONS = 30
TABLES = 16
KEY_BITS = 16
CODE_BITS = 64
# At a cosine of 0.98, four of 64 bits differ on average, and more than 12 in one of 5,000 pairs.
MAX_DISTANCE = 12
CELL_ROWS = 2048


def learn_rotations(sample: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Columns to project unit vectors on, so that the signs make ``bits`` balanced bits.

    Each rotation gives as many bits as vectors have components; further ones start from
    another random rotation.
    """
    draw = np.random.default_rng(seed)
    size = sample.shape[1]
    rotations = []
    for _ in range(-(-bits // size)):
        rotation = np.linalg.qr(draw.normal(size=(size, size)))[0]
        for _ in range(ITERATIONS):
            codes = np.where(sample @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(sample.T @ codes)
            rotation = left @ right
        rotations.append(rotation)
    return np.concatenate(rotations, axis=1)[:, :bits]


def unit_rows(vectors, size: int) -> np.ndarray:
    """Vectors as rows of length one; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(bits: np.ndarray, kind: str) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view(kind)[..., 0].astype("int64")


def hamming_tables(distinct: DataFrame, projection: np.ndarray) -> DataFrame:
    """``group, id, code``: a row per vector and table; ``group`` names label, table and key."""
    pickle_package_by_value()

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = unit_rows(batch["vector"], len(projection)) @ projection >= 0
            keys = _packed(bits.reshape(len(batch), TABLES, KEY_BITS), "<u2")
            yield pd.DataFrame({
                "id": np.repeat(batch["id"].to_numpy(), TABLES),
                "label": np.repeat(batch["label"].to_numpy(), TABLES),
                "key": (keys + (np.arange(TABLES) << KEY_BITS)).ravel(),
                "code": np.repeat(_packed(bits[:, :CODE_BITS], "<i8"), TABLES),
            })

    rows = distinct.select("id", F.xxhash64("label").alias("label"), "vector").mapInPandas(
        coded, "id long, label long, key long, code long"
    )
    return rows.select(F.xxhash64("label", "key").alias("group"), "id", "code")


def _connected(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes, the smallest one that the edges ``a, b`` connect it to."""
    least = np.arange(count)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (before == least).all():
            return least


def linked_in_cells(rows: DataFrame, links: Callable[[pd.DataFrame], Callable], cell_rows: int = CELL_ROWS) -> DataFrame:
    """Compare all rows of each ``group`` with each other; ``id, n_links, root`` per row and cell.

    ``links`` takes a cell's rows and returns a function of two arrays of row numbers that
    tells which of these pairs link. ``n_links`` adds up the other rows' ``weight``, and
    ``root`` is the smallest id connected in the cell. Any two rows of a group meet once.
    """
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cells = max(1, rows.count() // cell_rows)
    blocks = F.ceil(F.col("n") / cell_rows)
    several = rows.join(sizes, "group").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    )
    placed = several.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        *rows.columns, "block",
        F.pmod(F.xxhash64("group"), F.lit(cells)).alias("cell"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
    )
    pickle_package_by_value()

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["group", "id"], ignore_index=True)
        group, block = cell["group"].to_numpy(), cell["block"].to_numpy()
        across = cell["i"].iloc[0] != cell["j"].iloc[0]
        link = links(cell)
        at, found = np.arange(len(cell)), []
        for distance in range(1, len(cell)):
            at = at[at + distance < len(cell)]
            at = at[group[at] == group[at + distance]]
            if not len(at):
                break
            a = at[block[at] != block[at + distance]] if across else at
            a = a[link(a, a + distance)]
            found.append((a, a + distance))
        a, b = (np.concatenate(side) for side in zip((at[:0], at[:0]), *found))
        weight = cell["weight"].to_numpy()
        n_links = np.bincount(a, weight[b], len(cell)) + np.bincount(b, weight[a], len(cell))
        ids = cell["id"].to_numpy()
        # Within a group rows are sorted by id, so the smallest row number has the smallest id.
        return pd.DataFrame({"id": ids, "n_links": n_links.astype("int64"), "root": ids[_connected(a, b, len(cell))]})

    return placed.groupBy("cell", "i", "j").applyInPandas(compare, "id long, n_links long, root long")


def _near_codes(cell: pd.DataFrame):
    codes = cell["code"].to_numpy().view(np.uint64)
    return lambda a, b: np.bitwise_count(codes[a] ^ codes[b]) <= MAX_DISTANCE


def _near_vectors(min_cosine: float):
    def links(cell: pd.DataFrame):
        rows = unit_rows(cell["vector"], max(map(len, cell["vector"])))
        return lambda a, b: np.einsum("ij,ij->i", rows[a], rows[b]) >= min_cosine

    return links


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_copies(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Takes ``vec_id, label, embedding``; other columns are ignored. Returns a row per row:
    ``vec_id``, ``n_links`` (other rows linked directly, exact copies and repeated rows
    included), ``component_id`` (the smallest id reachable by links) and ``kept`` (whether that
    is its own). No link is below the limit; a few pairs just above it can be missed. Rows
    without a label or an id, and vectors that are null, zero or hold null or non-finite
    components, link with nothing and are kept. Of vectors of different length, the shorter
    counts as ending in zeros. Different vectors under one id count as one, with the links of all.
    """
    usable = _usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    vector = F.transform("embedding", lambda x: x.cast("double"))
    same = [F.when(usable, F.xxhash64(F.lit(seed), "label", vector)).alias(f"same{seed}") for seed in (1, 2)]
    rows = embeddings.select("vec_id", "label", vector.alias("vector"), *same)
    distinct = stored(
        rows.where("same1 is not null").groupBy("same1", "same2").agg(
            F.min("vec_id").cast("long").alias("id"), F.count(F.lit(1)).alias("weight"),
            F.first("label").alias("label"), F.first("vector").alias("vector"),
        ),
        "distinct-vectors",
    )
    sample = [r["vector"] for r in distinct.orderBy(F.xxhash64("id"), "same1").select("vector").limit(MAX_SAMPLE).collect()]
    size = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    projection = learn_rotations(unit_rows(sample, size), TABLES * KEY_BITS)
    tables = stored(hamming_tables(distinct, projection).withColumn("weight", F.lit(1)), "hamming-tables")
    candidates = component_roots(linked_in_cells(tables, _near_codes).where("id != root").select("id", "root"))
    candidates = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root")).distinct()
    groups = distinct.join(candidates, distinct["id"] == candidates["node"]).select(
        F.col("root").alias("candidates"), "label", "id", "weight", "vector"
    )
    checked = stored(
        linked_in_cells(groups.withColumn("group", F.xxhash64("candidates", "label")).drop("candidates", "label"), _near_vectors(min_cosine)),
        "linked-vectors",
    )
    n_links = checked.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots = component_roots(checked.where("id != root").select("id", "root")).toDF("id", "root")
    found = distinct.select("same1", "same2", "id", "weight").join(n_links, "id", "left").join(roots, "id", "left")
    component = F.coalesce("root", "id", "vec_id")
    return rows.join(found, ["same1", "same2"], "left").select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and component of every embedding."""
    return near_copies(read_table(spark, data_dir, "embeddings"))
