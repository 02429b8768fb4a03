"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Codebooks come from rounds of assigning every part to its nearest entry and moving entries to
the mean of their parts. All arithmetic is on whole numbers, so results are the same on every
run and cluster.

Most entries are far from any given part. Parts are therefore looked up by the cell of a coarse
grid that they fall in. For each cell a task remembers which entries can be nearest to any
point of it: those whose least distance to the cell is not above the greatest distance of
another entry. Only these are compared exactly, for every part that falls in the cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table, stored
from cinerank.sinks.workspace import pickle_package_by_value

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
CELL = 32
# Cells that a task remembers per part of a vector, at 32 bytes for 256 entries and about 200 for the key.
MAX_CELLS = 100_000
ROWS_AT_ONCE = 4096


class NearestEntries:
    """Nearest entries of one codebook, with the entries worth comparing remembered per grid cell."""

    def __init__(self, codebook: np.ndarray, cell: int = CELL, max_cells: int = MAX_CELLS):
        self.codebook = codebook.astype(np.float64)
        self.cell, self.max_cells = cell, max_cells
        self.known: dict[bytes, int] = {}
        self.candidates = np.empty((0, -(-len(codebook) // 8)), dtype=np.uint8)

    def _not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """Entries that can be nearest to a point of each cell, as packed bits.

        Every point of a cell is within half its diagonal of its centre, which bounds the
        least and greatest distance of an entry to the cell.
        """
        centre = cells * float(self.cell) + (self.cell - 1) / 2
        squares = (centre**2).sum(axis=1)[:, None] + (self.codebook**2).sum(axis=1)
        distance = np.sqrt(np.maximum(squares - 2 * centre @ self.codebook.T, 0))
        # The last term covers rounding.
        reach = (self.cell - 1) / 2 * cells.shape[1] ** 0.5 + 1e-6 * np.sqrt(squares.max(axis=1, keepdims=True)) + 1e-3
        greatest = (distance + reach).min(axis=1, keepdims=True)
        return np.packbits(distance - reach <= greatest, axis=1)

    def _look_up(self, parts: np.ndarray) -> np.ndarray:
        """The row of ``candidates`` for each part, after adding cells that are new."""
        cells = np.ascontiguousarray(parts // self.cell)
        keys = cells.view(f"V{cells.dtype.itemsize * cells.shape[1]}").ravel().tolist()
        first = {key: row for row, key in enumerate(keys) if key not in self.known}
        if len(self.known) + len(first) > self.max_cells:
            self.known, self.candidates = {}, self.candidates[:0]
            first = {key: row for row, key in enumerate(keys)}
        if first:
            self.known.update(zip(first, range(len(self.candidates), len(self.candidates) + len(first))))
            self.candidates = np.concatenate([self.candidates, self._not_dominated(cells[list(first.values())])])
        return np.fromiter((self.known[key] for key in keys), dtype=np.int64, count=len(keys))

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the nearest entry of each part; ties to the lower index."""
        bits = self.candidates_of(parts)
        row, entry = np.nonzero(bits)
        difference = parts[row] - self.codebook[entry]
        distance = np.einsum("ij,ij->i", difference, difference)
        starts = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, starts)
        nearest = np.flatnonzero(distance == least[row])
        first = np.searchsorted(row[nearest], np.arange(len(parts)))
        return entry[nearest[first]], least.astype(np.int64)

    def candidates_of(self, parts: np.ndarray) -> np.ndarray:
        found = self._look_up(parts)
        return np.unpackbits(self.candidates[found], axis=1, count=len(self.codebook))


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]):
    """Batches with their parts, and each part's entries and errors, some thousand rows at a time."""
    memory = [NearestEntries(codebook) for codebook in codebooks]
    width = codebooks[0].shape[1]
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            whole = rows.column("whole").flatten().to_numpy().reshape(rows.num_rows, len(codebooks), width)
            parts = [np.ascontiguousarray(whole[:, p]) for p in range(len(codebooks))]
            yield rows, parts, [near.assign(part) for near, part in zip(memory, parts)]


def _moved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry at the mean of its parts, rounded down; entries without parts stay.

    A task adds up its own parts, so at most one row per entry leaves it.
    """
    width = codebooks[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), width + 1), dtype=np.int64) for c in codebooks]
        for _, parts, assigned in _assigned(batches, codebooks):
            for total, part, (entry, _) in zip(sums, parts, assigned):
                order = np.argsort(entry, kind="stable")
                used, starts = np.unique(entry[order], return_index=True)
                total[used, :width] += np.add.reduceat(part[order], starts)
                total[:, width] += np.bincount(entry, minlength=len(total))
        for p, total in enumerate(sums):
            used = np.flatnonzero(total[:, width])
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(used), p), pa.int32()), "entry": pa.array(used, pa.int32()),
                "total": pa.array(list(total[used]), pa.list_(pa.int64())),
            })

    sums = vectors.select("whole").mapInArrow(add_up, "part int, entry int, total array<long>")
    columns = [F.sum(F.col("total")[i]) for i in range(width + 1)]
    moved = [codebook.copy() for codebook in codebooks]
    for row in sums.groupBy("part", "entry").agg(F.array(*columns).alias("total")).collect():
        moved[row["part"]][row["entry"]] = np.array(row["total"][:width]) // row["total"][width]
    return moved


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def compress(
    embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    Takes ``vec_id, label, embedding``; other columns are ignored. The first table has
    ``vec_id, label, codes`` (an entry per part) and ``error`` (the squared distances to these
    entries, added up), one row per row. Codebooks start as the parts of the ``entries`` vectors
    with the smallest ids, fewer if there are fewer; equal ids go by their components, null ids
    come last. Vectors are left out if they are null, hold null or non-finite components, or have
    not as many components as the first one, whose number must divide into ``parts``. Distances
    are exact for components of up to 8,000.
    """
    usable = stored(
        embeddings.select("vec_id", "label", whole_numbers(F.col("embedding"), scale).alias("whole")).where("size(whole) > 0"),
        "whole-vectors",
    )
    first = [r["whole"] for r in usable.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).collect()]
    schema = "vec_id long, label string, codes array<int>, error long"
    if not first:
        return embeddings.sparkSession.createDataFrame([], schema), []
    size = len(first[0])
    if size % parts:
        raise ValueError(f"{size} components do not divide into {parts} parts")
    vectors = usable.where(F.size("whole") == size)
    start = np.array([v for v in first if len(v) == size], dtype=np.int64)
    codebooks = np.split(start, parts, axis=1)
    pickle_package_by_value()
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, assigned in _assigned(batches, codebooks):
            codes = np.stack([entry for entry, _ in assigned], axis=1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": rows.column("vec_id"), "label": rows.column("label"),
                "codes": pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32())),
                "error": pa.array(sum(error for _, error in assigned), pa.int64()),
            })

    typed = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "whole")
    return typed.mapInArrow(encode, schema), codebooks


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and error, its label's error, and a digest of the codebooks."""
    codes, codebooks = compress(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    digest = sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()
    of_label = codes.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("its_label"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
