"""SimHash near-duplicate groups, found through Golay-code keys.

A document's fingerprint has 64 bits; documents link where at most two bits differ. To
find links without comparing all pairs, a fingerprint is cut into three segments. Two
errors leave one segment intact, and the next one has at most two. The binary Golay
code decodes any 23 bits to one of 4096 codewords within three errors, so the codewords
near a segment are shared by all segments within two errors of it. A key is an intact
segment with such a codeword: up to six keys for each of the three segments.

Fingerprints that share a key are compared bit by bit. A key that a large group of near
copies crowds is split further, by values that lie between two fingerprints: two differ in
at most two bits just where some value lies within one bit of both. At most 65 fingerprints
lie around such a value, so even the largest group needs no list of all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.components import component_roots
from cinerank.llm.text import read_table, stored
from cinerank.sinks.workspace import pickle_package_by_value

SHINGLE = 3
SEED = 42
MAX_DISTANCE = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_POLYNOMIAL = 0b101011100011
# Fingerprints of a key that are compared in pairs; keys with more are split.
CROWDED = 64
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of a text; zero without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    count = max(1, len(tokens) - shingle + 1)
    if not tokens:
        return 0
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, CHUNK):
        hashes = np.fromiter(
            (digest(b" ".join(tokens[i : i + shingle]), SEED) for i in range(at, min(count, at + CHUNK))),
            dtype="<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint`` of each document."""
    pickle_package_by_value()

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return documents.select("doc_id", of("text").alias("fingerprint"))


def _remainders() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit by the code's polynomial; the error behind each remainder."""
    bits = []
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GOLAY_POLYNOMIAL << (high - 11)
        bits.append(value)
    errors = np.zeros(1 << 11, dtype=np.int64)
    for weight in (1, 2, 3):
        for chosen in combinations(range(23), weight):
            errors[np.bitwise_xor.reduce([bits[b] for b in chosen])] = sum(1 << b for b in chosen)
    return np.array(bits, dtype=np.int64), errors


def codewords_near(segments: np.ndarray, width: int) -> np.ndarray:
    """For each segment, the codewords of it and of its single-bit neighbours.

    One row of ``width + 1`` codeword indices per segment, with repeats. Segments of this
    width within two bits of each other have an index in common.
    """
    bits, errors = _remainders()
    remainder = np.zeros(len(segments), dtype=np.int64)
    for bit in range(width):
        remainder ^= np.where(segments >> bit & 1, bits[bit], 0)
    flips = np.concatenate([[0], 1 << np.arange(width)])
    near = segments[:, None] ^ flips
    codewords = near ^ errors[remainder[:, None] ^ np.concatenate([[0], bits[:width]])]
    return codewords >> 11


def keys(values: np.ndarray) -> pd.DataFrame:
    """``key, fingerprint`` for every key of every fingerprint."""
    unsigned = values.view(np.uint64)
    parts = [((unsigned >> np.uint64(s)) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in SEGMENTS]
    found = []
    for i in range(3):
        j = (i + 1) % 3
        near = np.sort(codewords_near(parts[j], SEGMENTS[j][1]), axis=1)
        first = np.ones(near.shape, dtype=bool)
        first[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(first)
        key = (i << 40) | (parts[i][row] << 12) | near[row, column]
        found.append(pd.DataFrame({"key": key, "fingerprint": values[row]}))
    return pd.concat(found)


def links_between(crowd: DataFrame) -> DataFrame:
    """Edges ``a, b`` from each fingerprint to the smallest around a value next to both."""
    flips = [F.lit(0)] + [F.lit((1 << b) - (1 << 64 if b == 63 else 0)) for b in range(64)]
    between = crowd.select(
        "fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(f) for f in flips])).alias("value")
    )
    around = between.groupBy("value").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    return around.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a != b")


def links(distinct: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within two bits of each other.

    ``distinct`` has one column ``fingerprint`` without repeats. Pairs come from the keys that
    at most ``crowded`` fingerprints share. Among those of fuller keys not every pair is an
    edge, but all that are linked stay connected.
    """
    pickle_package_by_value()

    def keyed(batches):
        for batch in batches:
            yield keys(batch["fingerprint"].to_numpy())

    index = stored(distinct.mapInPandas(keyed, "key long, fingerprint long"), "golay-keys")
    sizes = index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(index.join(sizes, "key"), "shared-keys")
    few = shared.where(F.col("n") <= crowded)
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(few.select("key", F.col("fingerprint").alias("b")), "key")
    near = pairs.where((F.col("b") < F.col("a")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE))
    crowd = shared.where(F.col("n") > crowded).select("fingerprint").distinct()
    return near.select("a", "b").union(links_between(crowd)).distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id, text``; other columns are ignored. Returns ``doc_id, fingerprint,
    component_id`` (the smallest id of the group), one row per input row. Texts without
    words, nulls included, have fingerprint zero and link like any other.
    """
    if max_distance != MAX_DISTANCE:
        raise ValueError(f"the keys cover a distance of {MAX_DISTANCE} bits, not {max_distance}")
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = component_roots(links(first.select("fingerprint")))
    member = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    member = stored(member, "members")
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = member.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with the smallest id of their group, each once, with all columns.

    Rows without an id cannot be named as the one to keep, so they all stay.
    """
    found = near_duplicates(documents.where("doc_id is not null"), shingle, max_distance)
    chosen = found.groupBy("component_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    kept = documents.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*documents.columns).union(documents.where("doc_id is null"))


def hex_digits(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
