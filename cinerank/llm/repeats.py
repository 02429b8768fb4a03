"""Remove long passages that an earlier document already holds.

A passage is 50 consecutive words. Every document is cut into blocks of 25 words at fixed
places, one after another; these are the anchors, and any passage of their document holds
at least one of them whole. Every run of 25 words in every document then probes the
anchors. Around each hit, whole passages are hashed and compared; runs of matching
passages are the maximal exact repeats.

Probes are the bulk of the data. They travel packed, four bytes of hash for each, and meet
the anchors in a partition of their hash.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table, stored
from cinerank.sinks.workspace import pickle_package_by_value

PASSAGE = 50
BLOCK = 25
WORDS_PER_PACK = 1_000_000
_BASE = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def run_hashes(tokens: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, by one pass of prefix sums."""
    if len(tokens) < length:
        return np.empty(0, dtype=np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(t) for t in tokens), dtype=np.uint64, count=len(tokens))
    inverse = pow(_BASE, -1, 1 << 64)
    powers = np.cumprod(np.full(len(tokens), _BASE, dtype=np.uint64))
    inverses = np.cumprod(np.full(len(tokens), inverse, dtype=np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers, dtype=np.uint64)])
    runs = (sums[length:] - sums[:-length]) * inverses[: len(tokens) - length + 1]
    runs ^= runs >> np.uint64(32)
    return runs * np.uint64(_BASE)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper half of each hash, by which blocks are found; passages are compared in full."""
    return (hashes >> np.uint64(32)).astype("<u4")


def earliest(blocks: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct block, in order, with the smallest document that holds it."""
    order = np.lexsort((docs, blocks))
    blocks, docs = blocks[order], docs[order]
    first = np.ones(len(blocks), dtype=bool)
    first[1:] = blocks[1:] != blocks[:-1]
    return blocks[first], docs[first]


def pack(docs: list[int], runs: list[np.ndarray], cells: int) -> pd.DataFrame:
    """The anchors and the probes of some documents, one row for each and hash cell.

    ``runs`` holds, per document, the hashes of all its runs of ``BLOCK`` words.
    """
    hashes = np.concatenate(runs)
    owner = np.repeat(np.asarray(docs, dtype="<i8"), [len(r) for r in runs])
    anchor = np.concatenate([np.arange(len(r)) % BLOCK == 0 for r in runs])
    cell = (hashes % np.uint64(cells)).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    edges = np.searchsorted(cell[order], np.arange(cells + 1))
    rows = []
    for c in range(cells):
        at = order[edges[c] : edges[c + 1]]
        if len(at):
            blocks, holders = _short(hashes[at]), owner[at]
            rows.append((c, 1, blocks.tobytes(), holders.tobytes()))
            if anchor[at].any():
                blocks, holders = earliest(blocks[anchor[at]], holders[anchor[at]])
                rows.append((c, 0, blocks.tobytes(), holders.tobytes()))
    return pd.DataFrame(rows, columns=["cell", "probing", "blocks", "docs"])


def probe(batches):
    """Match the packed rows of a partition, anchors before probes: ``doc_id, block`` of hits.

    A probe hits an anchor of a smaller document; that document is returned as well.
    """
    anchors, index = [], None
    for batch in batches:
        found = []
        for probing, blocks, docs in zip(batch["probing"], batch["blocks"], batch["docs"]):
            blocks, docs = np.frombuffer(blocks, dtype="<u4"), np.frombuffer(docs, dtype="<i8")
            if not probing:
                anchors.append((blocks, docs))
                continue
            if index is None:
                if not anchors:
                    return
                index, first = earliest(*(np.concatenate(part) for part in zip(*anchors)))
                used = np.zeros(len(index), dtype=bool)
            at = np.minimum(np.searchsorted(index, blocks), len(index) - 1)
            hit = (index[at] == blocks) & (first[at] < docs)
            used[at[hit]] = True
            found.append(pd.DataFrame({"doc_id": docs[hit], "block": blocks[hit].view("<i4")}))
        if found:
            yield pd.concat(found)
    if index is not None:
        yield pd.DataFrame({"doc_id": first[used], "block": index[used].view("<i4")})


def passages_around(tokens: list[bytes], blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all passages that contain one of the blocks."""
    passages = run_hashes(tokens, PASSAGE)
    wanted = np.asarray(blocks, dtype="<i4").view("<u4")
    positions = np.flatnonzero(np.isin(_short(run_hashes(tokens, BLOCK)), wanted))
    around = positions[:, None] - np.arange(PASSAGE - BLOCK + 1)
    starts = np.unique(around[(around >= 0) & (around < len(passages))])
    return starts, passages[starts].view(np.int64)


def keep_words(tokens: list[bytes], starts: np.ndarray) -> list[bytes]:
    """The words outside the passages that begin at ``starts``."""
    starts = starts[starts < len(tokens)]
    edges = np.zeros(len(tokens) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + PASSAGE, len(tokens)), -1)
    return [t for t, covered in zip(tokens, np.cumsum(edges)) if not covered]


def _cut(documents: DataFrame) -> DataFrame:
    """Remove the passages at ``starts`` from each text."""

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, passages: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts in zip(texts, passages):
            tokens = split_words(text)
            left = keep_words(tokens, np.asarray(starts, dtype=np.int64))
            rows.append((len(tokens), len(tokens) - len(left), b" ".join(left).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return documents.select("doc_id", cut("text", "starts").alias("left")).select("doc_id", "left.*")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, starts``: where a document's passages also start in a smaller ``doc_id``."""
    pickle_package_by_value()
    cells = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(batches):
        docs, runs, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = split_words(text)
                if len(tokens) < PASSAGE:
                    continue
                docs.append(doc_id)
                runs.append(run_hashes(tokens, BLOCK))
                held += len(tokens)
                if held >= WORDS_PER_PACK:
                    yield pack(docs, runs, cells)
                    docs, runs, held = [], [], 0
        if docs:
            yield pack(docs, runs, cells)

    def hashed(batches):
        for batch in batches:
            parts = []
            for doc_id, text, blocks in zip(batch["doc_id"], batch["text"], batch["blocks"]):
                starts, hashes = passages_around(split_words(text), blocks)
                parts.append(pd.DataFrame({"doc_id": doc_id, "start": starts, "passage": hashes}))
            yield pd.concat(parts) if parts else pd.DataFrame(columns=["doc_id", "start", "passage"])

    texts = documents.select("doc_id", "text")
    hits = (
        texts.mapInPandas(packed, "cell int, probing int, blocks binary, docs binary")
        .repartitionById(cells, F.col("cell"))
        .sortWithinPartitions("probing")
        .mapInPandas(probe, "doc_id long, block int")
    )
    near = hits.groupBy("doc_id").agg(F.collect_set("block").alias("blocks"))
    passages = stored(
        texts.join(near, "doc_id").mapInPandas(hashed, "doc_id long, start long, passage long"), "passages"
    )
    first = passages.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = stored(first.where("first < last").drop("last"), "repeated-passages")
    repeated = passages.join(first, "passage").where("first < doc_id")
    return repeated.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the passages that start in a document with a smaller id.

    Takes ``doc_id, text``; other columns are ignored. Returns ``doc_id, n_words,
    n_removed, text`` (the kept words, joined by one space), one row per input row. What
    repeats is judged on the input, not on what other documents have left. Null texts
    have no words. Ids should be unique: rows that share one count as one document. Rows
    without an id have no place in the order, so they neither lose nor claim passages.
    """
    repeated = stored(repeated_passages(documents.where("doc_id is not null")), "repeats")
    marked = documents.select("doc_id", "text").join(repeated, "doc_id", "left")
    return _cut(
        marked.select("doc_id", "text", F.coalesce("starts", F.array().cast("array<long>")).alias("starts"))
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to repeats, and a digest of what stays."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
