"""A text-quality classifier learned from positive and unlabelled documents.

Trusted good documents are the positives. The negatives are never named: unlabelled text
is a mixture of both kinds, and with the share of good text (the class prior) the
classifier's risk on negatives follows from the other two. The estimate is kept from
going below zero, where it would reward overfitting (non-negative PU learning). The prior
itself is estimated from how both sets score.

A text is described by a few shares, such as symbols per word, and by which words and
which groups of three letters it uses, hashed into a fixed number of cells.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table
from cinerank.sinks.workspace import pickle_package_by_value

MAX_EXAMPLES = 20_000
KEEP_SCORE = 0.7
STEPS = 600
PENALTY = 1e-4

_SYMBOLS = re.compile(r"[#*$%&|<>{}\\^~=]")
_SHOUTS = re.compile(r"[!?]{2,}")
_DIGITS = re.compile(r"[0-9]")
SHARES = ("symbols", "shouts", "capitals", "repeats", "digits", "duplicate lines")
CELLS = 128
# So many words, and half as many lines, are added to every text's own: one odd word says little in a short text.
CALM_WORDS = 4


def shares(text: str) -> list[float]:
    """Shares from 0 to 1 that describe a whole text, in the order of ``SHARES``."""
    tokens = text.split()
    n = len(tokens) + CALM_WORDS
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        min(1.0, len(_SYMBOLS.findall(text)) / n),
        min(1.0, len(_SHOUTS.findall(text)) / n),
        sum(map(str.isupper, tokens)) / n,
        sum(a == b for a, b in zip(tokens, tokens[1:])) / n,
        min(1.0, len(_DIGITS.findall(text)) / (5 * n)),
        (len(lines) - len(set(lines))) / (len(lines) + CALM_WORDS / 2),
    ]


def _spread(counts: np.ndarray) -> np.ndarray:
    """Roots of the cells' shares: a vector of length one, or zero without counts."""
    return np.sqrt(counts / max(1, counts.sum()))


def word_cells(text: str) -> np.ndarray:
    """How often a text's words fall into each cell, whatever their case."""
    words = Counter(text.lower().split())
    cells = [zlib.crc32(word.encode("utf-8", "surrogatepass")) % CELLS for word in words]
    return _spread(np.bincount(np.array(cells, dtype=int), weights=list(words.values()), minlength=CELLS))


def letter_cells(text: str) -> np.ndarray:
    """The same for every three neighbouring bytes of the text."""
    raw = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    groups = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
    # Multiplicative hashing: the upper bits of the product name the cell.
    cells = (groups * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(CELLS)
    return _spread(np.bincount(cells, minlength=CELLS))


def features(text: str | None) -> np.ndarray:
    """The shares of a text, then its word cells and letter cells."""
    text = text or ""
    return np.concatenate([shares(text), word_cells(text), letter_cells(text)]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is good."""
        pickle_package_by_value()
        weights, bias = np.array(self.weights), self.bias

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            totals = np.array([features(t) @ weights for t in texts], dtype=float) + bias
            return pd.Series(_sigmoid(totals))

        return of(text)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear model with logistic loss.

    Weights of hashed cells are held back more, the fewer positives there are.
    """
    p, u, n_shares = positives, unlabelled, len(SHARES)
    scale = np.ones(p.shape[1])
    scale[:n_shares] = np.concatenate([p[:, :n_shares], u[:, :n_shares]]).std(axis=0) + 1e-3
    penalty = np.full(len(scale) + 1, PENALTY)
    penalty[n_shares:-1] = max(PENALTY, 1 / len(p))
    # Weights are fitted for features divided by their scale; the last one is the bias.
    logits = lambda x, w: x @ (w[:-1] / scale).astype(np.float32) + w[-1]
    weighted_mean = lambda x, by: np.append((by.astype(np.float32) @ x) / scale, by.sum()) / len(x)
    softplus = lambda z: np.logaddexp(0, z)
    average = weighted_mean(p, np.ones(len(p)))
    w, mean, square = np.zeros(len(penalty)), 0.0, 0.0
    for step in range(1, STEPS + 1):
        zp, zu = logits(p, w), logits(u, w)
        negative_risk = softplus(zu).mean() - prior * softplus(zp).mean()
        gradient = weighted_mean(u, _sigmoid(zu))
        if negative_risk >= 0:
            # On positives the slopes of both losses add up to one.
            gradient = gradient - prior * average
        else:
            # Below zero the estimate overfits: step back up on it alone.
            gradient = prior * weighted_mean(p, _sigmoid(zp)) - gradient
        gradient = gradient + penalty * w
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w = w - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(tuple(float(x) for x in w[:-1] / scale), float(w[-1]), prior)


def _highest_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """The largest share of good text among the unlabelled that their scores allow.

    Above any score lie at least the prior times as many of the unlabelled as of the
    positives, in shares of each set. The score where this bound is lowest, with an
    allowance for chance in small samples, holds the fewest negatives.
    """
    p, u = np.sort(positives), np.sort(unlabelled)
    above_p = 1 - np.searchsorted(p, p) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    chance = math.sqrt(math.log(40) / 2) * (len(p) ** -0.5 + len(u) ** -0.5)
    best = np.argmin((above_u + chance) / above_p)
    return float(min(1.0, above_u[best] / above_p[best]))


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good text among the unlabelled: the lower of two bounds.

    One comes from the shares alone. The other uses all features; as these can tell apart
    texts they were fitted on, each half of the examples is scored by a fit on the other.
    """
    few = slice(0, len(SHARES))
    weights = fit(positives[:, few], unlabelled[:, few], 0.5).weights
    by_shares = _highest_prior(positives[:, few] @ weights, unlabelled[:, few] @ weights)
    if len(positives) < 2 or len(unlabelled) < 2:
        return by_shares
    halves = []
    for k in (0, 1):
        weights = fit(positives[k::2], unlabelled[k::2], 0.5).weights
        halves.append(_highest_prior(positives[1 - k :: 2] @ weights, unlabelled[1 - k :: 2] @ weights))
    return min(by_shares, sum(halves) / 2)


def features_of(text: Column) -> Column:
    """The features of each text, packed as two-byte numbers to keep training examples small."""
    pickle_package_by_value()

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype("<f2").tobytes() for t in texts], dtype=object)

    return of(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Fit on documents outside the held-out quarter.

    Takes ``doc_id, text`` and ``doc_id, quality``. Documents of quality 1 are the positives,
    at most ``max_examples``; the unlabelled text is a sample of about as many documents,
    or all if there are fewer, whatever their label. Both are chosen by a hash of their
    ids, and an id counts once. Without a positive example, every text scores one half.
    """
    ids = documents.select("doc_id").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    good = (
        labels.where(F.col("quality").isNotNull())
        .join(ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .where(F.col("quality") == 1)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    share = min(1.0, max_examples / max(1, ids.count()))
    drawn = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    chosen = (
        good.select("doc_id", F.lit(True).alias("good"), F.lit(False).alias("drawn"))
        .unionByName(drawn.select("doc_id", F.lit(False).alias("good"), F.lit(True).alias("drawn")))
        .groupBy("doc_id")
        .agg(F.max("good").alias("good"), F.max("drawn").alias("drawn"))
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "good", "drawn", features_of(F.col("text")).alias("features"))
        .groupBy("doc_id", "good", "drawn")
        .agg(F.min("features").alias("features"))
        .toPandas()
        .sort_values("doc_id")
    )
    good, drawn = examples["good"].to_numpy(dtype=bool), examples["drawn"].to_numpy(dtype=bool)
    if not good.any() or not drawn.any():
        return QualityModel((0.0,) * (len(SHARES) + 2 * CELLS), 0.0, 0.0)
    packed = np.frombuffer(b"".join(examples.pop("features")), dtype="<f2").reshape(len(examples), -1)
    positives, unlabelled = packed[good].astype(np.float32), packed[drawn].astype(np.float32)
    return fit(positives, unlabelled, estimate_prior(positives, unlabelled))


def keep_good(documents: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The documents, with all their columns, that score at least ``keep_score``."""
    model = train(documents, labels)
    return documents.where(model.score(F.col("text")) >= keep_score)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it was held out of training.

    Null and empty texts are scored like any other.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
