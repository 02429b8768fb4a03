"""Find benchmark passages in documents through spaced seeds.

A seed hashes four words: four in a row, or two pairs with one word left out between them.
Whichever fifth of a passage's words is replaced, at least one such group stays whole in
nine words or more. Passages under nine words count only if all their words are there.

Documents are read once, however many passages there are. Their seeds are tested against a
Bloom filter of all passages' seeds, and the few that pass take the words around them along.
A hit is verified by comparing the words of document and passage, position by position, on
both sides of it: the longest stretch with enough equal words counts, so a part of a passage
is found like the whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import let, read_table, stored

MASKS = ((0, 1, 2, 3), (0, 1, 3, 4))
# For passages too short for the others: one to three words.
SHORT_MASKS = ((0,), (0, 1), (0, 1, 2))
REACH = 32
MIN_MATCH = 0.8
MIN_STRETCH = 13
MIN_INEXACT = 9
# The Bloom filter has 32 bits for each seed and four tests, so that one in 5,000 other seeds
# passes. Its size is at most 128 MB; from 33 million seeds on, more pass and are joined away.
FILTER_BITS_PER_SEED = 32
MAX_FILTER_BITS = 1 << 30
FILTER_TESTS = 4


def _tokens(text: Column) -> Column:
    """Hashes of the lower-cased words, without punctuation."""
    spelled = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(spelled, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(tokens: Column, masks: tuple[tuple[int, ...], ...]) -> Column:
    """The hash of each mask at each position: ``len(masks)`` entries per position.

    Masks that reach beyond the last word hash fewer words. Explode the entries with an
    outer explode: for an inner one the optimizer adds a filter on their number, which
    computes them a second time without the shared word array.
    """
    at = lambda i: F.array(*[F.xxhash64(F.lit(str(mask)), *[F.get(tokens, i + k) for k in mask]) for mask in masks])
    return F.when(F.size(tokens) > 0, F.flatten(F.transform(F.sequence(F.lit(0), F.size(tokens) - 1), at)))


def passage_seeds(benchmark: DataFrame) -> DataFrame:
    """Seeds of every passage, each with the words around it and the place of the seed there.

    The words are those of one of the passage's overlapping sections of three times
    ``REACH``, at least ``REACH`` on both sides where the passage has them. Seeds of one
    section share them, and their size in bytes is bounded by the number of seeds.
    A passage of under four words has one seed, all its words; ``short`` is their number,
    and 0 for other seeds.
    """
    words = F.size("item")
    whole = F.when(words <= len(SHORT_MASKS), words).otherwise(0)
    masks = MASKS + SHORT_MASKS
    tokens = benchmark.select("item_id", _tokens(F.col("text")).alias("item"))
    seeds = tokens.select(
        "item_id", "item", whole.alias("short"), _seeds(F.col("item"), masks).alias("seeds")
    ).select("item_id", "item", "short", F.posexplode_outer("seeds").alias("n", "seed"))
    start = F.floor(F.col("n") / len(masks))
    mask = F.col("n") % len(masks)
    fits = F.element_at(F.array(*[F.lit(m[-1]) for m in masks]), (mask + 1).cast("int")) + start < words
    wanted = F.when(F.col("short") > 0, mask == len(MASKS) + F.col("short") - 1).otherwise(mask < len(MASKS))
    first = F.greatest(F.floor(start / REACH) - 1, F.lit(0)) * REACH
    return seeds.where(F.col("seed").isNotNull() & fits & wanted).select(
        "seed",
        "item_id",
        "short",
        (start - first).cast("int").alias("lead"),
        F.slice("item", (first + 1).cast("int"), 3 * REACH).alias("around"),
    ).distinct()


def _filter_places(seed: Column, bits: int) -> list[Column]:
    """The bits of a filter that stand for a seed, from its two halves."""
    low, high = seed.bitwiseAND(F.lit((1 << 31) - 1)), F.shiftrightunsigned(seed, 32)
    return [(low + test * high).bitwiseAND(F.lit(bits - 1)) for test in range(FILTER_TESTS)]


def seed_filter(seeds: DataFrame) -> tuple[DataFrame, int]:
    """A Bloom filter of all seeds: one row with its words of 64 ``bits``, and its size in bits."""
    wanted = FILTER_BITS_PER_SEED * max(seeds.count(), 1 << 10)
    size = min(1 << math.ceil(math.log2(wanted)), MAX_FILTER_BITS)
    place = seeds.select(F.explode(F.array(*_filter_places(F.col("seed"), size))).alias("place"))
    one = F.expr("shiftleft(1L, cast(place & 63 as int))")
    used = place.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(one).alias("bits"))
    every = seeds.sparkSession.range(size // 64).join(used, F.col("id") == F.col("word"), "left")
    words = every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("w"))
    return words.select(F.col("w.bits").alias("filter")), size


def _longest_stretch(equal: Column, min_match: float) -> Column:
    """The longest stretch in which at least ``min_match`` of the flags are 1.

    A struct of its ``length``, its number of ``equal`` words and ``before``, the negative
    number of flags before it; the first of several.
    """
    sums = F.aggregate(
        equal, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x))
    )

    def longest(total: Column) -> Column:
        def from_here(count: Column, i: Column) -> Column:
            enough = lambda c, k: (k >= i) & (c - count >= min_match * (k - i) - 1e-9)
            end = F.array_max(F.transform(total, lambda c, k: F.when(enough(c, k), k)))
            return let(
                end,
                lambda e: F.struct(
                    (e - i).alias("length"), (F.get(total, e) - count).alias("equal"), (-i).alias("before")
                ),
            )

        return F.array_max(F.transform(total, from_here))

    return let(sums, longest)


def find_passages(documents: DataFrame, benchmark: DataFrame, min_match: float = MIN_MATCH) -> DataFrame:
    """Documents that hold a benchmark passage.

    Takes documents with ``doc_id, text`` and passages with ``item_id, text``; other columns
    are ignored. A document holds a passage if at least ``MIN_STRETCH`` successive words of
    it, or all if it has fewer, stand there with a share of ``min_match`` equal; passages
    under ``MIN_INEXACT`` words must stand there unchanged. An added or missing word ends a
    stretch; each side of it counts by itself. Returns ``doc_id, item_id,
    match`` (the share of equal words in the longest stretch) and ``position`` (the
    document's word at which it begins), one row per pair.
    Passages without words, null texts and documents without an id match nothing;
    repeated rows change nothing.

    Only the filter is broadcast. A document gives a row for every 32 of its words among which
    seeds pass, with the words around these. Later rows hold one place where document and passage
    might agree, so no row grows with the length of either.
    """
    seeds = stored(passage_seeds(benchmark), "passage-seeds")
    bits, size = seed_filter(seeds)
    short = {r["short"] for r in seeds.select("short").distinct().collect()}
    masks = MASKS + tuple(mask for mask in SHORT_MASKS if len(mask) in short)
    tokens = documents.select("doc_id", _tokens(F.col("text")).alias("tokens"))
    probes = tokens.join(F.broadcast(stored(bits, "seed-filter"))).select(
        "doc_id", "tokens", "filter", _seeds(F.col("tokens"), masks).alias("seeds")
    ).select("doc_id", "tokens", "filter", F.posexplode_outer("seeds").alias("n", "seed"))
    passes = F.col("seed").isNotNull() & F.col("doc_id").isNotNull()
    for place in _filter_places(F.col("seed"), size):
        word = F.get("filter", F.shiftright(place, 6).cast("int"))
        passes = passes & (F.getbit(word, place.bitwiseAND(F.lit(63)).cast("int")) == 1)
    at = F.floor(F.col("n") / len(masks)).cast("int")
    region = F.shiftright(at, int(math.log2(REACH)))
    first = F.greatest((region - 2) * REACH, F.lit(0))
    regions = stored(
        probes.where(passes)
        .select(
            "doc_id", "seed", at.alias("at"), region.alias("region"), first.alias("first"),
            F.slice("tokens", first + 1, 6 * REACH).alias("words"),
        )
        .groupBy("doc_id", "region", "first", F.xxhash64("words").alias("text"))
        .agg(F.collect_set(F.struct("at", "seed")).alias("found"), F.first("words").alias("words")),
        "passage-regions",
    )
    section = F.xxhash64("around").alias("section")
    places = (
        regions.select("doc_id", "region", F.inline("found"))
        .join(seeds.select("seed", "item_id", "lead", section), "seed")
        .groupBy("doc_id", "item_id", "section", (F.col("at") - F.col("lead")).alias("start"))
        .agg(F.min("region").alias("region"))
    )
    hits = (
        places.join(regions.select("doc_id", "region", "first", "words"), ["doc_id", "region"])
        .join(seeds.select(section, "around").dropDuplicates(["section"]), "section")
        .withColumn("offset", F.col("start") - F.col("first"))
    )

    def compare() -> Column:
        at = lambda k: F.col("offset") + k
        same = lambda word, k: (at(k) >= 0) & F.coalesce(F.get("words", at(k)) == word, F.lit(False))
        equal = F.transform("around", lambda word, k: same(word, k).cast("int"))
        needed = F.least(F.size("around"), F.lit(MIN_STRETCH))
        least_equal = F.when(needed < MIN_INEXACT, needed).otherwise(min_match * needed - 1e-9)

        def verified(flags: Column) -> Column:
            enough = F.size(F.array_remove(flags, 0)) >= least_equal
            return F.when(enough, _longest_stretch(flags, min_match))

        return F.struct(needed.alias("needed"), let(equal, verified).alias("stretch"))

    best = (
        hits.select("doc_id", "item_id", "start", F.inline(F.array(compare())))
        .where(F.col("stretch.length") >= F.col("needed"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(
                F.struct(
                    "stretch.length",
                    "stretch.equal",
                    (F.col("stretch.before") - F.col("start")).alias("before"),
                )
            ).alias("best")
        )
    )
    return best.select(
        "doc_id",
        "item_id",
        (F.col("best.equal") / F.col("best.length")).alias("match"),
        F.greatest(-F.col("best.before"), F.lit(0)).alias("position"),
    )


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage.

    Rows without an id cannot be named as leaks, so they all stay.
    """
    found = find_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
