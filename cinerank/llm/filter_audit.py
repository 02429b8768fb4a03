"""How quality filters interact: what each removes in every order of applying them.

A document fails any of five filters or none, so all that matters of it is a mask of five
bits. Documents are counted per mask first. Each of the few mask cells is then folded across
an array of all 120 orders by higher-order functions: within an order, a fold carries
whether an earlier filter has removed the cell. This gives 600 structs per cell (120 orders of
five steps) weighted with the cell's number of documents, and cells add up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.text import let, read_table, words

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = r"[#$%&*|]"

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _text_mask(text: Column) -> Column:
    """Bits 0 to 3 for filters A to D."""
    few_or_repeated = let(words(text), lambda w: F.when(F.size(w) < MIN_WORDS, 1).otherwise(0) + F.when(
        100 * F.size(F.array_distinct(w)).cast("long") < MIN_DISTINCT_PERCENT * F.size(w).cast("long"), 2).otherwise(0))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > MAX_CAPITAL_PERCENT * F.length(text)
    return few_or_repeated + F.when(capitals, 4).otherwise(0) + F.when(text.rlike(SYMBOLS), 8).otherwise(0)


def mask_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic, n``: how many documents fail which filters.

    Bit 4 marks copies, filter E: all documents with the same text but the one with the
    smallest id. Copies are counted together before they meet, so a text that makes up much
    of the table is a few rows by then.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), _text_mask(text).alias("mask"),
    )
    counted = judged.join(marks, "doc_id", "left").groupBy(
        "digest", "part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")
    ).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"))).alias("first"))
    same_text = Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")
    original = F.when(F.row_number().over(same_text) == 1, 1).otherwise(0)
    split = counted.select("part", "mask", "good", "toxic", "n", original.alias("original")).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct("mask", F.col("original").cast("long").alias("n")),
            F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("original")).alias("n")),
        )),
    )
    return split.where("n > 0").groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def _steps(order: Column) -> Column:
    """What the filters of one order do to a cell: a struct per step, weighted with its documents."""
    n, mask = F.col("n"), F.col("mask")
    weight = lambda condition: F.when(condition, n).otherwise(F.lit(0).cast("long"))

    def step(gone: Column, bit: Column) -> Column:
        fails = mask.bitwiseAND(bit) != 0
        removed = fails & ~gone
        return F.struct(
            weight(~gone & ~fails).alias("kept"),
            weight(removed).alias("removed"),
            weight(fails & gone).alias("redundant"),
            weight(mask == bit).alias("unique_fails"),
            weight(removed & F.col("good")).alias("good_lost"),
            weight(removed & F.col("toxic")).alias("toxic_lost"),
        )

    none = F.array().cast("array<struct<%s>>" % ",".join(f"{m}:bigint" for m in MEASURES))
    return F.aggregate(
        order,
        F.struct(F.lit(False).alias("gone"), none.alias("steps")),
        lambda so_far, bit: F.struct(
            (so_far["gone"] | (mask.bitwiseAND(bit) != 0)).alias("gone"),
            F.concat(so_far["steps"], F.array(step(so_far["gone"], bit))).alias("steps"),
        ),
        lambda so_far: so_far["steps"],
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of filters and step: what the step's filter removes, and what it costs.

    The filters fail texts with under 100 words (A), with under 80% different words (B), with
    over 10% capitals (C), with a symbol of ``#$%&*|`` (D), and copies of an earlier text (E).

    Takes documents with ``doc_id, text, lang`` and labels with ``doc_id, quality, toxic``;
    other columns are ignored. Parts are the languages, null as an empty string; null texts are
    empty. Repeated rows are copies like any others, and rows without an id come after all that
    have one. Of labels that repeat an id, the highest counts. Counts are within the part:
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter,
    but are gone already), ``unique_fails`` (they fail no other filter), good and toxic ones
    removed, and ``shapley``, what the filter removes summed over all orders. Without documents
    there are no rows.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = F.array(*[F.array(*[F.lit(1 << FILTERS.index(f)) for f in order]) for order in orders])
    folded = mask_cells(documents, labels).select(
        "part", F.posexplode(F.flatten(F.transform(bits, _steps))).alias("at", "cell")
    )
    summed = folded.groupBy("part", "at").agg(*[F.sum(f"cell.{m}").alias(m) for m in MEASURES])
    order = F.element_at(F.array(*map(F.lit, orders)), (F.floor(F.col("at") / 5) + 1).cast("int"))
    step = (F.col("at") % 5 + 1).cast("int")
    named = summed.select("part", order.alias("filter_order"), step.alias("step"), *MEASURES)
    its_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(its_filter))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of all filters over every document."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
