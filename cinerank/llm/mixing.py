"""Mix sources to target sizes by entropy balancing.

Every document gets a rate, the expected number of copies in the mix. Among all rates
that meet each source's target in words, entropy balancing takes those closest to one
(in relative entropy) with none above ``MAX_COPIES``. The solution tilts exponentially
in document size, ``rate = min(MAX_COPIES, exp(tilt * size))``, and a source's tilt is the
root of its convex dual's gradient, found by Newton steps kept inside a bracket.

Sources are solved in parallel, each from a histogram of at most a few hundred size
classes, so no step depends on how many documents a source has. Rates then become whole
copies: large classes first, passing the rounding error on to smaller documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinerank.llm.text import let, read_table, stored, words

MAX_COPIES = 2
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
NEWTON_STEPS = 50
EXACT_SIZES = 64
CLASSES_PER_OCTAVE = 24
SLOTS = 256


def target_sizes(sources: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE) -> DataFrame:
    """Add ``target`` to ``source, source_size``.

    Sources take the weights in turn, ordered by name with null last, and share
    ``total_share`` times the sum of all sizes. A target stops at ``MAX_COPIES`` times
    its source; what that leaves over goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weighted = sources.withColumn(
        "weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights))
    )
    # Sources reach their limit in the order of limit over weight. Sharing what is left
    # after each of them gives a level that rises until the first source below its limit.
    limit = F.col("source_size") * float(MAX_COPIES)
    by_limit = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    reached = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    remaining = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * total_share
    levels = weighted.withColumn("level", (budget - reached) / remaining)
    return levels.select(
        "source",
        "source_size",
        F.least(limit, F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def size_class(size: Column) -> Column:
    """Exact up to ``EXACT_SIZES`` words, then ``CLASSES_PER_OCTAVE`` classes an octave."""
    octave = F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double")) * CLASSES_PER_OCTAVE)
    return F.when(size <= EXACT_SIZES, size.cast("long")).otherwise(octave.cast("long") + EXACT_SIZES)


def _rate(tilt: Column, size: Column) -> Column:
    return F.exp(F.least(tilt * size, F.lit(math.log(MAX_COPIES))))


def _tilt(classes: Column, total: Column, target: Column) -> Column:
    """The tilt at which the classes' expected words meet the target."""
    smallest = F.array_min(F.transform(classes, lambda c: c["mean"]))
    below = F.least(F.log(F.greatest(target, F.lit(1e-9)) / total), F.lit(0.0)) / smallest
    start = F.struct(
        below.alias("low"), (F.lit(math.log(MAX_COPIES)) / smallest).alias("high"), F.lit(0.0).alias("at")
    )

    def gradient(at: Column) -> Column:
        """Expected words over target, and their derivative."""
        return F.aggregate(
            classes,
            F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")),
            lambda acc, c: let(
                c["words"] * _rate(at, c["mean"]),
                lambda expected: F.struct(
                    (acc["words"] + expected).alias("words"),
                    (
                        acc["slope"]
                        + F.when(at * c["mean"] < math.log(MAX_COPIES), expected * c["mean"]).otherwise(0.0)
                    ).alias("slope"),
                ),
            ),
        )

    def bracketed(state: Column, g: Column) -> Column:
        over = g["words"] > target
        low = F.when(over, state["low"]).otherwise(state["at"])
        high = F.when(over, state["at"]).otherwise(state["high"])
        newton = state["at"] - (g["words"] - target) / F.nullif(g["slope"], F.lit(0.0))
        inside = (newton > low) & (newton < high)
        return F.struct(
            low.alias("low"),
            high.alias("high"),
            F.when(inside, newton).otherwise((low + high) / 2).alias("at"),
        )

    steps = F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    solved = F.aggregate(
        steps, start, lambda state, _: let(gradient(state["at"]), lambda g: bracketed(state, g))
    )
    return solved["at"]


def _copies(classes: Column, tilt: Column) -> Column:
    """Whole copies per class, largest documents first, the error carried downwards."""
    empty = F.array().cast("array<struct<size_class:bigint,copies:bigint>>")

    def place(acc: Column, c: Column) -> Column:
        due = acc["carried"] + c["words"] * _rate(tilt, c["mean"])
        return let(due, lambda due: let(
            F.greatest(F.lit(0), F.least(c["docs"] * MAX_COPIES, F.round(due / c["mean"]).cast("long"))),
            lambda n: F.struct(
                (due - n * c["mean"]).alias("carried"),
                F.concat(
                    acc["placed"],
                    F.array(F.struct(c["size_class"].alias("size_class"), n.cast("long").alias("copies"))),
                ).alias("placed"),
            ),
        ))

    start = F.struct(F.lit(0.0).alias("carried"), empty.alias("placed"))
    return F.aggregate(classes, start, place)["placed"]


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Copies per source and size class: ``source, size_class, copies``.

    ``sizes`` has one row per ``source, size_class`` with ``docs`` and ``words``, all
    above zero; ``targets`` has ``source, source_size, target``.
    """
    classes = sizes.groupBy("source").agg(
        F.sort_array(
            F.collect_list(
                F.struct((F.col("words") / F.col("docs")).alias("mean"), "words", "docs", "size_class")
            ),
            asc=False,
        ).alias("classes")
    )
    solved = classes.join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    ).select("source", "classes", _tilt(F.col("classes"), F.col("source_size"), F.col("target")).alias("tilt"))
    placed = solved.select("source", F.explode_outer(_copies(F.col("classes"), F.col("tilt"))).alias("c"))
    return placed.select("source", "c.size_class", "c.copies")


def mix(documents: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE) -> DataFrame:
    """Copies of every document that bring each source to its target.

    Takes ``doc_id, source, text``; other columns are ignored. Returns ``doc_id, source,
    size`` (words), ``source_size, target, copies``, one row per input row. Null sources
    form one source; null or blank texts have size 0 and stay at one copy. Which
    documents of a size get the extra copies depends only on their ids, so reruns agree;
    repeated rows are counted as documents of their own.
    """
    sized = stored(
        documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")),
        "mixing-sizes",
    ).select(
        "*",
        size_class(F.col("size")).alias("size_class"),
        F.xxhash64("doc_id").alias("draw"),
        F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(SLOTS)).alias("slot"),
    )
    slots = sized.groupBy("source", "size_class", "slot").agg(
        F.count("*").alias("docs"), F.sum("size").alias("words")
    )
    classes = slots.groupBy("source", "size_class").agg(
        F.sum("docs").alias("docs"), F.sum("words").alias("words")
    )
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = target_sizes(sources, weights, total_share)
    copies = balance(classes.where("words > 0"), targets).withColumnRenamed("source", "of")
    # Each class has `copies` to give to its documents: the same number to all, and one
    # more to the first few. Slots split the class, so that no task ranks a whole class.
    before = W.partitionBy("source", "size_class").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    in_class = W.partitionBy("source", "size_class")
    counted = slots.select(
        "source",
        "size_class",
        "slot",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.sum("docs").over(in_class).alias("class_docs"),
    )
    shared = counted.join(
        copies.withColumnRenamed("size_class", "class"),
        F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("class")),
        "left",
    ).select(
        F.col("source").alias("of"),
        F.col("size_class").alias("class"),
        F.col("slot").alias("part"),
        F.coalesce(F.floor(F.col("copies") / F.col("class_docs")), F.lit(1)).alias("each"),
        (F.coalesce(F.col("copies") % F.col("class_docs"), F.lit(0)) - F.col("docs_before")).alias("extra"),
    ).join(
        targets.withColumnRenamed("source", "name"), F.col("of").eqNullSafe(F.col("name"))
    ).drop("name")
    rank = F.row_number().over(W.partitionBy("source", "size_class", "slot").orderBy("draw", "doc_id", "size"))
    ranked = sized.withColumn("rank", rank)
    return ranked.join(
        shared,
        F.col("source").eqNullSafe(F.col("of"))
        & (F.col("size_class") == F.col("class"))
        & (F.col("slot") == F.col("part")),
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("each") + (F.col("rank") <= F.col("extra")).cast("long")).alias("copies"),
    )


def mixed_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: every document as often as its plan says.

    ``doc_id`` identifies a document; where rows share an id or have none, each takes the
    copies that the plan gives the id at least.
    """
    copies = plan.groupBy("doc_id").agg(F.min("copies").cast("int").alias("copies")).where("copies > 0")
    whole = documents.select(F.struct("*").alias("document"))
    return (
        whole.join(copies, F.col("document.doc_id").eqNullSafe(F.col("doc_id")))
        .select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document"))
        .select("document.*")
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from each document."""
    plan = mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
