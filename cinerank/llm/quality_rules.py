"""Quality rules whose thresholds follow the texts of a language and source.

Fixed cut-offs reject whole sources that merely write differently. Here the limit of each
measure lies a number of spreads beyond an upper quantile of what the same source writes, and
no constant decides. Quantiles come from sketches, which merge: those of a language's sources
give the language's limit, and those of all languages the limit of the whole table. A source's
own limit is blended with its language's by number of documents, and that with the whole
table's, so a limit moves little with each document that is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import BLANKS, let, read_table, stored, words

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A source's own limit weighs as much as its language's once so many of its documents are
# expected above the upper quantile; so does a language's against that of all languages.
BLEND_DOCUMENTS = 2

# Measure: two quantiles, and how often the distance between them is added to the upper one.
# What varies in any text is judged by its quartile. Most texts repeat nothing, so repeats are
# judged by the few that do.
MEASURES = {
    "marks_per_word": (0.5, 0.75, 8.0),
    "chars_per_word": (0.5, 0.75, 8.0),
    "most_frequent_word": (0.5, 0.75, 8.0),
    "duplicate_lines": (0.9, 0.99, 1.0),
    "repeated_words": (0.9, 0.99, 1.0),
}


def most_frequent(tokens: Column) -> Column:
    """How often the most frequent of the words occurs, whatever their case."""
    ordered = F.sort_array(F.transform(tokens, lambda w: F.xxhash64(F.lower(w))))
    start = F.struct(F.lit(None).cast("long").alias("word"), F.lit(0).alias("run"), F.lit(0).alias("most"))

    def count(so_far: Column, word: Column) -> Column:
        run = F.when(so_far["word"] == word, so_far["run"] + 1).otherwise(1)
        return F.struct(word.alias("word"), run.alias("run"), F.greatest(so_far["most"], run).alias("most"))

    return F.aggregate(ordered, start, count, lambda so_far: so_far["most"])


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(o: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(o, k)["h"] == x["h"], F.lit(False))
            marked = F.transform(o, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"]))
            return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

        def width(s: Column) -> Column:
            steps = F.transform(
                s, lambda i, k: F.least(F.coalesce(F.get(s, k + 1) - i, F.lit(window)), F.lit(window))
            )
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

        return let(ordered, lambda o: let(starts(o), width))

    runs = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - window + 1), lambda i: F.xxhash64(F.slice(tokens, i, window))
    )
    distinct = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    return F.when(F.size(tokens) <= window, F.lit(0).cast("long")).otherwise(
        let(runs, lambda h: F.when(distinct(h), F.lit(0).cast("long")).otherwise(covered(h)))
    )


def measure(documents: DataFrame) -> DataFrame:
    """Counts over each whole text: ``doc_id, lang, source`` and the columns below.

    ``n_words, word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_marks``
    (punctuation and symbols of any script), ``n_most_frequent``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (see :func:`repeated_words`). Null texts count as empty.
    """
    body = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    tokens = documents.select(
        "doc_id",
        "lang",
        "source",
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"[\p{P}\p{S}]")).cast("long").alias("n_marks"),
        let(lines, lambda x: F.array(F.size(x), F.size(F.array_distinct(x)))).alias("lines"),
        words(body).alias("tokens"),
    )
    return tokens.select(
        "doc_id",
        "lang",
        "source",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_marks",
        most_frequent(F.col("tokens")).cast("long").alias("n_most_frequent"),
        F.col("lines")[0].cast("long").alias("n_lines"),
        (F.col("lines")[0] - F.col("lines")[1]).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
    )


def _with_measures(counts: DataFrame) -> DataFrame:
    return counts.select(
        "*",
        F.try_divide("n_marks", "n_words").alias("marks_per_word"),
        F.try_divide("word_chars", "n_words").alias("chars_per_word"),
        F.try_divide("n_most_frequent", "n_words").alias("most_frequent_word"),
        F.try_divide("n_dup_lines", "n_lines").alias("duplicate_lines"),
        F.try_divide("n_repeat_words", "n_words").alias("repeated_words"),
        (
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
        ).alias("base_failed"),
    )


def _limits() -> list[Column]:
    """Each measure's limit from its sketch."""
    at = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
    return [
        (at(m, high) + spreads * (at(m, high) - at(m, low))).alias(f"max_{m}")
        for m, (low, high, spreads) in MEASURES.items()
    ]


def _blended(limits: DataFrame, wider: DataFrame, same: Column) -> DataFrame:
    """``limits`` drawn towards those in ``wider``, the more the fewer documents are behind them."""

    def blend(m: str) -> Column:
        above = F.col("docs") * (1 - MEASURES[m][1])
        own = above / (above + BLEND_DOCUMENTS)
        return (own * F.col(f"max_{m}") + (1 - own) * F.col(f"wider_max_{m}")).alias(f"max_{m}")

    kept = [c for c in limits.columns if not c.startswith("max_")]
    return limits.join(wider.select([F.col(c).alias(f"wider_{c}") for c in wider.columns]), same).select(
        *kept, *map(blend, MEASURES)
    )


def thresholds(measured: DataFrame) -> DataFrame:
    """Upper limit of each measure per ``lang, source``."""
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    docs = F.sum("docs").alias("docs")
    sources = stored(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("docs"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
        ),
        "quality-sketches",
    )
    whole = sources.agg(docs, *merged).select(*_limits())
    languages = sources.groupBy("lang").agg(docs, *merged).select("lang", "docs", *_limits())
    languages = _blended(languages, whole, F.lit(True))  # ``whole`` is a single row
    same_language = F.col("lang").eqNullSafe(F.col("wider_lang"))
    return _blended(sources.select("lang", "source", "docs", *_limits()), languages, same_language).drop("docs")


def judge(documents: DataFrame) -> DataFrame:
    """Every document's counts and whether it is kept.

    Takes ``doc_id, lang, source, text``; other columns are ignored. Returns the counts of
    :func:`measure`, ``base_failed`` (fewer than 20 words, or over 30% of them repeated) and
    ``kept``, one row per input row. Null languages and sources form groups of their own.
    """
    measured = _with_measures(stored(measure(documents), "quality-counts"))
    limits = thresholds(measured.where(~F.col("base_failed"))).withColumnsRenamed(
        {"lang": "limit_lang", "source": "limit_source"}
    )
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True))
    return measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")),
        "left",
    ).withColumn("kept", ~F.col("base_failed") & within)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and the rules' verdict."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
