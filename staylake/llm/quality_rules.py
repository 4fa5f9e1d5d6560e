"""Quality rules whose limits adapt to each language and source.

Fixed base rules drop texts that are too short or mostly repeat themselves. Every other limit is learned: a
quantile sketch per language and source summarises how its texts usually measure, and a text far outside that
usual range is dropped. Sketches merge, so a source with few texts borrows its language's sketch, and a language
with few texts the sketch of the whole corpus. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.config import materialize
from staylake.llm.text import SEPARATORS, words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8

# Each learned measure with the distance from the upper quartile that is always allowed.
SLACK = {"symbol_share": 0.10, "dup_line_share": 0.05, "repeat_share": 0.05, "word_length": 4.0}
# Any text may repeat one line, in short texts too, where that is a large share: what is counted, and how much of it is free.
FREE = {"dup_line_share": ("n_dup_lines", 1), "repeat_share": ("n_repeat_words", 40)}


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _join_shifted(hashes: Column, step: int) -> Column:
    return F.zip_with(hashes, F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def _window_hashes(of_words: Column) -> Column:
    """A fingerprint of every 8-word window, built by joining neighbours 1, 2 and 4 words apart."""
    joined = _bind(F.transform(of_words, lambda w: F.xxhash64(w)), lambda one:
                   _bind(_join_shifted(one, 1), lambda two:
                         _bind(_join_shifted(two, 2), lambda four: _join_shifted(four, 4))))
    return F.slice(joined, 1, F.greatest(F.size(of_words) - (WINDOW - 1), F.lit(0)))


def _words_in_repeated_windows(windows: Column) -> Column:
    """How many words lie in windows whose fingerprint occurs at least twice."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = _bind(ordered, lambda o: F.filter(
        F.zip_with(o, F.slice(o, 2, F.greatest(F.size(o), F.lit(1))),
                   lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        lambda pair: pair.isNotNull()))
    starts = F.sort_array(F.array_distinct(F.flatten(twins)))
    empty = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("covered"))
    return F.aggregate(
        starts, empty,
        lambda seen, start: F.struct(start.alias("last"),
                                     (seen["covered"] + F.least(start - seen["last"], F.lit(WINDOW))).alias("covered")),
        lambda seen: seen["covered"])


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts the rules use; every count of a null or blank text is 0.

    Windows are compared by 64-bit fingerprints within one text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "lang", "source", text.alias("text"), words(F.col("text")).alias("_words"))
    counted = split.select(
        "doc_id", "lang", "source", F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SEPARATORS, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("_lines"),
        _window_hashes(F.col("_words")).alias("_windows"))
    repeats = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _words_in_repeated_windows(F.col("_windows")))
    return counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        F.col("_lines.n").cast("long").alias("n_lines"),
        (F.col("_lines.n") - F.col("_lines.distinct")).cast("long").alias("n_dup_lines"),
        F.coalesce(repeats, F.lit(0)).cast("long").alias("n_repeat_words"))


def learned_limits(measured: DataFrame, min_texts: int, spread: float) -> DataFrame:
    """Per language and source, the highest usual value of each learned measure, as ``max_<measure>``."""
    usable = measured.filter(~F.col("base_failed"))
    by_source = usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in SLACK])
    by_lang = by_source.groupBy(F.col("lang").alias("_lang")).agg(
        F.sum("n").alias("lang_n"), *[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in SLACK])
    overall = by_source.agg(*[F.kll_merge_agg_double(m).alias(m) for m in SLACK]).first()  # one small sketch per measure
    known = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))

    def limit(measure: str) -> Column:
        sketch = (F.when(F.col("n") >= min_texts, F.col(measure))
                  .when(F.col("lang_n") >= min_texts, F.col(f"lang_{measure}")).otherwise(F.lit(overall[measure])))
        return _bind(sketch, lambda s: F.kll_sketch_get_quantile_double(s, F.lit(0.75)) + F.greatest(
            F.lit(SLACK[measure]),
            spread * (F.kll_sketch_get_quantile_double(s, F.lit(0.75)) - F.kll_sketch_get_quantile_double(s, F.lit(0.25)))))

    return known.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                        *[limit(m).alias(f"max_{m}") for m in SLACK])


def quality_rules(docs: DataFrame, min_texts: int = 200, spread: float = 3.0) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and none of its measures exceeds its group's upper quartile
    by more than ``spread`` interquartile ranges (or the measure's small fixed slack, if larger). One repeated line
    is always allowed. Groups with fewer
    than ``min_texts`` usable texts use their language's figures, then the corpus's. A null or blank text fails
    the base rules; null languages and sources are groups of their own; other columns of ``docs`` are ignored.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    measured = materialize(
        text_measures(docs)
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .withColumns({"symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
                      "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")}))
    limits = learned_limits(measured, min_texts, spread)
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    over_free = {m: F.col(count) > free for m, (count, free) in FREE.items()}
    broken = F.array_compact(F.array(*[F.when((F.col(m) > F.col(f"max_{m}")) & over_free.get(m, F.lit(True)), F.lit(m)) for m in SLACK]))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"))
