"""Spelling variants of a word, found in a permuterm index.

A word with an end mark is turned so that each of its characters comes last once: ``cart|`` gives ``art|c``, ``rt|ca``, and so on.
Two words that differ in one replaced character have a turn in common up to that last character. If one word has a character more
than the other, its turn without the last character is a whole turn of the shorter word. So sorting all turns, the last character
left out, puts near words side by side, and one scan over each group finds every word's neighbours. A group has one word for each
possible last character at most, whatever the number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.config import materialize, release

LETTERS = r"[A-Za-zÀ-ÿ]+"
END = "|"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for every run of Latin letters in ``text``, A to Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def count_words(occurrences: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) for words of at least ``min_length`` characters that occur at least ``min_count`` times."""
    return (occurrences.filter(F.length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count))


def _turns(words: DataFrame) -> DataFrame:
    """Every turn of every word: whole, or without its last character (``cut``).

    Taking out any of several equal characters in a row leaves the same word; ``last_equal`` marks one of them.
    """
    word, i = F.col("word"), F.col("i")
    turned = F.concat(F.substring(word, i + 1, F.length(word)), F.lit(END), F.substring(word, F.lit(1), i - 1))
    cut = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length(word))).alias("i")).select(
        "word", "n", turned.alias("turn"), F.lit(True).alias("cut"),
        (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1))).alias("last_equal"))
    whole = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length(word))).alias("i")).select(
        "word", "n", F.concat(F.substring(word, i + 1, F.length(word)), F.lit(END), F.substring(word, F.lit(1), i)).alias("turn"),
        F.lit(False).alias("cut"), F.lit(False).alias("last_equal"))
    return cut.unionByName(whole)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for words that have others at one inserted, deleted or replaced character.

    ``best`` is the most frequent near word as a struct (less: minus its n, word); of equally frequent ones the first in order.
    """
    group = Window.partitionBy("turn")
    # The most frequent words come first, so that a word's best neighbour is the first one, or the second for the first itself.
    ranked = group.orderBy(F.col("cut").desc(), F.col("n").desc(), "word")
    whole_group = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    me = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    grouped = _turns(words).select("word", "cut", "last_equal", me.alias("me"), F.row_number().over(ranked).alias("place"),
                                   F.count(F.lit(1)).over(group).alias("size"), F.count_if("cut").over(group).alias("n_cut"),
                                   F.count_if("last_equal").over(group).alias("n_longer"),
                                   F.nth_value(F.when(F.col("cut"), me), 1).over(whole_group).alias("first"),
                                   F.nth_value(F.when(F.col("cut"), me), 2).over(whole_group).alias("second"),
                                   F.min(F.when(F.col("last_equal"), me)).over(group).alias("longer"),
                                   F.min(F.when(~F.col("cut"), me)).over(group).alias("shorter")).filter("size > 1")
    shorter = F.when(F.col("last_equal"), F.col("shorter"))
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    found = F.when(F.col("cut"), F.col("n_cut") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(F.col("n_longer"))
    best = F.when(F.col("cut"), F.least(other, shorter)).otherwise(F.col("longer"))
    return (grouped.select("word", found.alias("found"), best.alias("best")).filter("found > 0")
            .groupBy("word").agg(F.sum("found").alias("n_near"), F.min("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: where following the forms ends. Each round doubles the steps taken."""
    current = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        following = materialize(current.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        release(current)
        current = following.select("word", "root")
        if following.filter("moved").isEmpty():
            return current


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per word: its usual form, and where following the forms ends (``root``).

    ``words`` holds distinct, non-null words of letters with their number of occurrences (word, n); other columns are ignored. Words
    are near if they differ by exactly one inserted, deleted or replaced character. A word's form is the most frequent near word
    (the first in code-point order, if several are), provided that it occurs at least ``ratio`` times as often; otherwise null, and
    the root is the word itself. ``ratio`` must be over 1. Also returns n, n_near (near words) and form_n (the form's n).
    """
    words = materialize(words.select("word", F.col("n").cast("long").alias("n")))
    form_n = -F.col("best.less")
    usual = form_n >= ratio * F.col("n")
    found = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, form_n).alias("form_n")))
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
