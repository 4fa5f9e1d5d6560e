"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from staylake.llm.spelling import count_words, letter_runs, spelling_variants


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if v != w and is_near(w, v)] for w in counts}
    form = {w: min(found, key=lambda v: (-counts[v], v)) if (found := near[w]) else None for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in form.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


def found_variants(spark, counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    words = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()], "word string, n long, form string, size int")
    rows = spelling_variants(words, ratio).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(rows) == len(counts)
    return {r["word"]: tuple(r)[1:] for r in rows}


def test_random_words_of_few_letters(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(400)}
    counts = {w: rng.choice([1, 2, 3, 5, 25, 125, 700]) for w in sorted(words)}
    assert found_variants(spark, counts) == plain_variants(counts, 5)


def test_chains_repeated_letters_and_ties(spark):
    counts = {"aaaaaa": 10_000, "aaaaaab": 1000, "aaaaaabb": 100, "aaaaaabbb": 10, "aaaaa": 1, "letter": 50, "better": 50, "netter": 5, "alone": 7}
    found = found_variants(spark, counts)
    assert found == plain_variants(counts, 5)
    assert found["aaaaaabbb"][:2] == ("aaaaaabb", "aaaaaa") and found["netter"][0] == "better" and found["alone"] == (None, "alone", 7, 0, None)


def test_words_are_counted_over_whole_texts(spark, no_docs):
    long = "Étude étude " * 100_000
    docs = spark.createDataFrame([(1, "Under_under under2UNDER", 5), (2, None, 5), (3, "", 5), (4, long, 5)], "doc_id long, text string, word int")
    counts = {r["word"]: r["n"] for r in count_words(letter_runs(docs), 5, 2).collect()}
    assert counts == {"under": 4, "Étude": 100_000, "étude": 100_000}
    assert spelling_variants(count_words(letter_runs(no_docs))).count() == 0
