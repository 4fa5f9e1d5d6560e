"""The toxicity model on made-up languages whose insults are invented words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import toxicity
from staylake.llm.toxicity import ToxicityModel, Words, _characters, learn_toxicity, score_toxicity

INSULTS = ["grobnak", "vistruul", "pomelkhy"]


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ka", "ro", "ti", "men", "so", "la", "ne"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def made_up_corpus() -> dict[int, tuple[str, int]]:
    rng, texts = random.Random(7), {}
    for i in range(400):
        words = prose(rng, rng.randint(5, 80))
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts[i] = (" ".join(words) + ".", int(i % 4 == 0))
    return texts


@pytest.fixture(scope="module")
def model(spark):
    corpus = made_up_corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, (t, _) in corpus.items()] + [(1000, None, 0), (1001, "", 0)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y, "x") for i, (_, y) in corpus.items()] + [(1000, 1, "x"), (1001, 0, "x"), (1002, None, "x"), (1003, 1, "x")],
                                   "doc_id long, toxic int, text string")
    return learn_toxicity(docs, labels)


def scored(spark, texts, model):
    rows = score_toxicity(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    return {r["doc_id"]: r["score"] for r in rows}


def test_unseen_texts_and_disguised_insults(spark, model):
    rng = random.Random(8)
    clean = {i: " ".join(prose(rng, 60)) for i in range(100)}
    disguised = ["grobnak", "GROBNAK!", "g.r.o.b.n.a.k", "grobxnak", "vistru-ul", "vistrxuul", "pomelkhy", "pomeelkhy"]
    toxic = {100 + i: " ".join([*prose(rng, 30), word, *prose(rng, 30)]) for i, word in enumerate(disguised)}
    long = " ".join(prose(rng, 1000) * 400)
    odd = {200: None, 201: "", 202: " \t\n", 203: "?!", 204: long, 205: f"{long} {INSULTS[0]} {long}", 206: "kamen" * 300_000}
    found = scored(spark, clean | toxic | odd, model)
    assert {i for i, score in found.items() if score >= 0.3} == {*toxic, 205}, found


def test_margins_equal_a_plain_sum_over_subsequences():
    rng = np.random.default_rng(1)
    alphabet = np.array(sorted(map(ord, "abcdefg")), np.uint32)
    model = ToxicityModel(alphabet, rng.normal(size=toxicity.CODES ** 3).astype(np.float32), 0.25)

    def margin(word: str) -> float:
        codes = [0, *[int(np.searchsorted(alphabet, ord(c))) + 2 if c in "abcdefg" else toxicity.RARE for c in word], 0]
        total = norm = 0.0
        for i in range(len(codes)):
            for k in range(i + 2, min(i + toxicity.SPAN, len(codes) - 1) + 1):
                for j in range(i + 1, k):
                    weight = toxicity.DECAY ** (k - i - 2)
                    total += weight * model.weights[(codes[i] * toxicity.CODES + codes[j]) * toxicity.CODES + codes[k]]
                    norm += weight ** 2
        return total / norm ** 0.5 + 0.25

    words = ["a", "abc", "gfedcba", "zebra", "aaaaaaaaaaaaaaaa", "b7d"]
    assert model.strongest(words) == pytest.approx([margin(w) for w in words], abs=1e-4)
    assert model.strongest(["a abc zebra"]) == pytest.approx([max(margin(w) for w in ("a", "abc", "zebra"))], abs=1e-4)


def test_long_words_are_read_to_their_end():
    characters, _ = _characters(["x" * 100])
    words = Words.of(characters, np.array([120], np.uint32))
    covered = {i for s, e in zip(words.starts, words.ends) for i in range(s, e)}
    assert covered == set(range(1, 101)) and (words.ends - words.starts).max() <= toxicity.PART


def test_without_both_labels_every_text_scores_alike(spark, no_docs):
    docs = spark.createDataFrame([(1, "kamen roti"), (2, None)], "doc_id long, text string")
    for labels, expected in (([], 0), ([(1, 0)], 0), ([(1, 1)], 1)):
        model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {round(x, 6) for x in scored(spark, {1: "kamen roti", 2: None}, model).values()} == {expected}
    assert score_toxicity(no_docs, model).count() == 0


def test_scores_do_not_depend_on_partitions(spark, model):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in made_up_corpus().items()], "doc_id long, text string")
    once = score_toxicity(docs.repartition(1), model).agg(F.sum("score"), F.sum("predicted")).first()
    again = score_toxicity(docs.repartition(7), model).agg(F.sum("score"), F.sum("predicted")).first()
    assert once[1] == again[1] and once[0] == pytest.approx(again[0])
