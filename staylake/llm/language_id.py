"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of how its words are spelled. A text gets the language whose model needs the fewest bits per
character. How well texts fit their own language is measured on labelled texts kept out of the counts; a text that fits
even its best language far worse is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.text import mix

ORDER = 4
DISCOUNT = 0.75
NO_LANGUAGE = "und"
CALIBRATION_PERCENT = 20
CACHED_WORDS = 300_000
MODEL_WORDS = 100_000
_LETTERS = re.compile(r"[^\W\d_]+")


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``words``, each between ORDER-1 leading and one closing blank, and where each word starts."""
    joined = "".join([" " * (ORDER - 1) + w + " " for w in words])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return codes, np.cumsum([0, *[len(w) + ORDER for w in words]])


def _gram_hashes(codes: np.ndarray, starts: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For every scored character, hashes of the 1..ORDER characters up to it and of the 0..ORDER-1 before it."""
    scored = np.ones(len(codes), bool)
    for i in range(ORDER - 1):
        scored[starts[:-1] + i] = False
    at = np.flatnonzero(scored)
    grams, contexts = [], [np.zeros(len(at), np.uint64)]
    for n in range(1, ORDER + 1):
        h = np.full(len(at), n, np.uint64)
        for i in range(n - 1, -1, -1):
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + codes[at - i])
        grams.append(h)
        if n < ORDER:
            h = np.full(len(at), n, np.uint64)
            for i in range(n, 0, -1):
                h = mix(h * np.uint64(0x9E3779B97F4A7C15) + codes[at - i])
            contexts.append(h)
    return grams, contexts, at


@dataclass
class CharModels:
    """For each order, sorted hashes of grams and contexts with one column of probabilities or weights per language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    alphabet: int
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None
    noise: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural log probability of every word's spelling in each language."""
        if not words:
            return np.zeros((0, len(self.languages)))
        codes, starts = _codes(words)
        grams, contexts, at = _gram_hashes(codes, starts)
        p = np.full((len(at), len(self.languages)), 1.0 / self.alphabet)
        for (known, share), gram, (seen, weight), context in zip(self.grams, grams, self.contexts, contexts):
            row = np.minimum(np.searchsorted(seen, context), len(seen) - 1)
            p *= np.where((seen[row] == context)[:, None], weight[row], 1.0)
            row = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            p += np.where((known[row] == gram)[:, None], share[row], 0.0)
        return np.add.reduceat(np.log(p), np.searchsorted(at, starts[:-1]))


def fit_char_models(counts: pd.DataFrame) -> CharModels:
    """Models from counted words (lang, word, n). Lower orders count in how many contexts a character occurs, as Kneser and Ney do."""
    languages = sorted(counts["lang"].unique())
    if not languages:
        return CharModels([], [], [], 1)
    per_language = []
    letters = 1
    for lang in languages:
        of = counts[counts["lang"] == lang]
        words = of["word"].tolist()
        codes, starts = _codes(words)
        letters = max(letters, len(np.unique(codes)))
        grams, contexts, at = _gram_hashes(codes, starts)
        times = of["n"].to_numpy(np.float64)[np.searchsorted(starts, at, "right") - 1]
        levels = []
        for n in range(ORDER, 0, -1):
            kept, first, place = np.unique(grams[n - 1], return_index=True, return_inverse=True)
            if n == ORDER:
                weight = np.bincount(place, times)
            else:  # one for every distinct longer gram that ends in this one
                _, longer = np.unique(grams[n], return_index=True)
                weight = np.bincount(place[longer], minlength=len(kept)).astype(np.float64)
            seen, of_context = np.unique(contexts[n - 1][first], return_inverse=True)
            total = np.bincount(of_context, weight)
            levels.append((kept, np.maximum(weight - DISCOUNT, 0) / total[of_context], seen,
                           np.bincount(of_context, np.minimum(weight, DISCOUNT)) / total))
        per_language.append(levels[::-1])

    def merged(level: int, keys: int, missing: float) -> tuple[np.ndarray, np.ndarray]:
        known = np.unique(np.concatenate([m[level][keys] for m in per_language]))
        table = np.full((len(known), len(languages)), missing)
        for column, model in enumerate(per_language):
            table[np.searchsorted(known, model[level][keys]), column] = model[level][keys + 1]
        return known, table

    return CharModels(languages, [merged(i, 0, 0.0) for i in range(ORDER)], [merged(i, 2, 1.0) for i in range(ORDER)], 4 * letters)


def _text_costs(model: CharModels, texts: list[str | None], kept: dict[str, int], table: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Nats per character of every text in each language, and its number of scored characters."""
    found = [_LETTERS.findall((text or "").lower()) for text in texts]
    distinct: set[str] = set()
    for words in found:
        distinct.update(words)
    new = [w for w in distinct if w not in kept]
    if new:
        kept.update(zip(new, range(len(kept), len(kept) + len(new))))
        # The pattern also finds numbers such as superscripts, fractions and Roman numerals. They aren't letters and don't count.
        letters = [w if w.isalpha() else "".join(c for c in w if c.isalpha()) for w in new]
        scores = np.column_stack([model.word_scores(letters), [len(w) + 1 for w in letters]]).astype(np.float32)
        scores[[i for i, w in enumerate(letters) if not w]] = 0
        table[0] = np.concatenate([table[0][:len(kept) - len(new)], scores])
    of_text = np.repeat(np.arange(len(texts)), [len(words) for words in found])
    rows = table[0][np.fromiter((kept[w] for words in found for w in words), np.int64, len(of_text))]
    sums = np.column_stack([np.bincount(of_text, column, len(texts)) for column in rows.T]) if len(rows) else np.zeros((len(texts), len(model.languages) + 1))
    n = sums[:, -1]
    return -sums[:, :-1] / np.maximum(n, 1)[:, None], n


def _detector(shared, rejection: float):
    def detect(batches):
        model: CharModels = shared.value
        kept, table = {}, [np.zeros((0, len(model.languages) + 1), np.float32)]
        names = np.array([*model.languages, NO_LANGUAGE], dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                if len(kept) > CACHED_WORDS:
                    kept.clear()
                costs, n = _text_costs(model, rows.column("text").to_pylist(), kept, table)
                best = costs.argmin(axis=1)
                cost = costs[np.arange(len(best)), best]
                # How much the other languages fall behind over the text, counted for 50 characters at most.
                score = 1 / np.exp(-(costs - cost[:, None]) * np.minimum(n, 50)[:, None]).sum(axis=1)
                limit = model.usual[best] + rejection * model.spread[best] + 3 * model.noise[best] / np.sqrt(np.maximum(n, 1))
                none = n == 0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "lang_pred": pa.array(names[np.where(none, len(model.languages), best)], pa.string()),
                    "score": pa.array(np.where(none, 0.0, score)), "cost": pa.array(np.where(none, np.nan, cost)),
                    "rejected": pa.array(none | (cost > limit))})

    return detect


def train_language_models(labelled: DataFrame, texts_per_language: int = 1000) -> CharModels:
    """Models from labelled texts of (doc_id, text, lang), about ``texts_per_language`` whole texts of each language.

    The texts are drawn by a hash of doc_id. Of their words, the MODEL_WORDS commonest per language are learned (on average). In
    languages of ten texts or more, a fifth only calibrates rejection. Rows with a null lang or text are ignored. Without any
    labelled text that has letters, the models know no language.
    """
    usable = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    texts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not texts:
        return fit_char_models(pd.DataFrame({"lang": [], "word": [], "n": []}))
    # Languages are few, so their shares go into the plan and the texts stay where they are.
    share = F.create_map(*[F.lit(x) for lang, n in texts.items() for x in (lang, texts_per_language / n)])
    held_back = F.create_map(*[F.lit(x) for lang, n in texts.items() for x in (lang, CALIBRATION_PERCENT if n >= 10 else 0)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = usable.filter(draw < share[F.col("lang")]).withColumn(
        "calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(100)) < held_back[F.col("lang")])
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")

    def commonest(rows: DataFrame) -> pd.DataFrame:
        return (rows.select("lang", word).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), "word", "lang").limit(MODEL_WORDS * len(texts)).toPandas())

    counts = commonest(drawn.filter("not calibrates"))
    if counts.empty:  # too few texts to hold any back
        counts = commonest(drawn)
    model = fit_char_models(counts)
    if not model.languages:
        return model
    shared = drawn.sparkSession.sparkContext.broadcast(model)

    def own_costs(batches):
        for batch in batches:
            costs, n = _text_costs(shared.value, batch.column("text").to_pylist(), {}, [np.zeros((0, len(model.languages) + 1), np.float32)])
            own = np.searchsorted(shared.value.languages, batch.column("lang").to_pylist()).clip(0, len(model.languages) - 1)
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "cost": pa.array(costs[np.arange(len(own)), own]), "n": pa.array(n)})

    held = drawn.filter("calibrates").select("lang", "text").mapInArrow(own_costs, "lang string, cost double, n double").filter("n > 0").toPandas()
    model.usual, model.spread, model.noise = np.zeros((3, len(model.languages)))
    for i, lang in enumerate(model.languages):
        own = held[held["lang"] == lang]
        own = own if len(own) >= 20 else held
        long = own[own["n"] >= own["n"].median()]
        model.usual[i] = own["cost"].median() if len(own) else np.log(model.alphabet)
        model.spread[i] = max(0.05, long["cost"].std() if len(long) > 1 else 0.05)
        model.noise[i] = np.sqrt((((own["cost"] - model.usual[i]) ** 2) * own["n"]).median()) * 1.5 + 1.0 if len(own) else 1.0
    return model


def identify_languages(docs: DataFrame, model: CharModels, rejection: float = 15.0) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1), cost in nats per character, and ``rejected``.

    ``und`` stands for a text that is null or has no letter; it counts as rejected. Any other text gets its best language, and
    is rejected if its cost exceeds that language's usual cost by over ``rejection`` times the usual spread, plus what chance adds
    in short texts. At the default, texts in two learned languages stay and strings of random letters go. Only the text is read.
    Models without a language give every text ``und`` and reject only those without letters.
    """
    texts = docs.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    if not model.languages:
        return texts.select("doc_id", F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cost"),
                            (~F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}")).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_detector(shared, rejection), f"doc_id {kind}, lang_pred string, score double, cost double, rejected boolean")
