"""Toxic documents, found by a support vector machine on a subsequence string kernel.

Two words are alike if they share subsequences of three characters, gaps allowed: each gap character costs a factor DECAY.
So ``idxiot`` still resembles ``idiot``. Marks inside a word are skipped, a word's ends count as characters, and long words
are compared in parts. The machine is trained on the words of labelled sentences, which have their document's label. Kernel values are
approximated from landmark words (Nyström). The trained sum over landmarks is then folded into one weight per subsequence,
so that scoring a text takes a table look-up per subsequence, whatever the number of landmarks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECAY = 0.5
SPAN = 5
PART = 16
BLOCK_CHARS = 1 << 20
CLEAN_WEIGHT = 3.0
ROUNDS = 4
SUSPICION = -0.2
# Characters get one of 64 codes: 0 for a word's ends, 1 for rare ones, then the commonest in the training sentences.
CODES = 64
END, RARE = 0, 1
# Distances of the second and third character from the first, and the weight of such a subsequence.
PATTERNS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN + 1) for a in range(1, b)]
# Marks inside a word are skipped, so that they hide nothing; letters, digits and blanks count.
_COUNTS = np.array([chr(c).isalnum() or c == 32 or 9 <= c <= 13 for c in range(0x3000)] + [True])
SENTENCE = r"[^.!?\n]{1,200}"


def _characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters, digits and blanks of the texts as code points, with blanks around every text, and where each starts."""
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n" * SPAN).encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.cumsum([0, *[len(t) + 1 for t in texts]])
    kept = _COUNTS[np.minimum(codes, len(_COUNTS) - 1)]
    return codes[kept], (np.cumsum(kept) - kept)[at]


@dataclass
class Words:
    """Words of texts: their first character and the one after their last, in parts of at most PART characters."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, characters: np.ndarray, alphabet: np.ndarray) -> Words:
        blank = (characters == 32) | ((characters >= 9) & (characters <= 13))
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        parts = np.maximum(1, -(-(ends - starts - PART) // (PART // 2)) + 1)
        if len(parts) and parts.max() > 1:
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + nth * (PART // 2)
            ends = np.minimum(np.repeat(ends, parts), starts + PART)
        place = np.minimum(np.searchsorted(alphabet, characters), len(alphabet) - 1)
        codes = np.where(alphabet[place] == characters, place + 2, RARE)
        codes[blank] = END
        return cls(codes.astype(np.int32), starts, ends)

    def subsequences(self):
        """For every pattern: the words' numbers, the subsequences' codes and their weight."""
        length = self.ends - self.starts + 2
        word = np.repeat(np.arange(len(length)), length)
        at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - self.starts + 1, length)
        last = self.ends[word]
        for a, b, weight in PATTERNS:
            fits = at + b <= last
            i = at[fits]
            yield word[fits], (self.codes[i] * CODES + self.codes[i + a]) * CODES + self.codes[i + b], weight

    def scales(self) -> np.ndarray:
        """The length of every word's vector of weighted subsequences, if none occurs twice."""
        length = self.ends - self.starts + 2
        return np.sqrt(sum(np.maximum(length - b, 0) * weight ** 2 for _, b, weight in PATTERNS)).clip(1e-9)


def _kernel_rows(words: Words, known: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Every word's scaled kernel values with the landmarks, whose weighted subsequences (``known``) are the columns of ``table``."""
    out = np.zeros((len(words.starts), table.shape[1]), np.float32)
    for start in range(0, len(out), 512):
        part = Words(words.codes, words.starts[start:start + 512], words.ends[start:start + 512])
        cells, weights = [], []
        for word, code, weight in part.subsequences():
            row = np.minimum(np.searchsorted(known, code), len(known) - 1)
            cells.append((word * len(known) + row)[known[row] == code])
            weights.append(np.full(len(cells[-1]), weight))
        own = np.bincount(np.concatenate(cells), np.concatenate(weights), len(part.starts) * len(known))
        out[start:start + 512] = own.reshape(-1, len(known)).astype(np.float32) @ table
    return out / words.scales()[:, None].astype(np.float32)


def _support_vector_machine(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, penalty: float) -> np.ndarray:
    """Weights, the last one for the constant, of the least squared hinge loss, by Newton's method in the primal.

    Every row is an example of both classes, with the weights ``toxic`` and ``clean``.
    """
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    ridge = np.full(x.shape[1], penalty * (toxic.sum() + clean.sum()))
    ridge[-1] *= 1e-3
    w, before = np.zeros(x.shape[1]), None
    for _ in range(15):
        margin = x @ w.astype(x.dtype)
        up, down = toxic * (margin < 1), clean * (margin > -1)
        if before is not None and (up + down == before).all():
            break
        before = up + down
        rows = np.flatnonzero(before)
        part = x[rows]
        w = np.linalg.solve((part.T @ (part * before[rows, None].astype(x.dtype))).astype(np.float64) + np.diag(ridge), part.T @ (up - down)[rows])
    return w


@dataclass
class ToxicityModel:
    """One weight per subsequence, and how a text's strongest word translates to a probability."""

    alphabet: np.ndarray
    weights: np.ndarray
    constant: float
    slope: float = 4.0
    offset: float = 0.0

    def strongest(self, texts: list[str | None]) -> np.ndarray:
        """The margin of every text's most toxic word; -1 or the constant, if that is lower, for texts without words."""
        characters, at = _characters(texts)
        words = Words.of(characters, self.alphabet)
        codes, sums = words.codes, np.zeros(len(words.starts))
        for b in range(2, SPAN + 1):
            of_start = np.zeros(max(len(codes) - b, 0) + 1)
            for a in range(1, b):
                of_start[1:] += self.weights[(codes[:-b] * CODES + codes[a:len(codes) - b + a]) * CODES + codes[b:]]
            total = np.cumsum(of_start) * DECAY ** (b - 2)
            first = words.starts - 1
            sums += total[np.maximum(words.ends - b + 1, first)] - total[first]
        margins = sums / words.scales() + self.constant
        out = np.full(len(texts), -np.inf)
        np.maximum.at(out, np.searchsorted(at, words.starts, "right") - 1, margins)
        return np.where(np.isneginf(out), min(self.constant, -1.0), out)


def fit_words(text: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: int = 240, penalty: float = 1e-5) -> ToxicityModel:
    """A model from words with their weights as examples of toxic and of clean sentences.

    Most words of a toxic sentence are harmless. So after each training, only those that the machine finds suspicious remain
    examples of toxic ones, and it is trained again.
    """
    characters, at = _characters(text)
    seen, n = np.unique(characters, return_counts=True)
    letters = (seen > 32) & (seen != 10)
    alphabet = np.sort(seen[letters][np.argsort(-n[letters], kind="stable")[:CODES - 2]])
    words = Words.of(characters, alphabet)
    of = np.searchsorted(at, words.starts, "right") - 1
    toxic, clean = toxic[of], clean[of]
    # Three quarters of the landmarks are the words most typical of toxic sentences, the others the commonest clean ones.
    chosen = np.union1d(np.argsort(clean - toxic, kind="stable")[:landmarks * 3 // 4], np.argsort(-clean, kind="stable")[:landmarks // 4])
    marks = Words(words.codes, words.starts[chosen], words.ends[chosen])
    parts = list(marks.subsequences())
    known = np.unique(np.concatenate([code for _, code, _ in parts]))
    table = np.zeros((len(known), len(chosen)), np.float32)
    for word, code, weight in parts:
        np.add.at(table, (np.searchsorted(known, code), word), weight)
    table /= marks.scales().astype(np.float32)
    values, vectors = np.linalg.eigh(_kernel_rows(marks, known, table).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    root = vectors[:, solid] / np.sqrt(values[solid])
    x = _kernel_rows(words, known, table) @ root.astype(np.float32)
    suspicious = np.ones(len(x), bool)
    for _ in range(ROUNDS):
        w = _support_vector_machine(x, toxic * suspicious, clean, penalty)
        suspicious = x @ w[:-1] + w[-1] > SUSPICION
    weights = np.zeros(CODES ** 3, np.float32)
    weights[known] = table @ (root @ w[:-1])
    return ToxicityModel(alphabet, weights, float(w[-1]))


def _pieces(text: str | None) -> list[str | None]:
    """A text in pieces of at most BLOCK_CHARS characters, cut between words where there are blanks."""
    pieces, start = [], 0
    while text and len(text) - start > BLOCK_CHARS:
        stop = start + BLOCK_CHARS
        blank = max(text.rfind(c, start + 1, stop) for c in " \n\t")
        pieces.append(text[start:blank if blank > 0 else stop])
        start += len(pieces[-1])
    return [*pieces, text[start:] if start else text]


def _batch_margins(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """``strongest`` of any number of texts of any length, in blocks of bounded size."""
    out = np.full(len(texts), -np.inf)
    block: list[str | None] = []
    of: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        for piece in _pieces(text):
            if block and size + len(piece or "") > BLOCK_CHARS:
                np.maximum.at(out, of, model.strongest(block))
                block, of, size = [], [], 0
            block.append(piece)
            of.append(i)
            size += len(piece or "")
    if block:
        np.maximum.at(out, of, model.strongest(block))
    return out


def _logistic(margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt), with the labels drawn in slightly against overfitting."""
    x = np.column_stack([margin, np.ones(len(margin))])
    n = np.array([np.sum(~toxic), np.sum(toxic)])
    aim = np.where(toxic, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (weight * (aim - p)))
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents_per_label: int = 2000, vocabulary: int = 60_000) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1, others ignored).

    Learns from about ``documents_per_label`` whole documents of either label, drawn by a hash of doc_id: from the ``vocabulary``
    words that most of their sentences have. A quarter of the documents only calibrate the probabilities. Unless both labels
    occur, every text later gets the share of toxic labels as its score.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    nothing = ToxicityModel(np.array([65], np.uint32), np.zeros(CODES ** 3, np.float32), -1.0, 0.0, 30.0 if 1 in total else -30.0)
    if len(total) < 2:
        return nothing
    limit = F.when(F.col("toxic") == 1, documents_per_label / total[1]).otherwise(documents_per_label / total[0])
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < limit)
    # The chosen labels are few at any size, so that they go to the texts.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn(
        "calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0)
    sentence = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(SENTENCE), F.lit(0))).alias("sentence")
    sentences = texts.filter("not calibrates").select("toxic", sentence)
    word = F.explode(F.array_distinct(F.split("sentence", r"[\x20\x09-\x0D]+"))).alias("word")
    counts = (sentences.select("toxic", word).filter("word <> ''").groupBy("word")
              .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
              .orderBy((F.col("toxic") + F.col("clean")).desc(), F.xxhash64("word"), "word").limit(vocabulary).toPandas())
    counts["toxic"] = (counts["toxic"] - 1).clip(lower=0)  # that a word stands in a single toxic sentence says nothing
    if counts["toxic"].sum() == 0 or counts["clean"].sum() == 0:
        return nothing
    toxic, clean = (counts[c].to_numpy(np.float64) / counts[c].sum() for c in ("toxic", "clean"))
    model = fit_words(counts["word"].tolist(), toxic, clean * CLEAN_WEIGHT)
    held = texts.filter("calibrates").select("toxic", "doc_id", "text").mapInArrow(_measure(model, ["toxic"]), "toxic int, margin double").toPandas()
    found = held["toxic"].to_numpy() == 1
    if found.any() and not found.all():
        weight = np.where(found, total[1] / found.sum(), total[0] / (~found).sum())
        model.slope, model.offset = _logistic(held["margin"].to_numpy(), found, weight * len(held) / weight.sum())
    return model


def _measure(model: ToxicityModel, columns: list[str]):
    def measure(batches):
        for batch in batches:
            margins = _batch_margins(model, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | {"margin": pa.array(margins)})

    return measure


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 from ``threshold`` on) and the margin of its most toxic word.

    Only the text is read. Null, empty and blank texts have no toxic word and get a low score.
    """
    texts = docs.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    margins = texts.mapInArrow(_measure(model, ["doc_id"]), f"doc_id {kind}, margin double")
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("margin") * model.slope + model.offset))))
    return margins.withColumn("score", score).select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "margin")
