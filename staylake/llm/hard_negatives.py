"""Hard negatives for training embedding models: rows of another label that score almost as high as an anchor's best matches.

Scores are inner products of fixed-point vectors, so they are exact whole numbers. Anchors go to the tasks in blocks of bounded
size, and every task compares the anchors with its own rows. It doesn't score all of them: vectors are cut in segments, of which
the mean and the deviation are stored. For a segment of m components, the inner product lies within m * (product of the deviations)
of m * (product of the means). These bounds are taken for long segments first and then, for the pairs still open, for shorter ones.
Only pairs that could still enter an anchor's best rows are scored in full. Each task returns its own best rows, which Spark merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.config import materialize

SCALE = 256
ANCHORS_AT_ONCE = 2_000
ROWS_AT_ONCE = 1_024
PAIRS_AT_ONCE = 65_536
SEGMENTS = (4, 16)
POSITIVE = "anchor_id long, positive_id long, positive_score long"
NEGATIVE = f"{POSITIVE}, negative_id long, negative_score long"


def usable_rows(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the rows that have a label and a vector of finite numbers."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)


def fixed_point(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows of whole numbers, floor(SCALE * x), with zeros up to ``width`` components."""
    offsets = column.offsets.to_numpy()
    length = np.diff(offsets)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(length), width))
    row = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], length)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


class Summaries:
    """Means and deviations of the vectors' segments, long segments first. Scaled so that plain inner products give the bounds."""

    def __init__(self, vectors: np.ndarray):
        self.levels = []
        for parts in SEGMENTS:
            size = -(-vectors.shape[1] // parts) or 1
            padded = np.zeros((len(vectors), size * parts))
            padded[:, :vectors.shape[1]] = vectors
            cut = padded.reshape(len(vectors), parts, size)
            self.levels.append((cut.mean(axis=2) * np.sqrt(size), cut.std(axis=2) * np.sqrt(size)))


def open_pairs(anchors: Summaries, rows: Summaries, low: np.ndarray, high: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The allowed pairs (anchor, row) whose score may lie from ``low`` to ``high`` of the anchor, by ever shorter segments."""
    (mean_a, spread_a), (mean_r, spread_r) = anchors.levels[0], rows.levels[0]
    middle, reach = mean_a @ mean_r.T, spread_a @ spread_r.T
    reach += 1e-9 * np.abs(middle) + 1e-3  # what rounding may add
    a, r = np.nonzero(allowed & (middle + reach >= low[:, None]) & (middle - reach <= high[:, None]))
    for (mean_a, spread_a), (mean_r, spread_r) in zip(anchors.levels[1:], rows.levels[1:]):
        keep = []
        for i in range(0, len(a), PAIRS_AT_ONCE):
            x, y = a[i:i + PAIRS_AT_ONCE], r[i:i + PAIRS_AT_ONCE]
            middle = np.einsum("ij,ij->i", mean_a[x], mean_r[y])
            reach = np.einsum("ij,ij->i", spread_a[x], spread_r[y]) + 1e-9 * np.abs(middle) + 1e-3
            keep.append((middle + reach >= low[x]) & (middle - reach <= high[x]))
        kept = np.concatenate(keep) if keep else np.zeros(0, bool)
        a, r = a[kept], r[kept]
    return a, r


def scores(anchors: np.ndarray, rows: np.ndarray, a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Exact scores of pairs: sums of whole numbers far below 2**53."""
    parts = [np.einsum("ij,ij->i", anchors[a[i:i + PAIRS_AT_ONCE]], rows[r[i:i + PAIRS_AT_ONCE]]) for i in range(0, len(a), PAIRS_AT_ONCE)]
    return np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)


class Best:
    """The ``k`` best (score, vec_id) found so far for every slot."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.slot, self.score, self.vec_id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(slots, -np.inf)

    def add(self, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, vec_id = np.concatenate([self.slot, slot]), np.concatenate([self.score, score]), np.concatenate([self.vec_id, vec_id])
        order = np.lexsort((vec_id, -score, slot))
        slot, score, vec_id = slot[order], score[order], vec_id[order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        place = np.arange(len(slot)) - np.repeat(first, np.diff(np.append(first, len(slot))))
        self.least[slot[place == self.k - 1]] = score[place == self.k - 1]
        kept = place < self.k
        self.slot, self.score, self.vec_id = slot[kept], score[kept], vec_id[kept]


def _blocks(batches: Iterator[pa.RecordBatch], width: int):
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            vectors = fixed_point(part.column("embedding"), width)
            yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors, Summaries(vectors)


def _best_positives(shared, k: int):
    def search(batches):
        ids, labels, anchors = shared.value
        summaries, best = Summaries(anchors), Best(len(ids), k)
        for vec_id, label, rows, of_rows in _blocks(batches, anchors.shape[1]):
            a, r = open_pairs(summaries, of_rows, best.least, np.full(len(ids), np.inf), (labels[:, None] == label) & (ids[:, None] != vec_id))
            best.add(a, scores(anchors, rows, a, r), vec_id[r])
        yield pa.RecordBatch.from_pydict({"anchor_id": ids[best.slot], "positive_id": best.vec_id, "positive_score": best.score})

    return search


def _best_negatives(shared, k: int, percent: int):
    def search(batches):
        ids, labels, anchors, of, positive_id, positive = shared.value
        summaries, best = Summaries(anchors), Best(len(of), k)
        first = np.searchsorted(of, np.arange(len(ids) + 1))
        has = np.diff(first) > 0
        high = np.full(len(ids), -np.inf)
        high[has] = np.maximum.reduceat(positive, first[:-1][has])
        for vec_id, label, rows, of_rows in _blocks(batches, anchors.shape[1]):
            low = np.full(len(ids), np.inf)
            # A row helps a positive if it reaches the share asked for and beats the worst of a full list.
            low[has] = np.minimum.reduceat(np.maximum(positive * (percent / 100), best.least), first[:-1][has])
            a, r = open_pairs(summaries, of_rows, low, high, labels[:, None] != label)
            score = scores(anchors, rows, a, r)
            n = first[a + 1] - first[a]
            slot = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first[a], n)
            score, r = np.repeat(score, n), np.repeat(r, n)
            fits = (percent * positive[slot] <= 100 * score) & (score <= positive[slot]) & (score >= best.least[slot])
            best.add(slot[fits], score[fits], vec_id[r[fits]])
        yield pa.RecordBatch.from_pydict({"anchor_id": ids[of[best.slot]], "positive_id": positive_id[best.slot], "positive_score": positive[best.slot],
                                          "negative_id": best.vec_id, "negative_score": best.score})

    return search


def _top(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """The best ``negatives`` of another label for each anchor and each of its best ``positives`` of the same label.

    ``vectors`` has vec_id (unique), label and embedding; ``is_anchor`` is a condition on vec_id. A negative scores at most as high as
    the positive and at least ``percent`` of that. Higher scores come first, ties by smaller vec_id. Rows without a label or with a null,
    infinite or missing component take no part; a vector shorter than others counts as filled up with zeros. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; anchors without such rows are absent.

    The work is anchors times rows, less what the bounds save. ANCHORS_AT_ONCE anchors are in memory at a time.
    """
    rows = usable_rows(vectors)
    spark = rows.sparkSession
    anchors = rows.filter(is_anchor)
    size = anchors.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    rounds = -(-size // ANCHORS_AT_ONCE)
    found = []
    for i in range(rounds):
        table = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == i).orderBy("vec_id").toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        points = fixed_point(table["embedding"].combine_chunks(), width)
        shared = spark.sparkContext.broadcast((ids, labels, points))
        best = _top(rows.mapInArrow(_best_positives(shared, positives), POSITIVE), ["anchor_id"], "positive_score", "positive_id", positives).orderBy(
            "anchor_id", "rank").toPandas()
        of = np.searchsorted(ids, best["anchor_id"].to_numpy(np.int64))
        shared = spark.sparkContext.broadcast((ids, labels, points, of, best["positive_id"].to_numpy(np.int64), best["positive_score"].to_numpy(np.int64)))
        part = _top(rows.mapInArrow(_best_negatives(shared, negatives, percent), NEGATIVE), ["anchor_id", "positive_id", "positive_score"],
                    "negative_score", "negative_id", negatives)
        found.append(part if rounds == 1 else materialize(part))
    out = found[0] if found else spark.createDataFrame([], f"{NEGATIVE}, rank int")
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
