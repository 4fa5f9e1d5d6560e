"""Removing blocks of lines that a document shares with an earlier one, by pairwise alignment.

Lines are compared by fingerprint. Every run of adjacent lines that is just long enough to count has a first holder, and a
document is aligned with the first holders of its runs. The alignment starts as a patience diff: lines that both documents have
exactly once are matched in the longest run of common order, and every match grows over equal neighbours. If lines known to the
earlier document are left, its runs are looked up in the later one, which finds blocks that are repeated or stand in another order.
The later document loses the blocks found.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.config import materialize
from staylake.llm.near_dedup import similar_pairs
from staylake.llm.text import Spans, signed



def patience_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int, int]]:
    """Aligned blocks (start in ``earlier``, start in ``later``, lines) in order, without overlap."""
    once = Counter(earlier), Counter(later)
    place = {line: i for i, line in enumerate(earlier) if once[0][line] == 1}
    anchors = [(place[line], j) for j, line in enumerate(later) if once[1][line] == 1 and line in place]
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for at, (i, _) in enumerate(anchors):
        pile = bisect_left(tails, i)
        before.append(ends[pile - 1] if pile else -1)
        if pile == len(tails):
            tails.append(i)
            ends.append(at)
        else:
            tails[pile], ends[pile] = i, at
    chain, at = [], ends[-1] if ends else -1
    while at >= 0:
        chain.append(anchors[at])
        at = before[at]
    blocks: list[tuple[int, int, int]] = []
    done_i = done_j = 0
    for i, j in reversed(chain):
        if i < done_i or j < done_j:
            continue
        a, b = i, j
        while a > done_i and b > done_j and earlier[a - 1] == later[b - 1]:
            a, b = a - 1, b - 1
        while i < len(earlier) and j < len(later) and earlier[i] == later[j]:
            i, j = i + 1, j + 1
        done_i, done_j = i, j
        blocks.append((a, b, i - a))
    return blocks


def shortest_runs(lines: np.ndarray, chars: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and fingerprint of the shortest runs of at least ``min_chars`` characters from and up to every line of each row.

    Together they cover every longer run. Rows are the parts of ``lines`` between ``offsets``.
    """
    before = np.concatenate([[0], np.cumsum(chars)])
    at, n_lines = np.arange(len(lines)), np.diff(offsets)
    ends = np.searchsorted(before, before[:-1] + max(min_chars, 1))
    starts = np.searchsorted(before, before[1:] - max(min_chars, 1), "right") - 1
    onward, back = ends <= np.repeat(offsets[1:], n_lines), starts >= np.repeat(offsets[:-1], n_lines)
    starts, ends = np.concatenate([at[onward], starts[back]]), np.concatenate([ends[onward], at[back] + 1])
    return starts, ends, Spans(lines.view(np.uint64)).of(starts, ends)


def shared_lines(earlier: np.ndarray, earlier_chars: np.ndarray, later: np.ndarray, chars: np.ndarray, min_chars: int) -> list[int]:
    """The lines of ``later`` in blocks of at least ``min_chars`` characters that ``earlier`` has too, wherever and however often."""
    gone = np.zeros(len(later), bool)
    for _, start, n in patience_blocks(earlier.tolist(), later.tolist()):
        gone[start:start + n] = chars[start:start + n].sum() >= min_chars
    if np.isin(later[~gone], earlier).any():
        known = shortest_runs(earlier, earlier_chars, np.array([0, len(earlier)]), min_chars)[2]
        starts, ends, runs = shortest_runs(later, chars, np.array([0, len(later)]), min_chars)
        found = np.isin(runs, known)
        change = np.bincount(starts[found], minlength=len(later) + 1) - np.bincount(ends[found], minlength=len(later) + 1)
        gone |= np.cumsum(change)[:-1] > 0
    return np.flatnonzero(gone).tolist()


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of an array column without nulls, and the rows' offsets among them."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(), offsets - offsets[0]


def _runs(min_chars: int):
    def find(batches):
        for batch in batches:
            (lines, offsets), (chars, _) = _lists(batch.column("lines")), _lists(batch.column("chars"))
            starts, _, runs = shortest_runs(lines, chars, offsets, min_chars)
            of_row = np.searchsorted(offsets, starts, "right") - 1
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(of_row)), "run": signed(runs)})

    return find


def _aligner(min_chars: int):
    def align(batches):
        for batch in batches:
            columns = [_lists(batch.column(c)) for c in ("earlier_lines", "earlier_chars", "lines", "chars")]
            removed = [shared_lines(*(values[at[i]:at[i + 1]] for values, at in columns), min_chars) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "earlier": batch.column("earlier"),
                                              "removed": pa.array(removed, pa.list_(pa.int32()))})

    return align


def _without_lines(batches):
    for batch in batches:
        texts, counts = [], []
        for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
            lines = (text or "").split("\n")
            gone = set(removed or ())
            texts.append(text if not gone else "\n".join(line for i, line in enumerate(lines) if i not in gone))
            counts.append((len(lines), len(gone)))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                                          "n_lines": pa.array([n for n, _ in counts], pa.int64()),
                                          "n_removed_lines": pa.array([n for _, n in counts], pa.int64())})


def remove_shared_blocks(docs: DataFrame, min_chars: int = 80, keep_versions: bool = False) -> DataFrame:
    """One row per document: its text without the blocks of at least ``min_chars`` characters that an earlier one has, and line counts.

    Of two documents the one with the larger doc_id is the later one. ``keep_versions`` leaves a document whole if
    ``near_duplicates`` links it with an earlier one that loses nothing itself, so that one of the two goes as a whole later. A null text stays null and counts as one
    empty line, as does an empty text; a copy may lose all of its lines. ``doc_id`` must be unique and not null; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    by_doc = materialize(texts.select("doc_id", F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
                                      F.transform(lines, lambda x: F.length(x)).alias("chars")))
    runs = by_doc.mapInArrow(_runs(min_chars), f"doc_id {kind}, run long")
    holders = runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")).filter("earlier < last")
    pairs = runs.join(holders, "run").filter("earlier < doc_id").select("doc_id", "earlier").distinct()
    aligned = materialize(
        pairs.join(by_doc.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("earlier_lines"), F.col("chars").alias("earlier_chars")), "earlier")
        .join(by_doc, "doc_id").select("doc_id", "earlier", "earlier_lines", "earlier_chars", "lines", "chars")
        .mapInArrow(_aligner(min_chars), f"doc_id {kind}, earlier {kind}, removed array<int>").filter(F.size("removed") > 0))
    removed = aligned.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))
    if keep_versions:
        from_whole = aligned.join(aligned.select(F.col("doc_id").alias("earlier")).distinct(), "earlier", "left_anti")
        versions = similar_pairs(texts, from_whole.select(F.col("earlier").alias("a"), F.col("doc_id").alias("b")))
        removed = removed.join(versions.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_anti")
    # The same join at every size, so that disk use grows in proportion.
    return texts.join(removed.hint("merge"), "doc_id", "left").mapInArrow(
        _without_lines, f"doc_id {kind}, text string, n_lines long, n_removed_lines long")
