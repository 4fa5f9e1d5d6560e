"""Removing byte strings that already occurred earlier in the corpus, with a sparse suffix array.

A suffix per byte would be hundreds of times the corpus. Here every ``length``-byte window names one suffix, the one
inside it whose leading bytes have the smallest fingerprint, so equal windows name equal suffixes and a text keeps one
suffix in about 27 bytes. Suffixes are dealt into ranges by splitters sampled from the corpus, sorted in each range and
compared with their neighbours:

* a suffix whose whole surroundings repeat an earlier suffix's marks all of its windows as repeated;
* suffixes that share only their leading bytes lie near the edge of a repeat, and their windows are compared one by one.

Suffixes at a range's border that might have neighbours beyond it take the second way too.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.config import materialize
from staylake.llm.text import Spans, blocks, mix, signed

SAMPLED_TEXTS = 2000
_PLACE_BITS = np.uint64(31)
_PLACE = np.uint64((1 << 31) - 1)


def _suffixes(data: np.ndarray, offsets: np.ndarray, length: int, lead: int) -> tuple[np.ndarray, ...]:
    """Leading bytes' fingerprint, surroundings' fingerprint, first window, number of windows and row of every named suffix."""
    spans = Spans(data)
    hashes = spans.windows(lead)
    width = length - lead + 1
    if len(hashes) < width:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size < width:  # the minimum over `size` neighbours, doubled until it spans a window
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    inside = np.ones(len(least) + length, bool)
    for end in offsets[1:]:
        inside[max(0, end - length + 1):end] = False
    windows = np.flatnonzero(inside[:len(least)])
    named = (least[windows] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(named, prepend=-1))
    starts = windows[first]
    n = np.diff(np.append(first, len(windows)))
    return hashes[named[first]], spans.of(starts, starts + n - 1 + length), starts, n, np.searchsorted(offsets, starts, "right") - 1


def _namer(splitters: np.ndarray, length: int, lead: int):
    def name(batches):
        for rows, data, offsets in blocks(batches):
            leading, around, starts, n, row = _suffixes(data, offsets, length, lead)
            # Leading bytes so frequent that they are a splitter themselves are spread over all the ranges they touch.
            low, high = np.searchsorted(splitters, leading, "left"), np.searchsorted(splitters, leading, "right")
            spread = (mix(around + starts.astype(np.uint64)) % (high - low + 1).astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "range": pa.array((low + spread).astype(np.int32)), "leading": signed(leading), "around": signed(around),
                "doc_id": rows.column("doc_id").take(pa.array(row)), "start": pa.array((starts - offsets[row]).astype(np.int32)),
                "n": pa.array(n.astype(np.int32))})

    return name


def _compare_neighbours(splitters: np.ndarray):
    """From one sorted range, the suffixes that repeat an earlier one, and those whose windows must be compared one by one."""
    border = np.unique(splitters).view(np.int64)

    def compare(batches):
        last, waiting = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            leading, around = batch.column("leading").to_numpy(), batch.column("around").to_numpy()
            before = last or (~leading[0], around[0])
            new_leading = leading != np.concatenate([[before[0]], leading[:-1]])
            new = new_leading | (around != np.concatenate([[before[1]], around[:-1]]))
            last = leading[-1], around[-1]
            firsts = np.flatnonzero(new)
            partly = np.isin(leading, border) & new
            if len(firsts):
                partly[firsts] |= ~new_leading[firsts]
                partly[firsts[:-1]] |= ~new_leading[firsts[1:]]
                if waiting is not None and not new_leading[firsts[0]]:
                    yield waiting
                waiting = None
                if not partly[firsts[-1]]:
                    waiting = found(batch.slice(firsts[-1], 1), np.array([False]))
            chosen = np.flatnonzero(~new | partly)
            yield found(batch.take(pa.array(chosen)), ~new[chosen])

    def found(rows, repeated):
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("start"), rows.column("n"), pa.array(repeated)],
                                          ["doc_id", "start", "n", "repeated"])

    return compare


def _expand(starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """start, start+1, ... start+n-1 for every pair."""
    ends = np.cumsum(n)
    return np.repeat(starts - np.concatenate([[0], ends[:-1]]), n) + np.arange(ends[-1] if len(ends) else 0)


def _stretches(rows: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, absolute start and length of every listed stretch of a block."""
    lists = rows.column("stretches")
    counts = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten()
    row = np.repeat(np.arange(rows.num_rows), counts)
    return row, offsets[row] + flat.field("start").to_numpy(), flat.field("n").to_numpy()


def _window_rows(length: int):
    """Windows of the listed stretches. What repeats within a block is settled here and dealt out evenly."""
    def windows(batches):
        for rows, data, offsets in blocks(batches):
            row, starts, n = _stretches(rows, offsets)
            at, row = _expand(starts, n), np.repeat(row, n)
            keys = Spans(data).of(at, at + length)
            doc_rank = np.argsort(np.argsort(rows.column("doc_id").to_numpy(zero_copy_only=False), kind="stable"))
            order = np.lexsort((at, doc_rank[row], keys))
            repeated = np.zeros(len(at), bool)
            repeated[order[1:]] = keys[order[1:]] == keys[order[:-1]]
            keys = np.where(repeated, mix(keys + at.astype(np.uint64)), keys)
            yield pa.RecordBatch.from_pydict({
                "window": signed(keys), "doc_id": rows.column("doc_id").take(pa.array(row)),
                "start": pa.array((at - offsets[row]).astype(np.int32)), "repeated": pa.array(repeated)})

    return windows


def _repeated_windows(batches):
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("window").to_numpy()
        same = keys == np.concatenate([[~keys[0] if last is None else last], keys[:-1]])
        last = keys[-1]
        rows = batch.filter(pa.array(same | batch.column("repeated").to_numpy(zero_copy_only=False)))
        yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "start": rows.column("start"),
                                          "n": pa.array(np.ones(rows.num_rows, np.int32))})


def _cutter(length: int):
    def cut(batches):
        for rows, data, offsets in blocks(batches):
            row, starts, n = _stretches(rows, offsets)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + n - 1 + length, -1)
            removed = np.cumsum(change[:-1]) > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            heads = offsets[:-1][offsets[:-1] < len(data)]
            begins[heads] = removed[heads]
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(total(removed).astype(np.int64)),
                "n_spans": pa.array(total(begins).astype(np.int64)), "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                "kept_bytes": pa.array(kept, pa.binary())})

    return cut


def remove_repeated_bytes(docs: DataFrame, length: int = 100, lead: int = 48) -> DataFrame:
    """One row per document with the bytes left after every ``length``-byte string that also starts earlier is removed.

    Earlier means in a document with a smaller doc_id, or further to the front of the same one. Strings are judged on the input and lie
    within one text; a null text is empty. ``kept_bytes`` may end inside a character. Strings are told apart by 64-bit fingerprints.
    ``lead``, below ``length``, sets how many leading bytes name a suffix. ``doc_id`` must be unique and not null; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    spark, kind = docs.sparkSession, dict(texts.dtypes)["doc_id"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = f"range int, leading long, around long, doc_id {kind}, start int, n int"

    share = SAMPLED_TEXTS / max(1, texts.count())
    sampled = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    leading = np.sort(sampled.mapInArrow(_namer(np.zeros(0, np.uint64), length, lead), columns).select("leading").toPandas()["leading"].to_numpy(np.int64).view(np.uint64))
    splitters = leading[np.arange(1, ranges) * len(leading) // ranges] if len(leading) else leading

    suffixes = (texts.mapInArrow(_namer(splitters, length, lead), columns).repartitionById(ranges, "range")
                .sortWithinPartitions("leading", "around", "doc_id", "start"))
    stretch = f"doc_id {kind}, start int, n int"
    found = materialize(suffixes.mapInArrow(_compare_neighbours(splitters), stretch + ", repeated boolean"))

    def with_text(stretches: DataFrame, how: str) -> DataFrame:
        listed = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("stretches"))
        return texts.join(listed, "doc_id", how)

    windows = with_text(found.filter("not repeated"), "inner").mapInArrow(_window_rows(length), f"window long, doc_id {kind}, start int, repeated boolean")
    single = materialize(windows.repartition("window").sortWithinPartitions("window", "doc_id", "start").mapInArrow(_repeated_windows, stretch))
    repeated = found.filter("repeated").select("doc_id", "start", "n").unionByName(single)
    return with_text(repeated, "left").withColumn("stretches", F.coalesce("stretches", F.array())).mapInArrow(
        _cutter(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")
