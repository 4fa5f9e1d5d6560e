"""Exact duplicates found through recipes of content-defined chunks.

A text is cut where a rolling fingerprint of its last bytes hits a fixed pattern, so equal texts are cut alike.
Only texts whose every chunk also occurs elsewhere can have a copy; for those the chunks' bytes are compared once,
each distinct chunk gets a verified identifier, and texts are equal when their ordered identifier lists are equal.
Long texts therefore never travel to be compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.config import materialize
from staylake.llm.text import Spans, blocks, signed

ROLLING_BYTES = 32
MIN_CHUNK = 512
MAX_CHUNK = 16384
CHUNK_BITS = 11


def _cuts(candidates: np.ndarray, start: int, end: int) -> list[int]:
    """Chunk ends of the text in [start, end): pattern hits at least MIN_CHUNK and at most MAX_CHUNK apart."""
    cuts, last = [], start
    for at in [*candidates.tolist(), end]:
        while at - last > MAX_CHUNK:
            last += MAX_CHUNK
            cuts.append(last)
        if at - last >= MIN_CHUNK and at < end:
            last = at
            cuts.append(at)
    return cuts + [end] if last < end or start == end else cuts


def _chunker(with_content: bool, hash_bits: int):
    mask = np.uint64((1 << CHUNK_BITS) - 1)
    keep = np.uint64((1 << hash_bits) - 1)

    def chunk(batches):
        for rows, data, offsets in blocks(batches):
            spans = Spans(data)
            hits = np.flatnonzero((spans.windows(ROLLING_BYTES) & mask) == 0) + ROLLING_BYTES
            first = np.searchsorted(hits, offsets[:-1] + ROLLING_BYTES)
            last = np.searchsorted(hits, offsets[1:])
            ends = [_cuts(hits[a:b], int(s), int(e)) for a, b, s, e in zip(first, last, offsets[:-1], offsets[1:])]
            of_row = np.repeat(np.arange(len(ends)), [len(x) for x in ends])
            stops = np.array([x for row in ends for x in row], np.int64)
            heads = np.concatenate([[0], stops[:-1]]).astype(np.int64)
            is_first = np.concatenate([[True], of_row[1:] != of_row[:-1]])
            heads[is_first] = offsets[:-1]
            seq = np.arange(len(stops)) - np.flatnonzero(is_first)[of_row]
            out = {"doc_id": rows.column("doc_id").take(pa.array(of_row)), "seq": pa.array(seq.astype(np.int32)),
                   "chunk": signed(spans.of(heads, stops) & keep), "length": pa.array((stops - heads).astype(np.int32))}
            if with_content:
                raw = data.tobytes()
                out["content"] = pa.array([raw[a:b] for a, b in zip(heads.tolist(), stops.tolist())], pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    return chunk


def exact_duplicates(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """One row per document: which document of its group of equal texts stays (the largest doc_id).

    Texts are equal when identical; null counts as empty, and empty texts equal each other. ``hash_bits`` shortens
    the chunk fingerprints, which costs time but never changes the result, as bytes decide. ``doc_id`` must be
    unique and not null; other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    columns = f"doc_id {kind}, seq int, chunk long, length int"
    recipes = materialize(texts.mapInArrow(_chunker(False, hash_bits), columns))
    shared = recipes.groupBy("chunk", "length").agg(F.count(F.lit(1)).alias("uses"))
    candidates = (recipes.join(shared, ["chunk", "length"]).groupBy("doc_id")
                  .agg(F.min("uses").alias("uses")).filter("uses > 1").select("doc_id"))
    chunks = texts.join(candidates, "doc_id", "left_semi").mapInArrow(_chunker(True, hash_bits), columns + ", content binary")

    # Where all chunks of one fingerprint and length have the same bytes, the fingerprint identifies them; else a digest does.
    classes = (chunks.groupBy("chunk", "length").agg(F.min("content").alias("least"), F.max("content").alias("most"))
               .select("chunk", "length", (F.col("least") == F.col("most")).alias("same")))
    verified = (chunks.select("doc_id", "seq", "chunk", "length", F.sha2("content", 256).alias("digest"))
                .join(classes, ["chunk", "length"])
                .select("doc_id", F.struct("seq", "chunk", "length", F.when(~F.col("same"), F.col("digest")).alias("digest")).alias("part")))
    lists = materialize(verified.groupBy("doc_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        "doc_id", F.transform("parts", lambda p: F.concat_ws(":", p["chunk"], p["length"], p["digest"])).alias("recipe")))
    groups = lists.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    members = lists.join(groups, "recipe").select("doc_id", "keep_id", "group_size")

    digests = texts.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return digests.join(members, "doc_id", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"), "text_sha256")
