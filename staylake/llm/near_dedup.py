"""Near duplicates by b-bit MinHash.

Every text's set of word shingles is reduced to minima of 160 hash functions. Groups of five minima are band keys:
texts that share a key are candidates. Of each minimum four low bits are kept, packed into ten longs; counting equal
groups of bits estimates a pair's similarity, corrected for bits that agree by chance, and rules out most candidates.
The rest are confirmed on their full sets.

Texts with equal sets are handled as one. Inside a band no pairs are listed: each text is compared with the band's most
connected text, and only those that stay outside its component are then compared with the other members. There every
text is described by its difference from the band's head, which gives a pair's exact similarity without the full sets.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.config import materialize, release
from staylake.llm.text import blocks, mix, signed, word_hashes
from staylake.operators.graph import connected_components

HASHES, BAND_ROWS, KEPT_BITS = 160, 5, 4
BANDS = HASHES // BAND_ROWS
# Texts that are compared with many others get a finer signature: one bit each of more minima.
FINE_HASHES, FINE_BITS = 1024, 1
# Standard deviations by which an estimate may fall short of the limit.
MARGIN = 5
# Longest difference from a band's head that is compared as a list; pairs with a longer one are decided on full sets.
LISTED_DIFFERENCE = 1024

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**62, FINE_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, FINE_HASHES, dtype=np.uint64)
_HASH_BITS = np.uint64(52)
_HASH_MASK = np.uint64((1 << 52) - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row, as 52-bit fingerprints sorted by row, and the rows' offsets among them.

    Rows with fewer words than ``width`` have one shingle, the whole sequence; rows without words have none.
    """
    hashes, rows = word_hashes(data, offsets)
    joined = mix(hashes + np.uint64(width))
    n_words = np.diff(rows)
    of_row = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    for step in range(1, width):
        joined[:-step] = mix(joined[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]) if len(hashes) > step else joined[:-step]
    left_in_row = np.repeat(rows[1:], n_words) - np.arange(len(hashes))
    whole = left_in_row >= width
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    for row in short:  # hashed apart, since a window would reach into the next row
        value = np.uint64(n_words[row])
        for h in hashes[rows[row]:rows[row + 1]]:
            value = mix(np.array([value ^ h]))[0]
        joined[rows[row]] = value
        whole[rows[row]] = True
    keys = np.unique((of_row[whole] << _HASH_BITS) | (joined[whole] & _HASH_MASK))
    return keys & _HASH_MASK, np.searchsorted(keys, np.arange(len(n_words) + 1, dtype=np.uint64) << _HASH_BITS)


def _signatures(width: int, hashes: int = HASHES, kept_bits: int = KEPT_BITS):
    def sign(batches):
        for rows, data, offsets in blocks(batches):
            shingles, starts = shingle_sets(data, offsets, width)
            sizes = np.diff(starts)
            used = np.flatnonzero(sizes)
            minima = np.zeros((hashes, len(used)), np.uint64)
            mixed, sums = mix(shingles), np.zeros((2, len(sizes)), np.uint64)
            if len(used):
                heads = starts[:-1][used]
                for k in range(hashes):
                    minima[k] = np.minimum.reduceat(mixed * _FACTORS[k] + _SHIFTS[k], heads) >> np.uint64(32)
                sums[0, used] = np.add.reduceat(mixed, heads)
                sums[1, used] = np.bitwise_xor.reduceat(mix(mixed + np.uint64(1)), heads)
            bands = np.zeros((BANDS, len(used)), np.uint64)
            for k in range(HASHES):
                bands[k // BAND_ROWS] = mix(bands[k // BAND_ROWS] * np.uint64(31) + minima[k] + np.uint64(k))
            per_long = 64 // kept_bits
            packed = np.zeros((hashes // per_long, len(used)), np.uint64)
            for k in range(hashes):
                packed[k // per_long] |= (minima[k] & np.uint64((1 << kept_bits) - 1)) << np.uint64(kept_bits * (k % per_long))
            lists = lambda table: pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(np.where(sizes > 0, len(table), 0))]).astype(np.int32), signed(table.T.reshape(-1)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_shingles": pa.array(sizes.astype(np.int64)),
                "sum": signed(sums[0]), "xor": signed(sums[1]), "bits": lists(packed), "bands": lists(bands)})

    return sign


def _may_reach(a: Column, b: Column, percent: int, hashes: int = HASHES, kept_bits: int = KEPT_BITS) -> Column:
    """Whether two packed signatures allow a similarity of ``percent`` %.

    The similarity is estimated from the share of equal minima, less the share whose kept bits agree by chance. It is
    written out long by long, so that Spark compiles it.
    """
    lowest = F.lit(sum(1 << at for at in range(0, 64, kept_bits)) if kept_bits > 1 else -1)  # the first bit of each minimum

    def unequal(at: int) -> Column:
        z = F.get(a, F.lit(at)).bitwiseXOR(F.get(b, F.lit(at)))
        for step in (s for s in (1, 2) if s < kept_bits):
            z = z.bitwiseOR(F.shiftrightunsigned(z, step))
        return F.bit_count(z.bitwiseAND(lowest))

    differ = reduce(add, map(unequal, range(hashes * kept_bits // 64)))
    chance = 1 / 2**kept_bits
    equal = percent / 100 * (1 - chance) + chance
    return differ <= hashes * (1 - equal) + MARGIN * (hashes * equal * (1 - equal)) ** 0.5


def _both_sets(rows: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """The shingles of a_text and of b_text, each with its row's number in the high bits."""
    sides = []
    for name in ("a_text", "b_text"):
        keys = [np.zeros(0, np.uint64)]
        at = 0
        for part, data, offsets in blocks([rows], name):
            shingles, starts = shingle_sets(data, offsets, width)
            row = np.repeat(np.arange(at, at + part.num_rows, dtype=np.uint64), np.diff(starts))
            keys.append((row << _HASH_BITS) | shingles)
            at += part.num_rows
        sides.append(np.concatenate(keys))
    return sides


def _per_row(keys: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=rows)


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield batch.slice(start, 256)


def _confirm(width: int, percent: int):
    def confirm(batches):
        for rows in _slices(batches):
            a, b = _both_sets(rows, width)
            n = rows.num_rows
            shared = _per_row(np.intersect1d(a, b, assume_unique=True), n)
            similar = 100 * shared >= percent * (_per_row(a, n) + _per_row(b, n) - shared)
            yield rows.select(["a", "b"]).filter(pa.array(similar & (shared > 0)))

    return confirm


def _differences(width: int):
    """For pairs (a, b): the size of a's set, and the shingles that only one of the two has (null if they are many)."""
    def differ(batches):
        for rows in _slices(batches):
            a, b = _both_sets(rows, width)
            n = rows.num_rows
            either = np.setxor1d(a, b, assume_unique=True)
            sizes = _per_row(either, n)
            listed = sizes <= LISTED_DIFFERENCE
            offsets = np.concatenate([[0], np.cumsum(np.where(listed, sizes, 0))]).astype(np.int32)
            kept = either[np.repeat(listed, sizes)] & _HASH_MASK
            lists = pa.ListArray.from_arrays(offsets, signed(kept), mask=pa.array(~listed))
            yield pa.RecordBatch.from_pydict({"a": rows.column("a"), "b": rows.column("b"),
                                              "size": pa.array(_per_row(a, n).astype(np.int64)), "difference": lists})

    return differ


def _similar_by_difference(percent: int) -> Column:
    """Whether x and y are similar enough, by their sizes and their differences from one third set.

    What only one of x and y has is what only one of the two differences has. Unlisted differences leave the pair open.
    """
    apart = F.size("x_difference") + F.size("y_difference") - 2 * F.size(F.array_intersect("x_difference", "y_difference"))
    both = F.col("x_size") + F.col("y_size")
    unlisted = F.col("x_difference").isNull() | F.col("y_difference").isNull()
    return unlisted | (100 * (both - apart) >= percent * (both + apart))


def _with_texts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    of = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_text", "b_text")


def similar_pairs(texts: DataFrame, pairs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The pairs (a, b) of doc_ids that ``near_duplicates`` links: those whose full shingle sets are similar enough."""
    kind = dict(texts.dtypes)["doc_id"]
    return _with_texts(texts, pairs).mapInArrow(_confirm(width, percent), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: the component of near duplicates it belongs to, and whether it is the one kept.

    Two documents are linked when their sets of ``width``-word shingles share at least ``percent`` % of their union;
    components follow links transitively and are named by their smallest doc_id. A text without words is linked with nothing.
    A pair exactly at the limit is missed with a probability of about 3 in a million. ``doc_id`` must be unique and
    not null; other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    signature = f"doc_id {kind}, n_shingles long, sum long, xor long, bits array<long>, bands array<long>"
    signed_docs = materialize(texts.mapInArrow(_signatures(width), signature))
    same_set = ["n_shingles", "sum", "xor"]
    sets = materialize(signed_docs.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id")))
    firsts = signed_docs.join(sets.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    bits = firsts.select(F.col("doc_id").alias("id"), "bits")

    members = firsts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    crowded = materialize(members.join(shared, "band"))
    # Edited copies of one text resemble that text more than each other, and it meets the others in more bands than they do.
    standing = crowded.groupBy("id").agg(F.sum("n").alias("met"))
    heads = crowded.select("band", "id").join(standing, "id").groupBy("band").agg(F.min(F.struct(-F.col("met"), "id")).alias("first"))
    banded = materialize(crowded.select("band", "id").join(heads.select("band", F.col("first.id").alias("head")), "band"))
    release(crowded)

    def with_bits(pairs: DataFrame) -> DataFrame:
        return (pairs.join(bits.select(F.col("id").alias("a"), F.col("bits").alias("a_bits")), "a")
                .join(bits.select(F.col("id").alias("b"), F.col("bits").alias("b_bits")), "b")
                .filter(_may_reach(F.col("a_bits"), F.col("b_bits"), percent)).select("a", "b"))

    to_heads = with_bits(banded.filter("id != head").select(F.least("head", "id").alias("a"), F.greatest("head", "id").alias("b")).distinct())
    links = materialize(similar_pairs(texts, to_heads, width, percent))
    parts = connected_components(links, "a", "b").withColumnRenamed("node", "id")

    # Members outside their band head's component may still resemble another member, in whatever component.
    placed = (banded.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
              .join(parts.select(F.col("id").alias("head"), F.col("component").alias("head_component")), "head", "left")
              .withColumn("head_component", F.coalesce("head_component", "head")))
    placed = materialize(placed.select("band", "id", "head", "component", (F.col("component") != F.col("head_component")).alias("outside")))
    unsettled = materialize(placed.join(placed.filter("outside").select("band").distinct(), "band", "left_semi"))
    fine = materialize(texts.join(unsettled.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                       .mapInArrow(_signatures(width, FINE_HASHES, FINE_BITS), signature).select(F.col("doc_id").alias("id"), "bits", "bands"))
    to_head = unsettled.filter("id != head").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    differences = materialize(_with_texts(texts, to_head).mapInArrow(_differences(width), f"a {kind}, b {kind}, size long, difference array<long>"))
    unsettled = unsettled.join(fine, "id").join(differences.withColumnsRenamed({"a": "id", "b": "head"}), ["id", "head"])
    outside = unsettled.filter("outside").select(
        "band", F.col("id").alias("x"), F.col("component").alias("x_component"),
        F.col("bits").alias("x_bits"), F.col("bands").alias("x_bands"),
        F.col("size").alias("x_size"), F.col("difference").alias("x_difference"))
    others = unsettled.select(
        "band", F.col("id").alias("y"), F.col("component").alias("y_component"), "outside",
        F.col("bits").alias("y_bits"), F.col("bands").alias("y_bands"),
        F.col("size").alias("y_size"), F.col("difference").alias("y_difference"))
    open_pairs = outside.join(
        others, (outside["band"] == others["band"]) & (F.col("x_component") != F.col("y_component"))
        & (~F.col("outside") | (F.col("x") < F.col("y")))
        & _may_reach(F.col("x_bits"), F.col("y_bits"), percent, FINE_HASHES, FINE_BITS)
        & _similar_by_difference(percent)
        & (F.array_intersect("x_bands", "y_bands")[0] == outside["band"]))  # a pair counts in its first common band only
    late = open_pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    more = materialize(similar_pairs(texts, late, width, percent))
    release(banded, placed)
    # Components that late links join are merged as nodes of a graph of their own.
    of = lambda side: parts.select(F.col("id").alias(side), F.col("component").alias(f"{side}_component"))
    between = more.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b"))
    merged = connected_components(between, "a", "b").select(F.col("node").alias("part"), F.col("component").alias("whole"))
    components = (sets.select("id").join(parts, "id", "left").select("id", F.coalesce("component", "id").alias("part"))
                  .join(merged, "part", "left").select("id", F.coalesce("whole", "part").alias("component")))

    named = sets.join(components, "id").select(*same_set, F.col("component").alias("component_id"))
    return signed_docs.select("doc_id", *same_set).join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
