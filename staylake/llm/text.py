"""Text helpers shared by the corpus operators: words as Spark columns, and word or
byte-window fingerprints as numpy arrays inside Arrow tasks.

A word is a maximal run of characters other than space and the control characters
tab to carriage return. Those separators are single bytes in UTF-8 that never occur
inside another character, so words can be cut on bytes as well as on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 4096

_BASE = 0x9E3779B97F4A7C15
_SYMBOL = np.random.default_rng(20240229).integers(1, 2**62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def words(text: Column) -> Column:
    """The words of a text as an array of strings; empty for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts Arrow batches into row blocks of a few MB of text.

    Yields each block with its texts as one byte array and the offsets of every row's
    bytes in it. A text longer than a block is a block of its own; null counts as empty.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        _, ends, raw = text.buffers()
        offsets = np.frombuffer(ends, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(text):
            stop = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), start + BLOCK_ROWS, len(text))
            yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                   offsets[start:stop + 1] - offsets[start])
            start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, BLOCK_BYTES + 1024), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = kept
    return kept[:n]


class Spans:
    """Fingerprints of any spans of an array of bytes or 64-bit fingerprints, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_SYMBOL[data] if data.dtype == np.uint8 else data) * _power(_BASE, len(data)), out=self.sums[1:])
        self.back = _power(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, width: int) -> np.ndarray:
        """The fingerprint of every ``width``-byte window, by start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.back[:n])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    out = data.copy()
    out[(data - np.uint8(65)) < 26] += np.uint8(32)
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of every row's words among them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = (data != 32) & ((data - np.uint8(9)) >= 5)
    first = np.ones(len(data), bool)
    first[1:] = ~inside[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:]
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(inside & first)
    return starts, np.flatnonzero(inside & last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit fingerprint of every word with A-Z lower-cased, and the rows' offsets among them."""
    starts, ends, rows = word_spans(data, offsets)
    return Spans(lower_ascii(data)).of(starts, ends), rows


def signed(values: np.ndarray) -> pa.Array:
    """64-bit fingerprints as a Spark long column."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
