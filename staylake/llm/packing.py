"""Packing tokenized documents into as few fixed-length training sequences as possible.

Lengths are bounded by the sequence length, so the whole packing is planned on a histogram with one count per length:

1. Linear grouping: long pieces, sorted by length, fall into groups of equal count, and each length is rounded up to
   its group's longest.
2. With so few sizes, good fillings are searched by exact subset sums and each is used as often as its sizes last.
3. Actual documents take the places of their group, which frees the room that rounding up had taken.
4. Short pieces go into the sequence where they leave the least room.

The plan says for each length which of its pieces, by rank, go where; the pieces look that up in parallel.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.config import materialize
from staylake.llm.ranks import rank_within

END_ID = 0
SMALL_SHARE = 16
GROUPS = 4096
CACHED_WORDS = 600_000
# The byte-pair vocabulary's split pattern, which belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# That pattern always splits before a space, unless more white space or the end follows it.
_UNSAFE_SPACE = re.compile(r" (?:\s|$)")


class _Ids:
    """Token ids of texts as little-endian 32-bit bytes. The pieces between spaces are encoded once and kept."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self.n_bytes = np.zeros(max(table.values()) + 1, np.int64)
        self.n_bytes[list(table.values())] = [len(token) for token in table]
        self.kept: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encodes new pieces in one go, each behind a space, and cuts the ids at the pieces' ends."""
        if len(self.kept) > CACHED_WORDS:
            self.kept.clear()
        new = [p for p in pieces if p not in self.kept]
        joined = "".join([" " + p for p in new])
        ids = np.array(self.encode(joined), "<u4")
        ends = np.cumsum([len(p.encode()) + 1 for p in new])
        cuts = [0, *(4 * np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 4).tolist()]
        raw = ids.tobytes()
        self.kept.update(zip(new, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))

    def of(self, texts: list[str]) -> list[bytes]:
        split = [None if _UNSAFE_SPACE.search(text) else text.split(" ") for text in texts]
        found: set[str] = set()
        for parts in split:
            found.update(parts[1:] if parts else ())
        self.learn(found)
        get = self.kept.__getitem__
        return [self.plain(text) if parts is None else self.plain(parts[0]) + b"".join(map(get, parts[1:]))
                for text, parts in zip(texts, split)]


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> _Ids:
    """One encoder per Python worker, so that its kept pieces serve all tasks of the worker."""
    return _Ids(ranks)


def _piece_cutter(ranks: bytes, capacity: int):
    def cut(batches):
        ids = _encoder(ranks)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                out: list[tuple] = []
                for doc_id, encoded in zip(rows.column("doc_id").to_pylist(), ids.of([t or "" for t in rows.column("text").to_pylist()])):
                    encoded += end
                    n = len(encoded) // 4
                    first = (n - 1) % capacity + 1
                    bounds = [0, *range(first, n + 1, capacity)]
                    out += [(doc_id, i, a, b - a, zlib.crc32(encoded[4 * a:4 * b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [rows.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return cut


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32: every document's ids with an end id, cut only if longer than ``capacity``."""
    texts = docs.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(_piece_cutter(ranks, capacity),
                            f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _best_filling(sizes: list[int], left: dict[int, int], room: int) -> dict[int, int]:
    """Sizes (ascending) and how often to use each, so that their sum is the largest that fits into ``room``."""
    reach, layers = 1, []
    keep = (1 << (room + 1)) - 1
    for size in sizes:
        layers.append(reach)
        if size > room:
            continue
        step = reach
        for _ in range(min(left[size], room // size)):
            step = (step << size) & keep
            if not step | reach != reach:
                break
            reach |= step
    total, chosen = reach.bit_length() - 1, {}
    for size, below in zip(reversed(sizes), reversed(layers)):
        uses = 0
        while total >= size and uses < left[size] and not (below >> total) & 1:
            total -= size
            uses += 1
        if uses:
            chosen[size] = uses
    return chosen


def _largest_filling(sizes: list[int], left: dict[int, int], room: int) -> dict[int, int]:
    """The largest size that fits, as often as it fits, then the next: keeps the small sizes for later sequences."""
    chosen = {}
    for size in reversed(sizes):
        uses = min(left[size], room // size)
        if uses:
            chosen[size] = uses
            room -= uses * size
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> tuple[np.ndarray, int]:
    """Where the pieces of each length go, and the number of sequences: the better of two ways to fill.

    Filling every sequence to the brim suits lengths of all kinds; taking the largest size first wins where
    small lengths are scarce.
    """
    return min((_plan(histogram, capacity, groups, fill) for fill in (_largest_filling, _best_filling)), key=lambda p: p[1])


def _plan(histogram: dict[int, int], capacity: int, groups: int, fill) -> tuple[np.ndarray, int]:
    """The plan's entries and the number of sequences.

    Rows are (length, first rank, copies per sequence, first sequence, offset): from that rank on, pieces of the length fill
    consecutive sequences from that offset, so many in each.
    """
    entries: list[tuple[int, int, int, int, int]] = []
    used: dict[int, int] = defaultdict(int)
    n_sequences = 0
    large = sorted((length for length in histogram if length > capacity // SMALL_SHARE), reverse=True)
    per_group = max(1, -(-sum(histogram[x] for x in large) // groups))

    # Groups of equal count, each named by its longest length, with the lengths it holds in descending runs.
    runs: dict[int, list[list[int]]] = {}
    room_in_group, name = 0, 0
    for length in large:
        count = histogram[length]
        while count:
            if not room_in_group:
                room_in_group = per_group
                name = length if length not in runs else name
            take = min(count, room_in_group)
            runs.setdefault(name, []).append([length, take])
            count -= take
            room_in_group -= take
    left = {size: sum(n for _, n in held) for size, held in runs.items()}
    open_rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, sequences)

    while left:
        sizes = sorted(left)
        biggest = sizes[-1]
        left[biggest] -= 1
        filling = fill(sizes, left, capacity - biggest)
        left[biggest] += 1
        filling[biggest] = filling.get(biggest, 0) + 1
        times = min(left[size] // uses for size, uses in filling.items())
        slots = [size for size in sorted(filling, reverse=True) for _ in range(filling[size])]
        for size, uses in filling.items():
            left[size] -= uses * times
            if not left[size]:
                del left[size]
        while times:  # stretches of sequences whose places all hold one actual length each
            held, taken = [], defaultdict(int)
            for size in slots:
                run = next(r for r in runs[size] if r[1] > taken[id(r)])
                taken[id(run)] += 1
                held.append(run)
            stretch = min([times, *(run[1] // taken[id(run)] for run in held)])
            offset = 0
            for run in held:
                entries.append((run[0], used[run[0]], 1, n_sequences, offset))
                used[run[0]] += stretch
                run[1] -= stretch
                offset += run[0]
            for size in set(slots):
                runs[size] = [r for r in runs[size] if r[1]]
            open_rooms[capacity - offset].append((n_sequences, stretch))
            n_sequences += stretch
            times -= stretch

    for length in sorted((x for x in histogram if x <= capacity // SMALL_SHARE), reverse=True):
        count, room = histogram[length], length
        while count:
            while room < capacity and not open_rooms.get(room):
                room += 1
            if not open_rooms.get(room):
                need = -(-count // (capacity // length))
                open_rooms[capacity].append((n_sequences, need))
                n_sequences += need
            first, n = open_rooms[room].pop()
            each = min(room // length, count)
            filled = min(n, count // each)
            entries.append((length, used[length], each, first, capacity - room))
            used[length] += each * filled
            count -= each * filled
            open_rooms[room - each * length].append((first, filled))
            if n > filled:
                open_rooms[room].append((first + filled, n - filled))
            room = length
    table = np.array(sorted(entries), np.int64).reshape(-1, 5)
    return table, n_sequences


_RANKS = 1 << 48


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of (doc_id, piece, length); every piece is placed.

    Lengths lie between 1 and ``capacity``. Only their histogram reaches the driver. Pieces of one length are numbered
    in slices, so a length that a third of all pieces have is spread over tasks.
    """
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan, _ = packing_plan(histogram, capacity)
    keys = plan[:, 0] * _RANKS + plan[:, 1]
    columns = pieces.columns
    ranked = rank_within(pieces, ["length"], ["doc_id", "piece"])

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            row = np.searchsorted(keys, length * _RANKS + rank, "right") - 1
            _, first_rank, each, first, offset = plan[row].T
            nth = rank - first_rank
            arrays = [batch.column(c) for c in columns] + [pa.array(first + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{n}` {k}" for n, k in pieces.dtypes)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of every document: its ids' place in the training sequences.

    A null or empty text is its end id alone. Documents longer than ``capacity`` are cut into full pieces, the first of which
    may be shorter. ``ranks_file`` (a line per token: base64 bytes, id) is read on the driver and sent along. Other columns of ``docs`` are ignored.
    """
    with open(ranks_file, "rb") as file:
        pieces = materialize(token_pieces(docs, file.read(), capacity))
    return pack_sequences(pieces, capacity)
