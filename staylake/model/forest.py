"""Random regression forests that are grown below the top by many tasks at once.

Deep trees have far more nodes than a cluster can merge histograms for. So only nodes with more training rows than one task
should hold are split from histograms that Spark sums over the whole table. The rows of each smaller node are then sent to one
task, which grows everything below it (Panda et al., PLANET, 2009).

Rows with equal codes take the same way through every tree. So each tree's sample holds them as one row with a count and a price
sum, and they are scored once per task.

Numeric inputs are compared with at most ``max_bins - 1`` thresholds, one-hot inputs of a category are tried level by level, and
every input is tried at every split. Prices are held as whole numbers, so sums, and with them the trees, do not depend on the
order of the rows.

A grown tree is put together by a task, too. The driver gets one forest at a time and only passes it on as a broadcast, so that it never
holds all trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.config import materialize, release

# A row holds the nodes of one tree, or of a part of it.
NODE_COLUMNS = "tree int, node array<long>, input array<int>, start array<int>, width array<int>, value array<double>, gain array<double>"
# A row holds a whole tree as in ``Nodes``, with its root first, and how much each place of the encoded vector matters in it.
TREE_COLUMNS = ("tree int, depth int, left array<int>, input array<smallint>, start array<int>, width array<int>, value array<double>, "
                "importance array<double>")
_TREE_TYPES = {"left": pa.int32(), "input": pa.int16(), "start": pa.int32(), "width": pa.int32(), "value": pa.float64(), "importance": pa.float64()}
# Chances that a row is drawn at most 0, 1, 2, ... times into a tree's bootstrap sample.
_DRAWN = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))
_THRESHOLD_ROWS = 100_000
_BLOCK_ROWS = 100_000
# Distinct inputs whose predictions a scoring task remembers.
_KNOWN_PREDICTIONS = 500_000
# Held while a grown forest passes through the driver, as several may be grown side by side.
_PASSING = Lock()


@dataclass
class Inputs:
    """How the encoded vector becomes one small code per input: the thresholds of each number, then the levels of each category."""
    thresholds: list
    levels: list

    @property
    def sizes(self) -> list[int]:
        return [len(t) + 1 for t in self.thresholds] + [n + 1 for n in self.levels]

    @property
    def dtype(self):
        return np.uint8 if max(self.sizes) <= 256 else np.uint16

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """A row per input. A category's code is 0 if no level is set."""
        found = [np.searchsorted(t, vectors[:, i]) for i, t in enumerate(self.thresholds)]
        at = len(self.thresholds)
        for n in self.levels:
            found.append(vectors[:, at:at + n] @ np.arange(1, n + 1))
            at += n
        return np.array(found).astype(self.dtype)

    @property
    def places(self) -> int:
        """The length of the encoded vector."""
        return len(self.thresholds) + sum(self.levels)

    def slots(self, inputs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The places in the encoded vector that splits look at."""
        first = np.cumsum([len(self.thresholds), *self.levels])[:-1]
        base = np.concatenate([np.arange(len(self.thresholds)), first - 1]).astype(np.int64)
        return base[inputs] + np.where(inputs >= len(self.thresholds), starts, 0)


@dataclass
class Nodes:
    """Trees as arrays. A row at node i moves to ``left[i]``, or one further if its code lies in ``start .. start + width - 1``; leaves lead to themselves."""
    roots: np.ndarray
    left: np.ndarray
    input: np.ndarray
    start: np.ndarray
    width: np.ndarray
    value: np.ndarray
    depth: int

    def leaves(self, codes: np.ndarray, root: int) -> np.ndarray:
        n = codes.shape[1]
        at, rows, flat = np.full(n, root, np.int64), np.arange(n), np.ascontiguousarray(codes).ravel()
        for _ in range(self.depth):
            code = flat.take(self.input.take(at) * np.int64(n) + rows)
            at = self.left.take(at) + (code - self.start.take(at) < self.width.take(at))
        return at

    def total(self, codes: np.ndarray) -> np.ndarray:
        """Every row's predictions summed over the trees."""
        total = np.zeros(codes.shape[1])
        for root in self.roots:
            total += self.value[self.leaves(codes, root)]
        return total


def _linked(table: dict[str, np.ndarray], trees: int, dtype) -> tuple[Nodes, np.ndarray]:
    """Links nodes in which the children of node i are 2 i and 2 i + 1, and the root is 1; also returns the order they are put in."""
    order = np.lexsort((table["node"], table["tree"]))
    column = {c: table[c][order] for c in ("tree", "node", "input", "start", "width")}
    tree, node = column["tree"], column["node"]
    left, ends = np.arange(len(order), dtype=np.int32), np.searchsorted(tree, np.arange(trees + 1))
    for a, b in zip(ends[:-1], ends[1:]):
        inner = a + np.flatnonzero(column["width"][a:b])
        left[inner] = a + np.searchsorted(node[a:b], 2 * node[inner])
    value = table["value"][order] if "value" in table else np.zeros(len(order))
    return Nodes(ends[:-1], left, column["input"].astype(np.int16), column["start"].astype(dtype), column["width"].astype(dtype),
                 value, int(node.max()).bit_length() - 1), order


@dataclass
class Rules:
    """When a node may be split. Counts are of drawn rows, so a row drawn twice counts twice."""
    max_depth: int = 15
    min_to_split: int = 5
    min_per_child: int = 2
    # Rows with equal codes count as one here.
    rows_per_task: int = 150_000


def _splits(histograms, inputs: Inputs, rules: Rules) -> dict[str, np.ndarray]:
    """The best split of every node from each input's drawn rows and price sums per code; a width of 0 marks leaves."""
    best = None
    for i, (count, total) in enumerate(histograms):
        if best is None:
            n, s = count.sum(1), total.sum(1)
            best = {"gain": np.zeros(len(n)), "input": np.zeros(len(n), np.int64), "start": np.zeros(len(n), np.int64),
                    "width": np.zeros(len(n), np.int64), "right": np.zeros(len(n)), "count": n, "total": s}
        if count.shape[1] < 2:
            continue
        is_level = i >= len(inputs.thresholds)
        right_n, right_s = (h[:, 1:] if is_level else h[:, :0:-1].cumsum(1)[:, ::-1] for h in (count, total))
        left_n, left_s = n[:, None] - right_n, s[:, None] - right_s
        allowed = np.minimum(left_n, right_n) >= rules.min_per_child
        gain = np.where(allowed, left_s ** 2 / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1) - (s * s / n)[:, None], 0.0)
        at = gain.argmax(1)
        gain, right = (np.take_along_axis(x, at[:, None], 1)[:, 0] for x in (gain, right_n))
        better = (gain > best["gain"]) & (gain > 1e-12 * s * s / n) & (n >= rules.min_to_split)
        width = np.ones(len(at), np.int64) if is_level else count.shape[1] - 1 - at
        for name, value in (("gain", gain), ("input", np.full(len(at), i)), ("start", at + 1), ("width", width), ("right", right)):
            best[name] = np.where(better, value, best[name])
    return best


def _children(node: np.ndarray) -> np.ndarray:
    return np.stack([2 * node, 2 * node + 1], 1).ravel()


def _subtree(codes: np.ndarray, counts: np.ndarray, totals: np.ndarray, root: int, inputs: Inputs, rules: Rules) -> dict[str, np.ndarray]:
    """Everything below and including one node, a level at a time."""
    levels, node, at = [], np.array([root]), np.zeros(len(counts), np.int64)
    counts, totals = counts.astype(np.float64), totals.astype(np.float64)
    while len(node):
        m, last = len(node), int(node[0]).bit_length() > rules.max_depth
        summed = lambda place, size: tuple(np.bincount(place, w, m * size).reshape(m, size) for w in (counts, totals))
        found = _splits([summed(at, 1)] if last else (summed(at * size + c, size) for c, size in zip(codes, inputs.sizes)), inputs, rules)
        levels.append({"node": node, **found})
        split = found["width"] > 0
        moving = np.flatnonzero(split[at])
        codes, counts, totals, at = codes[:, moving], counts[moving], totals[moving], at[moving]
        code = codes[found["input"][at], np.arange(len(at))].astype(np.int64) - found["start"][at]
        at = 2 * (np.cumsum(split) - 1)[at] + ((code >= 0) & (code < found["width"][at]))
        node = _children(node[split])
    return {c: np.concatenate([x[c] for x in levels]) for c in levels[0]}


def _draws(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row is drawn into a tree's bootstrap sample; it depends on the row's id, the seed and the tree alone."""
    x = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((seed * 1_000_003 + tree + 1) * 0xD1342543DE82EF95 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    chance, drawn = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53, np.zeros(len(ids), np.uint8)
    for bound in _DRAWN:
        drawn += chance >= bound
    return drawn


def _samples(batches, inputs: Inputs, trees: int, seed: int):
    """Each stored block as drawn into each tree: distinct codes, how many of their rows were drawn, and the sum of their prices."""
    for batch in batches:
        for block in zip(*(batch.column(c) for c in ("ids", "prices", "starts", "codes"))):
            ids, prices, starts, codes = (np.frombuffer(x.as_buffer(), t) for x, t in zip(block, (np.int64, np.int32, np.int64, inputs.dtype)))
            codes = codes.reshape(-1, len(starts))
            for tree in range(trees):
                drawn = _draws(ids, seed, tree).astype(np.int64)
                counts, totals = np.add.reduceat(drawn, starts), np.add.reduceat(drawn * prices, starts)
                found = np.flatnonzero(counts)
                yield tree, codes[:, found], counts[found], totals[found]


@dataclass
class TrainingRows:
    """Training rows as stored blocks of codes and whole-number prices, for any number of forests. Equal codes lie together."""
    blocks: DataFrame
    inputs: Inputs
    rows: int
    distinct: int
    unit: float
    mean: float

    def release(self) -> None:
        release(self.blocks)


def store_rows(encoded: DataFrame, features: str, label: str, numbers: int, levels: list[int], max_bins: int) -> TrainingRows:
    """Codes the encoded rows once. Rows are told apart by their position, so the same layout gives the same forests."""
    rows = encoded.select(F.monotonically_increasing_id().alias("id"), vector_to_array(features).alias("x"), F.col(label).alias("y"))
    n, most, mean = rows.agg(F.count("y"), F.max(F.abs("y")), F.avg("y")).first()
    if not n:
        raise ValueError("a forest needs training rows")
    # Thresholds lie between neighbouring values, or at even ranks if there are too many of those.
    seen = rows.select(F.xxhash64("id").alias("h"), F.slice("x", 1, numbers).alias("x")).orderBy("h").limit(_THRESHOLD_ROWS).toArrow()
    seen = seen.column("x").combine_chunks().flatten().to_numpy().reshape(-1, numbers)
    thresholds = []
    for values in seen.T:
        known = np.unique(values)
        if len(known) > max_bins:
            known = np.unique(np.quantile(values, np.linspace(0, 1, max_bins), method="nearest"))
        thresholds.append((known[:-1] + known[1:]) / 2)
    inputs = Inputs(thresholds, levels)
    # Sums of whole prices stay below 2**53 and so are exact.
    unit = (most or 1.0) / 2.0 ** min(30, 50 - int(n).bit_length())

    width = len(inputs.sizes) * np.dtype(inputs.dtype).itemsize

    def code(batches):
        for batch in filter(len, batches):
            codes = inputs.codes(batch.column("x").flatten().to_numpy().reshape(len(batch), -1))
            ends = np.arange(0, (len(batch) + 1) * width, width, dtype=np.int32)
            joined = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(codes.T.tobytes())])
            prices = np.rint(batch.column("y").to_numpy() / unit).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"code": joined, "id": batch.column("id"), "price": pa.array(prices)})

    def block(parts):
        ids, prices, codes = (np.concatenate(x) for x in zip(*parts))
        starts = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]).any(1)))
        return pa.RecordBatch.from_pydict({
            "ids": [ids.tobytes()], "prices": [prices.tobytes()], "starts": [starts.tobytes()], "codes": [codes[starts].T.tobytes()], "distinct": [len(starts)]})

    def blocks(batches):
        parts, held = [], 0
        for batch in filter(len, batches):
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), inputs.dtype).reshape(len(batch), -1)
            parts.append((batch.column("id").to_numpy(), batch.column("price").to_numpy(), codes))
            held += len(batch)
            if held >= _BLOCK_ROWS:
                yield block(parts)
                parts, held = [], 0
        if parts:
            yield block(parts)

    tasks = max(-(-n // _BLOCK_ROWS), min(encoded.sparkSession.sparkContext.defaultParallelism, -(-n // 5_000)))
    coded = rows.mapInArrow(code, "code binary, id long, price int").repartition(tasks, "code").sortWithinPartitions("code")
    stored = materialize(coded.mapInArrow(blocks, "ids binary, prices binary, starts binary, codes binary, distinct long"))
    return TrainingRows(stored, inputs, n, stored.agg(F.sum("distinct")).first()[0], unit, mean)


def _split_large_nodes(data: TrainingRows, trees: int, seed: int, rules: Rules) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Splits nodes by histograms of the whole table until each has few enough rows for a task; returns the nodes and which of them still have to grow."""
    inputs, sizes = data.inputs, data.inputs.sizes
    offsets, slots = np.cumsum([0, *sizes[:-1]]), sum(sizes)
    top = {c: np.zeros(trees, np.int64) for c in ("input", "start", "width")} | {c: np.zeros(trees) for c in ("gain", "total")}
    top |= {"tree": np.arange(trees), "node": np.ones(trees, np.int64), "count": np.full(trees, float(data.rows)), "distinct": np.full(trees, data.distinct)}
    growing = np.ones(trees, bool)
    while len(large := np.flatnonzero(growing & (top["distinct"] > rules.rows_per_task) & (top["node"] < 2 ** rules.max_depth))):
        large = large[np.argsort(top["tree"][large], kind="stable")]
        ends = slots * np.searchsorted(top["tree"][large], np.arange(trees + 1))
        nodes, order = _linked(top, trees, inputs.dtype)
        place = np.full(len(order), -1)
        place[large] = np.arange(len(large))
        place = place[order]

        def histograms(batches):
            count, total, distinct = np.zeros((3, len(large) * slots))
            for tree, codes, counts, totals in _samples(batches, inputs, trees, seed):
                at = place[nodes.leaves(codes, nodes.roots[tree])]
                rows = np.flatnonzero(at >= 0)
                a, b = ends[tree], ends[tree + 1]
                first, n, s = at[rows] * slots - a, counts[rows].astype(np.float64), totals[rows].astype(np.float64)
                for c, offset in zip(codes, offsets):
                    slot = first + offset + c[rows]
                    count[a:b] += np.bincount(slot, n, b - a)
                    total[a:b] += np.bincount(slot, s, b - a)
                    distinct[a:b] += np.bincount(slot, minlength=b - a)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({"slot": pa.array(used), "n": pa.array(count[used]), "total": pa.array(total[used]), "distinct": pa.array(distinct[used])})

        sums = data.blocks.mapInArrow(histograms, "slot long, n double, total double, distinct double").groupBy("slot").agg(
            *[F.sum(c).alias(c) for c in ("n", "total", "distinct")]).toArrow()
        count, total, distinct = np.zeros((3, len(large) * slots))
        for into, c in ((count, "n"), (total, "total"), (distinct, "distinct")):
            into[sums.column("slot").to_numpy()] = sums.column(c).to_numpy()
        parts = [[h.reshape(-1, slots)[:, a:a + size] for h in (count, total)] for a, size in zip(offsets, sizes)]
        found = _splits(parts, inputs, rules)
        for c in ("input", "start", "width", "gain", "count", "total"):
            top[c][large] = found[c]
        growing[large] = False
        split = found["width"] > 0
        new = {c: np.zeros(2 * split.sum(), v.dtype) for c, v in top.items()}
        new["tree"], new["node"] = np.repeat(top["tree"][large][split], 2), _children(top["node"][large][split])
        new["count"] = np.stack([found["count"] - found["right"], found["right"]], 1)[split].ravel()
        # Rows with different codes that each child gets; the codes to the right are a run of slots.
        upto, at = np.append(0, distinct.cumsum()), np.arange(len(large)) * slots + offsets[found["input"]]
        right = upto[at + found["start"] + found["width"]] - upto[at + found["start"]]
        whole = upto[at + np.array(sizes)[found["input"]]] - upto[at]
        new["distinct"] = np.stack([whole - right, right], 1)[split].ravel().astype(np.int64)
        top = {c: np.concatenate([v, new[c]]) for c, v in top.items()}
        growing = np.concatenate([growing, np.ones(len(new["node"]), bool)])
    return top, growing


def grow_forest(data: TrainingRows, trees: int, seed: int, rules: Rules) -> Forest:
    """Grows the trees, each on its own bootstrap sample of the rows."""
    inputs, unit = data.inputs, data.unit
    top, growing = _split_large_nodes(data, trees, seed, rules)
    nodes, order = _linked(top, trees, inputs.dtype)
    ids, open_ = top["node"][order], growing[order]

    def deal(batches):
        for tree, codes, counts, totals in _samples(batches, inputs, trees, seed):
            at = nodes.leaves(codes, nodes.roots[tree])
            by_node = np.argsort(at, kind="stable")
            parts = [rows for rows in np.split(by_node, np.flatnonzero(np.diff(at[by_node])) + 1) if len(rows) and open_[at[rows[0]]]]
            if parts:
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([tree] * len(parts), pa.int32()), "node": [int(ids[at[rows[0]]]) for rows in parts],
                    "codes": [codes[:, rows].tobytes() for rows in parts], "counts": [counts[rows].astype(np.int32).tobytes() for rows in parts],
                    "totals": [totals[rows].tobytes() for rows in parts]})

    def grow(table: pa.Table) -> pa.Table:
        counts, totals = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("counts", np.int32), ("totals", np.int64)))
        codes = np.concatenate([np.frombuffer(c, inputs.dtype).reshape(len(inputs.sizes), -1) for c in table.column("codes").to_pylist()], 1)
        found = _subtree(codes, counts, totals, table.column("node")[0].as_py(), inputs, rules)
        tree = np.full(len(found["node"]), table.column("tree")[0].as_py())
        return folded(_node_table({"tree": tree, **found}, unit))

    dealt = data.blocks.mapInArrow(deal, "tree int, node long, codes binary, counts binary, totals binary")
    tasks = min(int(growing.sum()), 4 * data.blocks.sparkSession.sparkContext.defaultParallelism)
    parts = dealt.repartition(max(1, tasks), "tree", "node").groupBy("tree", "node").applyInArrow(grow, NODE_COLUMNS)
    if not growing.all():
        parts = parts.unionByName(parts.sparkSession.createDataFrame(folded(_node_table({c: v[~growing] for c, v in top.items()}, unit))))
    stored = materialize(whole_trees(parts, inputs))
    with _PASSING:
        grown = stored.toArrow()
        # A tree may draw none of a few rows.
        bare = {"left": [0], "input": [0], "start": [0], "width": [0], "value": [data.mean], "importance": np.zeros(inputs.places)}
        empty = [_tree_row(tree, 0, bare) for tree in np.setdiff1d(np.arange(trees), grown.column("tree").to_numpy())]
        forest = Forest(parts.sparkSession, pa.concat_tables([grown, *empty]), inputs, seed)
    release(stored)
    return forest


def _tree_row(tree: int, depth: int, lists: dict) -> pa.Table:
    return pa.table({"tree": pa.array([tree], pa.int32()), "depth": pa.array([depth], pa.int32()),
                     **{c: pa.array([np.asarray(lists[c])], pa.list_(t)) for c, t in _TREE_TYPES.items()}})


def whole_trees(parts: DataFrame, inputs: Inputs) -> DataFrame:
    """One row per tree, put together by tasks from rows that hold parts of trees. Rows that hold whole trees already are returned as they are."""
    def link(table: pa.Table) -> pa.Table:
        table = unfolded(table)
        column = {c: table.column(c).to_numpy() for c in table.column_names}
        nodes, order = _linked({**column, "tree": np.zeros(len(table), np.int64)}, 1, inputs.dtype)
        inner, gain = nodes.width > 0, column["gain"][order]
        # Shares of what the tree's splits lower the squared error by.
        importance = np.bincount(inputs.slots(nodes.input[inner], nodes.start[inner]), gain[inner] / gain[inner].sum(), inputs.places)
        lists = {c: getattr(nodes, c) for c in ("left", "input", "start", "width", "value")}
        return _tree_row(column["tree"][0], nodes.depth, {**lists, "importance": importance})

    return parts if "left" in parts.columns else parts.groupBy("tree").applyInArrow(link, TREE_COLUMNS)


def _node_table(nodes: dict[str, np.ndarray], unit: float) -> pa.Table:
    values = {**nodes, "value": nodes["total"] / nodes["count"] * unit}
    return pa.table({c: pa.array(values[c]).cast(t) for c, t in (
        ("tree", pa.int32()), ("node", pa.int64()), ("input", pa.int32()), ("start", pa.int32()), ("width", pa.int32()), ("value", pa.float64()),
        ("gain", pa.float64()))})


def folded(nodes: pa.Table) -> pa.Table:
    """One row per tree with lists of its nodes' values, which Spark moves much faster than a row per node."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    tree = nodes.column("tree").to_numpy()
    first = np.flatnonzero(np.append(True, tree[1:] != tree[:-1]))
    offsets = pa.array(np.append(first, len(tree)).astype(np.int32))
    lists = {c: pa.ListArray.from_arrays(offsets, pa.array(nodes.column(c).to_numpy())) for c in nodes.column_names if c != "tree"}
    return pa.table({"tree": pa.array(tree[first]), **lists})


def unfolded(rows: pa.Table) -> pa.Table:
    """One row per node; tables that have such rows already are returned as they are."""
    if not pa.types.is_list(rows.schema.field("node").type):
        return rows
    tree = np.repeat(rows.column("tree").to_numpy(), pc.list_value_length(rows.column("node")).to_numpy())
    return pa.table({"tree": pa.array(tree), **{c: pc.list_flatten(rows.column(c)) for c in rows.column_names if c != "tree"}})


class Forest:
    """A grown forest, used like Spark's own models: it adds its prediction, the mean over its trees, to encoded rows."""

    def __init__(self, spark: SparkSession, trees: pa.Table, inputs: Inputs, seed: int):
        trees = trees.take(pc.sort_indices(trees.column("tree")))
        self.spark, self.inputs, self.seed, self.getNumTrees = spark, inputs, seed, len(trees)
        flat = {c: pc.list_flatten(trees.column(c)).to_numpy() for c in _TREE_TYPES}
        sizes = pc.list_value_length(trees.column("left")).to_numpy()
        roots = np.cumsum(sizes) - sizes
        self.tree_importances = flat["importance"].reshape(len(trees), -1)
        self.shared = spark.sparkContext.broadcast(Nodes(
            roots, flat["left"] + np.repeat(roots, sizes).astype(np.int32), flat["input"], flat["start"].astype(inputs.dtype),
            flat["width"].astype(inputs.dtype), flat["value"], pc.max(trees.column("depth")).as_py()))
        self.prediction_column, self.features_column = "prediction", "features"

    def getSeed(self) -> int:
        return self.seed

    def rows(self) -> DataFrame:
        """One row per tree, made by tasks, for storing the forest."""
        shared, importances = self.shared, self.tree_importances

        def rows(batches):
            nodes = shared.value
            ends = np.append(nodes.roots, len(nodes.left))
            for tree in (i for batch in batches for i in batch.column("id").to_pylist()):
                own = slice(ends[tree], ends[tree + 1])
                lists = {c: getattr(nodes, c)[own] for c in ("input", "start", "width", "value")}
                yield from _tree_row(tree, nodes.depth, {**lists, "left": nodes.left[own] - ends[tree], "importance": importances[tree]}).to_batches()

        return self.spark.range(0, self.getNumTrees, 1, min(4, self.getNumTrees)).mapInArrow(rows, TREE_COLUMNS)

    @property
    def table(self) -> pa.Table:
        """One row per node. The children of node i are 2 i and 2 i + 1, and the root is 1."""
        nodes = self.shared.value
        number, at = np.zeros(len(nodes.left), np.int64), nodes.roots
        number[at] = 1
        while len(at := at[nodes.width[at] > 0]):
            left = nodes.left[at]
            number[left], number[left + 1] = 2 * number[at], 2 * number[at] + 1
            at = np.concatenate([left, left + 1])
        tree = np.repeat(np.arange(self.getNumTrees), np.diff(np.append(nodes.roots, len(number))))
        return pa.table({"tree": tree, "node": number, **{c: getattr(nodes, c) for c in ("input", "start", "width", "value")}})

    @property
    def trees(self) -> list[Forest]:
        """Each tree as a forest of its own."""
        rows = self.rows().toArrow()
        return [Forest(self.spark, rows.slice(i, 1), self.inputs, self.seed) for i in range(len(rows))]

    @property
    def importances(self) -> np.ndarray:
        """How much each place of the encoded vector lowers the squared error: shares within each tree, averaged over the trees."""
        return self.tree_importances.mean(0)

    def setPredictionCol(self, name: str) -> Forest:
        self.prediction_column = name
        return self

    def transform(self, encoded: DataFrame) -> DataFrame:
        return with_predictions(encoded, [self], self.features_column, self.prediction_column)


def with_predictions(encoded: DataFrame, forests: list[Forest], features: str, name: str) -> DataFrame:
    """Adds the mean over all trees of the forests, which share their inputs."""
    inputs, shared = forests[0].inputs, [f.shared for f in forests]

    @F.arrow_udf("double")
    def mean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [nodes.value for nodes in shared]
        number, known = sum(len(t.roots) for t in trees), {}
        for vectors in batches:
            codes = inputs.codes(vectors.flatten().to_numpy().reshape(len(vectors), -1))
            keys = np.ascontiguousarray(codes.T).view(f"S{len(codes) * codes.itemsize}").ravel().tolist()
            if len(known) > _KNOWN_PREDICTIONS:
                known = {}
            new = {key: i for i, key in enumerate(keys) if key not in known}
            if new:
                rows = codes[:, list(new.values())]
                known.update(zip(new, (sum(t.total(rows) for t in trees) / number).tolist()))
            yield pa.array([known[key] for key in keys], pa.float64())

    return encoded.withColumn(name, mean(vector_to_array(features)))
