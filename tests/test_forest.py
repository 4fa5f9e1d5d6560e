"""The price forest's trees, grown over made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from staylake.model.forest import Forest, Rules, _samples, grow_forest, store_rows, whole_trees


def test_trees_do_not_depend_on_where_their_nodes_are_split(spark):
    x = F.array(*[F.floor(F.rand(i) * n).cast("double") for i, n in ((1, 50), (2, 4))], *[(F.col("id") % 3 == i).cast("double") for i in (0, 1)])
    rows = spark.range(0, 4000, 1, 3).select("id", x.alias("x"))
    rows = rows.select(array_to_vector("x").alias("features"), (F.col("x")[0] * 3 + F.col("x")[2] * 40 + F.rand(3)).alias("price"))
    data = store_rows(rows, "features", "price", 2, [2], 32)
    grown = []
    for rows_per_task in (300, 10_000):  # most upper nodes from summed histograms, then whole trees in a task
        table = grow_forest(data, 3, 7, Rules(max_depth=6, rows_per_task=rows_per_task)).table
        grown.append(sorted(zip(*(table.column(c).to_pylist() for c in ("tree", "node", "input", "start", "width", "value")))))
    data.release()
    assert grown[0] == grown[1] and len(grown[0]) > 100
    nodes = {n[:2]: n for n in grown[0]}
    assert all(((t, 2 * i) in nodes) == ((t, 2 * i + 1) in nodes) == (n[4] > 0) for (t, i), n in nodes.items())
    assert np.log2(max(i for _, i in nodes)) < 7


def test_rows_with_equal_inputs_are_grown_as_one(spark):
    x = F.array((F.col("id") % 4).cast("double"), *[(F.col("id") % 3 == i).cast("double") for i in (0, 1)])
    rows = spark.range(0, 3000, 1, 3).select(array_to_vector(x).alias("features"), (F.col("id") % 101).alias("price"))
    data = store_rows(rows, "features", "price", 1, [2], 32)
    samples = list(_samples(data.blocks.toArrow().to_batches(), data.inputs, 2, 7))
    data.release()
    assert data.distinct == 12 and all(codes.shape[1] == 12 for _, codes, _, _ in samples)
    assert all(2700 < counts.sum() < 3300 for _, _, counts, _ in samples)


def test_driver_keeps_no_trees_and_stored_forests_are_the_same(spark, scratch_dir):
    x = F.array((F.col("id") % 40).cast("double"), *[(F.col("id") % 3 == i).cast("double") for i in (0, 1)])
    rows = spark.range(0, 3000, 1, 3).select(array_to_vector(x).alias("features"), (F.col("id") % 101).alias("price"))
    data = store_rows(rows, "features", "price", 1, [2], 32)
    forest = grow_forest(data, 3, 7, Rules(max_depth=6, rows_per_task=20))
    data.release()
    forest.rows().write.parquet(f"{scratch_dir}/forest")
    predicted = forest.transform(rows).agg(F.sum("prediction")).first()[0]
    # Only importances are arrays of the forest itself; its trees are in the broadcast, which the driver has not read.
    assert [k for k, v in vars(forest).items() if isinstance(v, (np.ndarray, pa.Table))] == ["tree_importances"] and not hasattr(forest.shared, "_value")
    again = Forest(spark, whole_trees(spark.read.parquet(f"{scratch_dir}/forest"), data.inputs).toArrow(), data.inputs, 7)
    assert again.table.equals(forest.table) and np.array_equal(again.importances, forest.importances) and abs(forest.importances.sum() - 1) < 1e-9
    assert abs(again.transform(rows).agg(F.sum("prediction")).first()[0] - predicted) < 1e-6
