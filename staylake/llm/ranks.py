"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def rank_within(df: DataFrame, keys: list[str], tie: list[str], name: str = "rank") -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each group of ``keys``, the same on every run.

    ``tie`` must tell a group's rows apart. A hash of it deals each group into slices that are numbered on
    their own and shifted by the sizes of the slices before, so no task sorts a whole group.
    """
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*tie), F.lit(SALTS)).cast("int"))
    sizes = dealt.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*keys, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    for key in keys:
        shifts = shifts.withColumnRenamed(key, f"_of_{key}")
    numbered = dealt.withColumn("_row", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*tie)))
    same = [numbered[k].eqNullSafe(shifts[f"_of_{k}"]) for k in keys] + [numbered["_slice"] == shifts["_slice"]]
    joined = numbered.join(shifts, same)
    return joined.select(*[numbered[c] for c in df.columns], (F.col("_before") + F.col("_row") - 1).alias(name))
