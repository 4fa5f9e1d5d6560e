"""Distributed summary statistics: quantiles, box plots, histograms, kernel densities,
correlations, null counts, repeatable samples and splits.

Scalars that a later step needs (quantiles, min, max, bandwidth) are computed
by a one-row aggregate used as a scalar subquery: Spark runs it once and feeds
the result into the next plan as a constant, so nothing is collected by hand
and no data is cross joined.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import columns as C

# percentile_approx accuracy: relative rank error 1/accuracy = 0.01%.
APPROX_ACCURACY = 10_000


def _quantile_expr(column: str, probs: list[float], exact: bool) -> Column:
    v = F.col(column).cast("double")
    if exact:
        return F.percentile(v, F.array(*[F.lit(float(p)) for p in probs]))
    return F.percentile_approx(v, [float(p) for p in probs], APPROX_ACCURACY).cast("array<double>")


# Half the width, in ranks as a share of all rows, of the range around a quantile that is sorted to find it. Over twice the sketch's error.
RANK_MARGIN = 3e-4


def _selected_quantiles(df: DataFrame, column: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of a whole column, found by rank: only values close to a quantile are kept apart and sorted.

    A sketch of bounded size gives a narrow range of values around every quantile. One more pass counts the rows in each range by
    value, and those between two ranges as a whole. Running sums over these counts then lead to the row at each rank.
    """
    order = sorted(range(len(probs)), key=lambda i: probs[i])
    around = [min(max(probs[i] + side * RANK_MARGIN, 0.0), 1.0) for i in order for side in (-1, 1)]
    rows = df.select(F.col(column).cast("double").alias("v")).filter("v is not null")
    edges = rows.agg(F.percentile_approx("v", around, APPROX_ACCURACY).alias("edges")).first()["edges"]
    if edges is None:
        return rows.agg(F.collect_list("v").alias("q")).select(F.nullif("q", F.array().cast("array<double>")).alias("q"))
    v, close = F.col("v"), F.lit(False)
    stretch = F.lit(len(probs))
    for i in reversed(range(len(probs))):
        close = F.when(v < edges[2 * i], False).when(v <= edges[2 * i + 1], True).otherwise(close)
        stretch = F.when(v <= edges[2 * i + 1], F.lit(i)).otherwise(stretch)
    counts = rows.select("v", stretch.alias("stretch"), F.when(close, v).alias("value")).groupBy("stretch", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
    upto = F.sum("n").over(Window.orderBy("least", "most").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.select("least", "most", (upto - F.col("n")).alias("start"), upto.alias("stop"), F.sum("n").over(Window.partitionBy()).alias("total"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("stop")), F.when(rank == F.col("start"), F.col("least")).otherwise(F.col("most"))))

    found = []
    for p in probs:
        place = (F.col("total") - 1) * F.lit(float(p))
        low, high = at(F.floor(place)), at(F.ceil(place))
        part = F.max(place - F.floor(place))
        found.append(F.when(low == high, low).otherwise((1 - part) * low + part * high))
    return counts.agg(F.when(F.count(F.lit(1)) > 0, F.array(*found)).alias("q"))


def quantiles(df: DataFrame, column: str, probs: list[float], exact: bool = True,
              by: list[str] | None = None) -> DataFrame:
    """Quantiles of a column as an array ``q`` (one row, or one per group of ``by``).

    Exact quantiles interpolate linearly at position p*(n-1). Those of a whole
    column are selected by rank; those per group keep a count per distinct value
    of the group. Approximate ones use a fixed-size sketch.
    """
    if exact and not by:
        return _selected_quantiles(df, column, probs)
    agg = [_quantile_expr(column, probs, exact).alias("q")]
    return df.groupBy(*(by or [])).agg(*agg)


def _scalar_struct(df: DataFrame, **fields: Column) -> Column:
    """A one-row aggregate as a struct-valued scalar subquery."""
    return df.agg(F.struct(*[e.alias(n) for n, e in fields.items()]).alias("s")).scalar()


def describe(df: DataFrame, column: str, exact: bool = True) -> DataFrame:
    """count, mean, median, min, max and sample standard deviation of a column, as doubles."""
    v = F.col(column).cast("double")
    median = F.median(v) if exact else F.percentile_approx(v, 0.5, APPROX_ACCURACY).cast("double")
    return df.agg(F.count(v).alias("count"), F.avg(v).alias("mean"), median.alias("median"),
                  F.min(v).alias("min"), F.max(v).alias("max"), F.stddev_samp(v).alias("std"))


BOX_COLUMNS = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]


def box_stats(df: DataFrame, column: str, by: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and outlier count.

    Two passes: quartiles per group, then the whisker and outlier aggregates
    over the rows joined to their group's fences (or, without groups, with the
    fences as a scalar subquery).
    """
    by = by or []
    v = F.col(column).cast("double")
    q = quantiles(df, column, [0.25, 0.5, 0.75], exact, by)
    fences = q.select(*by, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    fences = fences.withColumns({"_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
                                 "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))})
    if by:
        rows = df.select(*by, v.alias("_v")).join(fences, by)
        lo, hi = F.col("_lo"), F.col("_hi")
        keys = by + ["q1", "median", "q3"]
    else:
        s = fences.select(F.struct("q1", "median", "q3", "_lo", "_hi").alias("s")).scalar()
        rows = df.select(v.alias("_v"))
        lo, hi = s.getField("_lo"), s.getField("_hi")
        keys = []  # one row even for an empty input
    x = F.col("_v")
    out = rows.groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.min(F.when(x >= lo, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.count_if((x < lo) | (x > hi)).alias("outliers"))
    if not by:
        out = out.withColumns({name: s.getField(name) for name in ("q1", "median", "q3")})
    return out.select(*by, *BOX_COLUMNS)


def box_stats_by_category(df: DataFrame, column: str, categories: list[str], exact: bool = True) -> DataFrame:
    """Box statistics per level of each category column, all in one pass over an unpivoted frame."""
    long = (df.select(F.col(column),
                      F.explode(F.array(*[F.struct(F.lit(c).alias("category"),
                                                   F.col(c).cast("string").alias("level"))
                                          for c in categories])).alias("_cat"))
            .select(F.col("_cat.category").alias("category"), F.col("_cat.level").alias("level"), column)
            .filter(F.col("level").isNotNull()))
    return box_stats(long, column, ["category", "level"], exact)


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram from min to max: bin i counts [lower, upper), the last bin also the max.

    Empty bins are listed with count 0. If min equals max one bin holds every row.
    """
    v = F.col(column).cast("double")
    s = _scalar_struct(df, lo=F.min(v), hi=F.max(v))
    lo, hi = s.getField("lo"), s.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    nbins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    guess = F.least(F.greatest(F.floor((v - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))

    def lower(b):
        return lo + (b - 1).cast("double") * width

    def upper(b):
        return lo + b.cast("double") * width

    # Settle rounding at the edges so a value always falls in [lower, upper) as printed.
    fixed = (F.when(guess.isNull() | (hi <= lo), F.lit(1))
             .when(v < lower(guess), guess - 1)
             .when((v >= upper(guess)) & (guess < bins), guess + 1)
             .otherwise(guess))
    counts = df.filter(v.isNotNull()).groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = (df.agg(F.min(v).alias("_lo"))
            .filter(F.col("_lo").isNotNull())
            .select(F.explode(F.sequence(F.lit(1), nbins)).alias("bin")))
    b = F.col("bin")
    return (grid.join(counts, "bin", "left")
            .select(b.cast("int").alias("bin"),
                    F.when(hi > lo, lower(b)).otherwise(lo).alias("lower"),
                    F.when(hi > lo, upper(b)).otherwise(hi).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to max.

    Bandwidth is Scott's rule, sample deviation times n^(-1/5); without one the density is null. Rows are first reduced to
    distinct values with their counts. Every task then adds up one sum per point over its values and shuffles only these sums.
    """
    v = F.col(column).cast("double")
    lo, hi, n, sd = df.agg(F.min(v), F.max(v), F.count(v), F.stddev_samp(v)).first()
    h = (sd or 0.0) * n ** -0.2 if n else 0.0
    grid = [lo + i * (hi - lo) / max(points - 1, 1) for i in range(points)] if n else []
    schema = "point int, x double, density double"
    if not h > 0:
        return df.sparkSession.createDataFrame([(i + 1, x, None) for i, x in enumerate(grid)], schema)
    points_at = np.array(grid)

    def kernel_sums(batches):
        sums = np.zeros(points)
        for batch in batches:
            values, weights = batch.column("_v").to_numpy(), batch.column("_w").to_numpy()
            for at in range(0, len(values), 4096):
                z = (points_at - values[at:at + 4096, None]) / h
                sums += weights[at:at + 4096] @ np.exp(-z * z / 2)
        yield pa.RecordBatch.from_pydict({"point": pa.array(np.arange(1, points + 1, dtype=np.int32)), "x": pa.array(points_at), "k": pa.array(sums)})

    values = df.filter(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    norm = n * h * math.sqrt(2.0 * math.pi)
    return (values.mapInArrow(kernel_sums, "point int, x double, k double").groupBy("point", "x")
            .agg((F.sum("k") / norm).alias("density")).orderBy("point"))


def correlations(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Pearson correlation of ``target`` with each feature over rows where both are known.

    Null with fewer than two pairs or when either side is constant.
    """
    y = F.col(target).cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xx, yy = F.when(both, x), F.when(both, y)
        aggs.append(F.struct(
            F.lit(f).alias("feature"),
            F.when((F.count_if(both) >= 2) & (F.var_pop(xx) > 0) & (F.var_pop(yy) > 0), F.corr(xx, yy))
            .alias("correlation"),
            F.count_if(both).alias("pairs")).alias(f))
    return df.agg(F.array(*aggs).alias("_c")).select(F.explode("_c").alias("_c")).select("_c.*")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls per column, listing only columns that have any."""
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counted.unpivot([], columns, "feature", "null_count")
            .filter(F.col("null_count") > 0))


def hash_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'test') decided by a seeded hash of ``key`` alone.

    Rows sharing a key go to the same side, and the assignment is the same in
    every run, under any partitioning or row order.
    """
    return df.withColumn("split", F.when(C.unit_hash(seed, key) < F.lit(test_fraction), F.lit("test"))
                         .otherwise(F.lit("train")))


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A repeatable uniform sample of ``min(n, rows)`` rows without replacement.

    Every row copy gets an independent uniform key derived from the seed, its
    values and its copy number, and the n smallest keys win; so the result does
    not depend on partitioning or row order. Exact copies are first collapsed
    with a count m, and only the min(m, n) smallest of their m keys are drawn,
    by sequential order statistics (1 - U_(i) = prod_{j<=i} u_j^(1/(m-j+1))), so a
    row repeated a million times costs at most n rows of work.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    k = F.least(F.col("_m"), F.lit(n))
    copies = distinct.select(*cols, "_m", F.explode(F.sequence(F.lit(1), k.cast("int"))).alias("_j"))
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("_j"), *[F.col(c) for c in cols]), F.lit(1 << 53)).cast("double")
         + F.lit(0.5)) / F.lit(float(1 << 53))
    step = F.log(u) / (F.col("_m") - F.col("_j") + 1).cast("double")
    order = Window.partitionBy(*cols).orderBy("_j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = copies.withColumn("_key", -F.expm1(F.sum(step).over(order)))
    return keyed.orderBy("_key", *cols).limit(n).select(*cols)


def standardize(df: DataFrame, columns: list[str], suffix: str = "_z") -> DataFrame:
    """Adds z-scores of each column using its mean and population deviation over ``df``.

    The means and deviations are one scalar subquery; a constant column keeps
    scale 1, so its z-scores are 0.
    """
    s = df.agg(F.struct(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)])
               ).scalar()
    out = {}
    for i, c in enumerate(columns):
        sd = s.getField(f"s{i}")
        scale = F.when(sd > 0, sd).otherwise(F.lit(1.0))
        out[f"{c}{suffix}"] = (F.col(c).cast("double") - s.getField(f"m{i}")) / scale
    return df.withColumns(out)
