"""Mixing sources to target token weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it. Among all rates that meet each source's token
target, the chosen ones stay closest to the documents' prior rates in relative entropy over documents. So as few documents as
possible are dropped or repeated, and long ones give way first. A rate is the prior times exp(tilt * size), with one tilt per
source, found by Newton steps on the convex dual. The steps run over all sources at once as aggregations. Rates are then
rounded to whole copies so that the rounding errors of a source cancel.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.config import materialize, release
from staylake.llm.ranks import rank_within

MAX_COPIES = 3


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """source, source_size, target: shares of all tokens by repeating weights, at most ``max_copies`` times a source's size.

    Sources are weighted in code-point order with null last. What exceeds a source's limit goes to the others by weight
    until none is above its limit. The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    sources = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))))
    most = max_copies * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each pass fills at least one more source to its limit, or ends
        row = sources.agg(
            F.count(F.when(most <= F.col("weight") * level, 1)).alias("full"),
            F.sum(F.when(most <= F.col("weight") * level, most).otherwise(0)).alias("fixed"),
            F.sum(F.when(most > F.col("weight") * level, F.col("weight"))).alias("open")).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (total - row["fixed"]) / row["open"]
    return sources.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * level).alias("target"))


def balanced_rates(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES, tolerance: float = 1e-9,
                   max_steps: int = 100) -> DataFrame:
    """source, prior, size, n (documents) and rate = min(max_copies, prior * exp(tilt * size)), with the tilt that meets the source's target.

    Newton's steps are kept between the highest tilt known to take too little and the lowest known to take too much.
    """
    cells = materialize(sizes.groupBy("source", "prior", "size").agg(F.count(F.lit(1)).alias("n")))
    unknown, infinite = F.lit(None).cast("double"), F.lit(float("inf"))
    full = F.col("target") >= max_copies * F.col("source_size") * (1 - tolerance)
    tilts = materialize(targets.select(F.col("source").alias("_source"), "target", F.when(full, infinite).otherwise(0.0).alias("tilt"),
                                       unknown.alias("low"), unknown.alias("high"), F.lit(0.0).alias("error")))
    of_source = F.col("source").eqNullSafe(F.col("_source"))
    raised = F.log("prior") + F.when(F.col("size") > 0, F.col("tilt") * F.col("size")).otherwise(0.0)
    limit = F.lit(math.log(max_copies))
    rate = F.when(raised < limit, F.exp(raised)).otherwise(float(max_copies))
    tokens = F.col("n") * F.col("size") * rate
    # Sums of decimals don't depend on the order of the rows, so reruns give the same rates.
    exact_sum = lambda x, digits: F.sum(x.cast(f"decimal(32,{digits})")).cast("double")
    for _ in range(max_steps):
        sums = cells.join(tilts, of_source).groupBy("_source", "target", "tilt", "low", "high").agg(
            exact_sum(tokens, 12).alias("taken"), exact_sum(F.when(raised < limit, tokens * F.col("size")).otherwise(0.0), 6).alias("slope"))
        error = F.when((F.col("target") > 0) & (F.col("tilt") < infinite), F.abs(F.col("taken") / F.col("target") - 1)).otherwise(0.0)
        bounds = sums.withColumns({"error": error, "low": F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low")),
                                   "high": F.when(F.col("taken") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))})
        # Newton's step for log(taken) = log(target).
        newton = F.col("tilt") + F.try_divide("taken", "slope") * F.log(F.try_divide("target", "taken"))
        inside = (newton > F.coalesce("low", -infinite)) & (newton < F.coalesce("high", infinite))
        following = F.when(F.col("error") <= tolerance, F.col("tilt")).when(inside, newton).otherwise(
            F.coalesce((F.col("low") + F.col("high")) / 2, F.col("tilt")))
        stepped = materialize(bounds.select("_source", "target", following.alias("tilt"), "low", "high", "error"))
        release(tilts)
        tilts = stepped
        if (tilts.agg(F.max("error")).first()[0] or 0.0) <= tolerance:
            break
    return cells.join(tilts, of_source).select("source", "prior", "size", "n", rate.alias("rate"))


def _whole_copies(max_copies: int):
    """Copies for one source's cells of equal size and rate, largest first, carrying each rounding error to the next."""
    def plan(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["size", "prior"], ascending=[False, True], kind="stable").reset_index(drop=True)
        owed, copies = 0.0, []
        for size, n, rate in zip(cells["size"], cells["n"], cells["rate"]):
            owed += size * n * rate
            copies.append(min(int(n) * max_copies, max(0, round(owed / size))) if size else 0)
            owed -= copies[-1] * size
        copies = pd.Series(copies, dtype="int64")
        return cells.assign(copies=copies // cells["n"], extra=copies % cells["n"])[["source", "prior", "size", "rate", "copies", "extra"]]

    return plan


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per document of (doc_id, source, size): how many ``copies`` the mix takes and its ``taken`` tokens.

    ``targets`` (source, source_size, target) defaults to ``weighted_targets``. A ``prior`` column sets prior rates above 0,
    otherwise 1. Sizes may be 0 (never taken) but not null; a null source is a source. The rounding error of a source is about
    half the size of its smallest documents. One task rounds one source's distinct sizes, not its documents.
    """
    prior = F.col("prior").cast("double") if "prior" in docs.columns else F.lit(1.0)
    sizes = materialize(docs.select("doc_id", "source", F.col("size").cast("long").alias("size"), prior.alias("prior")))
    targets = weighted_targets(sizes, max_copies=max_copies) if targets is None else targets
    same = lambda a, b, names: [a[n].eqNullSafe(b[n]) for n in names]
    source = dict(docs.dtypes)["source"]
    plan = balanced_rates(sizes, targets, max_copies).groupBy("source").applyInPandas(
        _whole_copies(max_copies), f"source {source}, prior double, size long, rate double, copies long, extra long")
    plan = plan.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ranked = rank_within(sizes, ["source", "prior", "size"], ["doc_id"])
    copies = F.when(ranked["size"] > 0, plan["copies"] + (ranked["rank"] < plan["extra"]).cast("long")).otherwise(0)
    return ranked.join(plan, same(ranked, plan, ["source", "prior", "size"])).select(
        ranked["doc_id"], ranked["size"], plan["source_size"], plan["target"], (copies * ranked["size"]).alias("taken"),
        copies.alias("copies"), plan["rate"])
