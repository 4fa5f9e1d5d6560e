"""Mined negatives against full scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import hard_negatives
from staylake.llm.hard_negatives import Summaries, mine_hard_negatives, open_pairs

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, anchor_id string"


def made_up_vectors(n: int, width: int) -> list[tuple]:
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centres)], rng.randrange(3), "r", "a") for i in range(n)]
    rows += [(n + i, rows[0][1], i % 3, "r", "a") for i in range(40)]  # ties
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [], [1.0]]
    return rows + [(n + 100 + i, v, 1, "r", "a") for i, v in enumerate(odd)] + [(n + 200, rows[0][1], None, "r", "a")]


def plain_negatives(rows: list[tuple], every: int, width: int) -> set[tuple]:
    usable = [(i, y, [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (width - len(v))) for i, v, y, *_ in rows
              if v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, y, v in usable:
        if i % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in usable if j != i)
        for p, j, _ in [r for r in ranked if r[2] == y][:5]:
            fitting = [(k, -n) for n, k, z in ranked if z != y and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(i, j, rank, k, -p, n) for rank, (k, n) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("at_once", [2000, 10])
@pytest.mark.parametrize("width", [3, 20])
def test_every_negative_is_found(spark, monkeypatch, width, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rows = made_up_vectors(400, width)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(rows, 10, width)


def test_bounds_hold_and_spare_work():
    rng = np.random.default_rng(3)
    anchors, rows = np.floor(rng.normal(size=(20, 64)).cumsum(axis=1) * 99), np.floor(rng.normal(size=(500, 64)).cumsum(axis=1) * 99)
    full = anchors @ rows.T
    low, high = np.quantile(full, 0.97, axis=1), np.quantile(full, 0.99, axis=1)
    a, r = open_pairs(Summaries(anchors), Summaries(rows), low, high, np.ones_like(full, bool))
    wanted = set(zip(*np.nonzero((full >= low[:, None]) & (full <= high[:, None]))))
    assert wanted <= set(zip(a, r)) and len(a) < full.size / 4


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
