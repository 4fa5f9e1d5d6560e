"""Evaluation of price predictions, against the same formulas in plain Python on made-up prices."""

from __future__ import annotations

import random
import statistics as st
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.model import evaluation as ev

RNG = random.Random(9)
ROWS = [(f"b{i}", f"h{i % 3}" if i % 10 else None, a := round(RNG.uniform(50, 1500), 2), a * RNG.uniform(0.4, 1.5) + (a / 20) * RNG.gauss(0, 1)) for i in range(97)]
ACTUAL, PREDICTED = (np.array([r[i] for r in ROWS]) for i in (2, 3))
RESIDUAL = ACTUAL - PREDICTED


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(ROWS, "booking_id string, hotel_id string, total_amount double, predicted_price double").repartition(3)
    diff = F.col("total_amount") - F.col("predicted_price")
    return ev.with_residual(df, "total_amount", "predicted_price").withColumns(
        {"price_difference": diff, "price_difference_pct": diff / F.col("total_amount") * 100}).persist()


def bands(values, n=5):
    edges = np.quantile(values, [i / n for i in range(1, n)])
    return np.array([1 + sum(v > e for e in edges) for v in values])


@pytest.mark.parametrize("test_r2, grade", [(0.81, "excellent"), (0.8, "good"), (0.7, "fair"), (0.5, "poor")])
def test_fit_assessment(spark, test_r2, grade):
    metrics = spark.createDataFrame([("train", test_r2 + 0.06, 10.0, 7.0), ("test", test_r2, 14.0, 8.0)], "split string, r2 double, rmse double, mae double")
    found = ev.fit_assessment(metrics).first()
    assert tuple(found)[:3] == pytest.approx((0.06, 4.0, 1.0)) and found["grade"] == grade and found["overfitting"]
    close = metrics.withColumn("r2", F.when(F.col("split") == "train", test_r2 - 0.04).otherwise(F.col("r2")))
    assert not ev.fit_assessment(close).first()["overfitting"]


def test_feature_dominance(spark):
    for weight, dominant in ((0.5, False), (0.51, True)):
        found = ev.feature_dominance(spark.createDataFrame([("duration_of_stay", weight), ("stars", 0.9)], "feature string, importance double")).collect()
        assert [tuple(r) for r in found] == [("duration_of_stay", weight, dominant)]


def test_residual_summary(scored):
    n, mean, sd, biased = ev.residual_summary(scored).first()
    assert (n, mean, sd) == pytest.approx((97, RESIDUAL.mean(), RESIDUAL.std(ddof=1))) and biased == (abs(RESIDUAL.mean()) >= 10)
    level = scored.withColumn("residual", F.col("residual") - float(RESIDUAL.mean()))
    assert not ev.residual_summary(level).first()["biased"]


def test_residual_qq(scored):
    rows = ev.residual_qq(scored).collect()
    p = [i / 100 for i in range(1, 100)]
    normal, sample = [NormalDist().inv_cdf(x) for x in p], np.quantile(RESIDUAL, p)
    slope, intercept = st.linear_regression(normal, sample)
    assert [r["p"] for r in rows] == pytest.approx(p) and [r["sample_quantile"] for r in rows] == pytest.approx(sample)
    assert [r["normal_quantile"] for r in rows] == pytest.approx(normal) and (rows[0]["slope"], rows[0]["intercept"]) == pytest.approx((slope, intercept))


def test_heteroscedasticity(scored):
    found = ev.heteroscedasticity(scored, "predicted_price").first()
    low, high = np.quantile(PREDICTED, [0.33, 0.67])
    spread = RESIDUAL[PREDICTED <= low].std(ddof=1), RESIDUAL[PREDICTED >= high].std(ddof=1)
    assert tuple(found)[:5] == pytest.approx((low, high, *spread, spread[1] / spread[0])) and found["heteroscedastic"] == (spread[1] / spread[0] > 2)


def test_errors_by_quantile_band(scored):
    band, error = bands(ACTUAL), np.abs(RESIDUAL)
    found = [tuple(r) for r in ev.error_by_quantile_band(scored, "total_amount", "predicted_price").collect()]
    assert np.allclose(found, [(b, error[band == b].mean(), error[band == b].std(ddof=1), (band == b).sum()) for b in range(1, 6)])
    for r in ev.error_box_stats_by_quantile_band(scored, "total_amount", "predicted_price").collect():
        own = error[band == r["band"]]
        q1, median, q3 = np.quantile(own, [0.25, 0.5, 0.75])
        inside = own[(own >= q1 - 1.5 * (q3 - q1)) & (own <= q3 + 1.5 * (q3 - q1))]
        assert tuple(r)[1:] == pytest.approx((len(own), q1, median, q3, inside.min(), inside.max(), len(own) - len(inside)))


def test_prediction_band(scored):
    rows = ev.prediction_band(scored, F.lit(120.0), "booking_id", "total_amount", "predicted_price").collect()
    expected = {r[0]: (r[2], r[3], r[2] - r[3], abs(r[2] - r[3]) <= 120) for r in ROWS}
    assert len(rows) == 97 and all(tuple(r)[1:5] == pytest.approx(expected[r[0]]) for r in rows) and {r["within_rmse"] for r in rows} == {True, False}
    assert {(r["range_min"], r["range_max"]) for r in rows} == {(min(ACTUAL.min(), PREDICTED.min()), max(ACTUAL.max(), PREDICTED.max()))}


def test_summary_hotels_and_anomalies(scored):
    percent = RESIDUAL / ACTUAL * 100
    assert tuple(ev.prediction_summary(scored).first()) == pytest.approx((97, ACTUAL.mean(), PREDICTED.mean(), RESIDUAL.mean(), percent.mean(), np.abs(RESIDUAL).mean()))
    for r in (rows := ev.price_deviation_by_hotel(scored).collect()):
        own = np.array([h == r["hotel_id"] for _, h, _, _ in ROWS])
        assert tuple(r)[1:] == pytest.approx((own.sum(), RESIDUAL[own].mean(), np.abs(RESIDUAL[own]).mean(), percent[own].mean()))
    assert [r["hotel_id"] for r in rows] == ["h0", "h1", "h2"]
    edge = float(np.sort(np.abs(percent))[-5])
    assert {r["booking_id"] for r in ev.price_anomalies(scored, edge).collect()} == {r[0] for r, x in zip(ROWS, percent) if abs(x) > edge}
