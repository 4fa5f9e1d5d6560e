"""Price model behaviour and statistics operators, checked against brute force on small rows."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.model import evaluation as ev
from staylake.model.price_model import (ForestParams, ModelConfig, feature_importance, fit_price_model,
                                        load_model, save_model, score)
from staylake.operators import stats

SMALL = ForestParams(num_trees=8, max_depth=6)


@pytest.fixture(scope="module")
def split(spark, sf001):
    return jobs.split_rows(spark, sf001).persist()


@pytest.fixture(scope="module")
def model(split):
    return fit_price_model(split.filter("split = 'train'"), ModelConfig(), SMALL)


def test_model_beats_mean_predictor(spark, split, model):
    scored = score(model, split.filter("split = 'test'"))
    m = ev.regression_metrics(scored.withColumn("split", F.lit("test")), "total_amount", "predicted_price").first()
    assert m.r2 > 0.5


def test_importances_sum_to_one_and_name_levels(model):
    imp = feature_importance(model)
    assert math.isclose(sum(w for _, w in imp), 1.0, abs_tol=1e-6)
    names = [n for n, _ in imp]
    assert "duration_of_stay" in names and "is_weekend_1" in names and "season_Summer" in names
    assert all(w >= 0 for _, w in imp)


def test_unseen_level_scores_and_reload_predicts_the_same(spark, split, model, tmp_path):
    path = str(tmp_path / "model")
    save_model(model, path)
    reloaded = load_model(spark, path)
    assert reloaded.config.numeric == ModelConfig().numeric and reloaded.tree_counts == model.tree_counts
    rows = split.limit(20).withColumn("room_type_desc", F.lit("Penthouse")).withColumn("stars", F.lit(None).cast("int"))
    a = {r.booking_id: r.predicted_price for r in score(model, rows).collect()}
    b = {r.booking_id: r.predicted_price for r in score(reloaded, rows).collect()}
    assert a == b and all(v is not None for v in a.values())


def test_split_is_by_booking_and_near_one_fifth(split):
    per_booking = split.groupBy("booking_id").agg(F.count_distinct("split").alias("k"))
    assert per_booking.filter("k > 1").count() == 0
    share = split.select("booking_id", "split").distinct().agg(F.avg(F.when(F.col("split") == "test", 1.0)
                                                                       .otherwise(0.0))).first()[0]
    assert 0.17 < share < 0.23


def test_sample_rows_properties(spark):
    # Made-up rows with heavy repeats: one value 50 times, others once.
    data = [("hot",)] * 50 + [(f"k{i}",) for i in range(30)]
    df = spark.createDataFrame(data, "k string")
    a = sorted(r.k for r in stats.sample_rows(df, 20, seed=7).collect())
    b = sorted(r.k for r in stats.sample_rows(df.repartition(5), 20, seed=7).collect())
    c = sorted(r.k for r in stats.sample_rows(df, 20, seed=8).collect())
    assert a == b and len(a) == 20 and a != c
    assert sorted(r.k for r in stats.sample_rows(df, 500, seed=7).collect()) == sorted(k for (k,) in data)


def test_sample_rows_gives_copies_a_fair_share(spark):
    # 40 copies of one value among 80 rows: about half of any sample should be that value.
    data = [("hot",)] * 40 + [(f"k{i}",) for i in range(40)]
    df = spark.createDataFrame(data, "k string")
    hot = [sum(r.k == "hot" for r in stats.sample_rows(df, 20, seed=s).collect()) for s in range(30)]
    assert 7 < statistics.mean(hot) < 13


def test_histogram_and_box_stats_brute_force(spark):
    values = [1.0, 2.0, 2.0, 3.5, 10.0, 10.0, 11.0, 40.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    hist = stats.histogram(df, "v", 4).collect()
    assert [r["count"] for r in hist] == [6, 1, 0, 1] and hist[0].lower == 1.0 and hist[-1].upper == 40.0
    box = stats.box_stats(df, "v").first()
    q1, med, q3 = (statistics.quantiles(values, n=4, method="inclusive"))
    assert (box.q1, box.median, box.q3) == pytest.approx((q1, med, q3))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert box.upper_whisker == max(v for v in values if v <= hi)
    assert box.lower_whisker == min(v for v in values if v >= lo)
    assert box.outliers == sum(v < lo or v > hi for v in values)


def test_single_value_histogram_has_one_bin(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    assert [tuple(r) for r in stats.histogram(df, "v", 50).collect()] == [(1, 5.0, 5.0, 2)]


def test_density_brute_force(spark):
    values = [1.0, 2.0, 2.0, 4.0, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = stats.kernel_density(df, "v", 5).collect()
    h = statistics.stdev(values) * len(values) ** -0.2
    for r in got:
        want = sum(math.exp(-((r.x - v) / h) ** 2 / 2) for v in values) / (len(values) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want)


def test_quantile_band_edges_are_closed_on_the_right(spark):
    # Five equal-width bands: 10 values, edges at the 20/40/60/80% quantiles.
    df = spark.createDataFrame([(float(v), float(v)) for v in range(1, 11)], "actual double, predicted double")
    banded = {r.actual: r.band for r in ev.with_quantile_band(df).collect()}
    assert banded[1.0] == 1 and banded[10.0] == 5
    assert sorted(set(banded.values())) == [1, 2, 3, 4, 5]


def test_price_ranges_put_boundaries_higher(spark):
    df = spark.createDataFrame([(v, 1.0) for v in (0.0, 199.99, 200.0, 500.0, 999.99, 1000.0)],
                               "total_amount double, price_difference double")
    got = {r.price_range: r["count"] for r in ev.error_by_price_range(df).collect()}
    assert got == {"Budget": 2, "Standard": 1, "Premium": 2, "Luxury": 1}


def test_normality_and_metrics_formulas(spark):
    values = [-3.0, -1.0, 0.0, 0.5, 1.0, 2.5, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "residual double")
    got = ev.residual_normality(df).first()
    n = len(values)
    mean = sum(values) / n
    m2 = sum((v - mean) ** 2 for v in values) / n
    m3 = sum((v - mean) ** 3 for v in values) / n
    m4 = sum((v - mean) ** 4 for v in values) / n
    skew, kurt = m3 / m2 ** 1.5, m4 / m2 ** 2 - 3
    jb = n / 6 * (skew ** 2 + kurt ** 2 / 4)
    assert (got.skewness, got.kurtosis, got.jb, got.p_value) == pytest.approx((skew, kurt, jb, math.exp(-jb / 2)))


def test_forest_of_forests_predicts_the_mean_over_all_trees(spark, split, model):
    assert sum(model.tree_counts) == SMALL.num_trees
    rows = split.limit(50)
    combined = {r.booking_id: r.predicted_price for r in score(model, rows).collect()}
    encoded = model.encoder.transform(rows)
    per_tree = []
    for forest in model.forests:
        for tree in forest.trees:
            per_tree.append({r.booking_id: r.p for r in tree.setPredictionCol("p").transform(encoded).collect()})
    for key, value in combined.items():
        assert value == pytest.approx(sum(t[key] for t in per_tree) / len(per_tree))


def test_forests_and_seeds_do_not_follow_the_cluster(split):
    train = split.filter("split = 'train'").limit(300)
    for rows_per_partition in (100, 1000):  # three partitions, then one
        params = ForestParams(num_trees=5, max_depth=2, forests=2, rows_per_partition=rows_per_partition)
        grown = fit_price_model(train, ModelConfig(), params)
        assert grown.tree_counts == [3, 2]
        assert [f.getSeed() for f in grown.forests] == [42, 43]


def test_metrics_agree_with_regression_evaluator(spark, split, model):
    from pyspark.ml.evaluation import RegressionEvaluator
    scored = score(model, split.filter("split = 'test'")).withColumn("y", F.col("total_amount").cast("double"))
    m = ev.regression_metrics(scored.withColumn("split", F.lit("test")), "y", "predicted_price").first()
    for metric, value in (("r2", m.r2), ("rmse", m.rmse), ("mae", m.mae)):
        expected = RegressionEvaluator(labelCol="y", predictionCol="predicted_price", metricName=metric).evaluate(scored)
        assert value == pytest.approx(expected, rel=1e-9)


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (6.0,)], "x double")
    got = [r.x_z for r in stats.standardize(df, ["x"]).orderBy("x").collect()]
    mean = 3.0
    sd = statistics.pstdev([1.0, 2.0, 3.0, 6.0])
    assert got == pytest.approx([(v - mean) / sd for v in (1.0, 2.0, 3.0, 6.0)])


def test_select_available_ignores_missing(spark):
    from staylake.operators.cleaning import select_available
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert select_available(df, ["b", "country", "a"]).columns == ["b", "a"]


@pytest.mark.parametrize("n", [1, 2, 3, 10, 999, 30_000])
def test_exact_quantiles_equal_those_of_all_values(spark, n):
    """Made-up values with ties, nulls and a long tail; more than a sketch holds exactly in the last case."""
    probs = [0.5, 0.0, 0.25, 0.2501, 0.75, 0.99, 1.0]
    df = spark.range(n).select(F.when(F.col("id") % 3 == 0, F.floor(F.rand(5) * 40)).otherwise(F.exp(F.randn(7) * 3)).alias("x")).union(
        spark.range(2).select(F.lit(None).cast("double"))).persist()
    found = stats.quantiles(df, "x", probs).first()["q"]
    assert found == pytest.approx(df.agg(F.percentile("x", F.array(*map(F.lit, probs)))).first()[0], rel=1e-12)
    assert stats.quantiles(df.filter("x is null"), "x", probs).first()["q"] is None
