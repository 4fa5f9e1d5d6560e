"""Evaluation of price predictions: fit metrics, residual diagnostics and error breakdowns.

Every function takes a frame of scored rows with an actual and a predicted
price (and, where it matters, a ``split`` column), so it works for any model,
including simple SQL-expressible predictors used in tests.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators import stats

ACTUAL = "actual"
PREDICTED = "predicted"


def _e(actual: str, predicted: str) -> Column:
    return F.col(actual).cast("double") - F.col(predicted).cast("double")


def regression_metrics(scored: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED,
                       by: str = "split") -> DataFrame:
    """Per split: rows, R² (null when all actuals are equal), RMSE and MAE."""
    e = _e(actual, predicted)
    y = F.col(actual).cast("double")
    sse = F.sum(e * e)
    sst = F.var_pop(y) * F.count(y).cast("double")
    return (scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(1.0) - F.try_divide(sse, F.when(sst > 0, sst))).alias("r2"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"))
        .orderBy(F.col(by).desc()))


def fit_assessment(metrics: DataFrame) -> DataFrame:
    """Train-test gaps, a grade for test R² and an overfitting flag (|R² gap| >= 0.05)."""
    def pick(split, c):
        return F.max(F.when(F.col("split") == split, F.col(c)))
    wide = metrics.agg(*[pick(s, c).alias(f"{s}_{c}") for s in ("train", "test") for c in ("r2", "rmse", "mae")])
    r2_gap = F.col("train_r2") - F.col("test_r2")
    grade = (F.when(F.col("test_r2") > 0.8, "excellent").when(F.col("test_r2") > 0.7, "good")
             .when(F.col("test_r2") > 0.5, "fair").otherwise("poor"))
    return wide.select(r2_gap.alias("r2_gap"),
                       (F.col("test_rmse") - F.col("train_rmse")).alias("rmse_gap"),
                       (F.col("test_mae") - F.col("train_mae")).alias("mae_gap"),
                       grade.alias("grade"),
                       F.coalesce(F.abs(r2_gap) >= 0.05, F.lit(False)).alias("overfitting"))


def feature_dominance(importances: DataFrame, feature: str = "duration_of_stay", threshold: float = 0.5) -> DataFrame:
    """Whether one input's importance exceeds ``threshold``."""
    return (importances.filter(F.col("feature") == feature)
            .select("feature", "importance", (F.col("importance") > threshold).alias("dominant")))


def with_residual(scored: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    return scored.withColumn("residual", _e(actual, predicted))


def residual_summary(test: DataFrame, bias_limit: float = 10.0) -> DataFrame:
    """n, mean and sample deviation of residuals; biased when |mean| >= ``bias_limit``."""
    r = F.col("residual")
    return test.agg(F.count(r).alias("n"), F.avg(r).alias("mean_residual"),
                    F.stddev_samp(r).alias("std_residual")) \
        .withColumn("biased", F.coalesce(F.abs(F.col("mean_residual")) >= bias_limit, F.lit(False)))


def residual_qq(test: DataFrame, points: int = 99) -> DataFrame:
    """Residual quantiles at p = 1/(points+1) .. points/(points+1) against standard normal quantiles,
    with the least-squares line of sample on normal quantiles."""
    probs = [round(i / (points + 1), 10) for i in range(1, points + 1)]
    normal = [NormalDist().inv_cdf(p) for p in probs]
    q = stats.quantiles(test, "residual", probs)
    grid = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                        F.array(*[F.lit(z) for z in normal]).alias("normal_quantile"),
                        F.col("q").alias("sample_quantile"))
    rows = q.filter(F.col("q").isNotNull()).select(F.explode(grid).alias("r")).select("r.*")
    line = rows.agg(F.struct(F.regr_slope("sample_quantile", "normal_quantile").alias("slope"),
                             F.regr_intercept("sample_quantile", "normal_quantile").alias("intercept"))).scalar()
    return rows.select("p", "normal_quantile", "sample_quantile",
                       line.getField("slope").alias("slope"), line.getField("intercept").alias("intercept")) \
        .orderBy("p")


def residual_normality(test: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Jarque-Bera test on every residual: skewness, excess kurtosis, JB, p = exp(-JB/2)."""
    r = F.col("residual")
    m = test.agg(F.count(r).alias("n"), F.skewness(r).alias("skewness"), F.kurtosis(r).alias("kurtosis"))
    jb = F.col("n").cast("double") / 6.0 * (F.col("skewness") ** 2 + F.col("kurtosis") ** 2 / 4.0)
    return (m.withColumn("jb", jb)
            .withColumn("p_value", F.exp(-F.col("jb") / 2.0))
            .withColumn("normal", F.coalesce(F.col("p_value") > alpha, F.lit(False))))


def heteroscedasticity(test: DataFrame, predicted: str = PREDICTED, low: float = 0.33, high: float = 0.67,
                       limit: float = 2.0) -> DataFrame:
    """Residual spread at high predictions over that at low predictions; flagged above ``limit``."""
    q = stats.quantiles(test, predicted, [low, high])
    s = q.select(F.struct(F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi")).alias("s")).scalar()
    p = F.col(predicted).cast("double")
    r = F.col("residual")
    out = test.agg(F.stddev_samp(F.when(p <= s.getField("lo"), r)).alias("low_std"),
                   F.stddev_samp(F.when(p >= s.getField("hi"), r)).alias("high_std"))
    ratio = F.try_divide(F.col("high_std"), F.when(F.col("low_std") != 0, F.col("low_std")))
    return out.select(s.getField("lo").alias("q33"), s.getField("hi").alias("q67"), "low_std", "high_std",
                      ratio.alias("ratio")) \
        .withColumn("heteroscedastic", F.coalesce(F.col("ratio") > limit, F.lit(False)))


def with_quantile_band(test: DataFrame, actual: str = ACTUAL, bands: int = 5) -> DataFrame:
    """band = 1 + number of inner quantile edges strictly below the actual value (closed on the right)."""
    probs = [i / bands for i in range(1, bands)]
    edges = stats.quantiles(test, actual, probs).select("q").scalar()
    v = F.col(actual).cast("double")
    below = sum((F.when(v > edges[i], 1).otherwise(0) for i in range(len(probs))), F.lit(0))
    return test.withColumn("band", (F.lit(1) + below).cast("int"))


def error_by_quantile_band(test: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """Mean, sample deviation and count of the absolute error per quintile band of the actual price."""
    banded = with_quantile_band(test, actual).withColumn("_ae", F.abs(_e(actual, predicted)))
    return (banded.groupBy("band")
            .agg(F.avg("_ae").alias("mean_abs_error"), F.stddev_samp("_ae").alias("std_abs_error"),
                 F.count(F.lit(1)).alias("count"))
            .orderBy("band"))


def error_box_stats_by_quantile_band(test: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """Box statistics of the absolute error within each quintile band of the actual price."""
    banded = with_quantile_band(test, actual).withColumn("abs_error", F.abs(_e(actual, predicted)))
    return stats.box_stats(banded, "abs_error", ["band"]).orderBy("band")


def prediction_band(test: DataFrame, rmse: Column, key: str = "booking_id",
                    actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """Per row: actual, predicted, residual, whether |residual| <= rmse, and the shared plot range."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    rng = test.agg(F.struct(F.least(F.min(a), F.min(p)).alias("lo"),
                            F.greatest(F.max(a), F.max(p)).alias("hi"))).scalar()
    return test.select(key, a.alias("actual"), p.alias("predicted"), (a - p).alias("residual"),
                       (F.abs(a - p) <= rmse).alias("within_rmse"),
                       rng.getField("lo").alias("range_min"), rng.getField("hi").alias("range_max"))


def prediction_summary(scored: DataFrame) -> DataFrame:
    """Means of actual, predicted, difference and percent difference, and the mean absolute difference."""
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg("total_amount").alias("mean_actual"),
                      F.avg("predicted_price").alias("mean_predicted"),
                      F.avg("price_difference").alias("mean_difference"),
                      F.avg("price_difference_pct").alias("mean_difference_pct"),
                      F.avg(F.abs("price_difference")).alias("mae"))


PRICE_RANGES = (("Budget", 0.0, 200.0), ("Standard", 200.0, 500.0), ("Premium", 500.0, 1000.0),
                ("Luxury", 1000.0, None))


def error_by_price_range(scored: DataFrame) -> DataFrame:
    """MAE and count per fixed price range of the actual price; a boundary value goes to the higher range."""
    v = F.col("total_amount").cast("double")
    label = None
    for name, lo, hi in PRICE_RANGES:
        cond = (v >= lo) if hi is None else ((v >= lo) & (v < hi))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return (scored.withColumn("price_range", label)
            .filter(F.col("price_range").isNotNull())
            .groupBy("price_range")
            .agg(F.avg(F.abs("price_difference")).alias("mae"), F.count(F.lit(1)).alias("count")))


def price_deviation_by_hotel(scored: DataFrame) -> DataFrame:
    """Per hotel: rows and mean (absolute, percent) differences between actual and predicted price."""
    return (scored.filter(F.col("hotel_id").isNotNull()).groupBy("hotel_id")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.avg("price_difference").alias("mean_difference"),
                 F.avg(F.abs("price_difference")).alias("mean_abs_difference"),
                 F.avg("price_difference_pct").alias("mean_difference_pct"))
            .orderBy("hotel_id"))


def price_anomalies(scored: DataFrame, threshold_pct: float) -> DataFrame:
    """Rows whose absolute percent difference is strictly above ``threshold_pct``."""
    return scored.filter(F.abs(F.col("price_difference_pct")) > F.lit(float(threshold_pct)))
