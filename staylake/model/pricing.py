"""Price-model jobs: train and store the model, score bookings, and evaluate the fit.

Each job takes a SparkSession and the folder of raw landing tables. Training
uses the IQR-filtered training rows split 80/20 by booking id. The model, its
column configuration and its metrics record are stored together, as one version
under the lake root of that input folder, which is published once it is complete.
Evaluation jobs reload the published model and train one first only if there is
none yet; ``stored_model_scoring`` and ``price_rate_card`` never train.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake import jobs
from staylake.config import dataset_root, materialize
from staylake.functions.columns import season_of_month
from staylake.model import evaluation as ev
from staylake.model.price_model import (FEATURES, PREDICTION, ForestParams, ModelConfig, PriceModel,
                                        feature_importance, fit_price_model, load_encoder, load_model, save_model, score)
from staylake.model.tuning import compare_settings
from staylake.operators import stats
from staylake.operators.cleaning import select_available
from staylake.plans import mart
from staylake.sources.lake import read_layer, write_layer
from staylake.sources.landing import input_fingerprint
from staylake.sources.versions import new_version, publish, published

SCORED_COLUMNS = ["booking_id", "customer_id", "hotel_id", "room_id", "total_amount", "predicted_price",
                  "price_difference", "price_difference_pct", "duration_of_stay", "booking_month", "season"]

# Percent deviation beyond which the anomaly report lists a booking.
ANOMALY_REPORT_THRESHOLD_PCT = 50.0


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the model of these tables is stored; changed files have a model of their own."""
    return f"{dataset_root(spark, tables_dir)}/models/price_model/{input_fingerprint(spark, tables_dir)}"


def _metrics_path(spark, tables_dir):
    return f"{published(spark, model_path(spark, tables_dir))}/metrics"


def _scored(model, rows: DataFrame) -> DataFrame:
    out = score(model, rows)
    actual = F.col(model.config.target).cast("double")
    diff = actual - F.col(PREDICTION)
    return out.withColumns({
        "total_amount": actual,
        "price_difference": diff,
        "price_difference_pct": F.try_divide(diff, actual) * F.lit(100.0),
    })


def _metrics_record(spark, metrics: DataFrame, importances: list[tuple[str, float]]) -> DataFrame:
    def pick(split, c):
        return F.max(F.when(F.col("split") == split, F.col(c)))
    imp = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(float(w)).alias("importance"))
                    for n, w in importances])
    return metrics.agg(pick("train", "r2").alias("train_r2"), pick("test", "r2").alias("test_r2"),
                       pick("train", "rmse").alias("train_rmse"), pick("test", "rmse").alias("test_rmse"),
                       pick("train", "mae").alias("train_mae"), pick("test", "mae").alias("test_mae"),
                       F.coalesce(pick("train", "rows"), F.lit(0)).cast("long").alias("training_samples"),
                       F.coalesce(pick("test", "rows"), F.lit(0)).cast("long").alias("test_samples"),
                       imp.alias("feature_importance"))


def train_and_store(spark: SparkSession, tables_dir: str, params: ForestParams | None = None) -> DataFrame:
    """Fits the forest on the train split, stores model, configuration and metrics; returns the metrics."""
    config = ModelConfig()
    rows = jobs.split_rows(spark, tables_dir).persist()
    try:
        model = fit_price_model(rows.filter(F.col("split") == "train"), config, params)
        version = new_version(model_path(spark, tables_dir))
        save_model(model, version)
        scored = materialize(_scored(model, rows))
        metrics = ev.regression_metrics(scored, "total_amount", PREDICTION).persist()
        record = _metrics_record(spark, metrics, feature_importance(model))
        record.write.parquet(f"{version}/metrics")
        publish(spark, version)
        _SCORED[(spark.sparkContext.applicationId, version)] = scored
        metrics.unpersist()
    finally:
        rows.unpersist()
    return spark.read.parquet(_metrics_path(spark, tables_dir)).select(
        F.explode(F.array(
            F.struct(F.lit("train").alias("split"), F.col("training_samples").alias("rows"),
                     F.col("train_r2").alias("r2"), F.col("train_rmse").alias("rmse"),
                     F.col("train_mae").alias("mae")),
            F.struct(F.lit("test").alias("split"), F.col("test_samples").alias("rows"),
                     F.col("test_r2").alias("r2"), F.col("test_rmse").alias("rmse"),
                     F.col("test_mae").alias("mae")))).alias("m")).select("m.*")


# Models loaded in this process and their scored rows, by session and version folder.
_LOADED: dict[tuple[str, str], PriceModel] = {}
_SCORED: dict[tuple[str, str], DataFrame] = {}


class NoStoredModel(LookupError):
    """No price model has been trained on the tables as they are now."""


def published_model(spark: SparkSession, tables_dir: str) -> PriceModel:
    """The published model for this input; raises ``NoStoredModel`` if there is none."""
    version = published(spark, model_path(spark, tables_dir))
    if version is None:
        raise NoStoredModel(f"no price model is stored for {tables_dir}; run price_model_training first")
    key = (spark.sparkContext.applicationId, version)
    if key not in _LOADED:
        _LOADED[key] = load_model(spark, version)
    return _LOADED[key]


def stored_model(spark: SparkSession, tables_dir: str) -> PriceModel:
    """The published model for this input; trains and publishes one first if there is none."""
    trained_version(spark, tables_dir)
    return published_model(spark, tables_dir)


def trained_version(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the published model for this input; trains and publishes one first if there is none."""
    if published(spark, model_path(spark, tables_dir)) is None:
        train_and_store(spark, tables_dir)
    return published(spark, model_path(spark, tables_dir))


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered rows with their split and the published model's prediction, scored once per version.

    The scored rows are materialized as a table in the checkpoint folder:
    evaluation jobs read them several times (quantiles, then aggregates), and
    the forest runs over the rows once for every job of this process that
    evaluates the same model, the job that trained it included.
    """
    key = (spark.sparkContext.applicationId, trained_version(spark, tables_dir))
    if key not in _SCORED:
        _SCORED[key] = materialize(_scored(published_model(spark, tables_dir), jobs.split_rows(spark, tables_dir)))
    return _SCORED[key]


def _test_rows(spark, tables_dir) -> DataFrame:
    s = scored_rows(spark, tables_dir).filter(F.col("split") == "test")
    return ev.with_residual(s, "total_amount", PREDICTION)


# ---------------------------------------------------------------- jobs

def price_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and stores the price forest; returns rows, R², RMSE and MAE per split."""
    return train_and_store(spark, tables_dir)


def price_model_tuning(spark: SparkSession, tables_dir: str, settings: tuple[tuple[int, int], ...] = ((50, 8), (100, 12)), folds: int = 3,
                       seed: int = 42, params: ForestParams | None = None) -> DataFrame:
    """Cross-validates (trees, max_depth) settings of the price forest, the production model's always included, and names the best.

    Uses the train rows only. Nothing is stored or published.
    """
    current = params or ForestParams()
    train = jobs.split_rows(spark, tables_dir).filter(F.col("split") == "train")
    return compare_settings(train, [(current.num_trees, current.max_depth), *settings], folds, seed, params=current)


def model_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metrics record of the model: six fit metrics, sample counts, importances."""
    trained_version(spark, tables_dir)
    return spark.read.parquet(_metrics_path(spark, tables_dir))


def price_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every filtered booking and writes bookings_with_predictions to Gold (overwriting)."""
    out = select_available(scored_rows(spark, tables_dir), SCORED_COLUMNS)
    root = dataset_root(spark, tables_dir)
    write_layer(out, root, "gold", "bookings_with_predictions")
    return read_layer(spark, root, "gold", "bookings_with_predictions")


def stored_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reloads the published model and scores every feature row whose numeric inputs are all known. Trains nothing."""
    model = published_model(spark, tables_dir)
    rows = mart.booking_features(jobs.mart_rows(spark, tables_dir))
    known = F.lit(True)
    for c in model.config.numeric:
        known = known & F.col(c).isNotNull()
    return score(model, rows.filter(known)).select("booking_id", PREDICTION)


def price_rate_card(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2026, 1, 1), last_day: dt.date = dt.date(2026, 12, 31),
                    nights: tuple[int, ...] = (1, 3, 7), days_in_advance: int = 30) -> DataFrame:
    """Predicted prices of whole stays for every offer, check-in day from ``first_day`` to ``last_day`` and length of stay.

    Offers are the hotels' kinds of room (type and occupancy), booked or not. Trains nothing. The model sees only a day's month and
    whether it is a weekend, so each such combination is scored once and its price joined to the days.
    """
    model = published_model(spark, tables_dir)
    rooms, hotels = jobs.silver_rooms(spark, tables_dir), jobs.silver_hotels(spark, tables_dir)
    offers = (rooms.select("hotel_id", "room_type_desc", "max_occupancy").filter("max_occupancy is not null").distinct()
              .join(hotels.select("hotel_id", "stars", F.col("country").alias("hotel_country")).filter("stars is not null"), "hotel_id"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("checkin_date"))
    calendar = days.select("checkin_date", *mart.calendar_features(F.col("checkin_date")))
    # A null country is a value of its own here, so the rooms' attributes are joined as one text.
    look = F.to_json(F.struct("room_type_desc", "max_occupancy", "stars", "hotel_country")).alias("look")
    offers = materialize(offers.select("*", look))
    kinds = offers.select("look", "room_type_desc", "max_occupancy", "stars", "hotel_country").distinct()
    for name, values in (("booking_month", range(1, 13)), ("is_weekend", (0, 1)), ("duration_of_stay", sorted(set(nights)))):
        kinds = kinds.select("*", F.explode(F.array(*[F.lit(v) for v in values])).alias(name))
    priced = score(model, kinds.withColumns({"season": season_of_month("booking_month"), "days_in_advance": F.lit(days_in_advance)}))
    dated = priced.select("look", "booking_month", "is_weekend", F.col("duration_of_stay").alias("nights"), PREDICTION).join(
        F.broadcast(calendar), ["booking_month", "is_weekend"])
    return offers.select("hotel_id", "room_type_desc", "max_occupancy", "look").join(dated, "look").select(
        "hotel_id", "room_type_desc", "max_occupancy", "checkin_date", "nights", PREDICTION)


def model_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded input vector of every filtered row, as an array of doubles, with its split."""
    out = load_encoder(trained_version(spark, tables_dir)).transform(jobs.split_rows(spark, tables_dir))
    return out.select("booking_id", "split", vector_to_array(F.col(FEATURES)).alias("features"))


def _importances(spark, tables_dir) -> DataFrame:
    return spark.read.parquet(_metrics_path(spark, tables_dir)).select(
        F.posexplode("feature_importance").alias("pos", "fi")).select("pos", "fi.*")


def feature_importance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of every encoded input, descending."""
    trained_version(spark, tables_dir)
    return _importances(spark, tables_dir).orderBy(F.col("importance").desc(), "feature") \
        .select("feature", "importance")


def top_features(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The k most important inputs, ranked from 1."""
    trained_version(spark, tables_dir)
    ranked = _importances(spark, tables_dir).orderBy(F.col("importance").desc(), "feature").limit(k)
    order = Window.orderBy(F.col("importance").desc(), "feature")
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "importance")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², RMSE and MAE of the stored model per split."""
    return ev.regression_metrics(scored_rows(spark, tables_dir), "total_amount", PREDICTION)


def fit_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train-test gaps, a grade for test R² and an overfitting flag."""
    return ev.fit_assessment(regression_metrics(spark, tables_dir))


def feature_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether stay duration dominates the importances."""
    return ev.feature_dominance(feature_importance_report(spark, tables_dir))


def residual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of the test residuals, with a bias flag."""
    return ev.residual_summary(_test_rows(spark, tables_dir))


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of the test residuals in 30 bins."""
    return stats.histogram(_test_rows(spark, tables_dir), "residual", 30)


def residual_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of the test residuals on 200 points."""
    return stats.kernel_density(_test_rows(spark, tables_dir), "residual", 200)


def residual_qq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test residual quantiles against standard normal quantiles, with the fitted line."""
    return ev.residual_qq(_test_rows(spark, tables_dir))


def residual_normality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jarque-Bera normality test over every test residual."""
    return ev.residual_normality(_test_rows(spark, tables_dir))


def heteroscedasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual spread at high against low predictions."""
    return ev.heteroscedasticity(_test_rows(spark, tables_dir), PREDICTION)


def error_by_quantile_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute test error per quintile band of the actual price."""
    return ev.error_by_quantile_band(_test_rows(spark, tables_dir), "total_amount", PREDICTION)


def error_box_stats_by_quantile_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of the absolute test error per quintile band."""
    return ev.error_box_stats_by_quantile_band(_test_rows(spark, tables_dir), "total_amount", PREDICTION)


def prediction_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test row: actual, predicted, residual and whether it lies within one test RMSE."""
    test = _test_rows(spark, tables_dir)
    rmse = ev.regression_metrics(test, "total_amount", PREDICTION).select("rmse").scalar()
    return ev.prediction_band(test, rmse, "booking_id", "total_amount", PREDICTION)


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average actual, predicted and deviation over all scored rows."""
    return ev.prediction_summary(scored_rows(spark, tables_dir))


def error_by_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE per fixed price range."""
    return ev.error_by_price_range(scored_rows(spark, tables_dir))


def price_deviation_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel: how far actual prices sit from the predictions."""
    return ev.price_deviation_by_hotel(scored_rows(spark, tables_dir))


def price_anomalies(spark: SparkSession, tables_dir: str, threshold_pct: float) -> DataFrame:
    """Scored bookings whose absolute percent deviation is above ``threshold_pct``."""
    return ev.price_anomalies(scored_rows(spark, tables_dir).select(*SCORED_COLUMNS), threshold_pct)


def price_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored bookings priced more than ANOMALY_REPORT_THRESHOLD_PCT percent away from the prediction."""
    return price_anomalies(spark, tables_dir, ANOMALY_REPORT_THRESHOLD_PCT)
