"""Jobs around the stored price model, with a small forest on small tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.model import pricing
from staylake.model.price_model import ForestParams, ModelConfig, feature_names, fit_price_model, score
from staylake.plans import mart
from staylake.sources.versions import published, published_versions

SMALL = ForestParams(num_trees=6, max_depth=5, forests=2)


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    return [tuple(r) for r in pricing.train_and_store(spark, sf0001, SMALL).collect()]


def test_scoring_needs_a_stored_model(spark, odd):
    with pytest.raises(pricing.NoStoredModel):
        pricing.stored_model_scoring(spark, odd)


def test_metrics_of_the_stored_model(spark, sf0001, trained):
    assert [tuple(r) for r in pricing.regression_metrics(spark, sf0001).orderBy(F.desc("split")).collect()] == [pytest.approx(r) for r in trained]
    record = pricing.model_metrics_report(spark, sf0001).first()
    assert (record["training_samples"], record["train_r2"], record["train_rmse"], record["train_mae"]) == trained[0][1:]
    assert (record["test_samples"], record["test_r2"], record["test_rmse"], record["test_mae"]) == trained[1][1:]
    importances = sorted(((-i["importance"], i["feature"]) for i in record["feature_importance"]))
    assert [(r["rank"], -r["importance"], r["feature"]) for r in pricing.top_features(spark, sf0001, 4).collect()] == [
        (i + 1, *x) for i, x in enumerate(importances[:4])]


def test_rows_scored_in_training_are_not_scored_again(spark, sf0001, monkeypatch):
    pricing.train_and_store(spark, sf0001, SMALL)
    monkeypatch.delattr(pricing, "score")
    assert pricing.scored_rows(spark, sf0001).filter("predicted_price > 0").count() == jobs.iqr_filter(spark, sf0001).count()


def test_scores_and_exported_predictions(spark, sf0001, trained):
    exported = pricing.price_model_scoring(spark, sf0001)
    assert exported.columns == pricing.SCORED_COLUMNS
    stored = {(r["booking_id"], r["predicted_price"]) for r in pricing.stored_model_scoring(spark, sf0001).collect()}
    rows = exported.collect()
    assert len(rows) == jobs.iqr_filter(spark, sf0001).count() and all((r["booking_id"], r["predicted_price"]) in stored for r in rows)
    assert all(r["price_difference"] == r["total_amount"] - r["predicted_price"] for r in rows)
    assert all(r["price_difference_pct"] == pytest.approx(100 * r["price_difference"] / r["total_amount"]) for r in rows)


def test_feature_vectors(spark, sf0001, trained):
    names = feature_names(pricing.published_model(spark, sf0001))
    rows = {r["booking_id"]: r for r in jobs.split_rows(spark, sf0001).collect()}
    train = [r for r in jobs.split_rows(spark, sf0001).collect() if r["split"] == "train"]
    scale = {c: (np.mean(v := [r[c] for r in train if r[c] is not None]), np.std(v)) for c in mart.NUMERIC_INPUTS}
    assert names[:5] == mart.NUMERIC_INPUTS and names[5:] == [f"{c}_{v}" for c in mart.CATEGORICAL_INPUTS for v in sorted({str(r[c]) for r in train if r[c] is not None})]
    for found in pricing.model_feature_matrix(spark, sf0001).limit(50).collect():
        r = rows[found["booking_id"]]
        numbers = [0.0 if r[c] is None else (r[c] - scale[c][0]) / scale[c][1] for c in mart.NUMERIC_INPUTS]
        levels = [float(name == f"{c}_{r[c]}") for c in mart.CATEGORICAL_INPUTS for name in names[5:] if name.startswith(f"{c}_")]
        assert found["features"] == pytest.approx([*numbers, *levels])


def test_the_order_of_the_rows_does_not_matter(spark, sf0001):
    rows = jobs.iqr_filter(spark, sf0001)
    prices = []
    for ordered in (rows.repartition(1).sortWithinPartitions("booking_id"), rows.repartition(5).sortWithinPartitions(F.desc("total_amount"))):
        model = fit_price_model(ordered, ModelConfig(), SMALL)
        prices.append(sorted((r["booking_id"], r["predicted_price"]) for r in score(model, rows).collect()))
    assert prices[0] == prices[1]


def test_rate_card_quotes_what_scoring_gives(spark, sf0001, trained):
    card = pricing.price_rate_card(spark, sf0001, dt.date(2026, 2, 27), dt.date(2026, 3, 2), (2, 5)).collect()
    hotels = {h["hotel_id"]: h for h in jobs.clean_hotels(spark, sf0001).collect() if h["stars"] is not None}
    offers = {(r["hotel_id"], r["room_type_desc"], r["max_occupancy"]) for r in jobs.clean_rooms(spark, sf0001).collect()
              if r["max_occupancy"] is not None and r["hotel_id"] in hotels}
    days = [dt.date(2026, 2, 27) + dt.timedelta(i) for i in range(4)]
    assert sorted(tuple(r)[:5] for r in card) == sorted((*o, d, n) for o in offers for d in days for n in (2, 5))
    inputs = [(*o, d, n, hotels[o[0]]["stars"], hotels[o[0]]["country"], d.month, int(d.weekday() >= 5), "Winter" if d.month == 2 else "Spring", 30) for o in offers for d in days for n in (2, 5)]
    rows = spark.createDataFrame(inputs, "hotel_id string, room_type_desc string, max_occupancy int, day date, duration_of_stay int, stars int, hotel_country string, "
                                         "booking_month int, is_weekend int, season string, days_in_advance int")
    scored = score(pricing.published_model(spark, sf0001), rows).select("hotel_id", "room_type_desc", "max_occupancy", "day", "duration_of_stay", "predicted_price")
    assert sorted(map(tuple, card)) == sorted(map(tuple, scored.collect()))


def test_retraining_publishes_a_whole_new_version(spark, sf0001, trained, monkeypatch):
    path = pricing.model_path(spark, sf0001)
    before = published(spark, path)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(pricing, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        pricing.train_and_store(spark, sf0001, SMALL)
    assert published(spark, path) == before and pricing.model_metrics_report(spark, sf0001).count() == 1
    monkeypatch.undo()
    pricing.train_and_store(spark, sf0001, SMALL)
    assert published_versions(spark, path)[-2] == before != published(spark, path)


def test_feature_matrix_loads_no_trees(spark, sf0001, monkeypatch):
    pricing.train_and_store(spark, sf0001, SMALL)
    monkeypatch.delattr(pricing, "load_model")
    matrix = pricing.model_feature_matrix(spark, sf0001)
    assert matrix.filter(F.size("features") > 5).count() == jobs.iqr_filter(spark, sf0001).count()
