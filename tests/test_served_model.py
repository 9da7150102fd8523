"""Monitoring and retraining of the serving model, on the small tables and against direct computations."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.operators.model import LinearModel
from pricewatch.plans import listings, served_model, training
from pricewatch.sources import storage


def test_a_window_checked_again_replaces_its_check(spark, small_dir, tmp_path):
    root = str(tmp_path / "history")
    whole = served_model.monitor_served_model(spark, small_dir, root).collect()
    windows = sorted(r["window_start"] for r in whole)
    assert len(windows) == 14 and windows[0] == datetime.datetime(2024, 10, 1)
    again = served_model.monitor_served_model(spark, small_dir, root, [windows[3]]).collect()
    assert sorted(map(str, again)) == sorted(map(str, whole))
    assert spark.read.parquet(root + "/checks").count() == 15
    scores = storage.read_history(spark, root + "/drift_scores", ["window_start", "column_name"])
    assert scores.count() == 14 * len(training.FEATURES)


def test_model_checks_on_hand_worked_pairs(spark):
    before, first, second = None, datetime.datetime(2024, 10, 1), datetime.datetime(2024, 10, 8)
    pairs = [(before, 10.0, 11.0), (before, 20.0, 19.0), (first, 10.0, 11.0), (first, 20.0, 19.0), (second, 30.0, 10.0)]
    found = served_model.model_checks(spark.createDataFrame(pairs, "window_start timestamp, predicted double, sold double"))
    rows = {r["window_start"]: r for r in found.collect()}
    assert (rows[first]["n_pairs"], rows[first]["model_drift_detected"], rows[first]["failed_tests"]) == (2, False, 0)
    # r2 over one pair is undefined: it neither degrades nor fails, the five other metrics fail.
    assert (rows[second]["n_pairs"], rows[second]["model_drift_detected"], rows[second]["failed_tests"]) == (1, False, 5)


def test_retraining_follows_its_rules_and_keeps_accepted_models(spark, small_dir, tmp_path):
    root = str(tmp_path / "loop")
    checks = served_model.retrain_on_drift(spark, small_dir, root).orderBy("month").collect()
    assert [c["month"].month for c in checks] == list(range(1, 13))
    serving = datetime.date(2024, 1, 1)
    features = listings.engineer_listing_features(spark, small_dir)
    for check in checks:
        assert check["trained_before"] == serving
        assert (check["accepted"] is None) == (not check["retrain"])
        assert check["retrain"] or not (check["dataset_drift"] or check["n_drifted"] > 3)
        if check["accepted"]:
            serving = served_model.month_after(check["month"])
    last = checks[-1]
    model = LinearModel.load(spark, served_model.model_path(root, last["trained_before"]))
    assert model.features == training.FEATURES
    rows = features.toPandas()
    before = rows[(rows["listed_at"] < str(last["trained_before"])) & (rows["listing_id"] % 5 != 0)]
    design = np.column_stack([np.ones(len(before)), before[training.FEATURES].astype(float)])
    plain = np.linalg.lstsq(design, before["price_usd"].astype(float), rcond=None)[0]
    month = rows[(rows["listed_at"] >= "2024-12-01") & (rows["listed_at"] < "2025-01-01")]
    error = month["price_usd"] - plain[0] - month[training.FEATURES].astype(float) @ plain[1:]
    assert last["rows"] == len(month)
    assert last["rmse"] == pytest.approx(float(np.sqrt((error ** 2).mean())), rel=1e-6)
    stored = features.where(F.col("listed_at") >= "2024-12-01").select(F.sqrt(F.avg((F.col("price_usd") - model.prediction()) ** 2)))
    assert stored.first()[0] == pytest.approx(last["rmse"], rel=1e-6)
