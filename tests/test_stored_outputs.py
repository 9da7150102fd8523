"""What jobs store beside their result can be read back."""

import pytest
from pyspark.sql import functions as F
from pricewatch.operators.features import FeatureEncoder
from pricewatch.plans import drift, flows, listings, scoring
from pricewatch.sources import storage


def test_each_monitoring_run_adds_to_the_history(spark, small_dir, tmp_path):
    root = str(tmp_path / "history")
    first = drift.monitor_listing_drift(spark, small_dir, root).first()
    drift.monitor_listing_drift(spark, small_dir, root)
    checks = storage.read_reports(spark, f"{root}/checks").collect()
    assert len(checks) == 2
    assert {(c.status, c.n_drifted) for c in checks} == {(first.status, first.n_drifted)}
    assert all(c.retrain == bool(c.reasons) and c.severity in ("low", "medium", "high") for c in checks)
    assert storage.read_reports(spark, f"{root}/column_drift").count() == 2 * first.n_columns


def test_snapshot_keeps_every_row_and_counts_warnings(spark, small_dir, tmp_path):
    snapshot = listings.snapshot_listings(spark, small_dir, str(tmp_path / "run"))
    raw = listings.raw_listings(spark, small_dir)
    assert snapshot.count() == raw.count() and snapshot.columns == raw.columns
    assert spark.read.json(str(tmp_path / "run" / "warnings")).count() == 4


def test_scorer_is_trained_once_and_reloaded(spark, small_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "scorer")
    trained = scoring.trained_scorer(spark, small_dir, root)
    monkeypatch.setattr(flows, "train_price_model", None)
    assert scoring.trained_scorer(spark, small_dir, root) == trained


def test_three_stage_variant_keeps_every_row(spark, small_dir):
    row = flows.train_three_stage_variant(spark, small_dir).first()
    assert row.train_rows + row.test_rows == listings.raw_listings(spark, small_dir).count()
    assert row.n_features >= 5 and row.cv_r2_min <= row.cv_r2_mean <= row.cv_r2_max


def test_requests_are_split_into_valid_ones_and_a_quarantine(spark, small_dir, tmp_path):
    path = str(tmp_path / "requests")
    verdicts = scoring.validate_requests(spark, small_dir, path)
    received = scoring.requests(spark, small_dir)
    valid, quarantine = (spark.read.parquet(f"{path}/valid={flag}") for flag in ("true", "false"))
    assert valid.select(*received.columns).unionByName(quarantine.select(*received.columns)).exceptAll(received).count() == 0
    assert valid.count() + quarantine.count() == received.count() == verdicts.count()
    assert valid.where(F.size("errors") > 0).count() == 0 and quarantine.where(F.size("errors") == 0).count() == 0


def test_feature_job_reports_and_keeps_its_vocabulary(spark, small_dir, tmp_path):
    rows = listings.engineer_listing_features(spark, small_dir, str(tmp_path)).toPandas()
    report = storage.read_json(spark, str(tmp_path / "report.json"))
    assert report["age"] == {"age_min": rows.car_age.min(), "age_max": rows.car_age.max(),
                             "age_mean": pytest.approx(rows.car_age.mean()), "rows": len(rows)}
    assert {(r["feature"], r["value"]): r["rows"] for r in report["levels"]} == {
        (c, v): n for c in ("has_accident", "service_history_encoded") for v, n in rows[c].value_counts().items()}
    encoder = FeatureEncoder.from_json(storage.read_text(spark, str(tmp_path / "vocabulary.json")))
    assert encoder.feature_names == [c for c in rows.columns if c not in ("listing_id", "listed_at", "price_usd")]
