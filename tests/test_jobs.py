"""Laws of the jobs over the small test tables."""

import pytest
from pyspark.sql import functions as F

from pricewatch.operators import scoring as S
from pricewatch.operators import tables as TB
from pricewatch.plans import flows, listings, scoring, tables, training


def test_clean_listings_schema_and_rules(spark, small_dir):
    clean = listings.clean_listings(spark, small_dir)
    assert [f"{f.name}:{f.dataType.simpleString()}" for f in clean.schema.fields] == [
        "listing_id:bigint", "listed_at:timestamp", "price_usd:double", "make_year:bigint", "mileage_kmpl:double",
        "engine_cc:double", "fuel_type:string", "owner_count:double", "brand:string", "transmission:string",
        "color:string", "insurance_valid:string", "service_history:string", "accidents_reported:bigint"]
    bad = clean.where((F.col("price_usd") < 0) | ~F.col("make_year").between(1900, 2025) | (F.col("accidents_reported") < 0))
    assert bad.count() == 0
    assert clean.count() == clean.dropDuplicates().count()


def test_engineered_columns(spark, small_dir):
    feats = listings.engineer_listing_features(spark, small_dir)
    assert feats.columns[:3] == ["listing_id", "listed_at", "price_usd"]
    assert feats.columns[3:] == training.FEATURES and len(training.FEATURES) == 24


def test_split_is_reproducible_under_repartitioning(spark, small_dir):
    feats = listings.engineer_listing_features(spark, small_dir)
    a = TB.seeded_split(feats, feats.columns).groupBy("split").count().collect()
    b = TB.seeded_split(feats.repartition(7), feats.columns).groupBy("split").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    other = TB.seeded_split(feats, feats.columns, seed=7)
    same = TB.seeded_split(feats, feats.columns)
    diff = same.join(other.withColumnRenamed("split", "s2"), feats.columns).where(F.col("split") != F.col("s2")).count()
    assert diff > 0
    share = dict(map(tuple, a))["test"] / feats.count()
    assert abs(share - 0.2) < 0.05


def test_upsert_is_idempotent(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    feats = listings.engineer_listing_features(spark, small_dir)
    early = feats.where(F.col("listed_at") < "2024-10-01")
    late = feats.where(F.col("listed_at") >= "2024-10-01")
    TB.write_feature_group(early, root, "g", 1, ["listing_id"], "listed_at")
    assert not TB.write_feature_group(late, root, "g", 1, ["listing_id"], "listed_at")
    v2 = TB.upsert_feature_group(spark, root, "g", 1, late, "listing_id", "listed_at")
    v3 = TB.upsert_feature_group(spark, root, "g", v2, late, "listing_id", "listed_at")
    a = TB.read_feature_group(spark, root, "g", v2)
    b = TB.read_feature_group(spark, root, "g", v3)
    assert a.count() == b.count() == feats.select("listing_id").distinct().count()
    assert a.exceptAll(b).count() == 0
    with pytest.raises(FileNotFoundError):
        TB.read_feature_group(spark, root, "g", 9)


def test_a_request_scores_the_same_alone_and_in_a_batch(spark, small_dir):
    scorer = scoring.reference_scorer(spark, small_dir)
    reqs = scoring.requests(spark, small_dir)
    batch = S.score_requests(reqs, scorer, ["request_id"]).dropDuplicates(["request_id"])
    one_id = batch.where(F.col("status") != "error").first().request_id
    alone = S.score_requests(reqs.where(F.col("request_id") == one_id).limit(1), scorer, ["request_id"]).first()
    in_batch = batch.where(F.col("request_id") == one_id).first()
    assert alone == in_batch


def test_invalid_requests_are_quarantined_not_dropped(spark, small_dir):
    scored = scoring.score_batch(scoring.requests(spark, small_dir), scoring.reference_scorer(spark, small_dir))
    assert scored.count() == scoring.requests(spark, small_dir).count()
    bad = scored.where(F.col("status") == "error")
    assert bad.where(F.col("predicted_price").isNotNull() | (F.col("confidence") != 0) | (F.size("errors") == 0)).count() == 0


def test_reference_sample_size_and_membership(spark, small_dir):
    sample = tables.reference_sample(spark, small_dir, n=100)
    assert sample.count() == 100
    feats = listings.engineer_listing_features(spark, small_dir).drop("listing_id", "listed_at")
    assert sample.exceptAll(feats).count() == 0


def test_change_trigger_first_day_triggers(spark, small_dir):
    out = flows.change_trigger(spark, small_dir).orderBy("day").collect()
    assert out[0].changed and out[0].trigger
    assert all(a.row_count <= b.row_count for a, b in zip(out, out[1:]))
    assert all(not r.changed for r, prev in zip(out[1:], out) if r.row_count == prev.row_count)


def test_scoring_plan_has_no_shuffle_and_no_python(spark, small_dir):
    scorer = scoring.reference_scorer(spark, small_dir)
    plan = S.score_requests(scoring.requests(spark, small_dir), scorer, ["request_id"])._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    from pricewatch.plans import drift as PD

    df = PD.recent_raw(spark, small_dir).select("price_usd")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(listed_at), GreaterThanOrEqual(listed_at" in plan
    assert "ReadSchema: struct<listed_at:timestamp,price_usd:double>" in plan


def test_selection_methods_keep_features_in_table_order(spark, small_dir):
    report = {r.method: r for r in training.compare_selection_methods(spark, small_dir).collect()}
    assert set(report) == set(training.SELECTION_METHODS)
    for r in report.values():
        assert r.selected == [f for f in training.FEATURES if f in r.selected] and r.n_selected == len(r.selected) > 0
        assert r.reduction_pct == pytest.approx(100 * (24 - r.n_selected) / 24)
    feats = listings.engineer_listing_features(spark, small_dir)
    assert training.select_features(feats, "correlation").columns == [*report["correlation"].selected, "price_usd"]
    with pytest.raises(ValueError, match="unknown"):
        training.select_features(feats, "best")
