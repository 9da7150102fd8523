"""Whole jobs: the feature job, the training flow, its three-stage variant and the change trigger.

Each flow writes its outputs (tables, model, reports) under a run folder of
the shared checkpoint root and returns its headline result as a DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions.expressions import nans_to_nulls
from pricewatch.operators import clean as C
from pricewatch.operators import model as M
from pricewatch.operators import moments as MO
from pricewatch.operators import profile as P
from pricewatch.operators import tables as TB
from pricewatch.operators.features import FeatureEncoder
from pricewatch.plans import listings as L
from pricewatch.plans import training as T
from pricewatch.sources import storage


# ---------------------------------------------------------------- feature job

def build_feature_table(spark: SparkSession, data_dir: str, root: str | None = None, version: int = 1) -> DataFrame:
    """Load, clean, engineer, select features, key and store the table with its quality report."""
    root = root or storage.run_folder(spark, "feature_job")
    raw = L.ingest_listings(spark, data_dir)
    cleaned = L.cleaning(spark, data_dir)
    feats = L.engineer(cleaned.data)
    folds = T.fold_moments(feats, F.floor(F.col(config.KEY) / 5) % 5)
    selection = MO.rfecv(folds, min_features=5)
    chosen = [f for f, keep in zip(selection.features, selection.support) if keep]
    order = [config.EVENT_TIME, config.KEY] + [c for c in feats.columns if c not in (config.EVENT_TIME, config.KEY)]
    keyed = TB.assign_keys(feats, order).select("car_id", config.KEY, config.EVENT_TIME, config.LABEL, *chosen)
    TB.write_feature_group(keyed, root, "car_price_features", version, ["car_id"], config.EVENT_TIME,
                           "cleaned, engineered and selected listing features")
    funnel = (L.stage_summary("raw", raw).unionByName(L.stage_summary("cleaned", cleaned.data))
              .unionByName(L.stage_summary("engineered", feats)).unionByName(L.stage_summary("selected", keyed)))
    storage.write_table(funnel, storage.join_path(root, "reports", "stage_funnel"), fmt="json")
    storage.write_table(cleaned.steps, storage.join_path(root, "reports", "cleaning_steps"), fmt="json")
    storage.write_table(cleaned.iqr, storage.join_path(root, "reports", "iqr_bounds"), fmt="json")
    storage.write_table(P.quality_score(raw), storage.join_path(root, "reports", "quality_score"), fmt="json")
    return TB.read_feature_group(spark, root, "car_price_features", version)


# ---------------------------------------------------------------- training flow

def train_price_model(spark: SparkSession, data_dir: str, root: str | None = None, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split, least squares, metrics, cross-validation, Shapley importance, gates, saved model."""
    root = root or storage.run_folder(spark, "training")
    feats = L.features_persisted(spark, data_dir)
    split = TB.seeded_split(feats, feats.columns, seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = M.LinearModel.fit(train, T.FEATURES, config.LABEL)
    model.metadata.update({"seed": seed, "label": config.LABEL, "keys": [config.KEY, config.EVENT_TIME]})
    model_path = storage.join_path(root, "model.json")
    model.save(spark, model_path)
    reloaded = M.LinearModel.load(spark, model_path)
    check = test.select(F.max(F.abs(model.prediction() - reloaded.prediction())).alias("d")).first()["d"]
    if check not in (None, 0.0):
        raise RuntimeError("the reloaded model does not reproduce its predictions")
    scored = split.withColumn("prediction", model.prediction())
    metrics = M.regression_metrics(scored, config.LABEL, "prediction", by="split").select(
        "split", "rows", "rmse", "mae", "r2", "mape", "residual_std").persist()
    folds = MO.compute_moments(train.withColumn("_fold", F.pmod(F.xxhash64(F.lit(seed + 1), *feats.columns), F.lit(5))),
                               T.FEATURES, config.LABEL, by="_fold")
    cv = T.cross_validate_frame(spark, folds)
    shap = M.shap_importance(M.shap_values(model, test, train, [config.KEY, config.EVENT_TIME]))
    by_split = {r["split"]: r.asDict() for r in metrics.collect()}
    cv_std = float(np.std([r["rmse"] for r in cv.collect()]))
    gates = T.gates_frame(spark, by_split["train"], by_split["test"], cv_std, len(model.features))
    for name, frame in (("metrics", metrics), ("cross_validation", cv), ("shap_importance", shap), ("gates", gates)):
        storage.write_table(frame, storage.join_path(root, "reports", name), fmt="json")
    return metrics


# ---------------------------------------------------------------- three-stage variant

def three_stage_features(raw: DataFrame, fit_rows: DataFrame) -> tuple[DataFrame, FeatureEncoder]:
    """Stage 1 preprocessing fitted on the train rows: imputation and encoding, accidents kept.

    There is no deduplication or outlier removal; unknown service levels stay
    null in the encoding and are then filled with the train median.
    """
    medians = C.MedianImputer.fit(fit_rows, config.NUMERIC_ATTRIBUTES)
    modes = C.ModeImputer.fit(fit_rows, config.TEXT_ATTRIBUTES)
    encoder = FeatureEncoder(service_default=None, keep_accidents=True)
    feats = encoder.transform(C.coerce_types(modes.transform(medians.transform(raw))),
                              passthrough=[config.KEY, config.EVENT_TIME, config.LABEL, "split"])
    return feats, encoder


def train_three_stage_variant(spark: SparkSession, data_dir: str, root: str | None = None, seed: int = 42) -> DataFrame:
    """Split first, preprocess on train, select at least five features, fit on z-scores, evaluate."""
    root = root or storage.run_folder(spark, "three_stage")
    raw = nans_to_nulls(L.ingest_listings(spark, data_dir).select(config.KEY, config.EVENT_TIME,
                                                                  *config.REQUIRED_ATTRIBUTES))
    raw = C.fill_constant(raw, {"service_history": "None"})
    split = TB.seeded_split(raw, raw.columns, seed).persist(StorageLevel.MEMORY_AND_DISK)
    feats, encoder = three_stage_features(split, split.where(F.col("split") == "train"))
    names = encoder.feature_names
    service_fill = feats.where(F.col("split") == "train").select("service_history_encoded")
    med = C.MedianImputer.fit(service_fill, ["service_history_encoded"]).medians["service_history_encoded"]
    feats = feats.withColumn("service_history_encoded",
                             F.coalesce(F.col("service_history_encoded").cast("double"), F.lit(med or 0.0)))
    feats = storage.cut_lineage(feats)
    train = feats.where(F.col("split") == "train")
    test = feats.where(F.col("split") == "test")
    storage.write_table(train, storage.join_path(root, "stage1", "train.parquet"))
    storage.write_table(test, storage.join_path(root, "stage1", "test.parquet"))
    shuffled = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in train.columns]), F.lit(5))
    folds = MO.compute_moments(train.withColumn("_fold", shuffled), names, config.LABEL, by="_fold")
    selection = MO.rfecv(folds, min_features=5)
    chosen = [f for f, keep in zip(selection.features, selection.support) if keep]
    storage.write_json(spark, storage.join_path(root, "stage2", "selected_features.json"), chosen)
    model = M.LinearModel.fit(train, chosen, config.LABEL, standardize=True)
    model.save(spark, storage.join_path(root, "stage3", "model.json"))
    scored = test.select(*chosen, config.LABEL).withColumn("prediction", model.prediction())
    m = M.regression_metrics(scored, config.LABEL, "prediction").first()
    sub = {k: v.subset([v.names.index(c) for c in chosen] + [len(v.names) - 1]) for k, v in folds.items()}
    cv = T.cross_validation_rows(sub)
    r2s = np.array([r[4] for r in cv], dtype=float)
    row = (train.count(), test.count(), len(chosen), m["r2"], m["rmse"], m["mae"], m["mape"], float(np.nanmean(r2s)), float(np.nanstd(r2s)),
           float(np.nanmin(r2s)), float(np.nanmax(r2s)))
    out = spark.createDataFrame([row], "train_rows bigint, test_rows bigint, n_features bigint, "
                                       "r2 double, rmse double, mae double, mape double, "
                                       "cv_r2_mean double, cv_r2_std double, cv_r2_min double, cv_r2_max double")
    storage.write_table(out, storage.join_path(root, "stage3", "evaluation"), fmt="json")
    return out


# ---------------------------------------------------------------- change trigger

def daily_fingerprints(raw: DataFrame, loaded_col: str = "loaded_at") -> DataFrame:
    """Fingerprint of the collection as loaded at each day's end, from cumulative per-day aggregates.

    Every fingerprint part is additive over arriving rows (counts, hash sums,
    sums of values and squares) or a running extreme, so one pass builds the
    per-day deltas and a window over the small day table accumulates them.
    """
    numeric = P.numeric_columns(raw)
    h1, h2 = P.row_hash_pair(raw)
    day = F.to_date(loaded_col)
    vals = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in numeric}
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(h1.cast("decimal(20,0)")).alias("h1"),
            F.sum(h2.cast("decimal(20,0)")).alias("h2")]
    for i, c in enumerate(numeric):
        v = vals[c]
        aggs += [F.count(v).alias(f"k{i}"), F.sum(v).alias(f"s{i}"), F.sum(v * v).alias(f"q{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    per_day = raw.groupBy(day.alias("day")).agg(*aggs)
    span = per_day.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("day"))
    grid = days.join(per_day, "day", "left")
    # One row per day: the window runs over the day table, not over listings.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = [F.coalesce(F.sum("n").over(w), F.lit(0)).alias("row_count"),
           F.coalesce(F.sum("h1").over(w), F.lit(0)).cast("string").alias("h1"),
           F.coalesce(F.sum("h2").over(w), F.lit(0)).cast("string").alias("h2")]
    for i, c in enumerate(numeric):
        k, s, q = F.sum(f"k{i}").over(w), F.sum(f"s{i}").over(w), F.sum(f"q{i}").over(w)
        cum += [(s / k).alias(f"mean_{c}"),
                F.when(k > 1, F.sqrt(F.greatest((q - s * s / k) / (k - 1), F.lit(0.0)))).alias(f"std_{c}"),
                F.min(f"lo{i}").over(w).alias(f"min_{c}"), F.max(f"hi{i}").over(w).alias(f"max_{c}")]
    return grid.select("day", *cum)


def change_trigger_frame(fp: DataFrame) -> DataFrame:
    parts = [c for c in fp.columns if c != "day"]
    w = Window.orderBy("day")
    differs = None
    for c in parts:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        differs = d if differs is None else differs | d
    first = F.lag("day").over(w).isNull()
    changed = first | differs
    return fp.select("day", F.col("row_count").cast("long"), changed.alias("changed")) \
        .withColumn("trigger", F.col("changed") & (F.col("row_count") > 0))


def change_trigger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per day: rows loaded so far, whether the fingerprint changed, and whether that triggers a run."""
    root = root or storage.run_folder(spark, "change_trigger")
    fp = storage.cut_lineage(daily_fingerprints(L.raw_listings(spark, data_dir)))
    storage.write_table(fp, storage.join_path(root, "fingerprints"))
    decisions = change_trigger_frame(fp).persist()
    last = decisions.where("trigger").agg(F.max("day").alias("last_trigger_day"))
    storage.write_table(last, storage.join_path(root, "last_trigger"), fmt="json")
    return decisions
