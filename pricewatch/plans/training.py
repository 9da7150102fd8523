"""Training jobs on the engineered listing table: split, fit, evaluate, explain and gate.

Most jobs use a deterministic split on the key (test rows have
``listing_id % 5 == 0``), so every job sees the same train and test rows; the
training flow itself uses a seeded hash split.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.operators import model as M
from pricewatch.operators import moments as MO
from pricewatch.operators import robust
from pricewatch.operators.features import FeatureEncoder, Standardizer
from pricewatch.plans import listings as L
from pricewatch.sources import storage

FEATURES = FeatureEncoder().feature_names
IDS = [config.KEY, config.EVENT_TIME]


def is_test(key: str = config.KEY):
    return F.col(key) % 5 == 0


def split_by_key(features: DataFrame) -> DataFrame:
    return features.withColumn("split", F.when(is_test(), F.lit("test")).otherwise(F.lit("train")))


def engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.features_persisted(spark, data_dir)


def train_rows(features: DataFrame) -> DataFrame:
    return features.where(~is_test())


def test_rows(features: DataFrame) -> DataFrame:
    return features.where(is_test())


def price_model(features: DataFrame) -> M.LinearModel:
    """Least squares with intercept of price on the 24 features over the key-split train rows."""
    return M.LinearModel.fit(train_rows(features), FEATURES, config.LABEL)


def scored(features: DataFrame, model: M.LinearModel) -> DataFrame:
    return features.withColumn("prediction", model.prediction())


# ---------------------------------------------------------------- queries

def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the saved price model: intercept at position 0, then the features in table order."""
    path = storage.join_path(storage.run_folder(spark, "price_model"), "model.json")
    price_model(engineered(spark, data_dir)).save(spark, path)
    return M.LinearModel.load(spark, path).coefficient_frame(spark)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = split_by_key(L.engineered_listings(spark, data_dir))
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(config.LABEL).alias("mean"),
                                   F.stddev_samp(config.LABEL).alias("std"), F.min(config.LABEL).alias("min"),
                                   F.max(config.LABEL).alias("max"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = train_rows(L.engineered_listings(spark, data_dir))
    return Standardizer.fit(train, FEATURES).frame(spark)


def fit_huber(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price model on the scaled features that a few wildly priced listings cannot pull away."""
    train = train_rows(engineered(spark, data_dir))
    scaled = Standardizer.fit(train, FEATURES).transform(train.select(*FEATURES, config.LABEL))
    fit = robust.fit_huber(scaled, FEATURES, config.LABEL)
    rows = [(name, i, float(b), fit.scale, fit.outliers) for i, (name, b) in enumerate(zip(["intercept", *FEATURES], fit.terms))] if fit else []
    return spark.createDataFrame(rows, "term string, position int, coefficient double, scale double, outliers long")


def standardized_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """|coefficient| of least squares on z-scored features, rank 1 for the largest."""
    model = M.LinearModel.fit(train_rows(engineered(spark, data_dir)), FEATURES, config.LABEL, standardize=True)
    rows = sorted(((f, abs(c)) for f, c in zip(model.features, model.coefficients)), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = engineered(spark, data_dir)
    model = price_model(feats)
    return M.regression_metrics(split_by_key(scored(feats, model)), config.LABEL, "prediction", by="split")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and spreads on the test rows, whose predicted and actual prices are stored beside."""
    feats = engineered(spark, data_dir)
    model = price_model(feats)
    test = storage.saved(scored(test_rows(feats), model).select(*IDS, config.LABEL, "prediction"), "predicted_vs_actual")
    return M.evaluate(test, config.LABEL, "prediction").select(
        "rows", "rmse", "mae", "r2", "mape", "pred_min", "pred_max", "pred_mean", "pred_std",
        "actual_min", "actual_max", "actual_mean", "actual_std")


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = engineered(spark, data_dir)
    model = price_model(feats)
    return scored(test_rows(feats), model).select(*IDS, F.col(config.LABEL).alias("actual"), "prediction")


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.coefficient_importance(price_model(engineered(spark, data_dir)), spark)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = engineered(spark, data_dir)
    model = price_model(feats)
    return M.residual_diagnostics(split_by_key(scored(feats, model)), config.LABEL, "prediction", by="split")


def test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = engineered(spark, data_dir)
    model = price_model(feats)
    return scored(test_rows(feats), model).select(
        *IDS, (F.col(config.LABEL) - F.col("prediction")).alias("residual"))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to each test prediction, stored for later explanations."""
    feats = engineered(spark, data_dir)
    model = price_model(feats)
    return storage.saved(M.shap_values(model, test_rows(feats), train_rows(feats), IDS), "shap_values")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.shap_importance(shap_values(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.residual_histogram(test_residuals(spark, data_dir))


def residual_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.residual_box(test_residuals(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.residual_qq(test_residuals(spark, data_dir), tiebreak=IDS)


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = engineered(spark, data_dir)
    model = price_model(feats)
    return M.prediction_intervals(scored(test_rows(feats), model), config.LABEL, "prediction", IDS)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = engineered(spark, data_dir)
    model = price_model(feats)
    test = test_rows(feats)
    grid = M.partial_dependence_grid(test, FEATURES)
    return M.partial_dependence_linear(model, test, grid)


# ---------------------------------------------------------------- cross-validation and gates

def fold_moments(features: DataFrame, fold_expr, features_list=None):
    df = features.withColumn("_fold", fold_expr)
    return MO.compute_moments(df, features_list or FEATURES, config.LABEL, by="_fold")


def cross_validation_rows(folds: dict) -> list[tuple]:
    all_m = MO.total(folds)
    rows = []
    for k in sorted(folds):
        fit = MO.solve_ols(all_m - folds[k])
        n = folds[k].n
        mse = MO.sse(folds[k], fit) / n
        rows.append((int(k), int(n), mse, float(np.sqrt(mse)), MO.r2(folds[k], fit)))
    return rows


def cross_validate_frame(spark: SparkSession, folds: dict) -> DataFrame:
    rows = cross_validation_rows(folds)
    mses = np.array([r[2] for r in rows])
    rmses = np.array([r[3] for r in rows])
    r2s = np.array([r[4] for r in rows], dtype=float)
    summary = (float(np.sqrt(mses.mean())), float(rmses.std()), float(np.nanmean(r2s)), float(np.nanstd(r2s)),
               float(np.nanmin(r2s)), float(np.nanmax(r2s)))
    return spark.createDataFrame([r + summary for r in rows],
                                 "fold int, rows bigint, mse double, rmse double, r2 double, cv_rmse double, "
                                 "cv_rmse_std double, cv_r2_mean double, cv_r2_std double, cv_r2_min double, "
                                 "cv_r2_max double")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds on listing_id % 5: fit on the other folds, score the held-out one, all from one scan."""
    folds = fold_moments(engineered(spark, data_dir), F.col(config.KEY) % 5)
    return cross_validate_frame(spark, folds)


def gates_frame(spark: SparkSession, train: dict, test: dict, cv_rmse_std: float, n_features: int) -> DataFrame:
    rmse_ok = test["rmse"] < 10000
    r2_ok = test["r2"] is not None and test["r2"] > 0.7
    mape_ok = test["mape"] is not None and test["mape"] < 15
    cv_ok = cv_rmse_std < 1000
    ratio = test["rmse"] / train["rmse"] if train["rmse"] else float("inf")
    rmse_risk = "high" if ratio > 1.5 else "medium" if ratio > 1.2 else "low"
    gap = (train["r2"] or 0.0) - (test["r2"] or 0.0)
    gap_risk = "high" if gap > 0.1 else "medium" if gap > 0.05 else "low"
    advice = []
    if test["r2"] is None or test["r2"] < 0.8:
        advice.append("improve_fit")
    if test["mape"] is not None and test["mape"] > 10:
        advice.append("reduce_error")
    if n_features > 20:
        advice.append("reduce_features")
    return spark.createDataFrame(
        [(rmse_ok, r2_ok, mape_ok, cv_ok, rmse_ok and r2_ok, rmse_risk, float(gap), gap_risk, advice)],
        "rmse_ok boolean, r2_ok boolean, mape_ok boolean, cv_ok boolean, accepted boolean, rmse_risk string, "
        "r2_gap double, gap_risk string, advice array<string>")


def model_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance gates, overfitting bands and advice from the split metrics and cross-validation."""
    feats = engineered(spark, data_dir)
    model = price_model(feats)
    metrics = {r["split"]: r.asDict() for r in
               M.regression_metrics(split_by_key(scored(feats, model)), config.LABEL, "prediction", by="split").collect()}
    folds = fold_moments(feats, F.col(config.KEY) % 5)
    rows = cross_validation_rows(folds)
    cv_rmse_std = float(np.std([r[3] for r in rows]))
    return gates_frame(spark, metrics["train"], metrics["test"], cv_rmse_std, len(model.features))


# ---------------------------------------------------------------- selection

def correlation_ranking(m: MO.Moments, threshold: float = 0.1, collinear: float = 0.9) -> list[tuple]:
    """(feature, r, rank, candidate, selected) per feature: correlated with the label, not with a stronger feature."""
    R, const = MO.correlation_matrix(m)
    p = len(m.names) - 1
    names = m.names[:p]
    r_y = [None if const[i] or const[p] else float(R[i, p]) for i in range(p)]
    cands = [i for i in range(p) if r_y[i] is not None and abs(r_y[i]) >= threshold]
    cands.sort(key=lambda i: (-abs(r_y[i]), names[i]))
    rank = {i: k + 1 for k, i in enumerate(cands)}
    selected = set()
    for k, i in enumerate(cands):
        earlier = cands[:k]
        if not any(not np.isnan(R[i, j]) and abs(R[i, j]) > collinear for j in earlier):
            selected.add(i)
    return [(names[i], r_y[i], rank.get(i), i in rank, i in selected) for i in range(p)]


def correlation_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with |r| >= 0.1 against price, strongest first, minus those collinear with an earlier one."""
    m = MO.total(MO.compute_moments(train_rows(engineered(spark, data_dir)), FEATURES, config.LABEL))
    return spark.createDataFrame(correlation_ranking(m),
                                 "feature string, r double, rank int, candidate boolean, selected boolean")


def drop_collinear(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Drop each feature whose |r| with any earlier feature (dropped or not) exceeds the threshold."""
    m = MO.total(MO.compute_moments(train_rows(engineered(spark, data_dir)), FEATURES, config.LABEL))
    R, _ = MO.correlation_matrix(m)
    rows = []
    for i, f in enumerate(FEATURES):
        prev = [abs(R[i, j]) for j in range(i) if not np.isnan(R[i, j])]
        mx = float(max(prev)) if prev else None
        rows.append((f, i + 1, mx, mx is not None and mx > threshold))
    return spark.createDataFrame(rows, "feature string, position int, max_abs_r double, dropped boolean")


def rfecv_frame(spark: SparkSession, result: MO.EliminationResult) -> DataFrame:
    scores = {size: float(np.nanmean(v)) for size, v in result.scores.items()}
    rows = [(f, bool(s), int(r), result.n_features, scores.get(result.n_features))
            for f, s, r in zip(result.features, result.support, result.ranking)]
    return spark.createDataFrame(rows, "feature string, selected boolean, ranking int, n_features int, "
                                       "cv_r2 double")


def select_features_rfecv(spark: SparkSession, data_dir: str, min_features: int = 1) -> DataFrame:
    """Recursive elimination with five-fold cross-validated R^2 on unscaled train features."""
    folds = fold_moments(train_rows(engineered(spark, data_dir)), F.floor(F.col(config.KEY) / 5) % 5)
    return rfecv_frame(spark, MO.rfecv(folds, min_features=min_features))


def combined_select(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Correlation screen at |r| >= 0.05 that drops collinear features, then recursive elimination over the others."""
    folds = fold_moments(train_rows(engineered(spark, data_dir)), F.floor(F.col(config.KEY) / 5) % 5)
    cands = [i for i, row in enumerate(correlation_ranking(MO.total(folds), threshold=threshold)) if row[-1]]
    result = MO.rfecv(folds, candidates=cands)
    screened = {FEATURES[i] for i in cands}
    frame = rfecv_frame(spark, result)
    return frame.withColumn("passed_screen", F.col("feature").isin(list(screened)))


SELECTION_METHODS = ("rfecv", "correlation", "combined")


def kept_features(folds: dict[object, MO.Moments], method: str) -> list[str]:
    """The features that a method keeps, in table order, from the moments of five folds; other names are an error.

    ``rfecv`` eliminates features by cross-validated error, ``correlation``
    screens them by their correlations, ``combined`` does a wider screen and
    then the elimination.
    """
    if method not in SELECTION_METHODS:
        raise ValueError(f"unknown selection method: {method}")
    screened = None
    if method != "rfecv":
        ranking = correlation_ranking(MO.total(folds), threshold=0.1 if method == "correlation" else 0.05)
        screened = [i for i, row in enumerate(ranking) if row[-1]]
        if method == "correlation" or not screened:
            return [FEATURES[i] for i in screened]
    result = MO.rfecv(folds, candidates=screened)
    return [f for f, keep in zip(result.features, result.support) if keep]


def selection_folds(features: DataFrame) -> dict[object, MO.Moments]:
    return fold_moments(features, F.floor(F.col(config.KEY) / 5) % 5)


def select_features(features: DataFrame, method: str = "rfecv") -> DataFrame:
    """The columns that the named method keeps, with the label."""
    return features.select(*kept_features(selection_folds(features), method), config.LABEL)


def compare_selection_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each selection method keeps of the feature table, and by how many percent that reduces it."""
    folds = selection_folds(engineered(spark, data_dir))
    kept = {method: kept_features(folds, method) for method in SELECTION_METHODS}
    n = len(FEATURES)
    return spark.createDataFrame([(m, n, len(k), k, 100.0 * (n - len(k)) / n) for m, k in kept.items()],
                                 "method string, n_initial int, n_selected int, selected array<string>, reduction_pct double")
