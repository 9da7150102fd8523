"""Least squares, cross-validation and elimination from moments against NumPy refits.

The data is generated by the tests with a planted linear signal.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricewatch.operators import model as M
from pricewatch.operators import moments as MO


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 600
    x1 = rng.normal(0, 1, n)
    x2 = rng.normal(5, 2, n)
    x3 = (rng.random(n) < 0.3).astype(float)
    x4 = np.zeros(n)  # constant column: least-norm solution gives it 0
    y = 3.0 + 2.0 * x1 - 1.5 * x2 + 4.0 * x3 + rng.normal(0, 0.5, n)
    fold = np.arange(n) % 5
    rows = [tuple(float(v) for v in r) + (int(f),) for r, f in zip(np.c_[x1, x2, x3, x4, y], fold)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, x4 double, y double, fold int")
    return df, np.c_[x1, x2, x3, x4], y, fold


def lstsq(X, y):
    A = np.c_[np.ones(len(X)), X]
    return np.linalg.lstsq(A, y, rcond=None)[0]


def test_ols_matches_numpy_least_norm(planted):
    df, X, y, _ = planted
    model = M.LinearModel.fit(df, ["x1", "x2", "x3", "x4"], "y")
    ref = lstsq(X, y)
    assert model.intercept == pytest.approx(ref[0], rel=1e-9)
    assert np.allclose(model.coefficients, ref[1:], rtol=1e-9, atol=1e-9)
    pred = df.select(model.prediction().alias("p")).toPandas()["p"].to_numpy()
    assert np.allclose(pred, np.c_[np.ones(len(X)), X] @ ref)


def test_standardized_fit_predicts_the_same(planted):
    df, X, y, _ = planted
    raw = M.LinearModel.fit(df, ["x1", "x2", "x3"], "y")
    z = M.LinearModel.fit(df, ["x1", "x2", "x3"], "y", standardize=True)
    a, b = z.effective_coefficients()
    assert a == pytest.approx(raw.intercept, rel=1e-9)
    assert np.allclose(b, raw.coefficients, rtol=1e-9)


def test_model_round_trip_and_feature_order_check(spark, planted, tmp_path):
    df, *_ = planted
    model = M.LinearModel.fit(df, ["x1", "x2", "x3"], "y")
    path = str(tmp_path / "model.json")
    model.save(spark, path)
    again = M.LinearModel.load(spark, path)
    d = df.select(F.max(F.abs(model.prediction() - again.prediction()))).first()[0]
    assert d == 0.0
    with pytest.raises(ValueError):
        again.predict(df.select("x2", "x1", "x3"), passthrough=[])


def test_fold_errors_from_moments_match_refits(planted):
    df, X, y, fold = planted
    folds = MO.compute_moments(df, ["x1", "x2", "x3"], "y", by="fold")
    total = MO.total(folds)
    for k, m in folds.items():
        fit = MO.solve_ols(total - m)
        coef = lstsq(X[fold != k][:, :3], y[fold != k])
        held = np.c_[np.ones((fold == k).sum()), X[fold == k][:, :3]] @ coef
        sse = float(((y[fold == k] - held) ** 2).sum())
        assert MO.sse(m, fit) == pytest.approx(sse, rel=1e-8)
        sst = float(((y[fold == k] - y[fold == k].mean()) ** 2).sum())
        assert MO.r2(m, fit) == pytest.approx(1 - sse / sst, rel=1e-8)


def test_rfecv_matches_brute_force_elimination(planted):
    df, X, y, fold = planted
    names = ["x1", "x2", "x3", "x4"]
    folds = MO.compute_moments(df, names, "y", by="fold")
    res = MO.rfecv(folds)

    def eliminate(rows):
        keep = list(range(4))
        scores = {}
        while True:
            coef = lstsq(X[rows][:, keep], y[rows])
            held = ~rows
            pred = np.c_[np.ones(held.sum()), X[held][:, keep]] @ coef
            r2 = 1 - ((y[held] - pred) ** 2).sum() / ((y[held] - y[held].mean()) ** 2).sum()
            scores[len(keep)] = r2
            if len(keep) == 1:
                return scores
            keep.pop(int(np.argmin(np.abs(coef[1:]))))

    per = [eliminate(fold != k) for k in range(5)]
    mean = {s: np.mean([p[s] for p in per]) for s in per[0]}
    best = max(mean.values())
    assert res.n_features == min(s for s, v in mean.items() if np.isclose(v, best, rtol=1e-12))
    assert res.support[:3] == [True, True, True]


def test_correlation_matrix_marks_constant_columns(planted):
    df, X, y, _ = planted
    m = MO.total(MO.compute_moments(df, ["x1", "x2", "x4"], "y"))
    R, const = MO.correlation_matrix(m)
    assert const.tolist() == [False, False, True, False]
    assert R[0, 3] == pytest.approx(np.corrcoef(X[:, 0], y)[0, 1], rel=1e-9)
    assert np.isnan(R[2, 3])


def test_shap_adds_up_to_the_prediction(planted):
    df, *_ = planted
    data = df.withColumn("id", F.monotonically_increasing_id())
    model = M.LinearModel.fit(data, ["x1", "x2", "x3"], "y")
    shap = M.shap_values(model, data, data, ["id"])
    sums = shap.groupBy("id").agg((F.sum("shap_value") + F.first("base_value")).alias("s"))
    pred = data.select("id", model.prediction().alias("p"))
    worst = sums.join(pred, "id").select(F.max(F.abs(F.col("s") - F.col("p")))).first()[0]
    assert worst < 1e-8


def test_residual_summaries(spark):
    res = spark.createDataFrame([(float(v), i) for i, v in enumerate([-3.0, -1.0, 0.0, 0.5, 1.0, 2.0, 9.0])],
                                "residual double, k long")
    box = M.residual_box(res).first()
    q1, med, q3 = np.quantile([-3, -1, 0, 0.5, 1, 2, 9], [0.25, 0.5, 0.75])
    assert (box.q1, box.median, box.q3) == pytest.approx((q1, med, q3))
    assert box.outliers == 1 and box.whisker_high == 2.0
    hist = M.residual_histogram(res, bins=4).orderBy("bin").collect()
    assert [r["count"] for r in hist] == [2, 4, 0, 1] and hist[-1].upper == 9.0
    qq = M.residual_qq(res, tiebreak=["k"]).orderBy("i").collect()
    assert [r["sample"] for r in qq] == sorted(r["sample"] for r in qq)
    assert qq[3].theoretical == pytest.approx(0.0, abs=1e-12)
