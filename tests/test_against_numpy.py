"""Jobs on the small tables checked against direct NumPy computations of the same definitions."""

import numpy as np
import pytest

from pricewatch.functions.stats import ks_p_value
from pricewatch.plans import drift, listings, training


@pytest.fixture(scope="module")
def table(spark, sf_dir):
    return listings.engineer_listing_features(spark, sf_dir).toPandas()


def test_fit_linear_and_metrics_match_lstsq(spark, sf_dir, table):
    train = table[table.listing_id % 5 != 0]
    test = table[table.listing_id % 5 == 0]
    X = np.c_[np.ones(len(train)), train[training.FEATURES].to_numpy(float)]
    coef = np.linalg.lstsq(X, train.price_usd.to_numpy(), rcond=None)[0]
    got = {r.term: r.coefficient for r in training.fit_linear(spark, sf_dir).collect()}
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6)
    for name, c in zip(training.FEATURES, coef[1:]):
        assert got[name] == pytest.approx(c, rel=1e-6, abs=1e-6)
    pred = np.c_[np.ones(len(test)), test[training.FEATURES].to_numpy(float)] @ coef
    res = test.price_usd.to_numpy() - pred
    m = {r.split: r for r in training.regression_metrics(spark, sf_dir).collect()}["test"]
    assert m.rmse == pytest.approx(np.sqrt((res ** 2).mean()), rel=1e-9)
    assert m.mae == pytest.approx(np.abs(res).mean(), rel=1e-9)
    y = test.price_usd.to_numpy()
    assert m.r2 == pytest.approx(1 - (res ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-9)


def test_cross_validation_matches_refits(spark, sf_dir, table):
    got = {r.fold: r for r in training.cross_validate(spark, sf_dir).collect()}
    fold = table.listing_id % 5
    for k in range(5):
        tr, te = table[fold != k], table[fold == k]
        coef = np.linalg.lstsq(np.c_[np.ones(len(tr)), tr[training.FEATURES].to_numpy(float)], tr.price_usd, rcond=None)[0]
        pred = np.c_[np.ones(len(te)), te[training.FEATURES].to_numpy(float)] @ coef
        assert got[k].mse == pytest.approx(((te.price_usd - pred) ** 2).mean(), rel=1e-7)


def test_ks_matches_direct_ecdfs(spark, sf_dir, table):
    ref = table[table.listed_at < "2024-10-01"]
    cur = table[table.listed_at >= "2024-10-01"]
    got = {r.column_name: r for r in drift.drift_ks(spark, sf_dir).collect()}
    for c in ["mileage_kmpl", "engine_cc", "car_age", "price_usd"]:
        a, b = np.sort(ref[c].to_numpy(float)), np.sort(cur[c].to_numpy(float))
        grid = np.union1d(a, b)
        d = np.abs(np.searchsorted(a, grid, "right") / len(a) - np.searchsorted(b, grid, "right") / len(b)).max()
        assert got[c].statistic == pytest.approx(d)
        assert got[c].p_value == pytest.approx(ks_p_value(d, len(a), len(b)), rel=1e-9, abs=1e-300)


def test_correlation_select_matches_numpy(spark, sf_dir, table):
    train = table[table.listing_id % 5 != 0]
    got = {r.feature: r for r in training.correlation_select(spark, sf_dir).collect()}
    for f in training.FEATURES:
        x = train[f].to_numpy(float)
        if x.std() == 0:
            assert got[f].r is None
        else:
            assert got[f].r == pytest.approx(np.corrcoef(x, train.price_usd)[0, 1], rel=1e-7)
