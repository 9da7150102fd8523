"""Huber regression against its definition, on rows made up for these tests."""

import numpy as np
import pytest

from pricewatch.operators.robust import fit_huber
from pricewatch.plans import training


def loss(x, y, terms, scale, band=1.35, penalty=1e-4):
    z = np.abs(y - terms[0] - x @ terms[1:]) / scale
    return np.sum(scale + scale * np.where(z <= band, z * z, 2 * band * z - band * band)) + penalty * np.sum(terms[1:] ** 2)


def fitted(spark, x, y):
    df = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], "a double, b double, c double, y double")
    return fit_huber(df, ["a", "b", "c"], "y")


@pytest.mark.parametrize("share", [0.1, 0.45])
def test_no_other_fit_has_a_lower_loss(spark, share):
    rng = np.random.default_rng(3)
    x = np.c_[rng.normal(size=(400, 2)), np.zeros(400)]
    y = 1000 + x @ [30, -20, 0] + rng.normal(0, 5, 400)
    wild = rng.random(400) < share
    y[wild] += rng.exponential(500, wild.sum())
    fit = fitted(spark, x, y)
    least = loss(x, y, fit.terms, fit.scale)
    for i in range(5):
        for step in (-1e-3, 1e-3):
            point = np.append(fit.terms, fit.scale)
            point[i] += step
            assert loss(x, y, point[:4], point[4]) > least - 1e-9 * least
    slope = [(loss(x, y, fit.terms + d, fit.scale) - loss(x, y, fit.terms - d, fit.scale)) / 2e-4 for d in 1e-4 * np.eye(4)]
    slope.append((loss(x, y, fit.terms, fit.scale + 1e-4) - loss(x, y, fit.terms, fit.scale - 1e-4)) / 2e-4)
    assert np.abs(slope).max() < 1e-2 and fit.terms[3] == pytest.approx(0, abs=1e-9)
    gap = y - fit.terms[0] - x @ fit.terms[1:]
    assert fit.outliers == np.sum(np.abs(gap) > 1.35 * fit.scale)
    if share == 0.1:
        assert fit.terms[:3] == pytest.approx([1000, 30, -20], abs=2)
    y[gap > 1.4 * fit.scale] *= 10
    again = fitted(spark, x, y)
    assert again.terms == pytest.approx(fit.terms, rel=1e-6, abs=1e-6) and again.scale == pytest.approx(fit.scale, rel=1e-6)


def test_exact_lines_and_empty_tables(spark):
    x = np.arange(12.0).reshape(4, 3) ** 2
    assert fitted(spark, x, np.full(4, 7.0)).terms == pytest.approx([7, 0, 0, 0], abs=1e-6)
    df = spark.createDataFrame([], "a double, y double")
    assert fit_huber(df, ["a"], "y") is None


def test_price_model_names_every_feature(spark, small_dir):
    rows = training.fit_huber(spark, small_dir).collect()
    assert [r.term for r in sorted(rows, key=lambda r: r.position)] == ["intercept", *training.FEATURES]
    assert all(r.scale > 0 for r in rows) and len({(r.scale, r.outliers) for r in rows}) == 1
