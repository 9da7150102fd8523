import numpy as np
import pytest

from pricewatch.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("limit", [3, 50_000])
def test_exact_quantiles_match_numpy(spark, limit):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.exponential(3, 600), [1e6, -2e5, 0.0], np.full(150, 2.5)])
    groups = rng.integers(0, 3, len(vals))
    rows = [(int(g), float(v), float(v) * 2 if i % 5 else None) for i, (g, v) in enumerate(zip(groups, vals))]
    df = spark.createDataFrame(rows, "g long, a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {(r.g, r.column_name, round(r.prob, 6)): r.value
           for r in exact_quantiles(df, ["a", "b"], probs, by=["g"], buckets=4, exact_limit=limit).collect()}
    for g in range(3):
        for c in ["a", "b"]:
            col = [r[1] if c == "a" else r[2] for r in rows if r[0] == g]
            col = np.array([v for v in col if v is not None])
            for p in probs:
                assert got[(g, c, round(p, 6))] == pytest.approx(np.quantile(col, p), rel=1e-12, abs=1e-9)


def test_even_count_median_and_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,), (float("nan"),)], "x double")
    got = {round(r.prob, 3): r.value for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 3.0, 0.75: 5.5}


def test_whole_column_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    n = 60_000
    spread = np.concatenate([rng.lognormal(0, 4, n - 2), [1e300, -1e300]])
    levels = rng.integers(0, 3, n).astype(float)
    df = spark.createDataFrame([(float(a), float(b), None) for a, b in zip(spread, levels)], "a double, b double, c double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {(r.column_name, r.prob): (r.n, r.value) for r in exact_quantiles(df, ["a", "b", "c"], probs).collect()}
    assert got == {(c, p): (n, pytest.approx(np.quantile(v, p), rel=1e-12)) for c, v in (("a", spread), ("b", levels)) for p in probs}
