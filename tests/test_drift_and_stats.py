"""Drift tests and distribution functions on small invented samples."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.functions import stats as ST
from pricewatch.operators import drift as D


def test_tail_functions_against_closed_forms():
    for x in [0.1, 1.0, 3.5, 10.0]:
        assert ST.chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2))
        assert ST.chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)))
        assert ST.chi2_sf(x, 3) == pytest.approx(math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2))
    assert ST.two_sided_normal_p(1.959963984540054) == pytest.approx(0.05)
    assert ST.ks_p_value(0.0, 10, 10) == 1.0
    assert ST.ks_p_value(0.5, 100, 100) == pytest.approx(2 * math.exp(-25) - 2 * math.exp(-100), rel=1e-9)
    lam = 0.1 * math.sqrt(50 * 80 / 130)
    series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 2000))
    assert ST.ks_p_value(0.1, 50, 80) == pytest.approx(min(1.0, max(0.0, series)), rel=1e-9)


def test_inverse_normal_expression(spark):
    ps = [1e-10, 0.001, 0.02, 0.3, 0.5, 0.77, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(ST.inverse_normal(F.col("p"))).collect()]
    for p, g in zip(ps, got):
        assert g == pytest.approx(statistics.NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def frames(spark, ref, cur, col="v"):
    r = spark.createDataFrame([(float(v),) for v in ref], f"{col} double")
    c = spark.createDataFrame([(float(v),) for v in cur], f"{col} double")
    return D.side_counts(r, c, [col])


def test_ks_and_wasserstein_match_direct_computation(spark):
    rng = np.random.default_rng(5)
    ref = np.round(rng.normal(0, 1, 400), 2)
    cur = np.round(rng.normal(0.3, 1.2, 250), 2)
    counts = frames(spark, ref, cur)
    grid = np.union1d(ref, cur)
    fr = np.searchsorted(np.sort(ref), grid, side="right") / len(ref)
    fc = np.searchsorted(np.sort(cur), grid, side="right") / len(cur)
    d = np.abs(fr - fc).max()
    ks = D.ks_test(counts).first()
    assert ks.statistic == pytest.approx(d)
    assert ks.p_value == pytest.approx(ST.ks_p_value(d, 400, 250))
    area = float((np.abs(fr - fc)[:-1] * np.diff(grid)).sum())
    w = D.wasserstein_test(counts).first()
    assert w.distance == pytest.approx(area)
    assert w.score == pytest.approx(area / max(np.std(ref), 0.001))


def test_level_tests(spark):
    ref = [0] * 70 + [1] * 30
    cur = [0] * 40 + [1] * 60
    counts = frames(spark, ref, cur)
    z = D.z_test(counts).first()
    p = 90 / 200
    zz = (0.3 - 0.6) / math.sqrt(p * (1 - p) * (1 / 100 + 1 / 100))
    assert z.z == pytest.approx(zz) and z.p_value == pytest.approx(ST.two_sided_normal_p(zz)) and z.drifted
    chi = D.chisquare_test(counts).first()
    stat = (40 - 70) ** 2 / 70 + (60 - 30) ** 2 / 30
    assert chi.statistic == pytest.approx(stat) and chi.dof == 1
    js = D.jensenshannon_test(counts).first()
    P, Q = np.array([0.7, 0.3]), np.array([0.4, 0.6])
    M = (P + Q) / 2
    assert js.score == pytest.approx(math.sqrt(0.5 * (P * np.log(P / M)).sum() + 0.5 * (Q * np.log(Q / M)).sum()))
    unseen = D.chisquare_test(frames(spark, [0, 1, 1], [0, 2])).first()
    assert unseen.p_value == 0.0


def test_a_table_never_drifts_from_itself(spark):
    rng = np.random.default_rng(9)
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(rng.normal(0, 1, 1500), rng.integers(0, 2, 1500),
                                                               rng.integers(0, 4, 1500))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    per = D.column_drift(D.side_counts(df, df, ["a", "b", "c"])).collect()
    assert not any(r.drifted for r in per)
    small = df.limit(500)
    per_small = D.column_drift(D.side_counts(small, small, ["a", "b", "c"])).collect()
    assert {r.column_name: r.method for r in per_small} == {"a": "ks", "b": "z", "c": "chisquare"}
    assert not any(r.drifted for r in per_small)


def test_grouped_lookup_equals_grouped_join(spark):
    from pricewatch.operators import drift_groups as G

    rng = np.random.default_rng(8)
    ref = spark.createDataFrame([(float(v), float(w)) for v, w in zip(np.round(rng.normal(0, 1, 1500), 1),
                                                                      rng.integers(0, 3, 1500))], "a double, b double")
    cur = spark.createDataFrame([(int(k), float(v), float(w)) for k, v, w in zip(
        rng.integers(0, 4, 300), np.round(rng.normal(0.3, 1.5, 300), 1), rng.integers(0, 4, 300))],
        "grp long, a double, b double")
    for reference in (ref, ref.limit(600)):
        joined = {(r.grp, r.column_name): r for r in
                  D.column_drift(D.side_counts(reference, cur, ["a", "b"], by=["grp"]), by=["grp"]).collect()}
        looked = {(r.grp, r.column_name): r for r in G.grouped_column_drift(reference, cur, ["a", "b"], ["grp"]).collect()}
        assert joined.keys() == looked.keys()
        for k in joined:
            assert joined[k].method == looked[k].method and joined[k].drifted == looked[k].drifted
            assert looked[k].score == pytest.approx(joined[k].score, rel=1e-9, abs=1e-12)


def test_ks_p_value_is_one_for_nearly_equal_large_samples():
    from pricewatch.functions.stats import ks_p_value

    for n in (10**6, 5 * 10**9, 10**10):
        assert ks_p_value(1 / n, n, n) == 1.0
    # Both series agree where they meet.
    assert abs(ks_p_value(0.9999999, 2, 2) - ks_p_value(1.0000001, 2, 2)) < 1e-6


def test_many_comparisons_share_one_count_of_the_reference(spark):
    from pricewatch.operators import drift_groups as G

    ref = spark.createDataFrame([(i / 7, float(i % 2)) for i in range(1200)], "a double, b double")
    cur = spark.createDataFrame([(i % 3, i / 5, float(i % 4 == 0)) for i in range(90)], "grp long, a double, b double")
    counts = G.reference_counts(ref, ["a", "b"])
    want = {(r.grp, r.column_name): (r.method, r.drifted, pytest.approx(r.score, rel=1e-9, abs=1e-12)) for r in
            D.column_drift(D.side_counts(ref, cur, ["a", "b"], by=["grp"]), by=["grp"]).collect()}
    for limit in (0, 10**6):
        got = G.drift_by_group(None, cur, ["a", "b"], ["grp"], limit, ref_counts=counts).collect()
        assert {(r.grp, r.column_name): (r.method, r.drifted, r.score) for r in got} == want
