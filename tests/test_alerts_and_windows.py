"""Alert episodes, notification grouping and sliding windows on invented samples."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pricewatch.operators import alerts as A
from pricewatch.operators import timeseries as TS


def ts(minutes):
    return dt.datetime(2024, 11, 16, 23, 50) + dt.timedelta(minutes=minutes)


def test_episodes_span_days_and_reset_on_a_false_sample(spark):
    # A series crossing midnight: true for 0..12, false at 13, true at 14..15.
    vals = [95.0] * 13 + [10.0] + [95.0] * 2
    rows = [("h1", ts(i), i, v) for i, v in enumerate(vals)] + [("h2", ts(i), 100 + i, 95.0) for i in range(3)]
    df = spark.createDataFrame(rows, "instance string, ts timestamp, sample_id long, value double")
    ep = A.episodes(df, ["instance"], "ts", F.col("value") > 90, 300, tiebreak="sample_id").orderBy(
        "instance", "started_at").collect()
    assert [(r.instance, r.started_at, r.fired_at, r.ended_at) for r in ep] == [("h1", ts(0), ts(5), ts(12))]


def test_notifications_repeat_every_twelve_hours_while_firing(spark):
    base = dt.datetime(2024, 11, 16)
    h = dt.timedelta(hours=1)
    rows = [("r", "warning", "a", base, base + 30 * h), ("r", "warning", "b", base + 2 * h, base + 3 * h),
            ("r", "warning", "a", base + 31 * h, base + 32 * h)]
    df = spark.createDataFrame(rows, "rule string, severity string, instance string, fired_at timestamp, "
                                     "ended_at timestamp")
    out = A.group_notifications(df).orderBy("notified_at").collect()
    # The second period starts within twelve hours of the last notification and ends before the next one.
    assert [r.notified_at for r in out] == [base, base + 12 * h, base + 24 * h]
    assert out[0].firing_instances == ["a"]


def test_sliding_counts_match_a_direct_count(spark):
    rng = np.random.default_rng(2)
    secs = np.sort(rng.integers(0, 3600, 200))
    start = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(start + dt.timedelta(seconds=int(s)),) for s in secs], "ts timestamp")
    got = {r.t: r.n for r in TS.sliding_counts(df, "ts", 5, {"n": F.count(F.lit(1))}).collect()}
    for t, n in got.items():
        lo = (t - dt.timedelta(minutes=5) - start).total_seconds()
        hi = (t - start).total_seconds()
        assert n == int(((secs >= lo) & (secs < hi)).sum())


def test_rolling_rows_match_pandas(spark):
    rng = np.random.default_rng(4)
    vals = rng.normal(100, 10, 300)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "k long, v double")
    for size, chunk in ((7, 50), (1, 10), (300, 50), (1000, 100_000)):
        out = TS.rolling_moments(df, ["k"], size, {"v": F.col("v")}, keep=["k"], chunk=chunk).orderBy("k").collect()
        assert [r.k for r in out] == list(range(300))
        for r in out:
            window = vals[max(0, r.k - size + 1): r.k + 1]
            assert r.window_size == len(window)
            assert abs(r.v_mean - window.mean()) < 1e-9 and abs(r.v_std - window.std()) < 1e-6


def test_rolling_moments_leave_out_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, 4.0), (3, None), (4, 8.0), (5, None), (6, None), (7, None)], "k long, v double")
    out = TS.rolling_moments(df, ["k"], 3, {"v": F.col("v")}, keep=["k"]).orderBy("k").collect()
    assert [(r.v_mean, r.v_std) for r in out] == [(None, None), (4.0, 0.0), (4.0, 0.0), (6.0, 2.0), (8.0, 0.0), (8.0, 0.0), (None, None)]


def test_series_with_a_null_label_fire_like_labelled_ones(spark):
    rows = [("h1", mount, ts(i), 10 * k + i, 95.0) for k, mount in enumerate([None, "/data"]) for i in range(8)]
    df = spark.createDataFrame(rows, "instance string, mount_point string, ts timestamp, sample_id long, value double")
    found = A.episodes(df, ["instance", "mount_point"], "ts", F.col("value") > 90, 300, tiebreak="sample_id").collect()
    assert {(r.mount_point, r.started_at, r.fired_at, r.ended_at) for r in found} == {
        (mount, ts(0), ts(5), ts(7)) for mount in (None, "/data")}


def test_standing_values_last_until_the_next_row(spark):
    # Off, on at 1 and 3, off at 9; on again at 20 without a later row, so its end is open and it has not lasted yet.
    rows = [("a", ts(m), m, on) for m, on in ((0, False), (1, True), (3, True), (9, False), (20, True))]
    rows += [(None, ts(m), m, True) for m in (0, 6)]
    df = spark.createDataFrame(rows, "monitor string, at timestamp, k long, on boolean")
    found = A.standing_episodes(df, ["monitor"], "at", F.col("on"), F.lit(300), "k").collect()
    assert {tuple(r) for r in found} == {("a", ts(1), ts(6), ts(9)), (None, ts(0), ts(5), None)}
