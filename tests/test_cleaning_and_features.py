"""Literal cases for cleaning and feature engineering.

All rows here are small invented examples built by the tests themselves.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewatch.functions.expressions import nans_to_nulls
from pricewatch.operators import clean as C
from pricewatch.operators import features as FE


def test_clean_names_normalizes_and_rejects_clashes(spark):
    df = spark.createDataFrame([(1.0, 2020.0, "x")], ["Price USD ", " Make Year ", "FUEL TYPE"])
    assert C.clean_names(df).columns == ["price_usd", "make_year", "fuel_type"]
    clash = spark.createDataFrame([(1, 2)], ["a b", "A_B"])
    with pytest.raises(ValueError):
        C.clean_names(clash)


def test_median_mode_and_constant_fill(spark):
    df = nans_to_nulls(spark.createDataFrame(
        [(7.5, "red", None), (20.0, "blue", "Full"), (float("nan"), "red", "Partial"), (11.0, None, None), (9.0, "blue", None)],
        "x double, c string, service_history string"))
    med = C.MedianImputer.fit(df, ["x"])
    assert med.medians["x"] == 10.0
    assert [r.x for r in med.transform(df).collect()] == [7.5, 20.0, 10.0, 11.0, 9.0]
    mode = C.ModeImputer.fit(df, ["c"])
    assert mode.modes["c"] == "blue"  # both colours occur twice; the smallest wins
    filled = C.fill_constant(df, {"service_history": "None"})
    assert filled.where(F.col("service_history") == "None").count() == 3
    empty = spark.createDataFrame([(None,), (None,)], "c string")
    assert C.ModeImputer.fit(empty, ["c"]).modes["c"] == "Unknown"


def test_drop_duplicates_keeps_one_copy(spark):
    df = spark.createDataFrame([(40, "van"), (41, "van"), (40, "van"), (40, None), (None, None), (40, None), (None, None), (40, "van")],
                               "k long, v string")
    assert C.drop_duplicate_rows(df).count() == 4


def test_iqr_removes_planted_extremes_sequentially(spark):
    rng = np.random.default_rng(3)
    values = list(rng.uniform(40, 60, 90)) + [7000, 900, -1]
    df = spark.createDataFrame([(float(v), float(i % 7)) for i, v in enumerate(values)], "a double, b double")
    kept, report = C.iqr_filter(df, ["a", "b"])
    got = sorted(r.a for r in kept.collect())
    assert len(got) == 90 and 40 <= got[0] and got[-1] <= 60
    rep = {r.column_name: r for r in report.collect()}
    assert rep["a"].rows_before == 93 and rep["b"].rows_before == 93 - rep["a"].removed
    q1, q3 = np.quantile(values, [0.25, 0.75])
    assert rep["a"].q1 == pytest.approx(q1) and rep["a"].q3 == pytest.approx(q3)


def test_zero_iqr_removes_everything_but_the_quartile(spark):
    df = spark.createDataFrame([(1.0,)] * 10 + [(2.0,), (None,)], "a double")
    kept, _ = C.iqr_filter(df, ["a"])
    assert sorted(r.a for r in kept.collect()) == [1.0] * 10


def test_coerce_types_truncates_and_nulls_junk(spark):
    df = spark.createDataFrame([("2020", "1"), ("2019.7", "x"), ("abc", None), (" 2018 ", "-2.9")],
                               "make_year string, accidents_reported string")
    out = C.coerce_types(df, ["make_year", "accidents_reported"], [])
    assert out.schema["make_year"].dataType.simpleString() == "bigint"
    assert [tuple(r) for r in out.collect()] == [(2020, 1), (2019, None), (None, None), (2018, -2)]
    nums = spark.createDataFrame([(2020.9,), (float("nan"),), (None,)], "make_year double")
    assert [r.make_year for r in C.coerce_types(nums, ["make_year"], []).collect()] == [2020, None, None]


def test_business_rules_remove_impossible_listings(spark):
    df = spark.createDataFrame([(0.0, 1900, 0), (812.5, 2025, 7), (-0.01, 2003, 1), (640.0, 1899, 0), (55.0, 2031, -2)],
                               "price_usd double, make_year long, accidents_reported long")
    kept, report = C.apply_business_rules(df, as_of_year=2025)
    assert sorted(r.price_usd for r in kept.collect()) == [0.0, 812.5]
    assert {r.rule: r.removed for r in report.collect()} == {
        "price_nonnegative": 1, "year_in_range": 2, "accidents_nonnegative": 1}


def test_age_flag_ordinal_and_interactions(spark):
    df = spark.createDataFrame([(1999, 4, "Partial"), (2024, 0, "Unheard of"), (2007, 0, "Full"), (2013, 1, "None")],
                               "make_year long, accidents_reported long, service_history string")
    out = df.select(FE.derive_age(F.col("make_year"), 2025).alias("age"),
                    FE.threshold_flag(F.col("accidents_reported")).alias("flag"),
                    FE.ordinal_encode(F.col("service_history"), {"None": 0, "Partial": 1, "Full": 2, "Complete": 2})
                    .alias("svc")).collect()
    assert [r.age for r in out] == [26, 1, 18, 12]
    assert [r.flag for r in out] == [1, 0, 0, 1]
    assert [r.svc for r in out] == [1, 0, 2, 0]
    nan_flag = spark.createDataFrame([(float("nan"),)], "a double").select(FE.threshold_flag(F.col("a"))).first()[0]
    assert nan_flag == 0
    feats = spark.createDataFrame([(8, 1), (3, 0), (21, 1)], "car_age long, has_accident int")
    inter = FE.interaction_features(feats).collect()
    assert [r.accident_age for r in inter] == [8, 0, 21]


def test_one_hot_drops_first_sorted_level_and_unknowns_give_zeros(spark):
    df = spark.createDataFrame(list(zip(["Petrol", "Diesel", "Petrol", "Electric"], ["Toyota", "BMW", "Toyota", "Tesla"])),
                               "fuel_type string, brand string")
    enc = FE.FeatureEncoder.fit(df, ["fuel_type", "brand"])
    assert enc.levels == {"fuel_type": ["Electric", "Petrol"], "brand": ["Tesla", "Toyota"]}
    names = [n for _, _, n in enc.one_hot_columns]
    assert names == ["fuel_type_electric", "fuel_type_petrol", "brand_tesla", "brand_toyota"]
    new = spark.createDataFrame([("petrol", None)], "fuel_type string, brand string")
    row = new.select(*[F.coalesce((F.col(s) == F.lit(lv)).cast("int"), F.lit(0)).alias(n)
                       for s, lv, n in enc.one_hot_columns]).first()
    assert tuple(row) == (0, 0, 0, 0)


def test_standardizer_uses_population_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (10.0, 5.0)], "a double, c double")
    st = FE.Standardizer.fit(df, ["a", "c"])
    assert st.scales["a"] == pytest.approx(float(np.std([1, 2, 4, 10])))
    assert st.scales["c"] == 1.0
    assert math.isclose(sum(r.a for r in st.transform(df).collect()), 0.0, abs_tol=1e-9)


def test_outlier_filter_keeps_no_rows_in_memory(spark):
    df = spark.createDataFrame([(float(i), float(i % 7)) for i in range(50)] + [(1e6, 3.0), (None, 1.0)], "a double, b double")
    held = len(spark.sparkContext._jsc.getPersistentRDDs())
    kept, report = C.iqr_filter(df, ["a", "b"])
    assert kept.count() == 50 and [(r.rows_before, r.removed) for r in report.collect()] == [(52, 2), (50, 0)]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == held
