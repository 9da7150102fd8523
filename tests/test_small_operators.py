"""Small operators on invented rows."""

import pytest
from pyspark.sql import functions as F

from pricewatch.operators import features as FE
from pricewatch.operators import profile as P
from pricewatch.sources import storage
from pricewatch.sources.tables import scan_csv, scan_documents


def test_align_drop_and_bool(spark):
    df = spark.createDataFrame([(1, True, 5.0, "x")], "k long, b boolean, a double, extra string")
    aligned = FE.align_features(df, ["a", "missing", "b"], passthrough=["k"])
    assert aligned.columns == ["k", "a", "missing", "b"] and aligned.first().missing == 0
    assert FE.drop_columns(df, ["extra", "nope"]).columns == ["k", "b", "a"]
    assert FE.bool_to_int(df).first().b == 1


def test_prepare_matrix_fills_and_encodes(spark):
    df = spark.createDataFrame([(10.0, 1.0, "u"), (20.0, None, "v"), (30.0, 3.0, None)], "y double, x double, s string")
    out, names = FE.prepare_matrix(df, "y")
    assert names == ["x", "s_v"]
    assert [r.x for r in out.collect()] == [1.0, 2.0, 3.0]


def test_change_detect_flags_new_changed_and_gone(spark):
    prev = spark.createDataFrame([("a", 1, "h1"), ("b", 2, "h2")], "seg string, n long, h string")
    cur = spark.createDataFrame([("a", 1, "h1"), ("b", 3, "h9"), ("c", 1, "h3")], "seg string, n long, h string")
    got = {r.seg: r.changed for r in P.change_detect(prev, cur, ["seg"], ["n", "h"]).collect()}
    assert got == {"a": False, "b": True, "c": True}


def test_report_log_round_trip(spark, tmp_path):
    root = str(tmp_path / "log")
    rep = spark.createDataFrame([("2024-11-01 10:00:00", 0.4)], "recorded_at string, drift_share double") \
        .withColumn("recorded_at", F.to_timestamp("recorded_at"))
    storage.append_report(spark, rep, root)
    storage.append_report(spark, rep.withColumn("recorded_at", F.to_timestamp(F.lit("2024-12-01 10:00:00"))), root)
    assert storage.read_reports(spark, root, since="2024-11-15").count() == 1
    assert storage.read_reports(spark, root).count() == 2


def test_csv_columns_are_found_by_name_and_text_stays_as_it_is(spark, tmp_path):
    # Made-up fields that a careless reader would damage.
    (tmp_path / "a.csv").write_text('note,id,price\n"two\r\nlines, ""quoted"" \\",1,0.1\n"",2,\n, 3 ,1e-7\n None ,4,5\n', newline="")
    rows = scan_csv(spark, str(tmp_path), spark.createDataFrame([], "id long, price double, note string").schema).collect()
    assert [tuple(r) for r in rows] == [(1, 0.1, 'two\r\nlines, "quoted" \\'), (2, None, ""), (3, 1e-7, None), (4, 5.0, " None ")]
    with pytest.raises(ValueError, match="colour"):
        scan_csv(spark, str(tmp_path), spark.createDataFrame([], "id long, colour string").schema)


def test_documents_are_filtered_and_projected_without_their_id(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"_id": "x", "k": 1, "v": "a"}\n{"_id": "y", "v": ""}\n')
    schema = spark.createDataFrame([], "_id string, k long, v string").schema
    assert [tuple(r) for r in scan_documents(spark, str(tmp_path), schema).collect()] == [(1, "a"), (None, "")]
    assert [tuple(r) for r in scan_documents(spark, str(tmp_path), schema, where="k = 1", columns=["v"]).collect()] == [("a",)]
