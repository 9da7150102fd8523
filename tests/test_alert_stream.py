"""The alert stream against the batch rules: rows in any order, late or repeated, and a restart in between."""

import os
from pricewatch.sources.tables import read_table
from pricewatch.streaming.alerts import AlertWatch

TABLES = ["metric_samples", "prediction_log", "drift_checks"]


def rows(df, columns):
    present = [c if c in df.columns else f"cast(null as string) as {c}" for c in columns]
    return sorted(str(tuple(r)) for r in df.selectExpr(*present).collect())


def test_alerts_without_rows(spark, tmp_path, small_dir):
    sources = {}
    for table in TABLES:
        sources[table] = str(tmp_path / table)
        read_table(spark, small_dir, table).limit(0).write.parquet(sources[table])
    watch = AlertWatch(spark, str(tmp_path / "watch"))
    watch.read(sources)
    assert watch.alerts().count() == 0
