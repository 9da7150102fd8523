"""Drift jobs on the listing collection: recent listings against the training period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.operators import drift as D
from pricewatch.operators.drift_groups import grouped_column_drift
from pricewatch.plans import listings as L
from pricewatch.plans.monitoring import retrain_reasons, with_severity
from pricewatch.plans.training import FEATURES
from pricewatch.sources import storage

NUMERIC_DRIFT_COLUMNS = ["mileage_kmpl", "engine_cc", "owner_count", "car_age", "price_usd"]
FEW_LEVEL_COLUMNS = ["owner_count", "service_history_encoded"]
BINARY_COLUMNS = [c for c in FEATURES if c not in ("mileage_kmpl", "engine_cc", "owner_count", "car_age",
                                                   "service_history_encoded")]
DRIFT_COLUMNS = FEATURES + [config.LABEL]


def sides(features: DataFrame, cutoff: str = config.DRIFT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    before = F.col(config.EVENT_TIME) < F.to_timestamp(F.lit(cutoff))
    return features.where(before), features.where(~before)


def listing_counts(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    ref, cur = sides(L.features_persisted(spark, data_dir))
    return D.side_counts(ref, cur, columns)


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.ks_test(listing_counts(spark, data_dir, NUMERIC_DRIFT_COLUMNS))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.wasserstein_test(listing_counts(spark, data_dir, NUMERIC_DRIFT_COLUMNS))


def drift_chisquare(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.chisquare_test(listing_counts(spark, data_dir, FEW_LEVEL_COLUMNS))


def drift_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.z_test(listing_counts(spark, data_dir, BINARY_COLUMNS))


def drift_jensenshannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance for every feature with at most five distinct values over both sides."""
    counts = listing_counts(spark, data_dir, FEATURES).persist()
    few = counts.groupBy("column_name").count().where(F.col("count") <= 5).select("column_name")
    return D.jensenshannon_test(counts.join(few, "column_name", "left_semi"))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.column_drift(listing_counts(spark, data_dir, DRIFT_COLUMNS))


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dataset_drift(column_drift(spark, data_dir))


def recent_raw(spark: SparkSession, data_dir: str, cutoff: str = config.DRIFT_CUTOFF) -> DataFrame:
    raw = L.ingest_listings(spark, data_dir)
    return raw.where(F.col(config.EVENT_TIME) >= F.to_timestamp(F.lit(cutoff)))


def missing_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells over the twelve attributes of the listings since the drift cut-off."""
    return D.missing_value_check(recent_raw(spark, data_dir), config.REQUIRED_ATTRIBUTES)


def monthly_listing_drift(spark: SparkSession, data_dir: str, year: int = 2024, reference_year: int = 2023) -> DataFrame:
    """Each calendar month of a year against the whole reference year, with the dataset verdict."""
    feats = L.features_persisted(spark, data_dir)
    yr = F.year(config.EVENT_TIME)
    ref = feats.where(yr == reference_year)
    cur = feats.where(yr == year).withColumn("month", F.to_date(F.date_trunc("month", config.EVENT_TIME)))
    per_col = grouped_column_drift(ref, cur, DRIFT_COLUMNS, ["month"])
    summary = D.dataset_drift(per_col, by=["month"])
    sizes = cur.groupBy("month").agg(F.count(F.lit(1)).alias("n_current"))
    return summary.join(sizes, "month").select("month", "n_current", "n_drifted", "drift_share", "dataset_drift")


def monitoring_run(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-column drift rows and the one-row check summary of a whole monitoring run."""
    per_col = column_drift(spark, data_dir).persist()
    summary = D.dataset_drift(per_col)
    missing = missing_value_check(spark, data_dir).select("missing_cells")
    from pricewatch.operators.profile import with_one_row
    check = with_one_row(summary, missing).select(
        "n_columns", "n_drifted", "drift_share", "dataset_drift", "drifted_features", "missing_cells",
        F.when(F.col("dataset_drift") | (F.col("missing_cells") > 0), F.lit("WARNING"))
        .otherwise(F.lit("HEALTHY")).alias("status"))
    return per_col, check


def monitor_listing_drift(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drift of every column, the dataset verdict, missing cells and the health status, in one row.

    Each run adds its column results to ``column_drift`` and the check, with
    its retraining decision and alert level, to ``checks`` under ``root``;
    ``storage.read_reports`` reads both histories.
    """
    root = root or storage.history_folder(spark, "listing_drift_history", data_dir)
    per_col, check = monitoring_run(spark, data_dir)
    check = check.persist()
    # Without predictions there is no model check.
    decided = check.withColumns({"data_drift_detected": F.col("dataset_drift"), "model_drift_detected": F.lit(False),
                                 "failed_tests": F.lit(0)}).withColumn("reasons", retrain_reasons())
    decided = with_severity(decided.withColumn("retrain", F.size("reasons") > 0))
    storage.append_report(spark, per_col, storage.join_path(root, "column_drift"))
    storage.append_report(spark, decided.select(*check.columns, "reasons", "retrain", "severity", "messages"),
                          storage.join_path(root, "checks"))
    return check
