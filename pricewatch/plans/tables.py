"""Feature-table jobs: keys, versioned storage, views, upserts, snapshots, splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.operators import tables as TB
from pricewatch.plans import listings as L
from pricewatch.plans.training import FEATURES
from pricewatch.sources import storage

GROUP_NAME = "car_price_features"


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = L.clean_listings(spark, data_dir)
    order = [config.EVENT_TIME, config.KEY] + [c for c in clean.columns if c not in (config.EVENT_TIME, config.KEY)]
    return TB.assign_keys(clean, order)


def stored_features(spark: SparkSession, data_dir: str, root: str | None = None, version: int = 1) -> DataFrame:
    """Write the engineered table as a versioned feature group (once) and read it back."""
    root = root or storage.run_folder(spark, "feature_store")
    feats = L.engineered_listings(spark, data_dir)
    TB.write_feature_group(feats, root, GROUP_NAME, version, [config.KEY], config.EVENT_TIME,
                           "engineered listing features")
    return TB.read_feature_group(spark, root, GROUP_NAME, version)


def write_feature_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_features(spark, data_dir)


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    group = stored_features(spark, data_dir)
    return TB.feature_view(group, config.LABEL, [config.KEY, config.EVENT_TIME]).select(config.LABEL, *FEATURES)


def upsert_feature_table(spark: SparkSession, data_dir: str, cutoff: str = config.DRIFT_CUTOFF) -> DataFrame:
    """Existing rows before the cut-off, updates after it; the merged table is written as version 2."""
    root = storage.run_folder(spark, "feature_store")
    feats = L.features_persisted(spark, data_dir)
    before = F.col(config.EVENT_TIME) < F.to_timestamp(F.lit(cutoff))
    TB.write_feature_group(feats.where(before), root, GROUP_NAME, 1, [config.KEY], config.EVENT_TIME,
                           "engineered listing features")
    version = TB.upsert_feature_group(spark, root, GROUP_NAME, 1, feats.where(~before), config.KEY, config.EVENT_TIME)
    return TB.read_feature_group(spark, root, GROUP_NAME, version)


def materialize_latest(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2024-07-01") -> DataFrame:
    feats = L.engineered_listings(spark, data_dir)
    return TB.materialize_latest(feats, config.KEY, config.EVENT_TIME, start, end)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    feats = L.engineered_listings(spark, data_dir)
    return TB.seeded_split(feats, feats.columns, seed, test_fraction).select(
        config.KEY, config.EVENT_TIME, config.LABEL, "split")


def reference_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """A seeded sample of feature rows, stored for drift monitoring."""
    feats = L.engineered_listings(spark, data_dir).drop(config.KEY, config.EVENT_TIME)
    return storage.saved(TB.reference_sample(feats, n), "reference_sample")
