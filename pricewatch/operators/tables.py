"""Feature tables: surrogate keys, named versioned tables, upserts, snapshots, splits and samples.

A feature group is a Parquet folder ``<root>/<name>/v<version>`` with a
small JSON description beside it.  Versions are immutable: an upsert writes
the merged rows as a new version and never overwrites its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators.ranks import global_row_number
from pricewatch.sources import storage


def assign_keys(df: DataFrame, order: list[str], name: str = "car_id") -> DataFrame:
    """A dense 1..n key in the given column order (ascending, nulls first), placed first."""
    ranked = global_row_number(df, [F.col(c).asc_nulls_first() for c in order], name=name)
    return ranked.select(name, *df.columns)


def latest_per_key(df: DataFrame, key: str, event_time: str) -> DataFrame:
    """One row per key: the row with the greatest event time (identical rows count once).

    A max over a struct is a partial aggregation, so a key holding a large
    share of the rows is combined on the map side instead of in one task.
    """
    others = [c for c in df.columns if c not in (key, event_time)]
    best = df.groupBy(key).agg(F.max(F.struct(event_time, *others)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in [event_time] + others]).select(*df.columns)


def group_path(root: str, name: str, version: int) -> str:
    return storage.join_path(root, name, f"v{int(version)}")


def write_feature_group(df: DataFrame, root: str, name: str, version: int, primary_key: list[str],
                        event_time: str | None, description: str = "") -> bool:
    """Write a named version unless it exists; returns True when it was written."""
    spark = df.sparkSession
    path = group_path(root, name, version)
    if storage.path_exists(spark, path + "/_SUCCESS"):
        return False
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    meta = {"name": name, "version": int(version), "description": description, "primary_key": primary_key,
            "event_time": event_time, "rows": stored.count(),
            "columns": [{"name": f.name, "type": f.dataType.simpleString()} for f in stored.schema.fields]}
    storage.write_json(spark, path + ".json", meta)
    return True


def read_feature_group(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    path = group_path(root, name, version)
    if not storage.path_exists(spark, path + "/_SUCCESS"):
        raise FileNotFoundError(f"feature group {name} version {version} does not exist")
    return spark.read.parquet(path)


def feature_group_info(spark: SparkSession, root: str, name: str, version: int) -> dict:
    return storage.read_json(spark, group_path(root, name, version) + ".json")


def feature_view(group: DataFrame, label: str, exclude: list[str]) -> DataFrame:
    """Features and label for training: the key and event time are never part of the view."""
    features = [c for c in group.columns if c not in exclude and c != label]
    return group.select(label, *features)


def upsert_feature_group(spark: SparkSession, root: str, name: str, version: int, updates: DataFrame,
                         key: str, event_time: str, new_version: int | None = None) -> int:
    """Merge updates into a stored version so the latest row per key wins; write the result as a new version.

    Merging the same updates again gives the same rows, so re-running is harmless.
    """
    current = read_feature_group(spark, root, name, version)
    merged = latest_per_key(current.unionByName(updates.select(*current.columns)), key, event_time)
    target = new_version if new_version is not None else version + 1
    info = feature_group_info(spark, root, name, version)
    write_feature_group(merged, root, name, target, info["primary_key"], info["event_time"], info["description"])
    return target


def materialize_latest(df: DataFrame, key: str, event_time: str, start: str, end: str) -> DataFrame:
    """The latest row per key with start <= event time < end."""
    t = F.col(event_time)
    in_range = df.where((t >= F.to_timestamp(F.lit(start))) & (t < F.to_timestamp(F.lit(end))))
    return latest_per_key(in_range, key, event_time)


def seeded_split(df: DataFrame, columns: list[str], seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Unstratified random split from a seeded hash of each row, independent of partitioning."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(1_000_000))
    return df.withColumn("split", F.when(h < F.lit(int(round(test_fraction * 1_000_000))), F.lit("test"))
                         .otherwise(F.lit("train")))


def reference_sample(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """min(n, rows) rows without replacement, the same for a fixed seed: the n smallest seeded row hashes."""
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(order, *df.columns).limit(n)
