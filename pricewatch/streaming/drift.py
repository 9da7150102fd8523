"""Hourly drift of incoming requests against a fixed training reference, as a restartable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import drift as D
from pricewatch.operators.drift_groups import drift_by_group, reference_counts
from pricewatch.operators import scoring as S
from pricewatch.sources import storage
from pricewatch.sources.tables import read_stream


def hourly_features(requests: DataFrame, scorer: S.Scorer) -> DataFrame:
    """Valid requests featurized like the training table, tagged with their UTC hour of arrival."""
    valid = requests.where(F.size(S.request_errors()) == 0)
    feats = scorer.featurize(valid, ["request_id", "received_at"])
    return feats.withColumn("window_start", F.date_trunc("hour", "received_at"))


def hourly_drift(current: DataFrame, reference: DataFrame, features: list[str],
                 ref_counts: DataFrame | None = None) -> DataFrame:
    """Per hour: rows, drifted columns, share and verdict; repeated requests count once."""
    current = current.dropDuplicates(["request_id"])
    per_col = drift_by_group(reference, current, features, ["window_start"], ref_counts=ref_counts)
    summary = D.dataset_drift(per_col, by=["window_start"])
    sizes = current.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_current"))
    return summary.join(sizes, "window_start").select("window_start", "n_current", "n_drifted", "drift_share",
                                                      "dataset_drift")


def start_drift_stream(spark: SparkSession, source: str, reference: DataFrame, features: list[str],
                       scorer: S.Scorer, state_root: str, checkpoint: str, max_files_per_trigger: int = 1):
    """Each micro-batch stores its featurized rows by hour, then re-tests only the hours it touched.

    Late rows for an hour already reported re-test that hour; the record of
    the latest batch wins.  Writes are keyed by batch id, so a replayed batch
    overwrites its own records after a restart.
    """
    stream = read_stream(spark, source, "score_requests", max_files_per_trigger)
    rows_root = storage.join_path(state_root, "rows")
    out_root = storage.join_path(state_root, "records")
    # The reference never changes: its values are counted once, not in every batch.
    ref_counts = reference_counts(reference, features)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        feats = hourly_features(batch, scorer)
        feats.write.mode("overwrite").parquet(storage.join_path(rows_root, f"batch={batch_id}"))
        hours = [r[0] for r in feats.select("window_start").distinct().collect()]
        if not hours:
            return
        seen = spark.read.parquet(rows_root).where(F.col("window_start").isin(hours)).drop("batch")
        result = hourly_drift(seen, reference, features, ref_counts).withColumn("batch_id", F.lit(batch_id).cast("long"))
        result.write.mode("overwrite").parquet(storage.join_path(out_root, f"batch={batch_id}"))

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_drift_records(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest record per hour."""
    recs = spark.read.parquet(storage.join_path(state_root, "records")).drop("batch")
    best = recs.groupBy("window_start").agg(F.max(F.struct("batch_id", "n_current", "n_drifted", "drift_share",
                                                           "dataset_drift")).alias("r"))
    return best.select("window_start", "r.n_current", "r.n_drifted", "r.drift_share", "r.dataset_drift")
