"""Continuous scoring of price requests into an append-only prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import scoring as S
from pricewatch.sources import storage
from pricewatch.sources.tables import read_stream


def start_scoring_stream(spark: SparkSession, source: str, log_root: str, checkpoint: str, scorer: S.Scorer,
                         max_files_per_trigger: int = 1, available_now: bool = True):
    """Score request files as they land; write scored rows and a quarantine per micro-batch.

    Each micro-batch is written to folders named by its batch id with
    overwrite, so a batch replayed after a restart replaces its own output
    instead of adding a second copy.  Scoring is stateless, so rows that
    arrive out of received_at order are scored like any other.
    """
    stream = read_stream(spark, source, "score_requests", max_files_per_trigger)
    keep = ["request_id", "batch_id", "received_at"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = S.score_requests(batch, scorer, keep)
        path = storage.join_path(log_root, "scored", f"batch={batch_id}")
        scored.write.mode("overwrite").parquet(path)
        # Read back, as the few columns of the quarantine cost less than holding or scoring all rows again.
        (spark.read.schema(scored.schema).parquet(path).where(F.col("status") == "error")
         .select("request_id", "batch_id", "received_at", "errors")
         .write.mode("overwrite").parquet(storage.join_path(log_root, "quarantine", f"batch={batch_id}")))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_prediction_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The scored rows written so far, one row per scored request row."""
    path = storage.join_path(log_root, "scored")
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], "request_id bigint, batch_id bigint, received_at timestamp, status string, "
                                         "errors array<string>, warnings array<string>, predicted_price double, "
                                         "confidence double, summary string")
    return spark.read.parquet(path).drop("batch")


def run_scoring_stream(spark: SparkSession, source: str, log_root: str, checkpoint: str, scorer: S.Scorer,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Process everything available now and return the prediction log."""
    q = start_scoring_stream(spark, source, log_root, checkpoint, scorer, max_files_per_trigger)
    q.awaitTermination()
    return read_prediction_log(spark, log_root).select(
        "request_id", "batch_id", "received_at", "status", "errors", "warnings", "predicted_price", "confidence",
        "summary")
