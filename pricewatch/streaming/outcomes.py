"""Prediction quality against sale outcomes that arrive up to months later, read as two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import scoring as S
from pricewatch.sources import storage
from pricewatch.sources.tables import read_stream


def start_outcome_streams(spark: SparkSession, requests_src: str, outcomes_src: str, state_root: str,
                          scorer: S.Scorer, max_files_per_trigger: int = 1) -> list:
    """Two streams append valid predictions and outcome reports to exactly-once file sinks.

    Outcomes can trail their predictions by months, longer than any watermark
    should hold join state, so both sides are kept as tables and the daily
    report is recomputed from them; a later correction simply wins there.
    """
    reqs = read_stream(spark, requests_src, "score_requests", max_files_per_trigger)
    preds = S.predict_requests(reqs, scorer, ["request_id", "received_at"]).where(F.col("valid")).select(
        "request_id", "received_at", F.col("raw_prediction").alias("predicted"))
    outs = read_stream(spark, outcomes_src, "price_outcomes", max_files_per_trigger)
    q1 = (preds.writeStream.format("parquet").option("path", storage.join_path(state_root, "predictions"))
          .option("checkpointLocation", storage.join_path(state_root, "_ck_predictions"))
          .trigger(availableNow=True).start())
    q2 = (outs.writeStream.format("parquet").option("path", storage.join_path(state_root, "outcomes"))
          .option("checkpointLocation", storage.join_path(state_root, "_ck_outcomes"))
          .trigger(availableNow=True).start())
    return [q1, q2]


def daily_report(spark: SparkSession, state_root: str) -> DataFrame:
    from pricewatch.plans.scoring import daily_quality, latest_outcomes

    preds = spark.read.parquet(storage.join_path(state_root, "predictions")).dropDuplicates(["request_id"])
    outs = latest_outcomes(spark.read.parquet(storage.join_path(state_root, "outcomes")))
    return daily_quality(preds.join(outs, "request_id"))
