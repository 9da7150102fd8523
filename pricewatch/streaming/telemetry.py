"""Telemetry read as streams: daily summary, call counters, health by the minute and gauges.

Results of the prediction log equal those of the batch jobs however late a row
arrives, as every day that a batch touches is summarized anew.  ``root`` keeps
what has been read: a later call goes on from there, also after a failure.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.plans import service
from pricewatch.sources.tables import read_stream
from pricewatch.streaming.days import DayStore, Summarize


def _read_log(spark: SparkSession, source: str, root: str, summarize: Summarize, max_files_per_trigger: int | None,
              gapless: bool = False) -> DataFrame:
    """Summaries of every day of the prediction log once all of ``source`` is read."""
    store = DayStore(spark, root, "ts", ["event_id"], summarize, gapless=gapless)
    store.run(read_stream(spark, source, "prediction_log", max_files_per_trigger))
    return store.summaries()


def prediction_summary_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily summary of successful predictions, with zeros on days without any."""

    def summarize(events: DataFrame, days: list[datetime.date]) -> DataFrame:
        named = spark.createDataFrame([(day,) for day in days], "day date")
        return service.prediction_summary_frame(events.where(F.col("status") == 200), named)

    return _read_log(spark, source, root, summarize, max_files_per_trigger, gapless=True)


def label_counter_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Calls by model version, endpoint, status and error."""

    def summarize(events: DataFrame, days: list[datetime.date]) -> DataFrame:
        return events.groupBy(F.to_date("ts").alias("day"), *service.CALL_LABELS).agg(F.count(F.lit(1)).alias("calls"))

    daily = _read_log(spark, source, root, summarize, max_files_per_trigger)
    return daily.groupBy(*service.CALL_LABELS).agg(F.sum("calls").alias("calls"))


def request_health_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Calls, errors and the health grade of every minute with calls."""

    def summarize(events: DataFrame, days: list[datetime.date]) -> DataFrame:
        return service.request_health_frame(events).withColumn("day", F.to_date("minute"))

    return _read_log(spark, source, root, summarize, max_files_per_trigger).drop("day")


def latest_gauge_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    s = read_stream(spark, source, "metric_samples", max_files_per_trigger)
    best = s.groupBy("instance", "metric", "mount_point").agg(F.max(F.struct("ts", "sample_id", "value")).alias("_b"))
    return best.select("instance", "metric", "mount_point", F.col("_b.ts").alias("ts"), F.col("_b.value").alias("value"))


def run_complete(agg: DataFrame, name: str, checkpoint: str) -> DataFrame:
    """Run an aggregate stream over all available input into an in-memory table and return it."""
    spark = agg.sparkSession
    q = (agg.writeStream.outputMode("complete").format("memory").queryName(name)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.table(name)
