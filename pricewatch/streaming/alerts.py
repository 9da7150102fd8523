"""Continuous alerting over three streams: host metrics, the prediction log and recorded drift checks.

Each source keeps what its rules need day by day, so a late row corrects the
episodes of its day and of the days they reach into.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import alerts as A
from pricewatch.plans import monitoring, service
from pricewatch.sources import storage
from pricewatch.sources.tables import read_stream, table_path
from pricewatch.streaming.days import DayStore

LABELS = ["instance", "mount_point", "monitor"]


def sample_marks(samples: DataFrame, days: list[datetime.date]) -> DataFrame:
    return A.day_marks(service.sample_conditions(samples), ["rule", "severity", "instance", "mount_point"], "ts",
                       F.col("met"), F.col("hold"), tiebreak="sample_id")


def prediction_marks(events: DataFrame, days: list[datetime.date]) -> DataFrame:
    """Marks of every minute of the given days; ``events`` also has those of the days before."""
    minutes = events.sparkSession.createDataFrame([(day,) for day in days], "day date").select(F.explode(F.sequence(
        F.col("day").cast("timestamp"), F.col("day").cast("timestamp") + F.expr("INTERVAL '23:59' HOUR TO MINUTE"),
        F.expr("INTERVAL 1 MINUTE"))).alias("t"))
    return A.day_marks(service.prediction_conditions(events, minutes), ["rule", "severity"], "t", F.col("holds"), F.col("hold"))


def distinct_checks(checks: DataFrame, days: list[datetime.date]) -> DataFrame:
    return checks.select(F.to_date("checked_at").alias("day"), "check_id", "checked_at", "monitor", "data_drift_detected",
                         "model_drift_detected", "drifted_features")


class AlertWatch:
    """The alerts of a service; ``root`` keeps what has been read, so a new watch goes on where the last one stopped."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        folder = lambda name: storage.join_path(root, name)
        self.stores = {
            "metric_samples": DayStore(spark, folder("metric_samples"), "ts", ["sample_id"], sample_marks),
            # Silence is judged by the hour before, and days without any call count.
            "prediction_log": DayStore(spark, folder("prediction_log"), "ts", ["event_id"], prediction_marks, before="1 HOUR", gapless=True),
            "drift_checks": DayStore(spark, folder("drift_checks"), "checked_at", ["check_id"], distinct_checks),
        }

    def read(self, sources: dict[str, str], max_files_per_trigger: int | None = None) -> None:
        """Take in what is new in the folders of the three tables."""
        for table, path in sources.items():
            self.stores[table].run(read_stream(self.spark, path, table, max_files_per_trigger))

    def alerts(self) -> DataFrame:
        """Every alert that has fired so far, one row per episode; labels that a source lacks are null."""
        calls = self.stores["prediction_log"]
        log = calls.days().agg(F.date_trunc("minute", F.min("first")).alias("start"), F.date_trunc("minute", F.max("last")).alias("end"))
        marks = calls.summaries().join(F.broadcast(log), F.col("at").isNull() | F.col("at").between(F.col("start"), F.col("end"))).drop("start", "end")
        parts = [A.marked_episodes(self.stores["metric_samples"].summaries()), A.marked_episodes(marks),
                 monitoring.drift_episodes(self.stores["drift_checks"].summaries())]
        columns = ["rule", "severity", *LABELS, "started_at", "fired_at", "ended_at"]
        return parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True).select(*columns)


def watch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alerts of the service's rules once the three tables are read as streams."""
    watch = AlertWatch(spark, storage.run_folder(spark, "alert_watch"))
    # A stream reads a folder or a pattern; as a pattern, a table may also be a single file.
    watch.read({table: table_path(data_dir, f"{{{table}}}") for table in watch.stores})
    return watch.alerts()
