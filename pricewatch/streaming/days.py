"""Streams whose results stay right however late a row arrives.

Every micro-batch stores its rows by their day and summarizes anew the days that
it touches, from all rows stored for them.  The latest summary of a day counts.
Work per batch grows with the days it touches, not with the history, and no
watermark drops a late row.  Batches write to folders of their own number, so one
that is repeated after a restart replaces itself.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.sources import storage

#: Makes a day's summary: (rows, days) -> rows with a column ``day``.
Summarize = Callable[[DataFrame, list[datetime.date]], DataFrame]


class DayStore:
    """Rows and summaries of one stream under ``root``.

    ``key`` names the columns in which repeated rows are equal.  With ``before``,
    an interval, the summary of a day also gets the rows of the day before, and is
    renewed when rows of that interval before its start arrive.  With ``gapless``,
    days without rows between the first and the last one are summarized, too.
    """

    def __init__(self, spark: SparkSession, root: str, ts: str, key: list[str], summarize: Summarize,
                 before: str | None = None, gapless: bool = False):
        self.spark, self.root, self.ts, self.key = spark, root, ts, key
        self.summarize, self.before, self.gapless = summarize, before, gapless

    def folder(self, kind: str, batch_id: int | None = None) -> str:
        return storage.join_path(self.root, kind, *([] if batch_id is None else [f"batch={batch_id}"]))

    def rows(self, days: list[datetime.date], schema) -> DataFrame:
        """The stored rows of some days, repeated ones once."""
        stored = self.spark.read.schema(schema).parquet(self.folder("rows")).where(F.col("day").isin(days))
        return stored.dropDuplicates(self.key).drop("day", "batch")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch and the summaries of the days that it touches."""
        dated = batch.withColumn("day", F.to_date(self.ts))
        dated.write.mode("overwrite").partitionBy("day").parquet(self.folder("rows", batch_id))
        touched = F.array("day", F.to_date(F.col(self.ts) + F.expr(f"INTERVAL {self.before}"))) if self.before else F.array("day")
        found = dated.select("day", F.explode(touched).alias("touched")).distinct().collect()
        days, filled = {row["touched"] for row in found}, {row["day"] for row in found}
        if self.gapless and filled:
            known = [r[0] for r in self.days().where("first is not null").select("day").collect() if r[0]]
            done = {r[0] for r in self.days().select("day").collect()}
            first, last = min(filled.union(known)), max(filled.union(known))
            span = [first + datetime.timedelta(days=i) for i in range((last - first).days + 1)]
            days |= set(span) - done
        self.write_summaries(sorted(days), batch_id, dated.schema)

    def write_summaries(self, days: list[datetime.date], batch_id: int, schema) -> None:
        eve = [day - datetime.timedelta(days=1) for day in days] if self.before else []
        rows = self.rows(sorted({*days, *eve}), schema) if batch_id >= 0 else self.spark.createDataFrame([], schema).drop("day")
        self.summarize(rows, days).write.mode("overwrite").parquet(self.folder("summaries", batch_id))
        spans = rows.groupBy(F.to_date(self.ts).alias("day")).agg(F.min(self.ts).alias("first"), F.max(self.ts).alias("last"))
        named = self.spark.createDataFrame([(day,) for day in days], "day date")
        named.join(spans, "day", "left").write.mode("overwrite").parquet(self.folder("days", batch_id))

    def run(self, stream: DataFrame) -> None:
        """Read everything that is new in ``stream``; a later run goes on from there."""
        if not storage.path_exists(self.spark, self.folder("days")):
            self.write_summaries([], -1, stream.withColumn("day", F.to_date(self.ts)).schema)
        (stream.writeStream.foreachBatch(self.write).option("checkpointLocation", storage.join_path(self.root, "checkpoint"))
         .trigger(availableNow=True).start().awaitTermination())

    def days(self) -> DataFrame:
        """Every summarized day with its newest batch and the first and last time of its rows."""
        newest = self.spark.read.parquet(self.folder("days")).groupBy("day").agg(F.max(F.struct("batch", "first", "last")).alias("newest"))
        return newest.select("day", "newest.*")

    def summaries(self) -> DataFrame:
        """The newest summary of every day."""
        return self.spark.read.parquet(self.folder("summaries")).join(self.days().select("day", "batch"), ["day", "batch"]).drop("batch")
