"""Storage helpers: work folders, versioned tables and appended report logs.

Intermediate and output tables go under the folder the cluster names in
``spark.checkpoint.dir``, which is shared by every executor; the library never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    When the session names none, the jobs use a folder inside the session's
    table warehouse (``spark.sql.warehouse.dir``), the other location every
    executor of a cluster shares, and register it as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_pricewatch_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return _join(shared_root(spark), "pricewatch", job, uuid.uuid4().hex)


def history_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which a job keeps its history of one data folder."""
    return _join(shared_root(spark), "pricewatch", job, hashlib.sha256(data_dir.encode()).hexdigest()[:16])


def _join(root: str, *parts: str) -> str:
    return root.rstrip("/") + "/" + "/".join(parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that came from ``run_folder`` in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a report or model metadata) through the Hadoop file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, payload) -> None:
    write_text(spark, path, json.dumps(payload, indent=2, sort_keys=True, default=str))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet or headered CSV, without any index column."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def append_report(spark: SparkSession, report: DataFrame, log_root: str, as_of_col: str = "recorded_at") -> None:
    """Append rows of a report to a JSON log partitioned by date, for history queries."""
    if as_of_col not in report.columns:
        report = report.withColumn(as_of_col, F.current_timestamp())
    (report.withColumn("date", F.to_date(as_of_col))
     .write.mode("append").partitionBy("date").json(log_root))


def join_path(root: str, *parts: str) -> str:
    return _join(root, *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and restart its plan from there.

    Iterative jobs (sequential quartile filters, fitted cleaning) otherwise
    drag an ever deeper plan into every later query.  The files survive the
    loss of executors, and later queries read only the columns they need.
    """
    return saved(df, "intermediate")


def saved(df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write a job's output as Parquet, to a fresh run folder unless a path is given, and read it back."""
    path = path or run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_reports(spark: SparkSession, log_root: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Read an appended report log back; date bounds prune the date partitions."""
    df = spark.read.json(log_root)
    if since is not None:
        df = df.where(F.col("date") >= F.to_date(F.lit(since)))
    if until is not None:
        df = df.where(F.col("date") < F.to_date(F.lit(until)))
    return df


def add_to_history(rows: DataFrame, path: str) -> None:
    """Add rows to a history in which later ones replace earlier ones of their key."""
    rows.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The rows of a history as last recorded for each key."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in key]), "recorded_at").alias("_row"))
    return newest.select(*key, "_row.*").drop("recorded_at")
