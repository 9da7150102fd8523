"""Readers for the Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table.  Readers apply the
declared schema so Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema, if it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a folder of Parquet files of a known table as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def scan_documents(spark: SparkSession, path: str, schema, fmt: str = "json", where=None,
                   columns: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """Scan a document export with a declared schema, an optional filter, projection and limit.

    A limit of 0 or None means no limit.  The reader format is a parameter, so a
    connector registered as a Spark data source can replace the file export.
    """
    df = spark.read.schema(schema).format(fmt).load(path)
    if "_id" in df.columns:
        df = df.drop("_id")
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    if limit:
        df = df.limit(limit)
    return df


def scan_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headered CSV files with a declared schema whose columns are found by name.

    Quotes within quoted fields are doubled, and such fields may hold line
    breaks.  An empty field is null, a quoted empty one an empty string.  A
    column that the header lacks is an error.
    """
    raw = spark.read.csv(path, header=True, enforceSchema=False, multiLine=True, quote='"', escape='"', nullValue="\0")
    missing = [f.name for f in schema if f.name not in raw.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in schema])
