"""Shared steps of the corpus operators: table access, word splitting, stored intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.sources import storage

#: One or more of space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARS = " \t\n\x0b\x0c\r"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared checkpoint root and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = storage.run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``stored`` whose tables are removed when the block ends.

    Within the block, Spark frees the shuffle files of a query as soon as it ends,
    so that only the tables still needed take disk space.
    """
    folders = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        folders.append(storage.run_folder(spark, name))
        df.write.parquet(folders[-1])
        return spark.read.schema(df.schema).parquet(folders[-1])

    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield keep
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
        for folder in folders:
            storage.remove_folder(spark, folder)


def words_of(text: Column) -> Column:
    """The blank-separated words of a text as an array; a null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identity of a document row: equal for repeated rows, different for rows that share a null id."""
    return F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col).isNull(), F.col(text_col))
