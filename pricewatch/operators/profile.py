"""Profiling, validation and change detection of raw tables.

Every profile is one or two aggregations over the whole table; results are
tidy DataFrames with one row per column or rule.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch.functions.expressions import is_missing
from pricewatch.operators.quantiles import exact_quantiles, long_values, pivot_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_role(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return "other"


def table_info(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, Spark type name, role and the row count."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), column_role(f.dataType)) for i, f in enumerate(df.schema.fields)]
    info = spark.createDataFrame(rows, "position int, column_name string, data_type string, role string")
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    return with_one_row(info, count)


def with_one_row(frame: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of a frame (broadcast equi-join on a constant)."""
    left = frame.withColumn("__one", F.lit(1))
    right = F.broadcast(one_row.withColumn("__one", F.lit(1)))
    return left.join(right, "__one").drop("__one")


def missing_counts(df: DataFrame) -> DataFrame:
    """One aggregate row: the row count and, per column, the number of missing cells."""
    return df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f.name) for f in df.schema.fields])


def null_profile(df: DataFrame) -> DataFrame:
    """Missing cells per column (null, or NaN in floating columns) and their percentage, 2 decimals."""
    counts = missing_counts(df)
    stacked = counts.select(F.col("__rows").alias("rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns
    ])).alias("kv"))
    return stacked.select(
        "kv.column_name", "kv.null_count",
        F.when(F.col("rows") == 0, F.lit(0.0))
        .otherwise(F.round(F.lit(100.0) * F.col("kv.null_count") / F.col("rows"), 2)).alias("null_pct"))


def numeric_columns(df: DataFrame, kinds=(T.LongType, T.DoubleType, T.IntegerType, T.FloatType)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column (null and NaN left out)."""
    spark = df.sparkSession
    columns = columns or numeric_columns(df, (T.LongType, T.DoubleType))
    values = long_values(df, columns)
    moments = values.groupBy("column_name").agg(
        F.count("*").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = pivot_quantiles(exact_quantiles(df, columns, [0.25, 0.5, 0.75]), ["column_name"],
                             {0.25: "q25", 0.5: "median", 0.75: "q75"})
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(quarts, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "q25", "median", "q75", "max")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, count) for the non-null values of string columns: one shuffle for all columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return (df.select(pairs.alias("kv")).select("kv.column_name", "kv.value")
            .where(F.col("value").isNotNull()).groupBy("column_name", "value").count())


def top_values(counts: DataFrame, k: int, keys: list[str] | None = None, salts: int = 64) -> DataFrame:
    """The k most frequent values per column, ties by value, in two stages.

    The first stage ranks inside (column, hash bucket) so no task holds all
    distinct values of a wide column; the second ranks the k survivors of each bucket.
    """
    keys = list(keys or ["column_name"])
    order = [F.col("count").desc(), F.col("value").asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("value"), F.lit(salts)))
    stage1 = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
              .where(F.col("_r") <= k).drop("_r", "_salt"))
    return (stage1.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .where(F.col("rank") <= k))


def categorical_profile(df: DataFrame, columns: list[str] | None = None, k: int = 10) -> DataFrame:
    """Per string column: distinct non-null values and the k most frequent values with their counts."""
    spark = df.sparkSession
    columns = columns or string_columns(df)
    counts = value_counts(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    distinct = counts.groupBy("column_name").agg(F.count("*").alias("n_distinct"))
    top = (top_values(counts, k).groupBy("column_name")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "value", "count"))).alias("t"))
           .select("column_name", F.col("t.value").alias("top_values"), F.col("t.count").alias("top_counts")))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(distinct, "column_name", "left").join(top, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    F.coalesce("top_values", F.array().cast("array<string>")).alias("top_values"),
                    F.coalesce("top_counts", F.array().cast("array<bigint>")).alias("top_counts")))


def duplicate_stats(df: DataFrame, key: str | None = None) -> DataFrame:
    """rows, distinct_rows, duplicate_rows, duplicate_pct and, with a key, repeated_keys.

    Rows compare on every column, null equal to null and NaN equal to NaN, as
    Spark's grouping does.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows")]
    base = grouped.agg(*aggs)
    out = base.select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                      F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
                          F.lit(100.0) * (F.col("rows") - F.col("distinct_rows")) / F.col("rows"))
                      .alias("duplicate_pct"))
    if key is None:
        return out
    repeated = (grouped.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .agg(F.count(F.lit(1)).alias("repeated_keys")))
    return with_one_row(out, repeated)


def quality_score(df: DataFrame) -> DataFrame:
    """100 - min(2 * null%, 30) - min(3 * duplicate%, 20), 2 decimals; an empty table scores 100."""
    miss = missing_counts(df)
    ncols = len(df.columns)
    null_pct = miss.select(
        F.when(F.col("__rows") == 0, F.lit(0.0)).otherwise(
            F.lit(100.0) * sum((F.col(c) for c in df.columns), F.lit(0)) / (F.col("__rows") * F.lit(ncols)))
        .alias("null_pct"))
    dup = duplicate_stats(df).select("duplicate_pct")
    both = with_one_row(null_pct, dup)
    return both.select("null_pct", "duplicate_pct", F.round(
        F.lit(100.0) - F.least(F.lit(2.0) * F.col("null_pct"), F.lit(30.0))
        - F.least(F.lit(3.0) * F.col("duplicate_pct"), F.lit(20.0)), 2).alias("score"))


def row_hash_pair(df: DataFrame) -> tuple:
    """Two independent 64-bit row hashes that also encode which cells are null."""
    cols = [F.col(c) for c in df.columns]
    mask = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(F.lit(17), mask, *cols), F.xxhash64(F.lit(91), mask, *cols)


def content_hash(df: DataFrame) -> DataFrame:
    """An order-free content hash of the multiset of rows: exact sums of two row hashes.

    Sums are taken as decimal(38,0) so they never overflow; row order and
    partitioning do not change them.
    """
    h1, h2 = row_hash_pair(df)
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum(h1.cast("decimal(20,0)")).alias("s1"), F.sum(h2.cast("decimal(20,0)")).alias("s2"))
    return agg.select("row_count", F.sha2(F.concat_ws(":", F.col("row_count").cast("string"),
                                                      F.coalesce(F.col("s1").cast("string"), F.lit("0")),
                                                      F.coalesce(F.col("s2").cast("string"), F.lit("0"))), 256)
                      .alias("content_hash"))


def column_stats(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Mean, sample std, min and max per numeric column, null and NaN left out."""
    by = list(by or [])
    values = long_values(df, columns, by)
    return values.groupBy(*by, "column_name").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Per numeric column: row count, the content hash and mean, sample std, min and max."""
    spark = df.sparkSession
    columns = numeric_columns(df)
    head = content_hash(df)
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    stats = names.join(column_stats(df, columns), "column_name", "left")
    return with_one_row(stats, head).select("column_name", "row_count", "content_hash",
                                                 "mean", "std", "min", "max")


def require_columns(df: DataFrame, required: list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def rule_failures(df: DataFrame, rules: list[tuple[str, object]]) -> DataFrame:
    """Rows where each rule is not true (null counts as failing): (rule, failing, passed)."""
    agg = df.agg(*[F.count_if(~F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("failing")) for i, (name, _) in enumerate(rules)
    ])).alias("kv"))
    return stacked.select("kv.rule", "kv.failing", (F.col("kv.failing") == 0).alias("passed"))


def change_detect(previous: DataFrame, current: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """Compare two fingerprint tables (one row per partition or segment) and flag what changed.

    A full outer join on the segment keys; a segment is changed when any
    compared part differs (null-safe), or when it is new or gone.
    """
    p = previous.select(*keys, *[F.col(c).alias(f"prev_{c}") for c in compare])
    c = current.select(*keys, *[F.col(x).alias(f"cur_{x}") for x in compare])
    j = p.join(c, keys, "full_outer")
    differs = None
    for x in compare:
        d = ~F.col(f"prev_{x}").eqNullSafe(F.col(f"cur_{x}"))
        differs = d if differs is None else differs | d
    return j.select(*keys, *[F.col(f"cur_{x}").alias(x) for x in compare], differs.alias("changed"))
