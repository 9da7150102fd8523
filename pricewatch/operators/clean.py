"""Cleaning operators: names, missing values, duplicates, outliers, types and business rules.

Fitted state (medians, modes, quartile bounds) is computed by distributed
aggregations and reaches the driver as a handful of numbers per column.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch import config
from pricewatch.operators.quantiles import exact_quantiles, quantile_map
from pricewatch.sources.storage import cut_lineage


def normalize_name(name: str) -> str:
    """Trim, lower-case and turn white space into underscores."""
    return re.sub(r"\s+", "_", name.strip().lower())


def clean_names(df: DataFrame, strip_accents: bool = False) -> DataFrame:
    """Normalize column names; fail when two columns end up with the same name."""
    names = []
    for c in df.columns:
        n = normalize_name(c)
        if strip_accents:
            n = unicodedata.normalize("NFKD", n).encode("ascii", "ignore").decode("ascii")
            n = re.sub(r"[^0-9a-z_]", "", n)
        names.append(n)
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names clash after normalization: {dupes}")
    return df.toDF(*names)


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls of the given columns with constants."""
    return df.fillna({c: v for c, v in values.items() if c in df.columns})


# ---------------------------------------------------------------- imputation

@dataclass
class MedianImputer:
    """Median imputation fitted on all rows; integer columns widen to double."""

    medians: dict[str, float | None] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "MedianImputer":
        q = exact_quantiles(df, columns, [0.5]).collect()
        found = {r["column_name"]: r["value"] for r in q}
        return cls({c: found.get(c) for c in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        out = []
        for f in df.schema.fields:
            if f.name in self.medians:
                c = F.col(f.name).cast("double")
                m = self.medians[f.name]
                out.append((F.coalesce(c, F.lit(m)) if m is not None else c).alias(f.name))
            else:
                out.append(F.col(f.name))
        return df.select(*out)

    def report(self, df: DataFrame) -> DataFrame:
        """(column_name, median, filled) where filled counts the null cells replaced."""
        spark = df.sparkSession
        cols = list(self.medians)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        rows = [(c, self.medians[c], int(counts[c]) if self.medians[c] is not None else 0) for c in cols]
        return spark.createDataFrame(rows, "column_name string, median double, filled bigint")


@dataclass
class ModeImputer:
    """Most-frequent-value imputation; ties go to the smallest value, an all-null column takes a default."""

    modes: dict[str, str] = field(default_factory=dict)
    default: str = "Unknown"

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str], default: str = "Unknown") -> "ModeImputer":
        from pricewatch.operators.profile import value_counts

        counts = value_counts(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
        best = counts.groupBy("column_name").agg(F.max("count").alias("best"))
        modes = (counts.join(F.broadcast(best), "column_name").where(F.col("count") == F.col("best"))
                 .groupBy("column_name").agg(F.min("value").alias("mode")).collect())
        counts.unpersist()
        found = {r["column_name"]: r["mode"] for r in modes}
        return cls({c: found.get(c, default) for c in columns}, default)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.fillna({c: v for c, v in self.modes.items()})

    def report(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        cols = list(self.modes)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        rows = [(c, self.modes[c], int(counts[c])) for c in cols]
        return spark.createDataFrame(rows, "column_name string, mode string, filled bigint")


def drop_duplicate_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep one copy of each distinct row; null equals null."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


# ---------------------------------------------------------------- outliers

def iqr_filter(df: DataFrame, columns: list[str], factor: float = config.IQR_FACTOR,
               sequential: bool = True) -> tuple[DataFrame, DataFrame]:
    """Remove rows outside [q1 - f*IQR, q3 + f*IQR], column by column.

    In sequential mode each column's quartiles use only the rows that survived
    the columns before it; rows with a null in a filtered column are removed.
    Returns the surviving rows and a report (column_name, step, q1, q3, lower,
    upper, rows_before, removed).
    """
    spark = df.sparkSession
    # Only the filtered columns are scanned again for every step; whole rows are read once the bounds are known.
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).persist(StorageLevel.MEMORY_AND_DISK)
    together = {} if sequential else quantile_map(values, columns, [0.25, 0.75])
    keep, kept, bounds = F.lit(True), [], []
    for c in columns:
        found = quantile_map(values.where(keep), [c], [0.25, 0.75]) if sequential else together
        q1, q3 = found.get((c, 0.25)), found.get((c, 0.75))
        if q1 is None:
            lower = upper = None
            keep = F.lit(False)
        else:
            lower, upper = q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)
            value = F.col(c).cast("double")
            keep = keep & value.isNotNull() & ~F.isnan(value) & value.between(F.lit(lower), F.lit(upper))
        kept.append(keep)
        bounds.append((q1, q3, lower, upper))
    rows = list(values.agg(F.count(F.lit(1)), *[F.count_if(k) for k in kept]).first())
    values.unpersist()
    report = [(c, i + 1, *bounds[i], rows[i], rows[i] - rows[i + 1]) for i, c in enumerate(columns)]
    schema = ("column_name string, step int, q1 double, q3 double, lower double, upper double, "
              "rows_before bigint, removed bigint")
    return df.where(keep), spark.createDataFrame(report, schema)


# ---------------------------------------------------------------- types and rules

def to_integer(c: Column, dtype: T.DataType) -> Column:
    """Nullable integer: finite numbers truncate toward zero, numeric strings parse, anything else is null."""
    if isinstance(dtype, T.StringType):
        as_double = F.trim(c).try_cast("double")
    else:
        as_double = c.cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(9.2e18))
    return F.when(finite, as_double.try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def coerce_types(df: DataFrame, integer_columns: list[str] | None = None,
                 string_columns: list[str] | None = None) -> DataFrame:
    """Cast the integer columns to nullable bigint and the text columns to string."""
    integer_columns = integer_columns if integer_columns is not None else ["make_year", "accidents_reported"]
    string_columns = string_columns if string_columns is not None else config.TEXT_ATTRIBUTES
    out = []
    for f in df.schema.fields:
        if f.name in integer_columns:
            out.append(to_integer(F.col(f.name), f.dataType).alias(f.name))
        elif f.name in string_columns:
            out.append(F.col(f.name).cast("string").alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def business_rules(as_of_year: int = config.AS_OF_YEAR, min_year: int = config.MIN_MAKE_YEAR) -> list[tuple[str, str, Column]]:
    """(rule name, column, condition) of the listing business rules."""
    return [
        ("price_nonnegative", "price_usd", F.col("price_usd") >= 0),
        ("year_in_range", "make_year", F.col("make_year").between(min_year, as_of_year)),
        ("accidents_nonnegative", "accidents_reported", F.col("accidents_reported") >= 0),
    ]


def apply_business_rules(df: DataFrame, as_of_year: int = config.AS_OF_YEAR) -> tuple[DataFrame, DataFrame]:
    """Keep rows meeting every rule whose column exists; a null fails its rule.

    Returns the kept rows and (rule, removed) counting the rows each rule fails on its own.
    """
    spark = df.sparkSession
    rules = [(n, cond) for n, c, cond in business_rules(as_of_year) if c in df.columns]
    if not rules:
        return df, spark.createDataFrame([], "rule string, removed bigint")
    keep = None
    for _, cond in rules:
        ok = F.coalesce(cond, F.lit(False))
        keep = ok if keep is None else keep & ok
    counts = df.agg(*[F.count_if(~F.coalesce(cond, F.lit(False))).alias(n) for n, cond in rules])
    report = counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("removed"))
                                               for n, _ in rules])).alias("kv")).select("kv.*")
    return df.where(keep), report


# ---------------------------------------------------------------- whole cleaning job

@dataclass
class CleaningResult:
    data: DataFrame
    steps: DataFrame
    iqr: DataFrame
    rules: DataFrame
    medians: MedianImputer
    modes: ModeImputer


def clean_listings(df: DataFrame, as_of_year: int = config.AS_OF_YEAR,
                   keep: list[str] | None = None) -> CleaningResult:
    """Names, constant fill, median and mode imputation, dedup, sequential IQR, types, rules.

    Each step's row counts before and after go into a step report.
    """
    spark = df.sparkSession
    keep = keep or [config.KEY, config.EVENT_TIME] + config.REQUIRED_ATTRIBUTES
    df = clean_names(df).select(*keep)
    steps = []

    def record(name: str, before: int, after: int):
        pct = 0.0 if before == 0 else round(100.0 * (before - after) / before, 2)
        steps.append((len(steps) + 1, name, before, after, pct))

    n0 = df.count()
    filled = fill_constant(df, {"service_history": "None"})
    numeric = [c for c in config.NUMERIC_ATTRIBUTES if c in filled.columns]
    text = [c for c in config.TEXT_ATTRIBUTES if c in filled.columns]
    medians = MedianImputer.fit(filled, numeric)
    modes = ModeImputer.fit(filled, text)
    imputed = modes.transform(medians.transform(filled))
    record("impute", n0, n0)
    deduped = cut_lineage(drop_duplicate_rows(imputed))
    n1 = deduped.count()
    record("drop_duplicates", n0, n1)
    survivors, iqr = iqr_filter(deduped, numeric)
    n2 = survivors.count()
    record("iqr_filter", n1, n2)
    typed = coerce_types(survivors)
    record("coerce_types", n2, n2)
    ruled, rules = apply_business_rules(typed, as_of_year)
    ruled = cut_lineage(ruled)
    n3 = ruled.count()
    record("business_rules", n2, n3)
    step_df = spark.createDataFrame(steps, "step int, name string, rows_before bigint, rows_after bigint, "
                                           "pct_removed double")
    return CleaningResult(ruled, step_df, iqr, rules, medians, modes)
