"""Reusable Column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """True when a cell is null, or NaN in a floating column."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating column of a DataFrame."""
    return df.select(*[
        nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def rule_list(rules: list[tuple[str, Column]]) -> Column:
    """An array of the names of the rules whose condition is true, in the given order.

    A null condition counts as false, so the array never holds nulls.
    """
    if not rules:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )


def horner(x: Column, coefficients: list[float]) -> Column:
    """Polynomial value by Horner's rule; coefficients from the highest power down."""
    return reduce(lambda acc, c: acc * x + F.lit(c), coefficients[1:], F.lit(coefficients[0]))


def sum_of(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def null_safe_row_hash(columns: list[str], seed: int = 42) -> Column:
    """A 64-bit hash of a row over the given columns; null and NaN hash to fixed values."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
