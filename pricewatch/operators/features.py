"""Feature engineering: age, flags, ordinal and one-hot encodings, interactions and scaling.

The encodings are plain projections with a vocabulary fixed at fit time, so
one fitted ``FeatureEncoder`` serves training tables, scoring batches and
streams alike without a shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch import config


def derive_age(year: Column, as_of_year: int = config.AS_OF_YEAR) -> Column:
    return (F.lit(as_of_year) - year).cast("long")


def threshold_flag(c: Column, threshold: float = 0) -> Column:
    """1 when the value is above the threshold, else 0; null and NaN give 0."""
    return F.when((c > threshold) & ~F.isnan(c.cast("double")), F.lit(1)).otherwise(F.lit(0)).cast("int")


def ordinal_encode(c: Column, mapping: dict[str, int], default: int | None = config.SERVICE_DEFAULT) -> Column:
    """Map values through a lookup table; unmapped values take the default (None keeps them null)."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    hit = F.try_element_at(lookup, c)
    return (F.coalesce(hit, F.lit(default)) if default is not None else hit).cast("int")


def one_hot_name(source: str, level: str) -> str:
    return f"{source}_{level}".lower()


def preset_levels() -> dict[str, list[str]]:
    """Sorted canonical levels per one-hot source column, the first of each dropped."""
    canon = {"fuel_type": config.FUEL_TYPES, "transmission": config.TRANSMISSIONS,
             "insurance_valid": config.INSURANCE_VALUES, "brand": config.BRANDS, "color": config.COLORS}
    return {s: sorted(canon[s])[1:] for s in config.ONE_HOT_SOURCES}


def fit_levels(df: DataFrame, sources: list[str]) -> DataFrame:
    """Distinct non-null levels per column in code-point order, the first dropped, with row counts.

    Returns (source_column, level, output_column, rows, name_clash); levels
    that differ only in case stay separate rows, and ``name_clash`` marks the
    output names they share.
    """
    from pricewatch.operators.profile import value_counts

    counts = value_counts(df, sources).withColumnRenamed("column_name", "source_column") \
        .withColumnRenamed("value", "level").withColumnRenamed("count", "rows")
    first = counts.groupBy("source_column").agg(F.min("level").alias("first"))
    kept = (counts.join(F.broadcast(first), "source_column").where(F.col("level") != F.col("first"))
            .select("source_column", "level",
                    F.lower(F.concat(F.col("source_column"), F.lit("_"), F.col("level"))).alias("output_column"),
                    F.col("rows").cast("long")))
    same_name = Window.partitionBy("output_column")
    return kept.withColumn("name_clash", F.count(F.lit(1)).over(same_name) > 1)


def level_clashes(levels: DataFrame) -> list[str]:
    """Output column names that two or more levels would share."""
    return sorted(r["output_column"] for r in levels.where("name_clash").select("output_column").distinct().collect())


@dataclass
class FeatureEncoder:
    """The fitted feature projection: as-of year, ordinal map and one-hot vocabulary."""

    levels: dict[str, list[str]] = field(default_factory=preset_levels)
    as_of_year: int = config.AS_OF_YEAR
    service_levels: dict[str, int] = field(default_factory=lambda: dict(config.SERVICE_LEVELS))
    service_default: int | None = config.SERVICE_DEFAULT
    numeric: list[str] = field(default_factory=lambda: ["mileage_kmpl", "engine_cc", "owner_count"])
    keep_accidents: bool = False

    @classmethod
    def fit(cls, df: DataFrame, sources: list[str] | None = None, **kwargs) -> "FeatureEncoder":
        sources = sources or config.ONE_HOT_SOURCES
        fitted = fit_levels(df, sources)
        clashes = level_clashes(fitted)
        if clashes:
            raise ValueError(f"one-hot output names clash: {clashes}")
        rows = fitted.collect()
        levels = {s: sorted(r["level"] for r in rows if r["source_column"] == s) for s in sources}
        return cls(levels=levels, **kwargs)

    @property
    def one_hot_columns(self) -> list[tuple[str, str, str]]:
        return [(s, lvl, one_hot_name(s, lvl)) for s in self.levels for lvl in self.levels[s]]

    @property
    def feature_names(self) -> list[str]:
        extra = ["accidents_reported"] if self.keep_accidents else []
        return (self.numeric + extra + ["car_age", "has_accident", "service_history_encoded"]
                + [name for _, _, name in self.one_hot_columns])

    def feature_columns(self) -> list[Column]:
        cols = [F.col(c).cast("double").alias(c) for c in self.numeric]
        if self.keep_accidents:
            cols.append(F.col("accidents_reported").alias("accidents_reported"))
        cols += [derive_age(F.col("make_year"), self.as_of_year).alias("car_age"),
                 threshold_flag(F.col("accidents_reported")).alias("has_accident"),
                 ordinal_encode(F.col("service_history"), self.service_levels, self.service_default)
                 .alias("service_history_encoded")]
        for src, lvl, name in self.one_hot_columns:
            cols.append(F.coalesce((F.col(src) == F.lit(lvl)).cast("int"), F.lit(0)).alias(name))
        return cols

    def transform(self, df: DataFrame, passthrough: list[str] | None = None) -> DataFrame:
        """Project raw attributes to the feature table, keeping the passthrough columns first."""
        passthrough = passthrough if passthrough is not None else [config.KEY, config.EVENT_TIME, config.LABEL]
        return df.select(*[F.col(c) for c in passthrough if c in df.columns], *self.feature_columns())

    def to_json(self) -> str:
        return json.dumps({"levels": self.levels, "as_of_year": self.as_of_year,
                           "service_levels": self.service_levels, "service_default": self.service_default,
                           "numeric": self.numeric, "keep_accidents": self.keep_accidents})

    @classmethod
    def from_json(cls, text: str) -> "FeatureEncoder":
        return cls(**json.loads(text))


def engineering_report(features: DataFrame) -> DataFrame:
    """Age minimum, maximum and mean of an engineered table."""
    return features.agg(F.min("car_age").alias("age_min"), F.max("car_age").alias("age_max"),
                        F.avg("car_age").alias("age_mean"), F.count(F.lit(1)).alias("rows"))


def level_counts(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(feature, value, rows, share) for derived integer features, one shuffle for all of them."""
    columns = columns or ["car_age", "has_accident", "service_history_encoded"]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("value"))
                                for c in columns]))
    counts = features.select(pairs.alias("kv")).select("kv.*").groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    total = features.agg(F.count(F.lit(1)).alias("_total"))
    from pricewatch.operators.profile import with_one_row
    return with_one_row(counts, total).select("feature", "value", "rows",
                                              (F.col("rows") / F.col("_total")).alias("share"))


def interaction_features(features: DataFrame, age_edges: list[float] | None = None,
                         labels: list[str] | None = None) -> DataFrame:
    """Add accident_age = has_accident * car_age and an age_group from caller-given edges.

    Edges are ascending lower bounds; a car falls in the last group whose edge
    does not exceed its age.
    """
    age_edges = age_edges or [0, 3, 7, 15]
    labels = labels or ["new", "recent", "used", "old"]
    if len(labels) != len(age_edges):
        raise ValueError("one label per edge")
    group = F.lit(None).cast("string")
    for edge, label in zip(age_edges, labels):
        group = F.when(F.col("car_age") >= edge, F.lit(label)).otherwise(group)
    return features.withColumn("accident_age", (F.col("has_accident") * F.col("car_age")).cast("long")) \
        .withColumn("age_group", group)


@dataclass
class Standardizer:
    """Z-score scaling fitted on training rows: population deviation, unit scale for constants."""

    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "Standardizer":
        row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                     *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
        means = {c: row[f"m_{i}"] for i, c in enumerate(columns)}
        scales = {c: (row[f"s_{i}"] if row[f"s_{i}"] not in (None, 0.0) else 1.0) for i, c in enumerate(columns)}
        return cls(means, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[((F.col(c) - F.lit(self.means[c])) / F.lit(self.scales[c])).alias(c)
                           if c in self.means else F.col(c) for c in df.columns])

    def frame(self, spark) -> DataFrame:
        rows = [(c, float(self.means[c]) if self.means[c] is not None else None, float(self.scales[c]))
                for c in self.means]
        return spark.createDataFrame(rows, "feature string, mean double, scale double")


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the listed columns that exist; absent names are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def align_features(df: DataFrame, features: list[str], passthrough: list[str] | None = None) -> DataFrame:
    """Add missing features as 0, drop extra columns and restore the training order, in one projection."""
    passthrough = [c for c in (passthrough or []) if c in df.columns]
    return df.select(*passthrough, *[F.col(f) if f in df.columns else F.lit(0).alias(f) for f in features])


def bool_to_int(df: DataFrame) -> DataFrame:
    """Cast boolean indicator columns to 0/1 integers."""
    from pyspark.sql import types as T

    return df.select(*[F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, T.BooleanType)
                       else F.col(f.name) for f in df.schema.fields])


def prepare_matrix(df: DataFrame, label: str, exclude: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Design matrix for selection: one-hot leftover strings, fill nulls with the median, else mode, else 0.

    Returns the numeric frame (label included) and the feature names.
    """
    from pyspark.sql import types as T

    from pricewatch.operators.clean import MedianImputer

    if label not in df.columns:
        raise ValueError(f"the target column {label} is missing")
    exclude = set(exclude or [])
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]
    enc = FeatureEncoder.fit(df, text) if text else None
    numeric = [f.name for f in df.schema.fields
               if f.name not in exclude and f.name != label and not isinstance(f.dataType, T.StringType)]
    cols = [F.col(c).cast("double").alias(c) for c in numeric]
    if enc:
        cols += [F.coalesce((F.col(s) == F.lit(lv)).cast("int"), F.lit(0)).cast("double").alias(n)
                 for s, lv, n in enc.one_hot_columns]
    out = df.select(F.col(label).cast("double").alias(label), *cols)
    names = [c for c in out.columns if c != label]
    med = MedianImputer.fit(out, names)
    return out.fillna({c: (v if v is not None else 0.0) for c, v in med.medians.items()}), names
