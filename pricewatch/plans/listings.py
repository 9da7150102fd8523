"""Listing jobs: ingest, validate, profile, clean and engineer the raw listing collection."""

from __future__ import annotations

import warnings

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions.expressions import nans_to_nulls
from pricewatch.operators import clean as C
from pricewatch.operators import features as FE
from pricewatch.operators import profile as P
from pricewatch.sources import storage
from pricewatch.sources.schemas import CAR_LISTINGS
from pricewatch.sources.tables import read_table, scan_csv, scan_documents


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def warning_rules(as_of_year: int = config.AS_OF_YEAR):
    """Rules the raw collection is checked against before cleaning; they warn, never remove."""
    return [
        ("price_positive", F.col("price_usd") > 0),
        ("year_min", F.col("make_year") >= config.MIN_MAKE_YEAR),
        ("year_max", F.col("make_year") <= as_of_year),
        ("accidents_nonnegative", F.col("accidents_reported") >= 0),
    ]


def ingest(df: DataFrame) -> DataFrame:
    """Enforce the required columns, reject an empty input and turn NaN into null."""
    P.require_columns(df, config.REQUIRED_ATTRIBUTES)
    if df.limit(1).count() == 0:
        raise ValueError("the listing collection is empty")
    return nans_to_nulls(df)


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listing with the declared schema, NaN turned into null."""
    return ingest(raw_listings(spark, data_dir))


def load_exports(spark: SparkSession, csv_path: str, json_path: str) -> DataFrame:
    """Listings from headered CSV files and from JSON documents in one ingested table, with their ``source_format``."""
    rows = scan_csv(spark, csv_path, CAR_LISTINGS).withColumn("source_format", F.lit("csv"))
    documents = scan_documents(spark, json_path, CAR_LISTINGS).withColumn("source_format", F.lit("json"))
    return ingest(rows.unionByName(documents))


def snapshot_listings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the raw collection, store it as a snapshot with its warning counts, and return the snapshot."""
    root = root or storage.run_folder(spark, "ingestion")
    snapshot = storage.saved(ingest_listings(spark, data_dir), "ingestion", storage.join_path(root, "raw"))
    storage.write_table(P.rule_failures(snapshot, warning_rules()), storage.join_path(root, "warnings"), fmt="json")
    return snapshot


def validate_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each warning rule of the raw collection (null and NaN fail)."""
    raw = raw_listings(spark, data_dir)
    P.require_columns(raw, config.REQUIRED_ATTRIBUTES)
    return P.rule_failures(nans_to_nulls(raw), warning_rules())


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_info(raw_listings(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_profile(raw_listings(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.numeric_profile(raw_listings(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.categorical_profile(raw_listings(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_stats(raw_listings(spark, data_dir), key=config.KEY)


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quality_score(raw_listings(spark, data_dir))


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_fingerprint(raw_listings(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each numeric attribute over all ingested rows and the null cells it fills."""
    df = ingest_listings(spark, data_dir)
    imputer = C.MedianImputer.fit(df, config.NUMERIC_ATTRIBUTES)
    return imputer.report(df)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode of each text attribute after null service history becomes 'None'."""
    df = C.fill_constant(ingest_listings(spark, data_dir), {"service_history": "None"})
    imputer = C.ModeImputer.fit(df, config.TEXT_ATTRIBUTES)
    return imputer.report(df)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_duplicate_rows(ingest_listings(spark, data_dir))


def iqr_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential IQR bounds and removals per numeric attribute of the ingested rows."""
    _, report = C.iqr_filter(ingest_listings(spark, data_dir), config.NUMERIC_ATTRIBUTES)
    return report


def iqr_filtered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = C.iqr_filter(ingest_listings(spark, data_dir), config.NUMERIC_ATTRIBUTES)
    return rows


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    df = C.coerce_types(ingest_listings(spark, data_dir))
    return df.select(config.KEY, "make_year", "accidents_reported", *config.TEXT_ATTRIBUTES)


def business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = C.apply_business_rules(ingest_listings(spark, data_dir))
    return kept


def business_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, report = C.apply_business_rules(ingest_listings(spark, data_dir))
    return report


_CLEANED: dict[tuple, C.CleaningResult] = {}


def table_version(spark: SparkSession, path: str) -> tuple:
    """Length and modification time of a table's files, so a changed table is cleaned afresh."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return int(summary.getLength()), int(summary.getFileCount()), int(fs.getFileStatus(hpath).getModificationTime())


def cleaning(spark: SparkSession, data_dir: str) -> C.CleaningResult:
    """The cleaning result of a data folder's listings, reused while the table is unchanged.

    Cleaning fits medians, modes and six rounds of quartiles before its
    output exists; every job that starts from clean listings shares one run
    per session and table version, held as a persisted DataFrame.
    """
    from pricewatch.sources.tables import table_path

    path = table_path(data_dir, "car_listings")
    key = (id(spark), path, table_version(spark, path))
    hit = _CLEANED.get(key)
    if hit is not None and not spark.sparkContext._jsc.sc().isStopped():
        return hit
    result = C.clean_listings(ingest_listings(spark, data_dir))
    for old in [k for k in _CLEANED if k[:2] == key[:2]]:
        _CLEANED.pop(old).data.unpersist()
    _CLEANED[key] = result
    return result


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings: imputed, deduplicated, outliers removed, typed, business rules applied."""
    return cleaning(spark, data_dir).data


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vocabulary fitted on the cleaned listings, with rows per kept level.

    Levels that differ only in case ('Petrol', 'petrol') keep one row each; the
    output names they share are marked and reported as a warning, since such a
    vocabulary cannot serve as an encoder until the values are normalized.
    """
    levels = FE.fit_levels(clean_listings(spark, data_dir), config.ONE_HOT_SOURCES).persist()
    clashes = FE.level_clashes(levels)
    if clashes:
        warnings.warn(f"one-hot output names clash: {clashes}", stacklevel=2)
    return levels


def engineer(clean: DataFrame, encoder: FE.FeatureEncoder | None = None) -> DataFrame:
    encoder = encoder or FE.FeatureEncoder()
    return encoder.transform(clean)


def engineered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-feature design table with key, event time and label, from the preset vocabulary."""
    return engineer(clean_listings(spark, data_dir))


def engineer_listing_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The design table; ``path`` receives the vocabulary for scoring and a report of ages and levels."""
    path = path or storage.run_folder(spark, "engineered_features")
    encoder = FE.FeatureEncoder()
    features = engineer(clean_listings(spark, data_dir), encoder)
    storage.write_text(spark, storage.join_path(path, "vocabulary.json"), encoder.to_json())
    levels = FE.level_counts(features, ["has_accident", "service_history_encoded"])
    storage.write_json(spark, storage.join_path(path, "report.json"), {
        "age": FE.engineering_report(features).first().asDict(), "levels": [r.asDict() for r in levels.collect()]})
    return features


def features_persisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineered table, persisted for jobs that scan it several times."""
    return engineered_listings(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.level_counts(engineered_listings(spark, data_dir))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the accident-age interaction and an age group."""
    return FE.interaction_features(engineered_listings(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and quality flags of the raw, cleaned and engineered stages."""
    raw = ingest_listings(spark, data_dir)
    cleaned = clean_listings(spark, data_dir)
    engineered = engineer(cleaned)
    frames = []
    for name, df in (("raw", raw), ("cleaned", cleaned), ("engineered", engineered)):
        frames.append(stage_summary(name, df))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_summary(name: str, df: DataFrame) -> DataFrame:
    """One funnel row: rows, columns and the flags nulls, duplicates, low_quality, few_rows, few_features."""
    ncols = len(df.columns)
    miss = P.missing_counts(df)
    missing_total = sum((F.col(c) for c in df.columns), F.lit(0))
    head = miss.select(F.col("__rows").alias("rows"), missing_total.alias("missing"))
    dup = P.duplicate_stats(df).select("duplicate_rows", "duplicate_pct")
    both = P.with_one_row(head, dup)
    null_pct = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("missing") / (F.col("rows") * F.lit(ncols)))
    score = F.round(F.lit(100.0) - F.least(F.lit(2.0) * null_pct, F.lit(30.0))
                    - F.least(F.lit(3.0) * F.col("duplicate_pct"), F.lit(20.0)), 2)
    from pricewatch.functions.expressions import rule_list
    flags = rule_list([("nulls", F.col("missing") > 0), ("duplicates", F.col("duplicate_rows") > 0),
                       ("low_quality", score < 80), ("few_rows", F.col("rows") < 100),
                       ("few_features", F.lit(ncols) < 5)])
    return both.select(F.lit(name).alias("stage"), F.col("rows").cast("long"),
                       F.lit(ncols).cast("long").alias("columns"), flags.alias("flags"))


def approx_distinct_levels(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of every text column of the request log (HyperLogLog++).

    With a relative standard deviation of 1%, estimates fall within 5% of the
    exact count with overwhelming probability, in one pass and fixed memory.
    """
    req = read_table(spark, data_dir, "score_requests")
    cols = P.string_columns(req)
    agg = req.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                   F.col(c).cast("double").alias("approx_distinct")) for c in cols]))
                      .alias("kv")).select("kv.*")
