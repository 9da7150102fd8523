"""Scoring jobs over the request log, with the price model fitted on the listings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.operators import drift as D
from pricewatch.operators import scoring as S
from pricewatch.operators.features import FeatureEncoder
from pricewatch.operators.model import LinearModel
from pricewatch.operators.quantiles import exact_quantiles
from pricewatch.plans import flows
from pricewatch.plans import listings as L
from pricewatch.plans import training as T
from pricewatch.sources import storage
from pricewatch.sources.tables import read_table, table_path

REQUEST_KEEP = ["request_id"]


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def reference_scorer(spark: SparkSession, data_dir: str, model=None) -> S.Scorer:
    """Encoder, fill values and the price model: nulls in service history read as 'None', and
    missing mileage takes the median mileage of the cleaned listings."""
    clean = L.clean_listings(spark, data_dir)
    med = exact_quantiles(clean, ["mileage_kmpl"], [0.5]).collect()
    fill = {"service_history": "None"}
    if med:
        fill["mileage_kmpl"] = float(med[0]["value"])
    if model is None:
        model = T.price_model(L.features_persisted(spark, data_dir))
    return S.Scorer(FeatureEncoder(), model, fill)


def validate_requests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the requests under ``path`` and return each one's verdict.

    Valid ones go to the folder ``valid=true``; the folder ``valid=false`` is the
    quarantine, with the failed fields of every request in ``errors``.
    """
    path = path or storage.run_folder(spark, "validated_requests")
    received = requests(spark, data_dir)
    checked = S.validate_requests(received, keep=received.columns)
    storage.write_table(checked, path, mode="errorifexists", partition_by=["valid"])
    return spark.read.schema(checked.schema).parquet(path).select("request_id", "valid", "errors")


def input_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = requests(spark, data_dir)
    errors = S.request_errors()
    valid = F.size(errors) == 0
    warn = F.when(valid, S.input_warnings()).otherwise(F.array().cast("array<string>"))
    status = F.when(~valid, F.lit("error")).when(F.size(warn) > 0, F.lit("warning")).otherwise(F.lit("valid"))
    return r.select("request_id", status.alias("status"), warn.alias("warnings"))


def valid_predictions(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Valid requests with the reference model's unrounded prediction."""
    keep = keep or ["request_id"]
    scorer = reference_scorer(spark, data_dir)
    p = S.predict_requests(requests(spark, data_dir), scorer, keep)
    return p.where(F.col("valid")).withColumnRenamed("raw_prediction", "predicted_price")


def request_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    p = valid_predictions(spark, data_dir)
    return p.select("request_id", "predicted_price", S.confidence(F.col("predicted_price")).alias("confidence"))


def price_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.price_insights(valid_predictions(spark, data_dir))


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = S.brand_ranges(L.clean_listings(spark, data_dir))
    return S.market_comparison(valid_predictions(spark, data_dir), ranges)


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, valid rows, failed rows and the arrival span (single calls left out)."""
    r = requests(spark, data_dir).where(F.col("batch_id").isNotNull())
    valid = F.size(S.request_errors()) == 0
    return r.groupBy("batch_id").agg(F.count(F.lit(1)).alias("total"), F.count_if(valid).alias("successful"),
                                     F.min("received_at").alias("first_received_at"),
                                     F.max("received_at").alias("last_received_at")) \
        .select("batch_id", "total", "successful", (F.col("total") - F.col("successful")).alias("failed"),
                "first_received_at", "last_received_at")


def score_batch(requests_df: DataFrame, scorer: S.Scorer) -> DataFrame:
    return S.score_requests(requests_df, scorer, ["request_id", "batch_id"])


# ---------------------------------------------------------------- realized outcomes

def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The latest report per request (greatest reported_at, then outcome_id); null prices dropped after."""
    best = outcomes.groupBy("request_id").agg(
        F.max(F.struct("reported_at", "outcome_id", "sold_price_usd")).alias("o"))
    return best.select("request_id", F.col("o.sold_price_usd").alias("sold")).where(F.col("sold").isNotNull())


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = valid_predictions(spark, data_dir, keep=["request_id", "received_at"]).dropDuplicates(["request_id"])
    outs = latest_outcomes(read_table(spark, data_dir, "price_outcomes"))
    return preds.select("request_id", "received_at", F.col("predicted_price").alias("predicted")) \
        .join(outs, "request_id")


def daily_quality(pairs: DataFrame) -> DataFrame:
    err = F.col("predicted") - F.col("sold")
    return pairs.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("mean_error"),
        (F.lit(100.0) * F.avg(F.when(F.col("sold") != 0, F.abs(err) / F.abs(F.col("sold"))))).alias("mape"))


def outcome_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prediction error against the latest reported sale price."""
    return daily_quality(prediction_pairs(spark, data_dir))


def performance_drift(spark: SparkSession, data_dir: str, cutoff: str = config.DRIFT_CUTOFF) -> DataFrame:
    pairs = prediction_pairs(spark, data_dir)
    side = F.when(F.col("received_at") < F.to_timestamp(F.lit(cutoff)), F.lit("reference")).otherwise(F.lit("current"))
    return D.performance_drift(D.performance_by_side(pairs, side))


def regression_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.regression_tests(performance_drift(spark, data_dir))


def trained_scorer(spark: SparkSession, data_dir: str, root: str | None = None) -> S.Scorer:
    """The saved scorer (encoder, fill values and model) of a listing table; trained and saved if there is none.

    Without ``root``, each version of the table has its own scorer in the shared folder.
    """
    if root is None:
        path = table_path(data_dir, "car_listings")
        version = hashlib.sha256(repr((path, L.table_version(spark, path))).encode()).hexdigest()[:16]
        root = storage.join_path(storage.shared_root(spark), "pricewatch", "scorers", version)
    saved = storage.join_path(root, "scorer.json")
    if not storage.path_exists(spark, saved):
        flows.train_price_model(spark, data_dir, root=root)
        model = LinearModel.load(spark, storage.join_path(root, "model.json"))
        storage.write_text(spark, saved, reference_scorer(spark, data_dir, model=model).to_json())
    return S.Scorer.from_json(storage.read_text(spark, saved))


def score_request_batch(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Score every request with the saved model; write scored rows and the quarantine of invalid ones."""
    out_root = out_root or storage.run_folder(spark, "scoring")
    scorer = trained_scorer(spark, data_dir)
    scored = score_batch(requests(spark, data_dir), scorer)
    storage.write_table(scored, storage.join_path(out_root, "scored"))
    stored = spark.read.parquet(storage.join_path(out_root, "scored"))
    errors = stored.where(F.col("status") == "error").select("request_id", "batch_id", "errors")
    storage.write_table(errors, storage.join_path(out_root, "quarantine"))
    return stored
