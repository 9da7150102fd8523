"""Declared schemas of the tables the library reads.

Reading with a declared schema avoids inference passes over large inputs and
makes a missing or retyped column an error at the scan instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, TS, I, B = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.IntegerType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAR_LISTINGS = _struct(
    ("listing_id", L), ("listed_at", TS), ("loaded_at", TS), ("price_usd", D), ("make_year", D),
    ("mileage_kmpl", D), ("engine_cc", L), ("fuel_type", S), ("owner_count", L), ("brand", S),
    ("transmission", S), ("color", S), ("insurance_valid", S), ("service_history", S),
    ("accidents_reported", L), ("description", S),
)

SCORE_REQUESTS = _struct(
    ("request_id", L), ("batch_id", L), ("endpoint", S), ("received_at", TS), ("sent_at", TS),
    ("make_year", L), ("mileage_kmpl", D), ("engine_cc", L), ("fuel_type", S), ("owner_count", L),
    ("brand", S), ("transmission", S), ("color", S), ("insurance_valid", S), ("service_history", S),
    ("accidents_reported", L),
)

PRICE_OUTCOMES = _struct(
    ("outcome_id", L), ("request_id", L), ("sold_price_usd", D), ("sold_at", TS), ("reported_at", TS),
)

PREDICTION_LOG = _struct(
    ("event_id", L), ("ts", TS), ("logged_at", TS), ("endpoint", S), ("model_version", S),
    ("status", I), ("error_type", S), ("value", D), ("confidence", D), ("latency_s", D),
    ("batch_size", I), ("brand", S), ("fuel_type", S), ("error_detail", S),
)

DRIFT_CHECKS = _struct(
    ("check_id", L), ("checked_at", TS), ("monitor", S), ("model_version", S), ("n_reference", L),
    ("n_current", L), ("drift_share", D), ("data_drift_detected", B),
    ("drifted_features", T.ArrayType(S, True)), ("model_drift_detected", B), ("failed_tests", L),
)

DRIFT_SCORES = _struct(("check_id", L), ("feature", S), ("method", S), ("score", D))

METRIC_SAMPLES = _struct(
    ("sample_id", L), ("ts", TS), ("instance", S), ("metric", S), ("mount_point", S), ("value", D),
)

MODEL_RUNS = _struct(
    ("run_id", L), ("model_version", S), ("trigger", S), ("started_at", TS), ("finished_at", TS),
    ("status", S), ("train_rows", L),
)

SCHEMAS: dict[str, T.StructType] = {
    "car_listings": CAR_LISTINGS,
    "score_requests": SCORE_REQUESTS,
    "price_outcomes": PRICE_OUTCOMES,
    "prediction_log": PREDICTION_LOG,
    "drift_checks": DRIFT_CHECKS,
    "drift_scores": DRIFT_SCORES,
    "metric_samples": METRIC_SAMPLES,
    "model_runs": MODEL_RUNS,
}
