"""Watching the price model in service, and retraining it when the market moves away from it."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.operators import drift as D
from pricewatch.operators import moments as MO
from pricewatch.operators import scoring as S
from pricewatch.operators.model import LinearModel
from pricewatch.operators.profile import with_one_row
from pricewatch.plans import listings as L
from pricewatch.plans import monitoring, scoring
from pricewatch.plans.drift import DRIFT_COLUMNS, sides
from pricewatch.plans.training import FEATURES, is_test
from pricewatch.sources import storage
from pricewatch.sources.tables import read_table

WINDOW_DAYS = 7


# ---------------------------------------------------------------- weekly checks of served traffic

def window_start(ts: str, cutoff: str = config.DRIFT_CUTOFF):
    """The first day of the seven-day window, counted from the cut-off, that holds a time; null before it."""
    first = F.to_date(F.lit(cutoff))
    days = F.datediff(F.to_date(ts), first)
    start = F.date_add(first, (F.floor(days / WINDOW_DAYS) * WINDOW_DAYS).cast("int")).cast("timestamp")
    return F.when(days >= 0, start)


def model_checks(pairs: DataFrame, r2_drop: float = -0.05, tolerance: float = 0.1) -> DataFrame:
    """Per window of ``pairs`` (window_start, predicted, sold): their number and how the model does against earlier pairs.

    Pairs without a window are those earlier ones.  A metric that cannot be computed neither degrades nor fails.
    """
    sized = pairs.groupBy("window_start").agg(F.count("*").alias("n_pairs"))
    quality = D.performance_by_side(pairs, F.col("window_start")).withColumnRenamed("side", "window_start")
    reference = quality.where("window_start is null").select([F.col(m).alias(f"{m}_before") for m in D.PERFORMANCE_METRICS])
    # An aggregate has a row even where there are no earlier pairs.
    reference = reference.agg(*[F.first(c).alias(c) for c in reference.columns])
    off = [F.coalesce(F.abs(F.col(m) - F.col(f"{m}_before")) > tolerance * F.abs(F.col(f"{m}_before")), F.lit(False)).cast("long")
           for m in D.PERFORMANCE_METRICS]
    compared = with_one_row(quality.where("window_start is not null"), reference)
    return compared.select("window_start", F.coalesce(F.col("r2") - F.col("r2_before") < r2_drop, F.lit(False)).alias("model_drift_detected"),
                           sum(off[1:], off[0]).alias("failed_tests")).join(sized, "window_start")


def monitor_served_model(spark: SparkSession, data_dir: str, root: str | None = None,
                         windows: list[datetime.datetime] | None = None) -> DataFrame:
    """Weekly data drift and prediction quality of the requests served, with status, retraining decision and alert level.

    Checks and the drift score of each feature are added to the history under
    ``root``; a window that is checked again replaces its check.  ``windows``
    names the first days to check, all if left out.  The whole history is returned.
    """
    root = root or storage.history_folder(spark, "served_model_history", data_dir)
    scorer = scoring.reference_scorer(spark, data_dir)
    requests = scoring.requests(spark, data_dir).where(F.size(S.request_errors()) == 0)
    current = scorer.featurize(requests, ["request_id", "received_at"]).dropDuplicates(["request_id"]).withColumn(
        "window_start", window_start("received_at")).where("window_start is not null")
    pairs = scoring.prediction_pairs(spark, data_dir).withColumn("window_start", window_start("received_at"))
    if windows is not None:
        current = current.where(F.col("window_start").isin(windows))
        pairs = pairs.where(F.col("window_start").isNull() | F.col("window_start").isin(windows))
    current = storage.cut_lineage(current.select("window_start", *FEATURES))
    reference, _ = sides(L.features_persisted(spark, data_dir))
    # The reference's value counts are repeated for each window; a regular run checks the one that has just ended.
    counts = D.side_counts(reference, current, FEATURES, by=["window_start"])
    scores = storage.cut_lineage(D.column_drift(counts, by=["window_start"]))
    sizes = current.groupBy("window_start").agg(F.count("*").alias("n_current"))
    checks = (sizes.join(D.dataset_drift(scores, by=["window_start"]), "window_start", "left").join(model_checks(pairs), "window_start", "left")
              .select("window_start", F.unix_timestamp("window_start").alias("check_id"),
                      (F.col("window_start") + F.make_interval(days=F.lit(WINDOW_DAYS))).alias("checked_at"), "n_current",
                      F.coalesce("n_pairs", F.lit(0).cast("long")).alias("n_pairs"), "drift_share",
                      F.col("dataset_drift").alias("data_drift_detected"), "drifted_features", "model_drift_detected", "failed_tests"))
    checks = storage.cut_lineage(checks)
    decided = monitoring.with_severity(monitoring.decide_retraining(checks, read_table(spark, data_dir, "model_runs")))
    result = checks.join(decided.select("check_id", "retrain", "severity"), "check_id").select(
        "window_start", F.col("checked_at").alias("window_end"), "n_current", "n_pairs", "drift_share", "data_drift_detected",
        "drifted_features", "model_drift_detected", "failed_tests", monitoring.health_status().alias("status"), "retrain", "severity")
    storage.add_to_history(scores, storage.join_path(root, "drift_scores"))
    storage.add_to_history(result, storage.join_path(root, "checks"))
    return storage.read_history(spark, storage.join_path(root, "checks"), ["window_start"])


# ---------------------------------------------------------------- retraining on drift

class MonthlyModels:
    """Price models of any month's start, from one scan: the moments of each month's rows add up over time."""

    def __init__(self, features: DataFrame):
        """``features`` has a column ``month`` with the first day of each row's month."""
        part = F.concat_ws("|", "month", is_test().cast("int"))
        self.parts = {(datetime.date.fromisoformat(key[:10]), key.endswith("1")): moments for key, moments in
                      MO.compute_moments(features.withColumn("part", part), FEATURES, config.LABEL, by="part").items()}
        self.months = sorted({month for month, _ in self.parts})

    def rows(self, months: list[datetime.date], held_out: tuple = (False, True)) -> MO.Moments | None:
        found = {key: self.parts[key] for key in self.parts if key[0] in months and key[1] in held_out}
        return MO.total(found) if found else None

    def fit(self, before: datetime.date) -> MO.LinearFit | None:
        rows = self.rows([m for m in self.months if m < before], (False,))
        return MO.solve_ols(rows) if rows else None

    def quality(self, fit: MO.LinearFit | None, rows: MO.Moments | None) -> tuple[float | None, float | None]:
        """Root mean squared error and r2 of a model on some rows; None where undefined."""
        if fit is None or rows is None:
            return None, None
        error, spread = max(MO.sse(rows, fit), 0.0), MO.sst(rows)
        return float(np.sqrt(error / rows.n)), 1 - error / spread if rows.n > 1 and spread > 0 else None

    def held_out(self, before: datetime.date, fit: MO.LinearFit | None) -> tuple[float | None, float | None]:
        """The quality of a model on the rows before its cut-off that were kept from it."""
        return self.quality(fit, self.rows([m for m in self.months if m < before], (True,)))


CHECKS = ("month date, trained_before date, rows bigint, rmse double, r2 double, n_drifted bigint, dataset_drift boolean, "
          "retrain boolean, accepted boolean")


def month_after(month: datetime.date) -> datetime.date:
    return (month + datetime.timedelta(days=31)).replace(day=1)


def drift_since(counts: DataFrame, before: datetime.date, months: list[datetime.date]) -> dict[datetime.date, tuple[int, bool]]:
    """For each of some months, how many columns drifted against all rows before a date, and whether the whole table did.

    ``counts`` has the number ``n`` of rows for each month, column and value.
    """
    earlier = counts.where(F.col("month") < before).groupBy("column_name", "value").agg(F.sum("n").alias("n_ref"))
    earlier = earlier.withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
    current = counts.where(F.col("month").isin(months)).withColumnRenamed("n", "n_cur")
    sides = earlier.join(current, ["month", "column_name", "value"], "full_outer").na.fill(0, ["n_ref", "n_cur"])
    verdicts = D.dataset_drift(D.column_drift(sides, by=["month"]), by=["month"]).collect()
    return {v["month"]: (v["n_drifted"], bool(v["dataset_drift"])) for v in verdicts}


def retrain_on_drift(spark: SparkSession, data_dir: str, root: str | None = None, year: int = 2024, max_drifted: int = 3,
                     r2_drop: float = 0.05, max_rmse: float = 10_000, min_r2: float = 0.7) -> DataFrame:
    """Month by month, how the serving model does on new listings, and whether it is retrained and replaced.

    A candidate that misses the gates on its held-out rows leaves the old model in
    service.  ``root`` keeps every accepted model (``model_path``) and the checks.
    """
    root = root or storage.history_folder(spark, "retraining", data_dir)
    features = L.features_persisted(spark, data_dir).withColumn("month", F.to_date(F.date_trunc("month", config.EVENT_TIME)))
    models = MonthlyModels(features)
    counts = storage.cut_lineage(D.long_counts(features, DRIFT_COLUMNS, ["month"]))
    trained_before = datetime.date(year, 1, 1)
    serving = models.fit(trained_before)
    save_model(spark, root, trained_before, serving)
    months, checks, drift = [m for m in models.months if m.year == year], [], {}
    for month in months:
        if not drift:
            drift = drift_since(counts, trained_before, [m for m in months if m >= month])
        rows = models.rows([month])
        rmse, r2 = models.quality(serving, rows)
        n_drifted, drifted = drift[month]
        expected = models.held_out(trained_before, serving)[1]
        worse = r2 is not None and expected is not None and r2 < expected - r2_drop
        retrain, accepted = drifted or n_drifted > max_drifted or worse, None
        check = [month, trained_before, int(rows.n), rmse, r2, n_drifted, drifted, retrain]
        if retrain:
            candidate = models.fit(month_after(month))
            error, fit = models.held_out(month_after(month), candidate)
            accepted = error is not None and fit is not None and error < max_rmse and fit > min_r2
            if accepted:
                trained_before, serving = month_after(month), candidate
                save_model(spark, root, trained_before, serving)
                drift = {}
        checks.append((*check, accepted))
    found = spark.createDataFrame(checks, CHECKS)
    storage.add_to_history(found, storage.join_path(root, "checks"))
    return found


def model_path(root: str, trained_before: datetime.date) -> str:
    return storage.join_path(root, "models", f"{trained_before}.json")


def save_model(spark: SparkSession, root: str, trained_before: datetime.date, fit: MO.LinearFit | None) -> None:
    """Store a model that goes into service as a version of its own, named by the date before which its rows lie."""
    if fit is not None:
        model = LinearModel(list(fit.features), fit.intercept, [float(c) for c in fit.coefficients], metadata={"trained_before": str(trained_before)})
        model.save(spark, model_path(root, trained_before))
