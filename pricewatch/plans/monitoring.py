"""Jobs over the recorded drift checks, drift scores and training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.functions.expressions import rule_list
from pricewatch.operators.alerts import standing_episodes
from pricewatch.operators.profile import with_one_row
from pricewatch.operators.ranks import global_row_number
from pricewatch.sources.tables import read_table


def checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drift checks (rewrites repeat whole rows)."""
    return read_table(spark, data_dir, "drift_checks").dropDuplicates(["check_id"])


def monitoring_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRITICAL on model degradation, WARNING on data drift, otherwise HEALTHY."""
    return checks(spark, data_dir).select("check_id", "checked_at", "monitor", F.col("model_drift_detected").isNotNull().alias("model_checked"),
                                          health_status().alias("status"))


def health_status() -> Column:
    return (F.when(F.coalesce("model_drift_detected", F.lit(False)), F.lit("CRITICAL"))
            .when(F.coalesce("data_drift_detected", F.lit(False)), F.lit("WARNING")).otherwise(F.lit("HEALTHY")))


def retrain_reasons(share: float = 0.2, failed: int = 3, features: int = 3):
    return rule_list([
        ("dataset_drift", F.col("data_drift_detected") & (F.col("drift_share") > share)),
        ("model_degraded", F.col("model_drift_detected")),
        ("failed_tests", F.col("failed_tests") > failed),
        ("drifted_features", F.size("drifted_features") > features),
    ])


def last_finished_run(checks_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach to each check the latest FINISHED run time at or before it (an as-of lookup).

    Checks and finished runs are interleaved in one time-ordered stream and the
    last run time is carried forward with ``last(ignorenulls)``; the window is
    partitioned by calendar month, and each month starts from the latest run
    of all earlier months, so no task holds the whole history.
    """
    finished = runs.where(F.col("status") == "FINISHED").where(F.col("finished_at").isNotNull())
    ev = (checks_df.select("check_id", F.col("checked_at").alias("t"), F.lit(1).alias("kind"))
          .unionByName(finished.select(F.lit(None).cast("long").alias("check_id"), F.col("finished_at").alias("t"),
                                       F.lit(0).alias("kind"))))
    ev = ev.withColumn("_m", F.date_trunc("month", "t"))
    per_month = finished.groupBy(F.date_trunc("month", "finished_at").alias("_rm")).agg(
        F.max("finished_at").alias("_mx"))
    months = ev.select("_m").distinct()
    carry = (months.join(per_month, F.col("_rm") < F.col("_m"), "left").groupBy("_m")
             .agg(F.max("_mx").alias("_carry")))
    w = (Window.partitionBy("_m").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    run_t = F.when(F.col("kind") == 0, F.col("t"))
    filled = ev.withColumn("last_finished", F.last(run_t, ignorenulls=True).over(w))
    return (filled.where(F.col("kind") == 1).join(carry, "_m", "left")
            .select("check_id", F.coalesce("last_finished", "_carry").alias("last_finished")))


def retrain_decision_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return decide_retraining(checks(spark, data_dir), read_table(spark, data_dir, "model_runs"))


def decide_retraining(checks: DataFrame, runs: DataFrame) -> DataFrame:
    """The retraining decision of each check, given the training runs."""
    last = last_finished_run(checks, runs)
    reasons = retrain_reasons()
    out = checks.join(last, "check_id", "left")
    suppressed = F.coalesce((F.col("last_finished") > F.col("checked_at") - F.expr("INTERVAL 24 HOURS"))
                            & (F.col("last_finished") <= F.col("checked_at")), F.lit(False))
    return out.select("check_id", "checked_at", "data_drift_detected", "drift_share", "model_drift_detected",
                      "failed_tests", reasons.alias("reasons"), suppressed.alias("suppressed")) \
        .withColumn("needed", F.size("reasons") > 0) \
        .withColumn("retrain", F.col("needed") & ~F.col("suppressed"))


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each check calls for retraining, suppressed after a run finished in the previous day."""
    return retrain_decision_frame(spark, data_dir).select("check_id", "checked_at", "reasons", "needed",
                                                          "suppressed", "retrain")


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert level per check from degradation, drift share, retraining need and failed tests."""
    return with_severity(retrain_decision_frame(spark, data_dir)).select("check_id", "severity", "messages")


def with_severity(decisions: DataFrame) -> DataFrame:
    """Add the alert level of each check with its retraining decision, and what led to it."""
    drift = F.col("data_drift_detected")
    rules = [("model_degraded", F.col("model_drift_detected"), 3),
             ("drift_high", drift & (F.col("drift_share") > 0.15), 3),
             ("retrain_needed", F.col("retrain"), 3),
             ("drift_medium", drift & (F.col("drift_share") > 0.1), 2),
             ("prediction_drift", F.col("failed_tests") > 0, 2)]
    messages = rule_list([(n, c) for n, c, _ in rules])
    level = F.greatest(F.lit(1), *[F.when(F.coalesce(c, F.lit(False)), F.lit(v)).otherwise(1) for _, c, v in rules])
    sev = F.when(level == 3, "high").when(level == 2, "medium").otherwise("low")
    return decisions.withColumns({"severity": sev, "messages": messages})


#: (rule, condition on a check, hold in seconds, severity); a null condition counts as false.
DRIFT_RULES = [
    ("data_drift", "data_drift_detected", 300, "warning"),
    ("performance_drift", "model_drift_detected", 600, "critical"),
    ("features_drifted", "size(drifted_features) > 3", 600, "warning"),
]


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_episodes(checks(spark, data_dir))


def drift_episodes(checks: DataFrame) -> DataFrame:
    """Episodes in which recorded checks of one monitor kept reporting drift for long enough to alert.

    Checks without predictions say nothing about performance, so the earlier value stands.
    """
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(severity).alias("severity"), F.lit(hold).alias("hold"),
                               F.expr(condition).alias("met")) for rule, condition, hold, severity in DRIFT_RULES])
    stacked = checks.select("monitor", "checked_at", "check_id", F.inline(rules)).where(
        "rule <> 'performance_drift' or met is not null")
    return standing_episodes(stacked, ["rule", "severity", "monitor"], "checked_at", F.col("met"), F.col("hold"), "check_id")


def drift_history(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00", days: int = 30) -> DataFrame:
    """Checks of the last N days before as_of in time order, with a running position and the latest flag."""
    end = F.to_timestamp(F.lit(as_of))
    c = checks(spark, data_dir).where((F.col("checked_at") >= end - F.expr(f"INTERVAL {int(days)} DAYS"))
                                      & (F.col("checked_at") < end))
    c = c.select("check_id", "checked_at", "monitor", "drift_share", "data_drift_detected")
    ranked = global_row_number(c, ["checked_at", "check_id"], name="seq")
    n = c.agg(F.count(F.lit(1)).alias("_n"))
    return with_one_row(ranked, n).select("check_id", "checked_at", "monitor", "drift_share",
                                          "data_drift_detected", "seq", (F.col("seq") == F.col("_n")).alias("is_latest"))


def top_drifted(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most drifted features per check, p-values read as 1 - p and distances as they are."""
    scores = read_table(spark, data_dir, "drift_scores").dropDuplicates(["check_id", "feature"]) \
        .where(F.col("score").isNotNull())
    strength = F.when(F.col("method").isin("ks", "chisquare", "z"), F.lit(1.0) - F.col("score")).otherwise(F.col("score"))
    w = Window.partitionBy("check_id").orderBy(F.col("_s").desc(), F.col("feature").asc())
    return (scores.withColumn("_s", strength).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select("check_id", F.col("rank").cast("int"), "feature", "method", "score"))
