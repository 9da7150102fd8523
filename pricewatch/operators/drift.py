"""Data and model drift tests.

Both sides of a comparison reduce to one table of value counts,
``(group..., column_name, value, n_ref, n_cur)``, built by a single shuffle for
all columns.  Every test is a query over that table: prefix sums for the
Kolmogorov-Smirnov and Wasserstein statistics, level shares for the
chi-square, z and Jensen-Shannon tests.  Tail probabilities are evaluated on
the per-column results only.

Per-column summaries are joined back without broadcast hints: their size
grows with the number of groups, so adaptive execution picks the join at
run time from their measured size.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewatch import config
from pricewatch.functions.stats import chi2_sf_udf, ks_p_value_udf, two_sided_normal_p_udf
from pricewatch.operators.ranks import prefix_sums

P_METHODS = ("ks", "chisquare", "z")
DISTANCE_METHODS = ("wasserstein", "jensenshannon")


def long_counts(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """(by..., column_name, value, n) counts of non-null, non-NaN values, one shuffle for all columns."""
    by = list(by or [])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                                for c in columns]))
    vals = df.select(*by, pairs.alias("kv")).select(*by, "kv.column_name", "kv.value")
    vals = vals.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return vals.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def side_counts(reference: DataFrame, current: DataFrame, columns: list[str], by: list[str] | None = None,
                groups: list[tuple] | None = None) -> DataFrame:
    """Join reference and current value counts into (by..., column_name, value, n_ref, n_cur).

    With ``by``, the current side is grouped and every group is compared with
    the whole reference, so the reference's distinct values are repeated once
    per group (the groups are few: months, hours).
    """
    by = list(by or [])
    if by and groups is None:
        groups = [tuple(r) for r in current.select(*by).distinct().collect()]
    return pair_counts(long_counts(reference, columns).withColumnRenamed("n", "n_ref"),
                       long_counts(current, columns, by).withColumnRenamed("n", "n_cur"), by, groups)


def pair_counts(ref: DataFrame, cur: DataFrame, by: list[str], groups: list[tuple] | None) -> DataFrame:
    """Join value counts taken before: ``n_ref`` of the reference with ``n_cur`` of every group."""
    if by:
        if not groups:
            return cur.withColumn("n_ref", F.lit(0).cast("long")).limit(0)
        tags = F.explode(F.array(*[F.struct(*[F.lit(v).alias(b) for b, v in zip(by, g)]) for g in groups]))
        ref = ref.select("*", tags.alias("_g")).select(*[F.col(f"_g.{b}").alias(b) for b in by],
                                                       "column_name", "value", "n_ref")
    keys = by + ["column_name", "value"]
    return (ref.join(cur, keys, "full_outer")
            .select(*keys, F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
                    F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_cur")))


def _totals(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"),
                                     F.count(F.lit(1)).alias("n_distinct"),
                                     F.sum(F.col("n_ref") * F.col("value")).alias("_s1"),
                                     F.sum(F.col("n_ref") * F.col("value") * F.col("value")).alias("_s2"))


def ecdf_gaps(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """ECDF difference at each distinct value and the step to the next value, per group and column."""
    keys = list(by or []) + ["column_name"]
    tot = _totals(counts, keys)
    cum = prefix_sums(counts, keys, "value", ["n_ref", "n_cur"])
    joined = cum.join(tot, keys)
    f_ref = F.col("cum_n_ref") / F.col("tot_ref")
    f_cur = F.col("cum_n_cur") / F.col("tot_cur")
    return joined.select(*keys, "value", "next_value", "tot_ref", "tot_cur", "n_distinct", "_s1", "_s2",
                         F.abs(f_ref - f_cur).alias("gap"))


def ks_test(counts: DataFrame, by: list[str] | None = None, alpha: float = config.P_VALUE_THRESHOLD) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value per column."""
    keys = list(by or []) + ["column_name"]
    g = ecdf_gaps(counts, by).groupBy(*keys).agg(
        F.first("tot_ref").alias("n_reference"), F.first("tot_cur").alias("n_current"), F.max("gap").alias("statistic"))
    p = ks_p_value_udf(F.col("statistic"), F.col("n_reference"), F.col("n_current"))
    return g.select(*keys, F.col("n_reference").cast("long"), F.col("n_current").cast("long"), "statistic",
                    p.alias("p_value")).withColumn("drifted", F.col("p_value") < alpha)


def wasserstein_test(counts: DataFrame, by: list[str] | None = None,
                     threshold: float = config.DISTANCE_THRESHOLD, min_std: float = 0.001) -> DataFrame:
    """Area between the two ECDFs, divided by max(reference population std, min_std)."""
    keys = list(by or []) + ["column_name"]
    g = ecdf_gaps(counts, by).groupBy(*keys).agg(
        F.sum(F.when(F.col("next_value").isNotNull(), F.col("gap") * (F.col("next_value") - F.col("value")))
              .otherwise(F.lit(0.0))).alias("distance"),
        F.first("tot_ref").alias("_n"), F.first("_s1").alias("_s1"), F.first("_s2").alias("_s2"))
    var = F.greatest(F.col("_s2") / F.col("_n") - F.pow(F.col("_s1") / F.col("_n"), 2), F.lit(0.0))
    score = F.col("distance") / F.greatest(F.sqrt(var), F.lit(min_std))
    return g.select(*keys, "distance", score.alias("score")).withColumn("drifted", F.col("score") >= threshold)


def chisquare_test(counts: DataFrame, by: list[str] | None = None, alpha: float = config.P_VALUE_THRESHOLD) -> DataFrame:
    """Goodness of fit of current level counts to the reference shares, k - 1 degrees of freedom."""
    keys = list(by or []) + ["column_name"]
    tot = counts.groupBy(*keys).agg(F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"))
    c = counts.join(tot, keys)
    expected = F.col("tot_cur") * F.col("n_ref") / F.col("tot_ref")
    g = c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("levels"),
        F.sum(F.when(expected > 0, F.pow(F.col("n_cur") - expected, 2) / expected).otherwise(F.lit(0.0)))
        .alias("statistic"),
        (F.count_if(F.col("n_ref") > 0) - 1).alias("dof"),
        F.count_if((F.col("n_ref") == 0) & (F.col("n_cur") > 0)).alias("_unseen"))
    p = (F.when(F.col("_unseen") > 0, F.lit(0.0)).when(F.col("dof") <= 0, F.lit(1.0))
         .otherwise(chi2_sf_udf(F.col("statistic"), F.col("dof"))))
    return g.select(*keys, F.col("levels").cast("long"), "statistic", F.col("dof").cast("long"),
                    p.alias("p_value")).withColumn("drifted", F.col("p_value") < alpha)


def z_test(counts: DataFrame, by: list[str] | None = None, alpha: float = config.P_VALUE_THRESHOLD) -> DataFrame:
    """Pooled two-proportion z-test on the share of value 1."""
    keys = list(by or []) + ["column_name"]
    g = counts.groupBy(*keys).agg(
        F.sum("n_ref").alias("n1"), F.sum("n_cur").alias("n2"),
        F.sum(F.when(F.col("value") == 1, F.col("n_ref")).otherwise(0)).alias("x1"),
        F.sum(F.when(F.col("value") == 1, F.col("n_cur")).otherwise(0)).alias("x2"))
    p1 = F.col("x1") / F.col("n1")
    p2 = F.col("x2") / F.col("n2")
    pooled = (F.col("x1") + F.col("x2")) / (F.col("n1") + F.col("n2"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    degenerate = (pooled <= 0) | (pooled >= 1)
    z = F.when(degenerate, F.lit(0.0)).otherwise((p1 - p2) / se)
    out = g.select(*keys, p1.alias("p_reference"), p2.alias("p_current"), z.alias("z"))
    return out.withColumn("p_value", F.when(F.col("z") == 0, F.lit(1.0)).otherwise(two_sided_normal_p_udf(F.col("z")))) \
        .withColumn("drifted", F.col("p_value") < alpha)


def jensenshannon_test(counts: DataFrame, by: list[str] | None = None,
                       threshold: float = config.DISTANCE_THRESHOLD) -> DataFrame:
    """Jensen-Shannon distance (natural log) between the level shares of the two sides."""
    keys = list(by or []) + ["column_name"]
    tot = counts.groupBy(*keys).agg(F.sum("n_ref").alias("tot_ref"), F.sum("n_cur").alias("tot_cur"))
    c = counts.join(tot, keys)
    p = F.col("n_ref") / F.col("tot_ref")
    q = F.col("n_cur") / F.col("tot_cur")
    m = (p + q) / 2

    def kl(a: Column) -> Column:
        return F.when(a > 0, a * F.log(a / m)).otherwise(F.lit(0.0))

    g = c.groupBy(*keys).agg(F.count(F.lit(1)).alias("levels"),
                             F.sum(F.lit(0.5) * kl(p) + F.lit(0.5) * kl(q)).alias("_js"))
    score = F.sqrt(F.greatest(F.col("_js"), F.lit(0.0)))
    return g.select(*keys, F.col("levels").cast("long"), score.alias("score")) \
        .withColumn("drifted", F.col("score") >= threshold)


def choose_method(n_reference: Column, n_distinct: Column, small: int = config.SMALL_REFERENCE_ROWS) -> Column:
    return (F.when(n_reference <= small,
                   F.when(n_distinct <= 2, F.lit("z")).when(n_distinct <= 5, F.lit("chisquare")).otherwise(F.lit("ks")))
            .otherwise(F.when(n_distinct <= 5, F.lit("jensenshannon")).otherwise(F.lit("wasserstein"))))


def column_drift(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pick a test per column by reference size and distinct count; return its score and drift flag.

    Each test runs once over the columns it was chosen for.  Test results are
    one row per group and column, so they are materialized as they finish
    instead of being planned as one wide union.
    """
    spark = counts.sparkSession
    by = list(by or [])
    keys = by + ["column_name"]
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    info = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_distinct"), F.sum("n_ref").alias("_nref"))
    info = info.withColumn("method", choose_method(F.col("_nref"), F.col("n_distinct"))) \
        .select(*keys, F.col("n_distinct").cast("long"), "method").persist(StorageLevel.MEMORY_AND_DISK)
    present = {r["method"] for r in info.select("method").distinct().collect()}
    key_fields = [f for f in info.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("score", T.DoubleType()),
                                        T.StructField("drifted", T.BooleanType())])
    rows = []
    for method, test, score_col in (("ks", ks_test, "p_value"), ("chisquare", chisquare_test, "p_value"),
                                    ("z", z_test, "p_value"), ("wasserstein", wasserstein_test, "score"),
                                    ("jensenshannon", jensenshannon_test, "score")):
        if method not in present:
            continue
        chosen = info.where(F.col("method") == method).select(*keys)
        sub = counts.join(chosen, keys, "left_semi")
        rows += test(sub, by).select(*keys, F.col(score_col).alias("score"), "drifted").collect()
    scored = spark.createDataFrame([tuple(r) for r in rows], schema)
    return info.join(scored, keys, "left").select(*keys, "n_distinct", "method", "score",
                                                  F.coalesce("drifted", F.lit(False)).alias("drifted"))


def dataset_drift(column_results: DataFrame, by: list[str] | None = None,
                  share: float = config.DATASET_DRIFT_SHARE) -> DataFrame:
    """Share of drifted columns and the dataset verdict (share above the threshold)."""
    by = list(by or [])
    g = column_results.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_columns"), F.count_if("drifted").alias("n_drifted"),
        F.sort_array(F.collect_list(F.when(F.col("drifted"), F.col("column_name")))).alias("drifted_features"))
    return g.select(*by, F.col("n_columns").cast("long"), F.col("n_drifted").cast("long"),
                    (F.col("n_drifted") / F.col("n_columns")).alias("drift_share"),
                    (F.col("n_drifted") / F.col("n_columns") > share).alias("dataset_drift"), "drifted_features")


def missing_value_check(df: DataFrame, columns: list[str]) -> DataFrame:
    """rows, missing cells (null or NaN), columns with any missing cell, ratio and the issue flag."""
    from pricewatch.functions.expressions import is_missing

    types = {f.name: f.dataType for f in df.schema.fields}
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(is_missing(F.col(c), types[c])).alias(f"m_{i}") for i, c in enumerate(columns)])
    cells = sum((F.col(f"m_{i}") for i in range(len(columns))), F.lit(0))
    cols_with = sum((F.when(F.col(f"m_{i}") > 0, 1).otherwise(0) for i in range(len(columns))), F.lit(0))
    return agg.select(F.col("rows").cast("long"), cells.cast("long").alias("missing_cells"),
                      cols_with.cast("long").alias("columns_with_missing"),
                      F.try_divide(cells, F.col("rows") * F.lit(len(columns))).alias("missing_ratio"),
                      (cells > 0).alias("issue"))


# ---------------------------------------------------------------- model performance drift

PERFORMANCE_METRICS = ["r2", "mae", "rmse", "mape", "mean_error", "max_abs_error"]


def performance_by_side(pairs: DataFrame, side: Column, predicted: str = "predicted", actual: str = "sold") -> DataFrame:
    """Per side: r2, mae, rmse, mape (percent, nonzero actuals), mean error (predicted - actual), max |error|."""
    err = F.col(predicted) - F.col(actual)
    return pairs.withColumn("side", side).groupBy("side").agg(
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(actual) * F.count(F.lit(1)))).alias("r2"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(F.col(actual) != 0, F.abs(err) / F.abs(F.col(actual))))).alias("mape"),
        F.avg(err).alias("mean_error"), F.max(F.abs(err)).alias("max_abs_error"))


def performance_drift(per_side: DataFrame, r2_drop: float = -0.05) -> DataFrame:
    """One row per metric: reference, current, delta; degraded when the r2 delta is below the limit."""
    stacked = per_side.select("side", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in PERFORMANCE_METRICS])).alias("kv"))
    wide = stacked.groupBy("kv.metric").agg(
        F.max(F.when(F.col("side") == "reference", F.col("kv.v"))).alias("reference"),
        F.max(F.when(F.col("side") == "current", F.col("kv.v"))).alias("current")).withColumnRenamed("metric", "metric")
    wide = wide.select(F.col("metric"), "reference", "current", (F.col("current") - F.col("reference")).alias("delta"))
    flag = wide.agg(F.max(F.when(F.col("metric") == "r2", F.col("delta") < r2_drop)).alias("_deg"))
    from pricewatch.operators.profile import with_one_row
    return with_one_row(wide, flag).select("metric", "reference", "current", "delta",
                                           F.coalesce("_deg", F.lit(False)).alias("degraded"))


def regression_tests(perf: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Each metric must stay within tolerance * |reference| of its reference value."""
    passed = F.coalesce(F.abs(F.col("current") - F.col("reference")) <= F.lit(tolerance) * F.abs(F.col("reference")),
                        F.lit(False))
    t = perf.select("metric", "reference", "current", passed.alias("passed"))
    summary = t.agg(F.count_if(~F.col("passed")).alias("failed_tests"))
    from pricewatch.operators.profile import with_one_row
    return with_one_row(t, summary).select("metric", "reference", "current", "passed",
                                           F.col("failed_tests").cast("long"),
                                           (F.col("failed_tests") > 0).alias("prediction_drift"))
