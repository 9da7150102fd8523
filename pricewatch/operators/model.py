"""The linear price model: fitting, prediction, persistence, metrics and explanations.

A fitted model is a handful of literals; prediction is one Column expression,
so scoring is a shuffle-free projection inside whole-stage code generation.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.expressions import sum_of
from pricewatch.functions.stats import inverse_normal
from pricewatch.operators.moments import compute_moments, solve_ols, total
from pricewatch.operators.profile import with_one_row
from pricewatch.operators.quantiles import exact_quantiles
from pricewatch.operators.ranks import global_row_number


@dataclass
class LinearModel:
    """Least squares with intercept; optional z-score scaling applied before the dot product."""

    features: list[str]
    intercept: float
    coefficients: list[float]
    means: list[float] | None = None
    scales: list[float] | None = None
    metadata: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, features: list[str], label: str, standardize: bool = False) -> "LinearModel":
        m = total(compute_moments(df, features, label))
        if not standardize:
            f = solve_ols(m)
            return cls(list(features), f.intercept, [float(b) for b in f.coefficients],
                       metadata={"rows": int(m.n)})
        C = m.centered()
        p = len(features)
        means = m.mean[:p]
        scales = np.sqrt(np.clip(np.diag(C)[:p] / m.n, 0, None))
        scales = np.where(scales > 0, scales, 1.0)
        f = solve_ols(scale_moments(m, means, scales))
        return cls(list(features), f.intercept, [float(b) for b in f.coefficients],
                   [float(x) for x in means], [float(x) for x in scales], metadata={"rows": int(m.n)})

    def terms(self, c=F.col) -> list[Column]:
        out = []
        for i, name in enumerate(self.features):
            x = c(name).cast("double")
            if self.means is not None:
                x = (x - F.lit(self.means[i])) / F.lit(self.scales[i])
            out.append(F.lit(float(self.coefficients[i])) * x)
        return out

    def prediction(self) -> Column:
        """The model output as one Column expression over the feature columns."""
        return F.lit(float(self.intercept)) + sum_of(self.terms())

    def check_features(self, df: DataFrame, passthrough: list[str]) -> None:
        """Reject input whose feature columns differ from the model's in name or order."""
        got = [c for c in df.columns if c not in passthrough]
        if got != self.features:
            raise ValueError(f"feature columns differ from the model's: expected {self.features}, got {got}")

    def predict(self, df: DataFrame, passthrough: list[str], name: str = "prediction") -> DataFrame:
        self.check_features(df, passthrough)
        return df.withColumn(name, self.prediction())

    def effective_coefficients(self) -> tuple[float, list[float]]:
        """Intercept and coefficients in original units (scaling folded in)."""
        if self.means is None:
            return self.intercept, list(self.coefficients)
        b = [c / s for c, s in zip(self.coefficients, self.scales)]
        a = self.intercept - sum(bi * m for bi, m in zip(b, self.means))
        return a, b

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "intercept": self.intercept,
                           "coefficients": self.coefficients, "means": self.means, "scales": self.scales,
                           "metadata": self.metadata})

    @classmethod
    def from_json(cls, text: str) -> "LinearModel":
        return cls(**json.loads(text))

    def save(self, spark, path: str) -> None:
        from pricewatch.sources.storage import write_text
        write_text(spark, path, self.to_json())

    @classmethod
    def load(cls, spark, path: str) -> "LinearModel":
        from pricewatch.sources.storage import read_text
        return cls.from_json(read_text(spark, path))

    def coefficient_frame(self, spark) -> DataFrame:
        rows = [("intercept", 0, float(self.intercept))]
        rows += [(f, i + 1, float(c)) for i, (f, c) in enumerate(zip(self.features, self.coefficients))]
        return spark.createDataFrame(rows, "term string, position int, coefficient double")


def scale_moments(m, means, scales):
    """Moments of z-scored features (label unscaled) derived from raw moments exactly."""
    from pricewatch.operators.moments import Moments

    p = len(means)
    a = np.ones(p + 1)
    a[:p] = 1.0 / np.asarray(scales)
    b = np.zeros(p + 1)
    b[:p] = -np.asarray(means) / np.asarray(scales)
    # Shifted coordinates: z' = a * (shift + z) + b - shift' with shift' = a * shift + b.
    shift = a * m.shift + b
    return Moments(m.names, shift, m.n, a * m.s, m.S * np.outer(a, a))


# ---------------------------------------------------------------- metrics

def regression_metrics(df: DataFrame, label: str, prediction: str, by: str | None = None) -> DataFrame:
    """rows, mse, rmse, mae, r2, mape (percent over nonzero labels), zero_labels and residual_std."""
    y, yhat = F.col(label), F.col(prediction)
    res = y - yhat
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(res * res).alias("mse"),
        F.sqrt(F.avg(res * res)).alias("rmse"),
        F.avg(F.abs(res)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.sum(res * res), F.var_pop(y) * F.count(F.lit(1)))).alias("r2"),
        (F.lit(100.0) * F.avg(F.when(y != 0, F.abs(res) / F.abs(y)))).alias("mape"),
        F.count_if(y == 0).alias("zero_labels"),
        F.stddev_pop(res).alias("residual_std"),
    ]
    return df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)


def evaluate(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Test metrics plus the spread of predictions (population std) and of actual prices (sample std)."""
    base = regression_metrics(df, label, prediction)
    spread = df.agg(F.min(prediction).alias("pred_min"), F.max(prediction).alias("pred_max"),
                    F.avg(prediction).alias("pred_mean"), F.stddev_pop(prediction).alias("pred_std"),
                    F.min(label).alias("actual_min"), F.max(label).alias("actual_max"),
                    F.avg(label).alias("actual_mean"), F.stddev_samp(label).alias("actual_std"))
    return with_one_row(base, spread)


def coefficient_importance(model: LinearModel, spark, top: int = 5) -> DataFrame:
    rows = sorted(((f, float(c)) for f, c in zip(model.features, model.coefficients)),
                  key=lambda t: (-abs(t[1]), t[0]))
    out = [(f, c, abs(c), i + 1, i + 1 <= top) for i, (f, c) in enumerate(rows)]
    return spark.createDataFrame(out, "feature string, coefficient double, abs_coefficient double, "
                                      "rank int, top5 boolean")


def residual_diagnostics(df: DataFrame, label: str, prediction: str, by: str | None = None) -> DataFrame:
    """Residual mean, bias-adjusted skewness and a near-normal flag, prediction and label ranges."""
    res = F.col(label) - F.col(prediction)
    n = F.count(F.lit(1))
    mean_r = F.avg(res)
    aggs = [mean_r.alias("residual_mean"), n.alias("_n"), F.avg(res * res).alias("_e2"),
            F.avg(res * res * res).alias("_e3"),
            F.min(prediction).alias("pred_min"), F.max(prediction).alias("pred_max"),
            F.min(label).alias("label_min"), F.max(label).alias("label_max")]
    g = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    mu = F.col("residual_mean")
    m2 = F.col("_e2") - mu * mu
    m3 = F.col("_e3") - F.lit(3.0) * mu * F.col("_e2") + F.lit(2.0) * mu * mu * mu
    g1 = F.try_divide(m3, F.pow(m2, 1.5))
    nn = F.col("_n").cast("double")
    skew = F.when((F.col("_n") >= 3) & (m2 > 0), g1 * F.sqrt(nn * (nn - 1)) / (nn - 2))
    keep = [by] if by else []
    return g.select(*keep, "residual_mean", skew.alias("skewness"), (F.abs(skew) < 0.5).alias("near_normal"),
                    "pred_min", "pred_max", "label_min", "label_max")


# ---------------------------------------------------------------- explanations

def shap_values(model: LinearModel, test: DataFrame, background: DataFrame, ids: list[str]) -> DataFrame:
    """Linear Shapley values beta_j * (x_j - background mean_j) per row and feature, with the base value."""
    from pricewatch.operators.moments import column_means

    a, b = model.effective_coefficients()
    means = column_means(background, model.features)
    base = a + float(np.dot(b, means))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 (F.lit(float(b[i])) * (F.col(f).cast("double") - F.lit(float(means[i])))).alias("shap_value"))
        for i, f in enumerate(model.features)]))
    return test.select(*ids, pairs.alias("kv")).select(*ids, "kv.feature", "kv.shap_value",
                                                       F.lit(base).alias("base_value"))


def shap_importance(shap: DataFrame, top: tuple[int, int] = (5, 10)) -> DataFrame:
    per = shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    # One row per feature: the window runs over the small aggregate, not the data.
    ranked = per.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), "feature")))
    overall = per.agg(F.avg("mean_abs_shap").alias("overall_mean_abs_shap"))
    return with_one_row(ranked, overall).select(
        "feature", "mean_abs_shap", F.col("rank").cast("int"), (F.col("rank") <= top[0]).alias("top5"),
        (F.col("rank") <= top[1]).alias("top10"), "overall_mean_abs_shap")


def residual_histogram(residuals: DataFrame, bins: int = 30, col: str = "residual") -> DataFrame:
    """Equal-width bins between the least and greatest residual; the last bin holds the maximum."""
    spark = residuals.sparkSession
    rng = residuals.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = with_one_row(residuals.select(col), rng).select(
        F.when(F.col("hi") > F.col("lo"),
               F.least(F.floor((F.col(col) - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
        .otherwise(F.lit(1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = with_one_row(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), rng)
    lower = F.when(F.col("hi") > F.col("lo"), F.col("lo") + (F.col("bin") - 1) * width).otherwise(F.col("lo"))
    upper = F.when(F.col("hi") > F.col("lo"),
                   F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)) \
        .otherwise(F.col("lo"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def residual_box(residuals: DataFrame, col: str = "residual", factor: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at factor * IQR from the quartiles, and the outlier count."""
    spark = residuals.sparkSession
    q = {round(r["prob"], 6): r["value"] for r in exact_quantiles(residuals, [col], [0.25, 0.5, 0.75]).collect()}
    q1, med, q3 = q.get(0.25), q.get(0.5), q.get(0.75)
    if q1 is None:
        return spark.createDataFrame([(0, None, None, None, None, None, None, 0)],
                                     "n bigint, q1 double, median double, q3 double, iqr double, "
                                     "whisker_low double, whisker_high double, outliers bigint")
    iqr = q3 - q1
    r = F.col(col)
    whisk = residuals.agg(F.count(F.lit(1)).alias("n"),
                          F.min(F.when(r >= q1 - factor * iqr, r)).alias("whisker_low"),
                          F.max(F.when(r <= q3 + factor * iqr, r)).alias("whisker_high"))
    out = with_one_row(residuals.select(col), whisk)
    return out.agg(F.first("n").alias("n"), F.lit(q1).alias("q1"), F.lit(med).alias("median"),
                   F.lit(q3).alias("q3"), F.lit(iqr).alias("iqr"), F.first("whisker_low").alias("whisker_low"),
                   F.first("whisker_high").alias("whisker_high"),
                   F.count_if((r < F.col("whisker_low")) | (r > F.col("whisker_high"))).alias("outliers"))


def residual_qq(residuals: DataFrame, col: str = "residual", tiebreak: list[str] | None = None) -> DataFrame:
    """Sorted residuals against normal quantiles at Filliben positions, with the least-squares line."""
    ranked = global_row_number(residuals, [col] + list(tiebreak or []), name="i")
    n = residuals.agg(F.count(F.lit(1)).alias("n"))
    base = with_one_row(ranked.select("i", col), n)
    nn = F.col("n").cast("double")
    mn = F.pow(F.lit(0.5), F.lit(1.0) / nn)
    pos = (F.when(F.col("i") == F.col("n"), mn).when(F.col("i") == 1, F.lit(1.0) - mn)
           .otherwise((F.col("i") - F.lit(0.3175)) / (nn + F.lit(0.365))))
    pts = base.select("i", inverse_normal(pos).alias("theoretical"), F.col(col).alias("sample"))
    line = pts.agg(F.regr_slope("sample", "theoretical").alias("slope"),
                   F.regr_intercept("sample", "theoretical").alias("intercept"),
                   F.corr("sample", "theoretical").alias("r"))
    return with_one_row(pts, line).select("i", "theoretical", "sample", "slope", "intercept", "r")


def prediction_intervals(scored: DataFrame, label: str, prediction: str, ids: list[str], z: float = 1.96) -> DataFrame:
    s = scored.agg(F.stddev_pop(F.col(label) - F.col(prediction)).alias("_s"))
    out = with_one_row(scored, s)
    lower = F.col(prediction) - F.lit(z) * F.col("_s")
    upper = F.col(prediction) + F.lit(z) * F.col("_s")
    return out.select(*ids, F.col(prediction).alias("prediction"), lower.alias("lower"), upper.alias("upper"),
                      F.col(label).alias("actual"), ((lower <= F.col(label)) & (F.col(label) <= upper)).alias("inside"))


def partial_dependence_grid(df: DataFrame, features: list[str], max_levels: int = 20) -> DataFrame:
    """Grid per feature: its distinct values if there are at most max_levels, else equal steps min..max."""
    spark = df.sparkSession
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
                                for f in features]))
    vals = df.select(pairs.alias("kv")).select("kv.*").where(F.col("v").isNotNull())
    distinct = vals.distinct().persist()
    sizes = distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("k"), F.min("v").alias("lo"),
                                            F.max("v").alias("hi"))
    few = distinct.join(F.broadcast(sizes.where(F.col("k") <= max_levels)), "feature").select(
        "feature", F.col("v").alias("grid_value"))
    steps = spark.range(0, max_levels).select(F.col("id").cast("double").alias("step"))
    many = sizes.where(F.col("k") > max_levels).join(F.broadcast(steps), how="inner").select(
        "feature", (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("step") / F.lit(max_levels - 1))
        .alias("grid_value"))
    return few.unionByName(many)


def partial_dependence_linear(model: LinearModel, df: DataFrame, grid: DataFrame) -> DataFrame:
    """Mean prediction with one feature forced to each grid value.

    For a linear model this is exact in closed form: the mean prediction plus
    beta_j * (v - mean_j), so the data is scanned once for the means.
    """
    from pricewatch.operators.moments import column_means

    a, b = model.effective_coefficients()
    means = column_means(df, model.features)
    mean_pred = a + float(np.dot(b, means))
    spark = df.sparkSession
    coef = spark.createDataFrame([(f, float(b[i]), float(means[i])) for i, f in enumerate(model.features)],
                                 "feature string, beta double, mean double")
    return grid.join(F.broadcast(coef), "feature").select(
        "feature", "grid_value",
        (F.lit(mean_pred) + F.col("beta") * (F.col("grid_value") - F.col("mean"))).alias("mean_prediction"))


def partial_dependence(df: DataFrame, features: list[str], grid: DataFrame, predict) -> DataFrame:
    """Mean prediction of any model (a function Column-of-columns) over the grid, by explosion."""
    out = None
    for f in features:
        values = [r["grid_value"] for r in grid.where(F.col("feature") == f).collect()]
        if not values:
            continue
        forced = df.select(*[c for c in df.columns if c != f],
                           F.explode(F.array(*[F.lit(float(v)) for v in values])).alias(f))
        part = forced.groupBy(F.col(f).alias("grid_value")).agg(F.avg(predict()).alias("mean_prediction")) \
            .select(F.lit(f).alias("feature"), "grid_value", "mean_prediction")
        out = part if out is None else out.unionByName(part)
    return out
