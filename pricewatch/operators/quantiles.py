"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task's memory.  This kernel instead narrows a bracket around each
wanted order statistic: every round counts the values inside the bracket in
a fixed number of equal-width buckets (a partially aggregated shuffle), keeps
the bucket that holds the wanted rank, and stops once a bracket holds few
values.  A last pass ranks the few remaining distinct values.  The brackets,
one row per group, column and rank, are the only state; they are small and
are broadcast to the scan only below a checked row count.  Whole columns take
their brackets from a quantile sketch instead and need no such rounds.

Quantiles use linear interpolation between order statistics at position
``p * (n - 1)``, as pandas, NumPy and DuckDB's ``quantile_cont`` do.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_ROW_LIMIT = 200_000


def long_values(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Unpivot numeric columns into (by..., column_name, value) rows, dropping null and NaN."""
    by = list(by or [])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ]))
    out = df.select(*[F.col(b) for b in by], pairs.alias("_kv")).select(*by, "_kv.column_name", "_kv.value")
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _small_frame(spark: SparkSession, rows: list[dict], schema: T.StructType) -> DataFrame:
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    return F.broadcast(df) if len(rows) <= BROADCAST_ROW_LIMIT else df


def quantiles_of_long(values: DataFrame, probs: list[float], by: list[str] | None = None,
                      buckets: int = 1024, exact_limit: int = 200_000, max_rounds: int = 24,
                      stats: list[dict] | None = None) -> DataFrame:
    """Exact quantiles of (by..., column_name, value) rows.

    Returns (by..., column_name, prob, n, value) for every group and column
    that has at least one value.  ``stats`` may pass in the per-key count,
    minimum and maximum (keys ``n``, ``vmin``, ``vmax``) when the caller has
    them already, which saves one pass.
    """
    spark = values.sparkSession
    by = list(by or [])
    keys = by + ["column_name"]
    key_fields = [f for f in values.schema.fields if f.name in keys]
    key_fields.sort(key=lambda f: keys.index(f.name))
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if stats is None:
            stats = values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("value").alias("vmin"),
                                              F.max("value").alias("vmax")).collect()
        stats = [s for s in stats if s["n"]]
        targets: dict[tuple, dict] = {}
        wanted = []
        for s in stats:
            key = tuple(s[k] for k in keys)
            n = s["n"]
            for p in probs:
                pos = p * (n - 1)
                lo_rank = int(math.floor(pos)) + 1
                frac = pos - math.floor(pos)
                hi_rank = min(lo_rank + 1, n)
                wanted.append((key, p, n, lo_rank, hi_rank, frac))
                for r in {lo_rank, hi_rank}:
                    targets.setdefault(key + (r,), {"lo": s["vmin"], "hi": s["vmax"], "below": 0, "size": n})
        state_fields = key_fields + [T.StructField("rank", T.LongType()), T.StructField("lo", T.DoubleType()),
                                     T.StructField("hi", T.DoubleType()), T.StructField("below", T.LongType())]
        state_schema = T.StructType(state_fields)

        def frame(selected: list[tuple]) -> DataFrame:
            rows = []
            for t in selected:
                st = targets[t]
                row = dict(zip(keys, t[:-1]))
                row.update(rank=t[-1], lo=st["lo"], hi=st["hi"], below=st["below"])
                rows.append(row)
            return _small_frame(spark, rows, state_schema)

        for _ in range(max_rounds):
            active = [t for t, st in targets.items() if st["hi"] > st["lo"] and st["size"] > exact_limit]
            if not active:
                break
            joined = values.join(frame(active), on=keys, how="inner").where(
                F.col("value").between(F.col("lo"), F.col("hi")))
            bucket = F.least(F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * buckets)
                             .cast("int"), F.lit(buckets - 1))
            counted = (joined.groupBy(*keys, "rank", "below", bucket.alias("bucket"))
                       .agg(F.count("*").alias("cnt"), F.min("value").alias("bmin"), F.max("value").alias("bmax")))
            w = Window.partitionBy(*keys, "rank").orderBy("bucket")
            chosen = (counted.withColumn("cum", F.sum("cnt").over(w))
                      .where((F.col("below") + F.col("cum") - F.col("cnt") < F.col("rank"))
                             & (F.col("below") + F.col("cum") >= F.col("rank")))).collect()
            for r in chosen:
                t = tuple(r[k] for k in keys) + (r["rank"],)
                targets[t] = {"lo": r["bmin"], "hi": r["bmax"], "below": r["below"] + r["cum"] - r["cnt"],
                              "size": r["cnt"]}
        found: dict[tuple, float] = {t: st["lo"] for t, st in targets.items() if st["hi"] <= st["lo"]}
        open_ = [t for t, st in targets.items() if st["hi"] > st["lo"]]
        if open_:
            # Ranks of one key usually share a bracket: count each bracket's values once,
            # accumulate them in value order, then read every wanted rank off the counts.
            brackets = sorted({t[:-1] + (targets[t]["lo"], targets[t]["hi"], targets[t]["below"]) for t in open_})
            b_fields = key_fields + [T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
                                     T.StructField("below", T.LongType())]
            b_rows = [dict(zip(keys + ["lo", "hi", "below"], b)) for b in brackets]
            bracket_frame = _small_frame(spark, b_rows, T.StructType(b_fields))
            counted = (values.join(bracket_frame, on=keys, how="inner")
                       .where(F.col("value").between(F.col("lo"), F.col("hi")))
                       .groupBy(*keys, "lo", "hi", "below", "value").agg(F.count("*").alias("cnt")))
            w = Window.partitionBy(*keys, "lo", "hi").orderBy("value")
            cum = counted.withColumn("cum", F.col("below") + F.sum("cnt").over(w))
            t_rows = []
            for t in open_:
                row = dict(zip(keys, t[:-1]))
                row.update(rank=t[-1], lo=targets[t]["lo"], hi=targets[t]["hi"])
                t_rows.append(row)
            t_frame = _small_frame(spark, t_rows, T.StructType(key_fields + [
                T.StructField("rank", T.LongType()), T.StructField("lo", T.DoubleType()),
                T.StructField("hi", T.DoubleType())]))
            picked = (cum.join(t_frame, on=keys + ["lo", "hi"], how="inner")
                      .where((F.col("cum") - F.col("cnt") < F.col("rank")) & (F.col("cum") >= F.col("rank")))
                      .select(*keys, "rank", "value")).collect()
            for r in picked:
                found[tuple(r[k] for k in keys) + (r["rank"],)] = r["value"]
        out_rows = []
        for key, p, n, lo_rank, hi_rank, frac in wanted:
            v_lo = found[key + (lo_rank,)]
            v_hi = found[key + (hi_rank,)]
            value = v_lo + frac * (v_hi - v_lo) if frac > 0 else v_lo
            out_rows.append(tuple(key) + (float(p), int(n), float(value)))
        out_schema = T.StructType(key_fields + [T.StructField("prob", T.DoubleType()),
                                                T.StructField("n", T.LongType()),
                                                T.StructField("value", T.DoubleType())])
        return spark.createDataFrame(out_rows, out_schema)
    finally:
        values.unpersist()


def table_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles of whole columns in at most three narrow scans, however wide their values spread.

    A sketch puts a narrow bracket around each wanted rank, a count checks
    that the rank lies in it, and only the values inside brackets are ranked.
    """
    spark = df.sparkSession
    doubles = [F.col(c).cast("double") for c in columns]
    values = df.select(*[F.when(~F.isnan(v), v).alias(f"v{i}") for i, v in enumerate(doubles)])
    around = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-2 / accuracy, 2 / accuracy)]
    heads = values.agg(*[F.struct(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
                                  F.percentile_approx(v, around, accuracy).alias("around")).alias(v)
                         for v in values.columns]).first()
    targets = []
    for name, v in zip(columns, values.columns):
        for i, p in enumerate(probs if heads[v]["n"] else ()):
            pos = p * (heads[v]["n"] - 1)
            first = math.floor(pos) + 1
            targets.append({"column": name, "v": v, "prob": p, "frac": pos - math.floor(pos), "first": first,
                            "last": first + (pos > math.floor(pos)), "lo": heads[v]["around"][2 * i],
                            "hi": heads[v]["around"][2 * i + 1]})
    counts = values.agg(F.lit(0), *[F.count_if(c) for t in targets
                                    for c in (F.col(t["v"]) < t["lo"], F.col(t["v"]) <= t["hi"])]).first()
    for i, t in enumerate(targets):
        t["below"] = counts[2 * i + 1]
        if t["below"] >= t["first"]:
            t["lo"], t["below"] = heads[t["v"]]["lo"], 0
        if counts[2 * i + 2] < t["last"]:
            t["hi"] = heads[t["v"]]["hi"]
    found = {}
    wide = [i for i, t in enumerate(targets) if t["lo"] < t["hi"]]
    if wide:
        inside = {i: F.col(targets[i]["v"]).between(targets[i]["lo"], targets[i]["hi"]) for i in wide}
        pairs = F.array(*[F.struct(F.lit(i).alias("target"), F.when(c, F.col(targets[i]["v"])).alias("value"))
                          for i, c in inside.items()])
        counted = (values.where(reduce(or_, inside.values())).select(F.explode(pairs).alias("kv")).select("kv.*")
                   .where(F.col("value").isNotNull()).groupBy("target", "value").agg(F.count("*").alias("cnt")))
        upto = F.sum("cnt").over(Window.partitionBy("target").orderBy("value"))
        ranked = counted.withColumn("upto", upto)
        wanted = reduce(or_, [(F.col("target") == i) & (F.col("upto") >= targets[i]["first"] - targets[i]["below"])
                              & (F.col("upto") - F.col("cnt") < targets[i]["last"] - targets[i]["below"]) for i in wide])
        for r in ranked.where(wanted).collect():
            found.setdefault(r["target"], []).append(r["value"])
    rows = []
    for i, t in enumerate(targets):
        ends = found.get(i, [t["lo"]])
        low, high = min(ends), max(ends)
        rows.append((t["column"], float(t["prob"]), int(heads[t["v"]]["n"]),
                     float(low + t["frac"] * (high - low) if high > low else low)))
    return spark.createDataFrame(rows, "column_name string, prob double, n bigint, value double")


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], by: list[str] | None = None,
                    **kwargs) -> DataFrame:
    """Exact quantiles of numeric columns, optionally per group.

    Returns (by..., column_name, prob, n, value), one row per group, column and
    probability that has at least one non-null value.
    """
    if not by and not kwargs:
        return table_quantiles(df, columns, probs)
    return quantiles_of_long(long_values(df, columns, by), probs, by=by, **kwargs)


def quantile_map(df: DataFrame, columns: list[str], probs: list[float]) -> dict[tuple[str, float], float]:
    """Whole-table quantiles as a small {(column, prob): value} dict; columns without values are absent."""
    rows = exact_quantiles(df, columns, probs).collect()
    return {(r["column_name"], round(r["prob"], 12)): r["value"] for r in rows}


def pivot_quantiles(q: DataFrame, keys: list[str], names: dict[float, str]) -> DataFrame:
    """Turn (keys..., prob, value) rows into one column per probability."""
    aggs: list[Column] = [F.max(F.when(F.abs(F.col("prob") - F.lit(p)) < 1e-12, F.col("value"))).alias(name)
                          for p, name in names.items()]
    return q.groupBy(*keys).agg(*aggs)
