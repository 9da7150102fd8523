"""Drift of many groups (hours, months) against one fixed reference, without copying the reference.

Comparing each group with the whole reference by joining value counts would
repeat every distinct reference value once per group.  Instead the
reference's empirical distribution F and its running integral
G(x) = integral of F up to x are tabulated once per column, and each group's
few current points look up F and G with an as-of fill in value order; the
Wasserstein area and the KS gap follow in closed form per interval between
current points.  Only columns with a handful of levels (z, chi-square,
Jensen-Shannon tests) pair their few levels with every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch import config
from pricewatch.functions.stats import ks_p_value_udf
from pricewatch.operators import drift as D
from pricewatch.operators.ranks import prefix_sums
from pricewatch.sources.storage import cut_lineage


def reference_table(ref_counts: DataFrame) -> DataFrame:
    """Per column and distinct reference value: F at the value, F just before it, and G at the value."""
    tot = ref_counts.groupBy("column_name").agg(F.sum("n_ref").alias("_n"),
                                                F.sum(F.col("n_ref") * F.col("value")).alias("_s1"),
                                                F.sum(F.col("n_ref") * F.col("value") * F.col("value")).alias("_s2"))
    cum = prefix_sums(ref_counts, ["column_name"], "value", ["n_ref"]).join(tot, "column_name")
    f = F.col("cum_n_ref") / F.col("_n")
    step = cum.select("column_name", "value", "n_ref", "_n", "_s1", "_s2", f.alias("_fr"),
                      ((F.col("cum_n_ref") - F.col("n_ref")) / F.col("_n")).alias("_fbr"),
                      F.coalesce(f * (F.col("next_value") - F.col("value")), F.lit(0.0)).alias("area"))
    g = prefix_sums(step, ["column_name"], "value", ["area"])
    return g.select("column_name", "value", "_fr", "_fbr", (F.col("cum_area") - F.col("area")).alias("_gr"),
                    "_n", "_s1", "_s2")


def _asof(queries: DataFrame, table: DataFrame, keys: list[str], order: str, carry: list[str],
          descending: bool = False, buckets: int = 32) -> DataFrame:
    """For each query row, the ``carry`` columns of the last table row at or before it in ``order``.

    Table rows sort before query rows at equal order values.  Rows are cut
    into value buckets per key; a bucket without an earlier table row takes
    the last table row of the buckets before it.
    """
    sign = -1.0 if descending else 1.0
    o = F.lit(sign) * F.col(order)
    t = table.select(*keys, o.alias("_o"), F.lit(0).alias("_kind"), *[F.col(c).alias(f"_t_{c}") for c in carry])
    q = queries.select("*", o.alias("_o"), F.lit(1).alias("_kind"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = t.groupBy(*keys).agg(F.percentile_approx("_o", probs, 200).alias("_bounds"))
    both = q.unionByName(t, allowMissingColumns=True).join(bounds, keys, "left")
    both = both.withColumn("_b", F.coalesce(F.size(F.filter("_bounds", lambda x: x < F.col("_o"))), F.lit(0)))
    w = Window.partitionBy(*keys, "_b").orderBy("_o", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.select("*", *[F.last(F.col(f"_t_{c}"), ignorenulls=True).over(w).alias(f"_l_{c}") for c in carry],
                         F.last(F.when(F.col("_kind") == 0, F.lit(True)), ignorenulls=True).over(w).alias("_hit"))
    last_in_bucket = (t.join(bounds, keys, "left")
                      .withColumn("_b", F.coalesce(F.size(F.filter("_bounds", lambda x: x < F.col("_o"))), F.lit(0)))
                      .groupBy(*keys, "_b").agg(F.max(F.struct("_o", *[f"_t_{c}" for c in carry])).alias("_m")))
    # Every bucket, with or without table rows, carries the last table row of the buckets before it.
    grid = bounds.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(buckets))).alias("_b"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = grid.join(last_in_bucket, keys + ["_b"], "left").select(
        *keys, "_b", F.last("_m", ignorenulls=True).over(wb).alias("_prev"))
    out = filled.where(F.col("_kind") == 1).join(carried, keys + ["_b"], "left")
    use_prev = F.col("_hit").isNull()
    return out.select(*queries.columns, *[F.when(use_prev, F.col(f"_prev._t_{c}")).otherwise(F.col(f"_l_{c}"))
                                          .alias(c) for c in carry])


def ecdf_tests(ref_counts: DataFrame, cur_counts: DataFrame, by: list[str],
               alpha: float = config.P_VALUE_THRESHOLD, threshold: float = config.DISTANCE_THRESHOLD,
               min_std: float = 0.001) -> DataFrame:
    """KS statistic and p-value, and the normed Wasserstein distance, per group and column."""
    keys = by + ["column_name"]
    # Both tables are read several times below; stored, they are not planned and computed anew each time.
    ref = cut_lineage(reference_table(ref_counts))
    tot_cur = cur_counts.groupBy(*keys).agg(F.sum("n_cur").alias("_m"))
    cur = prefix_sums(cur_counts, keys, "value", ["n_cur"]).join(tot_cur, keys)
    cur = cur.select(*keys, "value", "next_value", (F.col("cum_n_cur") / F.col("_m")).alias("_c"),
                     ((F.col("cum_n_cur") - F.col("n_cur")) / F.col("_m")).alias("_cb"), "_m")
    looked = _asof(cur, ref.select("column_name", "value", F.col("value").alias("_rv"), "_fr", "_fbr", "_gr"),
                   ["column_name"], "value", ["_rv", "_fr", "_fbr", "_gr"])
    at_x = cut_lineage(looked.select(
        *keys, "value", "next_value", "_c", "_cb", "_m",
        F.coalesce(F.col("_fr"), F.lit(0.0)).alias("_fx"),
        F.when(F.col("_rv") == F.col("value"), F.col("_fbr")).otherwise(F.coalesce(F.col("_fr"), F.lit(0.0)))
        .alias("_fxb"),
        F.when(F.col("_rv").isNull(), F.lit(0.0)).otherwise(F.col("_gr") + F.col("_fr") * (F.col("value") - F.col("_rv")))
        .alias("_gx")))
    # The level lookup: the smallest reference value whose F reaches the current level c.
    levels = _asof(at_x.select(*keys, "value", F.col("_c").alias("_lvl")),
                   ref.select("column_name", F.col("_fr").alias("_lvl"), F.col("value").alias("_q"), F.col("_gr").alias("_gq")),
                   ["column_name"], "_lvl", ["_q", "_gq"], descending=True)
    nxt = at_x.select(*keys, F.col("value").alias("next_value"), F.col("_gx").alias("_gb"),
                      F.col("_fxb").alias("_fbb"))
    ends = ref.groupBy("column_name").agg(F.max("value").alias("_rmax"), F.max(F.struct("value", "_gr")).alias("_last"),
                                          F.first("_n").alias("_n"), F.first("_s1").alias("_s1"),
                                          F.first("_s2").alias("_s2"))
    full = (at_x.join(levels, keys + ["value"], "left").join(nxt, keys + ["next_value"], "left")
            .join(ends, "column_name"))
    a, b, c = F.col("value"), F.col("next_value"), F.col("_c")
    ga, gb, q, gq = F.col("_gx"), F.col("_gb"), F.col("_q"), F.col("_gq")
    g_max = F.col("_last._gr")
    lo_part = F.when(a < q, c * (F.least(b, q) - a) - (F.when(b <= q, gb).otherwise(gq) - ga)).otherwise(F.lit(0.0))
    middle = (gb - ga) - c * (b - a) + F.lit(2.0) * lo_part
    tail = F.when(a < F.col("_rmax"), (F.col("_rmax") - a) - (g_max - ga)).otherwise(F.lit(0.0))
    piece = F.when(b.isNull(), tail).otherwise(middle)
    first_piece = F.when(F.col("_cb") == 0, ga).otherwise(F.lit(0.0))
    gap = F.greatest(F.abs(F.col("_fx") - c), F.abs(F.col("_fxb") - F.col("_cb")))
    per = full.groupBy(*keys).agg(
        F.sum(piece + first_piece).alias("distance"), F.max(gap).alias("statistic"),
        F.first("_m").alias("n_current"), F.first("_n").alias("n_reference"),
        F.first("_s1").alias("_s1"), F.first("_s2").alias("_s2"))
    var = F.greatest(F.col("_s2") / F.col("n_reference") - F.pow(F.col("_s1") / F.col("n_reference"), 2), F.lit(0.0))
    score = F.col("distance") / F.greatest(F.sqrt(var), F.lit(min_std))
    p = ks_p_value_udf(F.col("statistic"), F.col("n_reference"), F.col("n_current"))
    return per.select(*keys, F.col("n_reference").cast("long"), F.col("n_current").cast("long"), "statistic",
                      p.alias("p_value"), "distance", score.alias("score"))


def reference_counts(reference: DataFrame, columns: list[str]) -> DataFrame:
    """Stored value counts of a reference, which any number of comparisons can share."""
    return cut_lineage(D.long_counts(reference, columns).withColumnRenamed("n", "n_ref"))


def grouped_column_drift(reference: DataFrame, current: DataFrame, columns: list[str], by: list[str],
                         few_levels: int = 5, ref_counts: DataFrame | None = None) -> DataFrame:
    """column_drift of every group of ``current`` against the whole ``reference``."""
    keys = by + ["column_name"]
    ref_counts = ref_counts or reference_counts(reference, columns)
    cur_counts = D.long_counts(current, columns, by).withColumnRenamed("n", "n_cur").persist()
    ref_info = ref_counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_kref"), F.sum("n_ref").alias("_nref"))
    unseen = (cur_counts.join(ref_counts.select("column_name", "value"), ["column_name", "value"], "left_anti")
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("_new")))
    info = (cur_counts.select(*keys).distinct().join(ref_info, "column_name", "left").join(unseen, keys, "left")
            .select(*keys, (F.coalesce("_kref", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("long").alias("n_distinct"),
                    F.coalesce("_nref", F.lit(0)).alias("_nref")))
    info = info.withColumn("method", D.choose_method(F.col("_nref"), F.col("n_distinct"))).persist()
    few_cols = [r[0] for r in info.where(F.col("n_distinct") <= few_levels).select("column_name").distinct().collect()]
    parts = []
    if few_cols:
        groups = [tuple(r) for r in info.select(*by).distinct().collect()]
        few_values = F.col("column_name").isin(few_cols)
        counts = D.pair_counts(ref_counts.where(few_values), cur_counts.where(few_values), by, groups)
        # A group with values unseen in the reference can have more levels; it is looked up below.
        own = info.where(F.col("n_distinct") <= few_levels).select(*keys)
        few = D.column_drift(counts.join(own, keys, "left_semi"), by=by).select(*keys, "score", "drifted")
        parts.append(few)
    many = info.where(F.col("n_distinct") > few_levels).select(*keys, "method")
    many_cols = [r[0] for r in many.select("column_name").distinct().collect()]
    if many_cols:
        ec = ecdf_tests(ref_counts.where(F.col("column_name").isin(many_cols)),
                        cur_counts.where(F.col("column_name").isin(many_cols)), by)
        scored = ec.join(many, keys).select(
            *keys, F.when(F.col("method") == "ks", F.col("p_value")).otherwise(F.col("score")).alias("score"),
            F.when(F.col("method") == "ks", F.col("p_value") < config.P_VALUE_THRESHOLD)
            .otherwise(F.col("score") >= config.DISTANCE_THRESHOLD).alias("drifted"))
        parts.append(scored)
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return info.join(out, keys, "left").select(*keys, "n_distinct", "method", "score",
                                              F.coalesce("drifted", F.lit(False)).alias("drifted"))


def drift_by_group(reference: DataFrame, current: DataFrame, columns: list[str], by: list[str],
                   pair_limit: int = 5_000_000, ref_counts: DataFrame | None = None) -> DataFrame:
    """column_drift per group, choosing the plan by the size of the pairing it would need.

    When groups x distinct reference values stays under ``pair_limit`` the
    value counts of both sides are simply joined per group; above it the
    reference is tabulated once and looked up, so the work grows with the
    reference plus the current rows instead of with their product.  Callers
    that compare with one reference again and again pass its ``ref_counts``.
    """
    ref_counts = ref_counts or reference_counts(reference, columns)
    groups = [tuple(r) for r in current.select(*by).distinct().collect()]
    if len(groups) * ref_counts.count() <= pair_limit:
        cur_counts = D.long_counts(current, columns, by).withColumnRenamed("n", "n_cur")
        return D.column_drift(D.pair_counts(ref_counts, cur_counts, by, groups), by=by)
    return grouped_column_drift(reference, current, columns, by, ref_counts=ref_counts)
