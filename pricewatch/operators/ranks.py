"""Global row numbers without a single-partition window.

Rows are range-partitioned on the sort key (sampled boundaries keep the
partitions balanced), numbered in the sorted partitions, and shifted by the
row counts of the partitions before them.  Only one count per partition
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.sources.storage import cut_lineage


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based position over the whole DataFrame in the given order (ascending, nulls first).

    The rows are shuffled once and stored in order, so a lost executor cannot renumber them.
    """
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    # The id of a row is its partition's number times 2^33 plus its place in the partition.
    placed = cut_lineage(ranged.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33).cast("int")
    counts = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    before = [0]
    for i in range(max(counts, default=0)):
        before.append(before[-1] + counts.get(i, 0))
    offset = F.element_at(F.array(*[F.lit(n).cast("long") for n in before]), part + 1)
    return placed.withColumn(name, offset + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_place")


def prefix_sums(df: DataFrame, keys: list[str], order_col: str, sum_cols: list[str], buckets: int = 32,
                broadcast_limit: int = 200_000) -> DataFrame:
    """Running sums of ``sum_cols`` in ascending ``order_col`` within each key, plus the next value.

    Rows are spread over ``buckets`` value ranges per key (approximate
    quantiles of the key's values), bucket totals become offsets through a
    window over the small bucket table, and the running sums are finished by a
    window inside each (key, bucket).  No task holds a whole key.  Adds
    ``cum_<col>`` for each summed column and ``next_value`` (null for the last).
    """
    probs = [i / buckets for i in range(1, buckets)]
    # Boundaries only balance the buckets, so a coarse sketch is enough.
    bounds = df.groupBy(*keys).agg(F.percentile_approx(order_col, probs, 200).alias("_bounds"))
    n_keys = bounds.count()
    hinted = F.broadcast(bounds) if n_keys <= broadcast_limit else bounds
    order = F.col(order_col)
    placed = df.join(hinted, keys).withColumn("_b", F.size(F.filter("_bounds", lambda x: x < order))).drop("_bounds")
    totals = placed.groupBy(*keys, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols],
                                             F.min(order_col).alias("_bmin"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                           for c in sum_cols],
                            F.lead("_bmin").over(wb).alias("_next_bucket_min"))
    hinted_off = F.broadcast(offsets) if n_keys * buckets <= broadcast_limit else offsets
    w = Window.partitionBy(*keys, "_b").orderBy(order_col)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    out = placed.join(hinted_off, keys + ["_b"])
    return out.select(*df.columns,
                      *[(F.col(f"_o_{c}") + F.sum(c).over(running)).alias(f"cum_{c}") for c in sum_cols],
                      F.coalesce(F.lead(order_col).over(w), F.col("_next_bucket_min")).alias("next_value"))
