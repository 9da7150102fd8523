"""Event-stream operators: daily summaries, rolling statistics, counters, histograms, rates and health.

Sliding time windows are computed by assigning each event (or each
per-minute count) to the few evaluation times whose window holds it and
aggregating per evaluation time, so no window function ever runs over a
whole series in one task.  Row-count windows use the global row numbering
kernel and merge running aggregates of fixed-size blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.operators.ranks import global_row_number


def minute_floor(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def day_grid(spark, start_day: Column, end_day: Column, source: DataFrame) -> DataFrame:
    """Every day from start to end inclusive, as a DataFrame of one column ``day``."""
    bounds = source.agg(start_day.alias("s"), end_day.alias("e"))
    return bounds.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("day"))


def minute_grid(spark, first: object, last: object, name: str = "t") -> DataFrame:
    """Whole minutes from first to last inclusive, generated in parallel by ``spark.range``."""
    if first is None or last is None:
        return spark.range(0).select(F.lit(None).cast("timestamp").alias(name))
    start = int(first.timestamp()) // 60
    stop = int(last.timestamp()) // 60
    return spark.range(start, stop + 1).select(F.timestamp_seconds(F.col("id") * 60).alias(name))


def sliding_counts(events: DataFrame, ts: str, size_minutes: int, aggs: dict[str, Column], out: str = "t") -> DataFrame:
    """Aggregates over the window [t - size, t) for every whole minute t after an event.

    Each event is assigned to the ``size_minutes`` evaluation times whose
    window holds it: t = floor_minute(ts) + 1 .. + size minutes.
    """
    offsets = F.sequence(F.lit(1), F.lit(size_minutes))
    exploded = events.select("*", F.explode(offsets).alias("_k")).withColumn(
        out, minute_floor(F.col(ts)) + F.make_interval(mins=F.col("_k")))
    return exploded.groupBy(out).agg(*[c.alias(n) for n, c in aggs.items()])


def _moments(value: Column, window: Window) -> Column:
    """Count, mean and sum of squared deviations of a value's non-null rows in a window."""
    count = F.count(value).over(window)
    return F.struct(count.alias("n"), F.coalesce(F.avg(value).over(window), F.lit(0.0)).alias("mean"),
                    F.coalesce(F.var_pop(value).over(window) * count, F.lit(0.0)).alias("squares"))


def rolling_moments(events: DataFrame, order: list[str], size: int, values: dict[str, Column], keep: list[str],
                    chunk: int = 100_000) -> DataFrame:
    """Count, mean and population deviation over each row and the ``size - 1`` rows before it in a global order.

    Positions are cut into blocks of ``size`` rows.  A window is the start of
    its row's block and the end of the block before, so a running aggregate
    from each side is enough and the work per row does not grow with ``size``.
    Blocks are dealt to tasks in chunks of about ``chunk`` rows, each with the
    last block of the chunk before.  Adds ``window_size`` and, for each value,
    ``<name>_mean`` and ``<name>_std``, null where the window has no value.
    """
    names = list(values)
    ranked = global_row_number(events.select(*keep, *[c.cast("double").alias(f"_v_{n}") for n, c in values.items()],
                                             *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]),
                               [f"_o{i}" for i in range(len(order))], name="_rn")
    blocks = max(1, -(-chunk // size))
    block = F.floor((F.col("_rn") - 1) / size).cast("long")
    home = F.floor(block / blocks).cast("long")
    last = block % blocks == blocks - 1
    spread = ranked.select("*", block.alias("_block"), home.alias("_home"),
                           F.explode(F.when(last, F.array(home, home + 1)).otherwise(F.array(home))).alias("_chunk"))
    in_block = Window.partitionBy("_chunk", "_block")
    start = in_block.orderBy("_rn").rowsBetween(Window.unboundedPreceding, 0)
    end = in_block.orderBy(F.desc("_rn")).rowsBetween(Window.unboundedPreceding, 0)
    both = spread.repartition("_chunk").select(
        *keep, "_rn", "_home", "_chunk", *[_moments(F.col(f"_v_{n}"), start).alias(f"_s_{n}") for n in names],
        *[_moments(F.col(f"_v_{n}"), end).alias(f"_e_{n}") for n in names])
    # The row size - 1 places back holds the end of its block; for a block's last row that is the block itself.
    whole = F.col("_rn") % size == 0
    back = Window.partitionBy("_chunk").orderBy("_rn")
    paired = both.select("*", *[F.when(~whole, F.lag(f"_e_{n}", size - 1).over(back)).alias(f"_b_{n}") for n in names])
    out = []
    for n in names:
        a, b = F.col(f"_s_{n}"), F.col(f"_b_{n}")
        n_b, mean_b, squares_b = (F.coalesce(b[f], F.lit(0)) for f in ("n", "mean", "squares"))
        count = F.nullif(a["n"] + n_b, F.lit(0))
        gap = mean_b - a["mean"]
        out += [(a["mean"] + gap * n_b / count).alias(f"{n}_mean"),
                F.sqrt((a["squares"] + squares_b + gap * gap * a["n"] * n_b / count) / count).alias(f"{n}_std")]
    return paired.where(F.col("_home") == F.col("_chunk")).select(
        *keep, F.least(F.col("_rn"), F.lit(size)).cast("int").alias("window_size"), *out)


def cumulative_histogram(values: DataFrame, value: Column, bounds: list[float], name: str) -> DataFrame:
    """Cumulative counts of value <= le for each bound and +Infinity, with the sum and count."""
    aggs = [F.count_if(value <= F.lit(float(b))).alias(f"c{i}") for i, b in enumerate(bounds)]
    agg = values.where(value.isNotNull()).agg(*aggs, F.count(F.lit(1)).alias("total_count"),
                                              F.sum(value).cast("double").alias("total_sum"))
    rows = [F.struct(F.lit(float(b)).alias("le"), F.col(f"c{i}").alias("cumulative")) for i, b in enumerate(bounds)]
    rows.append(F.struct(F.lit(float("inf")).alias("le"), F.col("total_count").alias("cumulative")))
    return agg.select(F.lit(name).alias("histogram"), F.explode(F.array(*rows)).alias("kv"), "total_sum",
                      "total_count").select("histogram", "kv.le", F.col("kv.cumulative").cast("long").alias("cumulative"),
                                            F.coalesce("total_sum", F.lit(0.0)).alias("total_sum"),
                                            F.col("total_count").cast("long"))


def histogram_quantile(counts: list[Column], total: Column, bounds: list[float], q: float) -> Column:
    """Quantile by linear interpolation inside the first bucket whose cumulative count reaches q * total.

    ``counts`` are the cumulative counts of the finite bounds; the first bucket
    starts at 0 and the +Infinity bucket returns the top finite bound.
    """
    rank = F.lit(q) * total
    out = F.lit(float(bounds[-1]))
    for i in range(len(bounds) - 1, -1, -1):
        lower = F.lit(0.0) if i == 0 else F.lit(float(bounds[i - 1]))
        c_prev = F.lit(0) if i == 0 else counts[i - 1]
        value = lower + (F.lit(float(bounds[i])) - lower) * (rank - c_prev) / (counts[i] - c_prev)
        out = F.when(counts[i] >= rank, value).otherwise(out)
    return F.when(total > 0, out)


def health_grade(error_rate: Column, degraded: float = 0.10, unhealthy: float = 0.25) -> Column:
    return F.when(error_rate > unhealthy, "unhealthy").when(error_rate > degraded, "degraded").otherwise("healthy")


def latest_per_series(samples: DataFrame, series: list[str], ts: str, tiebreak: str, value: str) -> DataFrame:
    """The sample with the greatest (ts, tiebreak) per series: a partial aggregation, not a sort."""
    best = samples.groupBy(*series).agg(F.max(F.struct(ts, tiebreak, value)).alias("_b"))
    return best.select(*series, F.col(f"_b.{ts}").alias(ts), F.col(f"_b.{value}").alias(value))
