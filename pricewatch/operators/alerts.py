"""Sustained-condition alerts: episodes of consecutive true evaluations, firing after a hold time.

Runs are found with gaps-and-islands on day chunks: a run is identified by
the number of false evaluations before it in its series, counted inside each
(series, day) and offset by the counts of the earlier days, so a long series
never sits in one task.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The grouped walk travels to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mark_runs(df: DataFrame, keys: list[str], ts: str, cond: Column, tiebreak: str | None = None) -> DataFrame:
    """Every row with whether cond ``_holds`` and ``run_id``, the earlier rows of its series where it does not.

    Equal ids mark one maximal run together with the row that ends it.
    """
    order = [ts] + ([tiebreak] if tiebreak else [])
    base = df.withColumn("_holds", F.coalesce(cond, F.lit(False))).withColumn("_d", F.to_date(ts))
    falses = base.groupBy(*keys, "_d").agg(F.count_if(~F.col("_holds")).alias("_f"))
    wd = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    offsets = falses.select(*keys, "_d", F.coalesce(F.sum("_f").over(wd), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_d").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = base.withColumn("_cum", F.coalesce(F.sum(F.when(~F.col("_holds"), 1).otherwise(0)).over(w), F.lit(0)))
    return (counted.join(offsets, keys + ["_d"], "left").withColumn("run_id", F.col("_off") + F.col("_cum"))
            .drop("_d", "_cum", "_off"))


def episodes(df: DataFrame, keys: list[str], ts: str, cond: Column, hold_seconds,
             tiebreak: str | None = None) -> DataFrame:
    """Firing episodes: (keys..., started_at, fired_at, ended_at) of runs that held long enough.

    ``hold_seconds`` is a number or a column, so rules with different hold
    times can share one pass when the rule is one of the keys.
    """
    hold = hold_seconds if isinstance(hold_seconds, Column) else F.lit(float(hold_seconds))
    # One struct names a series: structs with null fields are equal to each other, null columns are not.
    series = df.withColumns({"_hold": hold, "_series": F.struct(*keys)})
    return _firing(mark_runs(series, ["_series"], ts, cond, tiebreak).where("_holds"), ts)


def _firing(runs: DataFrame, ts: str) -> DataFrame:
    """The runs (_series, run_id, _hold and the times at which a condition holds) that last for their hold."""
    spans = runs.groupBy("_series", "run_id").agg(F.min(ts).alias("started_at"), F.max(ts).alias("ended_at"))
    held = runs.join(spans, ["_series", "run_id"]).where(
        F.col(ts).cast("double") - F.col("started_at").cast("double") >= F.col("_hold"))
    fired = held.groupBy("_series", "run_id").agg(F.min(ts).alias("fired_at"))
    return spans.join(fired, ["_series", "run_id"]).select("_series.*", "started_at", "fired_at", "ended_at")


def day_marks(df: DataFrame, keys: list[str], ts: str, cond: Column, hold_seconds: Column, tiebreak: str | None = None) -> DataFrame:
    """What episodes need of each day: (day, _series, _hold, at, n_false).

    There is a row for each time ``at`` which a condition holds, with the number of
    times before it on that day where it does not, and one without ``at`` for the
    day's number of such times.  Days can be marked apart, and ``marked_episodes`` joins them.
    """
    false = F.when(F.coalesce(cond, F.lit(False)), 0).otherwise(1).cast("long")
    series = df.select(F.to_date(ts).alias("day"), F.struct(*keys).alias("_series"), hold_seconds.cast("double").alias("_hold"),
                       F.col(ts).alias("at"), false.alias("_false"), *([tiebreak] if tiebreak else []))
    w = Window.partitionBy("_series", "day").orderBy("at", *([tiebreak] if tiebreak else [])).rowsBetween(Window.unboundedPreceding, -1)
    holding = series.withColumn("n_false", F.coalesce(F.sum("_false").over(w), F.lit(0).cast("long"))).where("_false = 0")
    totals = series.groupBy("day", "_series", "_hold").agg(F.lit(None).cast("timestamp").alias("at"), F.sum("_false").alias("n_false"))
    return holding.select(*totals.columns).unionByName(totals)


def marked_episodes(marks: DataFrame) -> DataFrame:
    """Firing episodes, as ``episodes`` gives them, from the marks of all days."""
    w = Window.partitionBy("_series").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = marks.where("at is null").select("_series", "day", F.coalesce(F.sum("n_false").over(w), F.lit(0).cast("long")).alias("_earlier"))
    runs = marks.where("at is not null").join(earlier, ["_series", "day"])
    return _firing(runs.withColumn("run_id", F.col("_earlier") + F.col("n_false")), "at")


def standing_episodes(df: DataFrame, keys: list[str], ts: str, cond: Column, hold_seconds: Column,
                      tiebreak: str | None = None) -> DataFrame:
    """Firing episodes (keys..., started_at, fired_at, ended_at) of values that stand until the series' next row.

    An episode ends with the row after its run, and has no end while there is
    none.  It fires once it has lasted ``hold_seconds``.
    """
    series = df.withColumns({"_hold": hold_seconds, "_series": F.struct(*keys)})
    holds, at = F.col("_holds"), F.col(ts)
    runs = mark_runs(series, ["_series"], ts, cond, tiebreak).groupBy("_series", "run_id").agg(
        F.min(F.when(holds, at)).alias("started_at"), F.max(F.when(holds, at)).alias("last_at"),
        F.max(F.when(~holds, at)).alias("ended_at"), F.first("_hold").alias("_hold"))
    fired = runs.withColumn("fired_at", F.col("started_at") + F.make_dt_interval(secs=F.col("_hold")))
    return fired.where(F.coalesce("ended_at", "last_at") >= F.col("fired_at")).select(
        "_series.*", "started_at", "fired_at", "ended_at")


NOTIFY_SCHEMA = "rule string, severity string, notified_at timestamp, firing_instances array<string>"


def _notify(pdf: pd.DataFrame, repeat: pd.Timedelta) -> pd.DataFrame:
    """Notification times of one alert group walking its firing periods forward in time."""
    pdf = pdf.sort_values(["fired_at", "ended_at"])
    periods = []
    for s, e in zip(pdf["fired_at"], pdf["ended_at"]):
        if periods and s <= periods[-1][1]:
            periods[-1][1] = max(periods[-1][1], e)
        else:
            periods.append([s, e])
    out, last = [], None
    for s, e in periods:
        t = s if last is None or s - last >= repeat else last + repeat
        while t <= e:
            active = pdf[(pdf["fired_at"] <= t) & (pdf["ended_at"] >= t)]["instance"]
            out.append((pdf["rule"].iloc[0], pdf["severity"].iloc[0], t, sorted(set(active.dropna()))))
            last = t
            t = last + repeat
    return pd.DataFrame(out, columns=["rule", "severity", "notified_at", "firing_instances"])


def group_notifications(fired: DataFrame, repeat_hours: int = 12) -> DataFrame:
    """At most one notification per (rule, severity) every ``repeat_hours`` while the group fires.

    Each group's input is its list of fired episodes, an aggregate far smaller
    than the samples; the walk over them is sequential, so it runs per group.
    """
    repeat = pd.Timedelta(hours=repeat_hours)
    cols = fired.select("rule", "severity", "instance", "fired_at", "ended_at")
    return cols.groupBy("rule", "severity").applyInPandas(lambda pdf: _notify(pdf, repeat), NOTIFY_SCHEMA)
