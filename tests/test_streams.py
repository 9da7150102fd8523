"""Streams over landed files: several micro-batches, a restart, and equality with the batch job."""

import os

from pricewatch.plans import scoring
from pricewatch.sources.tables import read_table
from pricewatch.streaming import scoring as SS


def land(spark, data_dir, table, order, folder, parts=4):
    """Write the table as time-ordered files whose modification times follow that order."""
    df = read_table(spark, data_dir, table)
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.mode("overwrite").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    base = 1_700_000_000
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (base + 60 * i, base + 60 * i))


def same_rows(a, b):
    ra = sorted(map(lambda r: tuple(str(x) for x in r), a.collect()))
    rb = sorted(map(lambda r: tuple(str(x) for x in r), b.select(*a.columns).collect()))
    return ra == rb


def rounded(df):
    """Sorted rows with numbers to nine digits, as sums depend on the order of rows."""
    return sorted(tuple(f"{x:.9g}" if isinstance(x, float) else str(x) for x in r) for r in df.collect())


def test_scoring_stream_survives_restart_and_equals_batch(spark, small_dir, tmp_path):
    src = str(tmp_path / "in")
    land(spark, small_dir, "score_requests", "received_at", src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    scorer = scoring.reference_scorer(spark, small_dir)
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    # First run sees only half of the files, as if the job stopped midway.
    half = str(tmp_path / "half")
    os.makedirs(half)
    for f in files[: len(files) // 2]:
        os.link(os.path.join(src, f), os.path.join(half, f))
    SS.start_scoring_stream(spark, half, log, ck, scorer).awaitTermination()
    for f in files[len(files) // 2:]:
        os.link(os.path.join(src, f), os.path.join(half, f))
    SS.start_scoring_stream(spark, half, log, ck, scorer).awaitTermination()
    streamed = SS.read_prediction_log(spark, log).drop("received_at")
    batch = scoring.score_batch(scoring.requests(spark, small_dir), scorer)
    assert streamed.count() == batch.count()
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0
