"""Structured Streaming forms of the scoring, drift, outcome and telemetry jobs.

Every stream reads a folder of Parquet files with a declared schema, keeps
its progress in a checkpoint folder and writes idempotently: either through
Spark's exactly-once file sink or through ``foreachBatch`` writes keyed by
the batch id, so a restart after a stop neither loses nor repeats rows.
"""
