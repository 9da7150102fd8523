"""From raw documents to training shards: filter, remove near copies and benchmark leaks, mix, shard.

Each stage takes the documents that the one before it left and writes its own;
``run`` returns the last stage's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch.llm import decontamination, mixing, quality_rules, sharding, simhash
from pricewatch.llm.common import stored, table
from pricewatch.llm.queries import SHARDS


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule of the web policy."""
    insults = quality_rules.learn_insults(docs, table(spark, sf_dir, "labels"))
    return quality_rules.rule_ledger(docs, keep_row=True, insults=insults).where(quality_rules.passes("web-1")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.mix_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder, each result stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
