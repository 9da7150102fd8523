"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm import (decontamination, language_model, license_scan, link_graph, mixing,
                            personal_data, quality_rules, relative_parse, sharding, simhash, suffix_array)
from pricewatch.llm.common import stored, table

SHARDS = 24


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and whether the web policy keeps it."""
    docs = table(spark, data_dir, "documents")
    ledger = quality_rules.rule_ledger(docs, insults=quality_rules.learn_insults(docs, table(spark, data_dir, "labels")))
    return ledger.withColumns({"base_failed": ~quality_rules.passes("base-1"), "kept": quality_rules.passes("web-1")})


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document that near-duplicate links reach."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a passage of a benchmark item, with the item and how much of it agrees."""
    leaks = decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mixture of all sources takes."""
    docs = table(spark, data_dir, "documents")
    parts = mixing.measured(docs, F.array("source"))
    small = stored(parts.select("doc_id", "source", "pattern", "size", "order"), "mixture")
    mixture = mixing.plan_mixture(small)
    sources = spark.createDataFrame([(s, n, mixture.target[s]) for s, n in mixture.source_size.items()],
                                    "name string, source_size long, target double")
    taken = mixing.apply_mixture(small, mixture)
    return (taken.join(sources, taken["source"].eqNullSafe(sources["name"]))
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def shard_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes; equal texts share a shard."""
    docs = table(spark, data_dir, "documents")
    text = F.col("text")
    small = stored(docs.select(
        "doc_id", sharding.text_key(text).alias("key"), sharding.text_bytes(text).alias("size"), *sharding.DIMENSIONS,
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32")), "shards")
    placed = stored(small.join(sharding.shard_texts(small, SHARDS), "key"), "shards")
    return sharding.number_rows(placed.select("doc_id", "size", "text_crc32", "shard")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license labels and the places of the base phrases."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents")).drop("detections")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed, by address rules or the trust of its host."""
    return link_graph.judge_pages(table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")


def drop_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document earlier ones hold in passages of 50 words, and a digest of the others."""
    parsed = relative_parse.drop_copied_passages(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return parsed.select(F.col("id").alias("doc_id"), "n_words", removed.alias("n_removed"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of 50 or more words that each document shares with others."""
    return suffix_array.repeated_passages(table(spark, data_dir, "documents")).withColumnsRenamed(
        {"id": "doc_id", "other_id": "other_doc_id"})


def judge_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether its language's threshold keeps it."""
    trusted = table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("id"))
    return language_model.judge_documents(table(spark, data_dir, "documents"), trusted).withColumnRenamed("id", "doc_id")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds mail and IP addresses, card and phone numbers, and numbers that stand in their place."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    counts = [personal_data.count_kind("known", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.written("known").cast("binary"), 256).alias("base_sha256"),
                        personal_data.written("spans").alias("spans"))
