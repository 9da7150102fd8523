"""Source mixtures and shards on rows made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from pricewatch.llm import mixing, sharding


def test_targets_share_out_everything_within_three_times_the_source():
    found = mixing.targets({"b": 100, "a": 10, None: 1000, "c": 0})
    assert found["a"] == 30 and found["c"] == 0
    assert sum(found.values()) == pytest.approx(1110) and found["b"] <= 300 and found[None] <= 3000


def test_overlapping_sources_fill_their_quotas_with_the_fewest_repeats():
    flow = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 150, "b": 60})
    assert sum(flow.values()) == 210 and max(flow[("a",)], flow[("a", "b")]) == 100 and flow[("b",)] == 10
    assert mixing.route({("a",): 10}, {"a": 100}) == {("a",): 30}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    rows = [(i, " ".join([f"word{i}"] * rng.randrange(1, 60)), rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]),
             rng.randrange(1000)) for i in range(2000)]
    rows += [(None, "w " * 20, "en", "a", 1), (5000, None, "en", "b", None), (5001, "", None, "c", 0), (5002, "w " * 3000, "en", "a", 2)]
    rows += [(6000 + i, "copy " * 40, "en", "b", 200) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_each_source_comes_near_its_target(corpus):
    parts = mixing.measured(corpus, F.array("source")).cache()
    mixture = mixing.plan_mixture(parts)
    taken = {r.source: r for r in mixing.apply_mixture(parts, mixture).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("n"), F.max("copies").alias("most")).collect()}
    for source, target in mixture.target.items():
        assert taken[source].n == pytest.approx(target, abs=3000 if source == "a" else 60) and taken[source].most <= 3
    assert mixing.plan_mixture(parts) == mixture
    mixed = mixing.mix_documents(corpus.withColumn("pattern", F.lit(1)))
    assert mixed.count() == mixing.apply_mixture(parts, mixture).agg(F.sum("copies")).first()[0]
    assert mixing.mix_documents(corpus.where("false")).count() == 0


def test_shards_have_near_equal_bytes_and_keep_equal_texts_together(corpus):
    placed = sharding.shard_documents(corpus.withColumn("shard", F.lit("old")), 6).cache()
    assert placed.count() == corpus.count()
    sizes = [r[1] for r in placed.groupBy("shard").agg(F.sum(sharding.text_bytes(F.col("text")))).collect()]
    assert len(sizes) == 6 and max(sizes) < 1.05 * sum(sizes) / 6
    assert placed.groupBy(F.coalesce("text", F.lit(""))).agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    slots = sharding.number_rows(placed, 100).groupBy("shard").agg(F.min("slot"), F.max("slot") + 1 - F.count("*"), F.countDistinct("slot") - F.count("*"))
    assert {tuple(r)[1:] for r in slots.collect()} == {(0, 0, 0)}
    assert sharding.shard_documents(corpus.where("false"), 6).count() == 0


def test_a_text_larger_than_a_shard_gets_its_own(spark):
    rows = [(0, "x" * 50_000, "en", "a", 1)] + [(i, f"{i} " + "y" * 90, "en", "a", i) for i in range(1, 501)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    placed = sharding.shard_documents(docs, 4).groupBy("shard").agg(F.count("*").alias("n")).collect()
    assert sorted(r.n for r in placed)[0] == 1 and max(r.n for r in placed) < 175
