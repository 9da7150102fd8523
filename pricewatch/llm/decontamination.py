"""Find benchmark passages in documents, tolerant of substituted words, with spaced seeds.

A seed is a mask over consecutive words: positions marked 0 may differ.  The
masked hashes of every document position are matched with those of the
benchmark items; around each hit the aligned words are compared in every
overlap that covers the seed, and enough equal ones make a leak.  The benchmark side is broadcast in blocks of bounded
size, so documents are never shuffled and a larger benchmark only adds passes.

Words are runs of letters and digits in lower case.  A null text has none.
Items of fewer than six words leave no seed and are not searched: documents say
such phrases by chance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import row_key, stored

#: Masks of six compared words; together they hit most passages with every fifth word replaced.
MASKS = ["111111", "11101011", "110110011"]
SHORTEST = min(map(len, MASKS))
#: Words of an overlap, and the share of them that must be equal.
OVERLAP_WORDS = 13
MIN_EQUAL = 0.8
#: How far before a seed an overlap that covers it can start.
LEAD = OVERLAP_WORDS - SHORTEST
#: Seeds in one broadcast; a seed takes about 300 bytes.
SEEDS_AT_ONCE = 100_000


def _tokens(text: Column) -> Column:
    """The hashes of a text's words; what a text starts or ends with beside words gives one of an empty word."""
    return F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))


def _seeds(words: str, at: Column) -> Column:
    """The masked hashes of the words that start at a position, null where a mask does not fit; masks never match each other."""
    # A function with a lambda here would break the generated code, and the rows of all positions would gather before it.
    return F.array(*[
        F.when(at + len(mask) <= F.size(words), F.xxhash64(F.lit(m), *[F.get(words, at + i) for i, bit in enumerate(mask) if bit == "1"]))
        for m, mask in enumerate(MASKS)])


def _positions() -> Column:
    """Every position of ``words`` at which a mask fits; the first one of shorter texts, which gives no seed."""
    return F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - SHORTEST))).alias("at")


def benchmark_items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, words) of the items that are long enough to be searched."""
    words = F.array_remove(_tokens(F.col(text_col)), F.xxhash64(F.lit("")))
    return benchmark.select(F.col(id_col).alias("item_id"), words.alias("words")).where(F.size("words") >= SHORTEST)


def benchmark_seeds(items: DataFrame) -> DataFrame:
    """(item_id, seed, lead, around): each seed with the hashes of the words around it, ``lead`` of them before it.

    Items of equal words give seeds once, under their smallest id.  Places of a
    seed with the same words around them compare alike, so they count once, too.
    """
    placed = items.groupBy("words").agg(F.min("item_id").alias("item_id")).select("item_id", "words", _positions())
    first = F.greatest(F.lit(0), F.col("at") - LEAD)
    seeds = placed.select("item_id", F.explode(_seeds("words", F.col("at"))).alias("seed"), (F.col("at") - first).alias("lead"),
                          F.slice("words", first + 1, F.col("at") - first + OVERLAP_WORDS).alias("around"))
    return seeds.where(F.col("seed").isNotNull()).distinct()


def _best_overlap(around: Column, passage: Column, missing: Column) -> Column:
    """(similarity, back): the largest share of equal words in an overlap, and minus the place of the first such one.

    ``passage`` lacks the first ``missing`` words, which lie before the document.
    """
    width = F.least(F.lit(OVERLAP_WORDS), F.size(around))
    equal = F.transform(around, lambda h, i: F.when(h == F.get(passage, i - missing), 1).otherwise(0))
    return F.array_max(F.transform(F.sequence(F.lit(0), F.size(around) - width), lambda at: F.struct(
        (F.aggregate(F.slice(equal, at + 1, width), F.lit(0), lambda n, e: n + e) / width).alias("similarity"),
        (-at).alias("back"))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", seeds_at_once: int = SEEDS_AT_ONCE) -> DataFrame:
    """(id, item_id, similarity, first_word): each document and benchmark item that share a passage.

    ``similarity`` is the largest share of equal words in the compared overlaps,
    ``first_word`` the document's first word that belongs to such an overlap.
    Items of equal words are all reported.
    """
    items = stored(benchmark_items(benchmark, item_id_col, item_text_col), "items")
    seeds = stored(benchmark_seeds(items), "seeds")
    blocks = max(1, -(-seeds.count() // seeds_at_once))
    words = docs.select(F.col(id_col).alias("id"), _tokens(F.col(text_col)).alias("words"))
    places = words.select("id", "words", _positions())
    hashed = places.select("id", "words", "at", F.explode(_seeds("words", F.col("at"))).alias("seed"))
    found = []
    for block in range(blocks):
        part = seeds if blocks == 1 else seeds.where(F.pmod("seed", F.lit(blocks)) == block)
        start = F.col("at") - F.col("lead")
        # Only the words around a hit leave the join, not the whole document.
        first = F.greatest(F.lit(0), start)
        hits = hashed.join(F.broadcast(part), "seed").select(
            "id", "item_id", "around", start.alias("start"), (first - start).alias("missing"),
            F.slice("words", first + 1, F.lit(LEAD + OVERLAP_WORDS)).alias("passage"))
        # As a generator's output, the comparison stays out of the join's condition.
        best = hits.select("id", "item_id", "start", F.inline(F.array(_best_overlap(F.col("around"), F.col("passage"), F.col("missing")))))
        found.append(best.select("id", "item_id", "similarity", F.greatest(F.lit(0), F.col("start") - F.col("back")).alias("first_word")))
    leaks = (reduce(DataFrame.unionByName, found).where(F.col("similarity") >= MIN_EQUAL)
             .groupBy("id", "item_id").agg(F.max("similarity").alias("similarity"), F.min("first_word").cast("long").alias("first_word")))
    classes = items.groupBy("words").agg(F.min("item_id").alias("item_id"), F.count_distinct("item_id").alias("n")).where("n > 1")
    twins = (items.join(classes.select("words", F.col("item_id").alias("smallest")), "words")
             .where(F.col("item_id") > F.col("smallest")).select("smallest", F.col("item_id").alias("twin")).distinct())
    others = leaks.join(twins, F.col("item_id") == F.col("smallest")).select("id", F.col("twin").alias("item_id"), "similarity", "first_word")
    return leaks.unionByName(others)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, all columns and repeated rows kept."""
    key = row_key(id_col, text_col)
    leaks = find_leaks(docs.select(key.alias("key_"), F.col(text_col).alias("text_")), benchmark, "key_", "text_")
    rows = docs.select(key.alias("key_"), F.struct("*").alias("row_"))
    return rows.join(leaks.select(F.col("id").alias("key_")).distinct(), "key_", "left_anti").select("row_.*")
