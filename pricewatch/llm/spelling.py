"""Spelling variants: words one insertion, deletion or replacement apart, grouped under their commonest form.

The words are put into two tries, one by their letters and one by their letters
in reverse, whose nodes are numbered.  A word without its i-th letter is then the
pair of two numbers: the node of the letters before and the reverse node of those
after.  Equal pairs of two words of one length differ by a replacement; a pair that
another word gives between two letters, leaving out none, is an insertion.  The
join is exact and compares only numbers.

The nodes are numbered in sorted order, where words that share a beginning follow
each other, so every partition numbers its own words.  Only beginnings shared
across the edge of two partitions need numbers that both know; for them the first
and the last word of each partition go to all tasks.

A null text has no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import stored

#: A letter (a-z, or from À to ÿ) in UTF-8. Texts are read as bytes, whose lower case changes A-Z only.
LETTER = rb"(?:[a-z]|\xc3[\x80-\xbf])"
#: Words have at least so many letters and stand in the corpus at least so often.
MIN_LETTERS = 7
MIN_COUNT = 2
#: A near word is a word's form if it is so many times as common.
RATIO = 10
#: Each form is RATIO times as common as its word, so a chain has fewer than 20 links; following them in doubled
#: steps, five joins reach the end of 32.
DOUBLINGS = 5
#: Each task adds up the counts of so many different words before it passes them on.
BUFFERED = 500_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each word long and common enough, with A-Z in lower case, and how often it occurs."""
    words = re.compile(LETTER + rb"{%d,}" % MIN_LETTERS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def found() -> pd.DataFrame:
            return pd.DataFrame({"word": [word.decode() for word in counts], "n": list(counts.values())})

        for batch in batches:
            for text in batch["text"]:
                if text is not None:
                    counts.update(words.findall(text.encode().lower()))
            if len(counts) > BUFFERED:
                yield found()
                counts.clear()
        if counts:
            yield found()

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def shared_letters(a: str, b: str) -> int:
    """How many letters two words share from the start."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


class Numbering:
    """Numbers of trie nodes for the sorted words of one partition.

    ``edges`` holds the first and last word of every partition in order.  A
    beginning that crosses an edge is named by the first edge that it crosses and
    its length; all others by the partition and a running number.
    """

    def __init__(self, part: int, edges: list[tuple[str, str]]):
        self.crossing = [shared_letters(last, first) for (_, last), (first, _) in zip(edges, edges[1:])]
        self.part, self.next, self.last = part, 0, edges[part][1]
        self.right = self.crossing[part] if part < len(self.crossing) else -1
        self.word, self.nodes = edges[part][0], []
        edge = part
        for length in range(self.crossing[part - 1] if part else -1, -1, -1):
            # Shorter beginnings reach at least as far to the left as longer ones, so the search only moves on.
            while edge and self.crossing[edge - 1] >= length and shared_letters(edges[edge][0], self.word) >= length:
                edge -= 1
            self.nodes.append(self.cross(edge, length))
        self.nodes.reverse()

    @staticmethod
    def cross(edge: int, length: int) -> int:
        return -1 - (edge << 40 | length)

    def number(self, word: str) -> list[int]:
        """The nodes of all beginnings of the next word, from the empty one to the word itself."""
        shared = min(shared_letters(self.word, word) + 1, len(self.nodes))
        crosses = shared_letters(self.last, word) if shared <= self.right else -1
        nodes = self.nodes[:shared]
        for length in range(shared, len(word) + 1):
            if length <= min(self.right, crosses):
                nodes.append(self.cross(self.part, length))
            else:
                nodes.append(self.part << 40 | self.next)
                self.next += 1
        self.word, self.nodes = word, nodes
        return nodes


def number_nodes(words: DataFrame, word_col: str) -> DataFrame:
    """``words`` with ``nodes``, the trie nodes of all beginnings of ``word_col``, and ``place``, its place in order."""
    # A stated number of partitions stays: left to itself, Spark would put this little data into a few long tasks.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(words.repartitionByRange(parts, word_col).withColumn("part", F.spark_partition_id()), "trie")
    ends = placed.groupBy("part").agg(F.min(word_col).alias("first"), F.max(word_col).alias("last")).orderBy("part").collect()
    order = {row["part"]: i for i, row in enumerate(ends)}
    edges = [(row["first"], row["last"]) for row in ends]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, numbering, place = None, None, 0
        for batch in batches:
            nodes, places = [], []
            for p, word in zip(batch["part"], batch[word_col]):
                if p != part:
                    part, numbering, place = p, Numbering(order[p], edges), 0
                nodes.append(numbering.number(word))
                places.append(order[p] << 40 | place)
                place += 1
            yield batch.drop(columns="part").assign(nodes=nodes, place=places)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    dealt = placed.repartition(parts, "part").sortWithinPartitions("part", word_col)
    return dealt.mapInPandas(run, f"{schema}, nodes array<long>, place long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of numbered words that differ by one letter, each pair once: id, n, other_id and other_n."""
    size = F.size("before") - 1
    before = lambda i: F.get("before", i)
    after = lambda i: F.get("after", size - i)
    letter = lambda i: F.substring("word", i + 1, F.lit(1))
    # Without either of two equal neighbours a word reads the same: only the first of a run counts as left out.
    skipped = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        before(i).alias("before"), after(i + 1).alias("after"), ((i == 0) | (letter(i) != letter(i - 1))).alias("first")))
    between = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        before(i).alias("before"), after(i).alias("after"), F.lit(None).cast("boolean").alias("first")))
    pairs = words.select("id", "n", F.inline(F.concat(skipped, between)))
    left = pairs.where("first is not null").alias("a")
    right = pairs.alias("b")
    return left.join(right, (F.col("a.before") == F.col("b.before")) & (F.col("a.after") == F.col("b.after")) &
                     F.when(F.col("b.first").isNull(), F.col("a.first")).otherwise(F.col("a.id") < F.col("b.id"))).select(
        F.col("a.id").alias("id"), F.col("a.n").alias("n"), F.col("b.id").alias("other_id"), F.col("b.n").alias("other_n"))


def number_words(counts: DataFrame) -> DataFrame:
    """``counts`` (word, n) with an id in the words' order and their nodes in both tries, ``before`` and ``after``."""
    forward = number_nodes(counts.select("word", "n"), "word").withColumnsRenamed({"nodes": "before", "place": "id"})
    backward = number_nodes(counts.select(F.reverse("word").alias("drow")), "drow")
    return forward.join(backward.select(F.reverse("drow").alias("word"), F.col("nodes").alias("after")), "word")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (id, form_id) with ``root_id``, the end of the chain that starts at each id."""
    steps = forms.select("id", F.col("form_id").alias("root_id"))
    for _ in range(DOUBLINGS):
        on = steps.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        steps = stored(steps.join(on, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id")), "forms")
    return forms.join(steps, "id")


def group_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word of the texts with its count, near words, form and root.

    ``form`` is the commonest near word (the first in order among equals) if it is
    RATIO times as common; ``root`` is where the forms of forms end, or the word itself.
    """
    words = stored(number_words(stored(count_words(docs, text_col), "words")), "word_nodes")
    pairs = near_words(words)
    near = stored(pairs.select(F.inline(F.array(
        F.struct("id", "n", "other_id", "other_n"),
        F.struct(F.col("other_id").alias("id"), F.col("other_n").alias("n"), F.col("id").alias("other_id"), F.col("n").alias("other_n")))))
        .groupBy("id").agg(F.count("*").alias("n_near"), F.max("n").alias("n"),
                           F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other_id").alias("id"))).alias("best")), "near_words")
    forms = near.where(-F.col("best.minus_n") >= RATIO * F.col("n")).select(
        "id", F.col("best.id").alias("form_id"), (-F.col("best.minus_n")).alias("form_n"))
    names = words.select("id", "word")
    rooted = (follow_forms(forms).join(names.select(F.col("id").alias("form_id"), F.col("word").alias("form")), "form_id")
              .join(names.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id")
              .select("id", "form", "root", "form_n"))
    return (words.select("id", "word", "n").join(near.select("id", "n_near"), "id", "left").join(rooted, "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
