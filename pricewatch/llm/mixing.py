"""Mix documents from overlapping sources to target weights by min-cost flow.

Documents are first summed by membership pattern (the set of sources that hold
them).  Words then flow from patterns to source quotas; each further copy of a
pattern's words costs more than the one before, so documents repeat only where
a quota needs it.  A seeded order finally picks the documents that carry what
is left over after whole copies.

Only the totals per pattern reach the driver; their number depends on how the
sources are named, not on the number of documents.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.common import stored, words_of

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Up to so many patterns (about 100 bytes each) the plan is broadcast, so that no large source meets in one task.
PATTERNS_TO_BROADCAST = 100_000
#: The seeded order has this many digits of 12 bits.
ORDER_DIGITS, DIGIT_BITS = 4, 12

Pattern = tuple[str | None, ...]


@dataclass(frozen=True)
class Mixture:
    """``copies``: by pattern, whole copies of each document, and the order below which it gets one more."""

    source_size: dict[str | None, int]
    target: dict[str | None, float]
    copies: dict[Pattern, tuple[int, int]]


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> dict[str | None, float]:
    """Share out the sum of all sizes by weight; what exceeds ``most`` times a source's size goes to the others.

    Sources take the weights in turn, ordered by code point with null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    result: dict[str | None, float] = {}
    rest, open_ = float(sum(sizes.values())), list(order)
    while open_:
        unit = rest / sum(weight[s] for s in open_)
        above = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not above:
            return result | {s: unit * weight[s] for s in open_}
        result |= {s: float(most * sizes[s]) for s in above}
        rest -= sum(result[s] for s in above)
        open_ = [s for s in open_ if s not in result]
    return result


def route(capacity: dict[Pattern, int], quota: dict[str | None, int], most: int = MAX_COPIES) -> dict[Pattern, int]:
    """Words that each pattern gives so that quotas fill at least cost, a pattern's k-th copy costing k - 1.

    Costs stand on the patterns only, so opening one copy after the other and
    filling what each allows gives the cheapest flow.
    """
    flow: dict[Pattern, dict[str | None, int]] = {p: dict.fromkeys(p, 0) for p in capacity}
    givers: dict[str | None, list[Pattern]] = {}
    for p in capacity:
        for s in p:
            givers.setdefault(s, []).append(p)
    need = dict(quota)
    for _ in range(most):
        for start, size in capacity.items():
            left = size
            while left > 0:
                # The shortest way to a source with room, also by moving other patterns' words elsewhere.
                came: dict[str | None, tuple[Pattern, str | None] | None] = dict.fromkeys(start)
                queue, end = deque(start), None
                while queue:
                    s = queue.popleft()
                    if need.get(s, 0) > 0:
                        end = s
                        break
                    for p in givers[s]:
                        if flow[p][s] > 0:
                            for other in p:
                                if other not in came:
                                    came[other] = (p, s)
                                    queue.append(other)
                else:
                    break
                path, s = [], end
                while came[s] is not None:
                    path.append((*came[s], s))
                    s = came[s][1]
                move = min([left, need[end], *(flow[p][a] for p, a, _ in path)])
                for p, a, b in path:
                    flow[p][a] -= move
                    flow[p][b] += move
                flow[start][s] += move
                need[end] -= move
                left -= move
    return {p: sum(f.values()) for p, f in flow.items()}


def measured(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> DataFrame:
    """Add ``pattern`` (sorted distinct sources), ``size`` (words) and ``order`` (a seeded number) to documents.

    A null or empty list of sources counts as the null source; a null text has no words.
    """
    pattern = F.sort_array(F.array_distinct(sources), asc=False)
    return docs.withColumns({
        "pattern": F.when(F.size(pattern) > 0, pattern).otherwise(F.array(F.lit(None).cast("string"))),
        "size": F.size(words_of(F.col(text_col))).cast("long"),
        "order": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - ORDER_DIGITS * DIGIT_BITS)})


def plan_mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> Mixture:
    """Decide copies per pattern from documents with ``pattern``, ``size`` and ``order``.

    A document of several sources counts in the size of each.
    """
    spark = docs.sparkSession
    capacity = {tuple(r.pattern): r.size for r in docs.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, size in capacity.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + size
    target = targets(sizes, weights, most)
    given = route(capacity, {s: round(t) for s, t in target.items()}, most)
    whole = {p: given[p] // size if size else 0 for p, size in capacity.items()}
    extra = {p: given[p] - whole[p] * size for p, size in capacity.items()}
    cuts = _cuts(spark, docs, {p: n for p, n in extra.items() if n > 0})
    return Mixture(sizes, target, {p: (whole[p], cuts.get(p, 0)) for p in capacity})


def _cuts(spark: SparkSession, docs: DataFrame, wanted: dict[Pattern, int]) -> dict[Pattern, int]:
    """By pattern, the order below which documents hold the wanted number of words, as near as whole documents allow.

    Each round sums the words by the next digit of the order, within the range
    that the rounds before left open.
    """
    state = {p: (0, n) for p, n in wanted.items()}
    for digit in range(1, ORDER_DIGITS + 1):
        if not state:
            break
        shift = (ORDER_DIGITS - digit) * DIGIT_BITS
        open_ = spark.createDataFrame([(list(p), prefix, n) for p, (prefix, n) in state.items()],
                                      "pattern array<string>, prefix long, wanted long")
        inside = docs.join(open_, "pattern").where(F.shiftright("order", shift + DIGIT_BITS) == F.col("prefix"))
        cells = inside.groupBy("pattern", "wanted", F.shiftright("order", shift).alias("cell")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("pattern").orderBy("cell"))
        crossing = (cells.withColumn("upto", upto).where(F.col("upto") >= F.col("wanted"))
                    .groupBy("pattern").agg(F.min(F.struct("cell", "upto", "size", "wanted")).alias("c")))
        state = {tuple(r.pattern): (r.c.cell, r.c.wanted - (r.c.upto - r.c.size), r.c.size) for r in crossing.collect()}
        if digit == ORDER_DIGITS:
            return {p: cell + (2 * n >= size) for p, (cell, n, size) in state.items()}
        state = {p: (cell, n) for p, (cell, n, _) in state.items()}
    return {}


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``copies``, the times that the mixture takes each document."""
    plan = docs.sparkSession.createDataFrame([(list(p), n, cut) for p, (n, cut) in mixture.copies.items()],
                                             "pattern array<string>, whole int, cut long")
    if len(mixture.copies) <= PATTERNS_TO_BROADCAST:
        plan = F.broadcast(plan)
    return (docs.join(plan, "pattern").withColumn("copies", F.col("whole") + (F.col("order") < F.col("cut")).cast("int"))
            .drop("whole", "cut"))


def mix_documents(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: each document as often as the mixture takes it, in the columns of ``docs``."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.array(source_col).alias("sources"))
    parts = measured(rows, F.col("sources"), "id", "text")
    mixture = plan_mixture(stored(parts.select("pattern", "size", "order"), "mixture"))
    taken = apply_mixture(parts.select("row", "pattern", "order"), mixture).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
