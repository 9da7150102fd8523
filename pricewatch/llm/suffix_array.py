"""Find passages that repeat across documents with a sparse suffix array.

Of all suffixes only those stay that start at content-selected places: where a
group of words has the smallest hash of its surroundings.  Sorting brings
suffixes that begin alike together; each is compared with its neighbours from
other documents, to the right word by word and then to the left, and a match of
at least 50 words in all becomes a repeated passage.

The array is sorted across the cluster.  Rows at the edges of its parts are
compared in a second, small pass, so no pair of neighbours is missed.  Null
texts have no words, and rows without an id are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.common import stored
from pricewatch.llm.shared_passages import GROUP, WINDOW, anchors, shared_anchors
from pricewatch.llm.word_hashes import hash_runs, hash_words

SUFFIX = "suffix string, before string, id long, at long"
MATCH = "id long, start long, end long, other long"


def suffixes(docs: DataFrame) -> DataFrame:
    """The WINDOW words from each selected place on, and those before it from the nearest to the farthest."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for id_, text, shared in zip(frame["id"], frame["text"], frame["anchors"]):
                words = text.split()
                hashes = hash_words(words)
                chosen = np.intersect1d(anchors(hashes).view(np.int64), shared)
                for at in np.flatnonzero(np.isin(hash_runs(hashes, GROUP).view(np.int64), chosen)).tolist():
                    rows.append((b" ".join(words[at:at + WINDOW]).decode(),
                                 b" ".join(words[max(0, at - WINDOW):at][::-1]).decode(), id_, at))
            yield pd.DataFrame(rows, columns=["suffix", "before", "id", "at"])

    texts = docs.select("id", F.col("text").cast("binary").alias("text"))
    return texts.join(shared_anchors(docs), "id").mapInPandas(find, SUFFIX)


def common_words(a: list[str], b: list[str]) -> int:
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def compare_neighbours(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int, int]]:
    """Matches (id, start, end, other) among sorted rows (suffix, before, id, at)."""
    same: list[tuple] = []  # the latest rows, all of one document
    other: tuple | None = None  # the row before them
    for suffix, before, id_, at in rows:
        row = (suffix.split(" "), before.split(" ") if before else [], id_, at)
        if same and same[-1][2] != id_:
            pairs = [(row, s) for s in same]
            other, same = same[-1], [row]
        else:
            pairs = [(row, other)] if other else []
            same.append(row)
        for a, b in pairs:
            right = common_words(a[0], b[0])
            left = common_words(a[1], b[1])
            if left + right >= WINDOW:
                yield a[2], a[3] - left, a[3] + right, b[2]
                yield b[2], b[3] - left, b[3] + right, a[2]


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare a part's neighbours; its first and last rows come out too, for the comparison across parts."""
    edge: list[tuple] = []

    def rows() -> Iterator[tuple]:
        for frame in frames:
            for row in frame[["suffix", "before", "id", "at"]].itertuples(index=False, name=None):
                edge[1:] = [row] if edge else []
                edge[:1] = edge[:1] or [row]
                yield row

    names = ["id", "start", "end", "other"]
    batch = []
    for match in compare_neighbours(rows()):
        batch.append(match)
        if len(batch) == 50_000:
            yield pd.DataFrame(batch, columns=names).assign(suffix=None, before=None)
            batch = []
    yield pd.DataFrame(batch, columns=names).assign(suffix=None, before=None)
    yield pd.DataFrame([(r[2], r[3], None, None, r[0], r[1]) for r in edge], columns=[*names, "suffix", "before"]).astype(
        {"end": "Int64", "other": "Int64"})


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, first_word, n_words, other_id): each document's passages of 50 or more words that other documents hold.

    Matches that overlap are one passage; ``other_id`` is the smallest document matched in it.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = ["suffix", "before", "id", "at"]
    ranged = stored(suffixes(source), "suffixes").repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranged.mapInPandas(_compare, MATCH + ", suffix string, before string"), "matches")
    edges = found.where("suffix is not null").select("suffix", "before", "id", F.col("start").alias("at"))
    across = edges.repartition(1).sortWithinPartitions(*order).mapInPandas(_compare, MATCH + ", suffix string, before string")
    matches = found.unionByName(across).where("suffix is null").select("id", "start", "end", "other").groupBy(
        "id", "start", "end").agg(F.min("other").alias("other"))
    by_place = Window.partitionBy("id").orderBy("start", "end")
    reach = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    islands = matches.withColumn("new", (F.col("start") > F.coalesce(reach, F.lit(-1))).cast("int"))
    return (islands.withColumn("passage", F.sum("new").over(by_place)).groupBy("id", "passage")
            .agg(F.min("start").alias("first_word"), (F.max("end") - F.min("start")).alias("n_words"), F.min("other").alias("other_id"))
            .drop("passage"))
