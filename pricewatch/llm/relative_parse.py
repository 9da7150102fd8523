"""Remove passages that an earlier document holds, by parsing documents relative to those before them.

As in relative Lempel-Ziv compression, a document is read from left to right as
factors copied from a reference and words of its own; the reference of a
document is every document with a smaller id.  The index of the reference maps
each run of 50 words to the first document that holds it.  A factor starts
where such a run has an earlier holder and goes on while the next run has one;
so it is found across the boundaries of reference documents, too.

Only runs that may be shared are indexed (see ``shared_passages``).  A null text
has no words.  Rows without an id are left whole and are no reference; rows that
repeat an id count as one document and do not lose words to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import stored
from pricewatch.llm.shared_passages import WINDOW, anchors, shared_anchors
from pricewatch.llm.word_hashes import hash_runs, hash_words


def index_runs(docs: DataFrame) -> DataFrame:
    """(id, run) for the runs of words whose anchor several documents share."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text, shared in zip(frame["text"], frame["anchors"]):
                words = hash_words(text.split())
                likely = np.isin(anchors(words).view(np.int64), shared)
                found.append(np.unique(hash_runs(words, WINDOW)[likely]))
            if found:
                yield pd.DataFrame({"id": np.repeat(frame["id"].to_numpy(), [len(f) for f in found]),
                                    "run": np.concatenate(found).view(np.int64)})

    texts = docs.select("id", F.col("text").cast("binary").alias("text"))
    return texts.join(shared_anchors(docs), "id").mapInPandas(find, "id long, run long")


def factors(copied: np.ndarray) -> list[tuple[int, int]]:
    """The factors (start, end) of a document, from whether each run of WINDOW words has an earlier holder."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], copied.astype(np.int8), [0]))))
    spans: list[tuple[int, int]] = []
    for start, end in zip(edges[::2].tolist(), (edges[1::2] + WINDOW - 1).tolist()):
        if spans and start <= spans[-1][1]:  # two factors that touch or overlap are one span
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def drop_copied_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, spans, text): the removed word spans of each document and its other words, joined by blanks."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = stored(index_runs(source), "runs")
    first = runs.groupBy("run").agg(F.min("id").alias("first"))
    copied = runs.join(first, "run").where("first < id").groupBy("id").agg(F.collect_set("run").alias("copied"))

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, runs_ in zip(frame["text"], frame["copied"]):
                words = (text or b"").split()
                spans = [] if runs_ is None else factors(np.isin(hash_runs(hash_words(words), WINDOW).view(np.int64), runs_))
                kept, at = [], 0
                for start, end in spans:
                    kept += words[at:start]
                    at = end
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], b" ".join(kept + words[at:])))
            result = pd.DataFrame(rows, columns=["n_words", "spans", "text"])
            yield result.assign(id=frame["id"].to_numpy(), text=result["text"].str.decode("utf-8"))[["id", "n_words", "spans", "text"]]

    return (source.withColumn("text", F.col("text").cast("binary")).join(copied, "id", "left").select("id", "text", "copied")
            .mapInPandas(parse, "id long, n_words long, spans array<struct<start: long, end: long>>, text string"))
