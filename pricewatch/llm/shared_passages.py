"""Which places of a corpus can belong to passages that several documents share.

Every run of ``WINDOW`` words is represented by its anchor, the smallest hash of
the short word groups in it.  Equal runs have equal anchors, so only runs whose
anchor occurs in several documents need a closer look.  About one anchor stands
for twenty words, which keeps what is shuffled far smaller than the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import stored
from pricewatch.llm.word_hashes import hash_runs, hash_words, sliding_min

WINDOW = 50
GROUP = 10


def anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of each run of WINDOW words, from the hashes of the words."""
    return sliding_min(hash_runs(words, GROUP), WINDOW - GROUP + 1)


def shared_anchors(docs: DataFrame) -> DataFrame:
    """(id, anchors): for documents (id long, text), their anchors that other documents have too."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.unique(anchors(hash_words((text or b"").split()))) for text in frame["text"]]
            if found:
                yield pd.DataFrame({"id": np.repeat(frame["id"].to_numpy(), [len(f) for f in found]),
                                    "anchor": np.concatenate(found).view(np.int64)})

    source = docs.where("id is not null").select("id", F.col("text").cast("binary").alias("text"))
    placed = stored(source.mapInPandas(find, "id long, anchor long"), "anchors")
    shared = placed.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor")
    return placed.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
