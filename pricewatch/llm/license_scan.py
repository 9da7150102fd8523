"""Scan whole documents for licenses with ordered signature rules.

A rule's regular expression runs only on texts that hold one of its keywords.
Where detections overlap, one that lies within the interval of a detection of
higher rank is suppressed.  A null or empty text has no words and no labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.license_rules import PHRASES, signatures

#: ASCII letters in lower case, digits and all bytes beyond ASCII are word bytes; the others turn into blanks.
NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes(range(256)).lower())

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, detections array<struct<label: string, first_word: long, last_word: long, score: double>>")


def surviving(found: list[tuple[int, int, int, int, str, float]]) -> list[tuple[int, int, int, int, str, float]]:
    """Detections (-priority, -length, order, start, label, score) that lie within no better one."""
    kept = []
    reach: dict[int, int] = {}  # by word, where the furthest detection that covers it ends
    for item in sorted(found):
        start, end = item[3], item[3] - item[1]
        if reach.get(start, -1) < end:
            kept.append(item)
            for word in range(start, end):
                reach[word] = max(reach.get(word, 0), end)
    return sorted(kept, key=lambda k: k[3])


class Scanner:
    def __init__(self) -> None:
        whole = rb"(?<![^ ])(?:%s)(?![^ ])"
        self.rules = [(s, re.compile(whole % s.pattern.encode())) for s in signatures()]
        self.phrases = [(label, phrase.split()[0].encode(), re.compile(whole % phrase.encode())) for phrase, label in PHRASES.items()]
        self.by_word: dict[bytes, list[int]] = {}
        for i, (rule, _) in enumerate(self.rules):
            for word in rule.keywords:
                self.by_word.setdefault(word.encode(), []).append(i)
        self.keywords = frozenset(self.by_word) | {word for _, word, _ in self.phrases}

    def scan(self, text: bytes | None) -> tuple:
        words = (text or b"").translate(NORMAL).split()
        present = self.keywords.intersection(words)
        if not present:
            return len(words), 0, None, None, "", "", 0.0, []
        joined = b" ".join(words)
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        place = lambda offset: int(np.searchsorted(blanks, offset))
        base = [(place(m.start()), label) for label, word, phrase in self.phrases if word in present
                for m in phrase.finditer(joined)]
        found = []
        for i in sorted({i for word in present for i in self.by_word.get(word, ())}):
            rule, pattern = self.rules[i]
            for m in pattern.finditer(joined):
                found.append((-rule.priority, -m[0].count(b" ") - 1, i, place(m.start()), rule.label, rule.score))
        if base or any(item[0] <= 0 for item in found):
            found = [item for item in found if item[0] <= 0]
        kept = surviving(found)
        base_labels = sorted({label for _, label in base})
        labels = sorted({*base_labels, *(k[4] for k in kept)})
        score = max([0.6] * bool(base) + [k[5] for k in kept], default=0.0)
        return (len(words), len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                ",".join(base_labels), ",".join(labels), score,
                [{"label": k[4], "first_word": k[3], "last_word": k[3] - k[1] - 1, "score": k[5]} for k in kept])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its words, the places of the base phrases, all labels, a score and the detections."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            rows = [scanner.scan(text.as_py()) for text in batch.column("text")]
            columns = list(zip(*rows)) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, type=t) for c, t in zip(columns, types)]], names=names)

    names = [part.strip().split(" ")[0] for part in SCHEMA.split(",")[:8]] + ["detections"]
    detection = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(detection)]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(scan, SCHEMA)
