"""Personal data on texts made up for these tests; all numbers and addresses are invented."""

import random
import re

from pyspark.sql import functions as F

from pricewatch.llm import personal_data
from pricewatch.llm.personal_data import KINDS

SHAPES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The spans of the four kinds by the plain patterns, one after another."""
    spans = []
    for kind, shape in SHAPES.items():
        for match in re.finditer(shape, text):
            digits = re.sub("[^0-9]", "", match.group())
            good = {"email": True, "ip": all(int(part) < 256 for part in match.group().split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                spans.append((match.start(), KINDS.index(kind), match.end()))
    return sorted(spans)


def spans(row, column="known"):
    return [tuple(s) for s in row[column]]


def test_known_shapes_equal_the_plain_patterns(spark):
    draw = random.Random(2)
    pieces = ["a@b.c", "x.y@mail-1.example.com", "@", "_", ".", "-", " ", "+", "(", ")", "\n", "é", "😀", "1", "25", "255", "256", "0", "12.1.2.3",
              "4111111111111111", "4111 1111-1111 1111", "+49 (170) 555-0100", "+1 555 01", "word", "9" * 30]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(40))) for _ in range(3000)]
    texts += [None, "", "a@b.c " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = docs.select("doc_id", personal_data.known_spans(F.coalesce("text", F.lit(""))).alias("known")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert spans(row) == plain_spans(text), text[:200]


def test_long_runs_are_read_once(spark):
    texts = ["a" * 300_000, "1" * 300_000, "1-" * 150_000, "1." * 150_000, "+" * 300_000, "a" * 300_000 + "@b.c"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [spans(r) for r in docs.select(personal_data.known_spans(F.col("text")).alias("known")).collect()][-1] == [(0, 0, 300_004)]


def test_numbers_in_the_place_of_known_ones_are_found(spark):
    rows = [(i, f"Please call me at +1 (555) 010-{1000 + i} before noon.") for i in range(8)]
    rows += [(100, "You can call me at 0170 555 0199 today."), (100, "You can call me at 0170 555 0199 today."),
             (101, "It weighs about 77123 grams."), (102, None), (None, ""),
             # A number found in one pattern supports another one.
             *[(200 + i, f"Do call me at 555 77{i}01 or dial the number 555 77{i}01 now.") for i in range(4)],
             (300, "Someone may dial the number 555 31999 instead."),
             # Few places of these two words hold a phone number.
             *[(400 + i, f"The rest of the +1 (555) 020-{1000 + i} and the rest of the day, of the week, of the year.") for i in range(4)],
             (500, "One of the 12345678 stars.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit(1), "known": F.lit("x"), "pattern": F.lit(2)})
    found: dict = {}
    for row in personal_data.find_personal_data(docs).collect():
        found.setdefault(row["id"], []).append((len(row["known"]), spans(row, "spans")))
    assert sum(map(len, found.values())) == len(rows)
    assert found[0] == [(1, [(18, 3, 35)])]
    assert found[100] == [(0, [(19, 3, 32)])] * 2
    assert found[300] == [(0, [(28, 3, 37)])]
    assert [len(s) for _, s in found[200]] == [2]
    assert found[101] == found[102] == found[None] == found[500] == [(0, [])]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(docs).count() == 0
