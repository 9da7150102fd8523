"""Words made up for the tests, compared with every pair tried one by one."""

import itertools
import random

from pyspark.sql import functions as F

from pricewatch.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement leads from one word to the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    friends = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, vs in friends.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), counts[w], len(friends[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(7, 10))) for _ in range(250)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "z" * 5000, "z" * 5001}
    counts = {w: draw.choice([2, 3, 20, 21, 250, 2600]) for w in sorted(words)}
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int")
    docs = rows.select(F.expr("array_join(array_repeat(word, n), ', ')").alias("text"), F.lit(1).alias("word"))
    found = spelling.group_variants(docs).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == brute_force(counts)


def test_only_ascii_capitals_change_and_rare_or_short_words_are_left_out(spark):
    texts = ["Straßen-Übergang übergang Übergang", "STRAßEN übergang", "straßen selten2selten seltener", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in spelling.group_variants(docs).collect()} == {
        ("straßen", None, "straßen", 3, 0, None), ("Übergang", None, "Übergang", 2, 1, None), ("übergang", None, "übergang", 2, 1, None)}
    assert spelling.group_variants(docs.where("false")).count() == 0


def test_nodes_are_equal_exactly_for_equal_beginnings():
    words = sorted({"".join(letters) for n in (1, 2, 3, 4) for letters in itertools.product("ab", repeat=n)} | {"abbbbbbb"})
    draw = random.Random(1)
    for _ in range(30):
        cuts = sorted(draw.sample(range(1, len(words)), draw.randrange(1, 12)))
        parts = [words[a:b] for a, b in zip([0, *cuts], [*cuts, len(words)])]
        edges = [(part[0], part[-1]) for part in parts]
        names: dict[str, set[int]] = {}
        for i, part in enumerate(parts):
            numbering = spelling.Numbering(i, edges)
            for word in part:
                for length, node in enumerate(numbering.number(word)):
                    names.setdefault(word[:length], set()).add(node)
        assert all(len(nodes) == 1 for nodes in names.values())
        assert len({min(nodes) for nodes in names.values()}) == len(names)
