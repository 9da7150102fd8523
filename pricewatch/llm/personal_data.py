"""Personal data in texts: addresses and numbers of known shape, and others that stand where those stand.

Four kinds are found by their shape: mail addresses, IP addresses, card numbers
(with their check digit) and international phone numbers.  They are the seeds for
a search of identifiers without a known shape, such as local phone numbers or
customer numbers.  The two words before a number are its pattern.  Patterns and
numbers form a graph: a pattern scores by the share of its places in the corpus
that hold known identifiers, a number by the patterns it stands in.  The scores
are computed in a few rounds, as numbers found in one pattern support others.
Unknown numbers in patterns that end above a threshold become personal data of the
kind that the pattern mostly holds.

A null text counts as an empty one.  Every row is judged for itself, so repeated
rows and null ids come back as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import BLANKS, stored, words_of

#: Kinds in the order in which spans with one start are listed.
KINDS = ["email", "ip", "card", "phone"]
# A match starts at the start of its run of characters (or where the last match ended), as otherwise each place within
# a long run would be tried; runs are taken whole, without going back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SHAPES = {
    "email": EMAIL,
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Mail addresses and anything that may be an identifier: digits in groups, perhaps after a plus or up to three capitals.
MENTION = EMAIL + r"|(?<![A-Za-z0-9])(?:\+|[A-Z]{1,3}+)?+[0-9]++(?:[\x20().-]{1,3}+[0-9]++)*+(?![A-Za-z0-9])"
MIN_DIGITS = 5
#: A pattern counts if known identifiers of so many different values stand in it, and is trusted if they fill this
#: share of its places.
MIN_VALUES = 3
MIN_SCORE = 0.5
ROUNDS = 3
#: The two words of a pattern are looked for in so many characters before a number; longer words make no pattern.
CONTEXT = 200
#: Matches of one text are added up in blocks of so many.
BLOCK = 200
#: One of so many texts is searched first for patterns that are too common.
PART = 16

SPANS = "array<struct<start: int, kind: int, end: int>>"


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def holds(kind: str, found: Column) -> Column:
    """Whether a match of a kind's shape is one of the kind."""
    if kind == "ip":
        return found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits(found)).between(14, 19) & F.call_function("luhn_check", digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(10, 15)
    return F.lit(True)


def located(text: Column, shape: str, **more) -> Column:
    """All matches of a shape in order: start, end, text and ``more``, functions of the text since the last match."""
    found = F.regexp_extract_all(text, F.lit(shape), F.lit(0))
    pieces = F.zip_with(found, F.split(text, shape, -1), lambda match, gap: F.struct(
        match.alias("found"), F.length(gap).alias("gap"), *[f(gap).alias(name) for name, f in more.items()]))
    span_type = f"struct<start: int, end: int, found: string{''.join(f', {name}: string' for name in more)}>"

    def nothing(element: str) -> Column:
        return F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{element}>").alias("all"))

    def span(piece: Column, start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), *[piece[name].alias(name) for name in ("found", *more)])

    def add(done: Column, piece: Column) -> Column:
        start = done["end"] + piece["gap"]
        end = start + F.length(piece["found"])
        # The text after the last match comes without one.
        return F.when(piece["found"].isNull(), done).otherwise(
            F.struct(end.alias("end"), F.array_append(done["all"], span(piece, start, end)).alias("all")))

    def add_block(done: Column, block: Column) -> Column:
        moved = F.transform(block["all"], lambda s: span(s, done["end"] + s["start"], done["end"] + s["end"]))
        return F.struct((done["end"] + block["end"]).alias("end"), F.array_append(done["all"], moved).alias("all"))

    # Appending copies the array, so thousands of matches are added up in blocks.  The array of one element stands for a
    # variable: without it, every block would search the text again.
    blocks = F.transform(F.array(pieces), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")),
        lambda i: F.aggregate(F.slice(all_, i * BLOCK + 1, F.lit(BLOCK)), nothing(span_type), add)))[0]
    return F.aggregate(blocks, nothing(f"array<{span_type}>"), add_block, lambda done: F.flatten(done["all"]))


def known_spans(text: Column) -> Column:
    """The spans of the four kinds, ordered by start and kind."""
    def of_kind(i: int, kind: str) -> Column:
        good = F.filter(located(text, SHAPES[kind]), lambda s: holds(kind, s["found"]))
        return F.transform(good, lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"), s["end"].alias("end")))

    return F.sort_array(F.concat(*[of_kind(i, kind) for i, kind in enumerate(KINDS)]))


def context(gap: Column) -> Column:
    """The last two words before a match in lower case, if a blank follows them; else null."""
    words = lambda: F.regexp_extract(F.substring(gap, -CONTEXT, CONTEXT), r"(?:^|[\x20\x09-\x0D])([^\x20\x09-\x0D]++[\x20\x09-\x0D]++[^\x20\x09-\x0D]++)[\x20\x09-\x0D]++$", 1)
    return F.nullif(F.lower(F.regexp_replace(words(), BLANKS, " ")), F.lit(""))


def mentions(text: Column) -> Column:
    """Everything that may be an identifier and follows two words: its span, kind if known, value and pattern."""
    found = F.filter(located(text, MENTION, pattern=context), lambda m: m["pattern"].isNotNull() & (
        m["found"].contains("@") | (F.length(digits(m["found"])) >= MIN_DIGITS)))

    def kind(found: Column) -> Column:
        return (F.when(found.contains("@"), 0).when(holds("ip", found), 1).when(holds("card", found), 2)
                .when(found.startswith("+") & holds("phone", found), 3))

    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), kind(m["found"]).alias("kind"), m["pattern"].alias("pattern"),
        F.lower(F.regexp_replace(m["found"], "[^A-Za-z0-9@]", "")).alias("value")))


def count_places(docs: DataFrame, patterns: DataFrame, text_col: str = "text") -> DataFrame:
    """How often the two words of each of ``patterns`` stand in the texts."""
    words = docs.select(words_of(F.lower(text_col)).alias("words"))
    pairs = words.select(F.explode(F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                                              lambda a, b: F.concat(a, F.lit(" "), b))).alias("pattern"))
    return pairs.join(patterns.select("pattern"), "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("places"))


def rare_enough(docs: DataFrame, patterns: DataFrame, text_col: str = "text") -> DataFrame:
    """``patterns`` (pattern, mentions) without those too common to be trusted, such as "of the".

    Where a part of the texts already has more places than a trusted pattern may
    have in all of them, the rest need not be counted.
    """
    part = docs.where(F.pmod(F.xxhash64(text_col), F.lit(PART)) == 0)
    common = count_places(part, patterns, text_col).join(patterns, "pattern").where(F.col("places") * MIN_SCORE > F.col("mentions"))
    return patterns.join(common.select("pattern"), "pattern", "left_anti")


def score_patterns(edges: DataFrame) -> DataFrame:
    """The trusted patterns and their kind.

    ``edges`` has a row per pattern and value: its kind (null if unknown), its
    number of mentions ``n`` and the ``places`` of the pattern in the corpus.
    """
    scored = edges.select("*", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0).alias("score"), F.col("kind").alias("as_kind"))
    for _ in range(ROUNDS):
        weight = F.col("n") * F.col("score")
        by_kind = [F.struct(F.sum(F.when(F.col("as_kind") == i, weight).otherwise(0.0)).alias("weight"), F.lit(-i).alias("order"))
                   for i in range(len(KINDS))]
        patterns = stored(scored.groupBy("pattern").agg(
            F.least(F.lit(1.0), F.sum(weight) / F.first("places")).alias("trust"),
            F.count(F.when(F.col("score") >= MIN_SCORE, 1)).alias("values"), (-F.array_max(F.array(*by_kind))["order"]).alias("holds"))
            .where(F.col("values") >= MIN_VALUES), "patterns")
        # A value is doubted only as far as all of its trusted patterns are.
        values = edges.where("kind is null").join(patterns.where(F.col("trust") >= MIN_SCORE), "pattern").groupBy("value").agg(
            (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))).alias("found_score"),
            F.max_by("holds", "trust").alias("found_kind"))
        scored = edges.join(values, "value", "left").select(
            *edges.columns, F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("found_score", F.lit(0.0))).alias("score"),
            F.coalesce("kind", "found_kind").alias("as_kind"))
    return patterns.where(F.col("trust") >= MIN_SCORE).select("pattern", "holds")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, ``known``, the spans of known shape, and ``spans``, those and the ones that patterns add.

    A span has a start, an end (exclusive), both in code points, and a kind, its place in ``KINDS``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stored(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                               known_spans(text).alias("known"), mentions(text).alias("mentions")), "personal_data")
    places = found.select("row", F.inline("mentions"))
    edges = places.groupBy("pattern", "value").agg(F.max("kind").alias("kind"), F.count("*").alias("n"))
    edges = stored(edges, "pattern_values")
    # Stored, the patterns have a known size: as long as they are few, the words of the texts are not shuffled for the join.
    likely = stored(edges.groupBy("pattern").agg(F.count("*").alias("values"), F.sum("n").alias("mentions"))
                    .where(F.col("values") >= MIN_VALUES).select("pattern", "mentions"), "likely_patterns")
    likely = stored(rare_enough(docs, likely, text_col), "rare_patterns")
    counted = stored(count_places(docs, likely, text_col), "pattern_places")
    trusted = score_patterns(stored(edges.join(counted, "pattern"), "pattern_graph"))
    added = (places.where("kind is null").join(trusted, "pattern").groupBy("row")
             .agg(F.collect_list(F.struct("start", F.col("holds").cast("int").alias("kind"), "end")).alias("added")))
    clear = lambda span: ~F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    return found.join(added, "row", "left").select(
        "id", "known", F.when(F.col("added").isNull(), F.col("known")).otherwise(
            F.sort_array(F.concat("known", F.filter("added", clear)))).cast(SPANS).alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
