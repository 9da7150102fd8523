"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule; a policy is a named, versioned set of rules, so a
new policy or the effect of leaving a rule out is a bitwise operation over the
stored ledger and never reads the texts again.

Insults are a list of English words and those that labelled documents teach for
each language.  A null text counts as an empty one.  Input columns other than the
id, the text and, for learned insults, the language are not read, so their names cannot clash with the ledger's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import stored, words_of

#: Common English insults, matched as whole words in any case.
INSULTS = ["clown", "disgusting", "dumb", "idiot", "imbecile", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "vermin", "worthless"]
#: A word is learned as an insult where at least so many toxic documents of a language hold it, this share of them
#: all, and where toxic ones are this share of the documents that hold it.
MIN_TOXIC = 3
MIN_TOXIC_SHARE = 0.01
MIN_PURITY = 0.8
#: Insults are learned from about so many labelled documents at most, chosen by a hash of their ids.
LABELLED = 200_000


@dataclass(frozen=True)
class Rule:
    """A document fails the rule where ``fails`` (SQL over the measurements) is true."""

    name: str
    fails: str


#: The position of a rule is its bit, so new rules go to the end.
RULES = [
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("insults", "n_insults > 1"),
]

POLICIES = {
    "base-1": ["few_words", "repeated_phrases"],
    "web-1": ["few_words", "repeated_phrases", "word_length", "symbols", "repeated_lines", "capitals", "insults"],
}


def policy_mask(policy: str) -> int:
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def _letters(text: Column) -> Column:
    """The runs of letters of a text in lower case."""
    return F.split(F.lower(text), r"[^\p{L}\p{M}]+")


def held_out(doc_id: Column) -> Column:
    """Whether a labelled document is left out of the learning, to measure what was learned."""
    return F.pmod(F.xxhash64(doc_id, F.lit(11)), F.lit(5)) == 0


def learn_insults(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> dict[str, list[str]]:
    """By language, the words typical of documents that ``labels`` (doc_id, toxic) call toxic."""
    usable = labels.where("toxic is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = LABELLED / max(usable.count(), LABELLED)
    # At this size the ids are sent to the texts, which stay where they are.
    known = F.broadcast(usable.where(F.pmod(F.xxhash64("doc_id", F.lit(12)), F.lit(1_000_000)) < round(share * 1_000_000)))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    # The empty word stands in every document once, so its counts are those of the documents.
    words = texts.join(known, "doc_id").select("lang", "toxic", F.explode(
        F.array_union(F.array(F.lit("")), _letters(F.coalesce("text", F.lit(""))))).alias("word"))
    counts = words.groupBy("lang", "word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where(F.col("toxic") >= MIN_TOXIC)
    pure = stored(counts.where((F.col("word") == "") | (F.col("toxic") >= MIN_PURITY * F.col("n"))), "insults")
    all_ = pure.where("word = ''").select("lang", F.col("toxic").alias("all"))
    found = pure.where("word <> ''").join(F.broadcast(all_), "lang").where(F.col("toxic") >= MIN_TOXIC_SHARE * F.col("all"))
    insults: dict[str, list[str]] = {}
    for row in found.where(~F.col("word").isin(INSULTS)).orderBy("lang", "word").collect():
        insults.setdefault(row["lang"], []).append(row["word"])
    return insults


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_row: bool = False,
                insults: dict[str, list[str]] | None = None, lang_col: str = "lang") -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, a bit per failed rule.

    ``insults`` by language count besides the English ones.
    ``keep_row`` adds the whole input row as the struct ``row``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = [F.struct("*").alias("row")] if keep_row else []
    kept = ["row"] if keep_row else []
    learned = F.lit(0)
    for lang, terms in (insults or {}).items():
        learned = F.when(F.col(lang_col) == lang, F.size(F.filter(_letters(text), lambda w: w.isin(terms)))).otherwise(learned)
    words = docs.select(F.col(id_col), *row, learned.alias("n_learned"), text.alias("text_"), words_of(F.col(text_col)).alias("words"))
    # A phrase is three consecutive words; its hash stands for it within the document.
    phrase = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    counted = words.select(
        id_col, *kept, "text_", "n_learned", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.filter(F.split("text_", "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_replace("text_", r"[^#*$%&|<>\p{Lu}]+", "").alias("marks"),
        F.when(F.size("words") > 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), phrase)).alias("phrases"))
    ordered = counted.withColumn("ordered", F.sort_array("phrases"))
    repeated = ordered.withColumn("repeated", F.filter("ordered", lambda h, i: h == F.get("ordered", i - 1)))
    # One bit for each repeated hash, modulo 64, spares most other phrases the exact comparison below.
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
    sieved = repeated.withColumn("sieve", F.when(F.size("repeated") > 0, F.aggregate(
        "repeated", F.lit(0).cast("long"), lambda a, h: a.bitwiseOR(bit(h)))))
    places = lambda: F.filter(F.sequence(F.lit(0), F.size("phrases") - 1),
                              lambda i: bit(F.get("phrases", i)).bitwiseAND(F.col("sieve")) != 0)
    likely = sieved.withColumn("likely", F.when(F.col("sieve").isNotNull(), F.sort_array(
        F.transform(places(), lambda i: F.struct(F.get("phrases", i).alias("h"), i.alias("i"))))))
    twice = lambda x, i: (x["h"] == F.get("likely", i - 1)["h"]) | (x["h"] == F.get("likely", i + 1)["h"])
    found = likely.withColumn("places", F.sort_array(F.transform(F.filter("likely", twice), lambda x: x["i"])))
    # Each repeated phrase adds the words that the one before it did not cover.
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("places", start, lambda a, p: F.struct(
        p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")), lambda a: a["n"])
    initials = "".join(sorted({word[0] for word in INSULTS}))
    insult = rf"(?i)\b(?=[{initials}])(?:{'|'.join(INSULTS)})\b"
    measures = F.struct(
        "n_words", "word_chars",
        F.length(F.regexp_replace("marks", r"\p{Lu}+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
        F.length(F.regexp_replace("marks", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        (F.regexp_count("text_", F.lit(insult)) + F.col("n_learned")).cast("long").alias("n_insults"))
    # Emitting the measurements through a generator keeps a later filter on them above this step:
    # merged into it, the optimizer would repeat the array expressions within each other.
    measured = found.select(id_col, *kept, F.inline(F.array(measures)))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes.

    The ledger is first counted by its failure bits, so at most one row per
    combination of rules is compared with the rules.
    """
    mask = policy_mask(policy)
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if mask >> i & 1])
    return (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
            .select("bits", "n", F.inline(rules)).groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("removed_by_it_alone")))
