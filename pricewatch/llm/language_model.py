"""Judge documents by the perplexity of an n-gram model trained on trusted text.

The model is an interpolated modified Kneser-Ney trigram model (Chen and
Goodman, 1999).  Its counts, continuation counts and discounts are grouped and
joined in Spark by n-gram, from the whole texts of one half of the trusted documents.

The logarithm of an interpolated probability is a sum of weights: one for each
n-gram that the model knows, one for each context that passes on to lower orders.
A document's score is thus the sum of the weights of its n-grams.  The commonest
n-grams are sent to every executor; the others of each document are joined with
the weights by n-gram, so the model may be of any size.

A large model is made and used in parts.  A part has the n-grams that agree in a
few bits of one word, which is the last of a context.  All that a trigram's weight
depends on is then in its own part, except for the counts of single words.  Only one
part's weights are on disk at a time.

A document is kept while its perplexity is at most a quantile of that of the
trusted documents in its language.  All trusted documents that did not train the
model set the thresholds, as texts the model has not seen.  Words are
blank-separated, ASCII letters in lower case.  A null or blank text has no
perplexity and is not kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import row_key, short_lived, stored
from pricewatch.llm.word_hashes import BASE, hash_text_words

#: N-grams whose weights every executor holds; those of all others are joined.
COMMON = 1_000_000
#: Bits that tell which n-grams a part of the model may know; where many are set, the join gets more rows to drop.
FILTER_BITS = 1 << 28
#: Bytes of trusted text for which the model gets one more part, and the most parts; both are powers of two.
PART_BYTES = 1 << 23
MOST_PARTS = 8
#: The share of trusted documents that the threshold of their language keeps.
KEPT_SHARE = 0.98
#: Trusted documents that a language needs for a threshold of its own.
MIN_TRUSTED = 20
START = 1  # stands for the words before the first
CONTEXT = 2  # stands before the words of a context, whose key so differs from that of the n-gram


def _key(*words: np.ndarray) -> np.ndarray:
    key = np.zeros(len(words[-1]), dtype=np.uint64)
    for w in words:
        key = (key ^ (key >> np.uint64(32))) * np.uint64(BASE) + w
    return key


def _places(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word of some texts: the text's number, the two words before it, and the word."""
    hashes, n_words = hash_text_words([(text or b"").lower() for text in texts])
    text = np.repeat(np.arange(len(n_words)), n_words)
    words = np.full(len(text) + 2 * len(n_words), START, np.uint64)
    at = np.arange(len(text)) + 2 * (text + 1)
    words[at] = hashes
    return text, words[at - 2], words[at - 1], hashes


def _pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time, as the arrays of their words take many times the size of the texts."""
    for frame in frames:
        for at in range(0, len(frame), 250):
            yield frame.iloc[at:at + 250]


def _in_part(words: np.ndarray, part: int, parts: int) -> np.ndarray:
    return words & np.uint64(parts - 1) == np.uint64(part)


@dataclass
class Common:
    """One part's weights of the commonest n-grams, by key, and a bit for each hash of any n-gram of the part."""

    part: int
    parts: int
    unseen: float
    keys: np.ndarray
    gain: np.ndarray
    bits: np.ndarray

    def measure(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words of each text and the sum of the weights held here; text and key of n-grams with weights elsewhere."""
        text, u, v, w = _places(texts)
        ends = np.flatnonzero(_in_part(w, self.part, self.parts))
        n_words = np.bincount(text[ends], minlength=len(texts))
        total, rest = n_words * np.log(self.unseen), []

        def look_up(at: np.ndarray, *words: np.ndarray | np.uint64) -> np.ndarray:
            """Weigh one n-gram at each of these places; returns the places where the model may know it."""
            key = _key(*[word[at] if word.ndim else word for word in words])
            bit = key % np.uint64(FILTER_BITS)
            maybe = (self.bits[bit >> np.uint64(5)] >> (bit & np.uint64(31)) & np.uint64(1)).astype(bool)
            at, key = at[maybe], key[maybe]
            held = np.zeros(len(at), bool)
            if len(self.keys):
                found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                held = self.keys[found] == key
                total[:] += np.bincount(text[at[held]], self.gain[found[held]], len(texts))
            rest.append((text[at[~held]], key[~held]))
            return at

        context = np.uint64(CONTEXT)
        look_up(ends, w)
        # A longer n-gram is known only where the shorter ones in it are.
        at = look_up(np.flatnonzero(_in_part(v, self.part, self.parts)), context, v)
        pairs = np.zeros(len(w), bool)
        pairs[look_up(at, v, w)] = True
        at = look_up(at, context, u, v)
        look_up(at[pairs[at]], u, v, w)
        return n_words, total, *map(np.concatenate, zip(*rest))


@dataclass
class Model:
    """Counts of trigrams by part, the probability of each word, and what comes off the counts."""

    threes: list[DataFrame]
    words: DataFrame
    unseen: float
    off3: list[float]
    off2: list[float]


def _few(counts: DataFrame) -> Counter:
    """How many n-grams occur once, twice, three and four times."""
    return Counter({int(r["n"]): r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()})


def _discounts(found: Counter) -> list[float]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more."""
    n1, n2, n3, n4 = (max(1, found[i]) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), i - 0.05) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def _discounted(counts: DataFrame, discounts: list[float], context: list[str]) -> tuple[DataFrame, DataFrame]:
    """``own``: each n-gram's discounted share of its context; ``left``: what the context gives to lower orders."""
    one, two, more = discounts
    off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    sums = counts.groupBy(*context).agg(F.sum("n").alias("total"), F.sum(off).alias("off"))
    left = sums.withColumn("left", F.col("off") / F.col("total"))
    joined = counts.join(left, context) if context else counts.crossJoin(left)  # without context, ``left`` is one row
    return joined.withColumn("own", (F.col("n") - off) / F.col("total")), left


def _keyed(rows: DataFrame, words: list[str], n: str, gain: Column, context: bool = False) -> DataFrame:
    @F.pandas_udf("long")
    def key(ngrams: pd.DataFrame) -> pd.Series:
        first = [np.uint64(CONTEXT)] if context else []
        return pd.Series(_key(*first, *[ngrams[w].to_numpy().view(np.uint64) for w in words]).view(np.int64))

    return rows.select(key(F.struct(*words)).alias("key"), F.col(n).alias("n"), gain.cast("float").alias("gain"))


def _pairs(three: DataFrame) -> DataFrame:
    return three.groupBy("v", "w").agg(F.count("*").alias("n"))


def train(texts: DataFrame, keep: Callable[[DataFrame, str], DataFrame], part_bytes: int = PART_BYTES) -> Model:
    """Count the n-grams of all words of ``text``; ``keep`` stores the counts."""
    spark = texts.sparkSession
    threes, twos, few3, few2 = [], [], Counter(), Counter()
    with short_lived(spark) as keep_texts:
        texts = keep_texts(texts.where("text is not null").select(F.col("text").cast("binary").alias("text")), "trusted")
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = min(MOST_PARTS, 1 << (size // part_bytes).bit_length())
        for part in range(parts):
            def trigrams(frames: Iterator[pd.DataFrame], part: int = part) -> Iterator[pd.DataFrame]:
                for frame in _pieces(frames):
                    _, u, v, w = _places(frame["text"])
                    here = _in_part(v, part, parts)
                    yield pd.DataFrame({"u": u[here].view(np.int64), "v": v[here].view(np.int64), "w": w[here].view(np.int64)})

            places = texts.mapInPandas(trigrams, "u long, v long, w long")
            threes.append(keep(places.groupBy("u", "v", "w").agg(F.count("*").alias("n")), "model"))
            twos.append(keep_texts(_pairs(threes[-1]), "model"))
            few3 += _few(threes[-1])
            few2 += _few(twos[-1])
        one = keep(reduce(DataFrame.unionByName, twos).groupBy("w").agg(F.count("*").alias("n")), "model")
    own, left = _discounted(one, _discounts(_few(one)), [])
    rest = left.first()["left"] or 1.0
    unseen = rest / (one.count() + 1)  # the unknown word is one more of the vocabulary
    words = keep(own.select("w", "n", (F.col("own") + unseen).alias("p")), "model")
    return Model(threes, words, unseen, _discounts(few3), _discounts(few2))


def weigh(model: Model, part: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(key, n, gain) of one part of the model.

    ``gain`` is what an n-gram adds to the logarithm of the probability that lower
    orders give its last word, or what a context adds to that of any word after it.
    """
    lower = F.col("left") * F.col("p")
    own3, left2 = _discounted(model.threes[part], model.off3, ["u", "v"])
    here = F.col("w").bitwiseAND(F.lit(len(model.threes) - 1)) == part
    with short_lived(model.words.sparkSession) as keep_pairs:
        own2, left1 = _discounted(keep_pairs(_pairs(model.threes[part]), "model"), model.off2, ["v"])
        p2 = keep_pairs(own2.join(model.words.select("w", "p"), "w").select(
            "v", "w", "n", (F.col("own") + lower).alias("p"), F.log1p(F.col("own") / lower).alias("gain")), "model")
        return keep(reduce(DataFrame.unionByName, [
            _keyed(model.words.where(here), ["w"], "n", F.log(F.col("p") / model.unseen)),
            _keyed(p2, ["v", "w"], "n", F.col("gain")),
            _keyed(left1, ["v"], "total", F.log("left"), context=True),
            _keyed(left2, ["u", "v"], "total", F.log("left"), context=True),
            _keyed(own3.join(p2.select("v", "w", "p"), ["v", "w"]), ["u", "v", "w"], "n", F.log1p(F.col("own") / lower))]), "model")


def _split(weights: DataFrame, common: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, DataFrame]:
    """Keys and weights of at most ``common`` n-grams, the most frequent ones; the bits of all; the table of the others."""
    step = F.floor(8 * F.log2("n"))
    least, held = None, 0
    for r in sorted(weights.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += r["count"]
        if held > common:
            break
        least = r["step"]
    often = F.lit(False) if least is None else step >= least
    # Arrow columns, as a list of Row objects would take many times their size on the driver.
    found = weights.where(often).select("key", "gain").toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    bit = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = weights.select(F.shiftright(bit, 5).cast("int").alias("at"), F.expr("shiftleft(1L, cast(key & 31 as int))").alias("bit"))
    set_ = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    all_ = np.zeros(FILTER_BITS // 32, np.uint32)
    all_[set_["at"].to_numpy()] = set_["bits"].to_numpy().astype(np.uint32)
    return keys[order], found["gain"].to_numpy()[order], all_, weights.where(~often).select("key", "gain")


def _score_part(texts: DataFrame, model: Model, part: int, common: int) -> DataFrame:
    """(row_, n_words, total): what one part of the model adds to each text's words and logarithm."""
    with short_lived(texts.sparkSession) as keep:
        keys, gain, bits, rest = _split(weigh(model, part, keep), common)
        shared = texts.sparkSession.sparkContext.broadcast(Common(part, len(model.threes), model.unseen, keys, gain, bits))

        def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in _pieces(frames):
                row = frame["row_"].to_numpy()
                n_words, total, text, key = shared.value.measure(frame["text"])
                # The sums of a text take part in the join under a key that spreads them; they match nothing that counts.
                yield pd.DataFrame({"row_": row, "key": row, "sums": True, "n_words": n_words, "total": total})
                yield pd.DataFrame({"row_": row[text], "key": key.view(np.int64), "sums": False, "n_words": 0, "total": 0.0})

        schema = "row_ long, key long, sums boolean, n_words long, total double"
        elsewhere = F.when(F.col("sums"), 0.0).otherwise(F.coalesce(F.col("gain").cast("double"), F.lit(0.0)))
        found = []
        for half in ("row_ & 1 = 0", "row_ & 1 = 1"):  # one after the other, as the n-grams take more space than the texts
            found.append(stored(texts.where(half).mapInPandas(measure, schema).join(rest, "key", "left").groupBy("row_").agg(
                F.sum("n_words").alias("n_words"), F.sum(F.col("total") + elsewhere).alias("total")), "perplexity"))
        shared.destroy()
    return found[0].unionByName(found[1])


def perplexities(texts: DataFrame, model: Model, common: int = COMMON) -> DataFrame:
    """The rows of ``texts`` (id, lang, text) with the perplexity of their ``text`` in its place."""
    rows = texts.withColumn("row_", row_key("id", "text"))
    words = rows.select("row_", F.col("text").cast("binary").alias("text"))
    parts = len(model.threes)
    found = [_score_part(words, model, part, common // parts) for part in range(parts)]
    # Repeated rows share a key; their words and logarithms are both summed, so the mean holds for each.
    sums = reduce(DataFrame.unionByName, found).groupBy("row_").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
    return rows.drop("text").join(sums, "row_", "left").select(
        *[c for c in texts.columns if c != "text"],
        F.when(F.col("n_words") > 0, F.exp(-F.col("total") / F.col("n_words"))).alias("perplexity"))


def judge_documents(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", kept_share: float = KEPT_SHARE, common: int = COMMON,
                    part_bytes: int = PART_BYTES) -> DataFrame:
    """(id, lang, perplexity, threshold, kept) for every document; ``trusted_ids`` (id) names the trusted ones.

    Languages with few trusted documents take the threshold of all languages.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    trusted = trusted_ids.select("id").distinct()
    half = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(2))
    with short_lived(docs.sparkSession) as keep:
        model = train(source.join(trusted.where(half == 0), "id", "left_semi"), keep, part_bytes)
        scored = stored(perplexities(source, model, common), "perplexity")
    known = scored.where("perplexity is not null").join(trusted.where(half == 1), "id")
    limit = F.percentile_approx("perplexity", F.lit(kept_share), F.lit(10_000)).alias("own")
    by_lang = known.groupBy("lang").agg(limit, F.count("*").alias("n")).where(F.col("n") >= MIN_TRUSTED)
    general = known.agg(limit).first()["own"]
    threshold = F.coalesce("own", F.lit(general).cast("double"))
    judged = scored.join(by_lang.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left")
    return judged.select("id", "lang", "perplexity", threshold.alias("threshold"),
                         F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"))
