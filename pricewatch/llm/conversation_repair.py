"""Repair of conversations to an optional system turn followed by user and assistant in turn.

Each turn is kept (K, free), given the role that fits its place (R, costs 2) or
deleted (D, costs 3); an empty turn of the missing role can be inserted anywhere
(I, costs 2).  Blank and repeated turns must go; a truncated turn that stays costs
1 more.  The audit of a conversation is the cheapest list of edits, and among
equally cheap ones the first in ASCII order.

The lists of edits that compete while a conversation is read share their
beginnings: each is a linked node that knows its 1st, 2nd, 4th ... ancestor and a
rolling hash of its letters.  Two lists are compared by searching their longest
common beginning over these ancestors.

Conversations are read turn by turn, in batches.  In memory stay the edits that
are still undecided and a digest for each different turn of the conversation at
hand.  Its text must pass through one task, as a digest of it has to.  Turns
follow each other by turn number (null first), then role and text.  A null role
or text counts as one space; turns without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import BLANK_CHARS

PRIME = (1 << 61) - 1
BASE = 1_000_003
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: What has been kept so far: nothing, a system turn, or turns that end with the user or the assistant; with the
#: roles that may follow and where they lead.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: Any state is at most so much dearer to go on from than another one, so states beyond that are given up.
MARGIN = 8
#: After so many turns the beginning that all remaining lists of edits share is written out.
SETTLE = 1000


class Edits:
    """A list of edits: the last letter, linked to the list before it."""

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter, self.length, self.hash, self.up = letter, 0, 0, []
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * BASE + ord(letter)) % PRIME
            self.up.append(before)
            while len(self.up[-1].up) >= len(self.up):
                self.up.append(self.up[-1].up[len(self.up) - 1])

    def first(self, length: int) -> Edits:
        """The list of the first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def letters(self, after: Edits) -> str:
        """The letters that follow the beginning ``after``."""
        node, found = self, []
        while node is not after:
            found.append(node.letter)
            node = node.up[0]
        return "".join(reversed(found))


def same(a: Edits, b: Edits) -> bool:
    """Whether two lists of one length are equal; equal hashes are verified letter by letter up to a shared node."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def parting(a: Edits, b: Edits) -> tuple[Edits, Edits]:
    """The shortest beginnings of two lists that differ, or equal ones where one list begins the other."""
    length = min(a.length, b.length)
    a, b = a.first(length), b.first(length)
    if not same(a, b):
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and not same(a.up[k], b.up[k]):
                a, b = a.up[k], b.up[k]
    return a, b


def better(a: tuple[int, Edits], b: tuple[int, Edits] | None) -> bool:
    """Whether cost and edits ``a`` are cheaper than ``b``, or as cheap and earlier in ASCII order."""
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    x, y = parting(a[1], b[1])
    return (x.letter, a[1].length) < (y.letter, b[1].length)


class Audit:
    """The cheapest edits of the turns read so far, for each state they can end in."""

    def __init__(self):
        self.root = Edits()
        self.best: dict[str, tuple[int, Edits]] = {"": (0, self.root)}
        self.settled: list[str] = []
        self.turns = 0

    def offer(self, best: dict, state: str, cost: int, before: Edits, letter: str) -> None:
        held = best.get(state)
        if held is None or cost <= held[0]:
            found = (cost, Edits(before, letter))
            if better(found, held):
                best[state] = found

    def inserted(self) -> dict[str, tuple[int, Edits]]:
        """The states with any inserts that lead on from them; a second insert completes a pair."""
        best = dict(self.best)
        for source in ("", "s", "a", "u", "a"):
            if source in best:
                cost, edits = best[source]
                target = "a" if source == "u" else "u"
                self.offer(best, target, cost + INSERT, edits, "I")
        return best

    def read(self, initial: str, must_go: bool, truncated: bool) -> None:
        best: dict[str, tuple[int, Edits]] = {}
        for state, (cost, edits) in self.inserted().items():
            self.offer(best, state, cost + DELETE, edits, "D")
            if not must_go:
                stays = cost + (TRUNCATED if truncated else 0)
                for role, target in NEXT[state].items():
                    if role == initial:
                        self.offer(best, target, stays, edits, "K")
                    elif role in ROLES:
                        self.offer(best, target, stays + RENAME, edits, "R")
        least = min(cost for cost, _ in best.values())
        self.best = {state: held for state, held in best.items() if held[0] <= least + MARGIN}
        self.turns += 1
        if self.turns % SETTLE == 0:
            self.settle()

    def settle(self) -> None:
        """Write out the beginning that all lists share and link only what follows it."""
        lists = [edits for _, edits in self.best.values()]
        shared = lists[0]
        for other in lists[1:]:
            a, b = parting(shared, other)
            shared = a if same(a, b) else a.up[0]
        self.settled.append(shared.letters(self.root))
        root = Edits()
        for state, (cost, edits) in self.best.items():
            node = root
            for letter in edits.letters(edits.first(shared.length)):
                node = Edits(node, letter)
            self.best[state] = (cost, node)
        self.root = root

    def result(self) -> tuple[int, str]:
        """The cost and the letters of the best complete list."""
        ends = self.inserted()
        best = None
        for state in ("", "a"):
            if state in ends and better(ends[state], best):
                best = ends[state]
        return best[0], "".join(self.settled) + best[1].letters(self.root)


class Conversation:
    """Counts of faults and the audit of one conversation, turn by turn."""

    def __init__(self):
        self.audit, self.seen, self.last = Audit(), set(), None
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.low = self.high = None
        self.numbers = 0

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.numbers += 1
        words = text.rstrip(BLANK_CHARS)
        digest = hashlib.sha256(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
        blank, repeated = not words, digest in self.seen
        self.seen.add(digest)
        truncated = not blank and not repeated and words[-1] not in ".!?"
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += truncated
        initial = role[:1]
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        self.audit.read(initial, blank or repeated, truncated)

    def row(self, conv_id) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.numbers
        return (conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.audit.result())


AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The rows of all batches; nulls of whole-number columns are None."""
    for batch in batches:
        yield from zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns))


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in AUDIT.split(", ")]
    done, held, conversation = [], None, None
    for conv_id, turn, role, text in _rows(batches):
        if conversation is None or conv_id != held:
            if conversation is not None:
                done.append(conversation.row(held))
            held, conversation = conv_id, Conversation()
            if len(done) >= 1000:
                yield pd.DataFrame(done, columns=names, dtype=object)
                done = []
        conversation.read(turn, role, text)
    if conversation is not None:
        done.append(conversation.row(held))
    yield pd.DataFrame(done, columns=names, dtype=object)


def _turns(turns: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, the cheapest edits and their cost.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow each other.
    """
    ordered = _turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(_audit, AUDIT)


REPAIRED = "conv_id long, position long, role string, text string"


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "position", "role", "text"]
    out: list[tuple] = []
    held, audit, at, position, last = None, "", 0, 0, ""

    def keep(role: str, text: str) -> None:
        nonlocal position, last
        out.append((held, position, role, text))
        position, last = position + 1, role[:1]

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            keep(ROLES["a" if last == "u" else "u"], "")
            at += 1

    for conv_id, edits, _, role, text in _rows(batches):
        if edits is not None:
            insert()
            held, audit, at, position, last = conv_id, edits, 0, 0, ""
            continue
        insert()
        if audit[at] == "K":
            keep(role, text)
        elif audit[at] == "R":
            keep(ROLES["a" if last == "u" else "u"], text)
        at += 1
        if len(out) >= 1000:
            yield pd.DataFrame(out, columns=names)
            out.clear()
    insert()
    yield pd.DataFrame(out, columns=names)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of their conversation's audit, numbered by ``position``.

    The rows of a conversation follow each other in order within one partition.
    """
    # The audit of a conversation arrives as a row ahead of its turns: joined to them, it would be repeated for each.
    heads = audits.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in
                                                (("turn", "long"), ("role", "string"), ("text", "string"))])
    body = _turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    ordered = heads.unionByName(body).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").desc_nulls_last(), "turn", "role", "text")
    return ordered.mapInPandas(_apply, REPAIRED)


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, digest, done = None, None, []
    for conv_id, position, role, text in _rows(batches):
        if position == 0:
            if digest is not None:
                done.append((held, digest.hexdigest()))
            held, digest = conv_id, hashlib.sha256()
        else:
            digest.update(b"\n")
        digest.update(f"{role}:{text}".encode())
        if len(done) >= 1000:
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"], dtype=object)
            done = []
    if digest is not None:
        done.append((held, digest.hexdigest()))
    yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"], dtype=object)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``."""
    return repaired.mapInPandas(_digest, "conv_id long, repaired_sha256 string")


def report_repairs(turns: DataFrame, audits: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit and the digest of the repaired text for every id of ``conversations``, those without turns included."""
    digests = digest_conversations(repair_conversations(turns, audits))
    ids = conversations.select(F.col("conv_id").cast("long")).distinct().select("conv_id", F.col("conv_id").alias("id"))
    found = ids.join(audits.withColumnRenamed("conv_id", "audited"), F.col("id").eqNullSafe(F.col("audited")), "left")
    found = found.join(digests.withColumnRenamed("conv_id", "digested"), F.col("id").eqNullSafe(F.col("digested")), "left")
    counts = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
              for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
