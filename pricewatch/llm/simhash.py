"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Documents with equal fingerprints are one node.  Two fingerprints that differ
in at most b bits agree on at least one of b + 1 blocks of bits, so nodes are
dealt out by block value.  Within each bucket the fingerprints form a binary
trie that is joined with itself: pairs of trie nodes descend together, add up
the bits in which they differ and are dropped once these exceed b.

A null or blank text has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import row_key, stored
from pricewatch.llm.components import connected_components

#: A bucket with more fingerprints than this is dealt out again by further bits.
BUCKET_ROWS = 20_000
#: Pairs of trie nodes that are compared at once.
PAIRS_AT_ONCE = 500_000
#: For each byte value, its eight bits from the lowest.
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included, as a signed number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    spans = zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text.cast("binary"))


def split_bits(bits: int, parts: int) -> list[int]:
    """The set bits of a mask in ``parts`` masks of nearly equal size (fewer if there are fewer bits)."""
    places = [i for i in range(64) if bits >> i & 1]
    chunks = [places[len(places) * i // parts:len(places) * (i + 1) // parts] for i in range(parts)]
    return [sum(1 << i for i in chunk) for chunk in chunks if chunk]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``root`` names each element's smallest member, before and after."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def trie_components(fps: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first one of its bucket that links within ``max_bits`` lead to.

    ``fps`` (unsigned) are distinct and sorted within the buckets [start, end).
    """
    root = np.arange(len(fps))
    none = np.zeros(len(starts), dtype=np.int64)
    todo = [(63, np.stack([starts, ends, starts, ends, none]))]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        a0, a1, b0, b1, differ = pairs
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaf], b0[leaf]
        near = np.bitwise_count(fps[i] ^ fps[j]) <= max_bits
        _unite(root, i[near], j[near])
        # Two nodes whose fingerprints are all linked already have nothing to add.
        changes = np.concatenate(([0], np.cumsum(root[1:] != root[:-1])))
        done = (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0]) & (root[a0] == root[b0])
        a0, a1, b0, b1, differ = pairs[:, ~leaf & ~done]
        if not len(a0):
            continue
        ones = np.concatenate(([0], np.cumsum((fps >> np.uint64(bit)) & np.uint64(1)))).astype(np.int64)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        itself = a0 == b0
        across = np.concatenate([np.stack([a0, am, bm, b1, differ + 1]),
                                 np.stack([am, a1, b0, bm, differ + 1])[:, ~itself]], axis=1)
        along = np.concatenate([np.stack([a0, am, b0, bm, differ]), np.stack([am, a1, bm, b1, differ])], axis=1)
        for children in (across, along):  # the last is taken first: near relatives link up before distant ones meet
            c0, c1, d0, d1, n = children
            keep = (c1 > c0) & (d1 > d0) & (n <= max_bits) & ~((c0 == d0) & (c1 - c0 == 1))
            if keep.any():
                todo.append((bit - 1, children[:, keep]))
    return root


def near_links(nodes: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (src, dst) that connect all nodes (fp distinct, node) within ``max_bits`` of each other.

    Each bucket gives at most one link per node, enough to connect what is near.
    """
    full = (1 << 64) - 1
    masks = split_bits(full, max_bits + 1)
    dealt = nodes.select("fp", "node", F.explode(F.array(*[F.lit(signed(m)).cast("long") for m in masks])).alias("mask"))
    dealt = dealt.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
    ready = []
    while True:
        # Large buckets agree on the mask's bits already: their members agree on a block of the others, too.
        deeper = {m: [m | part for part in split_bits(full & ~m, max_bits + 1)] for m in masks if m != full}
        large = dealt.groupBy("mask", "value").count().where(F.col("count") > bucket_rows).select("mask", "value")
        large = stored(large.where(F.col("mask").isin([signed(m) for m in deeper])), "buckets")
        if large.isEmpty():
            ready.append(dealt)
            break
        ready.append(dealt.join(large, ["mask", "value"], "left_anti"))
        next_masks = F.create_map(*[x for m, parts in deeper.items() for x in (
            F.lit(signed(m)).cast("long"), F.array(*[F.lit(signed(p)).cast("long") for p in parts]))])
        dealt = (dealt.join(large, ["mask", "value"], "left_semi")
                 .select("fp", "node", F.explode(next_masks[F.col("mask")]).alias("mask"))
                 .withColumn("value", F.col("fp").bitwiseAND(F.col("mask"))))
        masks = sorted({p for parts in deeper.values() for p in parts})
    buckets = ready[0]
    for more in ready[1:]:
        buckets = buckets.unionByName(more)

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows, last in _with_last(frames):
            if rest is not None:
                rows = pd.concat([rest, rows], ignore_index=True)
            if not len(rows):
                continue
            mask, value = rows["mask"].to_numpy(), rows["value"].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1]))))
            whole = len(rows) if last else starts[-1]  # the last bucket may go on in the next batch
            rest = rows.iloc[whole:]
            rows, starts = rows.iloc[:whole], starts[starts < whole]
            if not len(rows):
                continue
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, whole)))
            fps = rows["fp"].to_numpy().astype(np.uint64)
            order = np.lexsort((fps, group))
            root = trie_components(fps[order], starts, np.append(starts[1:], whole), max_bits)
            node = rows["node"].to_numpy()[order]
            linked = root != np.arange(len(root))
            yield pd.DataFrame({"src": node[root[linked]], "dst": node[linked]})

    return (buckets.repartition("mask", "value").sortWithinPartitions("mask", "value")
            .mapInPandas(link, "src long, dst long"))


def _with_last(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Each frame, with whether it is the last."""
    held = None
    for frame in frames:
        if held is not None:
            yield held, False
        held = frame
    if held is not None:
        yield held, True


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(id, fp, component): each document's fingerprint and the smallest id that links lead to.

    ``id_col`` holds longs; documents with a null id are fingerprinted and get
    the component of their fingerprint, but do not name it.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")), "simhash")
    nodes = stored(prints.groupBy("fp").agg(F.min("id").alias("node")), "simhash")
    groups = connected_components(near_links(nodes.where("node is not null"), max_bits, bucket_rows))
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    return prints.join(named, "fp").select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, all columns kept.

    Rows are told apart by id and text, so repeated rows count as copies and
    rows without an id stay separate documents (they come last in a group).
    """
    key = row_key(id_col, text_col)
    keyed = docs.select(key.alias("key_"), F.col(text_col).alias("text_"))
    found = near_duplicates(keyed, "key_", "text_", shingle, max_bits).select(F.col("id").alias("key_"), "component")
    ids = docs.select(key.alias("key_"), F.struct(
        F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), key.alias("key")).alias("rank_"))
    first = found.distinct().join(ids, "key_").groupBy("component").agg(F.min("rank_").alias("rank_"))
    chosen = first.select(F.col("rank_")["key"].alias("key_"))
    rows = docs.select(key.alias("key_"), F.struct("*").alias("row_"))
    return rows.join(chosen, "key_").dropDuplicates(["key_"]).select("row_.*")
