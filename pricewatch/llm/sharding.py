"""Cut a corpus into shards of near-equal bytes along its metadata, as the leaves of a k-d tree.

Documents with equal texts are one point of the tree and always share a shard.
From the root on, each node is split across its widest metadata dimension at
the weighted median (or the fraction its leaves need) until every shard has a
leaf.  Medians come from sums over bounded grids, so the driver sees the same
amount of data whatever the size of the corpus.

Points too heavy to balance by a cut are placed one by one, and the cut of the
light ones makes up for them; a point as large as a shard gets its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewatch.llm.common import stored

#: Metadata that documents are sorted by; text and number columns may be named.
DIMENSIONS = ("lang", "source", "n_chars")
#: Cells of the grid along each dimension, and of the order among points that share a cell.
CELLS = 1024
#: A point is heavy from this share of a shard on, so there are at most as many heavy points a shard.
HEAVY = 1 / 64


@dataclass
class Node:
    """``shards`` leaves from ``first`` on; an inner node sends points below (cell, tie) of ``dim`` to the left."""

    first: int
    shards: int
    dim: int = 0
    cell: int = 0
    tie: int = 0
    below: list["Node"] = field(default_factory=list)


def leaf_nodes(tree: Node, cells: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """For each point (a row of cells) the first shard of the node that it falls into."""
    result = np.full(len(ties), tree.first)
    if tree.below:
        left = (cells[:, tree.dim] < tree.cell) | ((cells[:, tree.dim] == tree.cell) & (ties < tree.tie))
        for side, child in zip((left, ~left), tree.below):
            result[side] = leaf_nodes(child, cells[side], ties[side])
    return result


def _number(column: Column, kind: str) -> Column:
    """A number in the column's order; of texts, the first six bytes count."""
    if kind == "string":
        start = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0")
        return F.coalesce(F.conv(start, 16, 10).cast("double"), F.lit(-1.0))
    return F.coalesce(F.nanvl(column.cast("double"), F.lit(None)), F.lit(-1.0))


def _located(tree: Node, dims: int):
    @F.pandas_udf("int")
    def node(cells: pd.Series, ties: pd.Series) -> pd.Series:
        grid = np.array(cells.tolist(), dtype=np.int64).reshape(-1, dims)
        return pd.Series(leaf_nodes(tree, grid, ties.to_numpy()), dtype="int32")

    return node


def _choose_heavy(weights: np.ndarray, crossing: int, want: float, total: float) -> int:
    """How many heavy points, in order, go left: as many as lie before the cut, unless either side would overflow."""
    upto = np.concatenate(([0.0], np.cumsum(weights)))
    over = np.maximum(upto - want, 0) + np.maximum((upto[-1] - upto) - (total - want), 0)
    best = np.flatnonzero(over <= over.min() + 1e-9)
    return int(best[np.argmin(np.abs(best - crossing))])


def assign_shards(points: DataFrame, shards: int, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """(key, shard) for points with ``key``, ``weight`` and the named dimensions, keys distinct."""
    kinds = dict(points.dtypes)
    numbers = [_number(F.col(d), kinds[d]) for d in dims]
    plain = stored(points.select("key", "weight", F.array(*numbers).alias("at"),
                                 F.pmod(F.xxhash64("key"), F.lit(CELLS * CELLS)).alias("tie")), "shards")
    total = plain.agg(F.sum("weight")).first()[0]
    if total is None:
        return plain.select("key", F.lit(0).alias("shard"))
    steps = [i / CELLS for i in range(1, CELLS)]
    grids = [np.unique(g) for g in plain.agg(*[F.percentile_approx(F.col("at")[i], steps, 10 * CELLS)
                                               for i in range(len(dims))]).first()]

    @F.pandas_udf("array<int>")
    def cells_of(at: pd.Series) -> pd.Series:
        values = np.array(at.tolist(), dtype=float).reshape(-1, len(grids))
        return pd.Series(list(np.stack([np.searchsorted(g, values[:, i]) for i, g in enumerate(grids)], axis=1).astype("int32")))

    placed = stored(plain.select("key", "weight", "tie", cells_of("at").alias("cells")), "shards")
    heavy = placed.where(F.col("weight") >= total * HEAVY / shards).toPandas().sort_values(["weight", "key"], ascending=False)
    light = placed.where(F.col("weight") < total * HEAVY / shards)
    own, rest = {}, total
    while len(heavy) > len(own) and shards - len(own) > 1 and heavy["weight"].iloc[len(own)] >= rest / (shards - len(own)):
        rest -= heavy["weight"].iloc[len(own)]
        own[heavy["key"].iloc[len(own)]] = len(own)
    heavy = heavy.iloc[len(own):].reset_index(drop=True)
    root = Node(len(own), shards - len(own))
    heavy_node = np.full(len(heavy), root.first)
    heavy_cells = np.array(heavy["cells"].tolist(), dtype=np.int64).reshape(-1, len(dims))
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        node = _located(root, len(dims))("cells", "tie").alias("node")
        sums = light.select(node, "weight", F.posexplode("cells").alias("dim", "cell")).groupBy("node", "dim", "cell").agg(
            F.sum("weight").alias("weight")).toPandas()
        cuts = {}
        for n in level:
            mine, here = heavy_node == n.first, sums[sums["node"] == n.first]
            grid = np.zeros((len(dims), CELLS + 1))
            np.add.at(grid, (here["dim"].to_numpy(int), here["cell"].to_numpy(int)), here["weight"].to_numpy(float))
            # Cells hold equal shares of all points, so their number measures width alike in every dimension.
            used = [np.flatnonzero(g) for g in grid]
            n.dim = int(np.argmax([(u[-1] - u[0]) / max(1, len(grids[i])) if len(u) else 0 for i, u in enumerate(used)]))
            along, own_weights = grid[n.dim], heavy["weight"].to_numpy(float)
            order = np.flatnonzero(mine)[np.lexsort((heavy["tie"].to_numpy()[mine], heavy_cells[mine, n.dim]))]
            whole = along.sum() + own_weights[mine].sum()
            want = whole * (n.shards // 2) / n.shards
            both = along + np.bincount(heavy_cells[order, n.dim], own_weights[order], CELLS + 1)
            before = int(np.searchsorted(heavy_cells[order, n.dim], np.searchsorted(np.cumsum(both), want)))
            left = _choose_heavy(own_weights[order], before, want, whole)
            want = min(max(want - own_weights[order[:left]].sum(), 0.0), along.sum())
            upto = np.cumsum(along)
            n.cell = int(np.searchsorted(upto, want))
            cuts[n.first] = (n, want - (upto[n.cell - 1] if n.cell else 0.0))
            half = n.shards // 2
            heavy_node[order[left:]] = n.first + half
        # Within the cell that holds the median, points are cut in a fixed order of their own.
        crossing = F.create_map(*[F.lit(x) for n in level for x in (n.first, n.dim * (CELLS + 1) + n.cell)])
        for digit in (CELLS, 1):
            begun = F.create_map(*[F.lit(x) for n in level for x in (n.first, n.tie // CELLS)])
            inside = light.select(node, "weight", "tie", F.posexplode("cells").alias("dim", "cell")).where(
                crossing[F.col("node")] == F.col("dim") * (CELLS + 1) + F.col("cell"))
            if digit == 1:
                inside = inside.where(F.floor(F.col("tie") / CELLS) == begun[F.col("node")])
            fine = inside.groupBy("node", F.pmod(F.floor(F.col("tie") / digit), F.lit(CELLS)).alias("step")).agg(
                F.sum("weight").alias("weight")).toPandas()
            for first, (n, want) in cuts.items():
                here = fine[fine["node"] == first]
                along = np.bincount(here["step"].to_numpy(int), here["weight"].to_numpy(float), CELLS)
                upto = np.cumsum(along)
                step = min(int(np.searchsorted(upto, want)), CELLS - 1)
                n.tie += step * digit
                cuts[first] = (n, want - (upto[step - 1] if step else 0.0))
        for n in level:
            half = n.shards // 2
            n.below = [Node(n.first, half), Node(n.first + half, n.shards - half)]
        level = [child for n in level for child in n.below]
    spark = points.sparkSession
    chosen = [*own.items(), *zip(heavy["key"], heavy_node.tolist())]
    single = spark.createDataFrame([(k, int(s)) for k, s in chosen], f"key {kinds['key']}, shard int")
    return light.select("key", _located(root, len(dims))("cells", "tie").alias("shard")).unionByName(single)


def text_key(text: Column) -> Column:
    """Equal for equal texts; a null text counts as an empty one."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def text_bytes(text: Column) -> Column:
    """Bytes of the text in UTF-8 and eight for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shard_texts(docs: DataFrame, shards: int, dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """(key, shard) for each distinct text, from rows with ``key``, ``size`` and the dimensions.

    A text's metadata is the smallest value among its copies.
    """
    points = docs.groupBy("key").agg(F.sum("size").alias("weight"), *[F.min(d).alias(d) for d in dims])
    return assign_shards(points, shards, dims)


def number_rows(docs: DataFrame, rows_at_once: int = 100_000) -> DataFrame:
    """Add ``slot``: 0, 1, 2... within each ``shard``, in parts of about ``rows_at_once`` rows that are numbered side by side."""
    parts = max(1, -(-docs.count() // rows_at_once))
    dealt = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "part", F.coalesce(before, F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    return dealt.withColumn("own", own).join(starts, ["shard", "part"]).withColumn(
        "slot", F.col("start") + F.col("own")).drop("part", "own", "start")


def shard_documents(docs: DataFrame, shards: int, text_col: str = "text", dims: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """All columns of the documents and their ``shard`` (an existing column of that name is replaced)."""
    small = stored(docs.select(text_key(F.col(text_col)).alias("key"), text_bytes(F.col(text_col)).alias("size"), *dims), "shards")
    found = shard_texts(small, shards, dims)
    rows = docs.drop("shard").select(text_key(F.col(text_col)).alias("key"), F.struct("*").alias("row"))
    return rows.join(found, "key").select("row.*", "shard")
