"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst: long); a component is named by its smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate: each hangs
    a node's neighbours on its smallest neighbour, so the links shrink to stars
    in a logarithmic number of rounds.  A node with very many links is only
    ever aggregated or joined, never gathered.  Nulls, loops and repeated links
    are ignored.
    """
    edges = stored(links.where("src <> dst").select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
                   .distinct(), "components")
    before = None
    while True:
        both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
            edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(least, "u").where("v > u and v <> m")
                 .select(F.col("m").alias("lo"), F.col("v").alias("hi")).distinct())
        # Each node keeps its smallest lower neighbour; its other lower neighbours hang on that one.
        lower = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(lower, "hi").select("m", F.inline(F.array(
                    F.struct(F.col("hi").alias("n")), F.struct(F.col("lo").alias("n")))))
                 .where("n <> m").select(F.col("m").alias("lo"), F.col("n").alias("hi")).distinct())
        edges = stored(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Stars only: every remaining link joins a node to the smallest of its component.
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
