"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from indicata.session import checkpoint_root

ROWS_PER_PARTITION = 200_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, in no more partitions than its rows ask for.

    Work in rounds is left with few rows soon; in one partition they are joined
    and grouped without a shuffle."""
    return _stored(df)[0]


def _stored(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Also returns ``rows`` and the other metrics of ``df``, which are taken while
    it is written and so need no job of their own."""
    seen = Observation()
    df = df.observe(seen, F.count(F.lit(1)).alias("rows"), *metrics).checkpoint()
    return df.coalesce(seen.get.get("rows", 0) // ROWS_PER_PARTITION + 1), seen.get


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), two longs: root is the
    smallest node that can be reached.

    Each pass hangs all larger neighbours of a node below its smallest
    neighbour, then all smaller ones, until every node hangs below its root.
    The number of passes grows with the logarithm of the longest path, and a
    node with very many links only meets aggregates and joins that Spark splits.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links)
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _hang(both, links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        links, new = _stored(
            _hang(links, links.select(F.col("a").alias("node"), F.col("b").alias("other"))),
            F.bit_xor(F.xxhash64("a", "b")).alias("content"),
            F.sum(F.col("b").cast("decimal(38,0)")).alias("sum"),
        )
        if new == state:
            break
        state = new
    below = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return below.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root"))).groupBy("node").agg(F.min("root").alias("root"))


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Links from each ``other`` of (node, other), and from the node itself, to
    the smallest neighbour of the node."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    hung = moved.join(smallest, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    own = smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return hung.unionByName(own).where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
