"""Connected components of a link table, by alternating star operations.

Each round ties every node's neighbours to the smallest one, first upwards, then
downwards, until all nodes of a component hang on its smallest member. A node's
neighbours are never gathered: minima are aggregated, then joined to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actspark.session import checkpoint


def _star(links: DataFrame, upwards: bool) -> DataFrame:
    """Tie the larger (``upwards``) or the smaller neighbours of each node, and itself, to its minimum."""
    if upwards:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        tied = links.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        others = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tied = others.unionByName(lowest.select("a", F.col("low").alias("b")))
    return tied.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two comparable columns ``a`` and ``b``; direction, repeats and
    loops don't matter, and rows with a null are no links. Returns ``node`` and
    ``component`` for every node with a link but the smallest of each component.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = checkpoint(links)
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        links = checkpoint(_star(_star(links, upwards=True), upwards=False))
