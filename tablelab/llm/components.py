"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.sources.storage import write_new_table


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and itself: only larger neighbours, or only smaller ones."""
    if larger:
        around = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        moved = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        linked = pairs.join(least, "a")
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, root).

    Columns ``a`` and ``b`` of ``pairs`` hold the ends of a link. Links are moved
    towards the smallest node, in turn from larger and from smaller neighbours,
    until every node points straight at its root. The number of turns grows with
    the logarithm of the longest chain. Each turn is a written table, so a lost
    executor costs one turn at most. Isolated nodes don't appear.
    """
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    state, now = None, write_new_table(pairs, "links")
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        now = write_new_table(_star(_star(now, larger=True), larger=False), "links")
