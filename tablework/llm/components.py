"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import stored


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node's smaller neighbours, and the node, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").union(least.select("a", F.col("least").alias("b"))).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that isn't a root itself.

    ``links`` has node columns ``a`` and ``b`` in either order; repeats and
    self-links do no harm.  Stars are contracted in turn until nothing changes.
    A node's links are never gathered in one place, only their minimum, and
    every round is stored, so a lost executor costs one round at most.
    """
    greater, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(links.where("a <> b").select(greater, smaller).distinct(), "links")
    state = None
    while True:
        # equal sets of links have equal counts and sums of hashes
        last, state = state, now.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now = stored(_small_star(_large_star(now)), "links")
