"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.llm.frames import written


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and itself, to the least of them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if small:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.where("b > a") if not small else both
    moved = joined.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if small:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b) to the least node of its component: node, root.

    Each step is a join on nodes and a partial aggregate, so a node with very many links is
    spread by the join; the number of steps grows with the logarithm of the longest path.
    """
    links, state = written(links.where("a != b").distinct(), "links"), None
    while True:
        links = written(_star(_star(links, small=False), small=True), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
