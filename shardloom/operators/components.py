"""Connected components of a table of links, without gathering any group in one place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Ties a node and its smaller neighbours to the smallest of them; links point downwards."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(``id``, ``component``) for every id in ``links`` (``a``, ``b``) that is not its component's
    smallest; all others are components of their own or the smallest of one.

    Alternates the two star steps until nothing changes, which takes about log(n) passes. Links may
    repeat, point either way or tie an id to itself; links with a null end are left out. ``store`` writes
    the links of a pass to shared storage and returns them as read from there.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = store(ends.distinct())
    state = None
    while True:
        summary = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(summary) == state or not summary[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = tuple(summary)
        current = store(_small_star(_large_star(current).distinct()).distinct())
