"""Connected components of a graph held as a table of links.

Links are rewired by turns until every node points at its component's smallest
node: first each node's larger neighbours, then its smaller ones, move to the
smallest neighbour. A few rounds do, whatever a component's size. Each round is
written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rewire(links: DataFrame, larger: bool) -> DataFrame:
    """Join each node's larger (or its smaller) neighbours to its smallest neighbour, or itself if smaller."""
    if larger:
        links = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    moved = links.join(least, "high")
    if larger:
        return moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    return (moved.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", "least")).distinct())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all linked nodes but the smallest of each component."""
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    mark = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    before, now = None, mark(links)
    while before != now:
        links = _rewire(_rewire(links, larger=True), larger=False).checkpoint()
        before, now = now, mark(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
