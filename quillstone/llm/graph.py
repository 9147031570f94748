"""Connected components of a graph that is a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the smallest node around each node: the larger ones, or the smaller ones and itself."""
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    around = links.join(least, "a")
    tied = around.filter(F.col("b") > F.col("a")) if large else around.unionByName(
        least.select("a", F.col("a").alias("b"), "least"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``label``) of each linked node's component; ``links`` has columns a and b.

    Alternates large-star and small-star steps until every node hangs on the smallest one.
    Links never outnumber the input, hubs are combined before each shuffle, and the rounds
    grow with the logarithm of the longest chain.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct())
    state = None
    while True:
        links = materialize(_star(_star(links, large=True), large=False))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        state = now
