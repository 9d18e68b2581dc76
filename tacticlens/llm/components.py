"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacticlens.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node in its neighbourhood."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.join(least, "node").where("near > node")
            .select(F.col("near").alias("high"), F.least("least", "node").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Each linked node with the smallest node it can reach: (node, component).

    Alternating large and small stars halve the paths until every component is
    a star around its smallest node.  No step lists a node's neighbours in one
    row, so a node with very many links is spread like any other join key.
    Nulls and links of a node to itself count for nothing; nodes without links
    are not returned.
    """
    current = staged(
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        seen = state
        current = staged(_small_star(_large_star(current)), "links")
