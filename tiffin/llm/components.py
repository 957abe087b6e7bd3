"""Connected components of a graph whose links never leave Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.frames import staged


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b: bigint); a component is named by its smallest node.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then each node's smaller neighbours. Paths
    shrink by about half each time, so rounds grow with the logarithm of the
    longest path. Only minima per node are aggregated.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "components")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = staged(links.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a"))
                                                     .otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
                       .distinct(), "components")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
