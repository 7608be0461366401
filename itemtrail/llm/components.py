"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemtrail.llm.storage import stored


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """One row per node of ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    links never grows, and each round is written to the shared checkpoint
    folder. Links that are null or join a node to itself are ignored.
    """
    links = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        name,
    )

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before, now = None, mark(links)
    while now != before:
        # Larger neighbours go to the smallest node around.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("b"), F.least("a", "low").alias("low")
        )
        large = links.join(lowest, "b").select("a", F.col("low").alias("b")).distinct()
        # Smaller neighbours go to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        links = stored(small, name)
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
