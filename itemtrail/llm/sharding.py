"""Placement of rows on shards by a weighted hash tree of regions, racks and shards.

Every row descends the tree: at each level it draws one score per child from a
hash of its key and the child's path, scaled by the child's weight, and enters
the child with the lowest score. A child's scores do not depend on its
siblings, so when the weights of one subtree change, rows move only into it or
out of it. All draws are built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots are numbered per shard and bucket; this bounds the table of bucket sizes.
SLOT_BUCKETS = 4096


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree. A rack or region weighs as much as its shards together."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight, filling racks and regions in order."""
    return [
        Shard(i // (shards_per_rack * racks_per_region), i // shards_per_rack, i)
        for i in range(shards)
    ]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    No older subtree changes its weight, so rows move to the new shard only.
    """
    return [
        *tree,
        Shard(
            1 + max(s.region for s in tree),
            1 + max(s.rack for s in tree),
            1 + max(s.shard for s in tree),
            weight,
        ),
    ]


def _draw(key: Column, path: str, weights: dict[int, float]) -> Column:
    """The child with the lowest exponential draw; a child wins in proportion to its weight."""

    def score(child: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{child}")), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(weight))

    draws = [F.struct(score(c, w).alias("score"), F.lit(c).alias("child")) for c, w in weights.items()]
    return F.array_min(F.array(*draws))["child"]


def _sums(tree: list[Shard], level: str) -> dict[int, float]:
    sums: dict[int, float] = {}
    for s in tree:
        sums[getattr(s, level)] = sums.get(getattr(s, level), 0.0) + s.weight
    return sums


def tree_path(key: Column, tree: list[Shard]) -> Column:
    """Struct of the region, rack and shard where ``key`` ends its descent."""
    tree = [s for s in tree if s.weight > 0]
    if not tree:
        raise ValueError("the tree has no shard of positive weight")

    def within(chosen: Column, level: str, below: str) -> Column:
        """A draw among the children of the chosen node."""
        branches = F.lit(None).cast("int")
        for node in _sums(tree, level):
            part = [s for s in tree if getattr(s, level) == node]
            branches = F.when(chosen == node, _draw(key, f"{level}{node}", _sums(part, below))).otherwise(branches)
        return branches

    region = _draw(key, "root", _sums(tree, "region"))
    rack = within(region, "region", "rack")
    return F.struct(region.alias("region"), rack.alias("rack"), within(rack, "rack", "shard").alias("shard"))


def shard_rows(rows: DataFrame, tree: list[Shard], key: str = "doc_id") -> DataFrame:
    """All rows and columns of ``rows`` with a struct column ``placement``.

    ``placement`` holds ``region``, ``rack``, ``shard`` and ``slot``, the row's
    place in its shard: gapless from 0, in hash order of the key. All columns of
    ``rows`` stay as they are, whatever their names; only a column ``placement`` is replaced.
    Rows with equal keys, null keys included, share a shard and take slots of
    their own. An empty table stays empty.
    """
    bucket = F.pmod(F.xxhash64(F.lit("slot"), F.col("_key")), F.lit(SLOT_BUCKETS)).cast("int")

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumn("_path", tree_path(F.col("_key"), tree)).withColumn("_bucket", bucket)

    # Bucket sizes need the key column only. Their table holds SLOT_BUCKETS rows per shard at most.
    sizes = placed(rows.select(F.col(key).alias("_key"))).groupBy(
        F.col("_path.shard").alias("_shard"), F.col("_bucket").alias("_b")
    ).count()
    earlier = Window.partitionBy("_shard").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_b", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    in_bucket = Window.partitionBy("_path.shard", "_bucket").orderBy("_key")
    whole = rows.drop("placement").select(F.struct("*").alias("_row"), F.col(key).alias("_key"))
    numbered = placed(whole).withColumn("_nth", F.row_number().over(in_bucket) - 1)
    joined = numbered.join(
        F.broadcast(starts), (F.col("_path.shard") == F.col("_shard")) & (F.col("_bucket") == F.col("_b"))
    )
    slot = (F.col("_start") + F.col("_nth")).cast("long")
    return joined.select(
        "_row.*", F.struct("_path.region", "_path.rack", "_path.shard", slot.alias("slot")).alias("placement")
    )
