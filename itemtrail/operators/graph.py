"""The weighted next-item graph and what the walk sampler derives from it.

The graph is kept in edge form, ``edges(src, dst, weight)``. Aggregations use
partial (map-side) aggregation, so a hot item costs one partial row per task
rather than a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemtrail.config import MAX_GAP_SECONDS
from itemtrail.operators.interactions import previous_interaction, valid_transitions
from itemtrail.operators.ordered import SLOT, dense_index, in_slots

EDGE_COLUMNS = ["src", "dst", "weight"]


def count_transitions(transitions: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: the number of transitions of each directed pair."""
    return transitions.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def edge_counts(
    interactions: DataFrame, max_gap: int = MAX_GAP_SECONDS, num_partitions: int | None = None
) -> DataFrame:
    """Next-item edges of an interaction table ``(uid, iid, ts[, seq])``.

    Self-loops, zero gaps and repeated rows all count.
    """
    previous = previous_interaction(interactions, num_partitions=num_partitions)
    return count_transitions(valid_transitions(previous, max_gap))


def adjacency_maps(edges: DataFrame) -> DataFrame:
    """One ``(iid, counter)`` row per source: its successors and their weights.

    The map is built in ascending successor order; zero weights are left out.
    """
    kept = edges.where(F.col("weight") > 0)
    return kept.groupBy(F.col("src").alias("iid")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("dst", "weight")))).alias(
            "counter"
        )
    )


def next_item_graph(interactions: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Interactions to the adjacency form, in one lazy plan."""
    return adjacency_maps(edge_counts(interactions, max_gap))


def weighted_in_degree(edges: DataFrame) -> DataFrame:
    """Sum of incoming weights per item (not the number of predecessors)."""
    return edges.groupBy(F.col("dst").alias("iid")).agg(
        F.sum("weight").cast("bigint").alias("in_weight")
    )


def surviving_items(edges: DataFrame, min_in_weight: int = 3) -> DataFrame:
    """Items whose in-weight is strictly above the threshold: ``(iid, in_weight)``."""
    return weighted_in_degree(edges).where(F.col("in_weight") > min_in_weight)


def item_popularity(edges: DataFrame, min_in_weight: int = 3) -> DataFrame:
    """Each surviving item's share of the total surviving in-weight.

    The total is a single number computed first, so no cross join is needed.
    """
    survivors = surviving_items(edges, min_in_weight)
    total = survivors.agg(F.sum("in_weight")).first()[0]
    if not total:
        return survivors.withColumn("prob", F.lit(None).cast("double"))
    return survivors.withColumn("prob", F.col("in_weight") / F.lit(float(total)))


def prune_rare_items(edges: DataFrame, min_in_weight: int = 3) -> DataFrame:
    """Keep edges whose two ends both have in-weight above the threshold.

    One pass: degrees come from the unpruned graph and are not recomputed.
    """
    survivors = surviving_items(edges, min_in_weight).select("iid")
    kept = edges.join(survivors.withColumnRenamed("iid", "src"), "src", "left_semi")
    return kept.join(survivors.withColumnRenamed("iid", "dst"), "dst", "left_semi").select(
        *EDGE_COLUMNS
    )


def item_universe(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Every item that is a source or a destination, once.

    ``sources`` may add items that own a row but have no edge (an empty map).
    """
    items = edges.select(F.col("src").alias("iid")).union(edges.select(F.col("dst").alias("iid")))
    if sources is not None:
        items = items.union(sources.select("iid"))
    return items.distinct()


def walkable_items(sources: DataFrame, edges: DataFrame, min_in_weight: int = 3) -> DataFrame:
    """Round-robin start pool: items owning a row that survive pruning.

    ``ordinal`` is the 0-based position in ascending text order of ``iid``.
    """
    survivors = surviving_items(edges, min_in_weight).select("iid")
    pool = sources.select("iid").distinct().join(survivors, "iid", "left_semi")
    return dense_index(pool, ["iid"]).select("iid", "ordinal")


def transition_probabilities(
    kept: DataFrame, num_partitions: int | None = None, **cutting: float
) -> DataFrame:
    """Per-source next-item probabilities with integer cumulative bounds.

    Edges of a source are ordered by ``dst``; ``[cum_lo, cum_hi)`` tile
    ``[0, total)``. A source with a huge out-degree is cut into slots that
    different tasks sum up (``cutting`` goes to ``in_slots``); each slot then
    starts where the slots before it end.
    """
    slots = in_slots(kept.select(*EDGE_COLUMNS), "src", ["dst"], num_partitions, **cutting)
    whole, sofar = slots.window(), slots.window().orderBy("dst").rowsBetween(Window.unboundedPreceding, -1)
    sums = F.struct(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("edges"))
    rows = slots.rows.select(
        *EDGE_COLUMNS,
        SLOT,
        F.coalesce(F.sum("weight").over(sofar), F.lit(0)).alias("cum_lo"),
        F.sum("weight").over(whole).alias("total"),
        F.count(F.lit(1)).over(whole).alias("out_degree"),
    )
    of_source = Window.partitionBy("src")
    earlier = of_source.orderBy(SLOT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slots.before(
        sums,
        F.struct(
            F.coalesce(F.sum("_found.weight").over(earlier), F.lit(0)).alias("start"),
            F.sum("_found.weight").over(of_source).alias("total"),
            F.sum("_found.edges").over(of_source).alias("out_degree"),
        ),
    )
    if offsets is not None:
        rows = rows.join(F.broadcast(offsets), ["src", SLOT], "left").select(
            *EDGE_COLUMNS,
            (F.col("cum_lo") + F.coalesce("_before.start", F.lit(0))).alias("cum_lo"),
            F.coalesce("_before.total", "total").alias("total"),
            F.coalesce("_before.out_degree", "out_degree").alias("out_degree"),
        )
    return rows.select(
        *EDGE_COLUMNS,
        F.try_divide(F.col("weight"), F.col("total")).alias("prob"),
        F.col("cum_lo").cast("bigint").alias("cum_lo"),
        (F.col("cum_lo") + F.col("weight")).cast("bigint").alias("cum_hi"),
        F.col("total").cast("bigint").alias("total"),
        "out_degree",
    )


def dead_end_items(
    edges: DataFrame, sources: DataFrame, min_in_weight: int = 3
) -> DataFrame:
    """Surviving items that no kept edge leaves: ``(iid, kind)``.

    ``kind`` is ``sink`` for an item without a row of its own and ``emptied``
    for one whose row lost every entry to pruning (or had an empty map).
    """
    survivors = surviving_items(edges, min_in_weight).select("iid")
    kept_sources = prune_rare_items(edges, min_in_weight).select(F.col("src").alias("iid"))
    stuck = survivors.join(kept_sources, "iid", "left_anti")
    owners = sources.select("iid").distinct().withColumn("_owns", F.lit(True))
    return stuck.join(owners, "iid", "left").select(
        "iid", F.when(F.col("_owns"), F.lit("emptied")).otherwise(F.lit("sink")).alias("kind")
    )
