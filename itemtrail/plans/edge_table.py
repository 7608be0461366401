"""A stored next-item edge table kept equal to a full recount as ratings arrive.

The table lives in one folder:

* ``rows/bucket=<b>/batch=<id>/`` - the interactions merged so far, in buckets by user;
* ``edges/bucket=<b>/``           - the edges ``(src, dst, weight)``, in buckets by source item;
* ``ahead/`` and ``next/``        - the new content of the buckets that the latest merge changes, and that merge's id;
* ``commits/``                    - the ids of finished merges.

A merge reads the buckets of its own users, works out how the edges change, and
replaces only the buckets of the edges that do. Their new content is complete in
``ahead`` before the first of them is replaced. A merge that dies half-way is
therefore finished from there by the next one, and merging a finished batch
again changes nothing.

The change is local in time. A new row at time ``t`` can only break or create
transitions between rows within ``max_gap`` of ``t``, so for every user in the
batch only the stored rows in ``[first new - max_gap, last new + max_gap]`` are
re-read, and ``edges(old + new) - edges(old)`` over that window is exactly the
change of the full recount (rows at the window's edges have the same
neighbours outside it before and after, and those pairs cancel).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemtrail.config import MAX_GAP_SECONDS
from itemtrail.operators.graph import edge_counts
from itemtrail.session import path_exists, settled

ROW_COLUMNS = ["uid", "iid", "ts"]
_EDGES = "src string, dst string, weight bigint, bucket int"


def clean_rows(rows: DataFrame) -> DataFrame:
    """Interactions that can form transitions: no null user, item or time."""
    return rows.select(*ROW_COLUMNS).where(
        F.col("uid").isNotNull() & F.col("iid").isNotNull() & F.col("ts").isNotNull()
    )


def edge_delta(old_rows: DataFrame, new_rows: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """``(src, dst, weight)`` change of the edge counts when ``new_rows`` join ``old_rows``."""
    new_rows = clean_rows(new_rows)
    spans = new_rows.groupBy("uid").agg(
        (F.min("ts") - F.lit(max_gap)).alias("_lo"), (F.max("ts") + F.lit(max_gap)).alias("_hi")
    )
    near = settled(
        clean_rows(old_rows)
        .join(spans, "uid")
        .where((F.col("ts") >= F.col("_lo")) & (F.col("ts") <= F.col("_hi")))
        .select(*ROW_COLUMNS)
    )
    before = edge_counts(near, max_gap).select("src", "dst", (-F.col("weight")).alias("weight"))
    after = edge_counts(near.unionByName(new_rows), max_gap)
    return (
        after.unionByName(before)
        .groupBy("src", "dst")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
        .where(F.col("weight") != 0)
    )


def apply_delta(edges: DataFrame, delta: DataFrame) -> DataFrame:
    """Edge table plus a change; edges whose weight falls to zero disappear."""
    return (
        edges.select("src", "dst", "weight")
        .unionByName(delta.select("src", "dst", "weight"))
        .groupBy("src", "dst")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
        .where(F.col("weight") > 0)
    )


class EdgeTable:
    """An edge table in ``path``, changed in place; see the module docstring.

    ``buckets`` must stay the same for as long as the table lives.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap: int = MAX_GAP_SECONDS, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.max_gap = max_gap
        self.buckets = buckets

    def _read(self, name: str, schema: str) -> DataFrame:
        where = os.path.join(self.path, name)
        if not path_exists(self.spark, where):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(where)

    def _replace(self, name: str, rows: DataFrame, by: list[str]) -> None:
        """Write ``rows`` over the partitions ``by`` that they belong to, and over no others."""
        where = os.path.join(self.path, name)
        rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(where)

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int").alias("bucket")

    def committed(self) -> DataFrame:
        """The ids of the finished merges (``batch``)."""
        return self._read("commits", "batch string")

    def edges(self) -> DataFrame:
        """The edges as they are now. Read them before the next merge."""
        return self._read("edges", _EDGES).where("weight > 0").select("src", "dst", "weight")

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """Interactions of the finished merges, of all users or of some buckets."""
        stored = self._read("rows", "uid string, iid string, ts bigint, bucket int, batch string")
        if buckets is not None:
            stored = stored.where(F.col("bucket").isin(buckets))
        return stored.join(F.broadcast(self.committed()), "batch", "left_semi").select(*ROW_COLUMNS)

    def _write_one(self, name: str, batch: str, mode: str) -> None:
        row = self.spark.createDataFrame([(batch,)], "batch string")
        row.coalesce(1).write.mode(mode).parquet(os.path.join(self.path, name))

    def _finish(self, batch: str) -> None:
        self._replace("edges", self._read("ahead", _EDGES), ["bucket"])
        self._write_one("commits", batch, "append")

    def merge(self, new_rows: DataFrame, batch_id: str) -> DataFrame:
        """Merge ``new_rows`` as batch ``batch_id``; a finished batch is skipped."""
        batch_id = str(batch_id)
        done = {r["batch"] for r in self.committed().collect()}
        for r in self._read("next", "batch string").collect():
            if r["batch"] not in done:
                self._finish(r["batch"])
                done.add(r["batch"])
        if batch_id in done:
            return self.edges()
        self._replace("rows", clean_rows(new_rows).select("*", self._bucket("uid"), F.lit(batch_id).alias("batch")), ["bucket", "batch"])
        added = self._read("rows", "uid string, iid string, ts bigint, bucket int, batch string").where(F.col("batch") == batch_id)
        users = [r["bucket"] for r in added.select("bucket").distinct().collect()]
        delta = settled(edge_delta(self.rows(users), added.select(*ROW_COLUMNS), self.max_gap).withColumn("bucket", self._bucket("src")))
        sources = [r["bucket"] for r in delta.select("bucket").distinct().collect()]
        old = self._read("edges", _EDGES).where(F.col("bucket").isin(sources))
        # A row without items keeps a bucket that loses all its edges, so that its old content is replaced.
        kept = self.spark.createDataFrame([(None, None, 0, b) for b in sources], _EDGES)
        changed = apply_delta(old, delta).withColumn("bucket", self._bucket("src")).unionByName(kept)
        changed.write.mode("overwrite").parquet(os.path.join(self.path, "ahead"))
        self._write_one("next", batch_id, "overwrite")
        self._finish(batch_id)
        return self.edges()
