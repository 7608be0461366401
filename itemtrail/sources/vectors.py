"""Stored item vectors: validation, de-duplication and Parquet round trip.

A row is usable when its vector is non-null, has exactly the expected number
of elements and every element is finite. Exact repeats of a usable row count
once. An item with two or more different usable vectors is ambiguous: all its
rows go to quarantine and the item is left out, rather than picking one.
All-zero vectors are kept here; operators that need a direction skip them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemtrail.config import VECTOR_SIZE
from itemtrail.functions.vectors import all_finite


def load_item_vectors(
    rows: DataFrame, dim: int = VECTOR_SIZE, iid_col: str = "iid", vector_col: str = "vector"
) -> tuple[DataFrame, DataFrame]:
    """``(vectors, quarantine)``: one ``(iid, vector)`` per item, and ``(iid, vector, reason)``."""
    v = F.col(vector_col).cast("array<float>")
    staged = rows.select(F.col(iid_col).alias("iid"), v.alias("vector"))
    reason = (
        F.when(F.col("vector").isNull(), F.lit("null vector"))
        .when(F.size("vector") != dim, F.lit(f"not {dim} numbers"))
        .when(~all_finite("vector"), F.lit("not finite"))
    )
    staged = staged.withColumn("reason", reason)
    valid = staged.where(F.col("reason").isNull()).select("iid", "vector")
    per_item = valid.groupBy("iid").agg(
        F.min("vector").alias("vector"), F.max("vector").alias("_other")
    )
    vectors = per_item.where(F.col("vector") == F.col("_other")).select("iid", "vector")
    ambiguous = per_item.where(F.col("vector") != F.col("_other")).select("iid")
    bad = staged.where(F.col("reason").isNotNull()).unionByName(
        valid.join(ambiguous, "iid", "left_semi").withColumn(
            "reason", F.lit("several different vectors")
        )
    )
    return vectors, bad


def write_embeddings(vectors: DataFrame, path: str) -> None:
    """Persist vectors as Parquet; floats are stored bit for bit."""
    vectors.select("iid", F.col("vector").cast("array<float>")).write.mode(
        "errorifexists"
    ).parquet(path)


def read_embeddings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
