"""Item vectors: unit scaling and lookups for labelled pairs.

Vector tables are ``(iid, vector array<float>)`` with one row per item. Pairs
look up vectors with equi-joins on the item id; the vector table has one row
per key, so a hot item on the pair side is a skewed probe side that adaptive
execution splits (its skew-join handling), never a hot build side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemtrail.functions.vectors import dot, is_all_zero, norm, unit


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """``(iid, norm, unit)``: Euclidean length in double and the unit vector as floats.

    An all-zero vector has norm 0 and a null unit vector.
    """
    with_norm = vectors.select("iid", "vector", norm("vector").alias("norm"))
    return with_norm.select("iid", "norm", unit("vector", "norm").alias("unit"))


def nonzero_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors with a direction: all-zero vectors are left out."""
    return vectors.where(~is_all_zero("vector"))


def attach_vectors(pairs: DataFrame, vectors: DataFrame, strict: bool = False) -> DataFrame:
    """Pairs with ``src_vector`` and ``dst_vector``; null where an item has none.

    With ``strict`` the job fails, naming the item, if any end has no vector.
    """
    v = vectors.select("iid", "vector")
    joined = (
        pairs.join(
            v.withColumnRenamed("iid", "src").withColumnRenamed("vector", "src_vector"),
            "src",
            "left",
        )
        .join(
            v.withColumnRenamed("iid", "dst").withColumnRenamed("vector", "dst_vector"),
            "dst",
            "left",
        )
        .select("src", "dst", "label", "src_vector", "dst_vector")
    )
    if not strict:
        return joined
    missing = F.when(F.col("src_vector").isNull(), F.col("src")).when(
        F.col("dst_vector").isNull(), F.col("dst")
    )
    checked = joined.withColumn(
        "_check",
        F.when(
            missing.isNotNull(),
            F.raise_error(F.concat(F.lit("no vector for item "), missing)),
        ).otherwise(F.lit(True)),
    )
    return checked.where(F.col("_check")).drop("_check")


def _with_norms(vectors: DataFrame) -> DataFrame:
    return nonzero_vectors(vectors).select("iid", "vector", norm("vector").alias("norm"))


def score_pairs(pairs: DataFrame, vectors: DataFrame, fill: list[float] | None = None) -> DataFrame:
    """Pairs with ``cosine`` (double) and ``scorable`` (both ends have a non-zero vector).

    Norms are computed once per item, not once per pair. With ``fill`` a
    missing end takes that vector instead, and ``cosine`` is then always set.
    """
    v = _with_norms(vectors)
    left = v.select(
        F.col("iid").alias("src"), F.col("vector").alias("_a"), F.col("norm").alias("_na")
    )
    right = v.select(
        F.col("iid").alias("dst"), F.col("vector").alias("_b"), F.col("norm").alias("_nb")
    )
    joined = pairs.join(left, "src", "left").join(right, "dst", "left")
    scorable = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    if fill is not None:
        fill_vec = F.array(*[F.lit(float(x)) for x in fill])
        fill_norm = float(sum(float(x) * float(x) for x in fill) ** 0.5)
        a = F.coalesce(F.col("_a").cast("array<double>"), fill_vec)
        b = F.coalesce(F.col("_b").cast("array<double>"), fill_vec)
        na = F.coalesce(F.col("_na"), F.lit(fill_norm))
        nb = F.coalesce(F.col("_nb"), F.lit(fill_norm))
    else:
        a, b, na, nb = F.col("_a"), F.col("_b"), F.col("_na"), F.col("_nb")
    denominator = na * nb
    cos = F.when(
        a.isNotNull() & b.isNotNull() & (denominator > 0), dot(a, b) / denominator
    )
    return joined.select("src", "dst", "label", cos.alias("cosine"), scorable.alias("scorable"))


def pair_cosine(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(src, dst, label, cosine)``; null when either end lacks a non-zero vector."""
    return score_pairs(pairs, vectors).select("src", "dst", "label", "cosine")


def mean_vector(vectors: DataFrame) -> list[float]:
    """Element-wise mean, in double, of all non-zero vectors (one number per dimension)."""
    exploded = nonzero_vectors(vectors).select(F.posexplode("vector").alias("pos", "x"))
    rows = exploded.groupBy("pos").agg(F.avg(F.col("x").cast("double")).alias("m")).collect()
    return [r["m"] for r in sorted(rows, key=lambda r: r["pos"])]
