"""From ratings to per-user transitions.

An interaction table has the canonical columns ``uid, iid, ts`` (epoch
seconds) and optionally ``seq``, a tie-breaker for events in the same second.
Per user, interactions are ordered by ``(ts, seq, iid)``; each consecutive pair
closer in time than ``max_gap`` seconds is one transition from the earlier item
to the later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemtrail.config import MAX_GAP_SECONDS
from itemtrail.operators.ordered import previous_rows


def positive_interactions(ratings: DataFrame, min_rate: float = 3.1) -> DataFrame:
    """Ratings at or above ``min_rate`` as ``(uid, iid, ts)``; null ratings are dropped."""
    return ratings.where(
        F.col("rating").isNotNull() & (F.col("rating") >= F.lit(min_rate))
    ).select("uid", "iid", "ts")


def utc_year(ts: Column) -> Column:
    """Calendar year (UTC) of epoch seconds, independent of the session time zone."""
    days = F.floor(ts / F.lit(86400)).try_cast("int")
    return F.year(F.date_from_unix_date(days))


def split_by_year(interactions: DataFrame, train_year: int = 2000) -> DataFrame:
    """Label each interaction ``train`` (its UTC year is ``train_year``) or ``test``.

    Rows without a time belong to neither split and are dropped.
    """
    year = utc_year(F.col("ts"))
    return (
        interactions.where(F.col("ts").isNotNull())
        .withColumn("year", year)
        .withColumn(
            "split", F.when(F.col("year") == train_year, F.lit("train")).otherwise(F.lit("test"))
        )
    )


def train_interactions(ratings: DataFrame, min_rate: float = 3.1, train_year: int = 2000):
    """Positive ratings of the train year, as ``(uid, iid, ts)``."""
    split = split_by_year(positive_interactions(ratings, min_rate), train_year)
    return split.where(F.col("split") == "train").select("uid", "iid", "ts")


def _epoch_seconds(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampType):
        micros = F.unix_micros(c)
    elif isinstance(data_type, T.TimestampNTZType):
        # A zone-less timestamp is read as UTC wall-clock time.
        micros = F.unix_micros(
            F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast("timestamp")
        )
    elif isinstance(data_type, (T.LongType, T.DoubleType)):
        return F.floor(c).cast("bigint")
    else:
        raise ValueError(
            f"time column must be timestamp, bigint or double seconds, not {data_type.simpleString()}"
        )
    # Whole seconds, truncated toward earlier time.
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def normalize_interactions(
    df: DataFrame,
    user_col: str,
    item_col: str,
    time_col: str,
    seq_col: str | None = None,
) -> DataFrame:
    """Bind a feed's own columns to ``(uid, iid, ts, seq)``.

    Only the bound columns are carried, so names such as ``src`` in the input
    cannot clash with later columns. Time becomes whole epoch seconds.
    """
    named = [user_col, item_col, time_col] + ([seq_col] if seq_col else [])
    missing = [c for c in named if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; available: {df.columns}")
    time_type = df.schema[time_col].dataType
    seq = F.col(seq_col).cast("bigint") if seq_col else F.lit(None).cast("bigint")
    return df.select(
        F.col(user_col).cast("string").alias("uid"),
        F.col(item_col).cast("string").alias("iid"),
        _epoch_seconds(F.col(time_col), time_type).alias("ts"),
        seq.alias("seq"),
    )


def previous_interaction(
    interactions: DataFrame, num_partitions: int | None = None, **cutting: float
) -> DataFrame:
    """Each interaction with the same user's previous item and time.

    Rows with a null user, item or time are removed first. The result carries
    ``uid, iid, ts, prev_iid, prev_ts`` (and ``seq`` when the input has it).
    ``cutting`` says when a user's rows are spread over tasks (see ``in_slots``).
    """
    has_seq = "seq" in interactions.columns
    cols = ["uid", "iid", "ts"] + (["seq"] if has_seq else [])
    clean = interactions.select(*cols).where(
        F.col("uid").isNotNull() & F.col("iid").isNotNull() & F.col("ts").isNotNull()
    )
    order = ["ts", "seq", "iid"] if has_seq else ["ts", "iid"]
    return previous_rows(
        clean, "uid", order, ["iid", "ts"], prefix="prev_", num_partitions=num_partitions, **cutting
    )


def valid_transitions(previous: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Consecutive pairs with a gap strictly under ``max_gap``: ``(uid, src, dst, gap)``."""
    gap = F.col("ts") - F.col("prev_ts")
    return previous.where(F.col("prev_iid").isNotNull() & (gap < F.lit(max_gap))).select(
        "uid",
        F.col("prev_iid").alias("src"),
        F.col("iid").alias("dst"),
        gap.alias("gap"),
    )
