"""Load the recommender's raw tables from a folder of Parquet files.

Each loader turns one raw table into the canonical form the operators take,
together with its quarantine where the raw form can be malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemtrail.session import read_table
from itemtrail.sources.adjacency import parse_adjacency, adjacency_edges
from itemtrail.sources.neighbors import read_neighbors
from itemtrail.sources.pairs import read_pairs
from itemtrail.sources.ratings import parse_rating_lines
from itemtrail.sources.requests import parse_lookup_requests
from itemtrail.sources.vectors import load_item_vectors
from itemtrail.sources.walks import read_walks


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rating log ``(uid, iid, rating, ts, loaded_at)``."""
    return read_table(spark, data_dir, "ratings")


def rating_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings bound as interactions ``(uid, iid, ts)``, whatever the rating."""
    return ratings(spark, data_dir).select("uid", "iid", "ts")


def rating_lines(spark: SparkSession, data_dir: str):
    return parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


def adjacency(spark: SparkSession, data_dir: str):
    """``(parsed rows, edges, quarantine)`` of the stored graph."""
    parsed, bad = parse_adjacency(read_table(spark, data_dir, "adjacency_rows"))
    return parsed, adjacency_edges(parsed), bad


def pairs(spark: SparkSession, data_dir: str):
    return read_pairs(read_table(spark, data_dir, "pair_lines"))


def item_vectors(spark: SparkSession, data_dir: str):
    return load_item_vectors(read_table(spark, data_dir, "item_vectors"))


def walks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_walks(read_table(spark, data_dir, "walk_lines"))


def neighbor_lists(spark: SparkSession, data_dir: str):
    """Stored lists, later lines winning by their position in the table."""
    lines = read_table(spark, data_dir, "neighbor_lines").select(
        "line",
        F.struct(
            F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r")
        ).alias("_stored_at"),
    )
    return read_neighbors(lines, order_col="_stored_at")


def lookup_requests(spark: SparkSession, data_dir: str, keep: list[str] | None = None):
    return parse_lookup_requests(read_table(spark, data_dir, "lookup_requests"), keep=keep)
