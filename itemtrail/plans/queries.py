"""One function per job over a folder of the recommender's Parquet tables.

Every function takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns the job's result as a DataFrame. Jobs that also write
tables (quarantines, round-trip files, partitioned outputs) put them in a new
folder under the session's checkpoint folder and return what they wrote, read
back, so the result is what a later job would see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemtrail.config import (
    EmbeddingConfig,
    GraphConfig,
    HoldoutConfig,
    IndexConfig,
    IngestConfig,
    WalkConfig,
)
from itemtrail.operators import  graph, interactions
from itemtrail.operators import vectors as vector_ops
from itemtrail.plans import jobs, tables
from itemtrail.plans.edge_table import EdgeTable
from itemtrail.session import output_dir, read_table, settled
from itemtrail.sources import adjacency as adjacency_io
from itemtrail.sources import vectors as vectors_io

INGEST = IngestConfig()
GRAPH = GraphConfig()
HOLDOUT = HoldoutConfig()
WALK = WalkConfig()
EMBEDDING = EmbeddingConfig()
INDEX = IndexConfig()


def _quarantine(spark: SparkSession, name: str, bad: DataFrame) -> str:
    path = os.path.join(output_dir(spark, name), "quarantine")
    bad.write.parquet(path)
    return path


def train_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the train graph: positive ratings of the train year."""
    train = interactions.train_interactions(
        tables.ratings(spark, data_dir), INGEST.min_rate, INGEST.train_year
    )
    return graph.edge_counts(train, GRAPH.max_gap)


# Interactions -------------------------------------------------------------


def positive_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.positive_interactions(tables.ratings(spark, data_dir), INGEST.min_rate)


def split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive ratings labelled train/test, written partitioned by year."""
    split = interactions.split_by_year(
        interactions.positive_interactions(tables.ratings(spark, data_dir), INGEST.min_rate),
        INGEST.train_year,
    )
    path = os.path.join(output_dir(spark, "split_by_year"), "positives")
    split.write.partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(
        "uid", "iid", "ts", F.col("year").cast("int"), "split"
    )


def normalize_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "watch_events")
    return interactions.normalize_interactions(
        events, "member_id", "title_id", "watched_at", "event_id"
    )


def previous_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    prev = interactions.previous_interaction(tables.rating_interactions(spark, data_dir))
    return prev.select("uid", "iid", "ts", "prev_iid", "prev_ts")


def valid_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    prev = interactions.previous_interaction(tables.rating_interactions(spark, data_dir))
    return interactions.valid_transitions(prev, GRAPH.max_gap)


def edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edge_counts(tables.rating_interactions(spark, data_dir), GRAPH.max_gap)


def adjacency_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.adjacency_maps(train_edges(spark, data_dir))


def next_item_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.next_item_graph(tables.rating_interactions(spark, data_dir), GRAPH.max_gap)


def watch_events_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "watch_events")
    bound = interactions.normalize_interactions(
        events, "member_id", "title_id", "watched_at", "event_id"
    )
    return graph.edge_counts(bound, GRAPH.max_gap)


# Stored graph ---------------------------------------------------------------


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges, bad = tables.adjacency(spark, data_dir)
    _quarantine(spark, "read_adjacency", bad)
    return edges


def item_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, edges, _ = tables.adjacency(spark, data_dir)
    return graph.item_universe(edges, parsed)


def weighted_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges, _ = tables.adjacency(spark, data_dir)
    return graph.weighted_in_degree(edges)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges, _ = tables.adjacency(spark, data_dir)
    return graph.item_popularity(edges, GRAPH.min_in_weight)


def prune_rare_items(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges, _ = tables.adjacency(spark, data_dir)
    return graph.prune_rare_items(edges, GRAPH.min_in_weight)


def walkable_items(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, edges, _ = tables.adjacency(spark, data_dir)
    return graph.walkable_items(parsed, edges, GRAPH.min_in_weight)


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges, _ = tables.adjacency(spark, data_dir)
    kept = graph.prune_rare_items(edges, GRAPH.min_in_weight)
    return graph.transition_probabilities(kept).drop("out_degree")


def dead_end_items(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, edges, _ = tables.adjacency(spark, data_dir)
    return graph.dead_end_items(edges, parsed, GRAPH.min_in_weight)


def write_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored graph back as CSV and return the rows as written."""
    _, edges, _ = tables.adjacency(spark, data_dir)
    path = os.path.join(output_dir(spark, "write_adjacency"), "adjacency")
    adjacency_io.write_adjacency(edges, path)
    return adjacency_io.read_adjacency_csv(spark, path)


# Text and columnar sources ----------------------------------------------------


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    good, bad = tables.rating_lines(spark, data_dir)
    _quarantine(spark, "parse_rating_lines", bad)
    return good


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    good, bad = tables.pairs(spark, data_dir)
    _quarantine(spark, "read_pairs", bad)
    return good


def read_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.walks(spark, data_dir)


def load_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    good, bad = tables.item_vectors(spark, data_dir)
    _quarantine(spark, "load_item_vectors", bad)
    return good


def write_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = tables.item_vectors(spark, data_dir)
    path = os.path.join(output_dir(spark, "write_embeddings"), "embeddings")
    vectors_io.write_embeddings(good, path)
    return vectors_io.read_embeddings(spark, path)


def read_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    lists, bad = tables.neighbor_lists(spark, data_dir)
    _quarantine(spark, "read_neighbors", bad)
    return lists


def parse_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    good, bad = tables.lookup_requests(spark, data_dir)
    _quarantine(spark, "parse_lookup_requests", bad)
    return good


# Hold-out for link prediction -------------------------------------------------


# Vectors and link-prediction metrics -------------------------------------------


def _pairs_and_vectors(spark: SparkSession, data_dir: str):
    pairs, _ = tables.pairs(spark, data_dir)
    vectors, _ = tables.item_vectors(spark, data_dir)
    return pairs, vectors


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, _ = tables.item_vectors(spark, data_dir)
    return vector_ops.normalize_vectors(vectors)


def attach_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_ops.attach_vectors(*_pairs_and_vectors(spark, data_dir))


def attach_vectors_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_ops.attach_vectors(*_pairs_and_vectors(spark, data_dir), strict=True)


def pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_ops.pair_cosine(*_pairs_and_vectors(spark, data_dir))


# Neighbour search ----------------------------------------------------------------


# Walks ----------------------------------------------------------------------------


def _walk_inputs(spark: SparkSession, data_dir: str):
    parsed, edges, _ = tables.adjacency(spark, data_dir)
    edges = settled(edges)
    popularity = graph.item_popularity(edges, GRAPH.min_in_weight)
    walkable = graph.walkable_items(parsed, edges, GRAPH.min_in_weight)
    return parsed, edges, popularity, walkable


# Embeddings -------------------------------------------------------------------------


def community_link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and null rate of vectors learned on an item graph made of communities."""
    stored = read_table(spark, data_dir, "community_edges").where("dst IS NOT NULL AND weight >= 1")
    edges = stored.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = output_dir(spark, "community_link_quality")
    edges.write.parquet(os.path.join(out, "edges"))
    return jobs.held_out_quality(spark, spark.read.parquet(os.path.join(out, "edges")), out, EMBEDDING)


# Multi-stage jobs --------------------------------------------------------------------


def graph_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "rating_lines")
    return jobs.build_graph(spark, lines, output_dir(spark, "graph_build_job"))


def walk_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "adjacency_rows")
    return jobs.build_walk_corpus(spark, rows, output_dir(spark, "walk_corpus_job"))


def embedding_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, _ = tables.pairs(spark, data_dir)
    return jobs.build_index(
        spark, tables.walks(spark, data_dir), pairs, output_dir(spark, "embedding_index_job")
    )


def end_to_end_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.recommend_end_to_end(
        spark, tables.ratings(spark, data_dir), output_dir(spark, "end_to_end_recommendations")
    )


def lookup_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_dir(spark, "lookup_batch_job")
    requests, bad = tables.lookup_requests(spark, data_dir)
    bad.write.parquet(os.path.join(out, "quarantine"))
    lists, _ = tables.neighbor_lists(spark, data_dir)
    return jobs.answer_lookups(spark, requests, lists, out)


def edge_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store edge counts of the rows loaded before mid-2000, then merge the rest.

    The merge is applied twice with the same batch id; the second is a no-op.
    """
    ratings = tables.ratings(spark, data_dir)
    table = EdgeTable(spark, os.path.join(output_dir(spark, "edge_table_upsert"), "edges"))
    table.merge(ratings.where(F.col("loaded_at") < F.expr("timestamp'2000-07-01 00:00:00 UTC'")), "base")
    late = ratings.where(F.col("loaded_at") >= F.expr("timestamp'2000-07-01 00:00:00 UTC'"))
    table.merge(late, "loaded-from-2000-07-01")
    return table.merge(late, "loaded-from-2000-07-01")


# Measures and products that join several tables -------------------------------------


def edge_counts_hot_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-item counts of a log in which one user holds a third of the rows."""
    return graph.edge_counts(read_table(spark, data_dir, "hot_user_ratings"))


def item_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item, how much each stage of the recommender holds of it."""
    liked = interactions.positive_interactions(read_table(spark, data_dir, "ratings"))
    _, edges, _ = tables.adjacency(spark, data_dir)
    walks = tables.walks(spark, data_dir)
    vectors, _ = tables.item_vectors(spark, data_dir)
    lists, _ = tables.neighbor_lists(spark, data_dir)
    requests, _ = tables.lookup_requests(spark, data_dir)
    usable = vector_ops.nonzero_vectors(vectors).select("iid", F.lit(1).alias("usable"))
    parts = {
        "likes": liked.select("iid", F.lit(1).alias("n")),
        "out_weight": edges.select(F.col("src").alias("iid"), F.col("weight").alias("n")),
        "in_weight": edges.select(F.col("dst").alias("iid"), F.col("weight").alias("n")),
        "tokens": walks.select(F.explode("items").alias("iid"), F.lit(1).alias("n")),
        "_vector": vectors.join(usable, "iid", "left").select("iid", F.coalesce("usable", F.lit(0)).alias("n")),
        "list_size": lists.select("iid", F.size("items").alias("n")),
        "requests": requests.select(F.col("item").alias("iid"), F.lit(1).alias("n")),
    }
    # One sum for each part, so that hot items are added up before the shuffle.
    named = None
    for part, rows in parts.items():
        rows = rows.select("iid", F.lit(part).alias("part"), F.col("n").cast("bigint").alias("n"))
        named = rows if named is None else named.unionByName(rows)
    sums = [F.sum(F.when(F.col("part") == part, F.col("n"))).alias(part) for part in parts]
    counted = named.where(F.col("iid").isNotNull()).groupBy("iid").agg(*sums)
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("likes", "out_weight", "in_weight", "tokens")]
    return counted.select(
        "iid", *numbers, (F.coalesce("_vector", F.lit(0)) > 0).alias("has_vector"),
        F.col("list_size").cast("int").alias("list_size"), F.coalesce("requests", F.lit(0)).alias("requests"),
    )
