"""Multi-stage jobs: each reads raw inputs, runs several operators and writes
its tables into one output folder.

* ``build_graph``      - rating text log to the training graph and validation pairs.
* ``build_walk_corpus`` - stored graph to a corpus of weighted random walks.
* ``build_index``      - walk corpus to item vectors, link-prediction metrics
  and neighbour lists.
* ``hold_out_and_walk`` - weighted graph to walks and validation pairs.
* ``held_out_quality`` - weighted graph to the link-prediction quality of its vectors.
* ``recommend_end_to_end`` - ratings through every stage to neighbour lists.
* ``answer_lookups``   - a batch of lookup requests against stored lists.

Stages hand over through Parquet tables in the output folder rather than one
long lineage, so a failure re-runs one stage and each stage's input is read
once.
"""

from __future__ import annotations

import json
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
from itemtrail.operators import evaluation, graph, holdout, interactions, sampling, skipgram
from itemtrail.operators import neighbors as neighbor_ops
from itemtrail.operators import recommend as recommend_ops
from itemtrail.operators import vectors as vector_ops
from itemtrail.operators import walks as walk_ops
from itemtrail.session import path_exists
from itemtrail.sources import adjacency as adjacency_io
from itemtrail.sources import neighbors as neighbors_io
from itemtrail.sources import pairs as pairs_io
from itemtrail.sources import walks as walks_io
from itemtrail.sources.ratings import parse_rating_lines


def _reread(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def build_graph(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    ingest: IngestConfig = IngestConfig(),
    graph_cfg: GraphConfig = GraphConfig(),
    holdout_cfg: HoldoutConfig = HoldoutConfig(),
) -> DataFrame:
    """Rating lines to ``(src, dst, weight, held_out)`` of the train-year graph.

    Writes into ``out``: ``quarantine`` (bad lines with their text),
    ``positives`` (positive ratings partitioned by year), ``edges`` (the
    flagged graph), ``training_graph`` (CSV, one map per source, held-out
    edges removed) and ``validation_pairs`` (text lines: held-out edges with
    label 1 and as many non-edges with label 0). Raises if the graph has no
    non-edge to use as a negative.
    """
    good, bad = parse_rating_lines(lines)
    bad.write.parquet(os.path.join(out, "quarantine"))
    positives = interactions.split_by_year(
        interactions.positive_interactions(good, ingest.min_rate), ingest.train_year
    )
    positives.write.partitionBy("year").parquet(os.path.join(out, "positives"))
    split = spark.read.parquet(os.path.join(out, "positives"))
    train = split.where(F.col("split") == "train").select("uid", "iid", "ts")
    edges = graph.edge_counts(train, graph_cfg.max_gap)
    flagged = _reread(
        spark,
        holdout.mark_holdout_edges(edges, holdout_cfg.mask_rate, holdout_cfg.seed),
        os.path.join(out, "edges"),
    )
    training = flagged.where(~F.col("held_out")).select("src", "dst", "weight")
    adjacency_io.write_adjacency(training, os.path.join(out, "training_graph"))
    held = flagged.where(F.col("held_out")).select("src", "dst", "weight")
    n_neg = int(held.count() * holdout_cfg.negative_multiplier)
    negatives = holdout.sample_negative_pairs(
        flagged.select("src", "dst", "weight"), n_neg, seed=holdout_cfg.seed
    )
    pairs_io.write_pairs(
        holdout.validation_pairs(held, negatives), os.path.join(out, "validation_pairs")
    )
    return flagged


def build_walk_corpus(
    spark: SparkSession,
    adjacency_rows: DataFrame,
    out: str,
    graph_cfg: GraphConfig = GraphConfig(),
    walk_cfg: WalkConfig = WalkConfig(),
    chunk_walks: int = 250_000,
) -> DataFrame:
    """Stored graph rows ``(iid, counter)`` to ``(walk_id, items)``.

    Writes ``quarantine`` (rows whose map does not parse), ``starts``, and the
    walks in chunks of ``chunk_walks`` walk ids, both as a text corpus
    (``corpus/chunk=k``, one walk per line) and as a table (``walks/chunk=k``).
    A chunk that is complete is never recomputed, so a job restarted with the
    same ``out`` resumes where it stopped; walks are determined by the seed and
    the walk id, so finished walks do not change.
    """
    from itemtrail.sources.adjacency import adjacency_edges, parse_adjacency

    quarantine = os.path.join(out, "quarantine")
    parsed, bad = parse_adjacency(adjacency_rows)
    if not path_exists(spark, os.path.join(quarantine, "_SUCCESS")):
        bad.write.mode("overwrite").parquet(quarantine)
    edges_path = os.path.join(out, "graph")
    if not path_exists(spark, os.path.join(edges_path, "_SUCCESS")):
        adjacency_edges(parsed).write.mode("overwrite").parquet(edges_path)
    sources_path = os.path.join(out, "sources")
    if not path_exists(spark, os.path.join(sources_path, "_SUCCESS")):
        parsed.select("iid").distinct().write.mode("overwrite").parquet(sources_path)
    edges = spark.read.parquet(edges_path)
    sources = spark.read.parquet(sources_path)

    starts_path = os.path.join(out, "starts")
    if not path_exists(spark, os.path.join(starts_path, "_SUCCESS")):
        popularity = graph.item_popularity(edges, graph_cfg.min_in_weight)
        walkable = graph.walkable_items(sources, edges, graph_cfg.min_in_weight)
        starts = sampling.walk_starts(
            popularity, walkable, walk_cfg.n_walk, walk_cfg.uniform_ratio, walk_cfg.seed
        )
        starts.write.mode("overwrite").parquet(starts_path)
    starts = spark.read.parquet(starts_path)
    transitions_path = os.path.join(out, "transitions")
    if not path_exists(spark, os.path.join(transitions_path, "_SUCCESS")):
        kept = graph.prune_rare_items(edges, graph_cfg.min_in_weight)
        graph.transition_probabilities(kept).write.mode("overwrite").parquet(transitions_path)
    transitions = spark.read.parquet(transitions_path)

    def complete(k: int) -> bool:
        return all(path_exists(spark, os.path.join(out, kind, f"chunk={k}", "_SUCCESS")) for kind in ("walks", "corpus"))

    chunks = [k for k in range(max(1, -(-walk_cfg.n_walk // chunk_walks))) if not complete(k)]
    if chunks:
        # All open chunks are walked together: the steps of a large graph cost much the same for few walks as for many.
        chunk = F.floor(F.col("walk_id") / chunk_walks)
        walks = walk_ops.random_walks(
            starts.where(chunk.isin(chunks)).select("walk_id", "iid"),
            transitions, walk_cfg.stop_prob, walk_cfg.max_length, walk_cfg.seed,
        )
        for k in chunks:
            lo, hi = k * chunk_walks, (k + 1) * chunk_walks
            table = os.path.join(out, "walks", f"chunk={k}")
            walks.where((F.col("walk_id") >= lo) & (F.col("walk_id") < hi)).write.mode("overwrite").parquet(table)
            walks_io.walk_lines(spark.read.parquet(table)).write.mode("overwrite").text(os.path.join(out, "corpus", f"chunk={k}"))
    return spark.read.parquet(os.path.join(out, "walks")).select("walk_id", "items")


def build_index(
    spark: SparkSession,
    walks: DataFrame,
    pairs: DataFrame,
    out: str,
    emb: EmbeddingConfig = EmbeddingConfig(),
    index: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Walks to neighbour lists ``(iid, items)``.

    Writes ``embeddings`` (Parquet), ``metrics`` (one JSON object with AUC and
    null rate over ``pairs``), ``centroids`` and ``lists`` (JSON lines).
    """
    vectors = _reread(
        spark,
        skipgram.train_embeddings(walks, emb),
        os.path.join(out, "embeddings"),
    )
    metrics = evaluation.evaluate_links(pairs, vectors, oov="skip").first()
    spark.createDataFrame(
        [(json.dumps({"auc": metrics["auc"], "null_rate": metrics["null_rate"]}),)], "value string"
    ).coalesce(1).write.text(os.path.join(out, "metrics"))
    centroids = _reread(
        spark,
        neighbor_ops.ivf_centroids(vectors, index.nlist, index.seed),
        os.path.join(out, "centroids"),
    )
    found = neighbor_ops.ivf_search(vectors, centroids, index.topn, index.nprobe, as_lists=True)
    lists = neighbor_ops.neighbor_lists(found, vector_ops.nonzero_vectors(vectors))
    neighbors_io.write_neighbors(lists, os.path.join(out, "lists"))
    return neighbors_io.read_neighbor_json(spark, os.path.join(out, "lists"))


def hold_out_and_walk(
    spark: SparkSession,
    edges: DataFrame,
    out: str,
    graph_cfg: GraphConfig = GraphConfig(),
    holdout_cfg: HoldoutConfig = HoldoutConfig(),
    walk_cfg: WalkConfig = WalkConfig(),
    walks_per_item: int = 80,
) -> tuple[DataFrame, DataFrame]:
    """``(walks, validation_pairs)`` of a weighted graph.

    A share of the edges is kept out of the walks, to be told from non-edges
    later. There are ``walks_per_item`` walks for each item that survives
    pruning (DeepWalk's walks per vertex), so the corpus grows with the graph.
    """
    training, validation = holdout.link_prediction_split(
        edges, holdout_cfg.mask_rate, holdout_cfg.negative_multiplier, holdout_cfg.seed
    )
    training = _reread(spark, training, os.path.join(out, "training_edges"))
    validation = _reread(spark, validation, os.path.join(out, "validation_pairs"))
    popularity = _reread(
        spark, graph.item_popularity(training, graph_cfg.min_in_weight), os.path.join(out, "popularity")
    )
    sources = training.select(F.col("src").alias("iid")).distinct()
    walkable = graph.walkable_items(sources, training, graph_cfg.min_in_weight)
    n_walk = walks_per_item * popularity.count()
    starts = _reread(
        spark,
        sampling.walk_starts(popularity, walkable, n_walk, walk_cfg.uniform_ratio, walk_cfg.seed),
        os.path.join(out, "starts"),
    )
    transitions = _reread(
        spark,
        graph.transition_probabilities(graph.prune_rare_items(training, graph_cfg.min_in_weight)),
        os.path.join(out, "transitions"),
    )
    walks = walk_ops.random_walks(
        starts.select("walk_id", "iid"), transitions, walk_cfg.stop_prob, walk_cfg.max_length, walk_cfg.seed
    )
    return _reread(spark, walks, os.path.join(out, "walks")), validation


def held_out_quality(
    spark: SparkSession, edges: DataFrame, out: str, emb: EmbeddingConfig = EmbeddingConfig(), walks_per_item: int = 10
) -> DataFrame:
    """One row ``(auc, null_rate)``: how well vectors learned from walks tell held-out edges from non-edges."""
    walks, validation = hold_out_and_walk(spark, edges, out, walks_per_item=walks_per_item)
    vectors = _reread(spark, skipgram.train_embeddings(walks, emb), os.path.join(out, "embeddings"))
    return evaluation.evaluate_links(validation, vectors)


def recommend_end_to_end(
    spark: SparkSession,
    ratings: DataFrame,
    out: str,
    ingest: IngestConfig = IngestConfig(),
    graph_cfg: GraphConfig = GraphConfig(),
    holdout_cfg: HoldoutConfig = HoldoutConfig(),
    walk_cfg: WalkConfig = WalkConfig(),
    emb: EmbeddingConfig = EmbeddingConfig(),
    index: IndexConfig = IndexConfig(),
    walks_per_item: int = 80,
) -> DataFrame:
    """Typed ratings through every stage to neighbour lists ``(iid, items)``.

    A fifth of the edges is kept out of training and scored by link
    prediction at the end (``index/metrics`` in ``out``).
    """
    train = interactions.train_interactions(ratings, ingest.min_rate, ingest.train_year)
    edges = _reread(spark, graph.edge_counts(train, graph_cfg.max_gap), os.path.join(out, "edges"))
    walks, validation = hold_out_and_walk(
        spark, edges, out, graph_cfg, holdout_cfg, walk_cfg, walks_per_item
    )
    return build_index(spark, walks, validation, os.path.join(out, "index"), emb, index)


def answer_lookups(
    spark: SparkSession, requests: DataFrame, lists: DataFrame, out: str
) -> DataFrame:
    """Parsed requests ``(request_id, item, k)`` answered from ``lists``.

    Writes ``responses``: one JSON object ``{"request_id": ..., "items": [...]}``
    per request id.
    """
    answered = _reread(
        spark, recommend_ops.recommend(requests, lists), os.path.join(out, "answers")
    )
    # An unknown item is answered with null, not with an object that lacks the key.
    answered.select("request_id", "items").write.option("ignoreNullFields", False).json(
        os.path.join(out, "responses")
    )
    return answered


__all__ = [
    "answer_lookups",
    "build_graph",
    "build_index",
    "build_walk_corpus",
    "held_out_quality",
    "hold_out_and_walk",
    "recommend_end_to_end",
]
