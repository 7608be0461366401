"""The corpus operators over a folder of Parquet tables.

Each function takes the session and the folder, applies one operator to the
whole of its table and returns a plain table of results: ids, counts and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemtrail.llm import (
    language,
    licenses,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
    token_links,
    topk,
    toxicity,
    warc,
)
from itemtrail.llm.storage import stored
from itemtrail.session import output_dir, read_table

SHARDS = 8
#: Time given to archive records, so that reruns write the same bytes.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"
#: Tokens that a training window has room for.
TOKEN_LIMIT = 1024


def id_fold(folds: int, key: str = "doc_id") -> Column:
    """Fold of a row for held-out measurements, from the checksum of its id."""
    return F.crc32(F.col(key).cast("string")) % folds


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, and its shard once one more is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    tree = sharding.even_tree(SHARDS)
    grown = sharding.tree_path(F.col("doc_id"), sharding.with_new_shard(tree))
    return sharding.shard_rows(docs, tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "placement.shard", "placement.slot",
        grown["shard"].alias("grown_shard"), "placement.region", "placement.rack",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and spans of every document; a fifth of the labels is held out."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.train_tagger(docs, labels.filter(id_fold(5) != 0))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (id_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.col("toxic_spans").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, judged with its source as host."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"), F.col("source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    mixed = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), F.array("source"), F.size(quality.words_of(F.col("text")))
    )
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the language labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    samples = language.sample_languages(docs.filter(id_fold(4) != 2))
    return language.identify_language(docs.select("doc_id", "text"), samples).select(
        "doc_id", (id_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    rows = read_table(spark, data_dir, "embeddings")
    return topk.nearest_by_product(rows, rows.filter("vec_id % 50 = 0"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in packed sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that every document is, and those that its lines name."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives without repeated payloads, and list what the archives hold."""
    folder = output_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder, ARCHIVE_DATE)
    heads = warc.read_archives(spark, folder).select(
        F.col("page_id").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
    return warc.resolve_revisits(stored(heads, "archive-heads")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and how many of its characters a window of ``TOKEN_LIMIT`` tokens has room for."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = token_counts.prefix_counts(docs, tokenizer_path("byte_bpe_50k.json"))
    return token_counts.longest_within(counted, TOKEN_LIMIT).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fit_chars"
    )


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the pairs of tokens are that they link in it."""
    linked = token_links.link_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    )
    return linked.document_scores().select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
