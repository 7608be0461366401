"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the documents its predecessor kept and applies one operator
to all of them. Between stages the documents are written as Parquet and read
back, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemtrail.llm import language, mixing, packing, quality, simhash, toxicity
from itemtrail.llm.queries import tokenizer_path
from itemtrail.llm.storage import stored
from itemtrail.session import read_table

#: Score from which a document counts as toxic.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC``; the tagger learns from all labels."""
    model = toxicity.train_tagger(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).filter(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a known language, which null texts and texts without letters are not."""
    known = language.identify_language(docs, language.sample_languages(docs))
    return known.filter(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of lowest id from each group of near copies.

    Rows that repeat an id are one document and stay together; rows without an id go.
    """
    groups = simhash.near_duplicates(docs)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; rows without an id go."""
    copies = mixing.mix_sources(docs, F.array("source"), F.size(quality.words_of(F.col("text"))))
    taken = copies.filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    copied = docs.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return copied.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens, with their token ids."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
