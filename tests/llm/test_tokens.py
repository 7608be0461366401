"""Token counts of prefixes against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemtrail.llm import queries, token_counts


@pytest.fixture(scope="module")
def byte_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(byte_path):
    tokenizer = Tokenizer.from_file(byte_path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_is_counted_as_the_tokenizer_does(byte_path, count):
    with open(byte_path, encoding="utf-8") as f:
        counter = token_counts.PrefixCounter(f.read())
    rng = random.Random(4)
    parts = [
        "the", "ing", "é", "漢字", " ", "  ", "\n", "'re", "'ll", "'", "s", "12", "!!", "=====", "\t", " ", "<|endoftext|>",
        "<|endo", "aaaa", "\x1c", "\x85", "ß", "🙂", "Wort", "ization", "don't", "\r\n", " international", "½", "’", "\0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(400)] + ["", "b" * 300 + " " * 70 + "c"]
    found, bounds = counter.texts(texts)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert found[a:b].tolist() == [count(text[:i]) for i in range(1, len(text) + 1)], repr(text)
        assert counter.texts([text])[0].tolist() == found[a:b].tolist()


def test_stored_counts_answer_budgets_and_truncation(docs, texts, byte_path, count, empty):
    counted = token_counts.prefix_counts(docs.withColumn("n_tokens", F.lit("x")), byte_path)
    asked = token_counts.tokens_before(token_counts.longest_within(counted, 20).withColumn("at", F.lit(50)), "at")
    rows = {r["doc_id"]: r for r in asked.collect()}
    assert len(rows) == len(texts) and "text" not in asked.columns and "key" in asked.columns
    for i, text in texts.items():
        text, r = text or "", rows[i]
        assert r["n_tokens"] == count(text) and r["tokens_before"] == count(text[:50])
        assert count(text[: r["fit_chars"]]) <= 20
        assert all(count(text[:n]) > 20 for n in range(r["fit_chars"] + 1, min(len(text), r["fit_chars"] + 30) + 1))
    assert token_counts.longest_within(token_counts.prefix_counts(empty, byte_path), 5).count() == 0


def test_counts_of_all_documents(spark, data_root, count):
    folder = os.path.join(data_root, "sf0.001")
    rows = queries.document_tokens(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    assert {r["doc_id"]: tuple(r[1:4]) for r in rows} == {
        i: (len(t.encode()), count(t), count(t) > 1024) for i, t in texts.items()
    }
