"""Toxicity and language: exact parts against plain versions, models on held-out rows."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from itemtrail.llm import language, queries, toxicity


def test_chain_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    bounds, odds, steps = np.array([0, 4, 4, 5, 11]), rng.uniform(0.1, 5, 11), rng.uniform(0.2, 3, (2, 2))
    forward, backward = toxicity.chain(odds, bounds, steps)
    for a, b in zip(bounds, bounds[1:]):
        weight = np.zeros((b - a, 2))
        for tags in itertools.product((0, 1), repeat=b - a):
            w = np.prod([odds[a + i] ** t for i, t in enumerate(tags)]) * np.prod([steps[p] for p in zip(tags, tags[1:])])
            for i, t in enumerate(tags):
                weight[i, t] += w
        if b > a:
            assert np.allclose(forward[a:b] * backward[a:b], weight[:, 1] / weight[:, 0])


@pytest.fixture(scope="module")
def tagger():
    """Made-up insults: two whole words, and all words that begin with "grub"."""
    rng = random.Random(1)
    plain = [f"{a}{b}" for a in ("lo", "ma", "ne", "so", "tri") for b in ("ra", "ti", "pen", "dol")]
    texts, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=40)
        if i % 5 == 0:
            words[rng.randrange(40)] = rng.choice(["Blarg!", "snirf,", "grub" + rng.choice(plain)])
        texts.append(" ".join(words))
        labels.append(int(i % 5 == 0))
    return toxicity.fit_tagger(texts, labels)


def test_spans_name_the_toxic_words(docs, texts, tagger, spark, empty):
    text = "lora mati  BLARG!! nepen\ngrubnever lora"
    row = toxicity.score_toxicity(spark.createDataFrame([(1, text)], "doc_id long, text string"), tagger).first()
    assert row["toxicity"] > 0.5
    assert [text[a:b] for a, b in row["toxic_spans"]] == ["BLARG!!", "grubnever"]
    scored = toxicity.score_toxicity(docs, tagger)
    assert scored.columns[: len(docs.columns)] == docs.columns
    rows = {r["doc_id"]: r["toxicity"] for r in scored.collect()}
    assert len(rows) == len(texts) and all(0 <= s < 0.5 for s in rows.values())
    assert rows[100] == rows[101] == rows[102] == 0
    assert toxicity.score_toxicity(empty, tagger).count() == 0


def test_labels_of_one_class_or_none():
    some = pa.array(["a b", "c"])
    for labels, expected in (([1, 1], True), ([0, 0], False), ([], False)):
        model = toxicity.fit_tagger(["a b", "c"][: len(labels)], labels)
        scores = model.scores(model.strongest(*model.marginals(some)))
        assert ((scores > 0.5) == expected).all()


def test_late_and_rare_insults_are_learnt(spark):
    # Made-up words; the insults stand behind 6,000 characters, and each in a few of many documents.
    rng = random.Random(3)
    words = [a + b + c for a in ("ka", "mo", "ti") for b in ("n", "ll", "sto") for c in ("ra", "vi", "du")]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 30))) for _ in range(6000)]
    insults = [f"{a}{b}zzg" for a in "bdfghjklmp" for b in "aeiou"]
    for i in range(600):
        texts[i] = " ".join(rng.choices(words, k=1100 if i % 4 == 0 else 20)) + f" {insults[i % 50]} " + rng.choice(words)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.train_tagger(docs, docs.selectExpr("doc_id", "int(doc_id < 600) toxic"), fit_docs=200)
    new = spark.createDataFrame([(i, f"kanra {w} molldu") for i, w in enumerate([*insults, "tinvi"])], "doc_id long, text string")
    found = {r["doc_id"]: r["toxicity"] >= 0.5 for r in toxicity.score_toxicity(new, model).collect()}
    assert all(found[i] for i in range(50)) and not found[50]


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = queries.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) > 0.85 * len(toxic) and sum(clean) < 0.02 * len(clean)


def test_phrases_equal_a_plain_parse():
    rng = random.Random(2)
    samples = {n: "".join(rng.choices(letters, k=400)) for n, letters in (("x", "abc "), ("y", "abé "))}
    parser = language.CrossParser(samples)
    texts = ["".join(rng.choices("abcdé ", k=n)).lower() for n in (0, 1, 5, 300, 900)]

    def coded(text: str) -> bytes:
        data, _ = language._letters(pa.array([text]))
        return data.tobytes()

    for text, got in zip(texts, parser.phrases(pa.array(texts))):
        for name, count in zip(parser.languages, got):
            sample, rest, phrases = coded(samples[name]), coded(text), 0
            while rest:
                n = 1
                while n < len(rest) and rest[: n + 1] in sample:
                    n += 1
                rest, phrases = rest[n:], phrases + 1
            assert count == phrases


def test_languages_of_odd_texts(spark, docs, texts, empty):
    samples = {"ka": texts[105][:5000], "en": "the quick brown fox jumps over the lazy dog and runs away " * 20}
    rows = {r["doc_id"]: r for r in language.identify_language(docs, samples).collect()}
    assert len(rows) == len(texts)
    assert {rows[i]["lang_pred"] for i in (100, 101, 102)} == {"und"} and rows[100]["lang_score"] == 0
    assert all(rows[i]["lang_pred"] == "ka" for i in (*range(1, 80), 105))
    assert {r["lang_pred"] for r in language.identify_language(docs, {}).collect()} == {"und"}
    assert language.identify_language(empty, samples).count() == 0
    assert language.sample_languages(docs) == {}


def test_languages_of_many_copies(spark):
    # Made-up words; every text of the second language has thousands of copies.
    plain = spark.range(500).selectExpr("concat('some words of text number ', id) text", "'aa' lang")
    for start in range(0, 40, 10):
        copied = spark.range(20_000).selectExpr(f"concat('zuk vorral miktu ', id % 10 + {start}) text", "'bb' lang")
        samples = language.sample_languages(plain.union(copied))
        assert sorted(samples) == ["aa", "bb"]
        assert all(samples["bb"].count(f"miktu {i}") == 1 for i in range(start, start + 10))


def test_held_out_languages(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    rows = queries.document_language(spark, sf01).filter("held_out").join(docs, "doc_id")
    right = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
