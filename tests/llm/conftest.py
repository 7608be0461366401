"""Small documents with the cases that real corpora have and that are easy to get wrong."""

from __future__ import annotations

import random

import pytest

#: Columns that clash with names the operators use for themselves.
SCHEMA = (
    "doc_id long, text string, lang string, source string, "
    "size string, shard string, key string, host string, placement string, count string, print string"
)


def table(spark, texts: dict, langs=None, sources=None, repeat: int = 0):
    rows = [
        (i, t, (langs or {}).get(i), (sources or {}).get(i), "x", "x", "x", "x", None, "x", None)
        for i, t in texts.items()
    ]
    return spark.createDataFrame(rows + rows[:repeat], SCHEMA)


@pytest.fixture(scope="session")
def texts() -> dict:
    """Made-up words, with null, empty, blank, repetitive, very long and equal texts."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "mo", "ti", "zu", "re") for b in ("n", "ll", "sto", "")]
    prose = {i: " ".join(rng.choices(words, k=rng.randint(3, 200))) for i in range(1, 80)}
    prose[12] = prose[7]
    prose[13] = prose[7].upper()
    long = " ".join(rng.choices(words, k=30_000))
    return prose | {
        100: None, 101: "", 102: " \t\n ", 103: "one", 104: "one two", 105: long,
        106: "a b c d e " * 20, 107: "same line here\nsame line here\n\n# * $ % & | < >\n", 108: "éÉ ß x\x0by 漢字 Σας İx <|endoftext|>",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    return table(spark, texts)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
