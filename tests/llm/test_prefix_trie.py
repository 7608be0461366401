"""The prefix trie against one grown turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from itemtrail.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, owner string, depth string, turns string"


def plain_trie(turns, also=()):
    convs = {c: [] for c in also}
    for c, at, role, text, *_ in turns:
        if c is not None:
            convs.setdefault(c, []).append((at is not None, at or 0, role or "", text or ""))
    convs = {c: tuple(r[2:] for r in sorted(rows)) for c, rows in convs.items()}
    members = {}
    for c, said in convs.items():
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(c)
    rows = set()
    for node, inside in members.items():
        below = [m for m in members if m[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(c for c in inside if len(convs[c]) == len(node)))
        rows.add((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(k) == len(m) + 1 and k[: len(m)] == m for k in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def made_up(rng, convs, depth, words):
    """Made-up turns; few words, so that openings are shared."""
    return [
        (c, t, rng.choice(["user", "assistant"]), rng.choice(words), "x", "x", "x")
        for c in range(convs) for t in range(rng.randrange(depth))
    ]


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_trie_equals_a_plain_one(spark, batch):
    rng = random.Random(batch)
    turns = made_up(rng, 120, 6, ["a", "bb", "", "ccc é"])
    turns += [(c, t, "user", "copied opening", "x", "x", "x") for c in range(1000, 1400) for t in range(3)]
    turns += [
        (7000, None, None, None, "x", "x", "x"), (7000, 0, "user", "a", "x", "x", "x"), (7001, 5, "", "", None, None, None),
        (None, 0, "user", "nobody's", "x", "x", "x"), *((7002, t, "user", "long" * (t % 5), "x", "x", "x") for t in range(300)),
    ]
    also = [1, 9000, 9001]
    config = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(config)
    spark.conf.set(config, batch)
    try:
        listed = spark.createDataFrame([(c,) for c in also], "conv_id long")
        found = prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(5), listed).drop("last_turn").collect()
    finally:
        spark.conf.set(config, usual)
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_trie(turns, also)


def test_trie_of_nothing_and_of_silence(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    only = prefix_trie(empty, spark.createDataFrame([(4,), (3,), (4,)], "conv_id long")).drop("last_turn").collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
