"""Readers and writers: parsing rules, quarantines and exact round trips."""

from __future__ import annotations

import os

import pytest

from itemtrail.session import output_dir
from itemtrail.sources import adjacency, vectors


def _lines(spark, lines, col="line"):
    return spark.createDataFrame([(x,) for x in lines], f"{col} string")


def test_adjacency_literals(spark):
    rows = spark.createDataFrame(
        [
            ("10", "{'20': 2, \"30\": 1}"),
            ("10", "{'20': 1}"),  # repeated rows add up
            ("11", "{}"),
            ("12", "{'20': 2, '20': 5}"),  # later value of a repeated key wins
            ("13", "{'20': 2, '3"),  # cut off
            ("14", None),
            ("007", "{'007': 3}"),
        ],
        "iid string, counter string",
    )
    edges, bad = adjacency.read_adjacency(rows)
    got = {tuple(r) for r in edges.collect()}
    assert got == {("10", "20", 3), ("10", "30", 1), ("12", "20", 5), ("007", "007", 3)}
    assert {r.iid for r in bad.collect()} == {"13", "14"}


def test_adjacency_round_trip(spark):
    edges = spark.createDataFrame(
        [("10", "9", 2), ("10", "20", 1), ("007", "x,y", 4)], "src string, dst string, weight long"
    )
    path = os.path.join(output_dir(spark, "test-adjacency"), "csv")
    text = adjacency.write_adjacency(edges, path)
    assert {r.counter for r in text.collect()} == {'{"20":1,"9":2}', '{"x,y":4}'}
    back, bad = adjacency.read_adjacency(adjacency.read_adjacency_csv(spark, path))
    assert bad.count() == 0
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in edges.collect()}


def test_vectors_validation_and_round_trip(spark):
    ok = [0.5] * 4
    rows = spark.createDataFrame(
        [
            ("a", ok), ("a", ok),  # exact repeat counts once
            ("b", [1.0] * 4), ("b", [2.0] * 4),  # two different vectors: ambiguous
            ("c", [0.0] * 4),  # zero vector is kept here
            ("d", [1.0] * 3), ("e", None), ("f", [float("nan")] * 4),
        ],
        "iid string, vector array<float>",
    )
    good, bad = vectors.load_item_vectors(rows, dim=4)
    assert sorted(r.iid for r in good.collect()) == ["a", "c"]
    assert sorted(r.iid for r in bad.collect()) == ["b", "b", "d", "e", "f"]
    path = os.path.join(output_dir(spark, "test-vectors"), "emb")
    vectors.write_embeddings(good, path)
    assert sorted(map(tuple, vectors.read_embeddings(spark, path).collect())) == sorted(
        map(tuple, good.collect())
    )
