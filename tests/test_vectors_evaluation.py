"""Vector lookups, cosine scores and link-prediction metrics."""

from __future__ import annotations

import random

import pytest

from itemtrail.operators import vectors

# two-dimensional vectors with easy cosines.
F3_VECTORS = [("a", [1.0, 0.0]), ("b", [3.0, 4.0]), ("c", [0.0, 2.0]), ("d", [-1.0, 0.0])]
F3_PAIRS = [("b", "c", 1), ("a", "b", 1), ("b", "a", 0), ("a", "c", 0), ("a", "z", 1)]


def _f3(spark):
    v = spark.createDataFrame(F3_VECTORS, "iid string, vector array<float>")
    p = spark.createDataFrame(F3_PAIRS, "src string, dst string, label int")
    return p, v


def test_strict_lookup_fails(spark):
    p, v = _f3(spark)
    with pytest.raises(Exception, match="no vector for item z"):
        vectors.attach_vectors(p, v, strict=True).collect()
    assert vectors.attach_vectors(p, v).count() == 5


def test_normalize(spark):
    _, v = _f3(spark)
    zero = spark.createDataFrame([("z", [0.0, 0.0])], "iid string, vector array<float>")
    rows = {r.iid: r for r in vectors.normalize_vectors(v.unionByName(zero)).collect()}
    assert rows["b"].norm == pytest.approx(5.0)
    assert rows["b"].unit == pytest.approx([0.6, 0.8])
    assert rows["z"].norm == 0.0 and rows["z"].unit is None


def _brute_auc(scores):
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return total / (len(pos) * len(neg))
