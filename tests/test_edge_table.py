"""The stored edge table: equal to a recount, changed only where it must be, and safe to interrupt."""

from __future__ import annotations

import os
import random

import pytest

from itemtrail.operators import graph
from itemtrail.plans.edge_table import EdgeTable
from itemtrail.session import output_dir

SCHEMA = "uid string, iid string, ts bigint"
DAY = 86_400


def _rows(rng, users, n):
    return [(rng.choice(users), f"i{rng.randrange(12)}", rng.randrange(60) * DAY) for _ in range(n)]


def _files(path):
    return {
        os.path.relpath(os.path.join(folder, f), path): os.stat(os.path.join(folder, f)).st_mtime_ns
        for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")
    }


def test_merges_equal_a_recount_and_touch_their_own_buckets(spark):
    rng = random.Random(3)
    path = output_dir(spark, "test-edge-table")
    table = EdgeTable(spark, path, buckets=16)
    seen = []
    batches = [_rows(rng, [f"u{i}" for i in range(30)], 300), _rows(rng, ["u4"], 2), [(None, "i1", 5), ("u1", None, 5)], []]
    for number, rows in enumerate(batches):
        before = {part: _files(os.path.join(path, part)) for part in ("rows", "edges")}
        merged = table.merge(spark.createDataFrame(rows, SCHEMA), number)
        seen += rows
        want = {tuple(r) for r in graph.edge_counts(spark.createDataFrame(seen, SCHEMA)).collect()}
        assert {tuple(r) for r in merged.collect()} == want
        if number == 1:
            assert before["rows"].items() <= _files(os.path.join(path, "rows")).items()
            kept = before["edges"].items() & _files(os.path.join(path, "edges")).items()
            assert len(kept) > len(before["edges"]) / 3
    again = table.merge(spark.createDataFrame(batches[0], SCHEMA), 0)
    assert {tuple(r) for r in again.collect()} == want


@pytest.mark.parametrize("step", ["_replace", "_write_one"])
def test_a_merge_that_stops_half_way_is_finished(spark, monkeypatch, step):
    rng = random.Random(5)
    first, second, third = (_rows(rng, ["a", "b", "c"], n) for n in (60, 20, 20))
    table = EdgeTable(spark, output_dir(spark, "test-edge-table"), buckets=4)
    table.merge(spark.createDataFrame(first, SCHEMA), "first")
    usual = getattr(EdgeTable, step)

    def stops(self, name, *rest):
        if name in ("edges", "commits"):
            raise InterruptedError(name)
        usual(self, name, *rest)

    monkeypatch.setattr(EdgeTable, step, stops)
    with pytest.raises(InterruptedError):
        table.merge(spark.createDataFrame(second, SCHEMA), "second")
    monkeypatch.setattr(EdgeTable, step, usual)
    table.merge(spark.createDataFrame(third, SCHEMA), "third")
    merged = table.merge(spark.createDataFrame(second, SCHEMA), "second")
    want = graph.edge_counts(spark.createDataFrame(first + second + third, SCHEMA)).collect()
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in want}
    assert sorted(r["batch"] for r in table.committed().collect()) == ["first", "second", "third"]
