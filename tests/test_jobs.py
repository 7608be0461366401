"""Jobs over changing tables, late requests, exact parsing, and measures over several tables."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from itemtrail.operators import graph
from itemtrail.plans import jobs, queries
from itemtrail.session import output_dir
from itemtrail.sources import adjacency
from itemtrail.streaming.lookups import stream_lookup_responses


def moves(rows) -> list[tuple]:
    """Next-item moves within 14 days, worked out user by user."""
    by_user = defaultdict(list)
    for uid, iid, ts in rows:
        if uid is not None and iid is not None and ts is not None:
            by_user[uid].append((ts, iid))
    return [
        (a[1], b[1]) for r in by_user.values() for a, b in zip(sorted(r), sorted(r)[1:]) if b[0] - a[0] < 1_209_600
    ]


def test_counts_follow_the_table_and_leave_nothing_cached(spark):
    path = output_dir(spark, "test-growing")
    rows = [("u", str(i), i) for i in range(20)]
    spark.createDataFrame(rows, "uid string, iid string, ts long").write.parquet(path)

    def counts() -> dict:
        return {(r["src"], r["dst"]): r["weight"] for r in graph.edge_counts(spark.read.parquet(path)).collect()}

    assert counts() == Counter(moves(rows))
    # The file arrives from outside the session, which is not told of it.
    more = [("v", "7", 5), ("v", "3", 6)]
    other = output_dir(spark, "test-arriving")
    spark.createDataFrame(more, "uid string, iid string, ts long").coalesce(1).write.parquet(other)
    for name in os.listdir(other):
        if name.startswith("part-"):
            os.link(os.path.join(other, name), os.path.join(path, name))
    assert counts() == Counter(moves(rows + more))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_hot_user_counts(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "hot_user_ratings.parquet")).select("uid", "iid", "ts").collect()
    got = {(r["src"], r["dst"]): r["weight"] for r in queries.edge_counts_hot_user(spark, sf001).collect()}
    assert got == Counter(moves(rows))


def test_late_requests_are_answered_once(spark):
    lists = spark.createDataFrame([("1", ["2", "3"])], "iid string, items array<string>")
    schema = "request_id long, received_at timestamp, body string"
    inbox, work = output_dir(spark, "test-inbox"), output_dir(spark, "test-stream")

    def arrive(*rows):
        spark.createDataFrame(
            [(i, np.datetime64(t).astype("datetime64[us]").item(), b) for i, t, b in rows], schema
        ).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(schema).parquet(inbox)
        answers = stream_lookup_responses(spark, stream, lists, os.path.join(work, "out"), os.path.join(work, "ckpt"))
        return sorted((r["request_id"], r["items"]) for r in answers.collect())

    body = '{"item": "1", "k": 1}'
    assert arrive((1, "2002-01-01T10:00", body), (1, "2002-01-01T10:00", body)) == [(1, ["2"])]
    # Two hours older than the newest request, and a retry.
    assert arrive((2, "2002-01-01T08:00", body), (1, "2002-01-01T10:00", body)) == [(1, ["2"]), (2, ["2"])]
    # Made-up requests that are cut off at first, in an earlier batch and in the same one, and then sent again.
    answered = [(1, ["2"]), (2, ["2"])]
    assert arrive((3, "2002-01-01T11:00", body[:9])) == answered
    sent_again = [(3, "2002-01-01T11:01", body), (4, "2002-01-01T11:00", body[:9]), (4, "2002-01-01T11:01", body)]
    answered += [(3, ["2"]), (4, ["2"])]
    assert arrive(*sent_again) == answered
    assert arrive(*sent_again, (3, "2002-01-01T11:00", body[:9])) == answered
    bad = spark.read.parquet(os.path.join(work, "out", "quarantine"))
    assert sorted(r["request_id"] for r in bad.collect()) == [3, 4]


def test_unknown_items_are_answered_with_null(spark):
    out = output_dir(spark, "test-answers")
    asked = spark.createDataFrame([(1, "9", 3)], "request_id long, item string, k int")
    jobs.answer_lookups(spark, asked, spark.createDataFrame([("1", ["2"])], "iid string, items array<string>"), out)
    lines = [r["value"] for r in spark.read.text(os.path.join(out, "responses")).collect()]
    assert [json.loads(line) for line in lines] == [{"request_id": 1, "items": None}]


def test_ids_with_quotes_survive_the_stored_graph(spark):
    edges = [('a"b', "c\\d", 2), (" x", 'y "', 1), ("1", "2", 3)]
    path = output_dir(spark, "test-graph")
    adjacency.write_adjacency(spark.createDataFrame(edges, "src string, dst string, weight long"), path)
    back, bad = adjacency.read_adjacency(adjacency.read_adjacency_csv(spark, path))
    assert sorted(map(tuple, back.collect())) == sorted(edges) and bad.count() == 0


@pytest.fixture(scope="module")
def stored(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ratings = spark.read.parquet(os.path.join(folder, "ratings.parquet")).collect()
    return folder, ratings, {r["iid"]: r["items"] for r in queries.read_neighbors(spark, folder).collect()}


def test_audit_names_every_item_once(spark, stored):
    folder, ratings, lists = stored
    rows = {r["iid"]: r for r in queries.item_coverage_audit(spark, folder).collect()}
    likes = Counter(r["iid"] for r in ratings if (r["rating"] or 0) > 3 and r["iid"] is not None)
    tokens = Counter(t for r in queries.read_walks(spark, folder).collect() for t in r["items"])
    usable = {r["iid"] for r in queries.load_item_vectors(spark, folder).collect() if any(r["vector"])}
    for iid, r in rows.items():
        assert (r["likes"], r["tokens"], r["has_vector"]) == (likes[iid], tokens[iid], iid in usable)
        assert r["list_size"] == (len(lists[iid]) if iid in lists else None)
    assert set(likes) | set(tokens) | usable | set(lists) <= set(rows)
