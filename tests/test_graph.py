"""Ratings to edges, and the pruning and probabilities derived from a graph."""

from __future__ import annotations

from itemtrail.operators import graph, interactions
from itemtrail.operators.ordered import in_slots

# each line exercises one boundary of the edge rules.
F1_LINES = [
    "1::10::5::946684800",  # first second of 2000
    "1::99::3::946684830",  # low rating: dropped, and 10 -> 20 bridges over it
    "1::20::4::946684860",  # edge 10 -> 20
    "1::30::5::947894460",  # gap of exactly 14 days: no edge
    "2::10::4::946684800",  # first event of a user
    "2::20::4::947894399",  # one second under the limit: edge
    "2::20::5::947894400",  # self-loop
    "3::30::5::978307199",  # last second of 2000
    "3::10::5::978307200",  # 2001: test split
    "4::40::5::946684799",  # 1999: test split
]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_ties_nulls_and_text_ids(spark):
    rows = spark.createDataFrame(
        [
            ("u", "b", 5),
            ("u", "a", 5),  # same second: ordered by item id, so a -> b
            ("u", "007", 9),
            ("u", "7", 10),  # "007" and "7" are different items
            ("u", None, 11),  # null item is removed before ordering
            (None, "x", 12),
            ("v", "x", None),
        ],
        "uid string, iid string, ts bigint",
    )
    edges = {tuple(r) for r in graph.edge_counts(rows).collect()}
    assert edges == {("a", "b", 1), ("b", "007", 1), ("007", "7", 1)}


def test_empty_input(spark):
    rows = spark.createDataFrame([], "uid string, iid string, ts bigint")
    assert graph.edge_counts(rows).count() == 0


def test_hot_user_split_over_partitions(spark):
    # One user holds most rows, so its rows are cut into slots.
    data = [("hot", f"i{i % 7}", i) for i in range(3000)] + [
        (f"u{j}", f"i{j % 5}", j) for j in range(500)
    ]
    rows = spark.createDataFrame(data, "uid string, iid string, ts bigint")
    slots = in_slots(rows, "uid", ["ts", "iid"], 16, rows_per_task=100, sample=1.0)
    sizes = slots.rows.groupBy("uid", "_slot").count().where("uid = 'hot'").collect()
    assert slots.cut == ["hot"] and len(sizes) > 10 and max(r["count"] for r in sizes) < 500
    prev = interactions.previous_interaction(rows, num_partitions=16, rows_per_task=100, sample=1.0)
    got = {(r.uid, r.ts): (r.prev_iid, r.prev_ts) for r in prev.collect()}
    by_user: dict[str, list] = {}
    for uid, iid, ts in data:
        by_user.setdefault(uid, []).append((ts, iid))
    for uid, events in by_user.items():
        events.sort()
        for k, (ts, _) in enumerate(events):
            want = (events[k - 1][1], events[k - 1][0]) if k else (None, None)
            assert got[(uid, ts)] == want


def test_watch_feed_binding_and_truncation(spark):
    from datetime import datetime, timezone

    feed = spark.createDataFrame(
        [
            (1, "m", "10", datetime(2000, 1, 1, 12, 0, 0, 900000, tzinfo=timezone.utc), "web"),
            (2, "m", "20", datetime(2000, 1, 1, 12, 0, 0, 100000, tzinfo=timezone.utc), "tv"),
        ],
        "event_id long, member_id string, title_id string, watched_at timestamp, src string",
    )
    bound = interactions.normalize_interactions(feed, "member_id", "title_id", "watched_at", "event_id")
    assert bound.columns == ["uid", "iid", "ts", "seq"]
    assert {r.ts for r in bound.collect()} == {946728000}
    # Same second: the sequence number orders them, 10 before 20.
    assert {tuple(r) for r in graph.edge_counts(bound).collect()} == {("10", "20", 1)}


def test_missing_column_is_an_error(spark):
    import pytest

    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(ValueError):
        interactions.normalize_interactions(df, "x", "y", "z")


# a small graph for pruning (threshold 3) and probabilities.
F2_EDGES = [
    ("a", "b", 4), ("a", "d", 5), ("b", "a", 3), ("b", "c", 2),
    ("b", "f", 4), ("c", "a", 2), ("e", "a", 1), ("f", "c", 1),
]


def _f2(spark):
    edges = spark.createDataFrame(F2_EDGES, "src string, dst string, weight long")
    sources = spark.createDataFrame([(s,) for s in "abcef"], "iid string")
    return edges, sources


def test_pruning_and_probabilities_f2(spark):
    edges, sources = _f2(spark)
    indeg = {r.iid: r.in_weight for r in graph.weighted_in_degree(edges).collect()}
    assert indeg == {"a": 6, "b": 4, "c": 3, "d": 5, "f": 4}
    kept = graph.prune_rare_items(edges)
    trans = {(r.src, r.dst): (r.prob, r.cum_lo, r.cum_hi, r.total) for r in graph.transition_probabilities(kept).collect()}
    assert trans == {
        ("a", "b"): (4 / 9, 0, 4, 9),
        ("a", "d"): (5 / 9, 4, 9, 9),
        ("b", "a"): (3 / 7, 0, 3, 7),
        ("b", "f"): (4 / 7, 3, 7, 7),
    }
    pop = {r.iid: r.prob for r in graph.item_popularity(edges).collect()}
    assert pop == {"a": 6 / 19, "b": 4 / 19, "d": 5 / 19, "f": 4 / 19}
    pool = [(r.iid, r.ordinal) for r in graph.walkable_items(sources, edges).orderBy("ordinal").collect()]
    assert pool == [("a", 0), ("b", 1), ("f", 2)]
    dead = {r.iid: r.kind for r in graph.dead_end_items(edges, sources).collect()}
    assert dead == {"d": "sink", "f": "emptied"}


def test_adjacency_maps_sum_to_transitions(spark):
    edges, _ = _f2(spark)
    maps = graph.adjacency_maps(edges).collect()
    assert sum(sum(r.counter.values()) for r in maps) == sum(w for _, _, w in F2_EDGES)
    assert {r.iid for r in maps} == {"a", "b", "c", "e", "f"}


def test_cut_hub_and_single_second(spark):
    # A hub with most edges, and a user whose ratings all share one second.
    edges = [("hub", f"i{j:04d}", 1 + j % 4) for j in range(2000)] + [(f"s{j % 40}", f"i{j:04d}", j % 3) for j in range(400)]
    table = spark.createDataFrame(edges, "src string, dst string, weight long")
    cut = graph.transition_probabilities(table, 8, rows_per_task=100, sample=1.0)
    want, start = {}, {}
    totals = {s: sum(w for a, _, w in edges if a == s) for s in {e[0] for e in edges}}
    for src, dst, weight in sorted(edges):
        low = start.get(src, 0)
        start[src] = low + weight
        want[src, dst] = (low, low + weight, totals[src], sum(e[0] == src for e in edges))
    assert {(r.src, r.dst): (r.cum_lo, r.cum_hi, r.total, r.out_degree) for r in cut.collect()} == want
    assert sorted(cut.collect()) == sorted(graph.transition_probabilities(table).collect())

    rows = spark.createDataFrame([("u", f"{i:04d}", 7) for i in range(1500)], "uid string, iid string, ts bigint")
    previous = interactions.previous_interaction(rows, 8, rows_per_task=100, sample=1.0)
    assert {(r.iid, r.prev_iid) for r in previous.collect()} == {
        (f"{i:04d}", f"{i - 1:04d}" if i else None) for i in range(1500)
    }
