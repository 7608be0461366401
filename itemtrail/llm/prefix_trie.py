"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Distinct conversations are sorted by their turns, and neighbours are joined by
links whose depth is the number of turns they share. Within a block of sorted
conversations, a union-find takes these links from the deepest to the root;
every merge makes a branching node, and the turns between two such nodes are
filled in. Blocks share only the openings that reach across their boundaries,
so these few nodes alone are merged between blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemtrail.llm.storage import stored
from itemtrail.session import settled

#: Ids that end at the same node are joined to text by ranges of this many ids.
_ID_RANGE = 256
_ADDED = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = (
    "owner int, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, last_turn binary, parent_owner int, parent_conv_id long"
)


def _sequences(turns: DataFrame, conversations: DataFrame | None, conv: str, order: str, role: str, text: str) -> DataFrame:
    """One row per distinct sequence of turns: ``turns`` (digests), ``chars``, its number of conversations, and their ids' digest."""
    said = F.coalesce(F.col(text), F.lit(""))
    who = F.coalesce(F.col(role), F.lit(""))
    turn = F.struct(
        F.col(order).alias("at"), who.alias("who"),
        F.unhex(F.md5(F.concat(F.length(who), F.lit(":"), who, said))).alias("turn"), F.length(said).alias("chars"),
    )
    rows = turns.select(F.col(conv).cast("long").alias("conv"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv).cast("long").alias("conv"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    lists = (
        rows.filter("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("all"))
        .select("conv", F.col("all.turn").alias("turns"), F.col("all.chars").alias("chars"))
    )
    # Two hashes stand for a sequence. Copies are many, so they are counted by ranges of ids first.
    keyed = lists.select("*", F.xxhash64(F.lit(0), "turns").alias("k0"), F.xxhash64(F.lit(1), "turns").alias("k1"))
    ranges = keyed.groupBy("k0", "k1", F.floor(F.col("conv") / _ID_RANGE).alias("range")).agg(
        F.first("turns").alias("turns"), F.first("chars").alias("chars"), F.count("*").alias("count"), F.min("conv").alias("conv"),
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"),
    )
    ordered = ranges.repartition("k0", "k1").sortWithinPartitions("k0", "k1", "range")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ends, count, low, held = None, None, 0, 0, None

        def closed(rows: list, found: list) -> pa.RecordBatch:
            taken = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
            counts, lows, names = zip(*found)
            return pa.RecordBatch.from_arrays(
                [taken.column(0), taken.column(1), pa.array(counts, pa.int64()), pa.array(lows, pa.int64()), pa.array(names)],
                ["turns", "chars", "count", "conv", "ends"],
            )

        for batch in batches:
            k0, k1, counts, lows, ids = (batch.column(c).to_pylist() for c in ("k0", "k1", "count", "conv", "ids"))
            body = batch.select(["turns", "chars"])
            first, rows, found = [], [held] if held else [], []
            for i, now in enumerate(zip(k0, k1)):
                if now == key:
                    ends.update(b",")
                    count += counts[i]
                else:
                    if key is not None:
                        found.append((count, low, ends.hexdigest()))
                    key, ends, count, low = now, hashlib.sha256(), counts[i], lows[i]
                    first.append(i)
                ends.update(ids[i].encode())
            if first:
                held = body.slice(first.pop(), 1)
                if first:
                    rows.append(body.take(pa.array(first)))
                if found:
                    yield closed(rows, found)
        if key is not None:
            yield closed([held], [(count, low, ends.hexdigest())])

    return ordered.mapInArrow(digest, "turns array<binary>, chars array<int>, count long, conv long, ends string")


def _place(batch_number: int) -> tuple[int, int]:
    return TaskContext.get().partitionId(), batch_number


def _boundaries(ordered: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """First turns that each block shares with the one before it, and those that it shares throughout.

    A block is one Arrow batch of a partition.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(b for b in batches if b.num_rows):
            part, number = _place(number)
            turns = batch.column(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), turns.slice(0, 1), turns.slice(len(turns) - 1)],
                ["part", "number", "first", "last"],
            )

    blocks = ordered.select("turns").mapInArrow(ends, "part int, number int, first array<binary>, last array<binary>")
    before = F.lag("last").over(Window.orderBy("part", "number"))  # one row per block

    def shared(a: str, b: str) -> Column:
        differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(differs > 0, differs - 1).otherwise(F.size(a))

    found = blocks.withColumn("before", before).select(
        "part", "number", F.when(F.col("before").isNull(), -1).otherwise(shared("first", "before")).alias("left"),
        shared("first", "last").alias("inside"),
    )
    return {(r["part"], r["number"]): (r["left"], r["inside"]) for r in found.orderBy("part", "number").collect()}


class Owners:
    """Names each opening that blocks share by the first block that holds it.

    ``left`` holds the turns that each block shares with the one before it, ``inside`` those that all its sequences share.
    """

    def __init__(self, left: list[int], inside: list[int]):
        self.left, self.through, self.lower = left, [min(x) for x in zip(left, inside)], []
        for i, depth in enumerate(self.through):
            j = i - 1
            while j >= 0 and self.through[j] >= depth:
                j = self.lower[j]
            self.lower.append(j)

    def owner(self, block: int, depth: int) -> int:
        if self.left[block] < depth:
            return block
        block -= 1
        while self.through[block] >= depth:
            block = self.lower[block]
        return block


def shared_turns(turns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many first turns each sequence shares with the next one."""
    length = np.diff(bounds)
    least = np.minimum(length[:-1], length[1:])
    start = np.cumsum(least) - least
    step = np.arange(least.sum()) - np.repeat(start, least)
    same = turns[np.repeat(bounds[:-2], least) + step] == turns[np.repeat(bounds[1:-1], least) + step]
    differs = np.where(same, np.iinfo(np.int64).max, step)
    found = least.copy()
    some = least > 0
    if some.any():
        found[some] = np.minimum(least[some], np.minimum.reduceat(differs, start[some]))
    return found


def block_nodes(
    turns: np.ndarray, bounds: np.ndarray, chars: np.ndarray, counts: np.ndarray, convs: np.ndarray, left: int, right: int
) -> dict[str, np.ndarray]:
    """All nodes of one block of sorted, distinct sequences.

    ``left`` and ``right`` are the turns shared with the blocks around it, -1 without one. A node that
    the left block holds too is not counted as a child or as a saving once more, so sums over blocks are right.
    """
    links = shared_turns(turns, bounds)
    length = np.diff(bounds)
    size = len(length)
    said = np.append(0, np.cumsum(chars, dtype=np.int64)).tolist()
    start = bounds.tolist()
    depth, first, last = length.tolist(), list(range(size)), list(range(size))
    n, low = counts.tolist(), convs.tolist()
    kids, below, parent, above = [0] * size, [0] * size, [-1] * size, [-1] * size
    leaf = [1] * size
    if depth[-1] <= right:
        leaf[-1] = 0  # its continuations are in the next block
    leaves = leaf.copy()
    root, top = list(range(size)), list(range(size))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def attach(v: int, to: int, at: int) -> None:
        parent[v], above[v] = to, at
        if to < size and leaf[to]:
            leaves[to], leaf[to] = leaves[to] - 1, 0
        known = max(at, min(left, depth[v])) if first[v] == 0 else at
        here, end = start[first[v]], said[start[first[v]] + depth[v]]
        below[to] += below[v] + n[v] * (end - said[here + at]) - (end - said[here + known])
        kids[to] += not (first[v] == 0 and at < left)
        leaves[to] += leaves[v]
        n[to] += n[v]
        low[to] = min(low[to], low[v])
        first[to], last[to] = min(first[to], first[v]), max(last[to], last[v])

    for link in np.argsort(-links, kind="stable").tolist():
        at, a, b = int(links[link]), find(link), find(link + 1)
        node = top[a]
        if depth[node] > at:
            node = len(depth)
            for values, value in zip(
                (depth, first, last, n, low, kids, below, parent, above, leaves),
                (at, size, -1, 0, low[top[a]], 0, 0, -1, -1, 0),
            ):
                values.append(value)
            attach(top[a], node, at)
        attach(top[b], node, at)
        root[b], top[a] = a, node

    depth, first, last, n, low, kids, below, parent, above, leaves = (
        np.array(x, np.int64) for x in (depth, first, last, n, low, kids, below, parent, above, leaves)
    )
    said = np.array(said)
    # One row per turn on the way from a node's parent to the node itself.
    steps = depth - above
    v = np.repeat(np.arange(len(depth)), steps)
    d = depth[v] - (np.repeat(np.cumsum(steps), steps) - 1 - np.arange(len(v)))
    here, lowest = bounds[first[v]], d == depth[v]
    leftmost = first[v] == 0
    before = np.maximum(d - 1, 0)
    known = np.where(leftmost, np.maximum(before, np.minimum(left, depth[v])), before)
    end = said[here + depth[v]]
    over = np.where(d == above[v] + 1, parent[v], v)

    def reaches(node: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (first[node] == 0) & (at <= left) & (at >= 0), (last[node] == size - 1) & (at <= right) & (at >= 0)

    return {
        "node": v, "depth": d, "conv_id": low[v], "n_convs": n[v],
        "n_children": np.where(lowest, kids[v], ~(leftmost & (d < left))),
        "n_leaves": leaves[v],
        "saved_tokens": below[v] + n[v] * (end - said[here + before]) - (end - said[here + known]),
        "last": np.where(d > 0, here + d - 1, -1), "ends": np.where(lowest & (v < size), v, -1),
        "open": np.stack(reaches(v, d)), "parent_open": np.stack(reaches(over, d - 1)),
        "parent_conv_id": np.where(d > 0, low[over], -1),
    }


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id",
    order: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``, from the empty one (``depth`` 0).

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth`` in turns; ``parent_conv_id``, that of the
    opening one turn shorter (null for the root); ``n_convs``, the conversations that begin so; ``n_children``;
    ``n_leaves``, openings below, or this one, that nothing continues; ``saved_tokens``, the characters of text that
    need no second reading when all openings from here on are read once; ``ends_sha256``, digest of the
    ascending, comma-joined ids of conversations that end here; and ``last_turn``, a digest of role and text.

    Turns are ordered by ``order``, null first; turns that tie by role, then by a digest of their text. Null roles and texts count as
    empty, rows without a conversation are left out, and repeated rows are turns of their own. ``conversations`` may
    name conversations without turns, which end at the root. Other columns are ignored, and an empty table gives no rows.
    The digests of one conversation's turns must fit into a task's memory.
    """
    found = _sequences(turns, conversations, conv, order, role, text)
    ordered = settled(found.repartitionByRange("turns").sortWithinPartitions("turns"))
    shared = _boundaries(ordered)
    places = {place: i for i, place in enumerate(shared)}
    owners = Owners(*(list(x) for x in zip(*shared.values()))) if shared else None
    empty = hashlib.sha256().hexdigest()

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(b for b in batches if b.num_rows):
            block = places[_place(number)]
            lists = batch.column(0)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            digests = lists.flatten()
            codes = digests.dictionary_encode().indices.to_numpy()
            right = owners.left[block + 1] if block + 1 < len(owners.left) else -1
            nodes = block_nodes(
                codes, bounds - bounds[0], batch.column(1).flatten().to_numpy(), batch.column(2).to_numpy(),
                batch.column(3).to_numpy(), owners.left[block], right,
            )

            def owned(open_: np.ndarray, depth: np.ndarray) -> pa.Array:
                owner = np.full(len(depth), block)
                for i in np.flatnonzero(open_[0]).tolist():
                    owner[i] = owners.owner(block, int(depth[i]))
                return pa.array(owner.astype(np.int32), mask=~open_.any(axis=0))

            ends = batch.column(4).take(pa.array(nodes["ends"], mask=nodes["ends"] < 0))
            yield pa.RecordBatch.from_arrays(
                [
                    owned(nodes["open"], nodes["depth"]), *(pa.array(nodes[c].astype(np.int64)) for c in ("depth", "conv_id", *_ADDED)),
                    ends, digests.take(pa.array(nodes["last"], mask=nodes["last"] < 0)),
                    owned(nodes["parent_open"], nodes["depth"] - 1),
                    pa.array(nodes["parent_conv_id"], mask=(nodes["depth"] == 0) | nodes["parent_open"].any(axis=0)),
                ],
                [c.split()[0] for c in _NODES.split(", ")],
            )

    nodes = stored(ordered.mapInArrow(grow, _NODES), "trie-nodes")
    # Openings that several blocks hold: at most one for each block and turn.
    across = stored(
        nodes.filter("owner is not null").groupBy("owner", "depth").agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _ADDED), F.max("ends_sha256").alias("ends_sha256"),
            F.max("last_turn").alias("last_turn"), F.max("parent_owner").alias("parent_owner"),
            F.max("parent_conv_id").alias("parent_conv_id"),
        ), "trie-openings",
    )
    parents = across.select(
        F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("found")
    )
    return nodes.filter("owner is null").unionByName(across).join(parents, ["parent_owner", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("found", "parent_conv_id").alias("parent_conv_id"), *_ADDED,
        F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"), "last_turn",
    )
