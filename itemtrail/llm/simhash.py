"""Near-duplicate documents by SimHash, searched through a Gray-order hierarchical index.

A text becomes a 64-bit fingerprint of its word shingles. Two fingerprints that
differ in at most ``distance`` bits agree on two of ``distance + 2`` bit blocks
at least, so the index is kept once for every pair of blocks, and each copy
groups the fingerprints that share those two. In a group the fingerprints are sorted by
Gray rank, which puts equal leading patterns side by side; runs that share a
masked pattern form the upper nodes. The search compares nodes from the top
and adds up differing bits, so whole runs drop out as soon as they differ in
too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemtrail.llm.components import connected_components
from itemtrail.llm.storage import stored

#: Groups above this many fingerprints are split by further bit blocks before they are searched.
GROUP_LIMIT = 1 << 15
#: Leading bits shared below each level of the tree.
_LEVELS = [np.uint64((1 << 64) - (1 << (64 - bits))) for bits in (16, 32, 48, 64)]
#: Node pairs that are looked at in one step.
_STEP = 1 << 21


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's shingles: a bit is set if it is set in over half of their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, grams, repeat(42))), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Byte counters over 255 rows at a time, then their sums.
    whole = len(bits) // 255 * 255
    counts = bits[whole:].sum(axis=0, dtype=np.int64)
    if whole:
        counts += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: ``key`` and ``print``, the fingerprint as a signed long.

    A-Z are lower-cased. Texts shorter than a shingle count as one; null texts
    and texts without words get fingerprint 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["key", "print"])

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
        .mapInArrow(scan, f"key {kind}, print long")
        .withColumnRenamed("key", key)
    )


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _blocks(mask: int, parts: int) -> list[int]:
    """The set bits of ``mask`` in ``parts`` runs of nearly equal size."""
    bits = [b for b in range(63, -1, -1) if mask >> b & 1]
    ends = [round(i * len(bits) / parts) for i in range(parts + 1)]
    return [sum(1 << b for b in bits[s:e]) for s, e in zip(ends, ends[1:])]


def _finer(mask: int, distance: int) -> list[int]:
    """``mask`` joined by one more block each: close fingerprints agree on one of them."""
    free = ~mask & ((1 << 64) - 1)
    return [mask | block for block in _blocks(free, distance + 1)]


def _keyed(prints: DataFrame, masks: Column) -> DataFrame:
    return prints.select("print", F.explode(masks).alias("mask")).select(
        "print", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("head")
    )


def _groups(prints: DataFrame, distance: int, limit: int) -> DataFrame:
    """Rows of one array ``prints``: all fingerprints that share a mask's bits, at most ``limit``."""
    pairs = combinations(_blocks((1 << 64) - 1, distance + 2), 2)
    keyed = _keyed(prints, F.array(*[F.lit(_signed(a | b)) for a, b in pairs]))
    done = None
    while True:
        large = stored(
            keyed.groupBy("mask", "head").count().filter(F.col("count") > limit).select("mask", "head"), "simhash-large"
        )
        masks = [r["mask"] for r in large.select("mask").distinct().collect()]  # bit patterns, not data
        fit = keyed.join(large, ["mask", "head"], "left_anti") if masks else keyed
        done = fit if done is None else done.unionByName(fit)
        if not masks:
            break
        finer = F.create_map(
            *[x for m in masks for x in (F.lit(m), F.array(*[F.lit(_signed(f)) for f in _finer(m % (1 << 64), distance)]))]
        )
        split = keyed.join(large, ["mask", "head"], "left_semi")
        keyed = stored(_keyed(split.withColumnRenamed("mask", "old"), finer[F.col("old")]).distinct(), "simhash-split")
    return done.groupBy("mask", "head").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1)


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a`` and ``b``; labels point to the lowest place of a set."""
    while len(a):
        a, b = label[a], label[b]
        open_ = a != b
        a, b = np.maximum(a, b)[open_], np.minimum(a, b)[open_]
        np.minimum.at(label, a, b)
        while (label[label] != label).any():
            label[:] = label[label]


def close_sets(values: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints, and for each the lowest place that chains of close ones of its group reach.

    Returns the values in index order and the places.
    """
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    order = np.lexsort((rank, group))
    values, group = values[order], group[order]
    # starts[l] holds the first place of every node of level l; level 0 has one node per group.
    fresh = np.concatenate(([True], group[1:] != group[:-1]))
    starts = [np.flatnonzero(fresh)]
    for mask in _LEVELS:
        starts.append(np.flatnonzero(fresh | np.concatenate(([True], (values[1:] ^ values[:-1]) & mask != 0))))
    label = np.arange(len(values))

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> None:
        """Compare the children of the node pairs (a, b), and go on below those that are close."""
        below = starts[level + 1]
        ends = np.append(starts[level], len(values))
        first = np.searchsorted(below, ends)
        count = np.diff(first)
        left = np.repeat(np.arange(len(a)), count[a])
        left_node = first[a][left] + _within(count[a])
        width = count[b][left]
        total = np.cumsum(width)
        at = 0
        while at < len(left):
            stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _STEP, "right")))
            x = np.repeat(left_node[at:stop], width[at:stop])
            y = np.repeat(first[b][left[at:stop]], width[at:stop]) + _within(width[at:stop])
            differ = np.bitwise_count((values[below[x]] ^ values[below[y]]) & _LEVELS[level])
            near = (x <= y) & (differ <= distance)
            x, y = x[near], y[near]
            if level + 1 == len(_LEVELS):
                _unite(label, below[x], below[y])
            elif len(x):
                descend(level + 1, x, y)
            at = stop

    roots = np.arange(len(starts[0]))
    descend(0, roots, roots)
    return values, label


def _within(counts: np.ndarray) -> np.ndarray:
    """0 to count - 1 for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def close_links(prints: DataFrame, distance: int = 3, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints of at most ``distance`` differing bits.

    Chains of links join the same fingerprints as all close pairs would, but a
    group of n gives fewer than n links.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy())
            ends, at = np.cumsum(sizes), 0
            while at < len(sizes):  # groups of about _STEP fingerprints together
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _STEP, "right")))
                flat = lists[at:stop].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                values, label = close_sets(flat, np.repeat(np.arange(stop - at), sizes[at:stop]), distance)
                linked = np.flatnonzero(label != np.arange(len(label)))
                pair = [pa.array(values[i].view(np.int64)) for i in (linked, label[linked])]
                yield pa.RecordBatch.from_arrays(pair, ["a", "b"])
                at = stop

    return _groups(prints, distance, limit).select("prints").mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    distance: int = 3,
    limit: int = GROUP_LIMIT,
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key that chains of fingerprints of at most
    ``distance`` differing bits lead to, the document's own included. Equal
    texts share a fingerprint and so a component, as do all texts without words.
    Repeated rows stay, other columns are ignored and an empty table gives an
    empty one.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "simhash-prints")
    distinct = stored(prints.groupBy("print").agg(F.min(key).alias("first")), "simhash-distinct")
    joined = connected_components(close_links(distinct.select("print"), distance, limit), "simhash-components")
    of_print = distinct.join(joined.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    of_print = stored(of_print, "simhash-classes")
    lowest = of_print.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(of_print.join(lowest, "component").select("print", "component_id"), "print").select(
        key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
