"""Exact search for the rows of highest inner product through a bit-sliced index.

Rows are dealt to blocks. A block keeps, for every component and every binary
digit, one bitmap over its rows. To score a query the bitmaps of equal weight
are added with bitwise adders, which gives the scores of all rows at once,
again as one bitmap per digit. The best rows are then chosen from the highest digit down,
and rows that tie to the last digit are taken in order of their id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries of one task.
BLOCK_ROWS = 8192
CHUNK_QUERIES = 4096


class BitSlices:
    """Bitmaps of a block of whole-number vectors (rows by components)."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = values.min(axis=0)
        above = values - self.low
        self.digits = int(above.max(initial=0)).bit_length()
        pad = -len(ids) % 64
        self.rows = np.packbits(np.arange(len(ids) + pad) < len(ids), bitorder="little").view(np.uint64)
        bits = (above.T[:, None, :] >> np.arange(self.digits)[None, :, None]) & 1
        bits = np.pad(bits.astype(np.uint8), ((0, 0), (0, 0), (0, pad)))
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the rows' scores, lowest digit first, and what to add to each score."""
        # A negative weight counts the distance from the top instead, so that all terms are positive.
        down = query < 0
        top = (1 << self.digits) - 1
        added = sum(int(q) * (int(low) + (top if q < 0 else 0)) for q, low in zip(query, self.low))
        slices = np.where(down[:, None, None], ~self.slices, self.slices)
        weight = np.abs(query)
        size = int(weight.max(initial=0)).bit_length()
        out, carried = [], np.zeros((0, len(self.rows)), np.uint64)
        place = 0
        while place < size + self.digits - 1 or len(carried):
            parts = [
                slices[(weight >> b) & 1 == 1, place - b] for b in range(size) if 0 <= place - b < self.digits
            ]
            column, carries = np.concatenate([carried, *parts]), []
            while len(column) > 1:
                third = len(column) // 3
                if third:
                    a, b, c = column[:third], column[third : 2 * third], column[2 * third : 3 * third]
                    half = a ^ b
                    carries.append((a & b) | (half & c))
                    column = np.concatenate([half ^ c, column[3 * third :]])
                else:
                    carries.append(column[:1] & column[1:])
                    column = column[:1] ^ column[1:]
            out.append(column[0] if len(column) else np.zeros_like(self.rows))
            carried = np.concatenate(carries) if carries else carried[:0]
            place += 1
        return out, added

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Ids and scores of the ``k`` best rows but those of ``query_id``; ties go to smaller ids."""
        digits, added = self.scores(query)
        sure, open_ = np.zeros_like(self.rows), self.rows.copy()
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            open_[own // 64] &= ~np.uint64(1 << (own % 64))
        for bitmap in reversed(digits):
            high = open_ & bitmap
            n = int(np.bitwise_count(sure).sum() + np.bitwise_count(high).sum())
            if n > k:
                open_ = high
            else:
                sure |= high
                open_ &= ~bitmap
                if n == k:
                    break
        rows, ties = (np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little")) for m in (sure, open_))
        rows = np.concatenate([rows, ties[: k - len(rows)]])
        return [
            (int(self.ids[r]), added + sum(int(m[r // 64] >> np.uint64(r % 64) & np.uint64(1)) << j for j, m in enumerate(digits)))
            for r in rows
        ]


def quantised(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and whole-number ``vector`` of all rows whose vector holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return rows.filter(F.col(key).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(scale * x.cast("double"))).alias("vector"),
    )


def nearest_by_product(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` rows of highest integer inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are multiplied by ``scale`` and rounded down. A query's own id is
    not among its results, ties go to the smaller id, and a query gets fewer
    rows if there are fewer. Vectors that are null or hold null or non-finite
    components take no part, and vectors are compared with those of their own
    length only. Queries that repeat an id are one query; of different vectors
    the smallest in array order is asked. Rows that repeat an id are rows of their own. Other columns are ignored.
    """
    wanted = quantised(queries, key, vector, scale).groupBy("id").agg(F.min("vector").alias("vector"))
    data = quantised(rows, key, vector, scale)
    blocks, chunks = (max(1, math.ceil(df.count() / n)) for df, n in ((data, block_rows), (wanted, CHUNK_QUERIES)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Rows with a part of their own, once for each part of the other side."""
        return df.select(
            "id", "vector", F.size("vector").alias("dims"),
            F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        )

    def vectors(part: pa.Table) -> np.ndarray:
        return part["vector"].combine_chunks().flatten().to_numpy().reshape(len(part), part["dims"][0].as_py())

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            index = BitSlices(block["id"].to_numpy(), vectors(block))
            for query_id, query in zip(asked["id"].to_pylist(), vectors(asked)):
                found += [(query_id, row, score) for row, score in index.best(query_id, query, k)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["dims", "block", "chunk"]
    near = (
        dealt(data, "block", blocks, "chunk", chunks)
        .groupBy(*keys)
        .cogroup(dealt(wanted, "chunk", chunks, "block", blocks).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
