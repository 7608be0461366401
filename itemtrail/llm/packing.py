"""Packing of tokenised documents into fixed windows by concatenating and cutting.

Documents are tokenised once and written with their place in their partition.
Prefix sums over the partitions' token totals then give every document its
place in one long stream, and the stream is cut into windows. A document that
crosses a window's end becomes several pieces, each with the numbers needed to
put it together again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemtrail.llm.storage import stored, text_slices
from itemtrail.llm.word_ids import WordIds

#: Bytes of text that are encoded together, and documents that are cut together.
_TEXT_BYTES = 12 << 20
_TOGETHER = 256


def tokenized(docs: DataFrame, key: str, text: str, tokenizer_path: str, end: int) -> DataFrame:
    """Per document: ``key``, partition ``part``, tokens ``before`` it there, and its ``ids``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # one tokenizer file

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, part, before = WordIds(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in text_slices(batch, 1, _TEXT_BYTES):
                ids, bounds = words.encode(some.column(1), end)
                width = ids.itemsize
                held = pa.BinaryArray.from_buffers(
                    pa.large_binary(), len(some), [None, pa.py_buffer(bounds * width), pa.py_buffer(ids)]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(len(some), part, np.int32)), pa.array(before + bounds[:-1]),
                     pa.array(np.diff(bounds)), pa.array(np.full(len(some), width, np.int32)), held],
                    ["key", "part", "before", "tokens", "width", "ids"],
                )
                before += len(ids)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        scan, f"key {kind}, part int, before long, tokens long, width int, ids binary"
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    window: int = 4096,
    end: int = 2,
) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    Columns: ``key``, ``start`` and ``length`` of the piece in its document,
    ``doc_tokens`` with the closing id ``end``, ``sequence_id``, ``offset`` in the sequence, and
    ``ids``, the piece's token ids as little-endian 32-bit integers. All sequences but
    the last are full. Null and empty texts hold only the closing id. Repeated
    rows are packed one by one, other columns are ignored, and an empty table
    gives no pieces.
    """
    coded = stored(tokenized(docs, key, text, tokenizer_path, end), "packing-tokens", "zstd")
    totals = coded.groupBy("part").agg(F.sum("tokens").alias("total"))  # one row per partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = coded.join(F.broadcast(starts), "part").select(
        "key", (F.col("base") + F.col("before")).alias("place"), "tokens", "width", "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                some = batch.slice(at, _TOGETHER)
                place, tokens = (some.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
                first = place // window
                pieces = (place + tokens - 1) // window - first + 1
                doc = np.repeat(np.arange(len(place)), pieces)
                sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = np.maximum(place[doc], sequence * window)
                stop = np.minimum((place + tokens)[doc], (sequence + 1) * window)
                start, length = begin - place[doc], stop - begin
                ids = [np.frombuffer(x.as_buffer(), f"<u{w.as_py()}") for x, w in zip(some.column(4), some.column(3))]
                cuts = [ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(doc)), *map(pa.array, (start, length, tokens[doc], sequence, begin - sequence * window)),
                     pa.array(cuts, pa.binary())],
                    ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return placed.mapInArrow(
        cut, f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    ).withColumnRenamed("key", key)
