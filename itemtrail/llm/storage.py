"""Tables between two steps of a job, and the batches in which tasks see them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from itemtrail.session import output_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then read the finished table instead of repeating the work, also
    after an executor is lost.
    """
    path = output_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, **added: str) -> StructType:
    """The schema of ``df`` with further columns, given as names and types."""
    schema = StructType(list(df.schema.fields))
    for name, kind in added.items():
        schema.add(name, DataType.fromDDL(kind))
    return schema


def text_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices whose texts hold about ``size`` bytes; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop
