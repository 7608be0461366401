"""Keep next-item edge counts current while ratings arrive as a stream.

Ratings may arrive long after they happened; a late rating that falls between
two earlier ratings of a user replaces their transition by two. Each
micro-batch is merged into a stored edge table (see
``itemtrail.plans.edge_table``) that, after every batch, equals a full recount
of all rows seen so far, so the result does not depend on how the stream is
cut into batches. Nothing is dropped as late: there is no watermark.

Restarts are safe twice over: the stream's checkpoint replays an unfinished
batch with the same id and the same rows, and the table skips a batch id it
has already committed, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from itemtrail.config import MAX_GAP_SECONDS
from itemtrail.plans.edge_table import EdgeTable


def stream_edge_counts(
    spark: SparkSession,
    ratings: DataFrame,
    table_path: str,
    checkpoint_path: str,
    max_gap: int = MAX_GAP_SECONDS,
    wait: bool = True,
):
    """Merge a streaming ratings DataFrame ``(uid, iid, ts, ...)`` into the table at ``table_path``.

    Runs until the available input is consumed when ``wait`` is true and
    returns the ``EdgeTable``; otherwise returns the running query.
    """
    table = EdgeTable(spark, table_path, max_gap)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select("uid", "iid", "ts"), f"stream-{batch_id}")

    query = (
        ratings.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    if not wait:
        return query
    query.awaitTermination()
    return table
