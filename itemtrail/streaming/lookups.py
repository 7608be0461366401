"""Answer recommendation lookups as they arrive, against stored neighbour lists.

Requests are typed as they arrive. The ids that were answered before are kept in
the stream's state store, keyed by id, so a request is answered once however
late it or its retry arrives, also after a restart from the checkpoint. Only
readable requests count as answered: one that is sent again after an unreadable
first try gets its answer. Unreadable ones are quarantined with their body, once
for each id. Each micro-batch's answers are written to a folder named after its
batch id, overwriting a half-written earlier attempt.

The state grows with the number of ids. On a cluster, keep it on disk by setting
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemtrail.operators.recommend import recommend
from itemtrail.session import path_exists
from itemtrail.sources.requests import stage_lookup_requests


def stream_lookup_responses(
    spark: SparkSession,
    requests: DataFrame,
    lists: DataFrame,
    out: str,
    checkpoint_path: str,
    wait: bool = True,
):
    """Answer a streaming ``(request_id, body)`` DataFrame.

    Writes ``responses/batch=<id>`` and ``quarantine/batch=<id>`` under
    ``out``. With ``wait`` runs until the available input is consumed and
    returns the answers written so far.
    """
    staged = stage_lookup_requests(requests).withColumn("readable", F.col("reason").isNull())
    first = staged.dropDuplicates(["request_id", "readable"])

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where("readable").select("request_id", "item", "k")
        recommend(valid, lists).write.mode("overwrite").parquet(
            os.path.join(out, "responses", f"batch={batch_id}")
        )
        batch.where("not readable").select("request_id", "body", "reason").write.mode(
            "overwrite"
        ).parquet(os.path.join(out, "quarantine", f"batch={batch_id}"))

    query = (
        first.writeStream.foreachBatch(answer_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    if not wait:
        return query
    query.awaitTermination()
    return read_responses(spark, out)


def read_responses(spark: SparkSession, out: str) -> DataFrame:
    """All answers written so far: ``(request_id, item, k, items)``."""
    where = os.path.join(out, "responses")
    if not path_exists(spark, where):
        return spark.createDataFrame([], "request_id bigint, item string, k int, items array<string>")
    return spark.read.parquet(where).select("request_id", "item", "k", "items")
