"""Skew-proof scans in order: previous row and running sums per key, and prefix sums of a whole table.

A window such as ``lag(...).over(Window.partitionBy(uid).orderBy(ts))`` sends
every row of one user to one task; a single very active user then stalls the
whole job. ``in_slots`` finds such keys from a sample and cuts their rows at
fixed places of the order, kept as literals. Windows then run over (key, slot),
and what a slot needs from the slots before it comes from a table with one row
per slot of a cut key. Keys are cut into a few slots per task at most, so this
table is safe to broadcast. As the cuts are literals, every read of the rows
puts them into the same slots, and nothing has to be stored.

Prefix sums over a whole table range-partition it and read the partitions twice:
for the sums within them, and for the totals of those before. Range boundaries
come from sampling anew, so the partitioned rows are written to the shared
checkpoint folder once and both reads use that copy.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemtrail.session import settled

PID = "_pid"
SLOT = "_slot"
#: Rows of one key that a task takes before they are cut, the sampled share of rows, and sampled rows per cut.
ROWS_PER_TASK = 10_000
SAMPLE = 0.01
_PER_CUT = 50


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, sort_cols: list[str], num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(PID, F.spark_partition_id())
    )
    return settled(ranged)


@dataclass
class Slots:
    """``rows`` with a column ``SLOT``; it is 0 except for rows of the ``cut`` keys, a list that is short."""

    rows: DataFrame
    key: str
    cut: list

    def window(self) -> Window:
        return Window.partitionBy(self.key, SLOT)

    def before(self, found: Column, upto: Column) -> DataFrame | None:
        """Per slot of a cut key, ``found`` aggregated by slot and then ``upto`` over ``_found`` of the key's slots in order."""
        if not self.cut:
            return None
        per_slot = self.rows.where(F.col(self.key).isin(self.cut)).groupBy(self.key, SLOT).agg(found.alias("_found"))
        return per_slot.select(self.key, SLOT, upto.alias("_before"))


def in_slots(
    df: DataFrame, key: str, order: list[str], num_partitions: int | None = None,
    rows_per_task: int = ROWS_PER_TASK, sample: float = SAMPLE,
) -> Slots:
    """Cut the keys that hold more rows than an even share of ``num_partitions`` tasks, and more than ``rows_per_task``.

    The rows of such a key are cut in ``order`` at places taken from a sample. Rows must have a non-null ``key``.
    """
    n = _partitions(df, num_partitions)
    seen = Observation()
    most = (
        df.select(key).sample(sample, seed=1).observe(seen, F.count(F.lit(1)).alias("rows"))
        .groupBy(key).count().orderBy(F.desc("count"), key).limit(n).collect()
    )
    total = seen.get["rows"] if most else 0
    pieces = {
        r[key]: min(-(-r["count"] * 2 * n // total), int(r["count"] / sample / rows_per_task) + 1)
        for r in most if r["count"] * n > total and r["count"] > rows_per_task * sample
    }
    if not pieces:
        return Slots(df.withColumn(SLOT, F.lit(0)), key, [])
    rows = sum(r["count"] for r in most if r[key] in pieces) / sample
    share = min(1.0, _PER_CUT * sum(pieces.values()) / rows)
    place = F.struct(*order)
    some = df.where(F.col(key).isin(list(pieces))).sample(share, seed=2).select(key, place.alias("place"))
    sorted_places = some.groupBy(key).agg(F.array_sort(F.collect_list("place")).alias("places")).select(
        key, "places", F.create_map(*[F.lit(x) for item in pieces.items() for x in item])[F.col(key)].alias("pieces")
    )
    step = F.size("places") / F.col("pieces")
    cuts = sorted_places.where("pieces > 1").select(
        key, F.transform(F.sequence(F.lit(1), F.col("pieces") - 1), lambda i: F.get("places", F.floor(i * step).cast("int"))).alias("_cuts")
    ).collect()
    table = df.sparkSession.createDataFrame(cuts, df.select(key, F.array(place).alias("_cuts")).schema)
    slot = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda cut: cut <= place)))
    return Slots(df.join(F.broadcast(table), key, "left").withColumn(SLOT, slot).drop("_cuts"), key, list(pieces))


def previous_rows(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    prefix: str = "prev_",
    num_partitions: int | None = None,
    **cutting: float,
) -> DataFrame:
    """Attach to each row the ``carry`` columns of the row just before it.

    "Before" means the previous row with the same ``key`` in ``order``; the
    first row of a key gets nulls. Rows must have non-null ``key``. The result
    is well defined when rows that tie on ``key`` and ``order`` agree on
    ``carry`` (for example when every carry column is also an order column).
    ``cutting`` goes to ``in_slots``.
    """
    slots = in_slots(df, key, order, num_partitions, **cutting)
    columns = [F.col(c) for c in df.columns]
    carried = F.struct(*carry)
    rows = slots.rows.withColumn("_previous", F.lag(carried).over(slots.window().orderBy(*order)))
    last = slots.before(
        F.max(F.struct(F.struct(*order).alias("place"), carried.alias("carried"))),
        F.lag("_found.carried").over(Window.partitionBy(key).orderBy(SLOT)),
    )
    if last is not None:
        rows = rows.join(F.broadcast(last), [key, SLOT], "left")
        rows = rows.withColumn("_previous", F.coalesce("_previous", "_before"))
    return rows.select(*columns, *[F.col("_previous")[c].alias(prefix + c) for c in carry])


def _cumsum_fn(values: list[str], prefix: str):
    def cumsum(batches):
        running = {v: 0 for v in values}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            cols = list(batch.columns)
            names = list(batch.schema.names)
            for v in values:
                arr = pc.fill_null(batch.column(v).cast(pa.int64()), 0)
                inclusive = pc.add(pc.cumulative_sum(arr), running[v])
                cols.append(pc.subtract(inclusive, arr))
                names.append(prefix + v)
                running[v] = inclusive[n - 1].as_py()
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return cumsum


def prefix_sums(
    df: DataFrame,
    order: list[str],
    values: list[str],
    prefix: str = "before_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Exclusive running sums of integer ``values`` over the whole table in ``order``.

    Each row gets ``before_<v>``: the sum of ``v`` over all rows earlier in the
    order. Ties in ``order`` are broken by the sort within the partition, so
    give a total order when the result must be reproducible.
    """
    ranged = _ranged(df, list(order), num_partitions)
    out_schema = T.StructType(
        list(ranged.schema.fields)
        + [T.StructField(prefix + v, T.LongType(), True) for v in values]
    )
    local = ranged.mapInArrow(_cumsum_fn(values, prefix), out_schema)
    totals = ranged.groupBy(PID).agg(*[F.sum(v).alias(f"_t{i}") for i, v in enumerate(values)])
    earlier = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PID,
        *[
            F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0)).alias(f"_off{i}")
            for i in range(len(values))
        ],
    )
    joined = local.join(F.broadcast(offsets), PID, "left")
    for i, v in enumerate(values):
        joined = joined.withColumn(
            prefix + v, (F.col(prefix + v) + F.coalesce(F.col(f"_off{i}"), F.lit(0))).cast("bigint")
        )
    return joined.drop(PID, *[f"_off{i}" for i in range(len(values))])


def dense_index(df: DataFrame, order: list[str], name: str = "ordinal") -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``order`` without a single-task window."""
    counted = df.withColumn("_one", F.lit(1).cast("bigint"))
    return prefix_sums(counted, order, ["_one"], prefix="_before").withColumnRenamed(
        "_before_one", name
    ).drop("_one")
