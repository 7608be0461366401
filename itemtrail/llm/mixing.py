"""Mixing of overlapping sources to target weights by min-cost flow.

Documents are added up by the set of sources they belong to. A flow network
then routes their words to the sources' targets: each further repetition of the
same documents costs more, so text is repeated only where fresh text runs out.
At last documents are drawn by seeded hash until each set has given what
the flow asks of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemtrail.llm.storage import stored

MAX_COPIES = 3
#: Hash ranges by which documents are added up before one range is looked at row by row.
RANGES = 4096
#: Documents of each size class (powers of two) and set among which those that close a gap are sought.
FILLERS = 8


def capped_targets(sizes: dict[str | None, int], weights: list[float], max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Words wanted of each source, together as many as there are.

    Sources in code point order, null last, take ``weights`` in turn. No target
    exceeds ``max_copies`` times its source; what is cut off is shared by weight among the rest.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while free := [n for n in names if n not in target]:
        whole = sum(weight[n] for n in free)
        share = {n: left * weight[n] / whole for n in free}
        over = [n for n in free if share[n] > max_copies * sizes[n]]
        if not over:
            return {n: target.get(n, share.get(n, 0.0)) for n in names}
        for n in over:
            target[n] = float(max_copies * sizes[n])
            left -= target[n]
    return {n: target[n] for n in names}


def route(sizes: list[float], members: list[set], targets: dict, max_copies: int = MAX_COPIES) -> list[float]:
    """Words to take of each set of documents so that targets are met at the least cost of repetition.

    ``sizes`` and ``members`` give the words and sources of each set. The k-th
    copy of a set costs k - 1 a word. Successive shortest paths with few nodes:
    one per set and source.
    """
    sources = list(targets)
    sink = 1 + len(sizes) + len(sources)
    edges: list[list] = []  # from, to, room, cost; the reverse edge follows each

    def edge(a: int, b: int, room: float, cost: int) -> None:
        edges.extend(([a, b, room, cost], [b, a, 0.0, -cost]))

    for i, size in enumerate(sizes):
        for copy in range(max_copies):
            edge(0, 1 + i, size, copy)
        for j, source in enumerate(sources):
            if source in members[i]:
                edge(1 + i, 1 + len(sizes) + j, float("inf"), 0)
    for j, source in enumerate(sources):
        edge(1 + len(sizes) + j, sink, targets[source], 0)
    least = 1e-6 * max(1.0, sum(sizes)) / (1 + len(edges))
    while True:
        cost, via = {0: 0}, {}
        changed = True
        while changed:
            changed = False
            for n, (a, b, room, price) in enumerate(edges):
                if room > least and a in cost and cost[a] + price < cost.get(b, float("inf")):
                    cost[b], via[b], changed = cost[a] + price, n, True
        if sink not in cost:
            break
        path, node = [], sink
        while node:
            path.append(via[node])
            node = edges[via[node]][0]
        amount = min(edges[n][2] for n in path)
        for n in path:
            edges[n][2] -= amount
            edges[n ^ 1][2] += amount
    taken = [0.0] * len(sizes)
    for n in range(0, len(edges), 2):
        if edges[n][0] == 0:
            taken[edges[n][1] - 1] += edges[n ^ 1][2]
    return taken


def _fillers(free: DataFrame) -> DataFrame:
    """``(row, fills)``: documents that close the ``gap`` which whole documents leave in each set ``n``.

    Larger ones go first, each if it still fits. One that is too large ends the row if that comes nearer to the gap.
    """
    size_class = F.floor(F.log2("size"))
    first = Window.partitionBy("n", "class").orderBy("draw", "key", "row")
    some = (
        free.filter((F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))
        .select("n", "gap", "size", "draw", "key", "row", size_class.alias("class"))
        .withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= FILLERS)
    )
    by_size = some.groupBy("n").agg(
        F.first("gap").alias("gap"),
        F.reverse(F.array_sort(F.collect_list(F.struct("size", "draw", "row")))).alias("sizes"),
    )
    none = F.array().cast("array<bigint>")
    start = F.struct(
        F.col("gap").alias("left"), none.alias("rows"), F.col("gap").alias("over"), none.alias("ended")
    )

    def step(done: Column, doc: Column) -> Column:
        rows, over = F.array_append(done["rows"], doc["row"]), doc["size"] - done["left"]
        fits = F.struct((-over).alias("left"), rows.alias("rows"), done["over"].alias("over"), done["ended"].alias("ended"))
        ends = F.struct(done["left"].alias("left"), done["rows"].alias("rows"), over.alias("over"), rows.alias("ended"))
        return F.when(over <= 0, fits).when(over < done["over"], ends).otherwise(done)

    tried = by_size.select(F.aggregate("sizes", start, step).alias("fit"))
    rows = F.when(F.col("fit.over") < F.col("fit.left"), F.col("fit.ended")).otherwise(F.col("fit.rows"))
    return tried.select(F.explode(rows).alias("row"), F.lit(True).alias("fills"))


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    key: str = "doc_id",
    weights: tuple[float, ...] = (1, 2, 3),
    max_copies: int = MAX_COPIES,
    seed: int = 7,
) -> DataFrame:
    """One row per document: ``key``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``sources`` is the array of sources a document belongs to (null is a source
    too, and that of documents whose array is null or empty), ``size`` its whole-number size. ``source_size`` and ``target`` are those
    of the first source named. ``copies`` says how often the mix takes the document, from 0 to
    ``max_copies``. The same rows and seed give the same mix. Documents of
    size 0 get the copies that all of their set get. Repeated rows are drawn one by one. The tables of
    sources and of their combinations must fit the driver; documents stay on the executors.
    """
    named = F.when(F.size(sources) > 0, sources).otherwise(F.array(F.lit(None).cast("string")))
    sized = stored(
        docs.select(
            F.col(key).alias("key"), named.alias("named"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        ).withColumns({
            "set": F.array_sort(F.array_distinct("named")),
            "draw": F.xxhash64(F.lit(seed), "key", "size"),
            "row": F.monotonically_increasing_id(),  # tells repeated rows apart
        }),
        "mixing-sizes",
    )
    sets = [(r["set"], r["words"]) for r in sized.groupBy("set").agg(F.sum("size").alias("words")).collect()]
    sets.sort(key=lambda s: [(x is None, x or "") for x in s[0]])
    whole: dict[str | None, int] = {}
    for names, words in sets:
        for name in names:
            whole[name] = whole.get(name, 0) + words
    total = sum(words for _, words in sets)
    targets = capped_targets(whole, list(weights), max_copies)
    if whole and sum(whole.values()) > total:  # documents of several sources count once
        targets = {n: t * total / sum(whole.values()) for n, t in targets.items()}
    taken = route([float(w) for _, w in sets], [set(names) for names, _ in sets], targets, max_copies)
    spark = docs.sparkSession
    plan = []
    for i, ((names, words), amount) in enumerate(zip(sets, taken)):
        full = min(max_copies, int(amount / words + 1e-9)) if words else 1
        plan.append((i, names, full, float(max(0.0, amount - full * words)) if full < max_copies else 0.0))
    planned = F.broadcast(spark.createDataFrame(plan, "n int, _set array<string>, full int, rest double"))
    placed = sized.join(planned, F.col("set").eqNullSafe(F.col("_set"))).drop("_set").withColumn(
        "range", F.pmod(F.shiftright("draw", 40), F.lit(RANGES)).cast("int")
    )
    # Ranges that fit whole are taken; the one that does not is gone through row by row.
    upto = Window.partitionBy("n").orderBy("range")
    ranges = placed.groupBy("n", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest")).withColumn(
        "through", F.sum("words").over(upto)
    )
    cuts = ranges.filter("through > rest").groupBy("n").agg(
        F.min("range").alias("cut"), F.min(F.struct("range", F.col("through") - F.col("words")))["col2"].alias("before")
    )
    ranged = placed.join(F.broadcast(cuts), "n", "left")
    inside = F.coalesce((F.col("range") == F.col("cut")) & (F.col("before") < F.col("rest")), F.lit(False))
    running = Window.partitionBy("n").orderBy("draw", "key", "row").rowsBetween(Window.unboundedPreceding, 0)
    columns = ["key", "named", "size", "draw", "row", "n", "full", "rest"]
    whole_range = F.coalesce(F.col("range") < F.col("cut"), F.lit(True))
    drawn = ranged.filter(~inside).select(*columns, whole_range.alias("extra")).unionByName(
        ranged.filter(inside).select(*columns, (F.col("before") + F.sum("size").over(running) <= F.col("rest")).alias("extra"))
    )
    drawn = stored(drawn.withColumn("extra", F.col("extra") & (F.col("rest") > 0)), "mixing-drawn")
    gaps = drawn.groupBy("n").agg((F.first("rest") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("gap"))
    fill = _fillers(drawn.filter(~F.col("extra")).join(F.broadcast(gaps), "n"))
    limits = spark.createDataFrame(
        [(n, int(whole[n]), float(targets[n])) for n in whole], "_source string, source_size long, target double"
    )
    return (
        drawn.join(F.broadcast(fill), "row", "left")
        .withColumn("copies", F.col("full") + (F.col("extra") | F.col("fills").isNotNull()).cast("int"))
        .join(F.broadcast(limits), F.col("named")[0].eqNullSafe(F.col("_source")), "left")
        .select(F.col("key").alias(key), "size", "source_size", "target", "copies")
    )
