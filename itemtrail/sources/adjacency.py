"""A stored next-item graph: one row per source item with a successor map.

The map is a text literal such as ``{'20': 2, "30": 1}``: string keys in single
or double quotes mapped to non-negative integers. It is parsed by a regular
expression and never evaluated as code. Within one literal a repeated key keeps
its last value; across rows, repeated rows add up. Rows whose map is null or
does not parse are quarantined.

``write_adjacency`` writes a CSV with header ``iid,counter`` where the counter
is compact JSON text with keys in ascending order, which reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Captures the quoted key (group 1) and the count (group 2) of each entry.
_ENTRY_CAPTURE = r"""('[^']*'|"(?:[^"\\]|\\.)*+")\s*:\s*([0-9]+)"""
# Stands in for one entry while the skeleton of a literal is checked.
_MARK = "\u0001"


def _unquoted(key):
    """The id inside the quotes; in double quotes, JSON escapes are decoded."""
    decoded = F.call_function(
        "try_variant_get", F.call_function("try_parse_json", key), F.lit("$"), F.lit("string")
    )
    return F.when(key.startswith('"') & key.contains("\\"), decoded).otherwise(
        F.substring(key, F.lit(2), F.length(key) - 2)
    )


def _well_formed(counter, n_entries):
    """Whether a literal is braces around comma-separated entries (trailing comma allowed).

    Every entry is replaced by a marker and white space removed; what is left
    must be ``{}`` or ``{m,m,...,m}``. This avoids one regular expression
    over the whole literal, whose repetition would recurse once per entry.
    """
    skeleton = F.regexp_replace(F.regexp_replace(counter, _ENTRY_CAPTURE, _MARK), r"\s+", "")
    inner = F.regexp_replace(F.regexp_replace(skeleton, r"^\{|\}$", ""), ",$", "")
    parts = F.split(inner, ",", -1)
    shaped = skeleton.startswith("{") & skeleton.endswith("}") & (F.length(skeleton) >= 2)
    empty = (inner == "") & (n_entries == 0) & ~skeleton.endswith(",}")
    listed = (
        (F.size(parts) == n_entries)
        & F.forall(parts, lambda x: x == F.lit(_MARK))
        & (n_entries > 0)
    )
    return F.coalesce(shaped & (empty | listed), F.lit(False))


def parse_adjacency(rows: DataFrame, iid_col: str = "iid", counter_col: str = "counter"):
    """Return ``(parsed, quarantine)``.

    ``parsed`` holds ``(iid, entries)`` for every row whose map parses, where
    ``entries`` is an array of ``struct(dst, weight)`` after last-key-wins
    de-duplication (an empty map gives an empty array). ``quarantine`` holds
    ``(iid, counter, reason)``.
    """
    counter = F.col(counter_col)
    staged = rows.select(
        F.col(iid_col).alias("iid"),
        counter.alias("counter"),
        F.regexp_extract_all(counter, F.lit(_ENTRY_CAPTURE), 1).alias("_keys"),
        F.regexp_extract_all(counter, F.lit(_ENTRY_CAPTURE), 2).alias("_counts"),
    )
    staged = staged.withColumn("well_formed", _well_formed(F.col("counter"), F.size("_keys")))
    # Lambdas below touch only their own variables: an outer column used inside
    # a lambda could be inlined by the optimizer and recomputed per element.
    entries = F.transform(
        F.arrays_zip(F.col("_keys"), F.col("_counts")),
        lambda x, i: F.struct(
            _unquoted(x["_keys"]).alias("dst"),
            i.alias("pos"),
            x["_counts"].try_cast("bigint").alias("weight"),
        ),
    )
    staged = staged.withColumn("_entries", entries)
    ok = F.col("well_formed") & F.forall("_entries", lambda e: e["weight"].isNotNull())
    # Sort by (dst, pos); an entry survives when the next one has another dst,
    # so the last value of a repeated key wins.
    ordered = (
        staged.where(ok)
        .select("iid", F.array_sort("_entries").alias("_sorted"))
        .withColumn("_next", F.slice("_sorted", 2, F.greatest(F.size("_sorted") - 1, F.lit(0))))
    )
    survivors = F.filter(
        F.arrays_zip(F.col("_sorted"), F.col("_next")),
        lambda p: p["_next"].isNull() | (p["_next"]["dst"] != p["_sorted"]["dst"]),
    )
    good = ordered.select(
        "iid",
        F.transform(
            survivors,
            lambda p: F.struct(
                p["_sorted"]["dst"].alias("dst"), p["_sorted"]["weight"].alias("weight")
            ),
        ).alias("entries"),
    )
    bad = staged.where(~ok).select(
        "iid",
        "counter",
        F.when(F.col("counter").isNull(), F.lit("null map"))
        .when(~F.col("well_formed"), F.lit("map literal does not parse"))
        .otherwise(F.lit("count out of range"))
        .alias("reason"),
    )
    return good, bad


def adjacency_edges(parsed: DataFrame) -> DataFrame:
    """Sum parsed maps into one row per distinct ``(src, dst)`` edge."""
    # explode_outer, unlike explode, does not make the optimizer copy the whole
    # parsing expression into an inferred "non-empty" filter below it.
    exploded = parsed.select(F.col("iid").alias("src"), F.explode_outer("entries").alias("e"))
    return exploded.where(F.col("e").isNotNull()).groupBy("src", F.col("e.dst").alias("dst")).agg(
        F.sum("e.weight").cast("bigint").alias("weight")
    )


def read_adjacency(rows: DataFrame, iid_col: str = "iid", counter_col: str = "counter"):
    """Edges ``(src, dst, weight)`` of a stored graph, and its quarantine."""
    parsed, bad = parse_adjacency(rows, iid_col, counter_col)
    return adjacency_edges(parsed), bad


def adjacency_text(edges: DataFrame) -> DataFrame:
    """``(iid, counter)`` with the counter as compact JSON, keys in text order."""
    return edges.groupBy(F.col("src").alias("iid")).agg(
        F.to_json(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("dst", "weight"))))
        ).alias("counter")
    )


def write_adjacency(edges: DataFrame, path: str) -> DataFrame:
    """Write edges as a CSV with header ``iid,counter``; returns what was written."""
    text = adjacency_text(edges)
    text.write.mode("errorifexists").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    return text


def read_adjacency_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV written by ``write_adjacency`` back as rows of ``(iid, counter)``."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .schema("iid string, counter string")
        .csv(path)
    )
