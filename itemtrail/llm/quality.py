"""Quality rules for documents, judged together with the host they come from.

Each document is measured and held against fixed rules. Rule failures are then
added up by host, each host's failure rate is shrunk towards the rate of all
hosts by an empirical beta prior, and hosts whose shrunken rate is too high lose
all their documents. A host with few documents is judged mostly by the prior,
so one bad page does not condemn it. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemtrail.llm.storage import stored

WINDOW = 5
MIN_WORDS = 10
#: Percent of a document's words that may lie in repeated windows.
MAX_REPEATED = 20
#: Symbols per hundred words that a document may hold.
MAX_SYMBOLS = 10
#: Shrunken failure rate from which a host is rejected.
MAX_HOST_FAILURES = 0.5
_SPACE = r"[ \t-\r]+"


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _next_pairs(values: Column, combine) -> Column:
    """``combine`` of each element and its successor, which is null for the last."""
    return F.zip_with(values, F.slice(values, F.lit(2), F.greatest(F.size(values), F.lit(1))), combine)


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in runs of ``width`` words that occur more than once in the array.

    Runs are compared by 64-bit hash.
    """

    def covered(places: Column) -> Column:
        steps = _next_pairs(places, lambda a, b: F.least(F.lit(width), F.coalesce(b - a, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(runs: Column) -> Column:
        """Start places of runs that equal a neighbour in hash order."""
        equal = _next_pairs(runs, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))

    def count(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(_let(F.sort_array(runs), repeats), covered)
        )

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (width - 1))
        return F.when(F.size(w) <= width, 0).otherwise(
            _let(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, F.lit(width)))), count)
        )

    return _let(words, hashed)


def words_of(text: Column) -> Column:
    """The words of a text between ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))


def text_measures(text: Column) -> list[Column]:
    """Word, symbol and repetition counts of a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = words_of(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return [
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, _SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).cast("long").alias("n_repeat_words"),
    ]


def host_rates(judged: DataFrame) -> DataFrame:
    """Documents, failures and shrunken failure rate by ``host`` (null is a host too).

    ``judged`` has the columns ``host`` and ``failed``. The prior's mean and
    weight come from the mean and spread of the hosts' own rates.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("host_failures")
    )
    total = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("host_docs").alias("docs"),
        F.sum("host_failures").alias("failures"),
        F.sum(F.col("host_failures") * F.col("host_failures") / F.col("host_docs")).alias("squares"),
    ).first()
    n, docs = total["hosts"], total["docs"] or 0
    mean = (total["failures"] or 0) / docs if docs else 0.0
    # Weighted spread of the rates, less what sampling alone would give.
    spread = (total["squares"] - docs * mean * mean - (n - 1) * mean * (1 - mean)) / docs if n > 1 else 0.0
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e4) if spread > 0 else 1e4
    return hosts.withColumn(
        "host_rate", (F.col("host_failures") + F.lit(mean * weight)) / (F.col("host_docs") + F.lit(weight))
    )


def judge_documents(
    docs: DataFrame,
    host: Column,
    key: str = "doc_id",
    text: str = "text",
    max_host_failures: float = MAX_HOST_FAILURES,
) -> DataFrame:
    """One row per document: its key, measures, ``base_failed``, host figures and ``kept``.

    A document fails the base rules with too few words or too many repeated
    ones, so null and empty texts fail. Symbol-heavy texts count against their
    host as well, but are not rejected by themselves. ``kept`` needs a document
    that passes the base rules from a host whose shrunken rate of failures is
    below ``max_host_failures``. Documents without a host are judged as one
    host. For pages, pass ``F.parse_url("url", F.lit("HOST"))``. Repeated rows
    are judged one by one; other columns of ``docs`` are ignored.
    """
    measured = docs.select(F.col(key), host.alias("host"), *text_measures(F.col(text)))
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    )
    judged = stored(
        measured.withColumn("base_failed", base).withColumn(
            "failed", base | (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
        ),
        "quality-measures",
    )
    hosts = host_rates(judged).withColumnRenamed("host", "_host")
    return (
        judged.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") < max_host_failures))
        .drop("_host", "failed")
    )
