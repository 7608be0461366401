"""Language identification by cross-parsing entropy.

A suffix automaton of sample text is built for every language. A text is then
parsed against each of them: a phrase is the longest piece that also occurs in
the sample, and the next phrase starts where it ends. Text in the sample's
language needs few phrases. A phrase costs about the logarithm of the sample's
length in bits, so the language with the fewest bits wins, and the gap to the
others says how sure that is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemtrail.llm.storage import text_slices, with_columns

#: Characters of sample text per language, from this many documents. They bound the automata's size.
SAMPLE_CHARS = 24_000
SAMPLE_DOCS = 80
UNKNOWN = "und"
#: Phrases end at multiples of this many bytes, so that pieces of long texts are parsed side by side.
_PIECE = 1024
_TOGETHER = 4 << 20


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions by state of the automaton that accepts all pieces of ``codes``; state 0 starts."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] > length[p] + 1:
                copy = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
            else:
                link[new] = q
        last = new
    return follow


class CrossParser:
    """Phrase counts of texts against one sample per language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        coded = [_letters(pa.array([samples[name].lower()]))[0] for name in self.languages]
        seen = np.unique(np.concatenate([np.zeros(1, np.uint8), *coded]))
        # Byte to column; bytes outside all samples share the last one.
        self.width = len(seen) + 1
        self.column = np.full(256, len(seen), np.uint8)
        self.column[seen] = np.arange(len(seen))
        self.tables = [self._table(self.column[c].tolist(), self.width) for c in coded]
        self.bits = np.array([math.log2(max(len(c), 2)) for c in coded])

    @staticmethod
    def _table(codes: list[int], width: int) -> np.ndarray:
        """Next place in the table times two, plus one where a new phrase starts."""
        follow = suffix_automaton(codes)
        lost = len(follow)  # after a byte that the sample lacks
        restart = np.full(width, lost * width * 2 + 1, np.int32)
        for c, state in follow[0].items():
            restart[c] = state * width * 2 + 1
        table = np.tile(restart, (lost + 1, 1))
        for state, to in enumerate(follow):
            table[state, list(to)] = [s * width * 2 for s in to.values()]
        return table.ravel()

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases of each lower-cased text (rows) by language (columns)."""
        data, starts = _letters(texts)
        data, sizes = self.column[data], np.diff(starts)
        pieces = -(-sizes // _PIECE)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        begin = starts[:-1][doc] + _PIECE * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(begin + _PIECE, starts[1:][doc]) - begin
        order = np.argsort(-length, kind="stable")
        begin, doc, length = begin[order], doc[order], length[order]
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        # In a table's last state every byte starts a phrase.
        place = [np.full(len(begin), (len(table) - self.width) * 2, np.int32) for table in self.tables]
        found = [np.zeros(len(begin), np.int32) for _ in self.tables]
        for step, k in enumerate(active):
            at = data[begin[:k] + step]
            for table, now, count in zip(self.tables, place, found):
                moved = table[(now[:k] >> 1) + at]
                count[:k] += moved & 1
                now[:k] = moved
        return np.stack([np.bincount(doc, count, len(sizes)) for count in found], axis=1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and certainty of each text; ``und`` and 0 without a letter."""
        texts = pc.fill_null(texts, "")
        cost = self.phrases(pc.utf8_lower(texts)) * self.bits
        gap = cost - cost.min(axis=1, keepdims=True)
        sure = 1 / np.exp2(-np.minimum(gap, 1000)).sum(axis=1)
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(cost.argmin(axis=1), lettered)]
        return names, np.where(lettered, sure, 0.0)


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes with each run of other ASCII characters than letters as one 0, and the texts' bounds."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw and offsets[-1] else np.zeros(0, np.uint8)
    letter = np.zeros(256, bool)
    letter[128:] = letter[97:123] = True
    is_letter = letter[data]
    keep = is_letter | np.concatenate(([True], is_letter[:-1]))[: len(data)]
    bounds = np.concatenate(([0], np.cumsum(keep)))[offsets - offsets[0]]
    return np.where(is_letter, data, 0).astype(np.uint8)[keep], bounds


def sample_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", chars: int = SAMPLE_CHARS, docs: int = SAMPLE_DOCS
) -> dict[str, str]:
    """Sample text of every language: passages at hashed places of at most ``docs`` texts, ``chars`` in all.

    Copies of a text count once. Languages of fewer texts give longer passages of each.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & (F.length(F.btrim(text)) > 0)).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash")
    )
    distinct = rows.select("lang", "hash").distinct()
    sizes = distinct.groupBy("lang").count()
    chance = F.pmod("hash", F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Four times the wanted texts are ranked, however many there are.
    some = distinct.withColumn("chance", chance).join(F.broadcast(sizes), "lang").filter(
        F.col("chance") * F.col("count") < 4 * docs
    )
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "hash"))
    chosen = some.withColumn("nth", nth).filter(F.col("nth") <= docs)
    size = F.floor(F.lit(chars) / F.least("count", F.lit(docs))).cast("int")
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - size, F.lit(0)) + 1)
    pieces = (
        rows.join(F.broadcast(chosen), ["lang", "hash"])  # docs rows per language
        .select("lang", "nth", F.substring("text", (place + 1).cast("int"), size).alias("piece"))
        .groupBy("lang", "nth").agg(F.min("piece").alias("piece"))
    )
    samples: dict[str, str] = {}
    for row in pieces.orderBy("lang", "nth").collect():
        samples[row["lang"]] = samples.get(row["lang"], "") + " " + row["piece"]
    return samples


def identify_language(
    docs: DataFrame, samples: dict[str, str], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``lang_score`` (columns of those names are replaced).

    ``lang_pred`` is a language of ``samples``, or ``und`` for null texts, texts without a letter, and
    all texts if there are no samples. Ties go to the first name in order.
    """
    docs = docs.drop("lang_pred", "lang_score")
    parser = CrossParser(samples) if samples else None
    schema = with_columns(docs, lang_pred="string", lang_score="double")
    column = docs.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in text_slices(batch, column, _TOGETHER):
                texts = some.column(column)
                if parser:
                    names, sure = parser.predict(texts)
                else:
                    names, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                    [*batch.schema.names, "lang_pred", "lang_score"],
                )

    return docs.mapInArrow(scan, schema)
