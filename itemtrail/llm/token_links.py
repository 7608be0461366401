"""Alignment of two tokenizers: which of their tokens cover the same bytes, over a whole corpus.

A byte-level and a piece tokenizer cut each text differently. Bytes at which a
token of both ends split the text into groups, and tokens of one group are
linked. For each linked pair of ids, every chunk of documents keeps a compressed
bitmap of those that hold it, and bit planes of how often. Documents of
different chunks are different, so merging the bitmaps of a pair adds up their
counts. The corpus-wide counts then travel back along the bitmaps, chunk by
chunk, and give each document its scores.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemtrail.llm.storage import stored, text_slices
from itemtrail.llm.token_counts import BLANKS, WORD_CUTS, byte_letters

#: Bytes of text and documents in a chunk, segments aligned, counted and joined to one string at once.
#: Larger slices are slower, as their arrays come fresh from the system each time.
_CHUNK_BYTES = 8 << 20
_CHUNK_DOCS = 1 << 15
_ALIGNED = 30_000
_SLICE = 1 << 17
_JOINED = 2000
#: White space with the word after it; both tokenizers cut before white space that follows anything else.
_SEGMENTS = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
_BLANK = re.compile(f"[{BLANKS}]+")
_OPENING = " ."  # stands before joined segments, as pieces need a space to begin with
_DOCUMENTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_POSTINGS = "a int, b int, n_docs int, links long, docs binary, planes binary"


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start`` + 1, ... of runs of the given sizes, one after the other."""
    stop = np.cumsum(size)
    return np.repeat(start - (stop - size), size) + np.arange(stop[-1] if len(stop) else 0)


def _joined(values: pa.Array, bounds: np.ndarray, by: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values), by)


@dataclass
class Segments:
    """Alignment of distinct segments of text; runs of groups and pairs belong to segments in order."""

    good: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    names: pa.Array
    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def joined(parts: list[Segments]) -> Segments:
        values = {f.name: [getattr(p, f.name) for p in parts] for f in fields(Segments)}
        ends = np.cumsum([0, *(len(p.pairs) for p in parts)])
        values["bounds"] = [*(b[:-1] + e for b, e in zip(values["bounds"], ends)), ends[-1:]]
        return Segments(**{n: pa.concat_arrays(v) if n == "names" else np.concatenate(v) for n, v in values.items()})


class Aligner:
    """Aligns a byte-level ``tokenizers`` file, given as its JSON text, with a ``sentencepiece`` model, given as its bytes."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        rules, byte = json.loads(tokenizer_json), byte_letters()
        special = {t["id"] for t in rules["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in rules["model"]["vocab"].items() if i not in special}
        self.bytes = tiktoken.Encoding("bytes", pat_str=WORD_CUTS, mergeable_ranks=ranks, special_tokens={})
        self.byte_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.byte_size[list(ranks.values())] = [len(t) for t in ranks]
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(" " in n.replace("▁", " ").lstrip(" ") for n in names):
            raise ValueError("pieces that go on after white space are not supported")
        self.said = [
            bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.piece_size = np.array([len(n) for n in self.said])

    def _encoded(self, segments: list[str]) -> tuple[list[list[int]], list[str], list[list[int]]]:
        """Segments by number, the strings they were joined to, and these strings' pieces; those that pieces cannot spell are left out."""
        blank = [i for i, s in enumerate(segments) if _BLANK.fullmatch(s)]
        rest = sorted(set(range(len(segments))) - set(blank))
        # White space alone would run into the next segment's.
        todo = [rest[i : i + _JOINED] for i in range(0, len(rest), _JOINED)] + [[i] for i in blank]
        groups, strings, pieces = [], [], []
        while todo:
            texts = [_OPENING + "".join(segments[i] for i in group) for group in todo]
            again = []
            for group, text, ids in zip(todo, texts, self.pieces.encode([t[1:] for t in texts], num_threads=1)):
                if b"".join(map(self.said.__getitem__, ids)) == text.encode():
                    groups.append(group)
                    strings.append(text)
                    pieces.append(ids)
                elif len(group) > 1:
                    again += [group[: len(group) // 2], group[len(group) // 2 :]]
            todo = again
        return groups, strings, pieces

    def align(self, segments: list[str]) -> Segments:
        groups, strings, pieces = self._encoded(segments)
        order = np.array([i for group in groups for i in (-1, *group)], np.int64)
        ends = np.cumsum([len((_OPENING if i < 0 else segments[i]).encode()) for i in order.tolist()], dtype=np.int64)
        a = np.concatenate([np.zeros(0, np.int64), *(self.bytes.encode_to_numpy(s) for s in strings)]).astype(np.int64)
        b = np.array([i for ids in pieces for i in ids], np.int64)
        end_a, end_b = np.cumsum(self.byte_size[a]), np.cumsum(self.piece_size[b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        of_group = np.searchsorted(ends, common)
        size_a, size_b = (np.bincount(g, minlength=len(common)) for g in (group_a, group_b))

        def per_segment(values: np.ndarray) -> np.ndarray:
            out = np.zeros(len(segments) + 1, np.int64)
            out[order] = np.bincount(of_group, values, len(order)).astype(np.int64)
            return out[:-1]

        # Ids that repeat inside a group are linked once, and counted.
        (of_a, times_a), (of_b, times_b) = (
            np.unique(g * len(size) + ids, return_counts=True)
            for g, ids, size in ((group_a, a, self.byte_size), (group_b, b, self.piece_size))
        )
        of_a, id_a = np.divmod(of_a, len(self.byte_size))
        of_b, id_b = np.divmod(of_b, len(self.piece_size))
        held_b = np.bincount(of_b, minlength=len(common))
        partner = _spread((np.cumsum(held_b) - held_b)[of_a], held_b[of_a])
        first = np.repeat(np.arange(len(of_a)), held_b[of_a])
        found = of_group[of_a[first]]
        # Names of the groups, joined for each segment.
        names = pc.binary_join_element_wise(
            *(_joined(pa.array(ids).cast(pa.string()), np.append(0, np.cumsum(size)), ",") for ids, size in ((a, size_a), (b, size_b))), "|"
        )
        held = np.append(0, np.cumsum(np.bincount(of_group, minlength=len(order))))
        place = np.full(len(segments) + 1, len(order))
        place[order] = np.arange(len(order))
        place = place[:-1]
        by_place = np.append(0, np.cumsum(np.bincount(found, minlength=len(order))))
        pair_count = np.append(np.diff(by_place), 0)[place]
        pairs = _spread(np.append(by_place[:-1], 0)[place], pair_count)
        good = place < len(order)
        return Segments(
            good, *map(per_segment, (size_a, size_b, np.ones(len(common)), size_a * size_b)),
            pa.concat_arrays([_joined(names, held, ";"), pa.array([""])]).take(pa.array(place)),
            (id_a[first] * len(self.piece_size) + id_b[partner])[pairs], (times_a[first] * times_b[partner])[pairs],
            np.append(0, np.cumsum(pair_count)),
        )


def pack_bitmaps(at: np.ndarray, times: np.ndarray, bounds: np.ndarray, width: int) -> tuple[pa.Array, pa.Array]:
    """Compressed sets of places under ``width``, ascending in each run of ``bounds``, and how often each place counts.

    A set is a list of 16-bit places, or a bitmap where that is shorter. The planes hold the bits of ``times`` - 1,
    lowest first, for the places in the set only; sets whose places all count once have none.
    """
    size = np.diff(bounds)
    run, rank = np.repeat(np.arange(len(size)), size), np.arange(len(at)) - np.repeat(bounds[:-1], size)
    whole = -(-width // 8)
    dense = whole < 2 * size
    stops = np.append(0, np.cumsum(np.where(dense, whole, 2 * size)))
    sparse = ~dense[run]
    places = np.zeros(stops[-1], np.uint8)
    here = stops[:-1][run[sparse]] + 2 * rank[sparse]
    places[here], places[here + 1] = at[sparse] & 255, at[sparse] >> 8
    here = stops[:-1][run[~sparse]] + at[~sparse] // 8
    places |= np.bincount(here, 1 << (at[~sparse] % 8), len(places)).astype(np.uint8)
    more = times - 1
    most = np.maximum.reduceat(more, bounds[:-1]) if len(size) else more
    planes = np.where(most > 0, np.frexp(most)[1], 0)
    row = -(-size // 8)
    ends = np.append(0, np.cumsum(row * planes))
    bits = np.zeros(ends[-1], np.uint8)
    for k in range(int(planes.max(initial=0))):
        some = np.flatnonzero((more >> k) & 1)
        here = ends[:-1][run[some]] + k * row[run[some]] + rank[some] // 8
        bits |= np.bincount(here, 1 << (rank[some] % 8), len(bits)).astype(np.uint8)
    return tuple(
        pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(o.astype(np.int32)), pa.py_buffer(v)])
        for o, v in ((stops, places), (ends, bits))
    )


def unpack_bitmaps(docs: pa.Array, planes: pa.Array, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all sets one after the other, ``size`` for each, and how often each counts."""

    def parts(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1].astype(np.int64)
        return offsets, np.frombuffer(packed.buffers()[2] or b"", np.uint8)

    offsets, data = parts(docs)
    stop = np.cumsum(size)
    run, rank = np.repeat(np.arange(len(size)), size), np.arange(stop[-1] if len(stop) else 0) - np.repeat(stop - size, size)
    dense = np.diff(offsets) < 2 * size
    at = np.zeros(len(run), np.int64)
    sparse = ~dense[run]
    here = offsets[:-1][run[sparse]] + 2 * rank[sparse]
    at[sparse] = data[here] | data[here + 1].astype(np.int64) << 8
    width = np.diff(offsets)[dense]
    spread = _spread(offsets[:-1][dense], width)
    found, bit = np.nonzero(np.unpackbits(data[spread][:, None], axis=1, bitorder="little"))
    at[~sparse] = (np.arange(len(spread)) - np.repeat(np.cumsum(width) - width, width))[found] * 8 + bit
    offsets, data = parts(planes)
    row = -(-size // 8)
    count = np.diff(offsets) // np.maximum(row, 1)
    times = np.ones(len(run), np.int64)
    for k in range(int(count.max(initial=0))):
        some = np.flatnonzero(count[run] > k)
        byte = data[offsets[:-1][run[some]] + k * row[run[some]] + rank[some] // 8]
        times[some] += ((byte >> (rank[some] % 8)) & 1).astype(np.int64) << k
    return at, times


def _linked(known: Segments, code: np.ndarray, held: np.ndarray) -> tuple[list[pa.Array], np.ndarray, np.ndarray, np.ndarray]:
    """The columns of documents, and their linked pairs: which, in which document, and how often.

    ``code`` names the segments of all documents, ``held`` for each.
    """
    doc = np.repeat(np.arange(len(held)), held)
    spelled = held > 0
    spelled[doc[~known.good[code]]] = False
    kept = spelled[doc]
    doc, code = doc[kept], code[kept]
    held = np.where(spelled, held, 0)
    named = _joined(known.names.take(pa.array(code)), np.append(0, np.cumsum(held)), ";")
    digests = [hashlib.sha256(n.as_buffer()).hexdigest() if s else "" for n, s in zip(named, spelled.tolist())]
    totals = [
        pa.array(np.bincount(doc, values[code], len(held)).astype(np.int64))
        for values in (known.n_a, known.n_b, known.n_groups, known.n_links)
    ]
    # Segments of a document, then pairs of ids in a document, each once with its number.
    seen, times = np.unique(doc * len(known.good) + code, return_counts=True)
    doc, code = np.divmod(seen, max(len(known.good), 1))
    size = np.diff(known.bounds)[code]
    links = _spread(known.bounds[:-1][code], size)
    key = known.pairs[links] * len(held) + np.repeat(doc, size)
    times = np.repeat(times, size) * known.times[links]
    order = np.argsort(key, kind="stable")
    key, times = key[order], times[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    pair, at = np.divmod(key[first], max(len(held), 1))
    times = np.add.reduceat(times, first) if len(first) else times
    return [*totals, pa.array(digests, pa.string())], pair, at, times


def _chunk(aligner: Aligner, batch: pa.RecordBatch, column: int) -> tuple[list[pa.Array], list[pa.Array]]:
    """The columns of documents and of postings of one chunk."""
    words, held = [], np.zeros(len(batch), np.int64)
    for i, text in enumerate(batch.column(column).to_pylist()):
        found = _SEGMENTS.findall(" " + text) if text else []
        held[i] = len(found)
        words += found
    coded = pa.array(words, pa.string()).dictionary_encode()
    del words
    distinct, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    known = Segments.joined([aligner.align(distinct[i : i + _ALIGNED]) for i in range(0, max(len(distinct), 1), _ALIGNED)])
    names, known.pairs = np.unique(known.pairs, return_inverse=True)
    ends = np.append(0, np.cumsum(held))
    columns, links, done = [], [], 0
    while done < len(batch):
        stop = max(done + 1, int(np.searchsorted(ends, ends[done] + _SLICE, "right")) - 1)
        found, *linked = _linked(known, code[ends[done] : ends[stop]].astype(np.int64), held[done:stop])
        linked[1] += done
        columns.append(found)
        links.append(linked)
        done = stop
    pair, at, times = map(np.concatenate, zip(*links))
    order = np.argsort(pair, kind="stable")  # texts stay in order
    pair, at, times = pair[order], at[order], times[order]
    start = np.flatnonzero(np.diff(pair, prepend=-1))
    bounds = np.append(start, len(pair))
    a, b = np.divmod(names[pair[start]], len(aligner.piece_size))
    docs, planes = pack_bitmaps(at, times, bounds, len(batch))
    total = np.add.reduceat(times, start) if len(start) else times
    return list(map(pa.concat_arrays, zip(*columns))), [
        pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(np.diff(bounds), pa.int32()), pa.array(total, pa.int64()), docs, planes
    ]


@dataclass
class TokenLinks:
    """Alignment of a corpus: one table of ``documents``, and one of ``postings`` with a row per chunk and linked pair."""

    documents: DataFrame
    postings: DataFrame

    def pair_counts(self) -> DataFrame:
        """Per pair of ids (``a``, ``b``), the documents that hold it linked, and its links in all of them."""
        return self.postings.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("links").alias("links"))

    def document_scores(self) -> DataFrame:
        """``documents`` with ``count_sum``, the counts of documents of all its links' pairs, and ``n_best``.

        ``n_best`` counts the links whose pair is in as many documents as any pair of the same ``a``.
        """
        counts = stored(self.pair_counts().select("a", "b", F.col("n_docs").alias("count")), "link-counts")
        best = counts.groupBy("a").agg(F.max("count").alias("most"))
        counts = counts.join(best, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
        sent = self.postings.join(counts, ["a", "b"]).select("chunk", "n_docs", "docs", "planes", "count", "best")

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scores: dict[int, np.ndarray] = {}
            for batch in batches:
                size = batch.column(1).to_numpy().astype(np.int64)
                at, times = unpack_bitmaps(batch.column(2), batch.column(3), size)
                chunk, count, best = (np.repeat(batch.column(c).to_numpy(zero_copy_only=False), size) for c in (0, 4, 5))
                for c in np.unique(chunk).tolist():
                    here = chunk == c
                    total = scores.setdefault(c, np.zeros((2, _CHUNK_DOCS), np.int64))
                    np.add.at(total[0], at[here], (times * best)[here])
                    np.add.at(total[1], at[here], (times * count)[here])
            for c, total in scores.items():
                at = np.flatnonzero(total[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), c)), pa.array(at, pa.int32()), pa.array(total[0][at]), pa.array(total[1][at])],
                    ["chunk", "at", "n_best", "count_sum"],
                )

        scores = sent.repartition("chunk").mapInArrow(score, "chunk long, at int, n_best long, count_sum long")
        return self.documents.join(scores, ["chunk", "at"], "left").drop("chunk", "at").fillna(0, ["n_best", "count_sum"])


def link_tokens(docs: DataFrame, tokenizer_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> TokenLinks:
    """Align a byte-level tokenizer (a) with a piece tokenizer (b) on all texts, with a space before each.

    ``documents`` has ``key``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, and ``groups_sha256``, a digest
    of the groups in order, as in ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not spelled alike by the
    pieces have zeros and an empty digest. Special tokens inside texts are plain text. Repeated rows
    are documents of their own; other columns are ignored, and an empty table gives empty tables.
    """
    with open(tokenizer_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))  # two tokenizer files

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = Aligner(*files.value), TaskContext.get().partitionId() << 32
        for whole in batches:
            for start in range(0, whole.num_rows, _CHUNK_DOCS):
                for batch in text_slices(whole.slice(start, _CHUNK_DOCS), 1, _CHUNK_BYTES):
                    found, links = _chunk(aligner, batch, 1)
                    rows = [pa.array(np.arange(len(batch)), pa.int32()), batch.column(0), *found]
                    for size, columns in ((len(batch), [*rows, *([None] * 6)]), (len(links[0]), [*([None] * 7), *links])):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(size, chunk)), *(
                                pa.nulls(size, field.type) if column is None else column for field, column in zip(layout, columns)
                            )], schema=pa.schema([("chunk", pa.int64()), *layout]),
                        )
                    chunk += 1

    schema = StructType.fromDDL(f"chunk long, at int, key {docs.schema[key].dataType.simpleString()}, {_DOCUMENTS}, {_POSTINGS}")
    layout = list(to_arrow_schema(schema))[1:]
    both = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(scan, schema), "token-links", "zstd")
    parts = [[c.split()[0] for c in part.split(", ")] for part in (_DOCUMENTS, _POSTINGS)]
    return TokenLinks(
        both.filter("at is not null").select("chunk", "at", F.col("key").alias(key), *parts[0]),
        both.filter("at is null").select("chunk", *parts[1]),
    )
