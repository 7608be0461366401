"""Alignment of two tokenizers against a plain version that encodes each text whole."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from itemtrail.llm import queries, token_links
from itemtrail.llm.token_counts import byte_letters


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain(paths):
    """Rows by document: n_a, n_b, n_groups, n_links, n_best, count_sum, digest."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    byte = byte_letters()

    def groups(text):
        said = (" " + text).encode()
        one = a.encode(" " + text, add_special_tokens=False)
        parts = [(i, bytes(byte[c] for c in t)) for i, t in zip(one.ids, one.tokens)]
        two = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            two.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in x) != said for x in (parts, two)):
            return []
        ends = [np.cumsum([len(t) for _, t in x]).tolist() for x in (parts, two)]
        common = sorted(set(ends[0]) & set(ends[1]))
        cut = []
        for x, e in zip((parts, two), ends):
            held = {c: [] for c in common}
            for (i, _), at in zip(x, e):
                held[next(c for c in common if c >= at) if at not in held else at].append(i)
            cut.append(list(held.values()))
        return list(zip(*cut))

    def rows(texts: dict):
        cut = {i: groups(t or "") for i, t in texts.items()}
        links = {i: Counter((x, y) for g, h in c for x in g for y in h) for i, c in cut.items()}
        docs = Counter(p for held in links.values() for p in held)
        most = Counter()
        for (x, _), n in docs.items():
            most[x] = max(most[x], n)
        return {
            i: (
                sum(len(g) for g, _ in c), sum(len(h) for _, h in c), len(c), sum(links[i].values()),
                sum(n for p, n in links[i].items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in links[i].items()),
                hashlib.sha256(";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in c).encode()).hexdigest() if c else "",
            )
            for i, c in cut.items()
        }

    return rows


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_links_equal_a_plain_version(docs, texts, paths, plain, empty, monkeypatch, spark):
    odd = {
        200: "a  b   c\n\n d\t e ", 201: "▁x y", 202: "ﬁ é 漢字🙂 <s> </s> <0x0A>", 203: "=" * 700, 204: "\n", 205: "  ", 206: " x",
        207: "don't we'll\r\nsee \x85 a\x1cb", 208: "\0 \0", 209: "été l'été " * 50,
    }
    monkeypatch.setattr(token_links, "_CHUNK_DOCS", 9)
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    linked = token_links.link_tokens(rows, *paths)
    found = {r[0]: tuple(r[1:]) for r in linked.document_scores().select(*COLUMNS).collect()}
    assert found == plain(texts | odd)
    assert linked.pair_counts().agg({"links": "sum"}).first()[0] == sum(r[3] for r in found.values())
    assert token_links.link_tokens(empty, *paths).document_scores().count() == 0


def test_bitmaps_come_back():
    rng = np.random.default_rng(2)
    for width in (1, 9, 300, 1 << 15):
        sets = [np.sort(rng.choice(width, rng.integers(1, width + 1), replace=False)) for _ in range(20)]
        at, bounds = np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets]))
        times = np.where(rng.random(len(at)) < 0.3, rng.integers(1, 900, len(at)), 1)
        docs, planes = token_links.pack_bitmaps(at, times, bounds, width)
        for a, b in ((0, 20), (7, 13)):
            got = token_links.unpack_bitmaps(docs[a:b], planes[a:b], np.diff(bounds)[a:b])
            assert (got[0] == at[bounds[a] : bounds[b]]).all() and (got[1] == times[bounds[a] : bounds[b]]).all()


def test_links_of_all_documents(spark, data_root, plain):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    assert {r[0]: tuple(r[1:]) for r in queries.document_token_links(spark, folder).collect()} == plain(texts)
