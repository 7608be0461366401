"""Mixing, search, packing, near copies and archives against plain versions and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemtrail.llm import components, mixing, packing, queries, simhash, topk, warc
from itemtrail.llm.queries import tokenizer_path
from itemtrail.session import output_dir


def test_targets_are_capped_and_shared_again():
    targets = mixing.capped_targets({"a": 100, "b": 100, None: 10}, [1, 2, 3])
    assert targets == {"a": 60.0, "b": 120.0, None: 30.0}
    assert mixing.capped_targets({}, [1]) == {} and mixing.capped_targets({"a": 0}, [1]) == {"a": 0.0}


def test_flow_repeats_only_where_fresh_text_runs_out():
    # The shared set can serve both sources; a needs it, b has enough of its own.
    taken = mixing.route([100.0, 50.0, 300.0], [{"a"}, {"a", "b"}, {"b"}], {"a": 150.0, "b": 200.0})
    assert taken == pytest.approx([100, 50, 200])
    assert mixing.route([10.0], [{"a"}], {"a": 30.0}) == pytest.approx([30])


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 60)) for i in range(2000)] + [(9000, "d", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int")

    def mix(df):
        return sorted(map(tuple, mixing.mix_sources(df, F.array("source"), F.col("n")).collect()))

    got = mix(docs)
    assert got == mix(docs.repartition(7)) and len(got) == len(rows)
    source = {i: s for i, s, _ in rows}
    taken, target = Counter(), {}
    for doc, size, source_size, wanted, copies in got:
        taken[source[doc]] += size * copies
        target[source[doc]] = wanted
        assert 0 <= copies <= 3 and source_size == sum(n for _, s, n in rows if s == source[doc])
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert mix(docs.limit(0)) == []


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(0, 0.3, 6).tolist() for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 340)}  # ties
    odd = {400: None, 401: [None] * 6, 402: [float("nan")] * 6, 403: [float("inf")] + [0.0] * 5, 404: [1.0, 2.0]}
    df = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in topk.nearest_by_product(df, df.filter("vec_id % 5 = 0"), block_rows=64).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    for q in range(0, 340, 5):
        every = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in every[:5]]
    assert not got
    assert topk.nearest_by_product(df.limit(0), df).count() == 0


def test_packed_pieces_give_the_tokenizers_ids_back(docs, texts, empty):
    pieces = defaultdict(list)
    windows = defaultdict(list)
    for r in packing.pack(docs.repartition(3), tokenizer_path(), window=512).collect():
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for i, text in texts.items():
        ids = np.frombuffer(b"".join(b for _, b in sorted(pieces[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], i
    for n, window in enumerate(windows[i] for i in range(len(windows))):
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        assert at == 512 or n == len(windows) - 1
    assert packing.pack(empty, tokenizer_path()).count() == 0


def plain_print(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count(docs, texts, empty):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == {i: plain_print(t) for i, t in texts.items()}
    assert rows[12]["component_id"] == rows[13]["component_id"] == 7
    assert rows[102]["component_id"] == 100
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("limit", [4, simhash.GROUP_LIMIT])
def test_links_join_what_all_close_pairs_join(spark, limit):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for seed in list(prints)[:20]:  # chains of near copies
        for _ in range(15):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                seed ^= 1 << bit
            prints.add(seed)
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "print long"), 3, limit)
    group = {r["node"] % (1 << 64): r["component"] for r in components.connected_components(links).collect()}
    wanted, got = defaultdict(set), defaultdict(set)
    for p in prints:
        wanted[find(p)].add(p)
        got[group.get(p, ("alone", p))].add(p)
    assert sorted(map(sorted, wanted.values())) == sorted(map(sorted, got.values()))


def test_archives_round_trip(spark):
    long = "<p>WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\né</p>" * 40
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "", 7: long + "x", 8: long}
    df = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", h) for i, h in pages.items()], "page_id long, url string, html string")
    folder = output_dir(spark, "test-archives")
    warc.write_archives(df.repartition(3), folder, "2024-01-01T00:00:00Z")
    rows = {int(r["page_id"]): r for r in warc.read_archives(spark, folder).collect()}
    assert sorted(rows) == sorted(pages)
    for i, html in pages.items():
        payload = (html or "").encode()
        r = rows[i]
        assert r["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert (r["record_type"], r["refers_to"]) == (("revisit", "8") if i in (1, 2) else ("response", None))
        assert bytes(r["payload"]) == (b"" if i in (1, 2) else payload)
    heads = warc.read_archives(spark, folder).withColumn("payload_bytes", F.octet_length("payload"))
    sizes = {int(r["page_id"]): r["payload_bytes"] for r in warc.resolve_revisits(heads).collect()}
    assert sizes == {i: len((h or "").encode()) for i, h in pages.items()}
    none = output_dir(spark, "test-no-archives")
    warc.write_archives(df.limit(0), none, "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, none).count() == 0


def test_pipeline_keeps_clean_documents_and_their_columns(spark, sf01):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    labelled = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf01)
        assert kept.columns == docs.columns, name
        if name == "toxicity":
            left = {r["toxic"]: r["count"] for r in kept.join(labels, "doc_id").groupBy("toxic").count().collect()}
            assert left[0] > 0.98 * labelled[0] and left.get(1, 0) < 0.5 * labelled[1]
    assert corpus_pipeline.run(spark, sf01).filter("length > 4096").count() == 0


def test_documents_without_sources_and_repeated_ids_are_mixed(spark):
    rows = [(i, [["a"], ["b"], [], None, [None], ["a", "b"]][i % 6], 7) for i in range(60)]
    rows += [(900, ["c"], 12)] * 20 + [(901, ["c"], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, n int")
    got = mixing.mix_sources(docs, F.col("sources"), F.col("n")).collect()
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 3 for r in got)
    unnamed = [r for r in got if r["doc_id"] < 900 and r["doc_id"] % 6 in (2, 3, 4)]
    assert {r["source_size"] for r in unnamed} == {7 * len(unnamed)}
    # Copies of one row are drawn one by one, so the last of them does not take all others along.
    repeated = [r for r in got if r["doc_id"] >= 900]
    assert abs(sum(r["size"] * r["copies"] for r in repeated) - repeated[0]["target"]) <= 6


def test_several_documents_close_a_gap(spark):
    sizes = [400, 90, 60, 40, 9, 5, 3, 2, 1, 1] * 3
    rows = [(i, "ab"[i % 2], n) for i, n in enumerate(sizes)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, n int"), F.array("source"), F.col("n"))
    taken, target = Counter(), {}
    for r in got.collect():
        taken[r["doc_id"] % 2] += r["size"] * r["copies"]
        target[r["doc_id"] % 2] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)


def test_repeated_queries_are_one(spark):
    rows = [(0, [1.0, 0.0])] * 3 + [(0, [2.0, 0.0])] + [(i, [i / 10, 0.0]) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.nearest_by_product(df, df.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [
        (k + 1, i, 256 * int(256 * np.float32(i / 10))) for k, i in enumerate(range(8, 3, -1))
    ]


def test_pages_without_a_key_are_archived(spark, tmp_path):
    html, lone = "<p>page</p>" * 200, "<p>lone</p>" * 200
    rows = [(1, html), (None, html), (None, html), (4, html), (None, lone), (6, None), (None, "x")]
    spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit(None).cast("string")).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    got = Counter((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in queries.archive_pages(spark, str(tmp_path)).collect())
    assert got == Counter(
        [(4, 2200, "response", None), (1, 2200, "revisit", 4), (6, 0, "response", None)]
        + [(None, 2200, "revisit", 4)] * 2 + [(None, 2200, "response", None), (None, 1, "response", None)]
    )


def test_document_queries_cover_odd_tables(spark, docs, texts, empty, tmp_path):
    sourced = docs.withColumn("source", F.when(F.col("doc_id") % 5 > 0, F.concat(F.lit("s"), F.col("doc_id") % 5)))
    for name, table in (("full", sourced), ("none", empty)):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
    for query in (queries.shard_documents, queries.document_quality, queries.mix_documents, queries.near_duplicate_documents):
        assert query(spark, str(tmp_path / "none")).count() == 0
    full = str(tmp_path / "full")
    for r in queries.shard_documents(spark, full).collect():
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 1, zlib.crc32(text), "key")
        assert 0 <= r["shard"] < 8 and r["grown_shard"] in (r["shard"], 8)
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    judged = {r["doc_id"]: r for r in queries.document_quality(spark, full).collect()}
    assert {i: r["n_words"] for i, r in judged.items()} == words
    for r in judged.values():
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    mixed = queries.mix_documents(spark, full).collect()
    assert {r["doc_id"]: r["size"] for r in mixed} == words
    assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in mixed)
    assert {r["source_size"] for r in mixed} == {sum(n for i, n in words.items() if i % 5 == k) for k in range(5)}


def test_pipeline_stages_take_odd_and_empty_documents(spark, docs, empty, tmp_path):
    import corpus_pipeline

    # Made-up words stand for toxic text.
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit(" grobnak zilfut"))).otherwise(F.col("text")))
    odd = marked.unionByName(marked.limit(9)).withColumn("lang", F.lit("xx")).withColumn("_copy", F.lit("mine"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    labels.write.parquet(str(tmp_path / "full" / "labels.parquet"))
    labels.limit(0).write.parquet(str(tmp_path / "none" / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, odd, str(tmp_path / "full"))
        assert kept.count() > 0, name
        assert name == "packing" or kept.columns == odd.columns
        assert stage(spark, empty, str(tmp_path / "none")).count() == 0, name
