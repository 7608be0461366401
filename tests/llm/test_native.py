"""Operators on built-in functions: sharding, quality rules and licences."""

from __future__ import annotations

import re
import textwrap
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from itemtrail.llm import licenses, quality, sharding

from .conftest import table


def test_growth_moves_rows_to_the_new_shard_only(spark):
    tree = sharding.even_tree(8)
    rows = spark.range(4000).select(
        sharding.tree_path(F.col("id"), tree)["shard"].alias("old"),
        sharding.tree_path(F.col("id"), sharding.with_new_shard(tree))["shard"].alias("new"),
    ).collect()
    assert all(r["new"] in (r["old"], 8) for r in rows)
    assert all(350 < n < 650 for n in Counter(r["old"] for r in rows).values())
    assert 300 < sum(r["new"] == 8 for r in rows) < 600


def test_changed_weight_moves_rows_only_to_or_from_its_subtree(spark):
    tree = sharding.even_tree(8)
    heavier = [*tree[:-1], sharding.Shard(1, 3, 7, 2.0)]
    rows = spark.range(4000).select(
        sharding.tree_path(F.col("id"), tree).alias("old"), sharding.tree_path(F.col("id"), heavier).alias("new")
    ).collect()
    moved = [r for r in rows if r["old"] != r["new"]]
    assert moved and all(r["new"]["region"] == 1 for r in moved)


def test_slots_are_gapless_with_repeated_and_null_keys(docs, empty):
    rows = docs.unionByName(docs).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    placed = sharding.shard_rows(rows, sharding.even_tree(3))
    assert set(docs.columns) == set(placed.columns)
    slots = defaultdict(list)
    for r in placed.select("placement.shard", "placement.slot").collect():
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == rows.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_rows(empty, sharding.even_tree(3)).count() == 0


def test_placed_rows_keep_columns_of_any_name(spark):
    names = ["doc_id", "_key", "_shard", "_b", "_start", "_path", "_bucket", "_nth", "_row", "region"]
    rows = [tuple(range(i, i + len(names))) for i in range(20)]
    placed = sharding.shard_rows(spark.createDataFrame(rows, names), sharding.even_tree(3))
    assert placed.columns == [*names, "placement"]
    assert sorted(tuple(r)[:-1] for r in placed.collect()) == rows


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    )


def test_measures_equal_a_plain_count(docs, texts, empty):
    rows = quality.judge_documents(docs, F.col("source")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == measures(texts[r["doc_id"]]), r["doc_id"]
        assert r["base_failed"] == (got[0] < 10 or 100 * got[4] > 20 * got[0])
    assert quality.judge_documents(empty, F.col("source")).count() == 0


def test_only_hosts_with_evidence_are_rejected(spark):
    good = " ".join(f"word{i}" for i in range(30))
    texts, sources = {}, {}
    for i in range(300):
        texts[i], sources[i] = (good, "fine") if i % 10 else ("short", "fine")
    for i in range(300, 400):
        texts[i], sources[i] = (good if i % 10 == 0 else "short"), "spam"
    texts |= {900: "short", 901: good}
    sources |= {900: "small", 901: "small"}
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_documents(table(spark, texts, sources=sources), F.col("source")).collect()}
    assert kept[1] and not kept[0]
    assert not any(kept[i] for i in range(300, 400))
    assert kept[901] and not kept[900]


def test_licence_texts_match_in_other_spelling(spark, docs, texts, empty):
    mit = licenses.TEXTS["MIT"][0]
    found = {
        1: "MIT License\n\nCopyright (c) 2020 Somebody Made Up\n\n" + mit,
        2: mit.upper().replace("SUBLICENSE", "SUBLICENCE").replace(",", " ,"),
        3: mit + " And one more condition.",
        4: "Some prose.\nReleased under the MIT License.\nreleased under the MIT licence",
        5: None,
        6: "---",
    }
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, found, repeat=1).distinct()).collect()}
    assert [rows[i]["license"] for i in range(1, 7)] == ["MIT", "MIT", None, None, None, None]
    assert rows[4]["notices"] == ["MIT"] and rows[5]["notices"] == [] and rows[5]["digest"] is None
    assert licenses.scan_licenses(docs).count() == len(texts)
    assert licenses.scan_licenses(empty).count() == 0


def test_licence_texts_match_in_all_line_breaks(spark):
    # Holders and years are made up for the test.
    heads = {
        "MIT": "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody Made Up\n\n",
        "ISC": "ISC License\n\nCopyright Somebody Made Up\n\n",
        "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright 2020, The Made Up Authors\nAll rights reserved.\n\n",
    }
    found, names = {}, {}
    for name, copies in licenses.TEXTS.items():
        for width in (0, *range(50, 81, 3)):
            # Blocks with a copyright line of their own keep their breaks.
            blocks = [
                b if not width or re.search(r"(?im)^\W*copyright\W+(\(c\)|©|\[|\d)", b) else textwrap.fill(b, width, break_on_hyphens=False)
                for b in re.split(r"\n\s*\n", copies[0])
            ]
            names[len(found)], found[len(found)] = name, heads.get(name, "") + "\n\n".join(blocks)
    rows = licenses.scan_licenses(table(spark, found)).collect()
    assert {(names[r["doc_id"]], r["license"]) for r in rows} == {(name, name) for name in licenses.TEXTS}


def test_standard_notices_and_tags(spark):
    # Made-up source files.
    found = {
        1: "# Licensed under the Apache License, Version 2.0 (the\n# \"License\"); you may not use this file except",
        2: "/* SPDX-License-Identifier: (gpl-2.0-only WITH Linux-syscall-note) OR MIT */\nint x;",
        3: " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, "
           "either version 3 of the License, or\n * (at your option) any later version.",
        4: "// SPDX-License-Identifier: EPL-2.0\r\n",
        5: "No licence is named here.",
    }
    rows = {r["doc_id"]: r["notices"] for r in licenses.scan_licenses(table(spark, found)).collect()}
    assert rows == {1: ["Apache-2.0"], 2: ["GPL-2.0-only", "MIT"], 3: ["GPL-3.0-or-later"], 4: ["EPL-2.0"], 5: []}


def test_punctuation_runs_take_linear_time(spark):
    odd = {1: "\n" * 200_000, 2: "-" * 200_000, 3: "#\t " * 100_000}
    assert licenses.scan_licenses(table(spark, odd)).filter("license is not null").count() == 0


def test_licences_of_many_holders(spark):
    # Made-up holders; and a text that begins one sentence over and over, which must not take long.
    holders = " ".join(f"Holder Number {i}, The {i} Project," for i in range(400))
    bsd = licenses.TEXTS["BSD-3-Clause"][0]
    named = re.sub(r"(?is)(neither the name of ).*?(\s+nor)", rf"\g<1>{holders}\2", bsd)
    named = re.sub(r"(?is)(in no event shall ).*?(\s+be\s+liable)", rf"\g<1>{holders}\2", named)
    assert named.count("Number 399") == 2
    endless = "Redistribution and use in source and binary forms " + "neither the name of in no event shall " * 60_000
    rows = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(table(spark, {1: named, 2: endless})).collect()}
    assert rows == {1: "BSD-3-Clause", 2: None}
