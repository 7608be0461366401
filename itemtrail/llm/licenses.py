"""Licence texts found by the digest of their canonical form.

A text is brought to a form in which copies of one licence agree: lower case,
no copyright lines, no punctuation, one spelling for words that are spelled in
several ways. Its digest is then looked up among those of known licences by a
hash join. Whole documents are looked up, and their lines too, which
finds the short notices by which a document names its licence. Standard notices
that run over several lines are searched in the canonical form, and
``SPDX-License-Identifier`` tags are read as they are.

The folder ``license_texts`` holds published texts, one file for each licence.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word, and the one that is kept.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "organisation": "organization",
    "recognise": "recognize",
    "whilst": "while",
}

#: Notices by which documents name their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License."],
}

_FSF = "as published by the free software foundation"
_LATER = "or at your option any later version"

#: Parts of standard notices in canonical form. Documents break their lines anywhere.
PHRASES = {
    "AGPL-3.0-or-later": [f"gnu affero general public license {_FSF} either version 3 of the license {_LATER}"],
    "Apache-2.0": ["licensed under the apache license version 2 0", "under the apache license version 2 0 the license"],
    "BSL-1.0": ["distributed under the boost software license version 1 0"],
    "CC-BY-4.0": ["creative commons attribution 4 0 international license"],
    "CC-BY-NC-4.0": ["creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-NC-ND-4.0": ["creative commons attribution noncommercial noderivatives 4 0 international license"],
    "CC-BY-NC-SA-4.0": ["creative commons attribution noncommercial sharealike 4 0 international license"],
    "CC-BY-ND-4.0": ["creative commons attribution noderivatives 4 0 international license"],
    "CC-BY-SA-4.0": ["creative commons attribution sharealike 4 0 international license"],
    "GPL-2.0-only": [f"gnu general public license version 2 {_FSF}"],
    "GPL-2.0-or-later": [
        f"gnu general public license {_FSF} either version 2 of the license {_LATER}",
        f"gnu general public license {_FSF} either version 2 {_LATER}",
    ],
    "GPL-3.0-only": [f"gnu general public license version 3 {_FSF}"],
    "GPL-3.0-or-later": [
        f"gnu general public license {_FSF} either version 3 of the license {_LATER}",
        f"gnu general public license {_FSF} either version 3 {_LATER}",
    ],
    "LGPL-2.0-or-later": [f"gnu library general public license {_FSF} either version 2 of the license {_LATER}"],
    "LGPL-2.1-or-later": [f"gnu lesser general public license {_FSF} either version 2 1 of the license {_LATER}"],
    "LGPL-3.0-or-later": [f"gnu lesser general public license {_FSF} either version 3 of the license {_LATER}"],
    "MIT": ["licensed under the mit license", "released under the mit license", "distributed under the mit license"],
    "MPL-1.1": ["subject to the mozilla public license version 1 1"],
    "MPL-2.0": ["subject to the terms of the mozilla public license v 2 0"],
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_END = "END OF TERMS AND CONDITIONS"


def _published() -> dict[str, list[str]]:
    """The texts in ``license_texts``, also without the instructions that follow their terms."""
    found = {}
    for file in files(__package__).joinpath("license_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(_END)
        found[file.name.removesuffix(".txt")] = [text, terms + end, terms] if end else [text]
    return found


#: Licence texts by name.
TEXTS = {
    "MIT": [_MIT],
    "ISC": [_ISC],
    "0BSD": [
        _ISC.replace(
            ", provided that the above copyright notice and this permission notice appear in all copies", ""
        )
    ],
} | _published()

#: Words that follow "copyright" within licence texts, where a line can begin with it; other words are a holder's name.
_TERMS = (
    r"(?:(?:notices?|holders?|owners?|ownership|and|laws?|interests?|disclaimer|resulting|permission|on|licen[cs]es?|treaty"
    r"|statements?|or|of|if|doctrines|are)\b|the(?:[ \t]++(?:software|library)\b|[ \t\r]*+$))"
)
#: Lines that state a copyright: a sign, a year, a place for one or a holder follows the word.
_COPYRIGHT = (
    r"(?m)^[ \t]*+[*#/;-]*+[ \t]*+(?:copyright[ \t:]*+(?:\(c\)|©|[\d<\[{]|(?<=[ \t:])(?!" + _TERMS + r")\p{L})"
    r"|\(c\)[ \t]*+(?:copyright|\d)|©|all rights reserved[. \t\r]*+$).*$"
)
_NAMED = r"(?:mit|expat|x11|isc|zlib|0bsd|bsd|new|modified|revised|simplified|zero|clause|two|three|[023]) "
#: Titles that copies put before texts which have none themselves.
_TITLE = rf"^ (?:the )?(?:(?:{_NAMED})++license (?:{_NAMED})*+|bsd zero clause |zero clause bsd )"
#: The BSD texts name the holder in their conditions, and number these or not.
_BSD = "redistribution and use in source and binary forms"
_BSD_FORMS = [
    (r" [1-4a-d] (redistributions of source|redistributions in binary|neither the name)", " $1"),
    *[
        # The first place where each sentence begins, found once, so that no text takes more than linear time.
        (rf"^((?>.*?{begins} )).+? {goes_on}", f"$1{holder} {goes_on}")
        for begins, holder, goes_on in (
            ("neither the name of", "the copyright holder", "nor the names of"),
            ("this software is provided by", "the copyright holders and contributors", "as is"),
            ("in no event shall", "the copyright holder or contributors", "be liable"),
        )
    ],
]
_TAG = r"\w(?:[\w.+-]*\w\+?)?"
_TAGS = rf"(?i)SPDX-License-Identifier:[ \t(]*({_TAG}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_TAG})*)"


def canonical(text: Column) -> Column:
    """The text in lower case with single spaces, without copyright lines, titles and punctuation."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT, " ")
    text = F.concat(F.lit(" "), F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, kept in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {kept} "))
    return F.btrim(F.regexp_replace(text, _TITLE, " "))


def _digest(form: Column) -> Column:
    """Digest of a canonical form, the same for all holders that a BSD text names."""
    plain = form
    for pattern, kept in _BSD_FORMS:
        plain = F.regexp_replace(plain, pattern, kept)
    return F.md5(F.when(form.startswith(_BSD), plain).otherwise(form))


def _named(form: Column) -> Column:
    """Licences whose standard notices a canonical form holds."""
    found = [
        F.when(F.greatest(*[form.contains(p) for p in parts], F.lit(False)), F.lit(name)) for name, parts in PHRASES.items()
    ]
    return F.when(form.contains(" license"), F.array_compact(F.array(*found)))


def _tagged(text: Column) -> Column:
    """Licences in the ``SPDX-License-Identifier`` tags of a text, without exceptions; known names in their own spelling."""
    spelled = F.create_map(*[F.lit(x) for name in sorted({*TEXTS, *PHRASES, *NOTICES}) for x in (name.lower(), name)])
    tags = F.array_join(F.regexp_extract_all(text, F.lit(_TAGS)), " OR ")
    tags = F.regexp_replace(tags, rf"(?i)[ \t)]+WITH[ \t(]+{_TAG}", "")
    names = F.filter(F.split(tags, r"(?i)[ \t()]+(?:AND|OR)[ \t()]+"), lambda x: x != "")
    return F.when(F.lower(text).contains("spdx-license-identifier"), F.transform(names, lambda x: F.coalesce(spelled[F.lower(x)], x)))


def known_digests(texts: DataFrame) -> DataFrame:
    """``digest`` and ``license`` of known licences; ``texts`` has the columns ``license`` and ``text``."""
    return texts.select(_digest(canonical(F.col("text"))).alias("digest"), "license").groupBy("digest").agg(
        F.min("license").alias("license")
    )


def built_in(spark: SparkSession) -> DataFrame:
    """The licences that the library knows itself, as ``license`` and ``text``."""
    rows = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for table in (TEXTS, NOTICES)
        for name, texts in table.items()
        for text in texts
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _built_in_digests(spark: SparkSession) -> DataFrame:
    """Digests of the built-in texts, made once so that plans do not carry the texts."""
    rows = known_digests(built_in(spark)).collect()
    return spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(r["digest"]).alias("digest"), F.lit(r["license"]).alias("license")) for r in rows]))
    )


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``digest``, ``license`` and ``notices``.

    ``license`` is the known licence whose text the whole document is, else null.
    ``notices`` lists the licences that the document names, sorted and each once: by a line that is a known text, by a
    standard notice (not searched in licence texts, which quote their own) or by an SPDX tag. ``known`` has the columns
    ``license`` and ``text``; without it the built-in ones are used. Null texts have a null digest. Texts without
    a letter or digit match nothing. Repeated rows stay, rows of
    one key share the notices of their lines, and other columns are ignored.
    """
    digests = (_built_in_digests(docs.sparkSession) if known is None else known_digests(known)).filter(
        F.col("digest") != F.md5(F.lit(""))
    )
    none = F.array().cast("array<string>")
    whole = (
        docs.select(F.col(key).alias("key"), canonical(F.col(text)).alias("form"), _tagged(F.col(text)).alias("tagged"))
        .select("key", _digest(F.col("form")).alias("digest"), _named(F.col("form")).alias("named"), "tagged")
        .join(digests, "digest", "left")
    )
    lines = docs.select(F.col(key).alias("key"), F.explode(F.split(text, "\n")).alias("line"))
    notices = (
        lines.select("key", _digest(canonical(F.col("line"))).alias("digest"))
        .join(digests, "digest")
        .groupBy(F.col("key").alias("_key"))
        .agg(F.collect_set("license").alias("notices"))
    )
    named = F.when(F.col("license").isNull(), F.col("named"))
    found = F.flatten(F.array(*[F.coalesce(c, none) for c in (F.col("notices"), named, F.col("tagged"))]))
    return whole.join(notices, F.col("key").eqNullSafe(F.col("_key")), "left").select(
        F.col("key").alias(key), "digest", "license", F.sort_array(F.array_distinct(found)).alias("notices")
    )
