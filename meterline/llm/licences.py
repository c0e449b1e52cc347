"""Licence texts found by canonical digest: one hash of the normalised text against known ones."""

from __future__ import annotations

from hashlib import sha256
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.sources.tables import stored

#: Short licence texts and the usual notices that stand for a longer one, by SPDX identifier.
KNOWN_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
]


def known_texts() -> list[tuple[str, str]]:
    """:data:`KNOWN_TEXTS` and the full texts in ``licence_texts``, whose files are named by licence and, after an
    underscore, by wording. Each full text also counts with its paragraphs, or all of it, on one line."""
    texts = [(file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8"))
             for file in (files("meterline.llm") / "licence_texts").iterdir() if file.name.endswith(".txt")]
    paragraphs = [(licence, "\n".join(" ".join(x.split()) for x in text.split("\n\n"))) for licence, text in texts]
    return KNOWN_TEXTS + texts + paragraphs + [(licence, " ".join(text.split())) for licence, text in texts]


#: Spellings that mean the same, British or joined form first.
SAME_SPELLING = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
                 ("copyright holder", "copyright owner"), ("https", "http")]

#: The name of a short licence at the start of the text; longer licences keep their titles.
TITLE = (
    r"(?i)\A[^\p{L}\p{N}]*(?:(?:the|new|modified|simplified|revised|mit|isc|x11|expat|bsd|[0-4]|clause)[\s-]+)+licen[sc]e\b"
    r"(?:\s*\((?:mit|isc|x11|expat|bsd)\))?"
)

#: A copyright notice, up to the end of its line or the first words of the licence. "Copyright" alone makes one only at
#: the start of the text: further on it can be a wrapped line such as "copyright holders be liable".
COPYRIGHT = (
    r"(?im)(?:\A[^\p{L}]*copyright\b|^[^\p{L}\n]*(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[\[<{]y)"
    r"|(?:\(c\)|©)[ \t]*(?:copyright[ \t]*)?\d{4}|all rights reserved))"
    r".*?(?=permission (?:is hereby granted|to use)|redistribution and use|everyone is permitted|$)"
)

#: Places where a licence names its holder, in canonical text.
HOLDER = r"([nip](?:(?<=n)either the names? of|(?<=p)rovided by|(?<=i)n no event shall)) .{1,200}? (nor the names? of|as is|be liable)"


#: Digest of an empty text.
NOTHING = sha256(b"").hexdigest()


def canonical(text: Column) -> Column:
    """Text without short title, copyright notices and holders' names, in lower case, with equivalent spellings
    unified and every run of punctuation and white space as one blank. Line breaks make no difference."""
    plain = F.lower(F.regexp_replace(F.regexp_replace(text, TITLE, ""), COPYRIGHT, ""))
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for variant, usual in SAME_SPELLING:
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    return F.regexp_replace(plain, HOLDER, "$1 $2")


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; :data:`NOTHING` if nothing remains."""
    return F.sha2(canonical(text), 256)


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Find documents (``doc_id``, ``text``) that are a known licence or carry one as a notice line.

    ``known`` has ``licence`` and ``text``; the default is :func:`known_texts`. Returns per row the
    ``digest`` of the entire text, ``text_licence`` if that digest is known, and ``notices``, the sorted
    licences of single lines that are entire known texts (empty if none). Null and empty texts have no
    digest. A digest known under two names counts under the first one.
    """
    known = docs.sparkSession.createDataFrame(known_texts(), "licence string, text string") if known is None else known
    table = known.select(digest(F.col("text")).alias("digest"), "licence").where(F.col("digest") != NOTHING)
    # Both small tables are stored, so that their size is known before the texts are read. Found small only later,
    # they would be broadcast behind all tasks that read the texts, and the broadcast would time out.
    table = stored(table.groupBy("digest").agg(F.min("licence").alias("licence")), "licence-digests")
    # Digests leave a generator, so that filters on them do not compute them again.
    lines = docs.select("doc_id", F.explode(F.transform(F.array_distinct(F.split("text", "\n")), digest)).alias("digest"))
    notices = (
        lines.join(table, "digest")
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("notices"))
        .withColumnRenamed("doc_id", "noted")
    )
    notices = stored(notices, "licence-notices")
    whole = docs.select("doc_id", F.explode(F.array(digest(F.col("text")))).alias("digest"))
    whole = whole.withColumn("digest", F.when(F.col("digest") != NOTHING, F.col("digest"))).join(table, "digest", "left")
    return whole.join(notices, F.col("doc_id").eqNullSafe(F.col("noted")), "left").select(
        "doc_id", "digest", F.col("licence").alias("text_licence"),
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
