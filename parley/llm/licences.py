"""Recognise texts that are known licences or licence notices, by canonical digest.

Both sides are brought into one canonical form (case, punctuation, copyright
lines, equivalent spellings) and joined on the digest of the entire text, so
wording must agree from beginning to end while its dress may differ.  A
document is looked up as a whole, and so is each of its lines.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pairs of spellings that licence texts use for the same word, in canonical (lower-case) form.
EQUIVALENT = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("organisation", "organization"),
    ("authorised", "authorized"),
    ("favour", "favor"),
    ("programme", "program"),
    ("whilst", "while"),
    ("wilful", "willful"),
    ("fulfil", "fulfill"),
    ("copyright owner", "copyright holder"),
    ("copyright owners", "copyright holders"),
    ("https", "http"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_NOTICE = """, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_WARRANTY = """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Short known texts: licence identifier and full text or usual notice.  ``long_texts`` has the others.
KNOWN: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT),
    ("MIT", "MIT License " + _MIT),
    ("ISC", _ISC_GRANT + _ISC_NOTICE + _ISC_WARRANTY),
    ("0BSD", _ISC_GRANT + "." + _ISC_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
)

#: How a line begins that only says whose work it is.
_COPYRIGHT = r"(?:©|\(c\)|copyright[ :]*(?:©|\(c\)|\d|[\[{<]|by\b)|all rights reserved)"


#: What stands between a licence's terms and advice on how to apply them, which copies often leave out.
_LAST_TERMS = re.compile(r"END OF TERMS AND CONDITIONS")


def long_texts() -> list[tuple[str, str]]:
    """Licence identifier and text of the files in ``licence_texts``, with and without advice after the terms.

    A file is named by its identifier, and by a word after ``_`` if a licence has several wordings.
    """
    out = []
    for file in resources.files(__package__).joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        out.append((name, text))
        if last := _LAST_TERMS.search(text):
            out += [(name, text[: last.start()]), (name, text[: last.end()])]
    return out


def canonical_lines(text: Column) -> Column:
    """Canonical form of every line; lines without words and copyright lines become empty."""
    text = F.lower(text)
    text = F.regexp_replace(text, rf"(?m)^[^\p{{L}}\p{{N}}\n]*{_COPYRIGHT}[^\n]*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for one, other in EQUIVALENT:
        text = F.replace(text, F.lit(f" {one} "), F.lit(f" {other} "))
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def known_digests(spark: SparkSession, texts: DataFrame | None = None) -> DataFrame:
    """Digest and length of each known text (license_id, text) in canonical form."""
    texts = texts or spark.createDataFrame([*KNOWN, *long_texts()], "license_id string, text string")
    whole = _whole(canonical_lines(F.col("text").cast("string")))
    return (
        texts.select("license_id", whole.alias("form"))
        .where("form != ''")
        .groupBy(F.sha2("form", 256).alias("digest"))
        .agg(F.min("license_id").alias("license_id"), F.max(F.length("form")).alias("chars"))
    )


def _whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Documents and lines that are a known licence text: doc_id, line, license_id, digest.

    ``line`` counts from 1; 0 stands for the whole document, which is looked
    up first and alone if it has one line.  Texts that are null, empty or
    without words match nothing.  A repeated document row gives repeated
    matches.  ``known`` takes the form of ``known_digests``.
    """
    known = known if known is not None else known_digests(docs.sparkSession)
    longest = known.agg(F.max("chars")).first()[0] or 0
    lines = docs.select("doc_id", canonical_lines(F.col("text").cast("string")).alias("lines"))
    several = F.when(F.size(F.filter("lines", lambda line: line != "")) > 1, F.col("lines")).otherwise(F.array().cast("array<string>"))
    units = lines.select("doc_id", F.posexplode(F.concat(F.array(_whole(F.col("lines"))), several)).alias("line", "form"))
    units = units.where((F.col("form") != "") & (F.length("form") <= longest))
    return units.select("doc_id", "line", F.sha2("form", 256).alias("digest")).join(
        known.select("digest", "license_id"), "digest"
    ).select("doc_id", "line", "license_id", "digest")
