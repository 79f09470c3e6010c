"""Licence texts recognised by the digest of their canonical form."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

# Licence identifiers with short notices and the text that stand for them; longer texts are in license_texts.
KNOWN = [
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
]

# Titles under which texts without a title of their own are given.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
}
_END = "END OF TERMS AND CONDITIONS"

# Spellings that mean the same in a licence.
SAME_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "organisation": "organization",
    "favour": "favor",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "per cent": "percent",
    "https": "http",
}


# A line that names a holder and a year in either order, or leaves room for them, with the comment signs before it.
COPYRIGHT_LINE = r"(?m)^[ \t*#/;-]*+(?:copyright[ \t]+(?:©|\(c\)|\d{4}|\[yyyy\]|[^\n]{1,200}?\b(?:19|20)\d{2}\b)|©|\(c\)[ \t]*\d{4})[^\n]*"


def canonical(text: Column) -> Column:
    """Lower-case words with even spaces between, without copyright lines, in one of several spellings."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    # Each word has a space of its own on either side, so that neighbours are replaced too.
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for word, same in SAME_WORDS.items():
        plain = F.replace(plain, F.lit(f" {word.replace(' ', '  ')} "), F.lit(f" {same.replace(' ', '  ')} "))
    return F.trim(plain)


def known_texts() -> list[tuple[str, str]]:
    """``KNOWN`` and the texts in license_texts, in the forms in which they are usually given.

    Short texts come with and without a title, "All rights reserved" and numbers before
    their clauses, long ones also without the advice that follows their terms.
    """
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("claimscore.llm").joinpath("license_texts").iterdir()]
    found = [*KNOWN]
    for name, text in [("MIT", MIT), *texts]:
        for body in {text, text.partition(_END)[0], text.partition(_END)[0] + _END if _END in text else text}:
            found.append((name, body))
        if name in HEADINGS:
            for body in {text, re.sub(r"(?m)^\d\. ", "", text)}:
                found += [(name, f"{title} {rights} {body}") for title in ["", *HEADINGS[name]] for rights in ("", "All rights reserved.")]
    return found


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per doc_id of ``docs`` (doc_id, text) with ``text_license`` and ``line_licenses``.

    ``text_license`` is the licence whose known text the whole text equals in canonical
    form, and ``line_licenses`` the licences that single lines equal, sorted. ``known`` has
    license and text; without it the library's own list is used. Whole texts
    and lines meet the known texts by equal digests alone; what is found is
    combined per document before it is shuffled. If two licences have the same
    text the first by name counts. A text without words has no licence, and rows that share an id
    (or have none) share a row.
    """
    known = known if known is not None else docs.sparkSession.createDataFrame(known_texts(), "license string, text string")
    digest = F.sha2(canonical(F.col("text")), 256).alias("digest")
    digests = known.select("license", "text").dropna().where(F.length(canonical(F.col("text"))) > 0)
    digests = digests.groupBy(digest).agg(F.min("license").alias("license"))
    texts = F.concat(F.array(F.coalesce("text", F.lit(""))), F.split(F.coalesce("text", F.lit("")), "\n"))
    units = docs.select("doc_id", F.posexplode(texts).alias("place", "text")).select("doc_id", "place", digest)
    return (
        units.join(digests, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("place") == 0, F.col("license"))).alias("text_license"),
            F.sort_array(F.collect_set(F.when(F.col("place") > 0, F.col("license")))).alias("line_licenses"),
        )
    )
