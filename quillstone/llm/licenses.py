"""Recognition of licence texts and licence notices by their canonical digest.

A text unit (a whole document, one of its paragraphs, or one of its lines) is brought to a canonical form: case,
punctuation and white space don't count, copyright lines are left out, and equivalent
spellings become one. Its digest is then looked up among the digests of known texts, which
went through the same steps. Only a whole unit can match, never a part of one.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import text_of
from .license_texts import FULL_TEXTS, long_texts

#: Short name, long name and version of the GNU licences.
GNU = (("GPL", "General Public License", 1), ("GPL", "General Public License", 2), ("GPL", "General Public License", 3),
       ("LGPL", "Library General Public License", 2), ("LGPL", "Lesser General Public License", 2.1),
       ("LGPL", "Lesser General Public License", 3), ("AGPL", "Affero General Public License", 3))
#: Names under which notices mention a licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD-3-Clause"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL-1.1"),
    **{f"{short}-{float(v)}": (f"GNU {long}, version {v}", f"GNU {long} v{v}", f"GNU {long} v{float(v)}", f"{short}v{v}",
                               *(f"{short}-{float(v)}{later}" for later in ("", "-only", "-or-later", "+")))
       for short, long, v in GNU},
    **{f"CC-{kind}-4.0": (f"CC {kind} 4.0", f"CC-{kind}-4.0",
                          f"Creative Commons {words} 4.0 International License")
       for kind, words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                           ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                           ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"))},
    "CC0-1.0": ("CC0 1.0", "CC0-1.0", "CC0 1.0 Universal"),
}
NOTICES = ("Licensed under {}", "Licensed under the {}", "SPDX-License-Identifier: {}", "License: {}")
#: Notices that the licences ask for at the top of source files. They are paragraphs, or lines of them that say enough.
_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License")'
_COMPLY = "; you may not use this file except in compliance with the License."
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_COPY = " If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
HEADERS = [
    *(("Apache-2.0", _APACHE + more) for more in (
        "", _COMPLY, *(_COMPLY + " You may obtain a copy of the License at" + at
                       for at in ("", " http://www.apache.org/licenses/LICENSE-2.0")))),
    ("MPL-2.0", _MOZILLA), ("MPL-2.0", _MOZILLA + _COPY),
    *((f"{short}-{float(v)}", f"This {work} is free software; you can redistribute it and/or modify it under the terms of "
       f"the GNU {long} as published by the Free Software Foundation; {version.format(v)}")
      for short, long, v in GNU for work in ("program", "library", "software", "file")
      for version in ("either version {} of the License, or (at your option) any later version.",
                      "either version {}, or (at your option) any later version.",
                      "version {} of the License.", "version {}.")),
]

#: Phrases that all mean "licensed under".
UNDER = (r"\b(?:this (?:work|software|project|file|text|document|program) (?:is|was) )?"
         r"(?:released|distributed|published|available|licensed) under\b")
#: Applied in this order to each lower-cased line: what is replaced, and by what.
CANONICAL = (
    (r"^[^\p{L}]*(?:copyright\s*(?:\(c\)|©|\d{4})|\(c\)|©).*$", ""),
    (r"licen[cs]", "licens"),
    (UNDER, "licensed under"),
    (r"https?://(?:www\.)?", ""),
    (r"[^\p{L}\p{N}]+", " "),
)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in the form in which equal licence texts are equal strings."""
    def canonical(line: Column) -> Column:
        for pattern, to in CANONICAL:
            line = F.regexp_replace(line, pattern, to)
        return F.trim(line)

    return F.transform(F.split(F.lower(text), "\n"), canonical)


def _joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def whole_digest(lines: Column) -> Column:
    """The digest of a whole text."""
    return F.sha2(_joined(lines), 256)


def passage_digest(lines: Column) -> Column:
    """The digest by which passages are looked up; lines may break anywhere, also within a phrase of ``UNDER``."""
    return F.sha2(F.regexp_replace(_joined(lines), UNDER, "licensed under"), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digest and licence of every known text; some hundred rows."""
    texts = [*FULL_TEXTS, *long_texts(), *HEADERS, *((name, notice.format(words)) for name, all_words in NAMES.items()
                            for notice, words in product(NOTICES, all_words))]
    return spark.createDataFrame(texts, "license string, text string").select(
        passage_digest(canonical_lines(F.col("text"))).alias("digest"), "license").dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, license (of the whole text, or null), notices, text_digest.

    ``notices`` are the distinct licences that single lines or paragraphs name, sorted. Null and empty texts
    have neither. Rows that share an id stay separate.
    """
    lines = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{doc_id}`").alias("doc_id"),
                        canonical_lines(text_of(text)).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), passage_digest(F.col("lines")).alias("digest"))
    single = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest")))
    blocks = F.transform(F.split(F.array_join("lines", "\n"), "\n\n+"), lambda block: F.split(block, "\n"))
    paragraphs = F.transform(F.filter(blocks, lambda block: F.size(block) > 1), lambda block: F.struct(
        F.lit(False).alias("whole"), passage_digest(block).alias("digest")))
    units = lines.select("row", "doc_id", whole_digest(F.col("lines")).alias("text_digest"), F.inline(F.concat(F.array(whole), single, paragraphs)))
    found = units.join(F.broadcast(known_licenses(docs.sparkSession)), "digest", "left").filter(
        F.col("whole") | F.col("license").isNotNull())
    return found.groupBy("row", "doc_id", "text_digest").agg(
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices")).select(
            "doc_id", "license", "notices", "text_digest")
