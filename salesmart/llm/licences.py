"""Known licences, found by the digest of a document's normalised text.

Copies of a licence differ in letter case, punctuation, layout, copyright lines and the
spelling of some words. All of that is normalised away; what remains is digested and
looked up among the digests of the known licences. The lines of a document are looked up
likewise, among the one-line notices that put a work under a licence.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as the same word, written without punctuation.
SAME_WORD = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "favour": "favor",
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
#: Whole lines that put a document under a licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
}
#: Copyright notices: the word or sign at the start of a line, then a sign or a year (or the place for one). A notice
#: ends with its line, or before the permission that GNU licences add to it. Their sample notices go wherever they stand.
COPYRIGHT_NOTICE = (
    r"(?i)copyright\s+\(c\)\s+<?year>?\s+<?name\s+of\s+author>?"
    r"|(?m:^)[^\p{L}\p{N}\n]*(?:copyright[\s:]*(?:©|\(c\)|[\[<{(]?(?:\d{4}|year|yyyy)\b)|©|\(c\)\s*(?:copyright\b|\d{4}))(?:(?:[^\n]|\n(?!\s*\n)){0,400}?(?=everyone\s+is\s+permitted)|[^\n]*)"
    r"|(?m:^)[^\p{L}\p{N}\n]*all rights reserved\b[^\p{L}\n]*(?m:$)"
)


def canonical(text: Column) -> Column:
    """The lines of the text in lower case, without copyright lines, as words of letters and digits.

    Every word has blanks of its own on both sides, so that neighbours are replaced alike.
    """
    plain = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), COPYRIGHT_NOTICE, " ")
    plain = F.concat(F.lit(" "), F.replace(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}\n]+", "  "), F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelling, word in SAME_WORD.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {word} "))
    return plain


def digest(canonical_text: Column) -> Column:
    """SHA-256 of the canonical words; null when there are none."""
    words = F.trim(F.regexp_replace(canonical_text, r"[ \n]+", " "))
    return F.when(words != "", F.sha2(words, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts and notices of this package: rows (licence, text, notice)."""
    folder = files("salesmart.llm") / "licence_texts"
    texts = [(p.name.removesuffix(".txt"), p.read_text("utf-8"), False) for p in folder.iterdir() if p.name.endswith(".txt")]
    lines = [(name, line, True) for name, notices in NOTICES.items() for line in notices]
    return spark.createDataFrame(sorted(texts + lines), "licence string, text string, notice boolean")


def find_licences(docs: DataFrame, licences: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Name the licence whose text a document is, and those that its lines put it under.

    Returns one row per distinct id: the id, ``digest`` of the canonical text (null for a
    null text or one without letters and digits), ``licence`` (null if the digest is
    unknown; the first by name if several licences share it) and ``notices`` (licences
    named by single lines, sorted; empty if none). Rows that repeat an id are taken together.
    """
    known = licences.select(digest(canonical(F.col("text"))).alias("digest"), "notice", "licence").filter("digest is not null")
    known = known.groupBy("digest", "notice").agg(F.min("licence").alias("licence"))
    # Canonical text is bound once, by the outer transform, for the whole and its lines.
    units = F.transform(
        F.array(canonical(F.col(text_column))),
        lambda whole: F.concat(
            F.array(F.struct(F.lit(False).alias("notice"), digest(whole).alias("digest"))),
            F.transform(F.coalesce(F.split(whole, "\n"), F.array().cast("array<string>")), lambda line: F.struct(F.lit(True).alias("notice"), digest(line).alias("digest"))),
        ),
    )[0]
    found = docs.select(F.col(id_column).alias("id"), F.inline(units)).join(known, ["digest", "notice"], "left").filter("not notice or licence is not null")
    return found.groupBy("id").agg(
        F.min(F.when(~F.col("notice"), F.col("digest"))).alias("digest"),
        F.min(F.when(~F.col("notice"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(F.col("notice"), F.col("licence")))).alias("notices"),
    ).withColumnRenamed("id", id_column)
