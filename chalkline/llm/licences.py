"""Find licence texts and notices by canonical digest.

A text is reduced to a canonical form in which case, punctuation, copyright lines and
equivalent spellings no longer matter; its digest is then looked up among those of known
licences. Whole documents and each of their lines are looked up the same way.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.common import documents

# Notices that name a licence in one line.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "This work is licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This work is licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under CC BY-NC 4.0.",
        "Released under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
}
# Spellings, or stems of them, that count as the same.
SAME_SPELLINGS = {
    "licence": "license", "sub licens": "sublicens", "organis": "organiz", "favour": "favor", "whilst": "while",
    "dgement": "dgment", "copyright holder": "copyright owner", "non commercial": "noncommercial",
    "per cent": "percent", "https": "http",
}
# A line that only names the owner: the word or sign, then a year or a blank to fill in.
COPYRIGHT_LINE = r"^(?:copyright|c|©)(?: c| ©)?(?: .*)?(?: \d{4}| year| yyyy)\b"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case, with single spaces for punctuation and one spelling for each word."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n\r©]+", " ")
    for spelling, same in SAME_SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(same))
    return F.transform(F.split(plain, r"\r\n|\r|\n"), lambda line: F.trim(line))


def whole_text(lines: Column) -> Column:
    """Canonical lines as one text, without empty lines and copyright lines."""
    return F.array_join(F.filter(lines, lambda x: (x != "") & ~x.rlike(COPYRIGHT_LINE)), " ")


def known_digests(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """licence and digest of each known text; by default the notices above and the full texts beside this module."""
    if texts is None:
        full = {p.stem: [p.read_text()] for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
        texts = {k: [*full.get(k, []), *NOTICES.get(k, [])] for k in sorted({*full, *NOTICES})}
    pairs = [F.struct(F.lit(k).alias("licence"), F.lit(t).alias("text")) for k, v in texts.items() for t in v]
    table = spark.range(1).select(F.inline(F.array(*pairs)))
    return table.select("licence", F.sha2(whole_text(canonical_lines(F.col("text"))), 256).alias("digest")).distinct()


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per match: doc_id, line (0 for the whole text, else the line's number), licence, digest.

    Texts that are null or have no letters or digits match nothing. A document of one line matches
    as a whole text only. Repeated rows match each for itself; a text known under several licences gives a row for each.
    """
    known = known_digests(docs.sparkSession) if known is None else known
    # The lines are computed once per document: a generator's output is never inlined again.
    lines = docs.select("doc_id", F.explode(F.array(canonical_lines(F.col("text")))).alias("lines"))
    whole = F.array(whole_text(F.col("lines")))
    units = lines.select("doc_id", F.posexplode(F.when(F.size("lines") > 1, F.concat(whole, "lines")).otherwise(whole)).alias("line", "words"))
    units = units.where("words <> ''")
    return units.select("doc_id", "line", F.sha2("words", 256).alias("digest")).join(known, "digest").select(
        "doc_id", "line", "licence", "digest")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every known licence text or notice in the documents."""
    return find_licences(documents(spark, root))
