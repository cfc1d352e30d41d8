"""Documents that are a known licence text, by the digest of a canonical form.

The canonical form ignores case, punctuation, white space, copyright lines
and equivalent spellings, so reformatted copies of a licence share one
digest.  Only digests meet in the join, never texts.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import read_table

#: Spellings that licence texts use for the same word.
EQUIVALENTS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "cancelled": "canceled", "copyright holder": "copyright owner", "favour": "favor",
    "fulfil": "fulfill", "initialise": "initialize", "judgement": "judgment", "labour": "labor", "licence": "license",
    "noncommercial": "non commercial", "organisation": "organization",
    "practise": "practice", "recognise": "recognize", "sublicence": "sublicense", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful",
}
#: Short public licences and the one-line notices that stand for long ones; the long texts are in ``licence_texts``.
KNOWN = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
}


#: Titles that stand above texts which do not contain their own.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"), "ISC": ("ISC License", "The ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License"),
}
#: Where the advice on using a licence starts, which copies often leave out.
ADVICE = r"(?m)^\s*(?:APPENDIX: How to apply|How to Apply These Terms|ADDENDUM: How to use)"


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of all known licences, in each form in which they are usually copied."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    found = []
    for name, text in [*KNOWN.items(), *((f.stem, f.read_text(encoding="utf-8")) for f in files)]:
        heads = ["", *TITLES.get(name, ())]
        if name in TITLES:
            heads += [f"{h}\nAll rights reserved." for h in heads]
        for body in {text, re.split(ADVICE, text)[0]}:
            found += [(name, f"{h}\n{b}") for h in heads for b in {body, body.replace("http://", "https://"), body.replace("https://", "http://")}]
    return found


#: A line that names who holds the rights, and since when; a sentence about copyright is none.
NOTICE = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[\s:,]*(?:\(c\)|©|[<\[{]?(?:[0-9]{4}|year|yyyy))|(?:\(c\)|©)\s*[0-9]{4})"
          r"[^\n]*$")


def canonical_digest(text: Column, notices: bool = False) -> Column:
    """SHA-256 of the canonical form, with or without copyright notices; null for
    null texts and texts without a word."""
    plain = F.lower(text) if notices else F.regexp_replace(F.lower(text), NOTICE, " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for word, same in EQUIVALENTS.items():
        plain = F.replace(plain, F.lit(f" {word}"), F.lit(f" {same}"))
    return F.sha2(F.nullif(F.trim(plain), F.lit("")), 256)


def known_licences(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``(digest, licence)``: one row for each canonical form, with and without notices."""
    rows = spark.createDataFrame(list(texts.items()) if texts else known_texts(), "licence string, text string")
    forms = F.array(*[canonical_digest(F.col("text"), notices) for notices in (False, True)])
    return rows.select("licence", F.explode(forms).alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, digest, licence)`` for every row; ``licence`` is null where no known text matches.

    Copies usually name other holders, so notices are left out at first.  Where
    lines were joined, a notice no longer ends with its line: then the whole text
    must match, the licence's own notices included.  Null and wordless texts have
    no digest; repeated rows match alike; empty tables are fine.
    """
    found = docs.select("doc_id", canonical_digest(F.col("text")).alias("digest"),
                        canonical_digest(F.col("text"), notices=True).alias("whole"))
    whole = known.select(F.col("digest").alias("whole"), F.col("licence").alias("_whole_"))
    return (found.join(known, "digest", "left").join(whole, "whole", "left")
            .select("doc_id", "digest", F.coalesce("licence", "_whole_").alias("licence")))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known licence, if any, that each whole document is."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))
