"""Finding licence texts by the digest of their canonical form.

Texts that differ only in case, punctuation, line breaks, copyright lines, names of holders or equivalent
spellings have the same canonical form.  A run of lines that begins and ends with the words of a known
licence is compared with every known one in one hash join, so a licence is found alone as well as inside a
longer text, however its lines are broken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm.common import read

#: Full licence texts and file headers, without titles; a file's name begins with the licence identifier.
TEXTS = Path(__file__).parent / "license_texts"
#: Short notices by licence identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("LicenseRef-proprietary", "All rights reserved."),
]
#: Spellings that mean the same in a licence, in lower case and without punctuation, each as old and new.
SPELLINGS = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("isation", "ization"),
    ("copyright holder", "copyright owner"),
    ("non commercial", "noncommercial"),
    ("per cent", "percent"),
    ("https", "http"),
]
#: Parts of a canonical text that may differ, such as names of holders and numbers of list items.
VARIABLE_PARTS = [
    (r"\b\d (?=redistributions |neither the name)", ""),
    (r"neither the names? of .{1,300}? (?=may be used to endorse)", "neither name "),
    (r"this software is provided by .{1,200}? (?=as is )", "this software is provided "),
    (r"in no event shall .{1,200}? (?=be liable )", "in no event shall any "),
]
COPYRIGHT_LINE = r"^[^\p{L}\p{N}]*(copyright|©|\(c\)).*(©|\(c\)|\d{4})"
#: Stands before a canonical copyright line.
COPYRIGHT = "©"
#: So many words at each end of a licence tell where it may begin and end.
END_WORDS = 8


def one_spelling(plain: Column) -> Column:
    for old, new in SPELLINGS:
        plain = F.replace(plain, F.lit(old), F.lit(new))
    return plain


def canonical_lines(text: Column) -> Column:
    """Lines in lower case, one spelling of each word, single blanks for punctuation; copyright lines marked."""

    def line(written: Column) -> Column:
        plain = one_spelling(F.trim(F.regexp_replace(written, r"[^\p{L}\p{N}]+", " ")))
        return F.when(written.rlike(COPYRIGHT_LINE), F.concat(F.lit(COPYRIGHT), plain)).otherwise(plain)

    return F.transform(F.split(F.lower(text), "\n"), line)


def joined(lines: Column, separator: str = " ") -> Column:
    """All but the copyright lines."""
    return F.array_join(F.filter(lines, lambda line: (line != "") & ~line.startswith(COPYRIGHT)), separator)


def digest(canonical: Column) -> Column:
    """Digest of joined lines, which can hold a spelling of two words that a line break had parted."""
    canonical = one_spelling(canonical)
    for pattern, same in VARIABLE_PARTS:
        canonical = F.regexp_replace(canonical, pattern, same)
    return F.sha2(canonical, 256)


def license_texts() -> list[tuple[str, str]]:
    """Licence identifier and text of every short notice, file header and full licence."""
    return NOTICES + [(path.stem.split()[0], path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows (license_id, digest, opening, closing) of licence texts, by default of ``license_texts``.

    A text too short for two separate ends is all opening.
    """
    known = spark.createDataFrame(texts or license_texts(), "license_id string, text string")
    known = known.select("license_id", joined(canonical_lines(F.col("text"))).alias("text")).where("text <> ''")
    words = F.split("text", " ")
    long = F.size(words) > 2 * END_WORDS
    opening = F.when(long, F.array_join(F.slice(words, 1, END_WORDS), " ")).otherwise(F.col("text"))
    closing = F.when(long, F.array_join(F.slice(words, -END_WORDS, END_WORDS), " ")).otherwise("")
    return known.select("license_id", digest(F.col("text")).alias("digest"), opening.alias("opening"), closing.alias("closing")).distinct()


def whole_lines(words: str) -> str:
    """Pattern of words that begin a line, whatever line breaks are between them."""
    return "^" + re.escape(words).replace("\\ ", "[ \\n]")


def runs(pieces: list[tuple[int, str]], ends: list[tuple[re.Pattern, bool]]) -> Iterator[tuple[int, int, str]]:
    """Runs of pieces, as first and last index and text, that begin and end like a licence."""
    text = "\n".join(piece for _, piece in pieces)
    for pattern, closes in ends:
        start = None
        for found in pattern.finditer(text):
            if found.lastgroup == "opening":
                start = found.start()
            if start is not None and (found.lastgroup == "closing" or not closes):
                first = text.count("\n", 0, start)
                yield first, first + text.count("\n", start, found.end()), text[start : found.end()].replace("\n", " ")
                start = None


def candidates(lines: list[str], ends: list[tuple[re.Pattern, bool]]) -> Iterator[tuple[int, str]]:
    """Line number and canonical text of whatever may be a licence; line 0 is the whole text.

    A notice can also begin at any word of a copyright line, after the statement itself.
    """
    numbered = [(n, line) for n, line in enumerate(lines, 1) if line]
    plain = [(n, line) for n, line in numbered if line[0] != COPYRIGHT]
    for first, last, text in runs(plain, ends):
        whole = last - first + 1 == len(plain)
        if whole:
            yield 0, text
        if not whole or first == last:
            yield plain[first][0], text
    if len(plain) == len(numbered):
        return
    claims = {n for n, line in numbered if line[0] == COPYRIGHT}
    pieces = [(n, part) for n, line in numbered for part in (line[1:].split() if n in claims else [line])]
    for first, last, text in runs(pieces, ends):
        if pieces[first][0] in claims:
            if all(n in claims for n, _ in pieces[:first] + pieces[last + 1 :]):
                yield 0, text
            yield pieces[first][0], text


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Rows (doc_id, line, license_id) for each licence found; line 0 is the whole text.

    A licence begins and ends with a line, or follows a copyright statement, and is found at the line where
    it begins.  One that is the whole text, copyright statements aside, is found as line 0, and as its line
    too if it has only one.  Null, empty and blank texts hold none; repeated licences and repeated rows are
    found each.  Other columns play no part.
    """
    pairs = sorted({(r["opening"], r["closing"]) for r in known.select("opening", "closing").collect()})
    openings = "|".join(sorted({whole_lines(opening) for opening, _ in pairs})) or "(?!)"

    def both(opening: str, closing: str) -> str:
        if not closing:
            return f"(?P<opening>{whole_lines(opening)}$)"
        return f"(?P<opening>{whole_lines(opening)}\\b)|(?P<closing>\\b{whole_lines(closing)[1:]}$)"

    @F.arrow_udf("array<struct<line: int, text: string>>")
    def find(texts: pa.Array) -> pa.Array:
        ends = [(re.compile(both(*pair), re.MULTILINE), bool(pair[1])) for pair in pairs]
        found = [[{"line": n, "text": text} for n, text in candidates(lines, ends)] for lines in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("line", pa.int32()), ("text", pa.string())])))

    # As the output of a generator, the lines are made once, not again for each use below.
    lines = F.explode(F.array(canonical_lines(F.col("text")))).alias("lines")
    rows = documents.where("text IS NOT NULL").select("doc_id", lines)
    claimed = F.exists("lines", lambda line: line.startswith(COPYRIGHT))
    rows = rows.where(claimed | joined(F.col("lines"), "\n").rlike(f"(?m){openings}"))
    rows = rows.select("doc_id", F.explode(find("lines")).alias("found"))
    rows = rows.select("doc_id", "found.line", digest(F.col("found.text")).alias("digest"))
    return rows.join(known.select("license_id", "digest").distinct(), "digest").select("doc_id", "line", "license_id")


def run_document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Licences found in every document, alone or inside a longer text."""
    return scan_licenses(read(spark, source, "documents"), known_licenses(spark))
