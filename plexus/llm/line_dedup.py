"""Removal of repeated passages by overlapping windows of three lines or sentences.

Lines of over ``PART_WORDS`` words are cut into sentences, and sentences into
parts of that many words, so that a passage of over 50 words on whole lines has
three parts even if it is a single line. Every three consecutive parts with
text are hashed together. A window found more than once in the corpus keeps its
first occurrence; the parts that its later occurrences cover are merged for
each document and removed. Each removed part has an equal one earlier in the
corpus, so no distinct line is lost.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.frames import map_rows, stored, text_key, unused

WINDOW_PARTS, PART_WORDS = 3, 16
SPACES = " \t\n\v\f\r"
#: Words up to one that ends a sentence, with the white space around them.
PART = re.compile(rf"\s*+(?:\S++(?<![.!?])\s++){{0,{PART_WORDS - 1}}}\S++\s*+", re.ASCII)


def line_parts(line: str) -> list[str]:
    """A line as a whole, or a long one in parts that join to it."""
    return PART.findall(line) if line.count(" ") >= PART_WORDS and line.strip(SPACES) else [line]


def part_windows(docs: DataFrame) -> DataFrame:
    """``hash, at``: one row a window, ``at`` naming its document and first part.

    Takes ``doc_id, key, text``. ``hash`` has 128 bits; parts without text are
    not numbered.
    """
    def make():
        from xxhash import xxh3_128_digest

        def windows(docs: dict) -> dict:
            out = {"hash": [], "doc_id": [], "key": [], "part": []}
            for doc_id, key, text in zip(docs["doc_id"], docs["key"], docs["text"]):
                hashes = []
                for line in (text or "").split("\n"):
                    parts = line_parts(line)
                    if len(parts) > 1:  # what follows a sentence on its line makes no difference
                        parts = [part.strip(SPACES) for part in parts]
                    hashes += [xxh3_128_digest(part.encode()) for part in parts if part.strip(SPACES)]
                n = max(0, len(hashes) - WINDOW_PARTS + 1)
                out["hash"] += [xxh3_128_digest(b"".join(hashes[i:i + WINDOW_PARTS])) for i in range(n)]
                out["doc_id"] += [doc_id] * n
                out["key"] += [key] * n
                out["part"] += range(n)
            return out
        return windows

    found = map_rows(docs.select("doc_id", "key", "text"), "hash BINARY, doc_id BIGINT, key BIGINT, part INT", make, rows=200)
    return found.select("hash", F.struct("doc_id", "key", "part").alias("at"))


def repeated_parts(docs: DataFrame) -> DataFrame:
    """``key, parts``: the numbers of the parts to remove from each document that has any."""
    windows = stored(part_windows(docs), "part-windows")
    first = stored(windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
                   .where("n > 1").drop("n"), "repeated-windows")
    later = windows.join(first, "hash").where(~F.col("at").eqNullSafe(F.col("first")))
    covered = F.sequence(F.col("at.part"), F.col("at.part") + WINDOW_PARTS - 1)
    return (later.select("at.key", F.explode(covered).alias("part"))
            .groupBy("key").agg(F.collect_set("part").alias("parts")))


def without_parts(text: str, gone: set[int]) -> str:
    """``text`` without the parts of these numbers; a line of which nothing is left goes with its break."""
    lines, number = [], 0
    for line in text.split("\n"):
        left = []
        for part in line_parts(line):
            has_text = bool(part.strip(SPACES))
            if not (has_text and number in gone):
                left.append(part)
            number += has_text
        if left:
            lines.append("".join(left))
    return "\n".join(lines)


def without_repeated_lines(docs: DataFrame, removed: str = "lines_removed") -> DataFrame:
    """``docs`` with later occurrences of three-part passages taken out of ``text``.

    Needs ``doc_id`` and ``text`` and keeps all other columns; ``removed`` counts
    the lines and parts of long lines taken out and replaces a column of that name. Occurrences are in
    order of ``doc_id`` (null first), then of the line. Rows alike in id and
    text count as one document: both keep what one would. A null text stays
    null, and a document of which nothing is left has an empty text.
    """
    key, gone = unused(docs, "text_key"), unused(docs, "gone_parts")
    parts = repeated_parts(docs.select("doc_id", "text", text_key().alias("key")))
    cut = parts.select(F.col("key").alias(key), F.col("parts").alias(gone))

    @F.pandas_udf("string")
    def rest(text: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_parts(t, set(p)) for t, p in zip(text, parts)], dtype=object)

    changed = F.col(gone).isNotNull()
    text = F.coalesce(rest(F.when(changed, F.col("text")), F.col(gone)), F.col("text"))
    return (docs.withColumn(key, text_key()).join(cut, key, "left")
            .withColumns({"text": text, removed: F.coalesce(F.size(gone), F.lit(0)).cast("bigint")})
            .select(*(c for c in docs.columns if c.lower() != removed.lower()), removed))
