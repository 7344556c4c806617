"""Benchmark passages in documents, found by a set join on rare word shingles.

An item leaks where a document holds one of its windows, ten words in a row.
A window is a set of word shingles, and a document that contains the window
contains all of them. So it is enough to look for one, its necessary prefix
when the shingles are ordered by rarity: the one that documents use least. A
window with a shingle that no document has is not looked for at all. Where a
document has the rare shingle, its place there and in the window say where the
window would begin and end; the words between are then compared one by one.

Documents are read twice, once to count the items' shingles and once to find
the rare ones. Both times only shingles marked in a table of fixed size leave
the task, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plexus.llm.frames import map_rows, stored

SHINGLE_WORDS = 3
#: Shingles are marked by the first bits of their hash.
MARK_BITS = 24
PART_BYTES = 1 << 22
LONG_WORD = 64
#: Masks for the first 0 to 8 of eight bytes.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Bytes of words, with A-Z in lower case; all others become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Words:
    """Words in a row: their text with single bytes between them, and where each one starts and stops."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, own: slice) -> list[str]:
        starts, stops = self.starts[own], self.stops[own]
        return self.data[starts[0]:stops[-1]].decode().split() if len(starts) else []

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, from eight of its bytes at a time."""
        found = (self.stops - self.starts).astype(np.uint64)
        bytes_from = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))
        left, at = np.arange(len(self)), self.starts
        for _ in range(LONG_WORD // 8):
            rest = self.stops[left] - at
            found[left] = mixed(found[left] ^ bytes_from[at] & FIRST_BYTES[np.minimum(rest, 8)])
            left, at = left[rest > 8], at[rest > 8] + 8
            if not len(left):
                return found
        for word in left:
            found[word] = xxhash.xxh64_intdigest(self.data[self.starts[word]:self.stops[word]])
        return found


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with their bits spread over all places."""
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def word_parts(text: str | None, reach: int = 0) -> Iterator[tuple[int, Words]]:
    """The words of a text, a few million bytes at a time.

    Yields the number of each part's first word, and its words. A part starts
    with the last ``reach`` words of the one before it.
    """
    data = (text or "").encode().translate(LETTERS)
    begin, first, done = 0, 0, 0
    while begin < len(data):
        stop = data.find(b" ", done + PART_BYTES)
        done = len(data) if stop < 0 else stop
        part = data[begin:done]
        inside = np.frombuffer(b" " + part + b" ", np.uint8) != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        words = Words(part, edges[::2], edges[1::2])
        yield first, words
        if done == len(data):
            return
        shared = min(reach, len(words))
        begin += int(words.starts[-shared]) if shared else len(part)
        first += len(words) - shared


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` words in a row, from the words' own hashes."""
    found = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for place in range(size):
        found = mixed(found ^ hashes[place:place + len(found)])
    return found


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id, words, size, shingles`` of every window of every item.

    An item of fewer words than a window is one window; one without words has
    none. ``size`` is the number of words in the window's shingles.
    """
    def make():
        def cut(items: dict) -> dict:
            out = {"item_id": [], "words": [], "size": [], "shingles": []}
            for item_id, text in zip(items["item_id"], items["text"]):
                for first, words in word_parts(text, window - 1):
                    length = window if first else min(window, len(words))
                    size = min(SHINGLE_WORDS, length)
                    shingles = shingle_hashes(words.hashes(), size).view(np.int64).tolist()
                    for start in range(len(words) - length + 1 if words else 0):
                        out["item_id"].append(item_id)
                        out["words"].append(words[start:start + length])
                        out["size"].append(size)
                        out["shingles"].append(shingles[start:start + length - size + 1])
            return out
        return cut

    return map_rows(items.select("item_id", "text"), "item_id BIGINT, words ARRAY<STRING>, size INT, shingles ARRAY<BIGINT>",
                    make, rows=100)


def marks(shingles: DataFrame) -> bytes:
    """A bit for each possible start of a hash, set for those in the column ``shingle``."""
    found = shingles.select(F.shiftrightunsigned("shingle", 64 - MARK_BITS).cast("int").alias("mark")).distinct().toArrow()
    table = np.zeros(1 << MARK_BITS, bool)
    table[found["mark"].to_numpy()] = True
    return np.packbits(table).tobytes()


def marked(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.flatnonzero(table[hashes >> np.uint64(64 - MARK_BITS)])


def shingle_counts(docs: DataFrame, sizes: list[int], table: bytes) -> DataFrame:
    """``shingle, n``: how often the documents use each marked shingle."""
    def make():
        known = np.unpackbits(np.frombuffer(table, np.uint8)).view(bool)

        def count(docs: dict) -> dict:
            found = [np.zeros(0, np.uint64)]
            for text in docs["text"]:
                for _, words in word_parts(text, SHINGLE_WORDS):
                    hashes = words.hashes()
                    for size in sizes:
                        shingles = shingle_hashes(hashes, size)
                        found.append(shingles[marked(shingles, known)])
            shingles, n = np.unique(np.concatenate(found), return_counts=True)
            return {"shingle": shingles.view(np.int64), "n": n}
        return count

    return map_rows(docs.select("text"), "shingle BIGINT, n BIGINT", make).groupBy("shingle").agg(F.sum("n").alias("n"))


def rare_places(docs: DataFrame, sizes: list[int], table: bytes, window: int) -> DataFrame:
    """``doc_id, n_words, found`` of every document.

    ``found`` has the marked shingles, the number of their first word, and the
    words around them with the number of the first.
    """
    def make():
        known = np.unpackbits(np.frombuffer(table, np.uint8)).view(bool)

        def find(docs: dict) -> dict:
            out = {"doc_id": docs["doc_id"], "n_words": [], "found": []}
            for text in docs["text"]:
                n_words, found = 0, []
                for first, words in word_parts(text, 2 * window):
                    n_words, hashes = first + len(words), words.hashes()
                    for size in sizes:
                        shingles = shingle_hashes(hashes, size)
                        for at in marked(shingles, known).tolist():
                            start = max(0, at + size - window)
                            found.append({"shingle": int(shingles[at].view(np.int64)), "at": first + at, "start": first + start,
                                          "words": words[start:at + window]})
                out["n_words"].append(n_words)
                out["found"].append(found)
            return out
        return find

    return map_rows(docs.select("doc_id", "text"), "doc_id BIGINT, n_words BIGINT, "
                    "found ARRAY<STRUCT<shingle: BIGINT, at: BIGINT, start: BIGINT, words: ARRAY<STRING>>>", make, rows=200)


def leaked_words(spans: DataFrame) -> DataFrame:
    """``key, n_hit``: words inside any span ``start, stop`` of a key, each counted once."""
    before = Window.partitionBy("key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0)))
    return (spans.select("key", F.greatest(F.col("stop") - reached, F.lit(0)).alias("fresh"))
            .groupBy("key").agg(F.sum("fresh").alias("n_hit")))


def leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> tuple[DataFrame, DataFrame]:
    """Where documents hold windows of benchmark items.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns two tables: ``key, doc_id, n_words`` with a row for each document,
    and ``key, start, stop, item_ids`` with a row for each place that holds a
    window, ``stop`` excluded.

    Words are runs of ASCII letters, digits and non-ASCII characters, and A-Z
    count as lower case. Null and empty texts have no words, so they neither
    leak nor match. Repeated documents each have their own key; items that
    share an id count as one, and those without an id have places but no id
    in ``item_ids``.
    """
    cut = stored(item_windows(items, window), "item-windows")
    windows = cut.groupBy("words").agg(F.first("size").alias("size"), F.first("shingles").alias("shingles"),
                                       F.collect_set("item_id").alias("item_ids"))
    sizes = sorted(r[0] for r in cut.select("size").distinct().collect())
    of_items = cut.select(F.explode("shingles").alias("shingle"))
    counts = shingle_counts(docs, sizes, marks(of_items))
    rarest = (windows.select("words", "item_ids", F.size("shingles").alias("all"), F.posexplode("shingles").alias("offset", "shingle"))
              .join(counts, "shingle")
              .groupBy("words").agg(F.count(F.lit(1)).alias("known"), F.first("all").alias("all"), F.first("item_ids").alias("item_ids"),
                                    F.min(F.struct("n", "shingle", "offset")).alias("rarest"))
              .where(F.col("known") == F.col("all"))
              .select("item_ids", F.col("words").alias("window"), "rarest.shingle", "rarest.offset"))
    rarest = stored(rarest, "rare-shingles")
    places = stored(rare_places(docs, sizes, marks(rarest), window).select(F.monotonically_increasing_id().alias("key"), "*"),
                    "rare-places")
    start = F.col("at") - F.col("offset")
    stop = start + F.size("window")
    spans = (places.select("key", "n_words", F.inline("found").alias("shingle", "at", "first", "words")).join(rarest, "shingle")
             .where((start >= F.col("first")) & (stop <= F.col("n_words")))
             .where(F.slice("words", (start - F.col("first") + 1).cast("int"), F.size("window")) == F.col("window"))
             .select("key", start.alias("start"), stop.alias("stop"), "item_ids"))
    return places.select("key", "doc_id", "n_words"), spans


def contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` of every document; see :func:`leaks`.

    ``n_hit`` counts the words inside any place that holds a window, and
    ``item_ids`` are the items found, in no order; a clean document has 0 and
    an empty list.
    """
    every, spans = leaks(docs, items, window)
    spans = stored(spans, "leaks")
    found = (spans.select("key", F.explode("item_ids").alias("item_id")).groupBy("key")
             .agg(F.collect_set("item_id").alias("item_ids")))
    return (every.join(leaked_words(spans), "key", "left").join(found, "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids")))
