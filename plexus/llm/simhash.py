"""SimHash near-duplicates through an inverted index of positional bytes.

A document's 64-bit fingerprint has eight bytes. Fingerprints that differ in at
most three bits differ in at most three bytes, so they share at least five of
the eight bytes in place. Five of eight put three or more into one half of the
fingerprint, so the index lists fingerprints by every three bytes of a half:
eight lists a fingerprint. Within a list the shared bytes of a pair are
tallied, pairs under the guaranteed five are dropped, and the rest is verified
bit by bit. Equal fingerprints are one entry of the index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.frames import map_rows, stored, text_key, unused
from plexus.operators.components import connected_components

HASH_SEED = 42
MOST_IN_CELL = 2048


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs other than ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; one without words has the
    fingerprint zero. A bit is set if over half of the shingles' hashes have it.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in rows], "<u8")
    set_in = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):  # the bits take 64 bytes a shingle
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, key, fingerprint`` for ``doc_id, key, text``."""
    def make():
        return lambda docs: {"doc_id": docs["doc_id"], "key": docs["key"],
                             "fingerprint": [fingerprint(t, shingle_words) for t in docs["text"]]}

    return map_rows(docs.select("doc_id", "key", "text"), "doc_id BIGINT, key BIGINT, fingerprint BIGINT", make)


def close_pairs(prints: np.ndarray, cell: np.ndarray, bits: int) -> np.ndarray:
    """Links that connect all fingerprints of a cell within ``bits`` bits.

    ``cell`` is sorted. Every pair of a cell is compared, but a pair is only
    returned if the pairs before it do not connect it yet, so a cell of n
    fingerprints returns fewer than n links.
    """
    group = np.arange(len(prints))
    links = []
    for shift in range(1, len(prints)):
        left = np.flatnonzero(cell[shift:] == cell[:-shift])
        if not len(left):
            break
        apart = prints[left] ^ prints[left + shift]
        shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        left, apart = left[shared >= 8 - bits], apart[shared >= 8 - bits]
        # Unsigned, since the bits of a negative number would be its absolute value's.
        left = left[np.bitwise_count(apart.view(np.uint64)) <= bits]
        while len(left := left[group[left] != group[left + shift]]):
            # Each group takes one smaller group it touches; the rest is looked at again.
            a, b = group[left], group[left + shift]
            high, first = np.unique(np.maximum(a, b), return_index=True)
            links.append(np.stack([prints[left[first]], prints[left[first] + shift]], axis=1))
            onto = np.arange(len(prints))
            onto[high] = np.minimum(a, b)[first]
            while (onto != onto[onto]).any():
                onto = onto[onto]
            group = onto[group]
    return np.concatenate(links) if links else np.empty((0, 2), np.int64)


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints within ``bits`` bits.

    A list of the index with over ``MOST_IN_CELL`` entries is dealt into blocks,
    and each pair of blocks becomes a cell of its own, so no task compares more
    than two blocks at once and nothing is left out.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the index guarantees five shared bytes for up to 3 bits only")
    triples = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
    masks = [sum(0xFF << 8 * i for i in t) for t in triples]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    listed = prints.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("triple", "bytes"))
    sizes = listed.groupBy("triple", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / MOST_IN_CELL).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (listed.join(stored(sizes, "byte-lists"), ["triple", "bytes"]).withColumn("blocks", blocks)
             .withColumn("own", own)
             .select("fingerprint", "triple", "bytes",
                     F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
                         F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))).alias("cell"))
             .select("fingerprint", F.xxhash64("triple", "bytes", "cell").alias("cell")))

    def compare(batches):
        # A partition is sorted by cell; a cell can run on into the next batch.
        rest = pa.table({"fingerprint": pa.array([], pa.int64()), "cell": pa.array([], pa.int64())})
        for batch in [*batches, None]:
            rows = rest if batch is None else pa.concat_tables([rest, pa.table(batch).cast(rest.schema)])
            cell, found = rows["cell"].to_numpy(), rows["fingerprint"].to_numpy()
            whole = len(cell) if batch is None or not len(cell) else np.searchsorted(cell, cell[-1])
            links = close_pairs(found[:whole], cell[:whole], bits)
            yield pa.record_batch({"a": links[:, 0], "b": links[:, 1]})
            rest = rows.slice(whole)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a BIGINT, b BIGINT")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id, key, fingerprint, component, component_id`` for rows of ``doc_id, key, text``.

    Documents link if their fingerprints differ in at most ``bits`` bits.
    ``component`` names the documents that such links connect, and
    ``component_id`` is the smallest id among them (null ids passed over).
    Documents without words all have the fingerprint zero, and link like any
    other. Every row gets a result, repeated or not.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    linked = connected_components(near_links(distinct.select("fingerprint"), bits))
    grouped = (distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = stored(grouped.join(least, "component").select("fingerprint", "component", "component_id"), "classes")
    return (prints.join(classes, "fingerprint")
            .select("doc_id", "key", "fingerprint", "component", "component_id"))


def one_of_each(docs: DataFrame, shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, one stays.

    Needs ``doc_id`` and ``text`` and keeps all columns. The row with the
    smallest id stays (null ids last, then by a hash of the text); of rows alike
    in id and text, any one.
    """
    key, repeated = unused(docs, "text_key"), unused(docs, "repeated_row")
    found = stored(near_duplicates(docs.select("doc_id", "text", text_key().alias("key")), shingle_words, bits)
                   .select("doc_id", "key", "component"), "components")
    first = found.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select("first.key")
    rows = found.groupBy("key").agg((F.count(F.lit(1)) > 1).alias(repeated))
    stay = stored(first.distinct().join(rows, "key").withColumnRenamed("key", key), "first-documents")
    kept = docs.withColumn(key, text_key()).join(stay, key)
    return (kept.where(~F.col(repeated)).unionByName(kept.where(repeated).dropDuplicates([key]))
            .select(*docs.columns))
