"""Best-fit packing: whole documents into as few training sequences as possible.

Documents are dealt at random into groups of some thousands, and every group is
packed on its own by best-fit decreasing: longest piece first, each into the
open sequence with the least room that still holds it. A segment tree over the
remaining capacities finds that sequence in logarithmic time. With thousands of
pieces to choose from, a group leaves about as little room as one packing of
all documents would, while no task holds more than its group.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.frames import map_rows
from plexus.llm.token_ids import ID_TYPE, encoder

GROUP_DOCUMENTS, GROUP_PLACES = 4096, 1 << 18
PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


class OpenSequences:
    """A segment tree that counts the open sequences by their remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node //= 2

    def put(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least ``length``, and its room."""
        node = length + self.leaves
        while not self.open[node]:
            while node % 2:  # a right child, or the root: nothing larger beside it
                node //= 2
                if not node:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.at[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of every piece; no length exceeds ``capacity``."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    tree, sequences = OpenSequences(capacity), 0
    place, offset = [0] * len(lengths), [0] * len(lengths)
    for i in order:
        found = tree.take_tightest(lengths[i])
        if found is None:
            found = sequences, capacity
            sequences += 1
        place[i], room = found
        offset[i] = capacity - room
        if room > lengths[i]:
            tree.put(room - lengths[i], place[i])
    return place, offset


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document with its end id.

    ``ids`` are little-endian unsigned 32-bit. A document over ``capacity`` ids
    is cut into pieces of that length, of which the first may be shorter.
    """
    def make():
        encode, end, width = encoder(tokenizer_file).encode, end_id.to_bytes(4, "little"), ID_TYPE.itemsize

        def cut(docs: dict) -> dict:
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            for doc_id, text in zip(docs["doc_id"], docs["text"]):
                ids = encode(text or "") + end
                total = len(ids) // width
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity)
                    for name, value in zip(out, (doc_id, piece, start, stop - start,
                                                 ids[start * width:stop * width])):
                        out[name].append(value)
            return out
        return cut

    return map_rows(docs.select("doc_id", "text"), PIECES, make, rows=200)


def pack_pieces(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """``pieces`` with ``sequence_id, offset``, packed by their ``length`` in ``groups`` groups.

    All other columns move along, so pieces that carry little allow large groups.
    """
    columns = pieces.columns
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        place, offset = best_fit(group["length"].to_pylist(), capacity)
        first = group["dealt"][0].as_py() << 32
        return (group.select(columns).append_column("sequence_id", pa.array([first + p for p in place], pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("dealt").applyInArrow(pack, f"{schema}, sequence_id BIGINT, offset BIGINT")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Every piece of every document, with its sequence and its place there.

    Takes ``doc_id, text`` (other columns are ignored); a null text counts as
    empty and takes one end id. Returns ``doc_id, piece, start, length, ids,
    sequence_id, offset``; the offsets of a sequence follow each other without
    gaps from 0. Repeated ids and rows are packed as documents of their own.
    """
    groups = max(1, math.ceil(docs.count() / group_documents))
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity), capacity, groups)


def plan_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   group_documents: int = GROUP_PLACES) -> DataFrame:
    """As :func:`pack_documents`, with the checksum ``ids_crc32`` in place of the ids.

    Only lengths and checksums are shuffled, so the groups are large enough to
    leave no more room than one packing of all documents, but for one sequence
    a group at most.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces, capacity, max(1, math.ceil(docs.count() / group_documents)))
