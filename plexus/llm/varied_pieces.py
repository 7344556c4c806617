"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A BPE encoder merges neighbouring pieces, best score first, from an agenda of
candidate merges. Here each candidate that comes up is skipped with a given
probability, so that a model in training sees a word cut in varied ways. A
keyed hash decides, not a random generator: the same seed gives the same pieces
on any cluster, and after any lost task.

The draws differ for every document, place in it and candidate, so a word can be
cut in as many ways as its merges allow. Instead of one draw a candidate, one
draw tells how many candidates are merged before the next is skipped, which has
the same distribution. The model's own cut of a word is remembered, and serves
wherever no merge is skipped; all other words of some texts are cut together.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from array import array
from collections.abc import Iterable
from itertools import chain
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.frames import map_rows

MODEL_FILE = "piece_bpe_32k.model"
#: Longer words are cut anew each time; the others have fewer merges than a byte can count.
REMEMBERED_LETTERS = 255
#: Letters, with those that fill up shorter words, that are merged at once.
LETTERS_AT_ONCE = 65_536
#: Comes after every candidate merge.
NONE = np.iinfo(np.int64).max
SPACE = "▁"
#: No piece holds a line break, a space after another character, or a letter
#: with punctuation after it, so a text can be cut there at once. The raised 2
#: counts as no letter: one piece ends it with a full stop.
WORD = re.compile(r"\n| *[^\w \n]*[^\W\d_²]++(?!\w)| *[^ \n]+?(?:(?<=[^\W\d_²])(?!\w)|(?=[ \n]|$))| +")
MASK = (1 << 64) - 1


def model_path(folder: str | None = None) -> str:
    """The model's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceModel:
    """Encodes and decodes with a SentencePiece BPE model's pieces and scores."""

    def __init__(self, path: str, dropout: float, seed: int, most_words: int = 1_000_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(names))
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.id = {names[i]: i for i in plain}
        self.cost = {names[i]: -model.get_score(i) for i in plain}
        self.byte_id = {int(names[i][3:5], 16): i for i in range(len(names)) if model.is_byte(i)}
        self.bytes = {i: names[i].replace(SPACE, " ").encode() for i in plain}
        self.bytes |= {i: bytes([b]) for b, i in self.byte_id.items()}
        self.dropout, self.seed, self.most_words = dropout, seed, most_words
        self.known: dict[str, bytes] = {}
        # The same pieces as arrays: by letter, by the two pieces merged, and by rank.
        self.letter = np.full(0x110000, -1, np.int32)
        for name, i in self.id.items():
            if len(name) == 1:
                self.letter[ord(name)] = i
        self.letter[ord(" ")], self.letter[ord(SPACE)] = self.letter[ord(SPACE)], -1
        self.base = len(names) + 1
        pairs = sorted((self.id[name[:k]] * self.base + self.id[name[k:]], i) for name, i in self.id.items()
                       for k in range(1, len(name)) if name[:k] in self.id and name[k:] in self.id)
        self.pairs, self.merged = np.array([*pairs, (NONE, -1)], np.int64).T.copy()
        self.rank = np.zeros(self.base, np.int64)
        self.rank[plain] = np.unique([self.cost[names[i]] for i in plain], return_inverse=True)[1]

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two pieces make, or -1; a piece of -1 makes none."""
        pair = left * np.int64(self.base) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def cut_together(self, letters: np.ndarray, draws: np.ndarray | None) -> np.ndarray:
        """What ``cut`` does, for many words at once.

        ``letters`` has a column for each word, with -1 below its last letter.
        Returns the pieces in the same form, with -1 between them too. Without
        ``draws`` no merge is skipped.
        """
        size, n = letters.shape
        parts = np.vstack([letters, np.full((1, n), -1)])  # the last row is also the one before the first
        place = np.arange(size + 1)[:, None]
        after, before = np.repeat(place + 1, n, axis=1), np.repeat(place - 1, n, axis=1)
        made = np.vstack([self.merge(parts[:-1], parts[1:]), np.full((1, n), -1)])
        agenda = np.where(made < 0, NONE, self.rank[made] * (size + 1) + place)
        live, since, skips = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
        skip_after = np.full(n, -1) if draws is None else self.merges_before_skip(draws, skips)
        while len(live):
            first = agenda.take(live, axis=1).min(axis=0)
            live, first = live[first < NONE], first[first < NONE]
            left, skip = first % (size + 1), since[live] == skip_after[live]
            if skip.any():
                word = live[skip]
                agenda[left[skip], word], since[word] = NONE, 0
                skips[word] += 1
                skip_after[word] = self.merges_before_skip(draws[word], skips[word])
            word, left = live[~skip], left[~skip]
            since[word] += 1
            right = after[left, word]
            end, start = after[right, word], before[left, word]
            merged = parts[left, word] = made[left, word]
            parts[right, word], agenda[right, word] = -1, NONE
            after[left, word], before[end, word] = end, left
            for at, pair in (left, self.merge(merged, parts[end, word])), (start, self.merge(parts[start, word], merged)):
                made[at, word] = pair
                agenda[at, word] = np.where(pair < 0, NONE, self.rank[pair] * (size + 1) + at)
        return parts[:-1]

    def cut_all(self, words: list[str], draws: np.ndarray | None = None) -> list[bytes]:
        """For each word its piece ids, after a byte that tells its merges if none was skipped."""
        lengths, cuts = np.fromiter(map(len, words), np.int64, len(words)), [b""] * len(words)
        order, at = np.argsort(-lengths, kind="stable"), 0
        while at < len(words):
            size = int(lengths[order[at]])
            some = order[at:at + max(1, LETTERS_AT_ONCE // size)]
            at += len(some)
            text = "".join([words[i].ljust(size, "\n") for i in some.tolist()])  # no piece has a line break
            letters = self.letter[np.frombuffer(text.encode("utf-32-le"), np.uint32)].reshape(-1, size).T
            plain = (letters >= 0).sum(axis=0) == lengths[some]
            for i in some[~plain].tolist():
                ids, merges = self.cut(words[i], () if draws is None else self.all_skips(words[i], draws[i:i + 1]))
                cuts[i] = bytes([merges]) + array("i", ids).tobytes()
            some = some[plain]
            parts = self.cut_together(letters[:, plain], None if draws is None else draws[some]).T
            ids, ends = parts[parts >= 0].astype("<i4").tobytes(), np.cumsum((parts >= 0).sum(axis=1))
            merges = lengths[some] - np.diff(ends, prepend=0)
            for i, n, start, end in zip(some.tolist(), merges.tolist(), [0, *(4 * ends).tolist()], (4 * ends).tolist()):
                cuts[i] = b"%c%b" % (n, ids[start:end])
        return cuts

    def cut(self, word: str, merges: Iterable[int] = ()) -> tuple[list[int], int]:
        """Piece ids of one word, and its merges after the last skip. ``word`` holds spaces as such.

        ``merges`` has the number of candidates to merge before each one to skip.
        """
        # A space becomes its mark; a mark in the text goes as bytes and merges with nothing.
        marks = {i for i, c in enumerate(word) if c == SPACE} if SPACE in word else ()
        text = word.replace(SPACE, "\n").replace(" ", SPACE) if marks else word.replace(" ", SPACE)
        parts: list[str | None] = list(text)
        for i in marks:
            parts[i] = None
        cost, n, merges, merged_since = self.cost, len(parts), iter(merges), 0
        skip_after = next(merges, -1)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost[pair], i, pair) for i in range(n - 1) if (pair := text[i:i + 2]) in cost]
        heapq.heapify(agenda)
        while agenda:
            _, left, merged = heapq.heappop(agenda)
            right = after[left]
            if not parts[left] or right >= n or parts[left] + parts[right] != merged:
                continue
            if merged_since == skip_after:
                merged_since, skip_after = 0, next(merges, -1)
                continue
            merged_since += 1
            parts[left], parts[right] = merged, None
            end = after[left] = after[right]
            if end < n:
                before[end] = left
                if parts[end] and (pair := merged + parts[end]) in cost:
                    heapq.heappush(agenda, (cost[pair], left, pair))
            start = before[left]
            if start >= 0 and parts[start] and (pair := parts[start] + merged) in cost:
                heapq.heappush(agenda, (cost[pair], start, pair))
        ids = [self.id.get(part) for part in parts if part]
        if not marks and None not in ids:
            return ids, merged_since
        ids = []
        for i, part in enumerate(parts):
            if part in self.id:
                ids.append(self.id[part])
            elif part or i in marks:
                ids.extend(map(self.byte_id.__getitem__, (part or SPACE).encode()))
        return ids, merged_since

    def merges_before_skip(self, draws: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """How many candidates are merged before a word's skip of that number; ``draws`` are the words' own."""
        mixed = draws + skip.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
            mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
        uniform = ((mixed ^ mixed >> np.uint64(31)) >> np.uint64(12)).astype(float) + 0.5
        with np.errstate(divide="ignore"):  # a dropout of 1 skips every candidate
            return np.minimum(np.log(uniform / (1 << 52)) / np.log1p(-self.dropout), 1 << 40).astype(np.int64)

    def all_skips(self, word: str, draw: np.ndarray) -> list[int]:
        """``merges_before_skip`` for as many skips as one word can have."""
        # Each letter starts one candidate, and each merge two more at most.
        return self.merges_before_skip(draw, np.arange(3 * len(word))).tolist()

    def encode(self, text: str, document: int) -> np.ndarray:
        """Piece ids of a text; ``document`` varies the cuts."""
        return self.encode_all([text], [document])[0]

    def encode_all(self, texts: list[str], documents: list[int]) -> list[np.ndarray]:
        """``encode`` for several texts."""
        found = [WORD.findall(" " + text) if text else [] for text in texts]
        words = list(chain.from_iterable(found))
        long = {i: word for i, word in enumerate(words) if len(word) > REMEMBERED_LETTERS}
        for i in long:
            words[i] = " "
        if len(self.known) > self.most_words:
            self.known.clear()
        new = list(set(words).difference(self.known))
        self.known.update(zip(new, self.cut_all(new)))
        cuts = list(map(self.known.__getitem__, words))
        if self.dropout:
            draws = np.concatenate([
                np.arange(len(f), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                + np.uint64((document ^ self.seed * 0xD6E8FEB86659FD93) & MASK) for f, document in zip(found, documents)])
            merges = np.frombuffer(bytes(map(itemgetter(0), cuts)), np.uint8)
            at = np.flatnonzero(self.merges_before_skip(draws, np.zeros(1)) < merges)
            for i, cut in zip(at.tolist(), self.cut_all([words[i] for i in at.tolist()], draws[at])):
                cuts[i] = cut
        for i, word in long.items():
            skips = self.all_skips(word, draws[i:i + 1]) if self.dropout else ()
            cuts[i] = b" " + array("i", self.cut(word, skips)[0]).tobytes()
        ends = np.cumsum(list(map(len, found))).tolist()
        return [np.frombuffer(b"".join([c[1:] for c in cuts[start:end]]), "<i4") for start, end in zip([0, *ends], ends)]

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode()[1:]


@functools.lru_cache(maxsize=1)
def piece_model(path: str, dropout: float, seed: int) -> PieceModel:
    """One model for each Python worker, so that its memory serves all tasks."""
    return PieceModel(path, dropout, seed)


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``doc_id, pieces`` for every row of ``doc_id, text``.

    A null text counts as empty and has no pieces. Another ``seed`` gives other
    cuts, as for another pass over the corpus; a ``dropout`` of 0 gives the
    model's own. Rows alike in id and text are cut alike.
    """
    def make():
        model = piece_model(model_file, dropout, seed)
        return lambda docs: {"doc_id": docs["doc_id"], "pieces": model.encode_all(docs["text"], docs["draw"])}

    drawn = docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    return map_rows(drawn, "doc_id BIGINT, pieces ARRAY<INT>", make, rows=200)


def decode_pieces(pieces: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, pieces, text``: the text that the pieces stand for."""
    def make():
        model = piece_model(model_file, 0.0, 0)
        return lambda rows: {**rows, "text": [model.decode(p or []) for p in rows["pieces"]]}

    return map_rows(pieces.select("doc_id", "pieces"), "doc_id BIGINT, pieces ARRAY<INT>, text STRING", make, rows=200)
