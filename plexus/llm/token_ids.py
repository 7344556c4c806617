"""Texts to token ids with a public byte-level BPE tokenizer, word by word.

The tokenizer splits a text before every space or line break that follows a
visible character, and encodes each part on its own. So the ids of a text are
the ids of its words in a row, and a word met before needs no second encoding.
All ids come from the ``tokenizers`` library; this module only remembers them.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
import regex

ID_TYPE = np.dtype("<u4")
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How the tokenizer splits a text before it merges bytes.
PRE_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space in runs, or other than a space or line break: such texts are
#: encoded whole, since the tokenizer looks past the run's end.
UNEVEN = ("  ", "\n\n", " \n", "\n ", "\t", "\r", "\v", "\f", "\x1c", "\x1d", "\x1e", "\x1f")
#: A comma or full stop that ends a word and no run of signs is a part of its own.
SIGN_RUN = re.compile(r"[,.](?<![^\W_].) ")
WIDE_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class Remembered(dict):
    """Results of ``work`` by word, of which about ``most`` are kept.

    The bound is one of memory, not of the input: when half the room is full,
    the words not met since are next to go, and are worked out anew if they
    return.
    """

    def __init__(self, work: Callable[[str], bytes], most: int):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.work(word)
        if 2 * len(self) >= self.most:
            self.older.clear()
            self.older.update(self)
            self.clear()
        self[word] = found
        return found


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, path: str, most_words: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        model = self.tokenizer.model
        model._resize_cache(0)  # words come here once, so looking them up would cost more than it saves
        self.merge = model.tokenize
        self.letters = byte_letters()
        self.id_bytes = [i.to_bytes(ID_TYPE.itemsize, "little")
                         for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]
        self.known = Remembered(self.encode_word, most_words)

    def encode_whole(self, text: str) -> bytes:
        """The ids of one text, without the memory of words."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def encode_word(self, word: str) -> bytes:
        """The ids of a word with or without a space before it; an empty one is a line break."""
        if not word:
            return self.encode_whole("\n")
        if word.isalpha() or word[0] == " " and word[1:].isalpha() or len(parts := PRE_SPLIT.findall(word)) < 2:
            plain = word.isascii() and word.isprintable()
            tokens = self.merge(word.replace(" ", self.letters[32]) if plain
                                else word.encode().decode("latin-1").translate(self.letters))
            id_bytes = self.id_bytes
            return b"".join([id_bytes[t.id] for t in tokens])
        return b"".join([self.known[p] for p in parts])

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        if not text:
            return b""
        if (any(x in text for x in UNEVEN) or text[0] in " \n" or text[-1] in " \n"
                or not text.isascii() and WIDE_SPACE.search(text) or any(x in text for x in self.special)):
            return self.encode_whole(text)
        parts = text.replace("\n", "\n\n").replace(" ", "\n ")  # " word" keeps its space
        if not SIGN_RUN.search(text):
            parts = parts.replace(",\n ", "\n,\n ").replace(".\n ", "\n.\n ")
        return b"".join(map(self.known.__getitem__, parts.split("\n")))


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that its memory serves all tasks."""
    return WordEncoder(path)
