"""Token ids of whole texts, one distinct word at a time."""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: Distinct words whose ids one worker remembers.
MAX_REMEMBERED = 150_000
#: A word of letters up to U+00FF, and at most one run of common marks after it.
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?*#$%&]*)")


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + at) for at, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Encodes texts with a tokenizer that drops white space and never merges across it.

    Maps a word to its ids as little-endian 32-bit integers.  Words repeat, so
    most texts need only lookups.  A plain word skips normalization, which it
    would leave as it is, and goes straight to the vocabulary's merges.
    """

    def __init__(self, path: str):
        super().__init__()
        # One task has one core; the library's own threads would compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.characters = byte_characters()
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_REMEMBERED:
            # Words in use come back from the older half; the rest go next time.
            self.older = dict(self)
            self.clear()
        if word in self.older:
            return self.setdefault(word, self.older[word])
        text = word.decode("utf-8")
        plain = PLAIN.fullmatch(text)
        if plain and plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        elif plain:
            shown = word.decode("latin-1").translate(self.characters)
            ids = b"".join(token.id.to_bytes(4, "little") for token in self.merges.tokenize(shown))
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = b"".join(i.to_bytes(4, "little") for i in found)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, without added special tokens, as bytes."""
        raw = text.encode()
        # The vocabulary is lower-case; special strings are matched as written.
        words = raw.split() if b"<|" in raw else raw.lower().split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so the words it knows stay."""
    return WordTokenizer(path)
