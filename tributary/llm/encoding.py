"""Token ids of whole texts, by a public tokenizer file, one distinct word at a time."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable
from itertools import chain

from tokenizers import Tokenizer

#: Between a letter and ASCII punctuation other than the apostrophe every supported pre-tokenizer cuts.
WORD_END = re.compile(rb"(?:(?<=[a-z])|(?<=\xc3[\x9f-\xb6\xb8-\xbf]))(?=[!-&(-/:-@\[-`{-~])")
#: A capital before what may be a combining mark: characters from U+0300 on but for general punctuation.  Some marks join only a
#: small letter, and tokenizers join marks before they lower-case.
MARKED_CAPITAL = re.compile(rb"[A-Z](?:[\xcc-\xe1\xe3-\xf4]|\xe2[^\x80])")
SPACED = bytes(32 if b in b"\t\n" else b for b in range(256))
LOWERED = SPACED.lower()
#: What Python needs to remember a piece, beside its letters and ids.
ENTRY_BYTES = 160


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and never joins across it.

    The ids of a text are then those of its white-space-separated pieces, so
    each distinct piece is encoded once and remembered.  When the memory holds
    ``most`` bytes it becomes the older one: pieces met again move on from there,
    the others go with the next change.  Texts come as UTF-8, ids as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str, most: int = 128_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0
        self.most = most

    def encode(self, text: bytes) -> bytes:
        special = b"<|" in text  # it may spell a special token, whose case counts and which must stay whole
        cased = special or not text.isascii() and MARKED_CAPITAL.search(text)
        words = text.translate(SPACED if cased else LOWERED).split(b" ")
        if new := set(words).difference(self.known):
            if self.held > self.most:
                self.known, self.older, self.held = {}, self.known, 0
                new = set(words)
            if new := self.recall(new):
                self.tokenize(new, cut=not special)
        return b"".join(map(self.known.__getitem__, words))

    def remember(self, piece: bytes, ids: bytes) -> None:
        self.known[piece] = ids
        self.held += ENTRY_BYTES + len(piece) + len(ids)

    def recall(self, pieces: Iterable[bytes]) -> list[bytes]:
        """Take pieces over from the older memory; returns those that it has not."""
        missing = []
        for piece in pieces:
            if (ids := self.older.get(piece)) is None:
                missing.append(piece)
            else:
                self.remember(piece, ids)
        return missing

    def tokenize(self, words: list[bytes], cut: bool) -> None:
        lines = b"\n".join(words)
        parts = [line.split(b" ") for line in (WORD_END.sub(b" ", lines) if cut else lines).split(b"\n")]
        missing = self.recall(set(chain.from_iterable(parts)).difference(self.known))
        texts = b"\n".join(missing).decode(errors="replace").split("\n")
        for part, found in zip(missing, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = found.ids
            self.remember(part, struct.pack(f"<{len(ids)}I", *ids))
        for word, found in zip(words, parts):
            if len(found) > 1:
                self.remember(word, b"".join(map(self.known.__getitem__, found)))


_encoders: dict[int, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer definition; tasks of one worker share it."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def read_definition(path: str) -> str:
    """The tokenizer's JSON, read once where the job starts and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()
