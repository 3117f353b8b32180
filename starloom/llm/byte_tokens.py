"""Token ids of whole texts by a byte-level BPE tokenizer file of the tokenizers library."""

from __future__ import annotations

import re
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Parts of texts whose ids a worker process remembers.
KNOWN_PARTS = 800_000
#: Longer parts are encoded anew each time; texts without spaces are made of them.
LONGEST_KNOWN = 40
#: A byte-level tokenizer never merges over a space that a visible character
#: follows, so what lies between such places can be encoded by itself.
_PART_START = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")
#: A single line end stands alone, too.
_LINE_END = re.compile(r"\n(?<=\S\n)(?=\S)")
#: How byte-level vocabularies spell bytes: visible Latin-1 characters stand for themselves, the others
#: for characters from 256 on, in order.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELLED = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}
_SPACE = chr(_SPELLED[0x20])


class ByteEncoder(dict):
    """Encodes texts part by part and remembers the parts; most words come again.

    A key that begins with a line end is a part at the start of a line; before any other stands a space.

    Names of special tokens in a text give those tokens, as the library does by default.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._names = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile(f"({'|'.join(map(re.escape, self._names))})")
        self._model = self._tokenizer.model
        self.dtype = np.dtype("<u2") if self._tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._mark = {mark: self._encode(mark) for mark in ",.\n"}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KNOWN_PARTS:
            self.clear()
        if part.find("\n", 1) > 0 and len(lines := _LINE_END.split(part)) > 1:
            # what spans a line end is rarely seen twice, so only its sides are remembered
            return b"".join([self[lines[0]], *[self["\n" + line] for line in lines[1:]]])
        start, word = ("\n", part[1:]) if part[0] == "\n" else (" ", part)
        if word.isalpha():  # one word, which the tokenizer would hand to its model undivided
            ids = self._mark["\n"] + self._word(word) if start == "\n" else self._word(f" {word}")
        elif word[-1] in ",." and word[:-1].isalpha():  # letters and marks are never merged
            ids = self[part[:-1]] + self._mark[part[-1]]
        else:
            ids = self._encode(start + word)
        if len(part) <= LONGEST_KNOWN:
            self[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        spelled = word.replace(" ", _SPACE) if word.isascii() else word.encode().decode("latin-1").translate(_SPELLED)
        return array(self._code, [t.id for t in self._model.tokenize(spelled)]).tobytes()

    def ids(self, text: str | None, end: int) -> np.ndarray:
        """The ids of a text (null: none), then ``end``."""
        ids = []
        text = text or ""
        # special tokens stand between the others
        for piece in self._special.split(text) if any(name in text for name in self._names) else [text]:
            first, *rest = _PART_START.split(piece) if _OTHER_SPACE.search(piece) else piece.split(" ")
            ids += [self._encode(first), *map(self.__getitem__, rest)]
        return np.frombuffer(b"".join([*ids, self.dtype.type(end).tobytes()]), self.dtype)


@cache
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for each worker process, kept from task to task."""
    return ByteEncoder(path)
