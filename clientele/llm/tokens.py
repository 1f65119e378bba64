"""Fast, exact encoding of whole texts with a lower-casing word BPE tokenizer.

Such a tokenizer drops white space and never lets a token span it, so a text's
ids are its words' ids in order.  Corpora repeat their words, so each Python
worker remembers the ids of the words it has met and looks most of them up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Words remembered by one worker before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 300_000
#: Characters of text encoded at once; a longer text is a batch of its own.
BATCH_CHARS = 2_000_000

# Letters that lower-case one to one and that no normal form changes, then
# symbols; an apostrophe can start a contraction, so it is left out.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
_ODD_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
_SPACE = re.compile(r"[ \t-\r]+")


def _byte_letters() -> list[str]:
    """The printable stand-in for each byte that byte-level BPE vocabularies use."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in kept else chr(next(others)) for b in range(256)]


class _Codes(dict):
    """Words' numbers; an unknown word is learned when it is first looked up."""

    def __init__(self, learn):
        super().__init__()
        self._learn = learn

    def __missing__(self, word: str) -> int:
        return self._learn(word)


class WordEncoder:
    """Encodes texts to ids; equal to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._pieces: dict[str, bytes] = {"": b""}
        self._reset()

    def _reset(self) -> None:
        self._codes = _Codes(self._learn)
        if len(self._pieces) > REMEMBERED_WORDS:
            self._pieces = {"": b""}
        self._flat = array("I")
        self._ends = array("q", [0])

    def _piece(self, piece: str) -> bytes:
        """The piece's ids as they lie in memory, which takes a quarter of a list's room."""
        ids = self._pieces.get(piece)
        if ids is None:
            stand_in = piece if piece.isascii() else "".join([self._letters[b] for b in piece.encode()])
            ids = self._pieces[piece] = array("I", [token.id for token in self._model.tokenize(stand_in)]).tobytes()
        return ids

    def _learn(self, word: str) -> int:
        """Keeps the word's ids under a new number."""
        if word.isascii() and word.isalpha():  # most words; the pattern says the same of them
            self._flat.frombytes(self._piece(word.lower()))
        elif plain := _PLAIN_WORD.fullmatch(word):
            letters, symbols = plain.groups()
            self._flat.frombytes(self._piece(letters.lower()) + self._piece(symbols))
        else:
            self._flat.extend(self._tokenizer.encode(word, add_special_tokens=False).ids)
        ends = self._ends
        code = self._codes[word] = len(ends) - 1
        ends.append(len(self._flat))
        return code

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another (uint32), and how many each text has; null counts as empty."""
        if len(self._codes) > REMEMBERED_WORDS:
            self._reset()
        lookup = self._codes.__getitem__
        codes, words_in = array("q"), []
        for text in texts:
            if not text:
                words = []
            elif any(c in text for c in _ODD_SPACE):  # white space to str.split, symbols to the tokenizer
                words = [w for w in _SPACE.split(text) if w]
            else:
                words = text.split()
            codes.extend(map(lookup, words))
            words_in.append(len(words))
        code = np.frombuffer(codes, np.int64) if codes else np.empty(0, np.int64)
        ends = np.frombuffer(self._ends, np.int64)
        flat = np.frombuffer(self._flat, np.uint32) if self._flat else np.empty(0, np.uint32)
        starts, sizes = ends[code], ends[code + 1] - ends[code]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        per_text = np.diff(before[np.concatenate([[0], np.cumsum(words_in, dtype=np.int64)])])
        return ids, per_text


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; kept, with its words, from task to task."""
    return WordEncoder(tokenizer_file)


def text_batches(texts: Iterable[str | None], limit: int = BATCH_CHARS) -> Iterator[slice]:
    """Slices of consecutive texts with about ``limit`` characters each."""
    start, size, i = 0, 0, -1
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start <= i:
        yield slice(start, i + 1)
