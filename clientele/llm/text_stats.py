"""Counts over whole texts that quality operators share."""

from __future__ import annotations

import numpy as np

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_same_words", "n_upper", "n_marks", "n_digits")


def _repeats(words: list[bytes]) -> tuple[int, int]:
    """Words in a window of eight words found twice or more, and words equal to the one before them."""
    if len(words) < 2:
        return 0, 0
    word = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    same = int((word[1:] == word[:-1]).sum())
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0, same
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = (window ^ (window >> np.uint64(29))) * _MIX + word[k : k + n]
    order = np.argsort(window)
    equal = np.flatnonzero(window[order[1:]] == window[order[:-1]])
    found = np.zeros(n + WINDOW, np.int64)
    found[order[equal]] = found[order[equal + 1]] = 1
    found[WINDOW:] -= found[:-WINDOW].copy()
    return int((np.cumsum(found) > 0).sum()), same


def text_stats(text: str | None) -> tuple[int, ...]:
    """The counts named in ``FIELDS``; a null text has none of anything."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    seen: set[str] = set()
    dup_lines = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            dup_lines += line in seen
            seen.add(line)
    byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        dup_lines,
        *_repeats(words),
        int(byte[65:91].sum()),
        int(byte[33:48].sum() + byte[58:65].sum() + byte[91:97].sum() + byte[123:127].sum()),
        int(byte[48:58].sum()),
    )
