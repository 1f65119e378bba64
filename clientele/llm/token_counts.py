"""Tokens of each section of a text, from one encoding of the whole text.

Encoding sections apart would count other tokens than a model sees.  Here the
whole text is encoded once, every token keeps its span of characters, and the
spans are joined to the sections'.  A token that crosses a boundary belongs to
the section that holds most of its characters, the earlier one of equals.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space, as the pattern has it, in runs too long for the pattern's look-ahead.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=2)
def _encoding(rank_file: str):
    """The encoder of a rank file, and the bytes of each of its tokens."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    widths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        widths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), widths


def encode(text: str, encoding) -> list[int]:
    """The text's ids.  The pattern makes one piece of a blank run but for its last character, so that can be done apart."""
    ids, at = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def token_spans(text: str, rank_file: str) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of every token; a character cut by tokens belongs to the one with its first byte."""
    encoding, widths = _encoding(rank_file)
    ends = np.cumsum(widths[np.asarray(encode(text, encoding), np.int64)])
    if not text.isascii():
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        ends = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[ends]
    return np.concatenate([[0], ends])[:-1].astype(np.int64), ends


def attribute(starts: np.ndarray, ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of each token; sections follow one another without gaps from character 0."""
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, np.maximum(ends - 1, starts), "right")
    first, last = (np.minimum(x, len(section_ends) - 1) for x in (first, last))
    for i in np.flatnonzero(last > first):
        edges = np.clip(section_ends[first[i] : last[i] + 1], starts[i], ends[i])
        first[i] += int(np.argmax(np.diff(edges, prepend=starts[i])))
    return first


def section_tokens(docs: DataFrame, section_lengths: Column, rank_file: str,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, section, start, end, n_tokens``: one row per section of each text.

    ``section_lengths`` gives the characters of a text's sections, one after
    another; what they leave over belongs to the last.  A text without lengths
    is one section, and a null or empty text has empty sections without tokens.
    Rows that repeat an id are counted each on its own.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ends, counts = [], []
            for text, lengths in zip(frame["text"], frame["lengths"]):
                text = text or ""
                end = np.cumsum(lengths if lengths is not None and len(lengths) else [len(text)]).astype(np.int64)
                end = np.minimum(end, len(text))
                end[-1] = len(text)
                ends.append(end)
                counts.append(np.bincount(attribute(*token_spans(text, rank_file), end), minlength=len(end)))
            if not ends:
                continue
            each = [len(end) for end in ends]
            section = np.concatenate([np.arange(n) for n in each])
            end = np.concatenate(ends)
            yield pd.DataFrame({
                "doc_id": frame["id"].repeat(each).to_numpy(), "section": section,
                "start": np.where(section == 0, 0, np.roll(end, 1)), "end": end, "n_tokens": np.concatenate(counts),
            })

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), section_lengths.alias("lengths"))
    return rows.mapInPandas(count, f"doc_id {kind}, section int, start long, end long, n_tokens long")


def line_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Tokens of every line of every document; a line break belongs to the line that it ends."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    return section_tokens(docs, F.transform(lines, lambda line: F.length(line) + 1), rank_file)
