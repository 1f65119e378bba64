"""Pack documents into training sequences by Karmarkar-Karp multiway differencing.

A document gives whole sequences as long as it can; what is left of it is dealt
out, with the other documents of a run, over near-equal windows.  Differencing
keeps partial partitions of the pieces into windows and merges the two that are
most uneven, the fullest windows of one with the emptiest of the other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.tokens import text_batches, word_encoder

#: Rests are cut to pieces of at most this share of a sequence; small pieces even out better.
PIECE_SHARE = 4
#: Sequence numbers of one task; far more than a task can fill.
_PER_TASK = 1 << 40


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Karmarkar-Karp: the window of each piece, and the windows' sums.

    Each partial partition holds its windows' sums in falling order, and where
    each of its windows went when it was last merged.
    """
    n = len(sizes)
    sums = [None] * n
    heap = []
    for i, size in enumerate(sizes):
        start = np.zeros(windows, np.int64)
        start[0] = size
        sums[i] = start
        heap.append((-int(size), i))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        joined = sums[a] + sums[b][::-1]  # fullest on emptiest
        order = np.argsort(-joined, kind="stable")
        sums[a] = sums[b] = None
        sums.append(joined[order])
        merges.append((a, b, order))
        heapq.heappush(heap, (int(joined[order[-1]] - joined[order[0]]), len(sums) - 1))
    window = np.zeros(n, np.int64)
    if not merges:
        return window, sums[0] if n else np.zeros(windows, np.int64)
    # Back from the last merge: where each window of a partial partition ended up.
    places = {len(sums) - 1: np.arange(windows)}
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, order = merges[node - n]
        now = np.empty(windows, np.int64)
        now[order] = places.pop(node)
        for part, at in ((a, now), (b, now[::-1])):
            if part < n:
                window[part] = at[0]
            else:
                places[part] = at
    return window, sums[-1]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece; there is one window more each time one would exceed ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window, sums = difference(sizes, windows)
        if sums.max() <= capacity:
            return window
        windows += 1


def _cut(tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of the pieces into which documents of so many tokens are cut."""
    whole, rest = tokens // capacity, tokens % capacity
    most = max(1, capacity // PIECE_SHARE)
    parts = -(-rest // most)
    pieces = whole + parts
    doc = np.repeat(np.arange(len(tokens)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    full = nth < whole[doc]
    k = np.maximum(parts[doc], 1)
    at = nth - whole[doc]

    def edge(j: np.ndarray) -> np.ndarray:
        """Where the j-th part of a document's rest begins."""
        return whole[doc] * capacity + rest[doc] * j // k

    start = np.where(full, nth * capacity, edge(at))
    return doc, start, np.where(full, capacity, edge(at + 1) - start)


def pack_run(tokens: np.ndarray, capacity: int) -> pd.DataFrame:
    """``doc, start, length, sequence, offset`` of the pieces of documents with so many tokens each."""
    doc, start, length = _cut(tokens, capacity)
    sequence = np.empty(len(doc), np.int64)
    part = length < capacity
    sequence[part] = fill_windows(length[part], capacity) if part.any() else 0
    sequence[~part] = np.arange((~part).sum()) + (sequence[part].max() + 1 if part.any() else 0)
    pieces = pd.DataFrame({"doc": doc, "start": start, "length": length, "sequence": sequence})
    pieces = pieces.sort_values(["sequence", "doc", "start"], kind="stable")
    pieces["offset"] = pieces.groupby("sequence")["length"].cumsum() - pieces["length"]
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: one row per piece of a document.

    Whole texts are encoded and end with ``end_id``; a null text is that id
    alone.  A sequence takes ``capacity`` ids at most.  ``ids`` holds a piece's
    ids as little-endian unsigned 32-bit integers, ``offset`` its place in the
    sequence.  Documents are packed run by run where Spark reads them; rows that
    repeat an id are documents of their own.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, next_id = word_encoder(tokenizer_file), TaskContext.get().partitionId() * _PER_TASK
        for frame in frames:
            texts = frame["text"].tolist()
            for run in text_batches(texts):
                ids, sizes = encoder.encode(texts[run])
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                tokens = sizes + 1
                pieces = pack_run(tokens, capacity)
                first = (np.cumsum(tokens) - tokens)[pieces["doc"]] + pieces["start"].to_numpy()
                yield pd.DataFrame({
                    "doc_id": frame["id"].iloc[run].to_numpy()[pieces["doc"]], "start": pieces["start"],
                    "length": pieces["length"], "doc_tokens": tokens[pieces["doc"]],
                    "sequence_id": next_id + pieces["sequence"], "offset": pieces["offset"],
                    "ids": [ids[a : a + n].tobytes() for a, n in zip(first, pieces["length"])],
                })
                next_id += int(pieces["sequence"].max()) + 1

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        pack, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def packing_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The pieces with the checksum of their ids in place of the ids."""
    return pack_documents(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
