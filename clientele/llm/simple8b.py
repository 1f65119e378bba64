"""Token ids in Simple-8b words, written as shards in document order.

A 64-bit word holds a 4-bit selector and 60 bits of payload: as many ids as fit
with the same width.  Shards are rows of Parquet files, so that Spark's writers
commit them once and lost tasks are simply written again; a row holds one run
of consecutive documents, cut into blocks whose word and id offsets are stored
beside them, so that any block can be decoded alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.tokens import text_batches, word_encoder
from clientele.session import scratch_path

#: Ids in a word by selector; the bits of each are 60 divided by it.  Selector 0 marks an escape:
#: the next word holds one id as it is.
COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = np.array([0, *(60 // COUNTS[1:])])
#: Ids in a block.
BLOCK = 1 << 16


def _best_selectors(ids: np.ndarray) -> np.ndarray:
    """From each id on, the selector whose word takes the most ids; 0 where the id itself is too wide."""
    widest = np.zeros(len(ids), np.int8)  # the last selector whose width holds the id
    for width in WIDTHS[1:]:
        widest += ids < np.uint64(1) << np.uint64(width)
    room = COUNTS.astype(np.int8)[widest]  # the most ids that a word can hold when this one is among them
    best, held = np.minimum(widest, 1), room
    for count in range(2, min(room.max(initial=0), len(ids)) + 1):
        held = np.minimum(held[:-1], room[count - 1 :])  # held[i] is the least room of the ``count`` ids from i on
        fits = held >= count
        if not fits.any():
            break
        if count in COUNTS:
            best[: len(held)] = np.where(fits, np.int8(np.searchsorted(COUNTS, count)), best[: len(held)])
    return best


def _word_starts(sizes: np.ndarray) -> np.ndarray:
    """Where the words start when one that starts at ``i`` takes ``sizes[i]`` ids.

    Each round doubles the known starts: what leads one word on, taken twice,
    leads two words on.
    """
    n = len(sizes)
    onward = np.append(np.arange(n) + sizes, n)
    starts = np.zeros(1, np.int64)
    while starts[-1] < n:
        starts = np.append(starts, onward[starts])
        onward = onward[onward]
    return starts[starts < n]


def pack_block(ids: np.ndarray) -> np.ndarray:
    """The Simple-8b words (uint64) of the ids; each word takes as many as fit."""
    ids = np.asarray(ids, np.uint64)
    best = _best_selectors(ids)
    starts = _word_starts(np.maximum(COUNTS[best], 1))
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen > 0]):
        own = np.flatnonzero(chosen == selector)
        held, first = words[own], starts[own]
        for k in range(COUNTS[selector]):
            held |= ids[first + k] << np.uint64(k * WIDTHS[selector])
        words[own] = held
    escaped = np.flatnonzero(chosen == 0)
    return np.insert(words, escaped + 1, ids[starts[escaped]]) if len(escaped) else words


def unpack_block(words: np.ndarray) -> np.ndarray:
    """The ids (uint64) of a block's words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selectors == 0):
        if not raw[at]:  # else it is an escaped id itself
            raw[at + 1] = True
    counts = np.where(raw, 1, COUNTS[np.minimum(selectors, len(COUNTS) - 1)])
    starts = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.uint64)
    ids[starts[raw]] = words[raw]
    for selector in np.unique(selectors[~raw & (selectors > 0)]):
        own = np.flatnonzero(~raw & (selectors == selector))
        mask = (np.uint64(1) << np.uint64(WIDTHS[selector])) - np.uint64(1)
        for k in range(COUNTS[selector]):
            ids[starts[own] + k] = words[own] >> np.uint64(k * WIDTHS[selector]) & mask
    return ids


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all blocks, and the word at which each block starts (with the end)."""
    blocks = [pack_block(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    offsets = np.cumsum([0, *map(len, blocks)])
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint64), offsets


def unpack(words: np.ndarray, offsets: np.ndarray, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end``; only the blocks that hold them are decoded."""
    first, last = start // BLOCK, len(offsets) - 1 if end is None else -(-end // BLOCK)
    blocks = [unpack_block(words[a:b]) for a, b in zip(offsets[first:last], offsets[first + 1 : last + 1])]
    ids = np.concatenate(blocks) if blocks else np.empty(0, np.uint64)
    return ids[start - first * BLOCK : None if end is None else end - first * BLOCK]


_FORMAT = "shard int, first long, doc_ids array<{id}>, ends array<long>, offsets array<long>, words binary"


def write_token_shards(docs: DataFrame, tokenizer_file: str, end_id: int, path: str,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes whole texts and writes them to a new folder ``path`` by ascending document id.

    Each document ends with ``end_id``; a null text is that id alone.  Null ids
    come first.  Rows that repeat an id are documents of their own, in the order
    of their texts.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, shard, first = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for frame in frames:
            texts = frame["text"].tolist()
            for part in text_batches(texts):
                ids, sizes = encoder.encode(texts[part])
                ends = np.cumsum(sizes)
                ids = np.insert(ids.astype(np.uint64), ends, end_id)
                words, offsets = pack(ids)
                yield pd.DataFrame({
                    "shard": [shard], "first": [first], "doc_ids": [frame["id"].iloc[part].tolist()],
                    "ends": [ends + np.arange(1, len(ends) + 1)], "offsets": [offsets], "words": [words.astype("<u8").tobytes()],
                })
                first += len(ids)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
    ordered.mapInPandas(encode, _FORMAT.format(id=kind)).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, decoded from the shards.

    ``start`` counts the ids of all documents before it; the checksum is that of
    its ids as little-endian unsigned 32-bit integers.
    """
    from zlib import crc32

    shards = spark.read.parquet(path)
    sizes = shards.groupBy("shard").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for run in frame.itertuples(index=False):
                ids = unpack(np.frombuffer(run.words, "<u8"), np.asarray(run.offsets)).astype("<u4")
                ends = np.asarray(run.ends)
                begins = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": run.doc_ids, "start": run.start + begins, "n_tokens": ends - begins,
                    "ids_crc32": [crc32(ids[a:b]) for a, b in zip(begins, ends)],
                })

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    placed = shards.join(F.broadcast(starts), "shard")  # one row per written partition
    return placed.select((F.col("shard_start") + F.col("first")).alias("start"), "doc_ids", "ends", "offsets", "words").mapInPandas(
        decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"
    )


def token_shard_report(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Writes the documents as token shards to a new folder of the shared one, and reads them back."""
    path = scratch_path(docs.sparkSession, "token-shards")
    write_token_shards(docs, tokenizer_file, end_id, path)
    return read_token_shards(docs.sparkSession, path)
