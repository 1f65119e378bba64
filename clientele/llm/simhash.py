"""Near-duplicate texts by SimHash fingerprints, searched with BK-trees.

Two fingerprints that differ in at most three bits agree in one of four blocks
of 16 bits, and in one of four 12-bit parts of the other 48 bits.  Fingerprints
that share such a pair of parts meet in one bucket; there a BK-tree, whose
children hang at their Hamming distance from the parent, finds the links.  A
large bucket is dealt into shards; a shard's tree is sent to the tasks that
search it and to no others, as the trees together grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.components import connected_components
from clientele.llm.written import written
from clientele.session import shared_dir

SEED = 42
#: The bucket scheme finds every pair up to this many differing bits.
MAX_BITS = 3
#: Fingerprints in one shard of a bucket; a task holds two shards at most.
SHARD = 4096
#: Shingles whose bits are counted at once.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash over hashed word shingles, as a signed number; 0 without words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    total, counts = len(words) - k + 1, np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        n = min(_CHUNK, total - at)
        spans = zip(starts[at : at + n], ends[at + k - 1 :])
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">u8")[0].astype(np.int64))


def with_fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (long) of every row; a null text counts as empty."""

    def prints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = [fingerprint(t, shingle_words) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": np.array(values, np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(prints, f"doc_id {kind}, fingerprint long")


class BKTree:
    """A BK-tree over distinct 64-bit values, built and searched with whole arrays."""

    def __init__(self, values: np.ndarray, at: np.ndarray | None = None):
        at = np.arange(len(values)) if at is None else at
        self.at, self.value, self.children = int(at[0]), values[at[0]], []
        rest = at[1:]
        if len(rest):
            far = np.bitwise_count(values[rest] ^ self.value)
            self.children = [(int(d), BKTree(values, rest[far == d])) for d in np.unique(far)]

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each node near to any query: its position, and the positions of those queries."""
        open_nodes = [(self, np.arange(len(queries)))]
        while open_nodes:
            node, at = open_nodes.pop()
            far = np.bitwise_count(queries[at] ^ node.value).astype(np.int64)
            hits = at[far <= radius]
            if len(hits):
                yield node.at, hits
            for distance, child in node.children:
                near = at[np.abs(far - distance) <= radius]
                if len(near):
                    open_nodes.append((child, near))


def _stars(tree_values: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (value, smallest value of its group) that connect what the search connects."""
    values, at = np.unique(np.concatenate([tree_values, queries]), return_inverse=True)
    tree_at, query_at = at[: len(tree_values)], at[len(tree_values) :]
    group = np.arange(len(values))
    for node, hits in BKTree(tree_values).search(queries, radius):
        together = np.unique(np.append(group[query_at[hits]], group[tree_at[node]]))
        if len(together) > 1:
            group[np.isin(group, together)] = together[0]
    linked = group != np.arange(len(values))
    return values[linked], values[group[linked]]


def _buckets(value: Column) -> Column:
    """The 16 bucket keys of a fingerprint."""
    keys = []
    for block in range(4):
        own = F.shiftrightunsigned(value, 16 * block).bitwiseAND(0xFFFF)
        others = [F.shiftrightunsigned(value, 16 * b).bitwiseAND(0xFFFF) for b in range(4) if b != block]
        rest = F.shiftleft(others[2], 32).bitwiseOR(F.shiftleft(others[1], 16)).bitwiseOR(others[0])
        for part in range(4):
            sub = F.shiftrightunsigned(rest, 12 * part).bitwiseAND(0xFFF)
            table = F.lit((4 * block + part) << 28).cast("long")
            keys.append(table.bitwiseOR(F.shiftleft(own, 12)).bitwiseOR(sub))
    return F.array(*keys)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct values in column ``fingerprint``.  Links within a
    bucket come back as stars, not as all pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    keyed = prints.select("fingerprint", F.explode(_buckets(F.col("fingerprint"))).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shards = F.ceil(F.col("n") / SHARD).cast("int")
    dealt = (
        keyed.join(shared, "bucket")
        .select("bucket", "fingerprint", shards.alias("shards"))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("shards")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )
    pairs = dealt.groupBy(
        "bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")
    ).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("fingerprint"))).alias("tree"),
        F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("fingerprint"))).alias("queries"),
    )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                _stars(np.asarray(tree, np.int64).view(np.uint64), np.asarray(queries, np.int64).view(np.uint64), max_bits)
                for tree, queries in zip(frame["tree"], frame["queries"])
                if len(tree) and len(queries)
            ]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    return pairs.select("tree", "queries").mapInPandas(search, "a long, b long").distinct()


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits), ``component_id`` (smallest id reachable by links).

    One row per input row, repeated rows included.  Texts without words have
    fingerprint zero and link like any other; a null id is never a component's
    smallest id unless it has no other.
    """
    shared_dir(docs.sparkSession)
    prints = with_fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    ).checkpoint()
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id.

    One row of each group stays, whatever ids its rows have or repeat; a row
    without an id stays only where no other has one.  Null and empty texts are
    copies of each other.
    """
    keyed = written(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    own = keyed.select("key", F.col("row").getField(id_col).alias("id"), F.col("row").getField(text_col).alias("text"))
    shared_dir(docs.sparkSession)
    prints = with_fingerprints(own, shingle_words, "key", "text").withColumnRenamed("doc_id", "key").checkpoint()
    groups = connected_components(fingerprint_links(prints.select("fingerprint").distinct().checkpoint(), max_bits))
    root = F.coalesce("component", "fingerprint").alias("root")
    rooted = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("key", root)
    order = F.struct(F.col("id").isNull(), "id", "key")
    first = rooted.join(own.select("key", "id"), "key").groupBy("root").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first.key"), "key", "left_semi").select("row.*")
