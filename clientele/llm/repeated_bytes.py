"""Remove long strings that repeat anywhere in a corpus, byte by byte.

Where two places hold the same string of ``SPAN`` bytes, they also hold the
same anchor in it: the string's piece of ``GRAM`` bytes with the least hash.
Only the surroundings of anchors that repeat are compared, so the work follows
the repeated text and not the corpus.  Surroundings with the same anchor meet in
one shard, whose suffixes are sorted in numpy by doubling the compared length
(Larsson-Sadakane: what is already unique is left alone), from hashed keys of a
quarter of a string on.  As one length matters, the last ranks tell which common
prefixes reach it.  Anchors with many different surroundings are dealt over
several shards, which are merged pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.hot_keys import join_groups
from clientele.llm.written import written

SPAN = 400
GRAM = 128
#: Starts of pieces in one string, and the bytes before an anchor that a string with it can reach.
_STARTS = SPAN - GRAM + 1
#: Surroundings of one anchor in one shard.
SHARD = 2048
#: Bytes whose suffixes are sorted at once, few enough for a core's cache; more only if one pair of shards has more.
SORTED_BYTES = 1 << 18
_CHUNK = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    """The base's powers from 0 on, modulo 2^64."""
    return np.cumprod(np.append(np.uint64(1), np.full(_CHUNK + 2 * SPAN, base, np.uint64)))


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def find_anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Position and piece hash of every anchor: the first least piece of each string of ``SPAN`` bytes."""
    places, hashes = [], []
    for at in range(0, len(raw) - SPAN + 1, _CHUNK):
        part = np.frombuffer(raw[at : at + _CHUNK + SPAN - 1], np.uint8)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[: len(part)], out=sums[1:])
        piece = (sums[GRAM:] - sums[:-GRAM]) * _DOWN[: len(part) - GRAM + 1]
        # High bits order the pieces, the position settles ties for the first.
        least = ((piece * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(piece), dtype=np.uint64)
        width = 1
        while 2 * width <= _STARTS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (_STARTS - width)], least[_STARTS - width :])
        found = np.unique(least[np.append(True, least[1:] != least[:-1])] & np.uint64(0xFFFFFF)).astype(np.int64)
        places.append(found + at)
        hashes.append(piece[found])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place, first = np.unique(np.concatenate(places), return_index=True)  # chunks can share an anchor
    return place, np.concatenate(hashes)[first].view(np.int64)


def _around(raw: bytes, place: int) -> bytes:
    """The bytes of all strings that can hold the anchor at ``place``."""
    return raw[max(0, place - _STARTS + 1) : place + SPAN]


def _first_keys(text: np.ndarray) -> tuple[np.ndarray, int]:
    """A key for the bytes from each place on, and how many bytes it stands for: about a quarter of a string.

    Seven bytes are a key as they are; keys of neighbours are then hashed into
    one for up to twice as many bytes, which is far cheaper than sorting them.
    """
    n, depth = len(text), 7
    padded = np.append(text, np.zeros(depth, np.uint8)).astype(np.uint64)
    key = padded[:n].copy()
    for k in range(1, depth):
        key = (key << np.uint64(8)) | padded[k : n + k]
    while depth < SPAN // 4:
        step = min(depth, SPAN // 4 - depth)
        mixed = (key ^ (key >> np.uint64(31))) * np.uint64(_BASE)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        mixed[: n - step] += key[step:]
        key, depth = mixed, depth + step
    return key, depth


def repeated_starts(parts: list[bytes], origins: np.ndarray) -> np.ndarray:
    """For each byte of the joined parts: does a string that starts there also start elsewhere?

    ``origins`` says where each part lies in the corpus, as one number per
    place; a string found at one place through two parts doesn't repeat.
    """
    sizes = np.array([len(p) for p in parts])
    text = np.frombuffer(b"".join(parts), np.uint8)
    n = len(text)
    begins = np.cumsum(sizes) - sizes
    inside = np.arange(n) - np.repeat(begins, sizes)
    left = np.repeat(sizes, sizes) - inside
    key, depth = _first_keys(text)
    rank = np.zeros(n + SPAN, np.int64)
    active = np.flatnonzero(left >= depth)
    key = key[active]
    step = 0
    while True:
        # Equal keys share a rank; what is unique, or too short to matter, needs no more comparing.
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.append(True, ordered[1:] != ordered[:-1])
        group = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        if step == 0:
            rank[active[order]] = group
        else:  # a group's members keep its place in the order
            base = rank[active[order]]
            head = np.maximum.accumulate(np.where(np.append(True, base[1:] != base[:-1]), np.arange(len(order)), 0))
            rank[active[order]] = base + group - head
        alone = fresh & np.append(fresh[1:], True)
        active, same = active[order[~alone]], group[~alone]
        if depth == SPAN or not len(active):
            break
        step = min(depth, SPAN - depth)
        depth += step
        enough = left[active] >= depth
        active = active[enough]
        key = rank[active] * (n + 1) + rank[active + step]
    result = np.zeros(n, bool)
    if len(active):
        places = (np.repeat(origins, sizes) + inside)[active]
        heads = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
        differ = np.minimum.reduceat(places, heads) != np.maximum.reduceat(places, heads)
        result[active] = np.repeat(differ, np.diff(np.append(heads, len(active))))
    return result


def _row_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    return F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("hash")


def _anchors(rows: DataFrame, kind: str) -> DataFrame:
    """``id, hash, place, piece, around``: every anchor, with hashes of its piece and its surroundings."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_64_intdigest

        for frame in frames:
            found = []
            for text in frame["text"]:
                raw = (text or "").encode("utf-8", "replace")
                place, piece = find_anchors(raw)
                around = np.fromiter((xxh3_64_intdigest(_around(raw, p)) for p in place.tolist()), np.uint64, len(place))
                found.append((place, piece, around.view(np.int64)))
            if found:
                each = [len(f[0]) for f in found]
                columns = dict(zip(("place", "piece", "around"), map(np.concatenate, zip(*found))))
                yield pd.DataFrame({c: frame[c].repeat(each).to_numpy() for c in ("id", "hash")} | columns)

    return rows.mapInPandas(find, f"id {kind}, hash long, place long, piece long, around long")


def _surroundings(rows: DataFrame, wanted: DataFrame, kind: str) -> DataFrame:
    """The bytes around the wanted anchors, a copy for each pair of shards that needs them."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                raw = (row.text or "").encode("utf-8", "replace")
                for place, piece, around, shards in zip(row.place, row.piece, row.around, row.shards):
                    own = around % shards
                    for other in range(shards):
                        out.append((row.id, row.hash, place, piece, min(own, other), max(own, other), _around(raw, place)))
            yield pd.DataFrame(out, columns=["id", "hash", "place", "piece", "first", "second", "bytes"])

    columns = ("place", "piece", "around", "shards")
    by_row = wanted.groupBy("id", "hash").agg(F.collect_list(F.struct(*columns)).alias("anchors"))
    joined = _with_rows(rows, by_row, "inner").select("id", "hash", "text", *(F.col(f"anchors.{c}").alias(c) for c in columns))
    return joined.mapInPandas(
        cut, f"id {kind}, hash long, place long, piece long, first int, second int, bytes binary"
    )


def _with_rows(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"id": "of_id", "hash": "of_hash"})
    return rows.join(found, (F.col("hash") == F.col("of_hash")) & F.col("id").eqNullSafe(F.col("of_id")), how)


def _search(surroundings: DataFrame, kind: str) -> DataFrame:
    """``id, hash, start, end``: runs of bytes covered by strings that repeat."""
    group = ["piece", "first", "second"]

    def covered(frame: pd.DataFrame) -> pd.DataFrame:
        parts, place = frame["bytes"].tolist(), frame["place"].to_numpy()
        begin = np.maximum(0, place - _STARTS + 1)
        of_row = pd.util.hash_array(frame["hash"].to_numpy()) ^ pd.util.hash_array(frame["id"].to_numpy())
        sizes = frame["bytes"].map(len).to_numpy()
        found = repeated_starts(parts, of_row.view(np.int64) + begin)
        part = np.repeat(np.arange(len(frame)), sizes)
        edges = np.append(True, part[1:] != part[:-1])
        on = found & (edges | ~np.append(False, found[:-1]))
        off = found & (np.append(edges[1:], True) | ~np.append(found[1:], False))
        where = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[part]
        rows = part[on]
        return pd.DataFrame({
            "id": frame["id"].to_numpy()[rows], "hash": frame["hash"].to_numpy()[rows],
            "start": where[on], "end": where[off] + SPAN,
        })

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            upto = np.cumsum(held["bytes"].map(len).to_numpy())
            heads = np.flatnonzero((held[group] != held[group].shift()).any(axis=1).to_numpy())[1:]  # of pairs of shards
            before = upto[heads - 1]
            at = done = 0
            while (k := np.searchsorted(before, done + SORTED_BYTES)) < len(heads):
                yield covered(held.iloc[at : heads[k]])
                at, done = heads[k], before[k]
            held = held.iloc[at:].reset_index(drop=True)
        if held is not None and len(held):
            yield covered(held)

    return (
        surroundings.repartition(*group).sortWithinPartitions(*group)
        .mapInPandas(search, f"id {kind}, hash long, start long, end long")
    )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, runs``: each input row, and the runs (start, end) that repeated strings cover; they may overlap."""
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(*_row_key(id_col, text_col), F.col(text_col).alias("text"))
    anchors = written(_anchors(rows, kind), "anchors")
    pieces = written(
        anchors.groupBy("piece").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
        .where("n > 1").select("piece", (F.col("low") != F.col("high")).alias("differ")),
        "anchor-pieces",
    )
    repeated = written(anchors.join(pieces, "piece"), "repeated-anchors")
    around = written(
        repeated.groupBy("piece", "around", "differ")
        .agg(F.count("*").alias("n"), F.min(F.struct("id", "hash", "place")).alias("one")),
        "anchor-surroundings",
    )
    # Surroundings found twice are covered as a whole, wherever they are.
    twice = around.where("n > 1").select("piece", "around", "n")
    whole = join_groups(repeated, twice, ["piece", "around"], "n", repeated.count()).select(
        "id", "hash", F.greatest(F.col("place") - (_STARTS - 1), F.lit(0)).alias("start"), (F.col("place") + SPAN).alias("end")
    )
    shards = written(
        around.where("differ").groupBy("piece").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards")), "anchor-shards"
    )
    wanted = around.where("differ").join(shards, "piece").select("one.*", "piece", "around", "shards")
    found = _search(_surroundings(rows, wanted, kind), kind)
    runs = whole.union(found).groupBy("id", "hash").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    # The texts are dealt out once: this join and the one for the surroundings share their exchange.
    return _with_rows(rows, runs, "left").select("id", "text", "runs")


def removal_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, n_kept`` of every document without its repeated bytes.

    A null or empty text has no bytes.  Rows that repeat an id and its text
    repeat each other's strings.
    """
    from hashlib import sha256

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text, starts, ends in frame.itertuples(index=False):
                raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                gone = covered_bytes(len(raw), starts, ends)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                left = raw[~gone]
                out.append((doc_id, len(raw), int(gone.sum()), spans, sha256(left).hexdigest(), len(left)))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "n_kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return repeated_runs(docs).select("id", "text", F.col("runs.start").alias("starts"), F.col("runs.end").alias("ends")).mapInPandas(
        report, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_kept long"
    )


def covered_bytes(size: int, starts: np.ndarray | None, ends: np.ndarray | None) -> np.ndarray:
    """Which of ``size`` bytes lie in any of the runs."""
    change = np.zeros(size + 1, np.int64)
    if starts is not None:
        np.add.at(change, np.minimum(np.asarray(starts, np.int64), size), 1)
        np.add.at(change, np.minimum(np.asarray(ends, np.int64), size), -1)
    return np.cumsum(change)[:-1] > 0
