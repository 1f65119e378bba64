"""Hard negatives: for each anchor and positive, the best rows of other labels in a window below the positive.

Every window has an upper limit set by its positive's score.  An anchor's upper
limits cut the scores below them into slots that don't overlap.  Each task scores
a block of anchors against a block of rows by one matrix product and keeps the
best few of each slot; the best of all blocks are merged per slot.  A window is
then its own slot followed by all lower ones, cut off after the wanted number and
at its lower limit, so one search serves all windows of an anchor.

The work is anchors times rows by nature.  Anchors and rows meet in blocks of
fixed size, so a task's memory doesn't grow, and no label is a group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.written import written

#: Anchors in a block, about, and rows in a block at most.
ANCHORS, ROWS = 1024, 4096
#: Blocks of rows that one copy of a block of anchors meets, about.
STRIP = 32
#: Squared length of a scaled vector up to which scores and their order are exact whole numbers.
MAX_SQUARE = float(1 << 48)
_NONE = np.iinfo(np.int64).min


def _scaled(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector``: the rows that take part, components scaled and rounded down."""
    vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fine = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & F.coalesce(fine, F.lit(False)))
    label = F.col(label_col).cast("long") if vectors.schema[label_col].dataType.typeName() in (
        "byte", "short", "integer", "long") else F.xxhash64(label_col)
    rows = usable.select(F.col(id_col).cast("long").alias("id"), label.alias("label"), vector.alias("vector"))
    return rows.where(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x) <= MAX_SQUARE)


def _row_blocks(rows: DataFrame) -> DataFrame:
    """Rows packed into blocks of vectors of one length, by ascending id."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for dims, same in frame.groupby(frame["vector"].map(len)):
                same = same.sort_values("id")
                for at in range(0, len(same), ROWS):
                    part = same.iloc[at : at + ROWS]
                    vectors = np.stack(part["vector"].tolist()) if dims else np.zeros((len(part), 0))
                    out.append((dims, part["id"].to_numpy().tobytes(), part["label"].to_numpy().tobytes(), vectors.tobytes()))
            yield pd.DataFrame(out, columns=["dims", "ids", "labels", "vectors"])

    return rows.mapInPandas(pack, "dims int, ids binary, labels binary, vectors binary")


def _anchor_blocks(anchors: DataFrame, n_anchors: int) -> DataFrame:
    """Anchors gathered into blocks of about equal size and one vector length, with number ``block``."""
    blocks = n_anchors // ANCHORS + 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    return anchors.groupBy(F.size("vector").alias("dims"), block.alias("block")).agg(
        F.collect_list(F.struct("id", "label", "vector", "limits")).alias("anchors")
    )


def _best(rows: DataFrame, anchors: DataFrame, n_anchors: int, keep: int, n_slots: int,
          slots_of: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``anchor, slot, id, score``: the ``keep`` best rows of each slot of each anchor.

    ``slots_of(scores, same_label, limits)`` gives each score's slot; scores of
    slot ``n_slots`` and beyond don't count.  Slots fall as scores rise.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame.itertuples(index=False):
                ids, labels = np.frombuffer(block.ids, np.int64), np.frombuffer(block.labels, np.int64)
                vectors = np.frombuffer(block.vectors).reshape(len(ids), block.dims)
                own = np.array([a["id"] for a in block.anchors], np.int64)
                own_label = np.array([a["label"] for a in block.anchors], np.int64)
                own_vectors = np.array([a["vector"] for a in block.anchors], float).reshape(len(own), block.dims)
                limits = np.array([a["limits"] for a in block.anchors], np.int64).reshape(len(own), -1)
                scores = (own_vectors @ vectors.T).astype(np.int64)
                slot = slots_of(scores, own_label[:, None] == labels, limits)
                slot[own[:, None] == ids] = n_slots
                for s in range(n_slots):
                    # Higher scores first, then smaller ids: one number per row orders both.
                    order = np.where(slot == s, scores * ROWS + (ROWS - 1 - np.arange(len(ids))), _NONE)
                    k = min(keep, len(ids))
                    top = np.argpartition(order, len(ids) - k, axis=1)[:, len(ids) - k :]
                    anchor, column = np.nonzero(np.take_along_axis(order, top, 1) > _NONE)
                    row = top[anchor, column]
                    yield pd.DataFrame({"anchor": own[anchor], "slot": s, "id": ids[row], "score": scores[anchor, row]})

    # Each block of rows goes to each block of anchors of its length; strips of rows keep these meetings apart.
    strips = rows.count() // STRIP + 1
    gathered = _anchor_blocks(anchors, n_anchors).withColumn("strip", F.explode(F.sequence(F.lit(0), F.lit(strips - 1))))
    numbers = F.explode(F.sequence(F.lit(0), F.lit(n_anchors // ANCHORS))).alias("block")
    strip = F.pmod(F.xxhash64("ids"), F.lit(strips)).cast("int").alias("strip")
    met = rows.select("*", strip, numbers).join(gathered, ["dims", "block", "strip"])
    found = met.select("dims", "ids", "labels", "vectors", "anchors").mapInPandas(search, "anchor long, slot int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components were multiplied
    by ``scale`` and rounded down; higher ones come first, then smaller ids.  The
    positives of a row that fulfils ``anchors`` are the best other rows of its
    label.  For each, the best rows of other labels follow whose score lies between
    the given percentages of the positive's, limits included.

    Rows take no part whose id, label, vector or a component is null, that have a
    component that isn't finite, or a scaled length above 2^24.  Only vectors of
    equal length are compared.  Anchors without positives, and positives without
    negatives, give no rows.  Ids are whole numbers; rows that repeat an anchor's
    id are not its positives or negatives.
    """
    chosen = vectors.withColumn(label_col, F.when(anchors, F.col(label_col)))
    seeds = written(_scaled(chosen, scale, id_col, vector_col, label_col).dropDuplicates(["id"]), "anchors")
    n_anchors = seeds.count()
    rows = written(_row_blocks(_scaled(vectors, scale, id_col, vector_col, label_col)), "vector-blocks")

    def same_label(scores: np.ndarray, same: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return np.where(same, 0, 1)

    def below_limits(scores: np.ndarray, same: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Slot ``s`` lies below the upper limit of positive ``s`` and above that of the next."""
        slot = np.full(scores.shape, -1)
        for upper in limits.T:
            slot += 100 * scores <= upper[:, None]
        return np.where(same | (slot < 0), positives, slot)

    no_limits = F.array().cast("array<long>").alias("limits")
    best = _best(rows, seeds.select("*", no_limits), n_anchors, positives, 1, same_label)
    of_anchor = written(
        best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")), "positives"
    )
    upper = F.transform("positives", lambda p: high_percent * p["score"])
    lowest = F.array_repeat(F.lit(-(1 << 62)).cast("long"), positives)
    limits = F.slice(F.concat(upper, lowest), 1, positives).alias("limits")
    searching = seeds.join(of_anchor, F.col("id") == F.col("anchor")).select("id", "label", "vector", limits)
    slots = _best(rows, searching, n_anchors, negatives, positives, below_limits)
    by_score = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id", "slot")))
    # Slots fall with the scores, so all of an anchor's rows in order are its slots one after another.
    merged = slots.groupBy("anchor").agg(by_score.alias("found")).join(of_anchor, "anchor")
    windows = merged.select("anchor", "found", F.posexplode("positives").alias("window", "positive"))
    from_slot = F.slice(F.filter("found", lambda r: r["slot"] >= F.col("window")), 1, negatives)
    inside = F.filter(from_slot, lambda r: -100 * r["minus"] >= low_percent * F.col("positive.score"))
    return windows.select("anchor", "positive", F.posexplode(inside).alias("at", "negative")).select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        (-F.col("negative.minus")).alias("negative_score"),
    )
