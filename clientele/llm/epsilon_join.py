"""Near-duplicate vectors by an epsilon grid order join.

On the unit sphere a cosine of at least ``c`` is a distance of at most
``sqrt(2 - 2c)``.  Vectors are sorted by the grid cells of that width in which
their leading principal coordinates lie, and the sorted sequence is cut into
intervals.  Pairs of runs of intervals whose bounding boxes are farther apart are
skipped, then pairs of intervals within the other runs; what is left is joined by
halving the intervals again and again, with the same test, until small blocks are
left to compare.  Equal vectors of a label take part once, with their number, so
that a vector with many copies costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.components import connected_components
from clientele.llm.hot_keys import join_groups
from clientele.session import shared_dir

#: Leading principal coordinates that order and bound the vectors.
GRID_DIMS = 8
#: Vectors in one interval of the sorted sequence; bounds a task's memory.
INTERVAL = 1024
#: Runs of 2 to this power of intervals are tested against each other before their intervals are.
RUN_BITS = 6
#: Blocks of this many vectors are compared in full.
LEAF = 64
#: Room for rounding in the skip test.
_SLACK = 1e-6


def _usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    largest = np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of huge and tiny numbers in range
    rows = rows / largest
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Leading principal axes of the most common vector length, fitted on all its vectors."""
    most = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if most is None:
        return np.zeros((1, 1))
    same = vectors.where(F.size("vector") == most["n"])
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    sized = same.withColumn("length", length).where("length > 0 and length < double('inf')")
    units = sized.select(array_to_vector(F.transform("vector", lambda x: x / F.col("length"))).alias("unit"))
    if units.limit(2).count() < 2:
        return np.eye(most["n"])[:, : min(dims, most["n"])]
    return PCA(k=min(dims, most["n"]), inputCol="unit").fit(units).pc.toArray()


def _intervals(vectors: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """One row per interval of the grid order: its group, bounding box, numbers, copies and unit vectors."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cells = []
            for vector in frame["vector"]:
                unit = _unit(np.asarray(vector, float)[None, :])
                spot = unit @ axes if unit.shape[1] == len(axes) else np.zeros((1, 1))
                cells.append(np.floor(spot[0] / width).astype(int).tolist())
            yield frame.assign(cell=cells)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def interval(rows: pd.DataFrame) -> dict:
            units = _unit(np.stack([np.asarray(v, float) for v in rows["vector"]]))
            spots = units @ axes if units.shape[1] == len(axes) else np.zeros((len(units), 1))
            return {
                "label": rows["label"].iloc[0], "dims": units.shape[1],
                "low": spots.min(axis=0).tolist(), "high": spots.max(axis=0).tolist(),
                "rows": rows["row"].tolist(), "copies": rows["copies"].tolist(), "units": units.tobytes(),
            }

        for frame in frames:
            keys = frame["label"].astype(str) + "/" + frame["vector"].map(len).astype(str)
            for _, group in frame.groupby(keys, sort=False):
                found = [interval(group.iloc[i : i + INTERVAL]) for i in range(0, len(group), INTERVAL)]
                yield pd.DataFrame(found)

    label = vectors.schema["label"].dataType.simpleString()
    placed = vectors.mapInPandas(place, f"row long, label {label}, vector array<double>, copies long, cell array<int>")
    order = ["label", F.size("vector"), "cell", "row"]
    return (
        placed.repartitionByRange(*order).sortWithinPartitions(*order).select("row", "label", "vector", "copies")
        .mapInPandas(
            cut, f"label {label}, dims int, low array<double>, high array<double>, rows array<long>, copies array<long>, units binary"
        )
    )


def _boxes_near(limit: float) -> Column:
    """Whether the boxes ``low, high`` and ``low_b, high_b`` come as near as ``limit``, a squared distance."""
    gaps = F.zip_with(
        F.zip_with("low", "high_b", lambda a, b: a - b), F.zip_with("low_b", "high", lambda a, b: a - b),
        lambda a, b: F.greatest(a, b, F.lit(0.0)),
    )
    return F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x * x) <= limit


def _near_intervals(parts: DataFrame, limit: float) -> DataFrame:
    """``part, part_b``: pairs of intervals, each with itself too, that may hold vectors within ``limit``."""

    def second(rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed({c: f"{c}_b" for c in ("run", "part", "low", "high")})

    def around(side: str, outermost: Callable[[Column], Column]) -> Column:
        return F.array(*(F.coalesce(outermost(F.get(side, i)), F.lit(0.0)) for i in range(GRID_DIMS))).alias(side)

    boxes = parts.select("label", "dims", F.shiftright("part", RUN_BITS).alias("run"), "part", "low", "high")
    runs = boxes.groupBy("label", "dims", "run").agg(around("low", F.min), around("high", F.max))
    near_runs = (
        runs.join(second(runs), ["label", "dims"]).where((F.col("run") <= F.col("run_b")) & _boxes_near(limit))
        .select("label", "dims", "run", "run_b")
    )
    return (
        near_runs.join(boxes, ["label", "dims", "run"]).join(second(boxes), ["label", "dims", "run_b"])
        .where((F.col("part") <= F.col("part_b")) & _boxes_near(limit)).select("part", "part_b")
    )


def _join_blocks(a: np.ndarray, b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray, axes: np.ndarray,
                 cosine: float, same: bool) -> tuple[np.ndarray, ...]:
    """Links found for each vector of ``a`` and ``b``, and for each position the smallest one of its group.

    A link to a vector counts as often as the vector has copies.
    """
    count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    group = np.arange(len(a) + (0 if same else len(b)))
    shift = 0 if same else len(a)
    flat = a.shape[1] != len(axes)
    spot_a, spot_b = (np.zeros((len(x), 1)) if flat else x @ axes for x in (a, b))
    limit = 2 - 2 * cosine + _SLACK
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        if same and b1 <= a0:
            continue  # the mirror image is joined instead
        left, right = spot_a[a0:a1], spot_b[b0:b1]
        gap = np.maximum(0, np.maximum(left.min(0) - right.max(0), right.min(0) - left.max(0)))
        if gap @ gap > limit:
            continue
        if max(a1 - a0, b1 - b0) > LEAF:
            am, bm = (a0 + a1 + 1) // 2, (b0 + b1 + 1) // 2
            todo += [(i, j, k, m) for i, j in ((a0, am), (am, a1)) for k, m in ((b0, bm), (bm, b1)) if i < j and k < m]
            continue
        near = a[a0:a1] @ b[b0:b1].T >= cosine
        if same:
            near &= np.arange(a0, a1)[:, None] < np.arange(b0, b1)[None, :]
        count_a[a0:a1] += near @ copies_b[b0:b1]
        count_b[b0:b1] += copies_a[a0:a1] @ near
        for i in np.flatnonzero(near.any(1)):
            linked = group[b0 + shift + np.flatnonzero(near[i])]
            together = np.unique(np.append(linked, group[a0 + i]))
            if len(together) > 1:
                group[np.isin(group, together)] = together[0]
    return count_a, count_b, group


def _members(vectors: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """``row, first_id, links``: every vector that links, the least id of its equals, and its number of links."""
    totals = links.groupBy("class").agg(F.sum("links").alias("others"))
    linked = (
        classes.join(totals, "class", "left")
        .withColumn("links", F.coalesce("others", F.lit(0)) + F.col("copies") - 1).where("links > 0")
    )
    alone = linked.where("copies = 1").select(F.col("first_id").alias("row"), "first_id", "links")
    # Two hashes with different seeds stand for label and vector, so that vectors are not shuffled again.
    twin = [F.xxhash64("label", "vector").alias("key"), F.xxhash64(F.lit(1), "label", "vector").alias("key_b")]
    copied = linked.where("copies > 1").select(*twin, "first_id", "links", "copies")
    n_rows = classes.agg(F.sum("copies")).first()[0] or 0
    return alone.union(
        join_groups(vectors.select(*twin, "row"), copied, ["key", "key_b"], "copies", n_rows).select("row", "first_id", "links")
    )


def vector_components(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id",
                      vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept``: one row per vector.

    Vectors of equal, non-null label and equal length link at a cosine of at
    least ``min_cosine`` in double precision; equal vectors always link.  Null and zero vectors and those
    with null or non-finite components link with nothing.  Rows that repeat an
    id are vectors of their own; their links count for the id as a whole.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    kind = vectors.schema[id_col].dataType.simpleString()
    ids = vectors.select(F.col(id_col).alias("vec_id"))
    usable = (
        vectors.where(_usable(F.col(vector_col)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("row"), F.col(label_col).alias("label"),
                F.col(vector_col).cast("array<double>").alias("vector"))
    )
    axes = _principal_axes(usable, GRID_DIMS)
    width = float(np.sqrt(2 - 2 * min_cosine)) or 1e-9
    classes = (
        usable.groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("row").alias("first_id"))
        .withColumn("class", F.monotonically_increasing_id()).checkpoint()
    )
    different = classes.select(F.col("class").alias("row"), "label", "vector", "copies")
    # Numbers rise along the grid order, so that runs of intervals lie close together.
    parts = _intervals(different, axes, width).withColumn("part", F.monotonically_increasing_id()).checkpoint()
    pairs = _near_intervals(parts, 2 - 2 * min_cosine + _SLACK)
    held = parts.select("part", "dims", "rows", "copies", "units")
    second = parts.select(*(F.col(c).alias(f"{c}_b") for c in ("part", "rows", "copies", "units")))
    joined = pairs.join(held, "part").join(second, "part_b")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                a, b = (np.frombuffer(u).reshape(-1, r.dims) for u in (r.units, r.units_b))
                same = r.part == r.part_b
                count_a, count_b, group = _join_blocks(a, b, np.asarray(r.copies), np.asarray(r.copies_b), axes, min_cosine, same)
                rows = np.asarray(r.rows) if same else np.concatenate([r.rows, r.rows_b])
                links = count_a + count_b if same else np.concatenate([count_a, count_b])
                found = links > 0
                yield pd.DataFrame({"class": rows[found], "head": rows[group[found]], "links": links[found]})

    links = joined.mapInPandas(search, "class long, head long, links long").checkpoint()
    firsts = classes.select("class", "first_id")
    between = links.join(firsts, "class").join(firsts.toDF("head", "head_id"), "head").select("first_id", "head_id")
    members = _members(usable, classes, links).checkpoint()
    counts = members.groupBy("row").agg(
        F.sum("links").alias("n_links"), F.min("first_id").alias("low"), F.max("first_id").alias("high")
    )
    # Only the first of equal vectors is a node; an id of several different vectors joins their groups.
    shared = members.join(counts.where("low < high").select("row", "low"), "row").select("first_id", "low")
    groups = connected_components(between.union(shared))
    found = counts.join(groups, F.col("low") == F.col("node"), "left").withColumn("component", F.coalesce("component", "low"))
    component = F.coalesce(F.col("component").cast(kind), "vec_id")
    return ids.join(found, F.col("vec_id") == F.col("row"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
