"""Hard negatives against brute force, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from clientele.llm import hard_negatives


def _expected(rows, is_anchor):
    whole = [
        (i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, own_label, own in whole:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, label) for i, label, v in whole if i != anchor and len(v) == len(own))
        for minus, positive, _ in [s for s in scored if s[2] == own_label][:5]:
            inside = [(i, -m) for m, i, label in scored if label != own_label and -30 * minus <= -100 * m <= -90 * minus][:10]
            found += [(anchor, positive, n, i, -minus, score) for n, (i, score) in enumerate(inside, 1)]
    return sorted(found)


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    monkeypatch.setattr(hard_negatives, "ROWS", 50)
    monkeypatch.setattr(hard_negatives, "STRIP", 3)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] * 0.2 + rng.normal(size=12) * 0.1).round(2).tolist() for i in range(400)]
    vectors[50:60] = [vectors[51]] * 10  # ties
    odd = [None, [float("nan")] * 12, [None] * 12, [0.0] * 12, [1.0, 2.0], [1.0, 2.5], [2.0, 0.5], [], [float("inf")] + [0.0] * 11]
    rows = [(i * 2, v, None if i % 31 == 7 else (i + i % 4) % 6, 1) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score int").repartition(3)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = _expected(rows, lambda i: i % 5 == 0)
    assert len(expected) > 1000 and sorted(map(tuple, got.collect())) == expected


def test_text_labels_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [0.5, 0.0], "b"), (3, [1.0, 0.0], "b"), (4, [0.25, 0.0], "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
