"""Exact duplicates against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from clientele.llm import exact_dedup

DOCS = "doc_id long, text string, row string, key int, repeats string"


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\xa0b", "a\x0b\x0cb ", "A b", "long " * 300_000, "long\n" * 300_000]
    texts += [f"text {i}" for i in range(3000)] + ["everywhere"] * 1500 + [f"text {i}\r" for i in range(40)]
    texts += [f"text\r{i}" for i in range(50, 90)]
    ids = [7, 3, 5, *range(10, len(texts) + 7)]
    return [(i, t, "r", 1, None) for i, t in zip(ids, texts)] + [(None, "a b", "r", 1, None), (None, "no id", "r", 1, None)]


def _key(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_match_brute_force(spark, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(_key(text), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    order = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect()), key=order) == sorted(expected, key=order)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r[0] is None, r[0] or 0) for r in left.collect()) == sorted((e[0] is None, e[0] or 0) for e in expected if e[3])


def test_repeated_ids_keep_one_row(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_RUN", 4)
    docs = spark.createDataFrame([(1, "x")] * 11 + [(1, "y"), (None, "z"), (None, "z")], "doc_id long, text string")
    found = exact_dedup.duplicate_groups(docs).collect()
    assert len(found) == 14 and sum(r.kept for r in found) == 3
    assert sorted(r.group_size for r in found) == [1, 2, 2] + [11] * 11
    assert sorted(r.text for r in exact_dedup.drop_exact_duplicates(docs).collect()) == ["x", "y", "z"]


def test_full_filter_changes_no_result(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, DOCS)
    roomy = sorted(map(str, exact_dedup.duplicate_groups(docs).collect()))
    monkeypatch.setattr(exact_dedup, "BLOCK_CELLS", 64)
    monkeypatch.setattr(exact_dedup, "MAX_BLOCKS", 3)
    assert sorted(map(str, exact_dedup.duplicate_groups(docs).collect())) == roomy


def test_unique_texts_do_not_shuffle(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    marked = exact_dedup._with_repeats(docs, "text", 4000)
    assert marked.where("repeats").count() < 400
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0
