"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.llm import (
    epsilon_join,
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    simhash,
    simple8b,
    token_counts,
)
from clientele.llm.tokens import WordEncoder

DOCS = "doc_id long, text string, lang string, source string, row string, size int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ré", "tu", "Za") for b in ("n", "der", "st.", "vo,", "x", "ß")]


def _text(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice(["  ", " ", " ", " ", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Null, empty, blank, very long, repeated and near-equal texts; columns named like those of the operators."""
    rng = random.Random(7)
    texts = [None, "", " \n\t", "one", "Two words", "A\x1cb 中文 don't", _text(rng, 9000)]
    texts += [_text(rng, rng.randint(5, 300)) for _ in range(40)]
    shared = _text(rng, 120)
    texts += [_text(rng, 30) + shared + _text(rng, 30) for _ in range(12)]
    texts += [texts[10]] * 3 + [texts[11] + " end", "The same line\n" + texts[12]] + ["the SAME line \nx"] * 11
    return [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", "c", None]), "r", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _tokenizer(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _roots(n: int, links) -> list[int]:
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def test_word_encoder_equals_the_tokenizer(rows):
    encoder = WordEncoder(_tokenizer())
    texts = [r[1] for r in rows] + ["É́ é ẞ Σς İ", "<|endoftext|> a<|startoftext|>b", "12ab ½ªº µ", "x_y--z (a) [b]"]
    ids, sizes = encoder.encode(texts)
    expected = [e.ids for e in encoder._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert sizes.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_simple8b_round_trip_with_escapes():
    rng = np.random.default_rng(3)
    for n in (0, 1, 59, 5000, simple8b.BLOCK + 7):
        ids = rng.integers(0, 2, n, dtype=np.uint64) << rng.integers(0, 64, n, dtype=np.uint64)
        words, offsets = simple8b.pack(ids)
        assert (simple8b.unpack(words, offsets) == ids).all()
        assert (simple8b.unpack(words, offsets, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_token_shards_read_back(docs, rows, nothing):
    encoder, start = WordEncoder(_tokenizer()), 0
    got = {r.doc_id: r for r in simple8b.token_shard_report(docs, _tokenizer()).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        ids = np.append(encoder.encode([text])[0], 2).astype("<u4")
        r = got[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert simple8b.token_shard_report(nothing, _tokenizer()).count() == 0


def test_packing_holds_every_id_once(docs, rows, nothing):
    pieces = packing.pack_documents(docs, _tokenizer()).toPandas()
    encoder = WordEncoder(_tokenizer())
    for doc_id, text, *_ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert b"".join(own.ids) == np.append(encoder.encode([text])[0], 1).astype("<u4").tobytes()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 2048
    assert packing.pack_documents(nothing, _tokenizer()).count() == 0


def test_differencing_evens_out_and_adds_windows():
    sizes = np.random.default_rng(1).integers(1, 400, 300)
    window, sums = packing.difference(sizes, 20)
    assert sorted(np.bincount(window, sizes, 20)) == sorted(sums) and np.ptp(sums) <= 5
    assert len(set(packing.fill_windows(np.array([6, 6, 6]), 10).tolist())) == 3


def test_simhash_matches_brute_force(docs, rows, nothing):
    prints = [simhash.fingerprint(r[1], 3) & (1 << 64) - 1 for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    got = sorted(simhash.simhash_components(docs).collect())
    assert [(r.fingerprint, r.component_id) for r in got] == [
        (f"{p:016x}", c) for p, c in zip(prints, _roots(len(rows), links))
    ]
    assert simhash.simhash_components(nothing).count() == 0


def test_near_duplicates_go_by_row_and_not_by_id(spark):
    rng = random.Random(19)
    first, second, third = (_text(rng, 60) for _ in range(3))
    rows = [(1, first, 0), (2, first, 1), (2, second, 2), (None, third, 3), (None, third, 4), (5, None, 5), (4, "", 6), (7, second, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    left = sorted(r.key for r in kept.collect())
    assert left in ([0, 2, 3, 6], [0, 2, 4, 6])
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_bucket_links_connect_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 4)  # many shards in each bucket
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(15)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()
    at = {v: i for i, v in enumerate(signed)}
    expected = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    assert _roots(len(values), [(at[r.a], at[r.b]) for r in found]) == _roots(len(values), expected)


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(epsilon_join, "INTERVAL", 16)
    monkeypatch.setattr(epsilon_join, "LEAF", 4)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 10))
    vectors = [(centres[i % 12] + rng.normal(size=10) * 0.06).tolist() for i in range(150)]
    odd = [None, [0.0] * 10, [float("nan")] * 10, [None] * 10, [1.0, 2.0], [1.0, 2.0]]
    rows = [(i, v, None if i % 29 == 5 else i % 2) for i, v in enumerate(vectors + odd)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 150 and label is not None}
    links = [(i, j) for i in unit for j in unit if j < i and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.98]
    links += [(155, 154)] if rows[154][2] == rows[155][2] else []
    counts, roots = np.bincount(np.ravel(links).astype(int), minlength=len(rows)), _roots(len(rows), links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(epsilon_join.vector_components(table).collect())
    assert [tuple(r) for r in got] == [(i, counts[i], roots[i], roots[i] == i) for i in range(len(rows))]
    assert epsilon_join.vector_components(table.limit(0)).count() == 0


def test_equal_vectors_and_repeated_ids_link(spark, monkeypatch):
    monkeypatch.setattr(epsilon_join, "INTERVAL", 8)
    near, far = [1.0, 0.05, 0.0], [0.0, 0.0, -3.0]
    rows = [(i, [2.0, 0.0, 0.0], "a", 1) for i in range(10, 40)] + [(5, near, "a", 1), (6, near, "a", 1), (7, far, "a", 1)]
    rows += [(50, far, "a", 1), (50, [0.0, 1.0, 0.0], "a", 1), (51, [0.0, 1.0, 0.0], "a", 1), (52, near, "b", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, copies int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in epsilon_join.vector_components(table).collect()}
    expected = {i: (31, 5) for i in [5, 6, *range(10, 40)]}
    # Number 50 names two vectors: its links count together, and it holds both their groups together.
    assert got == expected | {7: (1, 7), 50: (2, 7), 51: (1, 7), 52: (0, 52)}


def test_shared_lines_match_brute_force(docs, rows, nothing):
    lines = {r[0]: (r[1] or "").split("\n") for r in rows}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()  # lower-cases A-Z alone
    found: dict[bytes, set] = {}
    for doc_id, own in lines.items():
        for line in own:
            found.setdefault(key(line), set()).add(doc_id)
    for r in line_dedup.line_report(docs).collect():
        kept = [x for x in lines[r.doc_id] if not key(x) or len(found[key(x)]) < 10]
        assert (r.n_lines, r.n_dropped) == (len(lines[r.doc_id]), len(lines[r.doc_id]) - len(kept))
        assert r.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert line_dedup.dedup_lines(docs).columns == docs.columns
    first = line_dedup.dedup_lines(docs, keep_first=True).where("lower(text) like '%the same line%'").count()
    assert first == 1 and line_dedup.line_report(nothing).count() == 0


def test_mix_meets_its_targets(spark, docs, rows, nothing):
    report = mixing.mix_report(docs).toPandas()
    per_source = report.merge(docs.select("doc_id", "source").toPandas(), on="doc_id").groupby("source", dropna=False)
    assert ((per_source.taken.sum() - per_source.target.first()).abs() <= 2).all()
    assert (report.taken <= 3 * report["size"]).all() and report.target.notna().all()
    mix = mixing.mix_sources(docs)
    taken = mix.groupBy("doc_id").agg(F.sum(mixing.n_words(F.col("text")))).collect()
    assert mix.columns == docs.columns and dict(map(tuple, taken)).items() >= {
        (d, t) for d, t in zip(report.doc_id, report.taken) if t}
    assert mixing.mix_report(nothing).count() == 0


@pytest.mark.parametrize("shard", [2048, 3])
def test_repeated_bytes_match_brute_force(docs, rows, nothing, monkeypatch, shard):
    monkeypatch.setattr(repeated_bytes, "SHARD", shard)
    raws = [(r[1] or "").encode() for r in rows]
    seen: dict[bytes, int] = {}
    for raw in raws:
        for i in range(len(raw) - 399):
            seen[raw[i : i + 400]] = seen.get(raw[i : i + 400], 0) + 1
    got = sorted(repeated_bytes.removal_report(docs).collect())
    for r, raw in zip(got, raws):
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 399):
            if seen[raw[i : i + 400]] > 1:
                gone[i : i + 400] = True
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int(np.diff(gone.astype(int), prepend=0).clip(0).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, r.n_kept) == (len(raw), gone.sum(), spans, len(kept))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert sum(r.n_removed for r in got) > 0 and repeated_bytes.removal_report(nothing).count() == 0


def test_planted_passages_go_from_400_bytes_on(spark):
    rng = random.Random(23)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))  # bytes and characters are the same here
    planted = {size: letters(size) for size in (398, 399, 400, 401, 900)}
    rows = [(2 * size + i, f"{letters(700)}{'XY'[i]}{text}{'YX'[i]}{letters(500)}") for size, text in planted.items() for i in (0, 1)]
    removed = {r.doc_id: r.n_removed for r in repeated_bytes.removal_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert removed == {2 * size + i: size if size >= 400 else 0 for size in planted for i in (0, 1)}


def test_tokens_across_a_boundary_go_where_most_of_them_lies():
    starts, ends = np.array([0, 4, 6, 9]), np.array([4, 6, 9, 12])
    assert token_counts.attribute(starts, ends, np.array([5, 7, 12])).tolist() == [0, 0, 2, 2]


def test_long_blank_runs_give_the_same_tokens():
    rank_file = _tokenizer("byte_bpe_50k.tiktoken")
    encoding, _ = token_counts._encoding(rank_file)
    for text in ("a" + " " * 30_000 + "b  c", "x" + "\n \t" * 5000, " " * 12_000 + "\x1c" + "\n" * 12_000 + "é"):
        assert token_counts.encode(text, encoding) == encoding.encode_ordinary(text)
    starts, ends = token_counts.token_spans("a" + " " * 1_500_000 + "b", rank_file)
    assert ends[-1] == 1_500_002 and (starts[1:] == ends[:-1]).all()


def test_line_tokens_add_up(docs, rows, nothing):
    rank_file = _tokenizer("byte_bpe_50k.tiktoken")
    got = token_counts.line_tokens(docs, rank_file).groupBy("doc_id").agg(F.sum("n_tokens"), F.count("*")).collect()
    whole = {r[0]: (len(token_counts.token_spans(r[1] or "", rank_file)[0]), (r[1] or "").count("\n") + 1) for r in rows}
    assert {r[0]: (r[1], r[2]) for r in got} == whole
    assert token_counts.line_tokens(nothing, rank_file).count() == 0


def test_outliers_go_and_clean_texts_stay(spark, nothing):
    rng = random.Random(11)
    junk = ["### ".join(_text(rng, 60).split()) for _ in range(5)]
    texts = [_text(rng, rng.randint(40, 200)) for _ in range(300)] + junk + [None, "", "too short"]
    table = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.quality_report(table).collect()}
    assert len(kept) == len(texts) and all(kept[i] for i in range(300)) and not any(kept[i] for i in range(300, len(texts)))
    assert quality_rules.quality_report(nothing).count() == 0


def test_outliers_of_small_sources_and_languages_go(spark):
    rng = random.Random(17)
    groups = [("en", "large")] * 300 + [("en", "small")] * 12 + [("fr", "other")] * 6
    junk = {311, 317}  # the last one of the small source and of the small language
    texts = [_text(rng, rng.randint(40, 200)) for _ in groups]
    table = spark.createDataFrame(
        [(i, "### ".join(t.split()) if i in junk else t, *g) for i, (t, g) in enumerate(zip(texts, groups))],
        "doc_id long, text string, lang string, source string")
    report = quality_rules.quality_report(table).collect()
    assert len(report) == len(texts) and {r.doc_id for r in report if not r.kept} == junk


def test_quality_model_tells_held_out_junk(spark):
    rng = random.Random(13)
    texts = [_text(rng, 80) if i % 2 else "### ".join(_text(rng, 80).split()) for i in range(200)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = table.where("doc_id < 120").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality_classifier.fit_quality(table, labels)
    scores = {r.id: r.score for r in quality_classifier.score_quality(table, model).select("row.doc_id", "score")
              .withColumnRenamed("doc_id", "id").collect()}
    assert len(scores) == len(texts) and all((scores[i] >= 0.5) == bool(i % 2) for i in range(120, 200))
