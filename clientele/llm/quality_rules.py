"""Quality rules: fixed rules on repetition and length, then robust outliers.

Documents that pass the fixed rules are compared with others of their language
and source; those of a small source with their whole language, and those of a
small language with the whole corpus.  The minimum-covariance-determinant estimate of each group's
statistics is found by concentration steps: the three quarters of a group that
lie nearest to its centre give the next centre and covariance.  Documents at a
Mahalanobis distance that good ones practically never reach are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.text_stats import FIELDS, text_stats
from clientele.session import shared_dir

#: Documents of a source with fewer than this in a language are judged by all of the
#: language, and those of a language with fewer by the whole corpus.
MIN_GROUP = 200
#: The share of a group that gives the estimate.
CORE = 0.75
#: Concentration steps; each lowers the determinant, and little changes after a few.
STEPS = 5
#: The least standard deviation of a statistic, so that one that is the same in
#: most documents doesn't reject every small departure.
FLOOR = 0.12
#: A group's rows are dealt over so many slots where they meet its estimate.
SLOTS = 64
#: How far out a document must lie, in standard deviations of a normal spread.
CUT_SIGMAS = 6.0
_DIMS = 5
_STATS = [f"s{i}" for i in range(_DIMS)]


def _chi_square(sigmas: float, dims: int = _DIMS) -> float:
    """The chi-square quantile as far out as ``sigmas`` is for a normal variable (Wilson-Hilferty)."""
    return dims * (1 - 2 / (9 * dims) + sigmas * math.sqrt(2 / (9 * dims))) ** 3


def base_counts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, lang, source`` and the counts of the text, one row per document."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = np.array([text_stats(t) for t in frame["text"]], np.int64).reshape(-1, len(FIELDS))
            yield frame[["doc_id", "lang", "source"]].assign(**dict(zip(FIELDS, counts.T)))

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col("lang").cast("string"), F.col("source").cast("string"),
                       F.col(text_col).alias("text"))
    return rows.mapInPandas(count, f"doc_id {kind}, lang string, source string, " + ", ".join(f"{f} long" for f in FIELDS))


def _statistics() -> dict[str, Column]:
    """The transformed statistics; constants damp the shares of short texts."""

    def share(count: str, of: str, room: int) -> Column:
        return F.log1p(20 * F.col(count) / (F.col(of) + room))

    return dict(zip(_STATS, (
        F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)) * 2,
        share("n_symbols", "n_words", 50),
        share("n_same_words", "n_words", 50),
        share("n_upper", "word_chars", 250),
        share("n_marks", "word_chars", 250),
    )))


def _distance() -> Column:
    """Squared Mahalanobis distance from ``centre`` under ``inverse`` (rows one after another)."""
    gaps = [F.col(s) - F.col("centre")[i] for i, s in enumerate(_STATS)]
    terms = [gaps[i] * gaps[j] * F.col("inverse")[i * _DIMS + j] for i in range(_DIMS) for j in range(_DIMS)]
    return sum(terms[1:], terms[0])


def _each_slot(groups: DataFrame) -> DataFrame:
    """A copy of each group's row for every slot, so that no task has to take a whole group."""
    return groups.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLOTS - 1).cast("long"))))


def _inverted(moments: DataFrame) -> DataFrame:
    """``group, n, centre, inverse`` from each group's mean and mean products; one small row per group."""

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inverse = []
            for mean, product in zip(frame["centre"], frame["products"]):
                spread = np.asarray(product).reshape(_DIMS, _DIMS) - np.outer(mean, mean)
                inverse.append(np.linalg.inv(spread + FLOOR**2 * np.eye(_DIMS)).ravel())
            yield frame[["group", "n", "centre"]].assign(inverse=inverse)

    return moments.mapInPandas(invert, "group string, n long, centre array<double>, inverse array<double>").checkpoint()


def _moments(rows: DataFrame) -> DataFrame:
    products = [F.avg(F.col(a) * F.col(b)) for a in _STATS for b in _STATS]
    return rows.groupBy("group").agg(
        F.count("*").alias("n"), F.array(*map(F.avg, _STATS)).alias("centre"), F.array(*products).alias("products")
    )


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``group, centre, inverse, cut`` of each group; ``rows`` has ``group, slot`` and the statistics."""
    quartiles = [F.percentile_approx(s, [0.25, 0.5, 0.75], 1000).alias(s) for s in _STATS]
    start = rows.groupBy("group").agg(F.count("*").alias("n"), *quartiles)
    spreads = [F.pow((F.col(s)[2] - F.col(s)[0]) / 1.349, 2) for s in _STATS]
    centres = [F.col(s)[1] for s in _STATS]
    products = [centres[i] * centres[j] + (spreads[i] if i == j else 0) for i in range(_DIMS) for j in range(_DIMS)]
    estimate = _inverted(start.select("group", "n", F.array(*centres).alias("centre"), F.array(*products).alias("products")))
    for _ in range(STEPS):
        far = rows.join(_each_slot(estimate), ["group", "slot"]).select("group", "slot", *_STATS, _distance().alias("far"))
        radius = far.groupBy("group").agg(F.percentile_approx("far", CORE, 1000).alias("radius")).checkpoint()
        estimate = _inverted(_moments(far.join(_each_slot(radius), ["group", "slot"]).where("far <= radius")))
    far = rows.join(_each_slot(estimate), ["group", "slot"]).select("group", _distance().alias("far"))
    # The core is narrower than its group: scale by where the group's median lies and should lie.
    middle = far.groupBy("group").agg(F.percentile_approx("far", 0.5, 1000).alias("middle"))
    cut = _chi_square(CUT_SIGMAS) * F.greatest(F.lit(1.0), F.col("middle") / _chi_square(0.0))
    return estimate.join(middle, "group").select("group", "centre", "inverse", cut.alias("cut")).checkpoint()


def with_groups(counted: DataFrame) -> DataFrame:
    """``counted`` with ``groups``: the groups whose estimates a row counts in, the one that judges it first.

    Sizes are those of the rows that pass the base rules.  A language is a group
    only where it has small sources, and the corpus only where it has small languages.
    """
    lang, source = (F.to_json(F.struct(c)) for c in ("lang", "source"))
    sizes = (
        counted.where(~F.col("base_failed")).groupBy(lang.alias("of_lang"), source.alias("of_source"))
        .agg(F.count("*").alias("n")).checkpoint()
    )
    small = F.col("n") < MIN_GROUP
    langs = sizes.groupBy("of_lang").agg(F.sum("n").alias("n"), F.max(small).alias("mixed")).checkpoint()
    corpus = F.lit("corpus" if langs.where(small).head(1) else None)
    by_source = _each_slot(sizes.where(~small).select("of_lang", "of_source"))
    by_lang = _each_slot(langs.where(~small & F.col("mixed")).select(F.col("of_lang").alias("whole_lang")))
    keyed = counted.withColumns({"of_lang": lang, "of_source": source})
    return (
        keyed.join(by_source.withColumn("own", F.concat("of_lang", "of_source")), ["of_lang", "of_source", "slot"], "left")
        .join(by_lang.withColumnRenamed("slot", "lang_slot"),
              (F.col("of_lang") == F.col("whole_lang")) & (F.col("slot") == F.col("lang_slot")), "left")
        .select(*counted.columns, F.array_compact(F.array("own", "whole_lang", corpus)).alias("groups"))
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, base counts, ``base_failed`` and ``kept`` of every document.

    A null text has no words and fails the base rules.  A null language or
    source is a value of its own; rows that repeat an id are judged each alone.
    """
    shared_dir(docs.sparkSession)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    slot = F.monotonically_increasing_id() % SLOTS
    counted = base_counts(docs).withColumn("base_failed", failed).withColumns(_statistics() | {"slot": slot}).checkpoint()
    grouped = with_groups(counted).withColumn("group", F.get("groups", F.lit(0))).checkpoint()
    passed = grouped.where(~F.col("base_failed"))
    estimates = robust_estimates(passed.select(F.explode("groups").alias("group"), "slot", *_STATS).checkpoint())
    return grouped.join(_each_slot(estimates), ["group", "slot"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (_distance() <= F.col("cut"))).alias("kept"),
    )
