"""Exact quantiles, value-edge bins, modes and group positions against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clientele.functions.stats import bin_by_edges, exact_quantiles, group_positions, most_frequent

PROBS = [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 0.99, 1.0]


def _values():
    rng = np.random.default_rng(7)
    rows = []
    for g, n in [(1, 1), (2, 2), (3, 9), (4, 3000), (5, 400)]:
        v = rng.exponential(100, n)
        if g == 4:
            v[:1000] = 0.0  # a third of the hot group is one tied value
        if g == 5:
            v = np.round(v / 50)
        rows += [(g, float(x)) for x in v]
    rows += [(3, float("nan")), (3, None), (6, None)]  # odd rows: NaN and nulls are ignored
    return pd.DataFrame(rows, columns=["g", "v"])


@pytest.mark.parametrize("accuracy", [20, 200, 20_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    pdf = _values()
    df = spark.createDataFrame(pdf, "g long, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], {"v": "v"}, PROBS, accuracy=accuracy).collect()}
    for g, sub in pdf.groupby("g"):
        vals = sub["v"].dropna().to_numpy()
        if len(vals) == 0:
            assert got.get(g) is None or got[g].v is None
            continue
        assert np.allclose(got[g].v, np.quantile(vals, PROBS), rtol=1e-12, atol=1e-9)
        assert got[g].v_n == len(vals)


@pytest.mark.parametrize("p", [0.2, 0.5, 0.8, 0.99])
def test_one_quantile_of_groups_around_the_sketch_bound(spark, p):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame([(g, float(x)) for g in range(1, 80) for x in rng.normal(size=g)], columns=["g", "v"])
    got = exact_quantiles(spark.createDataFrame(pdf), ["g"], {"v": "v"}, [p], accuracy=20).collect()
    want = pdf.groupby("g").v.quantile(p)
    assert len(got) == 79 and all(abs(r.v[0] - want[r.g]) < 1e-12 for r in got)


def test_bins_share_ties_and_skip_equal_edges(spark):
    # values 1,1,1,1,2,3 have quintile edges 1,1,1,1.4,2.2,3: bins 2 and 3 stay empty
    df = spark.createDataFrame([(float(x),) for x in [1, 1, 1, 1, 2, 3]], "x double")
    edges = exact_quantiles(df.withColumn("k", F.lit(1)), ["k"], {"e": "x"}, [0, .2, .4, .6, .8, 1]).first().e
    out = df.select(bin_by_edges("x", F.array(*[F.lit(e) for e in edges])).alias("b")).collect()
    assert [r.b for r in out] == [1, 1, 1, 1, 4, 5]


def test_most_frequent_breaks_ties_to_smallest(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, "a"), (1, None), (1, None), (1, None), (2, "z")],
                               "k long, v string")
    got = {r.k: (r.v, r.n) for r in most_frequent(df, ["k"], "v", count_alias="n").collect()}
    assert got == {1: ("a", 2), 2: ("z", 1)}


@pytest.mark.parametrize("parts", [1, 5])
def test_group_positions_number_each_group(spark, parts):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 500), "t": rng.permutation(500)})
    pdf.loc[pdf.index < 200, "g"] = 0  # one hot group
    out = group_positions(spark.createDataFrame(pdf), ["g"], [F.desc("t")], partitions=parts).toPandas()
    exp = pdf.assign(position=pdf.groupby("g")["t"].rank(ascending=False).astype(int))
    merged = out.merge(exp, on=["g", "t"], suffixes=("", "_exp"))
    assert len(merged) == 500 and (merged.position == merged.position_exp).all()


def test_group_positions_hold_on_many_wide_rows(spark, scratch):
    rows = spark.range(60_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.repeat(F.lit("x"), 200).alias("pad"))
    group_positions(rows, ["g"], ["o"]).drop("pad").write.parquet(f"{scratch}/positions")
    got = spark.read.parquet(f"{scratch}/positions").toPandas()
    assert (got.position == got.groupby("g").o.rank()).all()
