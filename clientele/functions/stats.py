"""Exact grouped quantiles, value-edge binning, modes and guarded arithmetic.

Quantiles here are exact (linear interpolation between order statistics at
position ``p * (n - 1)``), yet no task ever holds a group's values: a sketch of
bounded size brackets each wanted rank, and only values inside the brackets
are told apart.  A group holding a third of all rows is combined on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.session import scratch_path, shared_dir

# Ranks of the sketch are off by at most a group's rows divided by this number.
SKETCH_ACCURACY = 20_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def per_company(df: DataFrame) -> DataFrame:
    """Mark a table with at most a few rows per company (parameters, edges, totals) for broadcast.

    Its size is bounded by the number of companies, so shipping it to every
    task is cheap, and the large side joined to it is never shuffled by
    ``company_id`` (where one company could fill a whole partition).
    """
    return F.broadcast(df)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``, null when ``den`` is 0 or null (ANSI-safe)."""
    return F.try_divide(_c(num), _c(den))


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation aggregate; null (instead of an ANSI error) when a side has no spread."""
    return F.try_divide(F.covar_pop(_c(x), _c(y)), F.sqrt(F.var_pop(_c(x)) * F.var_pop(_c(y))))


def safe_slope(y: Column | str, x: Column | str) -> Column:
    """Least-squares slope of ``y`` on ``x`` (aggregate); null when ``x`` has no spread."""
    return F.try_divide(F.covar_pop(_c(x), _c(y)), F.var_pop(_c(x)))


def not_nan(col: Column | str) -> Column:
    """Null for NaN, the value otherwise."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column | str],
    probs: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
    stored: bool = False,
) -> DataFrame:
    """Exact linear-interpolated quantiles of several measures per group.

    Returns one row per group of ``keys`` with a column per measure holding the
    array of quantiles in ``probs`` order, plus ``<measure>_n`` (values used).
    Null and NaN values are ignored; a group whose measure has no value gets
    null for that measure.

    The measured columns are read twice, so they are written first, unless ``df`` is
    ``stored``: read from a written table with little work on top.  In groups of more than ``accuracy``
    values, ``percentile_approx`` gives two values around every wanted rank,
    twice its error apart from it; values outside these brackets are moved to the
    nearest bracket end below them, which keeps the order and every wanted rank,
    so that ``percentile`` stays exact and counts few distinct values per group.
    """
    keys, names = list(keys), list(measures)
    values = df.select(*keys, *[not_nan(_c(c).cast("double")).alias(n) for n, c in measures.items()])
    if not stored:
        path = scratch_path(df.sparkSession, "quantile-input")
        values.write.parquet(path)
        values = df.sparkSession.read.schema(values.schema).parquet(path)

    margin = 2.0 / accuracy
    ends = [end for p in probs for end in (max(p - margin, 0.0), min(p + margin, 1.0))]
    brackets = values.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        *[F.when(F.count(n) > accuracy, F.percentile_approx(n, ends, accuracy)).alias(f"_ends_{n}") for n in names])
    if "company_id" in keys:
        brackets = per_company(brackets)
    same_group = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return values.join(brackets, same_group).groupBy(*keys).agg(*[
        agg for n in names for agg in (
            F.percentile(_into_brackets(F.col(n), F.col(f"_ends_{n}"), len(probs)), [float(p) for p in probs]).alias(n),
            F.count(n).alias(f"{n}_n"),
        )
    ])


def _into_brackets(value: Column, ends: Column, brackets: int) -> Column:
    """``value`` if it lies in a bracket or there are none, else the nearest bracket end below it (or the lowest end)."""
    reached = [F.when(value >= ends[2 * i], F.least(value, ends[2 * i + 1])) for i in range(brackets)]
    return F.when(value.isNull() | ends.isNull(), value).otherwise(F.greatest(F.array_min(ends), *reached))


def bin_by_edges(value: Column | str, edges: Column | str) -> Column:
    """Bin number 1..n of ``value`` for ``n + 1`` ascending edges (from min to max).

    The value goes to the lowest bin whose upper edge is >= the value; bin 1
    includes the minimum, equal edges leave bins empty and tied values share a
    bin (unlike ``ntile``, which splits ties).
    """
    e = _c(edges)
    interior = F.slice(e, 2, F.size(e) - 2)
    return (F.size(F.filter(interior, lambda x: x < _c(value))) + 1).cast("int")


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None,
                  count_alias: str | None = None) -> DataFrame:
    """Per group, the non-null value on most rows; ties go to the smallest value.

    Counts are pre-aggregated per (group, value) with a map-side combine, so a
    hot group contributes one row per distinct value to the final step.
    """
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    best = counted.groupBy(*keys).agg(F.min(F.struct((-F.col("_cnt")).alias("_neg"), F.col(value).alias("_v"))).alias("_best"))
    cols = [*keys, F.col("_best._v").alias(alias or value)]
    if count_alias:
        cols.append((-F.col("_best._neg")).alias(count_alias))
    return best.select(*cols)


def group_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """1-based position of every row inside its group of ``keys`` in ``order``.

    ``order`` must make rows unique inside a group.  Instead of one window
    task per group, rows are range-partitioned and sorted on
    ``(keys, order)``; each partition numbers its rows locally, and a small
    per-(partition, group) count table gives each partition's offset.
    """
    keys = list(keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k) for k in keys] + [_c(o) for o in order]
    shared_dir(df.sparkSession)
    # Written before it is read twice: another run of the range exchange may draw other bounds.
    ranged = (
        df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    firsts = ranged.groupBy("_pid", *keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return ranged.join(offsets.select("_pid", *keys, "_first", "_off"), ["_pid", *keys]).withColumn(
        name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int")
    ).drop("_pid", "_mid", "_first", "_off")
