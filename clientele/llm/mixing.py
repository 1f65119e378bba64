"""Mix sources to target weights by capped water-filling.

Every source has a share of the mix in proportion to its weight, but at most
``max_epochs`` times its own size; what a capped source can't take goes to the
others by weight, until none is above its cap.  Sources then fill their targets
with whole repetitions of all their documents, and with a seeded selection of
documents for the fraction that is left.  That selection is found slice by slice
of the seeded order, so that no task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Adds ``weight``: the weights in turn, for sources by code point with null last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), nth % len(weights) + 1))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``: one row per source.

    The level is the target per unit of weight.  By rising size per weight,
    a source is capped as long as the level of those not yet capped is above
    its own cap; the first that isn't sets the level for all that follow.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy((cap / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rising = sources.select(
        "*", cap.alias("cap"),
        ((total - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
         / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))).alias("level"),
    )
    free = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min(F.when(free, F.struct(F.col("cap") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return rising.withColumn("final", level).select(
        *sources.columns, F.least("cap", F.coalesce(F.col("final") * F.col("weight"), "cap")).alias("target")
    )


def _sized(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``id, source, size, key``: the key puts a source's documents in a seeded order that reruns repeat."""
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"),
        _key(seed, id_col, text_col).alias("key"),
    )


def _key(seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def source_plan(sized: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, cut_key, cut_part``.

    Every document is taken ``epochs`` times, those with a key below
    ``cut_key`` once more, and of those with that very key ``cut_part`` words.
    """
    slice_of = F.shiftright("key", 52)  # rises with the key
    slices = sized.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("slice_size")).checkpoint()
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    planned = (
        water_fill(cycled_weights(sources, weights), max_epochs)
        .withColumn("epochs", epochs.cast("int"))
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .checkpoint()
    )

    def reaching(rows: DataFrame, size: str, order: str, group: list[str]) -> DataFrame:
        """The row of each group in which the running size reaches ``rest``; ``rest`` less what is before it."""
        running = F.sum(size).over(Window.partitionBy(*group).orderBy(order))
        return (
            rows.where("rest > 0").withColumn("upto", running)
            .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col(size) < F.col("rest")))
            .withColumn("rest", F.col("rest") - F.col("upto") + F.col(size))
        )

    rests = planned.select(F.col("source").alias("of"), "rest")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    cut_slices = reaching(slices.join(rests, same_source), "slice_size", "slice", ["source"]).select("of", "slice", "rest")
    by_key = (
        sized.join(cut_slices, same_source & (slice_of == F.col("slice")))
        .groupBy("source", "key", "rest").agg(F.sum("size").alias("key_size"), F.count("*").alias("rows"))
    )
    cuts = reaching(by_key, "key_size", "key", ["source"]).select(
        F.col("source").alias("of"), F.col("key").alias("cut_key"),
        F.floor(F.col("rest") / F.col("rows")).alias("cut_part"),
    )
    return planned.join(cuts, same_source, "left").select(
        "source", "source_size", "target", "epochs", "cut_key", "cut_part"
    ).checkpoint()


def _taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``source`` and ``key``, joined to their source's plan; adds ``repeats`` and ``part``."""
    plan = plan.withColumnRenamed("source", "of")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumns({
        "repeats": F.col("epochs") + F.coalesce((F.col("key") < F.col("cut_key")).cast("int"), F.lit(0)),
        "part": F.when(F.col("key") == F.col("cut_key"), F.col("cut_part")).otherwise(0),
    })


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 42,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix: each document as often as it is taken, with the columns of ``docs``.

    Sizes are words.  All documents of a source are repeated alike; the
    fraction left goes to the first ones of a seeded order, and the last of
    these is cut after as many words as the target still asks for.  Rows that
    repeat an id and its text share that cut.  Sources without words are left
    out; a null source is a source of its own.
    """
    shared_dir(docs.sparkSession)
    plan = source_plan(_sized(docs, seed, id_col, text_col, source_col).checkpoint(), weights, max_epochs)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), F.col(text_col).alias("text"),
        _key(seed, id_col, text_col).alias("key"),
    )
    # Cut after a word: the pieces are words, each with the white space before it.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    first_words = F.array_join(F.slice(pieces, 1, F.col("part").cast("int")), "")
    copies = F.expr("concat(array_repeat(false, repeats), array_repeat(true, if(part > 0, 1, 0)))")
    taken = _taken(rows, plan).select("row", "text", "part", F.explode(copies).alias("cut"))
    text = F.when(F.col("cut"), first_words).otherwise(F.col("text"))
    return taken.select(*(text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 42) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document the mix takes, repeats counted."""
    shared_dir(docs.sparkSession)
    sized = _sized(docs, seed, "doc_id", "text", "source").checkpoint()
    return _taken(sized, source_plan(sized, weights, max_epochs)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("repeats") * F.col("size") + F.col("part")).alias("taken"),
    )
