"""Exact duplicates, found with a Bloom filter so that unique texts never shuffle.

A first pass puts a hash of every text into the filter and keeps the filter's
cells that were hit more than once.  A second pass looks every text up there: one
whose cells were hit by nothing else is unique and passes straight through.  Only
the rest, the true copies and a few texts that share their cells by chance, is
shuffled and grouped by a hash of the whole text.

The filter is sent to all tasks, so its size has a fixed limit.  Beyond about a
hundred million texts it fills up and lets more unique texts into the exact
grouping, which costs time but changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.hot_keys import join_groups
from clientele.llm.written import written

#: Cells in one block of the filter, which is one row: 512 words of 64 bits.  A text's cells lie in one block.
BLOCK_CELLS = 1 << 15
#: Cells for each text.
CELLS_PER_TEXT = 16
#: Blocks at most: 2^30 cells, 128 MB.
MAX_BLOCKS = 1 << 15
#: Rows made at once where one id has many equal texts.
_RUN = 1 << 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _cells(key: Column) -> list[Column]:
    """The two cells of a key in its block."""
    return [F.pmod(F.xxhash64(F.lit(i), key), F.lit(BLOCK_CELLS)).cast("int") for i in (1, 2)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def repeat_filter(keys: DataFrame, key_col: str, blocks: int) -> DataFrame:
    """``block, words``: the filter's cells that two or more keys hit, 64 to a word."""
    hits = keys.select(_block(F.col(key_col), blocks).alias("block"), F.explode(F.array(*_cells(F.col(key_col)))).alias("cell"))
    often = hits.groupBy("block", "cell").agg(F.count("*").alias("n")).where("n > 1")
    words = often.groupBy("block", F.expr("cell div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cell % 64)")).alias("bits")
    )
    packed = words.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"))
    every = F.sequence(F.lit(0), F.lit(BLOCK_CELLS // 64 - 1))
    return packed.select("block", F.transform(every, lambda w: F.coalesce(F.try_element_at("found", w), F.lit(0))).alias("words"))


def _with_repeats(rows: DataFrame, key_col: str, n_rows: int) -> DataFrame:
    """The rows with ``repeats``: false only where no other row has the same key."""
    blocks = min(MAX_BLOCKS, n_rows * CELLS_PER_TEXT // BLOCK_CELLS + 1)
    found = repeat_filter(rows.select(key_col), key_col, blocks).withColumnsRenamed({"block": "filter_block", "words": "filter_words"})
    hit = [
        F.coalesce(F.getbit(F.get("filter_words", F.shiftright(cell, 6)), cell.bitwiseAND(63)) == 1, F.lit(False))
        for cell in _cells(F.col(key_col))
    ]
    met = rows.join(F.broadcast(found), _block(F.col(key_col), blocks) == F.col("filter_block"), "left")
    return met.select(*rows.columns, (hit[0] & hit[1]).alias("repeats"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per document, dropped ones too.

    Texts are equal when they differ in white space alone; null texts are empty.
    Of equal texts the smallest id stays, a null id only where there is no other.
    Of rows that also repeat the id, one stays.
    """
    text_hash = F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256")
    hashed = written(docs.select(F.col(id_col).alias("doc_id"), text_hash), "text-hashes")
    n_rows = hashed.count()
    marked = _with_repeats(hashed, "text_sha256", n_rows)
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    alone = marked.where("not repeats").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    rows = written(marked.where("repeats").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("n")), "possible-copies")
    groups = rows.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.sum("n").alias("group_size"))
    named = join_groups(rows, groups, ["text_sha256"], "group_size", n_rows)
    # Rows that repeat id and text were counted; here they are rows again.
    runs = named.withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(n - 1) div {_RUN}"))))
    first = F.col("run") * _RUN
    each = runs.withColumn("nth", F.explode(F.sequence(first, F.least(first + _RUN, F.col("n")) - 1)))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 0)
    return alone.unionByName(each.withColumn("kept", kept).select(columns))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those whose text an earlier one has; see ``duplicate_groups``.

    Copies are reduced to one in each task before they shuffle.
    """
    key = F.sha2(normalised(F.col(text_col)), 256)
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(text_col))
    rows = docs.select(F.struct("*").alias("row"), order.alias("order"), key.alias("key"))
    marked = _with_repeats(rows, "key", docs.count())
    first = marked.where("repeats").groupBy("key").agg(F.min_by("row", "order").alias("row"))
    return marked.where("not repeats").select("row.*").union(first.select("row.*"))
