"""Drop lines that many documents share, by keep bitmaps instead of rewritten text.

Lines travel as 128-bit hashes.  Their counts are first summed per hash and
slot of documents, so that a line found everywhere is a few rows; those are
range-partitioned by hash, sorted by document and position, and streamed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The characters stripped from both ends of a line.
BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Documents are counted in so many slots per line before a line's counts meet.
SLOTS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc, position, hash, other_hash``: one row per line whose key isn't empty."""
    lowered = F.translate("text", _UPPER, _LOWER)
    lines = docs.select("doc", F.posexplode(_lines(lowered)).alias("position", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    return lines.select("doc", "position", key.alias("key")).where("key != ''").select(
        "doc", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), F.col("key")).alias("other_hash")
    )


def _doc_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart, rows that repeat an id with another text included."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """``hash, other_hash, first_doc, first_position`` of the lines found in at least ``min_docs`` documents."""
    slotted = (
        lines.groupBy("hash", "other_hash", "doc").agg(F.min("position").alias("position"))
        .groupBy("hash", "other_hash", F.pmod(F.xxhash64("doc"), F.lit(SLOTS)).alias("slot"))
        .agg(F.count("*").alias("docs"), F.min(F.struct("doc", "position")).alias("first"))
    )
    same_line = Window.partitionBy("hash", "other_hash")
    streamed = slotted.repartitionByRange("hash", "other_hash").select(
        "hash", "other_hash", "first",
        F.row_number().over(same_line.orderBy("first")).alias("nth"),
        F.sum("docs").over(same_line).alias("docs"),
    )
    return streamed.where((F.col("nth") == 1) & (F.col("docs") >= min_docs)).select(
        "hash", "other_hash", F.col("first.doc").alias("first_doc"), F.col("first.position").alias("first_position")
    )


def drop_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, dropped``: for each document that loses lines, a sparse bitmap of them.

    ``dropped`` maps a word's number to its 64 bits; line ``n`` is bit ``n % 64``
    of word ``n / 64``, and words without a dropped line are left out.
    """
    lines = _hashed_lines(docs.select(_doc_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")))
    hits = lines.join(shared_lines(lines, min_docs), ["hash", "other_hash"])
    if keep_first:
        hits = hits.where((F.col("doc") != F.col("first_doc")) | (F.col("position") != F.col("first_position")))
    bit = F.expr("shiftleft(1L, position % 64)")
    words = hits.groupBy("doc", F.expr("position div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def mark_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, n_lines, n_dropped, kept_text``: each input row as a struct, and what is left of its text.

    A line's key is the line without ASCII white space at its ends, A-Z in
    lower case.  All lines whose key is found in at least ``min_docs``
    documents go, but for the first one when ``keep_first`` is set; lines
    without a key stay.  Rows that repeat an id and its text are one document
    and fare alike.  A null or empty text has one empty line.
    """
    bitmaps = drop_bitmaps(docs, min_docs, keep_first, id_col, text_col).select(
        F.col("doc.id").alias("id"), F.col("doc.text").alias("hash"), "dropped"
    )
    rows = docs.select(F.struct("*").alias("row"), _doc_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    marked = rows.join(bitmaps, F.col("doc.id").eqNullSafe(F.col("id")) & (F.col("doc.text") == F.col("hash")), "left")
    lines = marked.select("row", "dropped", _lines(F.col("text")).alias("lines"))
    stays = "(line, n) -> coalesce(shiftright(try_element_at(dropped, n div 64), n % 64) & 1, 0) = 0"
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.expr(f"filter(lines, {stays})"))
    return lines.select("row", "lines", kept.alias("kept")).select(
        "row", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"),
    )


def dedup_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their shared lines taken out of the text; see ``mark_lines``."""
    marked = mark_lines(docs, min_docs, keep_first, id_col, text_col)
    return marked.select(*(
        F.col("kept_text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns
    ))


def line_report(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` of every document."""
    return mark_lines(docs, min_docs).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
