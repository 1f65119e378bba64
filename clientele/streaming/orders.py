"""Ingest of arriving order-line files into the clean table, with running daily sales."""

from __future__ import annotations


from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import cleaning
from clientele.sources import fs
from clientele.streaming.common import current_rows, run_available, write_changes

KEY = ["company_id", "order_id", "product_key"]


def _prior(spark: SparkSession, path: str, batch: DataFrame, epoch_id: int, cols: list[str]) -> DataFrame | None:
    """Rows written by earlier epochs for the batch's companies (partition-pruned), or None."""
    if not fs.exists(spark, path):
        return None
    df = spark.read.parquet(path)
    companies = [r.company_id for r in batch.select("company_id").distinct().collect()]
    return df.where(F.col("company_id").isin(companies) & (F.col("epoch") < epoch_id)).select(*cols)


def ingest_batch(batch: DataFrame, epoch_id: int, out_dir: str) -> DataFrame:
    """Clean one micro-batch, write new keys to the clean table and rejects to quarantine.

    A key already written by an earlier epoch is not written again (loaded_at
    only grows, so the earlier arrival is the one the batch rule keeps).
    Output partitions are (company_id, epoch): a replayed epoch overwrites
    exactly its own partitions.  Returns the rows newly added.
    """
    spark = batch.sparkSession
    clean_dir, reject_dir = fs.join(out_dir, "clean_lines"), fs.join(out_dir, "quarantine")
    fresh = cleaning.clean_order_lines(batch).withColumn("epoch", F.lit(epoch_id))
    prior = _prior(spark, clean_dir, batch, epoch_id, KEY)
    if prior is not None:
        seen = [fresh[k].eqNullSafe(prior[k]) for k in KEY]  # a missing product is a key like any other
        fresh = fresh.join(prior, reduce(and_, seen), "left_anti")
    fresh = fresh.cache()
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "company_id", "epoch").parquet(clean_dir)
    cleaning.rejected_order_lines(batch).withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(reject_dir)
    return fresh


DAY = ["company_id", "order_day"]
DAILY_SALES = "company_id bigint, order_day date, sales double, lines bigint"


def add_daily_sales(new_rows: DataFrame, epoch_id: int, daily_dir: str) -> None:
    """Add the batch's new clean rows to the totals of their companies and days; other days are not written again."""
    added = new_rows.groupBy(*DAY).agg(F.sum("sales").alias("new_sales"), F.count(F.lit(1)).alias("new_lines"))
    before = current_rows(new_rows.sparkSession, daily_dir, DAY, DAILY_SALES, epoch_id)
    write_changes(added.join(before, DAY, "left").select(
        *DAY, (F.coalesce("sales", F.lit(0.0)) + F.col("new_sales")).alias("sales"),
        (F.coalesce("lines", F.lit(0)) + F.col("new_lines")).alias("lines")), daily_dir, DAY, epoch_id)


def ingest_order_lines(stream: DataFrame, out_dir: str, checkpoint: str, daily: bool = False) -> None:
    """Run the ingest stream over the available files (optionally keeping running daily sales)."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        new_rows = ingest_batch(batch, epoch_id, out_dir)
        if daily:
            add_daily_sales(new_rows, epoch_id, fs.join(out_dir, "daily_sales"))
        new_rows.unpersist()

    run_available(stream.writeStream.foreachBatch(process), checkpoint)


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(fs.join(out_dir, "clean_lines")).drop("epoch")
