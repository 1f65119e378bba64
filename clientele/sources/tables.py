"""Batch readers for the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.sources import fs
from clientele.sources.schemas import SCHEMAS


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir``: ``<name>.parquet`` (file or folder), else ``<name>/``."""
    single = fs.join(data_dir, f"{name}.parquet")
    return single if fs.exists(spark, single) else fs.join(data_dir, name)


# Tables whose per-row work (parsing, regexes, JSON) is heavy enough to spread out.
HEAVY_TABLES = {"order_lines", "engagement_events"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer partitions than cores.

    A large table stored as few big files (or one row group) would otherwise
    do all of its per-row work in a handful of tasks; a table already split
    into enough partitions is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; filters and projections push into the scan."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, data_dir, name))
    return spread(df) if name in HEAVY_TABLES else df
