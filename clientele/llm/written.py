"""Cut a plan's lineage with a table that all executors can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientele.session import scratch_path


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written as Parquet to a new folder of the cluster's shared one and read from there."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
