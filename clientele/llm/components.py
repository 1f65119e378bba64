"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.session import shared_dir


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least")).checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the component's smallest node) of every node with a link.

    ``edges`` holds two columns of one orderable type, in either direction and
    with repeats; rows with a null end or equal ends link nothing.  Each round
    first hangs every larger neighbour of a node on the node's least neighbour,
    then every smaller one, until all components are stars around their
    smallest node.  Joins run on written tables, so that Spark can split a hub.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    a, b = edges.columns
    stars = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            both.join(_least_neighbour(both), "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("least", "u").alias("v"))
            .distinct()
            .checkpoint()
        )
        least = _least_neighbour(larger)
        stars = (
            larger.join(least, "u")
            .where(F.col("v") != F.col("least"))
            .select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(least.select("u", F.col("least").alias("v")))
            .distinct()
            .checkpoint()
        )
