"""The wide customer table, its CSV export and the inputs of a review cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import customers, logs, series, views
from clientele.plans import base


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per customer with every upload-time feature."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    return customers.customer_features(ws.lines, ws.metrics)


def export_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the CSV export writes (see the export run job for the files)."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    return views.export_rows(ws.c360)


def build_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every company and cycle input (clv, churn, sales_forecast): the live result when the
    company has clean lines now, else its latest persisted analysis; one summary row each."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    live_clv = ws.clv.groupBy("company_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("input", F.lit("clv"))
    live_churn = ws.scores.groupBy("company_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("input", F.lit("churn"))
    live_fc = series.sales_forecast(ws.days).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("input", F.lit("sales_forecast"))
    live = live_clv.unionByName(live_churn).unionByName(live_fc).withColumn("source", F.lit("live"))
    stored = logs.latest_analysis(ws.raw("analysis_results")).select(
        "company_id", F.col("analysis_type").alias("input"), "analysis_id", "created_at",
        F.col("result_rows").cast("bigint").alias("_stored_rows"))
    grid = ws.raw("companies").select("company_id", F.explode(F.array(
        F.lit("clv"), F.lit("churn"), F.lit("sales_forecast"))).alias("input"))
    j = grid.join(live, ["company_id", "input"], "left").join(stored, ["company_id", "input"], "left")
    return j.select(
        "company_id", "input",
        F.coalesce("source", F.when(F.col("analysis_id").isNotNull(), F.lit("persisted"))).alias("source"),
        F.when(F.col("source").isNull(), F.col("analysis_id")).alias("analysis_id"),
        F.when(F.col("source").isNull(), F.col("created_at")).alias("persisted_at"),
        F.coalesce("rows", "_stored_rows").alias("rows"))
