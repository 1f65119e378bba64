"""Lifetime-value jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import customers, value
from clientele.plans import base


def predicted_clv(spark: SparkSession, data_dir: str, horizon_months: int = 12, annual_rate: float = 0.1,
                  outlier_handling: str = "cap") -> DataFrame:
    """Per-customer predicted and discounted CLV, capped at the company's 99th percentile, with tier."""
    ws = base.value_workspace(spark, data_dir)
    if (horizon_months, annual_rate, outlier_handling) == (12, 0.1, "cap"):
        return ws.clv
    return ws.predicted(horizon_months=horizon_months, annual_rate=annual_rate, outlier_handling=outlier_handling)


def clv_segments(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """n equal-frequency CLV segments per company and the top-10 % flag."""
    ws = base.value_workspace(spark, data_dir)
    return value.clv_segments(ws.clv, n=n)


def clv_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and quantiles of adjusted CLV per company."""
    ws = base.value_workspace(spark, data_dir)
    v = ws.clv
    return value.clv_describe(v, value.clv_segments(v))


def tier_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV totals and shares per value tier."""
    ws = base.value_workspace(spark, data_dir)
    return value.tier_value_summary(ws.clv)


def pareto_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of value held by the top 10 % and 20 % of customers."""
    ws = base.value_workspace(spark, data_dir)
    return value.pareto_share(ws.clv)


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of adjusted CLV per company with the p80 marker."""
    ws = base.value_workspace(spark, data_dir)
    return value.clv_histogram(ws.clv)


def gamma_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method-of-moments Gamma fit of positive average order values."""
    ws = base.value_workspace(spark, data_dir)
    return value.gamma_moments(ws.metrics)


def monthly_forecast_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly revenue per value tier."""
    ws = base.value_workspace(spark, data_dir)
    return value.monthly_forecast_by_segment(ws.clv)


def gamma_gamma_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid fit of the spend model's (p, q, v) per company."""
    ws = base.value_workspace(spark, data_dir)
    return value.gamma_gamma_grid(ws.metrics)


def expected_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected average order value per customer from the fitted spend model."""
    ws = base.value_workspace(spark, data_dir)
    return value.expected_transaction(ws.metrics, value.gamma_gamma_grid(ws.metrics))


def clv_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV under every customer pattern of each company's business profile."""
    ws = base.value_workspace(spark, data_dir)
    return value.clv_profiles(ws.metrics, ws.raw("companies"))


def clv_evaluation(spark: SparkSession, data_dir: str, horizon_days: int = 365) -> DataFrame:
    """Out-of-time check: CLV predicted from lines before the last year against that year's actual sales."""
    ws = base.value_workspace(spark, data_dir)
    before, after = value.holdout_pairs(ws.lines, horizon_days)
    m = ws.cut(customers.customer_metrics(customers.customer_rollup(before, ws.columns), customers.company_as_of(before)), "customers-before")
    pred = value.predicted_clv(m, horizon_months=12, outlier_handling="none")
    pairs = pred.select("company_id", "customer_key", F.col("predicted_clv").alias("predicted")).join(
        after, ["company_id", "customer_key"], "left").withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    return value.clv_evaluation(ws.cut(pairs, "pairs"))


def clv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV report per company in long form."""
    ws = base.value_workspace(spark, data_dir)
    return value.clv_report(ws.clv, ws.scores, value.tier_value_summary(ws.clv), value.pareto_share(ws.clv))


def clv_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CLV job's customer table: predicted and adjusted CLV, tier, segment and top flag."""
    ws = base.value_workspace(spark, data_dir)
    seg = value.clv_segments(ws.clv)
    return ws.clv.join(seg, ["company_id", "customer_key"])
