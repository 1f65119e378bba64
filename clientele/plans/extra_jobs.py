"""Jobs for the further summaries, filters and views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import extras, series
from clientele.plans import base, runs
from clientele.session import scratch_path


def clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean, median and total CLV per company with per-tier maps."""
    return extras.clv_summary(base.value_workspace(spark, data_dir, shared_customers=True).c360)


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and shares per value tier and per risk category."""
    c360 = base.value_workspace(spark, data_dir, shared_customers=True).c360
    return extras.tier_counts(c360, "value_tier").unionByName(extras.tier_counts(c360, "risk_category"))


def year_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per company and year-month present in the lines."""
    return extras.year_month_sales(base.Workspace(spark, data_dir, shared_customers=True).clean)


def transaction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of average order values per company."""
    return extras.transaction_distribution(base.value_workspace(spark, data_dir, shared_customers=True).metrics)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of customer measures per company."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    feats = ws.metrics.join(ws.c360.select("company_id", "customer_key", "clv", "churn_score"),
                            ["company_id", "customer_key"])
    return extras.correlation_matrix(feats)


def outreach_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk customers per outreach bucket."""
    return extras.outreach_by_value(base.value_workspace(spark, data_dir, shared_customers=True).c360)


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retention per value tier."""
    return extras.retention_by_segment(base.value_workspace(spark, data_dir, shared_customers=True).c360)


def high_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium customers above 0.5 churn score."""
    return extras.high_value_at_risk(base.value_workspace(spark, data_dir, shared_customers=True, names=True).c360)


def new_vs_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """New against repeat customers per company."""
    return extras.new_vs_repeat(base.value_workspace(spark, data_dir, shared_customers=True).metrics)


def transactions_with_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines joined with their customer's key metrics."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True, line_columns=["product_key"])
    return extras.transactions_with_customer_features(ws.lines, ws.c360)


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of each customer's earliest line."""
    return extras.customer_demographics(base.Workspace(spark, data_dir, shared_customers=True).clean)


def distinct_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channels, regions and segments per company."""
    return extras.distinct_options(base.Workspace(spark, data_dir, shared_customers=True).clean)


def forecast_every_nth(spark: SparkSession, data_dir: str) -> DataFrame:
    """About thirty evenly spaced forecast days per company."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    return extras.forecast_every_nth(series.sales_forecast(ws.days))


def json_details_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event properties parsed to a map and written back as JSON."""
    return extras.json_details_roundtrip(base.Workspace(spark, data_dir, shared_customers=True).raw("engagement_events"))


def segment_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value tiers with churn scores."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return extras.segment_view(ws.clv, ws.scores)


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that have order lines."""
    return base.Workspace(spark, data_dir, shared_customers=True).raw("order_lines").select("company_id").distinct()


def filter_tenure_range(spark: SparkSession, data_dir: str, low: float = 1.0, high: float = 3.0) -> DataFrame:
    """Customers whose tenure in years lies in [low, high]."""
    return base.value_workspace(spark, data_dir, shared_customers=True, names=True).c360.where(F.col("tenure_years").between(low, high))


def filter_customers(spark: SparkSession, data_dir: str, channels: Sequence[str] | None = ("web", "email"),
                     regions: Sequence[str] | None = ("north", "south"), segments: Sequence[str] | None = None) -> DataFrame:
    """Customers of chosen marketing channels, regions and segments with their value and churn risk."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True, line_columns=["region", "segment", "marketing_channel"])
    return extras.filter_customers(ws.c360, ws.lines, channels, regions, segments)


def at_risk_by_value(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Customers likely to churn, ranked by value, with their company's count and total value at risk."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True, names=True)
    return extras.at_risk_by_value(ws.c360, threshold)


def report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the management report, by default to a new folder of the shared one, and list its tables."""
    return runs.run_report(spark, data_dir, out_dir or scratch_path(spark, "report"))
