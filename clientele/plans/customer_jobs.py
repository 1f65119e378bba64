"""Jobs over clean lines and the customer roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import cleaning, customers
from clientele.plans import base


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated clean lines of every upload."""
    ws = base.Workspace(spark, data_dir)
    return ws.clean


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with order, sales, product and service totals."""
    ws = base.Workspace(spark, data_dir)
    return customers.customer_rollup(ws.lines)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, tenure and value metrics per customer."""
    ws = base.value_workspace(spark, data_dir)
    return ws.metrics.select(*customers.CUSTOMER, *customers.METRIC_COLUMNS)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile RFM scores per company and the named segment."""
    ws = base.value_workspace(spark, data_dir)
    return customers.rfm_scores(ws.metrics)


def rfm_fixed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores on fixed thresholds with a three-digit code and label."""
    ws = base.value_workspace(spark, data_dir)
    return customers.rfm_fixed_scores(ws.metrics)


def purchase_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unevenness of each customer's purchases over the months of the year."""
    ws = base.Workspace(spark, data_dir)
    return customers.purchase_seasonality(ws.clean)


def recent_activity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent lines against the expected 30 % share, for every customer."""
    ws = base.Workspace(spark, data_dir)
    return customers.recent_activity_change(ws.clean)


def region_relative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value relative to the main region's mean line sale."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True, line_columns=["region"])
    return customers.region_relative_spend(ws.lines, ws.metrics)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based churn labels per customer."""
    ws = base.value_workspace(spark, data_dir)
    return customers.churn_labels(ws.metrics)


def bootstrap_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload-time CLV, discounted CLV, value tier and high-spender flag."""
    ws = base.value_workspace(spark, data_dir)
    return customers.bootstrap_clv(ws.metrics)


def top_category_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most bought category."""
    ws = base.Workspace(spark, data_dir)
    return customers.top_category_per_customer(ws.clean)


def customer_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer and category with its share."""
    ws = base.Workspace(spark, data_dir)
    return customers.customer_category_spend(ws.clean)


def cap_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean line amounts clipped to each company's interquartile fence."""
    ws = base.Workspace(spark, data_dir)
    return cleaning.cap_sales_outliers(ws.clean)
