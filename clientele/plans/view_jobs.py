"""Customer-360 and the lookup and summary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import views
from clientele.plans import base


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per customer."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True, names=True)
    return ws.c360


def find_customer(spark: SparkSession, data_dir: str, company_id: int = 1001, identifier: str = "C-00001001") -> DataFrame:
    """Look a customer up by id or name and report the value percentile."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True, names=True)
    return views.find_customer(ws.c360, company_id, identifier)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10, measure: str = "clv") -> DataFrame:
    """The n most valuable customers per company."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True, names=True)
    return views.top_customers(ws.c360, n=n, measure=measure)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, CLV and churn per value tier and churn band."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return views.segment_summary(ws.c360)


def customer_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention strategy per customer."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return views.customer_strategy(ws.c360)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-level headline figures."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return views.executive_summary(ws.c360, ws.raw("companies"))


def best_channel_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CLV per channel and region with the best marked."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True, line_columns=["region", "marketing_channel"])
    return views.best_channel_region(ws.lines, ws.c360)


def tenure_band_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CLV by tenure band."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return views.tenure_band_clv(ws.c360)


def signup_cohort_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and CLV per signup month."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return views.signup_cohort_clv(ws.clean, ws.c360)
