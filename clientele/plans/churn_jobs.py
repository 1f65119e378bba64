"""Churn scoring jobs (formula path) and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import churn
from clientele.plans import base


def churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formula churn score, risk category, predicted flag and CLV value segment."""
    ws = base.Workspace(spark, data_dir)
    return ws.scores


def blended_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn score blended with low customer value, in four levels."""
    ws = base.Workspace(spark, data_dir)
    return churn.blended_risk(ws.scores, ws.clv)


def risk_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, score and CLV per risk category."""
    ws = base.Workspace(spark, data_dir)
    return churn.risk_category_summary(ws.scores, ws.clv)


def segment_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV segment by risk category counts."""
    ws = base.Workspace(spark, data_dir)
    return churn.segment_risk_matrix(ws.scores)


def cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per CLV value segment."""
    ws = base.Workspace(spark, data_dir)
    return churn.cohort_churn(ws.scores)


def churn_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of customer metrics with the churn score."""
    ws = base.Workspace(spark, data_dir)
    return churn.churn_correlations(ws.metrics, ws.clv, ws.scores)


def churn_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline churn figures per company."""
    ws = base.Workspace(spark, data_dir)
    return churn.churn_insights(ws.scores, ws.clv)


def tenure_year_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean churn score by whole tenure years."""
    ws = base.Workspace(spark, data_dir)
    return churn.tenure_year_churn(ws.metrics, ws.scores)


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten customers most likely to churn per company."""
    ws = base.Workspace(spark, data_dir)
    return churn.outreach_list(ws.scores, ws.clv, ws.rollup)
