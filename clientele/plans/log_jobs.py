"""Jobs over the service's logs: uploads, analyses, settings, alerts, cycles, events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import logs
from clientele.plans import base


def list_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's uploads, newest first."""
    ws = base.Workspace(spark, data_dir)
    return logs.list_uploads(ws.raw("uploads"))


def latest_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest persisted analysis per company and type."""
    ws = base.Workspace(spark, data_dir)
    return logs.latest_analysis(ws.raw("analysis_results"))


def analysis_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persisted CLV and churn results as typed rows."""
    ws = base.Workspace(spark, data_dir)
    return logs.analysis_result_rows(ws.raw("analysis_results"))


def forecast_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest persisted forecast per company as daily rows."""
    ws = base.Workspace(spark, data_dir)
    return logs.forecast_result_rows(ws.raw("analysis_results"))


def alert_settings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alert settings per company and alert type."""
    ws = base.Workspace(spark, data_dir)
    return logs.alert_settings_current(ws.raw("companies"), ws.raw("alert_setting_changes"))


def alert_frequency_gate(spark: SparkSession, data_dir: str, now: dt.datetime = logs.DEFAULT_NOW) -> DataFrame:
    """Whether each company may send a new alert of each type."""
    ws = base.Workspace(spark, data_dir)
    settings = logs.alert_settings_current(ws.raw("companies"), ws.raw("alert_setting_changes"))
    return logs.alert_frequency_gate(settings, ws.raw("alert_log"), now)


def alert_history(spark: SparkSession, data_dir: str, company_id: int = 1001, alert_type: str | None = None,
                  since: dt.datetime | None = None) -> DataFrame:
    """A company's alerts with figures from their details."""
    ws = base.Workspace(spark, data_dir)
    return logs.alert_history(ws.raw("alert_log"), company_id, alert_type, since)


def pending_recommendations(spark: SparkSession, data_dir: str, now: dt.datetime = logs.DEFAULT_NOW,
                            min_age_hours: int = 24) -> DataFrame:
    """Recommendations awaiting a decision or an outcome check."""
    ws = base.Workspace(spark, data_dir)
    return logs.pending_recommendations(ws.raw("recommendations"), now, min_age_hours)


def recent_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty newest review cycles per company."""
    ws = base.Workspace(spark, data_dir)
    return logs.recent_cycles(ws.raw("agent_cycles"), ws.raw("recommendations"))


def snapshot_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current total value against the last snapshot."""
    ws = base.Workspace(spark, data_dir)
    return logs.snapshot_change(ws.clv, ws.raw("metric_snapshots"))


def customer_record(spark: SparkSession, data_dir: str, company_id: int = 1001, customer: str = "C-00001001") -> DataFrame:
    """A customer's first line in the newest upload containing them."""
    ws = base.Workspace(spark, data_dir)
    return logs.customer_record(ws.raw("uploads"), ws.raw("order_lines"), ws.raw("analysis_results"), company_id, customer)


def engagement_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions per event type and channel."""
    ws = base.Workspace(spark, data_dir)
    return logs.engagement_flow(ws.raw("engagement_events"))


def event_props_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event properties with a validity flag."""
    ws = base.Workspace(spark, data_dir)
    return logs.event_props_parse(ws.raw("engagement_events"))
