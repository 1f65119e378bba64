"""Review-cycle signals, alerts and outcome checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import logs, series, signals, value
from clientele.plans import base


def _trend(ws: base.Workspace) -> DataFrame:
    return series.forecast_trend(series.sales_forecast(ws.days))


def _settings(ws: base.Workspace) -> DataFrame:
    return logs.alert_settings_current(ws.raw("companies"), ws.raw("alert_setting_changes"))


def _gate(ws: base.Workspace, now: dt.datetime) -> DataFrame:
    return logs.alert_frequency_gate(_settings(ws), ws.raw("alert_log"), now)


def signal_churn_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers newly above 60 % churn risk, by value tier."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return signals.signal_churn_spike(ws.c360, ws.raw("recommendations"), ws.raw("agent_cycles"))


def signal_clv_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose total value fell since the last snapshot."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return signals.signal_clv_drop(logs.snapshot_change(ws.clv, ws.raw("metric_snapshots")))


def signal_revenue_dip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with falling forecast or a sharp monthly drop."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return signals.signal_revenue_dip(_trend(ws), series.month_over_month(series.monthly_sales(ws.lines)))


def signal_seasonal_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with a volatile forecast."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return signals.signal_seasonal_anomaly(_trend(ws))


def signal_throttle(spark: SparkSession, data_dir: str, now: dt.datetime = logs.DEFAULT_NOW) -> DataFrame:
    """Which candidate signals were already recommended within 24 hours."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    return signals.signal_throttle(ws.raw("recommendations"), signals.default_candidates(ws.raw("companies")), now)


def observe_outcomes(spark: SparkSession, data_dir: str, now: dt.datetime = logs.DEFAULT_NOW) -> DataFrame:
    """Outcome of open churn-spike recommendations."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return signals.observe_outcomes(ws.raw("recommendations"), ws.c360, now)


def churn_alert(spark: SparkSession, data_dir: str, now: dt.datetime = logs.DEFAULT_NOW) -> DataFrame:
    """Churn alerts per company."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return signals.churn_alert(ws.c360, _settings(ws), _gate(ws, now))


def sales_decline_alert(spark: SparkSession, data_dir: str, now: dt.datetime = logs.DEFAULT_NOW) -> DataFrame:
    """Sales decline alerts per company."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    monthly = series.monthly_sales(ws.lines)
    return signals.sales_decline_alert(monthly, series.sales_decline_factors(monthly), _settings(ws), _gate(ws, now))


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn, value-mix and forecast risk flags per company."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return signals.risk_flags(ws.c360, value.pareto_share(ws.clv), _trend(ws))


def business_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recommendation rules that fire per company."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    return signals.business_recommendations(ws.c360)


def check_signals(ws: base.Workspace, spike: DataFrame, recs: DataFrame, snapshots: DataFrame, now: dt.datetime,
                  targets: DataFrame | None = None) -> DataFrame:
    """Every signal of one review cycle, checked against the given logs."""
    trend, companies = _trend(ws), ws.raw("companies")
    return signals.signal_cycle(
        companies,
        spike,
        signals.signal_clv_drop(logs.snapshot_change(ws.clv, snapshots)),
        signals.signal_revenue_dip(trend, series.month_over_month(series.monthly_sales(ws.lines))),
        signals.signal_seasonal_anomaly(trend),
        signals.signal_throttle(recs, signals.default_candidates(companies), now),
        signals.observe_outcomes(recs, ws.c360, now, targets=targets),
    )


def signal_cycle(spark: SparkSession, data_dir: str, now: dt.datetime = logs.DEFAULT_NOW) -> DataFrame:
    """One review cycle per company: every signal checked, throttled and summarised, plus observations."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    recs = ws.raw("recommendations")
    spike = signals.signal_churn_spike(ws.c360, recs, ws.raw("agent_cycles"))
    return check_signals(ws, spike, recs, ws.raw("metric_snapshots"), now)


def review_cycle_trail(spark: SparkSession, data_dir: str, now: dt.datetime = logs.DEFAULT_NOW) -> DataFrame:
    """The steps of one review cycle per company, in order."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    recs = ws.raw("recommendations")
    spike = ws.cut(signals.signal_churn_spike(ws.c360, recs, ws.raw("agent_cycles")), "churn-spike")
    cycle = check_signals(ws, spike, recs, ws.raw("metric_snapshots"), now)
    return signals.review_trail(ws.c360, cycle, spike, signals.observe_outcomes(recs, ws.c360, now))


def action_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action plan for every signal the review cycle fires, per company."""
    ws = base.value_workspace(spark, data_dir, shared_customers=True)
    trend = _trend(ws)
    return signals.action_plans(
        signals.signal_churn_spike(ws.c360, ws.raw("recommendations"), ws.raw("agent_cycles")),
        signals.signal_clv_drop(logs.snapshot_change(ws.clv, ws.raw("metric_snapshots"))),
        signals.signal_revenue_dip(trend, series.month_over_month(series.monthly_sales(ws.lines))),
        signals.signal_seasonal_anomaly(trend))
