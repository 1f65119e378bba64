"""Runs that write: each computes a job's result and stores it under ``out_dir``.

Layout below ``out_dir``:

- ``clean_lines/company_id=..`` and ``rejected_lines/`` (reason per line),
- ``customers/company_id=..`` (the wide customer table),
- ``uploads/company_id=../upload_id=..`` and ``upload_catalog/`` (re-registering replaces),
- ``scrubbed_lines/company_id=..`` (raw lines without NaN and infinite numbers),
- ``report/`` (the management report: one CSV folder per table, replaced together),
- ``cycle_trail/`` (the steps of each review cycle; read one back with :func:`cycle_trail`),
- ``alert_settings/``, ``recommendations/`` and ``recommendation_targets/`` (every customer that a
  recommendation targets) (versioned: readers see one complete version),
- ``analyses/`` (the analysis store), ``alert_log/``, ``metric_snapshots/``, ``agent_cycles/`` and
  ``cycle_signals/`` (what each review cycle checked and found) (appended),
- ``models/churn`` (one version per training run) with ``churn_metrics/`` and ``churn_importance/``,
- ``imported_lines/company_id=..`` and ``rejected_files/`` (CSV files that lack required columns),
- ``exports/customers/company_id=..`` (CSV with header, replaced as a whole).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.operators import churn, cleaning, customers, logs, ml, profiling, series, signals, value, views
from clientele.operators.logs import ts_literal
from clientele.plans import base, model_jobs, signal_jobs
from clientele.sources import csv_uploads, fs, store
from clientele.sources.schemas import SCHEMAS


def log_so_far(ws: base.Workspace, out_dir: str, name: str) -> DataFrame:
    """The given log ``name`` and what earlier runs appended to it below ``out_dir``."""
    given, path = ws.raw(name), fs.join(out_dir, name)
    if not fs.exists(ws.spark, path):
        return given
    return given.unionByName(ws.spark.read.schema(SCHEMAS[name]).parquet(path))


def numbered(rows: DataFrame, log: DataFrame, id_column: str, order: list[str]) -> DataFrame:
    """``rows`` (a few per company) with ids that follow the largest one in ``log``."""
    last = log.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]
    return rows.withColumn(id_column, (F.row_number().over(Window.orderBy(*order)) + F.lit(last)).cast("bigint"))


def run_clean_order_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write clean lines partitioned by company and rejected lines with their reason.

    Re-running over the same input replaces the same partitions with the same rows.
    """
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    raw = ws.raw("order_lines")
    store.write_partitioned(cleaning.clean_order_lines(raw), fs.join(out_dir, "clean_lines"), ["company_id"])
    store.write_partitioned(cleaning.rejected_order_lines(raw), fs.join(out_dir, "rejected_lines"), ["company_id"])
    return spark.read.parquet(fs.join(out_dir, "clean_lines"))


def run_import_csv_uploads(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Import uploaded CSV files; importing an upload again replaces its lines.  Returns the files that were rejected."""
    lines = csv_uploads.read_csv_uploads(spark, csv_dir)
    store.write_partitioned(lines, fs.join(out_dir, "imported_lines"), ["company_id", "upload_id"])
    path = fs.join(out_dir, "rejected_files")
    store.write_version(csv_uploads.rejected_csv_uploads(spark, csv_dir), path)
    return store.read_version(spark, path)


def run_customer_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the wide customer table partitioned by company."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    path = fs.join(out_dir, "customers")
    store.write_partitioned(customers.customer_features(ws.lines, ws.metrics), path, ["company_id"])
    return spark.read.parquet(path)


def store_upload_lines(lines: DataFrame, out_dir: str) -> None:
    """Keep the lines of every upload as they came; storing an upload again replaces its lines only."""
    store.write_partitioned(lines, fs.join(out_dir, "uploads"), ["company_id", "upload_id"])


def load_upload(spark: SparkSession, out_dir: str, company_id: int, upload_id: int) -> DataFrame:
    """The stored lines of one upload, with the columns and types they came with.

    Reads that upload's folder only.  No rows if the company has no such upload.
    """
    lines = SCHEMAS["order_lines"]
    stored = spark.read.schema(lines).parquet(fs.join(out_dir, "uploads"))
    return stored.where((F.col("company_id") == company_id) & (F.col("upload_id") == upload_id)).select(*lines.names)


def run_register_uploads(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store every upload's lines by company and upload, and the column catalog of the usable ones beside them.

    Uploads with a critical validation issue have no catalog, so later jobs pass
    them over.  Re-registering an upload overwrites its own partition only.
    """
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    uploads, lines = ws.raw("uploads"), ws.raw("order_lines")
    store_upload_lines(lines, out_dir)
    usable = profiling.usable_uploads(uploads, profiling.validate_uploads(uploads, lines)).select("upload_id")
    catalog = profiling.column_catalog(uploads, lines.join(usable, "upload_id", "left_semi"))
    store.write_partitioned(catalog, fs.join(out_dir, "upload_catalog"), ["company_id", "upload_id"])
    return spark.read.parquet(fs.join(out_dir, "upload_catalog"))


def run_scrub_non_finite(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write all raw lines without NaN and infinite numbers; returns what was replaced."""
    raw = base.Workspace(spark, data_dir).raw("order_lines")
    store.write_partitioned(cleaning.scrub_non_finite(raw), fs.join(out_dir, "scrubbed_lines"), ["company_id"])
    return cleaning.non_finite_values(raw)


def run_alert_settings(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the merged alert settings as a new version of the settings table."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    cur = logs.alert_settings_current(ws.raw("companies"), ws.raw("alert_setting_changes"))
    path = fs.join(out_dir, "alert_settings")
    store.write_version(cur, path)
    return store.read_version(spark, path)


def run_clv_analysis(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Predict CLV and append it to the analysis store as type clv."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    clv = ws.clv
    store.append_analysis(spark, fs.join(out_dir, "analyses"), "clv", clv,
                          ["customer_key", "predicted_clv", "clv_adjusted", "monthly_forecast", "value_tier"],
                          {"horizon_months": 12, "discount_rate": 0.1})
    return clv


def run_sales_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Forecast sales and append each company's forecast with its growth rate and volatility."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    fc = series.sales_forecast(ws.days)
    trend = series.forecast_trend(fc).select("company_id", F.col("growth_pct").alias("growth_rate"), "volatility")
    rows = fc.join(trend, "company_id")
    store.append_analysis(spark, fs.join(out_dir, "analyses"), "sales_forecast", rows,
                          ["day", "forecast", "lower_bound", "upper_bound", "growth_rate", "volatility"])
    return fc


def run_churn_analysis(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Train and save the churn model, write its metrics and importances, append the scores as type churn."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    model, scored = model_jobs.train_churn_model(ws, model_jobs._features(ws), fs.join(out_dir, "models", "churn"))
    ml.classification_metrics(scored).write.mode("overwrite").parquet(fs.join(out_dir, "churn_metrics"))
    spark.createDataFrame(ml.feature_importance(model), "position int, feature string, importance double") \
        .write.mode("overwrite").parquet(fs.join(out_dir, "churn_importance"))
    store.append_analysis(spark, fs.join(out_dir, "analyses"), "churn", scored,
                          ["customer_key", "churn_probability", "predicted_churn", "risk_category"])
    return scored


def run_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the management report as tables and return each one's name and rows.

    All tables come from one state of the data and one churn model, and replace
    the report before them together.
    """
    columns = [c for c in customers.ROLLUP_COLUMNS if c not in ("preferred_category", "preferred_sub_category")]
    ws = base.Workspace(spark, data_dir, shared_customers=True, columns=columns, line_columns=())
    c360 = ws.c360
    _, scored = model_jobs.train_churn_model(ws, model_jobs._features(ws), fs.join(out_dir, "models", "churn"))
    counts = store.write_table_set({
        "executive_summary": views.executive_summary(c360, ws.raw("companies")),
        "tier_value_summary": value.tier_value_summary(ws.clv),
        "risk_category_summary": churn.risk_category_summary(ws.scores, ws.clv),
        "sales_forecast": series.sales_forecast(ws.days),
        "business_recommendations": signals.business_recommendations(c360),
        "customer_360": c360,
        "churn_analysis": scored.select(*model_jobs.SCORE_COLUMNS, "in_holdout"),
        "churn_model_metrics": ml.classification_metrics(scored),
    }, fs.join(out_dir, "report"))
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def run_export_customer_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Export the customer table as CSV with a header, one folder per company, as a new complete version."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    rows = views.export_rows(ws.c360)
    path = fs.join(out_dir, "exports", "customers")
    store.write_version(rows, path, partition_cols=["company_id"], fmt="csv", options=store.CSV_OPTIONS)
    return rows


def _alert_rows(df: DataFrame, alert_type: str, details: F.Column, risk: F.Column, now: dt.datetime) -> DataFrame:
    return df.select("company_id", F.lit(alert_type).alias("alert_type"), risk.cast("double").alias("risk_level"),
                     F.to_json(details).alias("details_json"), F.lit("delivered").alias("status"),
                     ts_literal(now).alias("created_at"), ts_literal(now).alias("delivered_at"))


def _append_alerts(rows: DataFrame, log: DataFrame, out_dir: str) -> DataFrame:
    rows = numbered(rows, log, "alert_id", ["company_id", "alert_type"])
    rows.write.mode("append").partitionBy("company_id").parquet(fs.join(out_dir, "alert_log"))
    return rows


def run_alerts(spark: SparkSession, data_dir: str, out_dir: str, now: dt.datetime = logs.DEFAULT_NOW) -> DataFrame:
    """Raise churn and sales alerts and append them, details as JSON, to the alert log."""
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    settings = logs.alert_settings_current(ws.raw("companies"), ws.raw("alert_setting_changes"))
    log = log_so_far(ws, out_dir, "alert_log")
    gate = logs.alert_frequency_gate(settings, log, now)
    churn = signals.churn_alert(ws.c360, settings, gate)
    monthly = series.monthly_sales(ws.lines)
    sales = signals.sales_decline_alert(monthly, series.sales_decline_factors(monthly), settings, gate)
    rows = _alert_rows(churn, "churn", F.struct("customer_count", "total_value", F.col("top").alias("highest_risk_customers")),
                       F.col("risk_level"), now).unionByName(_alert_rows(
        sales, "sales", F.struct("current_sales", "previous_sales", "change_amount",
                                 F.col("decline_pct").alias("decline_percentage"), "current_month", "previous_month",
                                 "factors"), F.col("decline_pct") / 100.0, now))
    return _append_alerts(rows, log, out_dir)


def run_signal_cycle(spark: SparkSession, data_dir: str, out_dir: str, now: dt.datetime = logs.DEFAULT_NOW) -> DataFrame:
    """One review cycle on the given logs and those of earlier runs.

    Appends the cycle of each company, the signals it checked, its value
    snapshot and one churn alert per company whose churn signal fires.  New
    churn recommendations and observed outcomes go into a new version of the
    recommendation log, and all customers they target into the table of targets,
    so the next cycle knows whom this one has targeted.
    """
    ws = base.Workspace(spark, data_dir, shared_customers=True)
    recs = store.read_version(spark, fs.join(out_dir, "recommendations"))
    recs = ws.raw("recommendations") if recs is None else recs
    past, snapshots, alerts = [log_so_far(ws, out_dir, n) for n in ("agent_cycles", "metric_snapshots", "alert_log")]

    targets = store.read_version(spark, fs.join(out_dir, "recommendation_targets"))
    if targets is not None:
        # A run that broke off may have left targets of recommendations that were never logged.
        targets = targets.join(recs.select("rec_id"), "rec_id", "left_semi")

    spike = ws.cut(signals.signal_churn_spike(ws.c360, recs, past, targets), "churn-spike")
    cycles = ws.cut(numbered(ws.raw("companies").select("company_id"), past, "cycle_id", ["company_id"]), "cycle-ids")
    result = ws.cut(signal_jobs.check_signals(ws, spike, recs, snapshots, now, targets), "cycle-signals")

    outcomes = signals.observe_outcomes(recs, ws.c360, now, targets=targets).select("rec_id", F.col("outcome").alias("_new_outcome"))
    observed = recs.join(outcomes, "rec_id", "left").withColumn(
        "outcome_recorded_at", F.when(F.col("_new_outcome").isNotNull(), ts_literal(now))
        .otherwise(F.col("outcome_recorded_at"))).withColumn(
        "outcome", F.coalesce("_new_outcome", "outcome")).select(*recs.columns)
    spike_recs = numbered(spike.join(cycles, "company_id"), recs, "rec_id", ["company_id", "value_tier"])
    new_targets = signals.newly_at_risk(ws.c360, recs, past, targets).join(
        spike_recs.select("rec_id", "company_id", "value_tier"), ["company_id", "value_tier"]).select("rec_id", "customer_key")
    store.write_version(new_targets if targets is None else targets.unionByName(new_targets),
                        fs.join(out_dir, "recommendation_targets"))
    new_recs = spike_recs.select(
        "rec_id", "cycle_id", "company_id", F.lit("churn_spike").alias("signal_type"),
        F.concat(F.lit("Churn spike: "), F.col("value_tier"), F.lit(" customers")).alias("title"),
        F.format_string("%d customers newly at risk, value %.2f", F.col("customers"), F.col("tier_clv")).alias("body"),
        F.col("targets").alias("target_customers"), "priority", F.lit("pending").alias("status"),
        ts_literal(now).alias("created_at"))
    store.write_version(observed.unionByName(new_recs, allowMissingColumns=True), fs.join(out_dir, "recommendations"))

    firing = spike.groupBy("company_id").agg(
        F.sum("customers").alias("customer_count"), F.sum("tier_clv").alias("total_value"),
        F.flatten(F.collect_list("targets")).alias("highest_risk_customers"))
    _append_alerts(_alert_rows(firing, "churn", F.struct("customer_count", "total_value", "highest_risk_customers"),
                               F.lit(signals.CHURN_SPIKE_THRESHOLD), now), alerts, out_dir)
    logs.snapshot_change(ws.clv, snapshots).select(
        "company_id", F.lit("total_clv").alias("metric"), F.col("current").alias("value"),
        ts_literal(now).alias("recorded_at")).write.mode("append").parquet(fs.join(out_dir, "metric_snapshots"))
    result.join(cycles, "company_id").write.mode("append").parquet(fs.join(out_dir, "cycle_signals"))
    trail = signals.review_trail(ws.c360, result, spike, signals.observe_outcomes(recs, ws.c360, now, targets=targets))
    trail.join(cycles, "company_id").withColumn("logged_at", ts_literal(now)).write.mode("append").parquet(fs.join(out_dir, "cycle_trail"))
    found = result.groupBy("company_id").agg(F.count_if("fired").alias("signals_found"), F.count_if("acted").alias("actions_taken"))
    # Written last: a cycle that broke off is not counted as one.
    cycles.join(found, "company_id").select(
        "cycle_id", "company_id", F.lit("manual").alias("trigger"), ts_literal(now).alias("started_at"),
        ts_literal(now).alias("finished_at"), F.lit("completed").alias("status"), "signals_found", "actions_taken",
    ).write.mode("append").parquet(fs.join(out_dir, "agent_cycles"))
    return result


def cycle_trail(spark: SparkSession, out_dir: str, cycle_id: int) -> DataFrame:
    """The logged steps of one review cycle, in order; none if it broke off before its end."""
    finished = spark.read.parquet(fs.join(out_dir, "agent_cycles")).select("cycle_id").distinct()
    steps = spark.read.parquet(fs.join(out_dir, "cycle_trail")).where(F.col("cycle_id") == cycle_id)
    return steps.join(finished, "cycle_id", "left_semi").orderBy("position")
