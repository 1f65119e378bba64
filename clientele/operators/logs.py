"""The service's logs: uploads, persisted analyses, alert settings and alerts,
review cycles, recommendations, snapshots and engagement events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.functions.dates import seconds_between
from clientele.functions.keys import customer_key, tidy_label
from clientele.functions.stats import group_positions

# Fixed reference time of the log jobs, so results do not depend on the wall clock.
DEFAULT_NOW = dt.datetime(2024, 7, 1, 0, 0, 0)


def ts_literal(value: dt.datetime) -> F.Column:
    """A wall-clock literal (built from text, so no time zone is applied)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def list_uploads(uploads: DataFrame) -> DataFrame:
    """Each company's uploads, newest first (ties: larger upload id first), without their rows."""
    ranked = group_positions(uploads, ["company_id"], [F.desc("uploaded_at"), F.desc("upload_id")])
    return ranked.select("company_id", "position", "upload_id", "file_name", "description", "uploaded_at", "status")


def latest_analysis(results: DataFrame) -> DataFrame:
    """Newest persisted run per company and analysis type (ties: larger id) and its result size."""
    newest = results.groupBy("company_id", "analysis_type").agg(
        F.max_by(F.struct("analysis_id", "upload_id", "created_at", "results_json"),
                 F.struct("created_at", "analysis_id")).alias("_r"))
    return newest.select(
        "company_id", "analysis_type", "_r.analysis_id", "_r.upload_id", "_r.created_at",
        F.json_array_length("_r.results_json").alias("result_rows"))


CUSTOMER_RESULT = T.ArrayType(T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("customer_name", T.StringType()),
    T.StructField("clv", T.DoubleType()), T.StructField("churn_probability", T.DoubleType()),
    T.StructField("value_tier", T.StringType()),
]))

FORECAST_RESULT = T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()), T.StructField("forecast", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()), T.StructField("upper_bound", T.DoubleType()),
]))

MODEL_INFO = T.StructType([T.StructField("growth_rate", T.DoubleType()), T.StructField("volatility", T.DoubleType())])


def analysis_result_rows(results: DataFrame) -> DataFrame:
    """Persisted customer-level CLV and churn results unpacked from JSON into typed rows."""
    runs = results.where(F.col("analysis_type").isin("clv", "churn"))
    return runs.select(
        "analysis_id", "company_id", "analysis_type", "created_at",
        F.posexplode(F.from_json("results_json", CUSTOMER_RESULT)).alias("position", "_e"),
    ).select("analysis_id", "position", "company_id", "analysis_type", "created_at", "_e.*")


def forecast_result_rows(results: DataFrame) -> DataFrame:
    """The newest persisted sales forecast per company as daily rows with growth rate and volatility."""
    fc = results.where(F.col("analysis_type") == "sales_forecast")
    newest = fc.groupBy("company_id").agg(F.max_by(F.struct("analysis_id", "results_json", "model_info_json"),
                                                   F.struct("created_at", "analysis_id")).alias("_r"))
    info = F.from_json("_r.model_info_json", MODEL_INFO)
    return newest.select(
        "company_id", F.col("_r.analysis_id").alias("analysis_id"), info.alias("_i"),
        F.explode(F.from_json("_r.results_json", FORECAST_RESULT)).alias("_e"),
    ).select(
        "company_id", "analysis_id", F.try_to_date("_e.date", "yyyy-MM-dd").alias("day"),
        "_e.forecast", "_e.lower_bound", "_e.upper_bound",
        F.col("_i.growth_rate").alias("growth_rate"), F.col("_i.volatility").alias("volatility"))


# Alert settings a company starts from, per alert type:
# (alert_type, threshold, min_customers, comparison_periods, alert_frequency).
DEFAULT_ALERT_SETTINGS = [
    ("churn", 0.7, 3, None, "daily"),
    ("sales", 0.15, None, 2, "weekly"),
]


def alert_settings_current(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Current alert settings per company and type: defaults, then every save in order.

    Each field takes the value of the latest save (by changed_at, then
    change_id) that set it; fields no save set keep their default.
    """
    defaults = F.array(*[F.struct(
        F.lit(t).alias("alert_type"), F.lit(th).cast("double").alias("d_threshold"),
        F.lit(mc).cast("bigint").alias("d_min_customers"), F.lit(cp).cast("bigint").alias("d_comparison_periods"),
        F.lit(fr).alias("d_alert_frequency")) for t, th, mc, cp, fr in DEFAULT_ALERT_SETTINGS])
    base = companies.select("company_id", F.explode(defaults).alias("_d")).select("company_id", "_d.*")
    order = F.struct("changed_at", "change_id")

    def latest(col: F.Column) -> F.Column:
        return F.max_by(col, F.when(col.isNotNull(), order))

    merged = changes.groupBy("company_id", "alert_type").agg(
        latest(F.col("threshold")).alias("_threshold"), latest(F.col("min_customers")).alias("_min_customers"),
        latest(F.col("comparison_periods")).alias("_comparison_periods"),
        latest(tidy_label("alert_frequency")).alias("_alert_frequency"),
        F.max("changed_at").alias("updated_at"), F.count(F.lit(1)).alias("changes"))
    j = base.join(merged, ["company_id", "alert_type"], "left")
    return j.select(
        "company_id", "alert_type",
        *[F.coalesce(f"_{c}", f"d_{c}").alias(c) for c in ("threshold", "min_customers", "comparison_periods",
                                                             "alert_frequency")],
        "updated_at", F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"))


GATE_SECONDS = {"daily": 86400, "weekly": 604800}


def alert_frequency_gate(settings: DataFrame, alerts: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Whether a new alert may go out: more than a day (daily) or week (weekly) since the last one."""
    last = alerts.where(F.col("created_at") <= ts_literal(now)).groupBy("company_id", "alert_type").agg(
        F.max("created_at").alias("last_alert"))
    j = settings.select("company_id", "alert_type", "alert_frequency").join(last, ["company_id", "alert_type"], "left")
    elapsed = seconds_between("last_alert", ts_literal(now))
    freq = F.col("alert_frequency")
    opened = (F.when(F.col("last_alert").isNull(), True)
              .when(freq == "daily", F.col("elapsed_s") > GATE_SECONDS["daily"])
              .when(freq == "weekly", F.col("elapsed_s") > GATE_SECONDS["weekly"]).otherwise(True))
    return j.withColumn("elapsed_s", elapsed.cast("bigint")).withColumn("open", opened).select(
        "company_id", "alert_type", "alert_frequency", "last_alert", "elapsed_s", "open")


def alert_history(alerts: DataFrame, company_id: int, alert_type: str | None = None,
                  since: dt.datetime | None = None) -> DataFrame:
    """A company's alerts, optionally of one type and since a time, with figures from the details."""
    a = alerts.where(F.col("company_id") == company_id)
    if alert_type:
        a = a.where(F.col("alert_type") == alert_type)
    if since is not None:
        a = a.where(F.col("created_at") >= ts_literal(since))
    churn = F.col("alert_type") == "churn"
    count = F.when(churn, F.get_json_object("details_json", "$.customer_count").try_cast("double").try_cast("bigint"))
    value = F.when(churn, F.get_json_object("details_json", "$.total_value").try_cast("double"))
    decline = F.when(F.col("alert_type") == "sales",
                     F.get_json_object("details_json", "$.decline_percentage").try_cast("double"))
    out = a.select("alert_id", "company_id", "alert_type", "created_at", "risk_level", "status",
                   count.alias("customer_count"),
                   value.alias("total_value"), decline.alias("decline_percentage"))
    description = (
        F.when(churn & F.col("customer_count").isNotNull(), F.format_string(
            "%d customers at churn risk, total value %s", F.col("customer_count"),
            F.format_number(F.coalesce("total_value", F.lit(0.0)), 2)))
        .when((F.col("alert_type") == "sales") & F.col("decline_percentage").isNotNull(),
              F.format_string("Sales declined by %s%%", F.format_number("decline_percentage", 1)))
        .otherwise(F.concat(F.initcap("alert_type"), F.lit(" alert")))
    )
    return out.withColumn("description", description)


def pending_recommendations(recs: DataFrame, now: dt.datetime = DEFAULT_NOW, min_age_hours: int = 24) -> DataFrame:
    """Recommendations awaiting a decision or an outcome check, at least ``min_age_hours`` old."""
    cutoff = ts_literal(now - dt.timedelta(hours=min_age_hours))
    pending = F.col("status") == "pending"
    observe = F.col("status").isin("approved", "done") & F.col("outcome").isNull()
    kept = recs.where((pending | observe) & (F.col("created_at") <= cutoff))
    ranked = group_positions(kept, ["company_id"], ["created_at", "rec_id"])
    return ranked.select(
        "rec_id", "company_id", "position", "signal_type", "status",
        F.when(pending, "decision").otherwise("observation").alias("needs"), "created_at",
        F.coalesce(F.size("target_customers"), F.lit(0)).cast("int").alias("targets"))


def recent_cycles(cycles: DataFrame, recs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest review cycles per company with duration and recommendations produced."""
    w = Window.partitionBy("company_id").orderBy(F.desc("started_at"), F.desc("cycle_id"))
    top = cycles.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    made = recs.where(F.col("cycle_id").isNotNull()).groupBy("cycle_id").agg(F.count(F.lit(1)).alias("recommendations"))
    return top.join(made, "cycle_id", "left").select(
        "company_id", "position", "cycle_id", "trigger", "status", "started_at",
        (F.timestamp_diff("MICROSECOND", "started_at", "finished_at") / 1e6).alias("duration_s"),
        "signals_found", F.coalesce("recommendations", F.lit(0)).cast("bigint").alias("recommendations"))


def snapshot_change(clv: DataFrame, snapshots: DataFrame, metric: str = "total_clv") -> DataFrame:
    """Current total adjusted CLV per company against its last recorded snapshot."""
    current = clv.groupBy("company_id").agg(F.sum("clv_adjusted").alias("current"))
    prev = snapshots.where((F.col("metric") == metric) & F.col("value").isNotNull()).groupBy("company_id").agg(
        F.max_by("value", "recorded_at").alias("previous"), F.max("recorded_at").alias("previous_at"))
    return current.join(prev, "company_id", "left").select(
        "company_id", "current", "previous", "previous_at",
        F.when(F.col("previous") != 0, 100.0 * (F.col("current") - F.col("previous")) / F.col("previous")).alias("change_pct"))


def customer_record(uploads: DataFrame, lines: DataFrame, results: DataFrame, company_id: int, customer: str) -> DataFrame:
    """A customer's first line in the company's newest upload containing them, with that upload's analyses."""
    key = customer_key(F.lit(customer))
    hits = lines.where((F.col("company_id") == company_id) & (customer_key("customer_id") == key)).select(
        "upload_id", "file_row", "order_id", "order_date", "sales")
    newest = hits.join(uploads.select("upload_id", "uploaded_at"), "upload_id").orderBy(
        F.desc("uploaded_at"), F.desc("upload_id"), F.asc("file_row")).limit(1)
    analyses = results.groupBy("upload_id").agg(F.count(F.lit(1)).alias("analyses"))
    return newest.join(analyses, "upload_id", "left").select(
        F.lit(company_id).cast("bigint").alias("company_id"), key.alias("customer_key"), "upload_id", "file_row",
        "order_id", "order_date", "sales", F.coalesce("analyses", F.lit(0)).cast("bigint").alias("analyses"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event id: the delivery received first."""
    cols = [c for c in events.columns if c != "event_id"]
    return events.groupBy("event_id").agg(
        F.min_by(F.struct(*cols), F.struct("received_at")).alias("_e")).select("event_id", "_e.*").select(*events.columns)


def engagement_flow(events: DataFrame) -> DataFrame:
    """Interactions per company, event type and channel; redeliveries count once."""
    e = first_deliveries(events).withColumn("channel", tidy_label("channel"))
    return e.groupBy("company_id", "event_type", "channel").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_total"))


PROPS_SCHEMA = T.StructType([
    T.StructField("page", T.StringType()), T.StructField("campaign", T.StringType()),
    T.StructField("ref", T.StringType()), T.StructField("k", T.LongType()),
])


def event_props_parse(events: DataFrame) -> DataFrame:
    """Typed members of each event's JSON properties; malformed or non-object payloads flagged."""
    e = first_deliveries(events)
    valid = F.json_object_keys("props").isNotNull()
    parsed = F.from_json("props", PROPS_SCHEMA)
    return e.select("event_id", F.coalesce(valid, F.lit(False)).alias("valid"), parsed.alias("_p")).select(
        "event_id", "valid", *[F.when(F.col("valid"), F.col(f"_p.{c}")).alias(c) for c in ("page", "campaign", "ref", "k")])


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Reference SQL of the upload listing.
LIST_UPLOADS_SQL = """
SELECT company_id, CAST(row_number() OVER (PARTITION BY company_id ORDER BY uploaded_at DESC, upload_id DESC) AS INTEGER)
       AS position, upload_id, file_name, description, uploaded_at, status
FROM uploads
"""

# Reference SQL of the newest analysis per company and type.
LATEST_ANALYSIS_SQL = """
SELECT company_id, analysis_type, analysis_id, upload_id, created_at,
       CAST(json_array_length(results_json) AS INTEGER) AS result_rows
FROM analysis_results
QUALIFY row_number() OVER (PARTITION BY company_id, analysis_type ORDER BY created_at DESC, analysis_id DESC) = 1
"""

# Reference SQL of interactions per event type and channel.
ENGAGEMENT_FLOW_SQL = """
WITH e AS (SELECT * FROM engagement_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT company_id, event_type, lower(trim(channel)) AS channel, count(*) AS events,
       count(DISTINCT customer_id) AS customers, coalesce(sum(value), 0.0) AS value_total
FROM e GROUP BY ALL
"""

# Reference SQL of recommendations awaiting a decision or an outcome check.
PENDING_RECOMMENDATIONS_SQL = """
WITH k AS (
  SELECT * FROM recommendations
  WHERE (status = 'pending' OR (status IN ('approved', 'done') AND outcome IS NULL))
    AND created_at <= TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 24 HOUR)
SELECT rec_id, company_id, CAST(row_number() OVER (PARTITION BY company_id ORDER BY created_at, rec_id) AS INTEGER)
       AS position, signal_type, status, CASE WHEN status = 'pending' THEN 'decision' ELSE 'observation' END AS needs,
       created_at, CAST(coalesce(len(target_customers), 0) AS INTEGER) AS targets
FROM k
"""

# Reference SQL of the twenty newest cycles per company.
RECENT_CYCLES_SQL = """
WITH r AS (SELECT cycle_id, count(*) AS n FROM recommendations WHERE cycle_id IS NOT NULL GROUP BY 1),
c AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY started_at DESC, cycle_id DESC) AS position
      FROM agent_cycles)
SELECT company_id, CAST(position AS INTEGER) AS position, cycle_id, trigger, status, started_at,
       date_diff('microsecond', started_at, finished_at) / 1e6 AS duration_s, signals_found, coalesce(n, 0) AS recommendations
FROM c LEFT JOIN r USING (cycle_id) WHERE position <= 20
"""

# Reference SQL of the current alert settings (defaults, then saves in order).
ALERT_SETTINGS_CURRENT_SQL = """
WITH d AS (
  SELECT company_id, t.alert_type, t.threshold, t.min_customers, t.comparison_periods, t.alert_frequency
  FROM companies, (VALUES ('churn', 0.7, 3, NULL, 'daily'), ('sales', 0.15, NULL, 2, 'weekly'))
       AS t(alert_type, threshold, min_customers, comparison_periods, alert_frequency)),
c AS (
  SELECT company_id, alert_type,
         arg_max(threshold, (changed_at, change_id)) FILTER (WHERE threshold IS NOT NULL) AS threshold,
         arg_max(min_customers, (changed_at, change_id)) FILTER (WHERE min_customers IS NOT NULL) AS min_customers,
         arg_max(comparison_periods, (changed_at, change_id)) FILTER (WHERE comparison_periods IS NOT NULL)
           AS comparison_periods,
         arg_max(lower(trim(alert_frequency)), (changed_at, change_id)) FILTER (WHERE alert_frequency IS NOT NULL)
           AS alert_frequency,
         max(changed_at) AS updated_at, count(*) AS changes
  FROM alert_setting_changes GROUP BY 1, 2)
SELECT d.company_id, d.alert_type, coalesce(c.threshold, d.threshold) AS threshold,
       coalesce(c.min_customers, d.min_customers) AS min_customers,
       coalesce(c.comparison_periods, d.comparison_periods) AS comparison_periods,
       coalesce(c.alert_frequency, d.alert_frequency) AS alert_frequency, c.updated_at, coalesce(c.changes, 0) AS changes
FROM d LEFT JOIN c USING (company_id, alert_type)
"""
