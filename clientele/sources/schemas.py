"""Declared schemas of the service's tables.

Reading with a declared schema keeps types stable across uploads (a file whose
optional columns are all null still yields the same columns) and avoids a
schema-inference pass over large inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPANIES = _struct(
    ("company_id", _L), ("company_name", _S), ("business_type", _S), ("currency", _S), ("created_at", _TS)
)

UPLOADS = _struct(
    ("upload_id", _L), ("company_id", _L), ("file_name", _S), ("description", _S),
    ("uploaded_by", _S), ("uploaded_at", _TS), ("status", _S),
)

# Raw order lines as exported by the customer: dates are text.
ORDER_LINES = _struct(
    ("upload_id", _L), ("file_row", _L), ("company_id", _L), ("customer_id", _S), ("customer_name", _S),
    ("order_id", _S), ("order_date", _S), ("ship_date", _S), ("product_id", _S), ("category", _S),
    ("sub_category", _S), ("sales", _D), ("quantity", _L), ("discount", _D), ("profit", _D),
    ("region", _S), ("segment", _S), ("postal_code", _S), ("num_of_returns", _L), ("support_contacts", _L),
    ("satisfaction_score", _D), ("promotion_response", _D), ("marketing_channel", _S), ("signup_date", _S),
    ("loaded_at", _TS),
)

ENGAGEMENT_EVENTS = _struct(
    ("event_id", _L), ("company_id", _L), ("customer_id", _S), ("event_ts", _TS), ("channel", _S),
    ("event_type", _S), ("value", _D), ("props", _S), ("received_at", _TS),
)

ANALYSIS_RESULTS = _struct(
    ("analysis_id", _L), ("company_id", _L), ("upload_id", _L), ("analysis_type", _S),
    ("created_at", _TS), ("results_json", _S), ("model_info_json", _S),
)

ALERT_LOG = _struct(
    ("alert_id", _L), ("company_id", _L), ("alert_type", _S), ("risk_level", _D), ("details_json", _S),
    ("status", _S), ("created_at", _TS), ("delivered_at", _TS),
)

ALERT_SETTING_CHANGES = _struct(
    ("change_id", _L), ("company_id", _L), ("alert_type", _S), ("threshold", _D), ("min_customers", _L),
    ("comparison_periods", _L), ("alert_frequency", _S), ("changed_at", _TS), ("changed_by", _S),
)

AGENT_CYCLES = _struct(
    ("cycle_id", _L), ("company_id", _L), ("trigger", _S), ("started_at", _TS), ("finished_at", _TS),
    ("status", _S), ("signals_found", _L), ("actions_taken", _L), ("summary", _S), ("reasoning_backend", _S),
)

RECOMMENDATIONS = _struct(
    ("rec_id", _L), ("cycle_id", _L), ("company_id", _L), ("signal_type", _S), ("title", _S), ("body", _S),
    ("target_customers", T.ArrayType(_S)), ("priority", _S), ("status", _S), ("created_at", _TS),
    ("decided_at", _TS), ("decided_by", _S), ("outcome", _S), ("outcome_recorded_at", _TS),
)

METRIC_SNAPSHOTS = _struct(("company_id", _L), ("metric", _S), ("value", _D), ("recorded_at", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "companies": COMPANIES,
    "uploads": UPLOADS,
    "order_lines": ORDER_LINES,
    "engagement_events": ENGAGEMENT_EVENTS,
    "analysis_results": ANALYSIS_RESULTS,
    "alert_log": ALERT_LOG,
    "alert_setting_changes": ALERT_SETTING_CHANGES,
    "agent_cycles": AGENT_CYCLES,
    "recommendations": RECOMMENDATIONS,
    "metric_snapshots": METRIC_SNAPSHOTS,
}
