"""Versioned tables, the CSV export round trip, and laws the queries must keep."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clientele.operators import churn, cleaning, extras, logs
from clientele.plans import log_jobs, runs
from clientele.plans.base import Workspace


def test_rollup_conserves_sales_and_matrix_rows_add_up(spark, small):
    ws = Workspace(spark, small)
    total_lines = ws.clean.agg(F.sum("sales")).first()[0]
    total_customers = ws.rollup.agg(F.sum("total_sales")).first()[0]
    assert abs(total_lines - total_customers) < 1e-6 * max(1.0, abs(total_lines))
    m = churn.segment_risk_matrix(ws.scores)
    assert m.where(F.col("low") + F.col("medium") + F.col("high") + F.col("extremely_high") != F.col("row_total")).count() == 0


def test_result_rows_follow_array_length(spark, odd):
    rows = log_jobs.analysis_result_rows(spark, odd).groupBy("analysis_id").count()
    lengths = log_jobs.latest_analysis(spark, odd)  # newest runs only; check those ids
    j = rows.join(lengths.select("analysis_id", "result_rows"), "analysis_id")
    assert j.where(F.col("count") != F.col("result_rows")).count() == 0


def test_gate_is_closed_at_exactly_one_day(spark):
    import datetime as dt

    now = logs.DEFAULT_NOW
    settings = spark.createDataFrame([(1, "churn", "daily"), (2, "churn", "daily"), (3, "sales", "weekly")],
                                     "company_id bigint, alert_type string, alert_frequency string")
    alerts = spark.createDataFrame([
        (1, "churn", now - dt.timedelta(days=1)),
        (2, "churn", now - dt.timedelta(days=1, seconds=1)),
        (3, "sales", now - dt.timedelta(days=7)),
    ], "company_id bigint, alert_type string, created_at timestamp_ntz")
    got = {r.company_id: r.open for r in logs.alert_frequency_gate(settings, alerts, now).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_a_stored_upload_loads_as_it_came(spark, odd, scratch):
    lines = Workspace(spark, odd).raw("order_lines")
    runs.store_upload_lines(lines, scratch)
    company, upload = lines.groupBy("company_id", "upload_id").count().orderBy(F.desc("count")).first()[:2]
    loaded = runs.load_upload(spark, scratch, company, upload)
    want = lines.where((F.col("upload_id") == upload) & (F.col("company_id") == company))
    assert loaded.schema.names == lines.schema.names
    assert loaded.exceptAll(want).count() == want.exceptAll(loaded).count() == 0 < want.count()
    assert len(loaded.inputFiles()) and "PartitionFilters: [isnotnull(company_id" in loaded._jdf.queryExecution().toString()
    assert runs.load_upload(spark, scratch, company + 1, upload).count() == 0


def test_non_finite_numbers_are_listed_and_replaced(spark):
    # Made-up lines: only the columns that are scrubbed matter.
    inf, nan = float("inf"), float("nan")
    rows = [(1, 1, 9, nan, -inf, 0.5, inf, None), (1, 1, 9, nan, -inf, 0.5, inf, None), (1, 2, 9, 1.0, None, 0.0, 3.0, nan)]
    raw = spark.createDataFrame(rows, "upload_id long, file_row long, company_id long, sales double, discount double, "
                                      "profit double, satisfaction_score double, promotion_response double")
    found = {(r.file_row, r.column_name): (r.found, r.replacement) for r in cleaning.non_finite_values(raw).collect()}
    assert found == {(1, "sales"): ("NaN", 0.0), (1, "discount"): ("-Infinity", 0.0), (1, "satisfaction_score"): ("Infinity", None),
                     (2, "promotion_response"): ("NaN", None)}
    scrubbed = cleaning.scrub_non_finite(raw)
    assert scrubbed.count() == 3 and cleaning.non_finite_values(scrubbed).count() == 0


def test_customers_at_risk_are_ranked_with_totals(spark):
    rows = [(1, f"C{i}", "n", 0.5 + i / 100, [None, 5.0, 7.0, 7.0][i % 4], ["Premium", "Low"][i % 2]) for i in range(30)] + [
        (2, "C0", "n", 0.2, 1.0, "Premium")]
    c360 = spark.createDataFrame(rows, "company_id long, customer_key string, customer_name string, churn_score double, clv double, value_tier string")
    got = extras.at_risk_by_value(c360).orderBy("position").collect()
    want = sorted((r for r in rows if r[3] > 0.5), key=lambda r: (-(r[4] or -1), r[1]))
    assert [r.customer_key for r in got] == [r[1] for r in want] and [r.position for r in got] == list(range(1, 30))
    assert [r.customer_key for r in got if r.premium_position] == [r[1] for r in want if r[5] == "Premium"][:10]
    assert {(r.at_risk_count, r.at_risk_value) for r in got} == {(29, sum(r[4] or 0 for r in want))}
