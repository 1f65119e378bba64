"""Steps that several jobs share: how often they read the order lines, and what they return."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clientele.operators import customers
from clientele.plans import base, customer_jobs, extra_jobs, signal_jobs, value_jobs, view_jobs


@pytest.mark.parametrize("job", [
    customer_jobs.customer_rollup, customer_jobs.region_relative_spend, extra_jobs.transactions_with_customer_features,
    value_jobs.clv_evaluation,
])
def test_raw_lines_are_not_read_again_for_the_result(spark, small, job):
    assert not [f for f in job(spark, small).inputFiles() if "order_lines" in f]


def test_rollup_counts_ids_and_keeps_customers_without_company(spark):
    columns = ("company_id long, customer_key string, customer_name string, order_id string, product_key string, order_day string, "
               "category string, sub_category string")
    lines = spark.createDataFrame([
        (1, "a", "New", "o2", "p1", "2024-02-01", "x", "s"), (1, "a", "Old", "o1", "p1", "2024-01-01", "y", "s"),
        (1, "a", None, "o1", "p2", "2024-01-02", "y", "r"), (1, "a", None, "o3", None, "2024-01-03", "x", "r"),
        (None, "a", "None", "o1", "p1", "2024-01-01", "z", "z"),
    ], columns).withColumn("order_day", F.col("order_day").cast("date"))
    numbers = ["sales", "profit", "quantity", "discount", "num_of_returns", "support_contacts", "satisfaction_score", "promotion_response"]
    rollup = customers.customer_rollup(lines.withColumns({c: F.lit(1.0) for c in numbers}))
    got = {r.company_id: (r.customer_name, r.total_orders, r.unique_products, r.preferred_category, r.preferred_sub_category, r.total_sales)
           for r in rollup.collect()}
    assert got == {1: ("Old", 3, 2, "x", "r", 4.0), None: ("None", 1, 1, "z", "z", 1.0)}


@pytest.mark.parametrize("job", [value_jobs.clv_evaluation, signal_jobs.signal_cycle, extra_jobs.filter_customers, view_jobs.customer_360])
def test_lines_are_written_without_what_the_job_never_reads(spark, small, monkeypatch, job):
    written, cut = {}, base.Workspace.cut
    monkeypatch.setattr(base.Workspace, "cut", lambda ws, df, name: written.setdefault(name, cut(ws, df, name)))
    job(spark, small)
    assert not {"category", "sub_category", "quantity", "discount", "support_contacts"} & set(written["lines"].columns)


def test_rollup_reads_the_sources_of_the_wanted_columns_only(spark):
    lines = spark.createDataFrame([(1, "a", "o1", "2024-01-01", 2.0, 1.0), (1, "a", "o2", "2024-01-03", 3.0, 1.0)],
                                  "company_id long, customer_key string, order_id string, order_day string, sales double, profit double")
    rollup = customers.customer_rollup(lines, customers.VALUE_COLUMNS)
    assert rollup.columns == customers.VALUE_COLUMNS
    assert [tuple(r) for r in rollup.collect()] == [(1, "a", 2, "2024-01-01", "2024-01-03", 5.0, 2.0)]
