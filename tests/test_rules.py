"""Rule checks on small made-up log rows and on the business-profile parameters."""

from __future__ import annotations

import datetime as dt


from clientele.operators import logs, signals, value
from clientele.plans.base import Workspace


def test_profiles_shift_and_clamp(spark, small):
    ws = Workspace(spark, small)
    prof = value.clv_profiles(ws.metrics, ws.raw("companies")).select(
        "business_type", "customer_pattern", "horizon_months", "annual_rate", "outlier_handling").distinct().collect()
    got = {(r.business_type, r.customer_pattern): (r.horizon_months, round(r.annual_rate, 6), r.outlier_handling) for r in prof}
    assert got[("b2b", "Loyal")] == (48, 0.08, "none")
    assert got[("subscription", "High Churn")] == (18, 0.13, "cap")
    assert got[("retail", "High Churn")] == (6, 0.17, "cap")
    assert all(6 <= h <= 60 and 0.05 <= r <= 0.2 for h, r, _ in got.values())


def test_throttle_window_and_churn_spike_exemption(spark):
    now = logs.DEFAULT_NOW
    # Made-up recommendation log rows.
    recs = spark.createDataFrame([
        (1, "clv_drop", now - dt.timedelta(hours=23, minutes=59)),
        (2, "clv_drop", now - dt.timedelta(hours=24)),
        (3, "churn_spike", now - dt.timedelta(hours=1)),
        (4, "revenue_dip", now + dt.timedelta(hours=1)),
    ], "company_id bigint, signal_type string, created_at timestamp_ntz")
    cand = spark.createDataFrame([(1, "clv_drop"), (2, "clv_drop"), (3, "churn_spike"), (4, "revenue_dip")],
                                 "company_id bigint, signal_type string")
    got = {r.company_id: (r.suppressed, r.last_at is None) for r in signals.signal_throttle(recs, cand, now).collect()}
    assert got == {1: (True, False), 2: (False, False), 3: (False, False), 4: (False, True)}


def test_observe_outcomes_counts_distinct_clean_targets(spark):
    now = logs.DEFAULT_NOW
    old = now - dt.timedelta(days=2)
    # Made-up recommendations and customer scores.
    recs = spark.createDataFrame([
        (1, 7, "churn_spike", ["C-1", " c-1", "C-2"], "approved", None, old),
        (2, 7, "churn_spike", ["C-3"], "done", None, old),
        (3, 7, "churn_spike", ["C-1"], "pending", None, old),
        (4, 7, "churn_spike", ["C-1"], "approved", None, now),
    ], "rec_id bigint, company_id bigint, signal_type string, target_customers array<string>, status string, "
       "outcome string, created_at timestamp_ntz")
    c360 = spark.createDataFrame([(7, "c1", 0.9), (7, "c2", 0.2), (7, "c3", 0.7)],
                                 "company_id bigint, customer_key string, churn_score double")
    got = {r.rec_id: (r.targets, r.still, r.outcome) for r in signals.observe_outcomes(recs, c360, now).collect()}
    assert got == {1: (2, 1, "partially_confirmed"), 2: (1, 1, "confirmed")}


def test_targets_beyond_the_listed_ten_are_not_new_and_are_observed(spark):
    now = logs.DEFAULT_NOW
    old = now - dt.timedelta(days=2)
    # Made-up customers, of whom the recommendation lists the first ten.
    names = [f"c{i:02}" for i in range(14)]
    c360 = spark.createDataFrame([(7, n, 0.9 if i < 13 else 0.1, 100.0 - i, "High") for i, n in enumerate(names)],
                                 "company_id bigint, customer_key string, churn_score double, clv double, value_tier string")
    recs = spark.createDataFrame([(1, 5, 7, "churn_spike", names[:10], "approved", None, old)],
                                 "rec_id bigint, cycle_id bigint, company_id bigint, signal_type string, "
                                 "target_customers array<string>, status string, outcome string, created_at timestamp_ntz")
    cycles = spark.createDataFrame([(5, old)], "cycle_id bigint, started_at timestamp_ntz")
    targets = spark.createDataFrame([(1, n) for n in names], "rec_id bigint, customer_key string")
    assert signals.signal_churn_spike(c360, recs, cycles, targets).count() == 0
    seen = signals.observe_outcomes(recs, c360, now, targets=targets).first()
    assert (seen.targets, seen.still, seen.outcome) == (14, 13, "partially_confirmed")
