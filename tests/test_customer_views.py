"""Views, alerts and summaries over a handful of customers, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clientele.operators import churn, extras, series, signals, views

C360 = (
    "company_id long, customer_key string, customer_name string, total_orders long, total_sales double, recency int, "
    "tenure_years double, clv double, value_tier string, churn_score double, risk_category string, retention double"
)


@pytest.fixture(scope="module")
def c360(spark):
    """Four customers made up for these tests, and one of another company that must not mix in."""
    return spark.createDataFrame([
        (1, "a1", "Ann Lee", 5, 900.0, 10, 0.5, 6000.0, "Premium", 0.8, "Extremely High", 0.2),
        (1, "a2", " Bob ", 2, 400.0, 20, 1.0, 2000.0, "High", 0.6, "High", 0.4),
        (1, "a3", "Joann", 1, 100.0, 90, 2.5, 500.0, "Low", 0.75, "Extremely High", 0.25),
        (1, "a4", None, 3, 300.0, 30, 4.0, 1500.0, "Premium", 0.3, "Medium", 0.7),
        (2, "a1", "Ann Lee", 1, 50.0, 5, 0.0, 10.0, "Low", 0.1, "Low", 0.9),
    ], C360).coalesce(1)


@pytest.fixture(scope="module")
def clv(c360):
    return c360.withColumnRenamed("clv", "clv_adjusted").select("company_id", "customer_key", "clv_adjusted", "value_tier")


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame([
        (1, "a1", 0.8, "Extremely High", 1, "Premium Value"), (1, "a2", 0.6, "High", 1, "High Value"),
        (1, "a3", 0.75, "Extremely High", 1, "Low Value"), (1, "a4", 0.3, "Medium", 0, "High Value"),
    ], "company_id long, customer_key string, churn_score double, risk_category string, predicted_churn int, clv_segment string")


def _first_company(found, *columns: str) -> list[tuple]:
    """The columns of company 1's rows, sorted; numbers compare to nine digits."""
    rows = found.where("company_id = 1").select(*columns).collect()
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("identifier, expected", [
    (" A-1 ", ("a1", 1, 75.0)),
    ("BOB", ("a2", 2, 50.0)),
    ("ann", ("a1", 3, 75.0)),  # two names hold it, the smaller key wins
    ("joan", ("a3", 3, 0.0)),
    ("nobody", None),
])
def test_find_customer_by_key_then_name_then_part(c360, identifier, expected):
    found = _first_company(views.find_customer(c360, 1, identifier), "customer_key", "match", "percentile")
    assert found == ([expected] if expected else [])


def test_top_customers_rank_within_their_company(c360):
    assert _first_company(views.top_customers(c360, 2), "position", "customer_key", "value") == [(1, "a1", 6000.0), (2, "a2", 2000.0)]
    assert _first_company(views.top_customers(c360, 2, "total_orders"), "position", "customer_key") == [(1, "a1"), (2, "a4")]
    with pytest.raises(ValueError):
        views.top_customers(c360, 2, "customer_name")


def test_segment_summary_groups_by_tier_and_by_band(c360):
    found = _first_company(views.segment_summary(c360), "criteria", "segment", "customers", "mean_clv", "total_clv", "mean_churn")
    assert found == [
        ("churn_band", "High", 2, 3250.0, 6500.0, 0.775), ("churn_band", "Low", 1, 1500.0, 1500.0, 0.3),
        ("churn_band", "Medium", 1, 2000.0, 2000.0, 0.6), ("value_tier", "High", 1, 2000.0, 2000.0, 0.6),
        ("value_tier", "Low", 1, 500.0, 500.0, 0.75), ("value_tier", "Premium", 2, 3750.0, 7500.0, 0.55),
    ]


def test_strategy_follows_risk_then_value(c360):
    found = _first_company(views.customer_strategy(c360), "customer_key", "strategy", "risk_points", "loyalty_points")
    assert found == [("a1", "vip_retention", 80.0, 10.0), ("a2", "engagement", 60.0, 20.0),
                     ("a3", "engagement", 75.0, 12.5), ("a4", "loyalty", 30.0, 35.0)]


def test_executive_summary(spark, c360):
    companies = spark.createDataFrame([(1, "One", "shop", 9)], "company_id long, company_name string, business_type string, n int")
    found = views.executive_summary(c360, companies)
    assert _first_company(found, *found.columns) == [(1, "One", "shop", 4, 2500.0, 10000.0, 0.6125, 3, 8500.0, 1, 50.0)]
    assert found.where("company_id = 2").first().company_name is None


def test_clv_summary_has_median_and_tiers(c360):
    row = extras.clv_summary(c360).where("company_id = 1").first()
    assert (row.customers, row.mean_clv, row.median_clv, row.total_clv) == (4, 2500.0, 1750.0, 10000.0)
    assert row.tier_customers == {"Premium": 2, "High": 1, "Low": 1}
    assert row.tier_clv == {"Premium": 7500.0, "High": 2000.0, "Low": 500.0}


def test_small_groupings(c360):
    assert _first_company(views.tenure_band_clv(c360), "band", "customers", "mean_clv") == [
        ("0-1", 2, 4000.0), ("2-3", 1, 500.0), ("3+", 1, 1500.0)]
    assert _first_company(extras.tier_counts(c360), "label", "customers", "share_pct") == [
        ("High", 1, 25.0), ("Low", 1, 25.0), ("Premium", 2, 50.0)]
    assert _first_company(extras.outreach_by_value(c360), "bucket", "customers", "clv_total") == [("value", 1, 500.0), ("vip", 1, 6000.0)]
    assert _first_company(extras.retention_by_segment(c360), "value_tier", "mean_retention") == [
        ("High", 0.4), ("Low", 0.25), ("Premium", 0.45)]
    assert _first_company(extras.high_value_at_risk(c360), "customer_key") == [("a1",)]
    orders = c360.withColumnRenamed("total_orders", "frequency")
    assert _first_company(extras.new_vs_repeat(orders), "kind", "customers", "sales") == [("new", 1, 100.0), ("repeat", 3, 1600.0)]


def test_churn_summaries(clv, scores):
    assert _first_company(churn.risk_category_summary(scores, clv), "risk_category", "category_rank", "customers", "mean_clv", "share_pct") == [
        ("Extremely High", 4, 2, 3250.0, 50.0), ("High", 3, 1, 2000.0, 25.0), ("Medium", 2, 1, 1500.0, 25.0)]
    assert _first_company(churn.cohort_churn(scores), "clv_segment", "customers", "churn_rate", "mean_score") == [
        ("High Value", 2, 0.5, 0.45), ("Low Value", 1, 1.0, 0.75), ("Premium Value", 1, 1.0, 0.8)]
    insights = churn.churn_insights(scores, clv)
    assert _first_company(insights, "customers", "high_risk", "high_risk_pct", "medium", "extremely_high", "revenue_at_risk", "at_risk_ratio") == [
        (4, 2, 50.0, 1, 2, 6500.0, 0.65)]
    # Value lowers the risk: 0.6 * 0.8 for the most valuable customer, 0.6 * 0.6 + 0.4 * (1 - 2000 / 6000) for the next.
    assert _first_company(churn.blended_risk(scores, clv), "customer_key", "risk", "level") == [
        ("a1", 0.48, "Medium Risk"), ("a2", 0.626666667, "High Risk"), ("a3", 0.816666667, "Extremely High Risk"), ("a4", 0.48, "Medium Risk")]


def test_outreach_list_and_tenure(c360, clv, scores):
    found = churn.outreach_list(scores, clv, c360, 3)
    assert _first_company(found, "position", "customer_key", "bucket") == [(1, "a1", "vip"), (2, "a3", "value"), (3, "a2", "engagement")]
    # Half years round to the even year: 0.5 to 0 and 2.5 to 2.
    assert _first_company(churn.tenure_year_churn(c360, scores), "years", "mean_score", "direction") == [
        (0, 0.8, "decreasing"), (1, 0.6, "decreasing"), (2, 0.75, "decreasing"), (4, 0.3, "decreasing")]


def test_risk_flags_and_recommendations(spark, c360):
    pareto = spark.createDataFrame([(1, 0.85)], "company_id long, share_top10 double")
    trend = spark.createDataFrame([(1, -9.0, 0.4), (2, -12.0, 0.4)], "company_id long, growth_pct double, volatility double")
    flags = {r.company_id: (r.churn_flag, r.clv_flag, r.sales_flag) for r in signals.risk_flags(c360, pareto, trend).collect()}
    assert flags == {1: (True, True, "volatile"), 2: (False, True, "decline")}
    assert _first_company(signals.business_recommendations(c360), "rule", "value") == [("churn_concentration", 75.0), ("high_value_at_risk", 1.0)]


def test_company_signals_keep_their_thresholds(spark):
    change = spark.createDataFrame([(1, 95.0, 100.0, -5.0), (2, 90.0, 100.0, -10.0), (3, 96.0, 100.0, -4.0)],
                                   "company_id long, current double, previous double, change_pct double")
    assert {r.company_id: r.severity for r in signals.signal_clv_drop(change).collect()} == {1: "medium", 2: "high"}
    trend = spark.createDataFrame([(1, -10.0, 0.3), (2, -9.0, 0.29), (3, None, 0.1)], "company_id long, growth_pct double, volatility double")
    months = spark.createDataFrame([(1, 2.0), (2, -14.0), (3, -15.0), (4, -20.0)], "company_id long, change_pct double")
    assert {r.company_id: r.severity for r in signals.signal_revenue_dip(trend, months).collect()} == {1: "medium", 3: "high", 4: "high"}
    assert [r.company_id for r in signals.signal_seasonal_anomaly(trend).collect()] == [1]


def test_alerts_need_their_settings_and_an_open_gate(spark, c360):
    settings = spark.createDataFrame([(1, "churn", 0.7, 2, None), (2, "churn", 0.0, 1, None), (1, "sales", 0.2, None, 2)],
                                     "company_id long, alert_type string, threshold double, min_customers int, comparison_periods int")
    gate = spark.createDataFrame([(1, "churn", True), (2, "churn", False), (1, "sales", True)], "company_id long, alert_type string, open boolean")
    alert = signals.churn_alert(c360, settings, gate).collect()
    assert [(r.company_id, r.customer_count, r.total_value, round(r.risk_level, 9), r.top) for r in alert] == [(1, 2, 6500.0, 0.775, ["a1", "a3"])]
    monthly = spark.createDataFrame([(1, dt.date(2024, m, 1), f"2024-{m:02}", s) for m, s in ((1, 100.0), (2, 200.0), (3, 150.0))],
                                    "company_id long, month_start date, month_label string, sales double")
    factors = spark.createDataFrame([(1, True, False)], "company_id long, fewer_customers boolean, lower_spend boolean")
    fired = signals.sales_decline_alert(monthly, factors, settings, gate)
    assert [tuple(r) for r in fired.collect()] == [(1, "2024-03", "2024-02", 150.0, 200.0, -50.0, 25.0, ["fewer_customers"])]
    # Two months are one comparison, and the settings ask for two.
    assert signals.sales_decline_alert(monthly.where("month_start > '2024-01-01'"), factors, settings, gate).count() == 0


def test_seasonal_index_against_a_loop(spark):
    sales = [100.0 + 10 * (i % 12) + (i * 7) % 5 for i in range(30)]
    months = [(1, i, dt.date(2021 + i // 12, i % 12 + 1, 1), s, 30) for i, s in enumerate(sales)]
    short = [(2, i, dt.date(2021, i + 1, 1), 5.0 * i, 11) for i in range(11)]
    fit = spark.createDataFrame(months + short, "company_id long, pos int, month_start date, sales double, n_months int")
    ratios: dict[int, list[float]] = {m: [] for m in range(1, 13)}
    for i, s in enumerate(sales):
        around = sales[max(0, i - 6): i + 6]
        if len(around) >= 6:
            ratios[i % 12 + 1].append(s * len(around) / sum(around))
    index = {m: sum(r) / len(r) for m, r in ratios.items()}
    mean = sum(index.values()) / 12
    found = {(r.company_id, r.month_of_year): r.seasonal_index for r in series.seasonal_index_from_months(fit).collect()}
    assert found == pytest.approx({(1, m): v / mean for m, v in index.items()} | {(2, m): 1.0 for m in index})
