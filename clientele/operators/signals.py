"""Review-cycle signals, alerts, throttling and outcome checks.

Each rule is a set of per-company aggregates plus a threshold test; lists of
target customers are cut to the top ten per group before they are collected
(a ``row_number`` filter planned as a group limit ahead of the shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.keys import customer_key
from clientele.operators.logs import DEFAULT_NOW, ts_literal

CHURN_SPIKE_THRESHOLD = 0.6
CHURN_SPIKE_MIN_NEW = 3
CHURN_SPIKE_HIGH_COUNT = 6
TOP_TARGETS = 10


def _top_keys(df: DataFrame, group: list[str], k: int = TOP_TARGETS, alias: str = "targets") -> DataFrame:
    """Up to ``k`` customer keys per group by CLV descending (ties: key), as an ordered array."""
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last("clv"), "customer_key")
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return top.groupBy(*group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", "customer_key"))), lambda s: s["customer_key"]).alias(alias))


def targeted_customers(recs: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """``rec_id, company_id, customer_key`` of every customer that ``recs`` target.

    A recommendation lists its most valuable targets; ``targets`` (``rec_id,
    customer_key``) holds all of them for those that have more.
    """
    listed = recs.select("rec_id", "company_id", F.explode("target_customers").alias("_t")).select(
        "rec_id", "company_id", customer_key("_t").alias("customer_key"))
    if targets is not None:
        listed = listed.unionByName(recs.select("rec_id", "company_id").join(targets, "rec_id").select(*listed.columns))
    return listed.distinct()


def previous_churn_targets(recs: DataFrame, cycles: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Customers targeted by each company's churn-spike recommendations of its latest such cycle."""
    spikes = recs.where((F.col("signal_type") == "churn_spike") & F.col("cycle_id").isNotNull())
    with_cycle = spikes.join(cycles.select("cycle_id", "started_at"), "cycle_id")
    latest = with_cycle.groupBy("company_id").agg(F.max_by("cycle_id", F.struct("started_at", "cycle_id")).alias("cycle_id"))
    return targeted_customers(spikes.join(latest, ["company_id", "cycle_id"]), targets).select(
        "company_id", "customer_key").distinct()


def newly_at_risk(c360: DataFrame, recs: DataFrame, cycles: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """The customer-360 rows above 60 % churn risk whom the latest churn-spike recommendations didn't target."""
    at_risk = c360.where(F.col("churn_score") > CHURN_SPIKE_THRESHOLD)
    return at_risk.join(previous_churn_targets(recs, cycles, targets), ["company_id", "customer_key"], "left_anti")


def signal_churn_spike(c360: DataFrame, recs: DataFrame, cycles: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Customers newly above 60 % churn risk, grouped by value tier when at least three are new."""
    new = newly_at_risk(c360, recs, cycles, targets)
    per_company = new.groupBy("company_id").agg(F.count(F.lit(1)).alias("_new"), F.sum("clv").alias("_value"))
    firing = per_company.where(F.col("_new") >= CHURN_SPIKE_MIN_NEW)
    new = new.join(firing.select("company_id"), "company_id", "left_semi")
    tiers = new.groupBy("company_id", "value_tier").agg(F.count(F.lit(1)).alias("customers"), F.sum("clv").alias("tier_clv"))
    severity = F.when((F.col("_new") >= CHURN_SPIKE_HIGH_COUNT) & (F.col("_value") > 0), "high").otherwise("medium")
    return tiers.join(_top_keys(new, ["company_id", "value_tier"]), ["company_id", "value_tier"]).join(
        firing, "company_id").select(
        "company_id", "value_tier", "customers", "tier_clv", "targets",
        F.when(F.col("value_tier").isin("Premium", "High"), "high").otherwise("medium").alias("priority"),
        severity.alias("severity"))


def signal_clv_drop(change: DataFrame, drop_pct: float = -5.0, high_pct: float = -10.0) -> DataFrame:
    """Companies whose total value fell at least 5 % since the last snapshot."""
    return change.where(F.col("change_pct") <= drop_pct).select(
        "company_id", "current", "previous", "change_pct",
        F.when(F.col("change_pct") <= high_pct, "high").otherwise("medium").alias("severity"))


def signal_revenue_dip(trend: DataFrame, mom: DataFrame) -> DataFrame:
    """Companies whose forecast growth is <= -10 % or last monthly change <= -15 %."""
    j = trend.select("company_id", "growth_pct").join(mom.select("company_id", "change_pct"), "company_id", "full")
    fires = F.coalesce(F.col("growth_pct") <= -10, F.lit(False)) | F.coalesce(F.col("change_pct") <= -15, F.lit(False))
    worst = F.least("growth_pct", "change_pct")
    return j.where(fires).select("company_id", "growth_pct", "change_pct", worst.alias("worst")).withColumn(
        "severity", F.when(F.col("worst") <= -15, "high").otherwise("medium"))


def signal_seasonal_anomaly(trend: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Companies whose forecast volatility is at least ``threshold``."""
    return trend.where(F.col("volatility") >= threshold).select("company_id", "volatility")


THROTTLED_SIGNALS = ["clv_drop", "revenue_dip", "seasonal_anomaly"]


def signal_throttle(recs: DataFrame, candidates: DataFrame, now: dt.datetime = DEFAULT_NOW,
                    hours: int = 24) -> DataFrame:
    """Suppress a candidate signal recommended for the same company within the last ``hours``."""
    last = recs.where(F.col("created_at") <= ts_literal(now)).groupBy("company_id", "signal_type").agg(
        F.max("created_at").alias("last_at"))
    j = candidates.select("company_id", "signal_type").join(last, ["company_id", "signal_type"], "left")
    recent = F.timestamp_diff("MICROSECOND", "last_at", ts_literal(now)) < hours * 3600 * 1_000_000
    return j.withColumn("suppressed", F.coalesce(
        (F.col("signal_type") != "churn_spike") & F.col("last_at").isNotNull() & recent, F.lit(False)))


def default_candidates(companies: DataFrame) -> DataFrame:
    """Every company with each throttled signal type."""
    return companies.select("company_id", F.explode(F.array(*[F.lit(s) for s in THROTTLED_SIGNALS])).alias("signal_type"))


def observe_outcomes(recs: DataFrame, c360: DataFrame, now: dt.datetime = DEFAULT_NOW,
                     threshold: float = CHURN_SPIKE_THRESHOLD, targets: DataFrame | None = None) -> DataFrame:
    """For open churn-spike recommendations: how many targets are still above the churn threshold."""
    cand = recs.where(
        (F.col("signal_type") == "churn_spike") & F.col("outcome").isNull() & F.col("status").isin("approved", "done")
        & (F.col("created_at") <= ts_literal(now - dt.timedelta(hours=1))) & (F.size("target_customers") > 0))
    still = c360.where(F.col("churn_score") > threshold).select("company_id", "customer_key", F.lit(1).alias("_still"))
    counts = targeted_customers(cand, targets).join(still, ["company_id", "customer_key"], "left").groupBy("rec_id", "company_id").agg(
        F.count(F.lit(1)).cast("int").alias("targets"), F.count("_still").cast("int").alias("still"))
    outcome = (F.when(F.col("still") == 0, "resolved").when(F.col("still") == F.col("targets"), "confirmed")
               .otherwise("partially_confirmed"))
    return counts.withColumn("outcome", outcome)


def churn_alert(c360: DataFrame, settings: DataFrame, gate: DataFrame) -> DataFrame:
    """Churn alert per company: enough customers above its threshold and the gate open."""
    s = settings.where(F.col("alert_type") == "churn").select("company_id", "threshold", "min_customers")
    g = gate.where(F.col("alert_type") == "churn").select("company_id", "open")
    high = c360.join(s, "company_id").where(F.col("churn_score") > F.col("threshold"))
    agg = high.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("clv").alias("total_value"),
        F.avg("churn_score").alias("risk_level"))
    ok = agg.join(s, "company_id").join(g, "company_id").where(
        (F.col("customer_count") >= F.coalesce("min_customers", F.lit(0))) & F.col("open"))
    return ok.join(_top_keys(high, ["company_id"], alias="top"), "company_id").select(
        "company_id", "customer_count", "total_value", "risk_level", "top")


def sales_decline_alert(monthly: DataFrame, factors: DataFrame, settings: DataFrame, gate: DataFrame) -> DataFrame:
    """Sales alert per company: last month fell more than the threshold and the gate is open."""
    s = settings.where(F.col("alert_type") == "sales").select("company_id", "threshold", "comparison_periods")
    g = gate.where(F.col("alert_type") == "sales").select("company_id", "open")
    months = monthly.groupBy("company_id").agg(F.count(F.lit(1)).alias("_months"))
    w = Window.partitionBy("company_id").orderBy(F.desc("month_start"))
    ranked = monthly.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    two = ranked.groupBy("company_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("month_label"))).alias("current_month"),
        F.max(F.when(F.col("_rn") == 2, F.col("month_label"))).alias("previous_month"),
        F.max(F.when(F.col("_rn") == 1, F.col("sales"))).alias("current_sales"),
        F.max(F.when(F.col("_rn") == 2, F.col("sales"))).alias("previous_sales"))
    decline = F.when(F.col("previous_sales") > 0,
                     (F.col("previous_sales") - F.col("current_sales")) / F.col("previous_sales")).otherwise(0.0)
    j = two.join(months, "company_id").join(s, "company_id").join(g, "company_id").withColumn("_decline", decline)
    ok = j.where((F.col("_months") >= F.coalesce("comparison_periods", F.lit(1)) + 1)
                 & F.col("previous_month").isNotNull() & (F.col("_decline") > F.col("threshold")) & F.col("open"))
    f = factors.select("company_id", F.filter(F.array(
        F.when(F.col("fewer_customers"), F.lit("fewer_customers")),
        F.when(F.col("lower_spend"), F.lit("lower_spend"))), lambda x: x.isNotNull()).alias("factors"))
    return ok.join(f, "company_id", "left").select(
        "company_id", "current_month", "previous_month", "current_sales", "previous_sales",
        (F.col("current_sales") - F.col("previous_sales")).alias("change_amount"),
        (100.0 * F.col("_decline")).alias("decline_pct"),
        F.coalesce("factors", F.array().cast("array<string>")).alias("factors"))


def risk_flags(c360: DataFrame, pareto: DataFrame, trend: DataFrame) -> DataFrame:
    """Page-level flags: churn concentration, weak value mix, falling or volatile forecast."""
    g = c360.groupBy("company_id").agg(
        (100.0 * F.avg((F.col("churn_score") > 0.7).cast("double"))).alias("high_churn_pct"),
        (100.0 * F.avg((F.col("value_tier") == "Low").cast("double"))).alias("low_tier_pct"))
    j = g.join(pareto.select("company_id", "share_top10"), "company_id", "left").join(
        trend.select("company_id", "growth_pct", "volatility"), "company_id", "left")
    sales_flag = F.when(F.col("growth_pct") < -10, "decline").when(F.col("volatility") > 0.3, "volatile")
    return j.select(
        "company_id", "high_churn_pct", "low_tier_pct", "share_top10", "growth_pct", "volatility",
        (F.col("high_churn_pct") > 20).alias("churn_flag"),
        ((F.col("low_tier_pct") > 40) | F.coalesce(F.col("share_top10") > 0.8, F.lit(False))).alias("clv_flag"),
        sales_flag.alias("sales_flag"))


def business_recommendations(c360: DataFrame) -> DataFrame:
    """The report's recommendation rules that fire per company, with the share or count behind each."""
    premium = F.col("value_tier") == "Premium"
    g = c360.groupBy("company_id").agg(
        (100.0 * F.avg(premium.cast("double"))).alias("_premium_pct"),
        (100.0 * F.avg((F.col("churn_score") > 0.5).cast("double"))).alias("_churn_pct"),
        F.count(F.when(premium & (F.col("churn_score") > 0.5), 1)).alias("_hv"))
    rules = F.array(
        F.when(F.col("_premium_pct") < 10, F.struct(F.lit("premium_low").alias("rule"), F.col("_premium_pct").alias("value"))),
        F.when(F.col("_premium_pct") > 50, F.struct(F.lit("premium_high").alias("rule"), F.col("_premium_pct").alias("value"))),
        F.when(F.col("_churn_pct") > 25, F.struct(F.lit("churn_concentration").alias("rule"), F.col("_churn_pct").alias("value"))),
        F.when(F.col("_hv") >= 1, F.struct(F.lit("high_value_at_risk").alias("rule"), F.col("_hv").cast("double").alias("value"))),
    )
    return g.select("company_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("_r")).select(
        "company_id", "_r.rule", "_r.value")


def signal_cycle(companies: DataFrame, spike: DataFrame, clv_drop: DataFrame, dip: DataFrame,
                 seasonal: DataFrame, throttle: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One review cycle: per company and signal, whether it fired, was throttled, and what it found.

    Observations of earlier recommendations are summarised per company under
    the signal type ``observation``.
    """
    fired = (
        spike.groupBy("company_id").agg(F.max("severity").alias("severity"), F.sum("customers").alias("_n"))
        .select("company_id", F.lit("churn_spike").alias("signal_type"), "severity",
                F.format_string("%d customers newly at risk", F.col("_n")).alias("summary"))
        .unionByName(clv_drop.select("company_id", F.lit("clv_drop").alias("signal_type"), "severity",
                                     F.format_string("total value %.1f%% vs last snapshot", F.col("change_pct")).alias("summary")))
        .unionByName(dip.select("company_id", F.lit("revenue_dip").alias("signal_type"), "severity",
                                F.format_string("worst change %.1f%%", F.col("worst")).alias("summary")))
        .unionByName(seasonal.select("company_id", F.lit("seasonal_anomaly").alias("signal_type"), F.lit("medium").alias("severity"),
                                     F.format_string("forecast volatility %.2f", F.col("volatility")).alias("summary")))
    )
    grid = companies.select("company_id", F.explode(F.array(*[F.lit(s) for s in
                                                            ["churn_spike", *THROTTLED_SIGNALS]])).alias("signal_type"))
    checked = grid.join(fired, ["company_id", "signal_type"], "left").join(
        throttle.select("company_id", "signal_type", "suppressed"), ["company_id", "signal_type"], "left").select(
        "company_id", "signal_type", F.col("severity").isNotNull().alias("fired"),
        F.coalesce("suppressed", F.lit(False)).alias("suppressed"), "severity", "summary")
    obs = outcomes.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("outcome") == "resolved", 1)).alias("_resolved"))
    obs_rows = obs.select("company_id", F.lit("observation").alias("signal_type"), F.lit(False).alias("fired"),
                          F.lit(False).alias("suppressed"), F.lit(None).cast("string").alias("severity"),
                          F.format_string("%d recommendations observed, %d resolved", "_n", "_resolved").alias("summary"))
    return checked.unionByName(obs_rows).withColumn(
        "acted", F.col("fired") & ~F.col("suppressed"))


def review_trail(c360: DataFrame, cycle: DataFrame, spike: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What a review cycle did for each company of ``c360``, one row per step in order.

    It perceives the customers, reasons about every signal, plans and acts on
    those that fire (``items``: recommendations made), and observes earlier
    recommendations, whose outcome is the ``result``.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def step(rank: F.Column, name: str, signal: F.Column = text, result: F.Column = text, items: F.Column = number) -> F.Column:
        return F.struct(rank.cast("bigint").alias("rank"), F.lit(name).alias("step"), signal.alias("signal_type"),
                        result.alias("result"), items.cast("bigint").alias("items"))

    perceived = c360.groupBy("company_id").agg(F.count("*").alias("n"))
    signal = F.col("signal_type")
    place = F.array_position(F.array(*map(F.lit, ["churn_spike", *THROTTLED_SIGNALS])), signal)
    result = F.when(F.col("acted"), "fired").when(F.col("fired"), "suppressed").otherwise("quiet")
    made = F.coalesce("tiers", F.lit(1))
    reasoned = cycle.where(place > 0).join(
        spike.groupBy("company_id").agg(F.count("*").alias("tiers"), F.lit("churn_spike").alias("signal_type")),
        ["company_id", "signal_type"], "left")
    of_signal = F.array_compact(F.array(
        step(3 * place, "reason", signal, result), F.when(F.col("acted"), step(3 * place + 1, "plan", signal)),
        F.when(F.col("acted"), step(3 * place + 2, "act", signal, items=made))))
    steps = (
        perceived.select("company_id", step(F.lit(0), "perceive", items=F.col("n")).alias("s"), F.lit(0).cast("bigint").alias("rec_id"))
        .union(reasoned.select("company_id", F.explode(of_signal), F.lit(0).cast("bigint")))
        .union(outcomes.select("company_id", step(F.lit(100), "observe", F.lit("churn_spike"), F.col("outcome")), "rec_id"))
        .join(perceived.select("company_id"), "company_id", "left_semi")
    )
    order = Window.partitionBy("company_id").orderBy("s.rank", "rec_id")
    return steps.select("company_id", F.row_number().over(order).alias("position"), "s.step", "s.signal_type", "s.result", "s.items")


# What to do about each kind of issue: a headline and the steps in order.
ACTION_PLANS = {
    "churn_high_value": (
        "Keep valuable customers who are about to leave",
        [
            "Sort the listed customers by value and call the first ten this week",
            "Read each one's last orders, returns and support contacts before the call",
            "Settle open complaints and late deliveries first",
            "Agree on the next order date and note it in the account",
        ],
    ),
    "churn_general": (
        "Win back customers who have stopped ordering",
        [
            "Split the listed customers by the category they used to buy",
            "Write to each group about that category, on the channel it came from",
            "Leave out everyone who has unsubscribed",
            "Count who orders again within thirty days",
        ],
    ),
    "clv_decline": (
        "Find out why customers are worth less than before",
        [
            "Compare customers, orders and order value with the last snapshot",
            "List the customers whose value fell most",
            "See whether discounts or returns rose for them",
            "Correct the largest cause and watch the next snapshot",
        ],
    ),
    "revenue_dip": (
        "Prepare for lower sales",
        [
            "Split the drop into fewer active customers and smaller orders",
            "Find the regions and categories behind most of it",
            "Lower the purchase plan by the forecast's lower bound",
            "Compare actual sales with the forecast every week",
        ],
    ),
    "seasonal_anomaly": (
        "Check a forecast that swings more than usual",
        [
            "Make sure that no upload is missing or loaded twice",
            "Mark days with promotions or very large single orders",
            "Plan stock for both ends of the forecast range",
        ],
    ),
}

# Issue type used when a signal has no plan of its own.
DEFAULT_PLAN = "churn_general"


def action_plans(spike: DataFrame, clv_drop: DataFrame, dip: DataFrame, seasonal: DataFrame) -> DataFrame:
    """The plan for every fired signal: headline, steps and the steps as a numbered text.

    Churn spikes in Premium or High tiers get the high-value plan, other tiers
    the general one.  The plan table is a handful of fixed rows, attached by
    a lookup expression (no join of the signal rows).
    """
    fired = (
        spike.select("company_id", F.lit("churn_spike").alias("signal_type"),
                     F.when(F.col("value_tier").isin("Premium", "High"), "churn_high_value")
                     .otherwise("churn_general").alias("issue_type"), "value_tier", "targets")
        .unionByName(clv_drop.select("company_id", F.lit("clv_drop").alias("signal_type"),
                                     F.lit("clv_decline").alias("issue_type"), F.lit(None).cast("string").alias("value_tier"),
                                     F.lit(None).cast("array<string>").alias("targets")))
        .unionByName(dip.select("company_id", F.lit("revenue_dip").alias("signal_type"), F.lit("revenue_dip").alias("issue_type"),
                                F.lit(None).cast("string").alias("value_tier"), F.lit(None).cast("array<string>").alias("targets")))
        .unionByName(seasonal.select("company_id", F.lit("seasonal_anomaly").alias("signal_type"),
                                     F.lit("seasonal_anomaly").alias("issue_type"), F.lit(None).cast("string").alias("value_tier"),
                                     F.lit(None).cast("array<string>").alias("targets")))
    )
    plans = F.create_map(*[x for k, (headline, steps) in ACTION_PLANS.items() for x in (
        F.lit(k), F.struct(F.lit(headline).alias("headline"), F.array(*[F.lit(s) for s in steps]).alias("steps")))])
    plan = F.coalesce(plans[F.col("issue_type")], plans[F.lit(DEFAULT_PLAN)])
    numbered = F.array_join(F.transform(plan["steps"], lambda s, i: F.concat((i + 1).cast("string"), F.lit(". "), s)), "\n")
    return fired.select("company_id", "signal_type", "issue_type", "value_tier", "targets",
                        plan["headline"].alias("headline"), plan["steps"].alias("steps"), numbered.alias("plan_text"))
