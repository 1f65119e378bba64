"""Customer lifetime value: prediction, discounting, capping, segments and summaries.

All company-level statistics (quartiles, the 99th percentile, moments) are
small per-company tables computed with exact distributed quantiles or plain
aggregates and joined back by ``company_id``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.stats import bin_by_edges, exact_quantiles, per_company, safe_corr, safe_div
from clientele.operators.customers import CUSTOMER, TIER_NAMES, monthly_discount_factor, tier_name

def tier_rank(label: F.Column) -> F.Column:
    """Position 1.. of ``label`` in TIER_NAMES (null for other labels)."""
    return (F.array_position(F.array(*[F.lit(n) for n in TIER_NAMES]), label)).cast("int")


def _fence(q: F.Column) -> tuple[F.Column, F.Column]:
    iqr = q[1] - q[0]
    return F.greatest(q[0] - 1.5 * iqr, F.lit(0.0)), q[1] + 1.5 * iqr


def predicted_clv(metrics: DataFrame, horizon_months: int = 12, annual_rate: float = 0.1,
                  outlier_handling: str = "cap") -> DataFrame:
    """Predicted CLV over ``horizon_months``, its discounted value, cap, monthly value and tier.

    Frequency and order value are clipped to each company's IQR fence
    (floors 1 and 0.01), scaled to the horizon by purchase rate over at least
    30 days of tenure, discounted monthly at ``annual_rate`` and, with
    ``outlier_handling='cap'``, limited to the company's 99th percentile of
    the discounted value ('remove' drops customers above it, 'none' keeps all).
    ``metrics`` is best a written table, as it is read several times.
    """
    q = exact_quantiles(metrics, ["company_id"], {"_fq": "frequency", "_aq": "avg_order_value"}, [0.25, 0.75],
                        stored=True)
    f_lo, f_hi = _fence(F.col("_fq"))
    a_lo, a_hi = _fence(F.col("_aq"))
    f = F.greatest(F.least(F.greatest(F.col("frequency").cast("double"), f_lo), f_hi), F.lit(1.0))
    a = F.greatest(F.least(F.greatest(F.col("avg_order_value"), a_lo), a_hi), F.lit(0.01))
    nominal = F.greatest(a * f * 365.0 / F.greatest(F.col("tenure_days"), F.lit(30)) * (horizon_months / 12.0), F.lit(0.0))
    factor = monthly_discount_factor(annual_rate, horizon_months)
    raw = metrics.join(per_company(q.select("company_id", "_fq", "_aq")), "company_id").select(
        *CUSTOMER, nominal.alias("_nominal"), (nominal * factor).alias("_adjusted"))
    if outlier_handling in ("cap", "remove"):
        p99 = exact_quantiles(raw, ["company_id"], {"_p99": "_adjusted"}, [0.99]).select(
            "company_id", F.col("_p99")[0].alias("_p99"))
        raw = raw.join(per_company(p99), "company_id")
        if outlier_handling == "remove":
            raw = raw.where(F.col("_adjusted") <= F.col("_p99"))
        capped = raw.select(
            *CUSTOMER,
            F.least(F.greatest("_nominal", F.lit(0.0)), "_p99").alias("predicted_clv"),
            F.least(F.greatest("_adjusted", F.lit(0.0)), "_p99").alias("clv_adjusted"),
        )
    elif outlier_handling == "none":
        capped = raw.select(*CUSTOMER, F.col("_nominal").alias("predicted_clv"), F.col("_adjusted").alias("clv_adjusted"))
    else:
        raise ValueError(f"outlier_handling must be cap, remove or none, not {outlier_handling!r}")
    edges = exact_quantiles(capped, ["company_id"], {"_e": "clv_adjusted"}, [0.0, 0.25, 0.5, 0.75, 1.0])
    return capped.join(per_company(edges.select("company_id", "_e")), "company_id").select(
        *CUSTOMER, "predicted_clv", "clv_adjusted",
        (F.col("predicted_clv") / horizon_months).alias("monthly_forecast"),
        tier_name(bin_by_edges("clv_adjusted", "_e")).alias("value_tier"),
    )


def clv_segments(clv: DataFrame, n: int = 4, top_percentile: float = 10.0) -> DataFrame:
    """n equal-frequency segments of adjusted CLV per company and the top-percentile flag."""
    if not 1 <= n <= 100:
        raise ValueError("n must be between 1 and 100")
    probs = [k / n for k in range(n + 1)] + [1.0 - top_percentile / 100.0]
    edges = exact_quantiles(clv, ["company_id"], {"_e": "clv_adjusted"}, probs)
    seg = bin_by_edges("clv_adjusted", F.slice("_e", 1, n + 1))
    name = tier_name(seg) if n == 4 else F.lit(None).cast("string")
    return clv.join(per_company(edges.select("company_id", "_e")), "company_id").select(
        *CUSTOMER, seg.alias("segment"), name.alias("segment_name"),
        (F.col("clv_adjusted") >= F.col("_e")[n + 1]).alias("is_top"),
    )


DESCRIBE_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def clv_describe(clv: DataFrame, segments: DataFrame) -> DataFrame:
    """Moments, quantiles and the top-percentile share of adjusted CLV per company."""
    v = F.col("clv_adjusted")
    joined = clv.join(segments.select(*CUSTOMER, "is_top"), CUSTOMER)
    moments = joined.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_std"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.skewness(v).alias("_skew"), F.kurtosis(v).alias("_kurt"),
        F.var_pop(v).alias("_var"), F.sum(v).alias("_total"), F.sum(F.when(F.col("is_top"), v).otherwise(0.0)).alias("_top"),
    )
    q = exact_quantiles(clv, ["company_id"], {"_q": "clv_adjusted"}, DESCRIBE_PROBS)
    spread = (F.col("customers") >= 2) & (F.col("_var") > 0)
    names = ["p10", "p25", "p50", "p75", "p90", "p95", "p99"]
    return moments.join(q.select("company_id", "_q"), "company_id").select(
        "company_id", "customers", "mean", F.col("_q")[2].alias("median"),
        F.when(spread, F.col("_std")).alias("std"), "min", "max",
        F.when(spread, F.col("_skew")).alias("skewness"), F.when(spread, F.col("_kurt")).alias("kurtosis"),
        *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)],
        F.when(F.col("_total") != 0, F.col("_top") / F.col("_total")).alias("top_share"),
    )


def tier_value_summary(clv: DataFrame) -> DataFrame:
    """Count, total, mean, min and max of adjusted CLV per value tier with shares of the company."""
    per_tier = clv.groupBy("company_id", "value_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("clv_adjusted").alias("total"),
        F.avg("clv_adjusted").alias("mean"), F.min("clv_adjusted").alias("min"), F.max("clv_adjusted").alias("max"),
    )
    company = clv.groupBy("company_id").agg(F.sum("clv_adjusted").alias("_ct"), F.count(F.lit(1)).alias("_cc"))
    return per_tier.join(company, "company_id").select(
        "company_id", "value_tier", tier_rank(F.col("value_tier")).cast("int").alias("rank_order"),
        "customers", "total", "mean", "min", "max",
        F.when(F.col("_ct") != 0, 100.0 * F.col("total") / F.col("_ct")).alias("share_pct"),
        (100.0 * F.col("customers") / F.col("_cc")).alias("customer_pct"),
    )


def pareto_share(clv: DataFrame) -> DataFrame:
    """Share of total adjusted CLV held by the top 10 % and top 20 % of customers (ties included)."""
    t = exact_quantiles(clv, ["company_id"], {"_t": "clv_adjusted"}, [0.9, 0.8])
    v = F.col("clv_adjusted")
    sums = clv.join(per_company(t.select("company_id", "_t")), "company_id").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(v).alias("_total"),
        F.sum(F.when(v >= F.col("_t")[0], v).otherwise(0.0)).alias("_s10"),
        F.sum(F.when(v >= F.col("_t")[1], v).otherwise(0.0)).alias("_s20"),
    )
    s10 = F.when(F.col("_total") != 0, F.col("_s10") / F.col("_total"))
    s20 = F.when(F.col("_total") != 0, F.col("_s20") / F.col("_total"))
    return sums.select("company_id", "customers", s10.alias("share_top10"), s20.alias("share_top20")) \
        .withColumn("calibrated", F.col("share_top20").between(0.40, 0.60))


def clv_histogram(clv: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of adjusted CLV per company (every bin listed) with the p80 marker."""
    stats = clv.groupBy("company_id").agg(F.min("clv_adjusted").alias("_lo"), F.max("clv_adjusted").alias("_hi"))
    p80 = exact_quantiles(clv, ["company_id"], {"_p": "clv_adjusted"}, [0.8]).select(
        "company_id", F.col("_p")[0].alias("p80"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("clv_adjusted") - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = clv.join(per_company(stats), "company_id").groupBy("company_id", b.alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    grid = stats.select("company_id", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["company_id", "bin"], "left").join(p80, "company_id").select(
        "company_id", "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), "p80",
    )


def gamma_moments(metrics: DataFrame) -> DataFrame:
    """Method-of-moments Gamma shape and scale of positive average order values per company."""
    aov = F.col("avg_order_value")
    pos = F.when(aov > 0, aov)
    g = metrics.groupBy("company_id").agg(
        F.count(pos).alias("n"), F.avg(pos).alias("mean"), F.var_pop(pos).alias("variance"),
        F.avg((aov <= 0).cast("double")).alias("zero_rate"),
    )
    ok = (F.col("n") >= 2) & (F.col("variance") > 0)
    return g.select(
        "company_id", "n", "mean", "variance",
        F.when(ok, F.col("mean") * F.col("mean") / F.col("variance")).alias("shape"),
        F.when(ok, F.col("variance") / F.col("mean")).alias("scale"),
        "zero_rate",
    )


def monthly_forecast_by_segment(clv: DataFrame) -> DataFrame:
    """Expected monthly revenue and CLV total per value tier."""
    return clv.groupBy("company_id", "value_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monthly_forecast").alias("monthly_total"),
        F.sum("clv_adjusted").alias("clv_total"))


def error_metrics(pairs: DataFrame, actual: str, predicted: str, keys: list[str]) -> DataFrame:
    """MAE, RMSE, MAPE %, Pearson correlation and R^2 of predicted against actual values.

    Rows with a null side or an actual value <= 0 are left out.
    """
    ok = pairs.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull() & (F.col(actual) > 0))
    err = F.col(predicted) - F.col(actual)
    g = ok.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        (100.0 * F.avg(F.abs(err) / F.col(actual))).alias("mape_pct"), safe_corr(actual, predicted).alias("correlation"),
        F.sum(err * err).alias("_sse"), F.var_pop(actual).alias("_var"),
    )
    return g.select(*keys, "n", "mae", "rmse", "mape_pct", "correlation",
                    F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"))


def lift_by_quartile(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Actual value per quartile of the predicted value: sum, mean, count, share and lift (share / 25)."""
    edges = exact_quantiles(pairs, ["company_id"], {"_e": predicted}, [0.0, 0.25, 0.5, 0.75, 1.0])
    q = bin_by_edges(predicted, "_e")
    per = pairs.join(edges.select("company_id", "_e"), "company_id").groupBy("company_id", q.alias("quartile")).agg(
        F.sum(actual).alias("actual_sum"), F.avg(actual).alias("actual_mean"), F.count(F.lit(1)).alias("customers"))
    tot = pairs.groupBy("company_id").agg(F.sum(actual).alias("_t"))
    return per.join(tot, "company_id").select(
        "company_id", "quartile", "actual_sum", "actual_mean", "customers",
        safe_div(100.0 * F.col("actual_sum"), F.col("_t")).alias("pct_of_total"),
    ).withColumn("lift", F.col("pct_of_total") / 25.0)


# ---------------------------------------------------------------- spend model and profiles

GRID_POINTS = 25


def _log_grid(lo: float = 0.01, hi: float = 100.0, n: int = GRID_POINTS) -> list[float]:
    return [float(x) for x in np.geomspace(lo, hi, n)]


def gamma_gamma_grid(metrics: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Grid search of (p, q, v) in [0.01, 100]^3 maximising the project's spend objective per company.

    Objective over customers with order value m > 0 and frequency f > 0:
    ``sum(ln p + ln q - (p + f) ln(v + m) + p ln m)``.  For each v it needs
    only ``sum ln(v + m)``, ``sum f ln(v + m)``, ``sum ln m`` and the count, so
    the customer table is aggregated once per v; the (p, q) search runs on those
    few sums.  The q term grows without bound, so q ends on its upper edge; the
    fit is a diagnostic, as in the product it came from.
    """
    grid = _log_grid(n=points)
    valid = metrics.where((F.col("avg_order_value") > 0) & (F.col("frequency") > 0)).select(
        "company_id", F.col("avg_order_value").alias("m"), F.col("frequency").cast("double").alias("f"))
    per_v = valid.select("company_id", "m", "f", F.explode(F.array(*[F.lit(v) for v in grid])).alias("v")).groupBy(
        "company_id", "v").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("v") + F.col("m"))).alias("s1"),
                               F.sum(F.col("f") * F.log(F.col("v") + F.col("m"))).alias("s2"),
                               F.sum(F.log("m")).alias("s3"))
    pq = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(q).alias("q")) for p in grid for q in grid])
    ll = (F.col("n") * (F.log("_pq.p") + F.log("_pq.q")) - F.col("_pq.p") * F.col("s1") - F.col("s2")
          + F.col("_pq.p") * F.col("s3"))
    cand = per_v.select("company_id", "v", "n", "s1", "s2", "s3", F.explode(pq).alias("_pq")).withColumn("ll", ll)
    best = cand.groupBy("company_id").agg(F.max_by(F.struct("_pq.p", "_pq.q", "v", "ll", "n"), "ll").alias("_b"))
    return best.select("company_id", F.col("_b.p").alias("p"), F.col("_b.q").alias("q"), F.col("_b.v").alias("v"),
                       F.col("_b.ll").alias("log_likelihood"), F.col("_b.n").alias("customers_used"))


def expected_transaction(metrics: DataFrame, params: DataFrame) -> DataFrame:
    """Expected average order value per customer from the fitted (p, v), frequency f and spend m.

    ``(m + v)(p + f) / (p + f + 1) - v``; without a fit for the company,
    ``m (1 + 1 / (f + 1))``.
    """
    j = metrics.select(*CUSTOMER, F.col("frequency").cast("double").alias("f"), F.col("avg_order_value").alias("m")) \
        .join(params.select("company_id", "p", "v"), "company_id", "left")
    fitted = (F.col("m") + F.col("v")) * (F.col("p") + F.col("f")) / (F.col("p") + F.col("f") + 1) - F.col("v")
    fallback = F.col("m") * (1 + 1 / (F.col("f") + 1))
    return j.select(*CUSTOMER, F.col("f").alias("frequency"), F.col("m").alias("avg_order_value"),
                    F.when(F.col("p").isNotNull(), fitted).otherwise(fallback).alias("expected_order_value"),
                    F.col("p").isNotNull().alias("from_fit"))


# How a company's business type and its customers' pattern shift the CLV horizon
# (months) and the annual discount rate; horizon is then limited to 6-60 months
# and the rate to 5-20 %.  B2B keeps natural high-value outliers (no cap).
BUSINESS_HORIZON_SHIFT = {"subscription": 12, "saas": 12, "b2b": 24}
BUSINESS_RATE_SHIFT = {"retail": 0.02, "ecommerce": 0.02, "e-commerce": 0.02, "subscription": -0.02, "saas": -0.02}
PATTERN_HORIZON_SHIFT = {"Standard": 0, "Loyal": 12, "High Churn": -6}
PATTERN_RATE_SHIFT = {"Standard": 0.0, "Loyal": -0.02, "High Churn": 0.05}


def _lookup(mapping: dict, key: F.Column, default) -> F.Column:
    expr = F.lit(default)
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)).otherwise(expr)
    return expr


def clv_profiles(metrics: DataFrame, companies: DataFrame, base_horizon: int = 12, base_rate: float = 0.1) -> DataFrame:
    """CLV of every customer under each customer pattern of its company's business profile.

    The discount factor ``(1/h) sum_{i=1..h} (1 + r)^-i`` is evaluated in closed
    form per row, since horizon and rate differ by profile.
    """
    bt = F.lower(F.trim("business_type"))
    profiles = companies.select("company_id", "business_type", F.explode(F.array(*[
        F.lit(p) for p in PATTERN_HORIZON_SHIFT])).alias("customer_pattern"))
    pattern = F.col("customer_pattern")
    horizon = F.least(F.greatest(F.lit(base_horizon) + _lookup(BUSINESS_HORIZON_SHIFT, bt, 0)
                                 + _lookup(PATTERN_HORIZON_SHIFT, pattern, 0), F.lit(6)), F.lit(60))
    rate = F.least(F.greatest(F.lit(base_rate) + _lookup(BUSINESS_RATE_SHIFT, bt, 0.0)
                              + _lookup(PATTERN_RATE_SHIFT, pattern, 0.0), F.lit(0.05)), F.lit(0.2))
    profiles = profiles.select("company_id", "business_type", "customer_pattern", horizon.alias("horizon_months"),
                               F.round(rate, 10).alias("annual_rate"),
                               F.when(bt == "b2b", "none").otherwise("cap").alias("outlier_handling"))
    q = exact_quantiles(metrics, ["company_id"], {"_fq": "frequency", "_aq": "avg_order_value"}, [0.25, 0.75])
    f_lo, f_hi = _fence(F.col("_fq"))
    a_lo, a_hi = _fence(F.col("_aq"))
    f = F.greatest(F.least(F.greatest(F.col("frequency").cast("double"), f_lo), f_hi), F.lit(1.0))
    a = F.greatest(F.least(F.greatest(F.col("avg_order_value"), a_lo), a_hi), F.lit(0.01))
    rate_m = F.pow(1 + F.col("annual_rate"), 1.0 / 12) - 1
    h = F.col("horizon_months")
    factor = (1 - F.pow(1 + rate_m, -h)) / (rate_m * h)
    nominal = F.greatest(a * f * 365.0 / F.greatest(F.col("tenure_days"), F.lit(30)) * (h / 12.0), F.lit(0.0))
    base = metrics.join(per_company(q.select("company_id", "_fq", "_aq")), "company_id").join(per_company(profiles), "company_id").select(
        *CUSTOMER, "business_type", "customer_pattern", "horizon_months", "annual_rate", "outlier_handling",
        nominal.alias("_nominal"), (nominal * factor).alias("_adjusted"))
    p99 = exact_quantiles(base, ["company_id", "customer_pattern"], {"_p": "_adjusted"}, [0.99]).select(
        "company_id", "customer_pattern", F.col("_p")[0].alias("_p99"))
    capped = F.col("outlier_handling") == "cap"
    return base.join(p99, ["company_id", "customer_pattern"]).select(
        *CUSTOMER, "business_type", "customer_pattern", "horizon_months", "annual_rate", "outlier_handling",
        F.when(capped, F.least("_nominal", "_p99")).otherwise(F.col("_nominal")).alias("predicted_clv"),
        F.when(capped, F.least("_adjusted", "_p99")).otherwise(F.col("_adjusted")).alias("clv_adjusted"))


# ---------------------------------------------------------------- evaluation and report

# Quality targets of the CLV evaluation.
MAPE_TARGET_PCT = 20.0
R2_TARGET = 0.6
TOP20_SHARE_RANGE = (0.40, 0.60)


def clv_evaluation(pairs: DataFrame) -> DataFrame:
    """Predicted against observed value per company: error metrics, lift by quartile, top-20 % calibration.

    ``pairs`` holds (company_id, customer_key, predicted, actual).  One row per
    company and metric with the target where one applies.
    """
    err = error_metrics(pairs, "actual", "predicted", ["company_id"])
    lift = lift_by_quartile(pairs.withColumnRenamed("predicted", "_pred"), "actual", "_pred")
    t20 = exact_quantiles(pairs, ["company_id"], {"_t": "predicted"}, [0.8]).select("company_id", F.col("_t")[0].alias("_t"))
    share = pairs.join(t20, "company_id").groupBy("company_id").agg(
        F.try_divide(F.sum(F.when(F.col("predicted") >= F.col("_t"), F.col("actual")).otherwise(0.0)),
                     F.sum("actual")).alias("top20_actual_share"))

    def row(metric: str, value: F.Column, target: F.Column, meets: F.Column) -> F.Column:
        return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"),
                        target.cast("string").alias("target"), meets.alias("meets_target"))

    lo, hi = TOP20_SHARE_RANGE
    e = err.join(share, "company_id", "left").select("company_id", F.explode(F.array(
        row("mae", F.col("mae"), F.lit(None), F.lit(None).cast("boolean")),
        row("rmse", F.col("rmse"), F.lit(None), F.lit(None).cast("boolean")),
        row("mape_pct", F.col("mape_pct"), F.lit(f"<= {MAPE_TARGET_PCT}"), F.col("mape_pct") <= MAPE_TARGET_PCT),
        row("correlation", F.col("correlation"), F.lit(None), F.lit(None).cast("boolean")),
        row("r2", F.col("r2"), F.lit(f">= {R2_TARGET}"), F.col("r2") >= R2_TARGET),
        row("top20_actual_share", F.col("top20_actual_share"), F.lit(f"{lo}-{hi}"),
            F.col("top20_actual_share").between(lo, hi)),
    )).alias("_r")).select("company_id", "_r.*")
    lifts = lift.select("company_id", F.concat(F.lit("lift_q"), F.col("quartile").cast("string")).alias("metric"),
                        F.col("lift").alias("value"), F.lit(None).cast("string").alias("target"),
                        F.lit(None).cast("boolean").alias("meets_target"))
    return e.unionByName(lifts)


def holdout_pairs(clean: DataFrame, horizon_days: int = 365) -> tuple[DataFrame, DataFrame]:
    """Lines before each company's last ``horizon_days`` (to predict from) and actual sales after, per customer."""
    last = clean.groupBy("company_id").agg(F.max("order_day").alias("_last"))
    tagged = clean.join(per_company(last), "company_id").withColumn("_cut", F.date_sub("_last", horizon_days))
    before = tagged.where(F.col("order_day") <= F.col("_cut")).drop("_last", "_cut")
    after = tagged.where(F.col("order_day") > F.col("_cut")).groupBy(*CUSTOMER).agg(F.sum("sales").alias("actual"))
    return before, after


def clv_report(clv: DataFrame, scores: DataFrame, tiers: DataFrame, pareto: DataFrame) -> DataFrame:
    """Per company: summary figures, tier contributions, Pareto shares, high-value customers at risk and fired rules.

    Long form (company_id, section, item, value, fired) so every part of the
    report is one row.
    """
    j = clv.join(scores.select(*CUSTOMER, "churn_score"), CUSTOMER, "left")
    hv = (F.col("value_tier") == "Premium") & (F.col("churn_score") > 0.5)
    s = j.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("clv_adjusted").alias("total_clv"),
        F.avg("clv_adjusted").alias("mean_clv"), F.median("clv_adjusted").alias("median_clv"),
        F.count(F.when(hv, 1)).alias("hv_at_risk"), F.coalesce(F.sum(F.when(hv, F.col("clv_adjusted"))), F.lit(0.0)).alias("hv_value"),
        (100.0 * F.avg((F.col("value_tier") == "Premium").cast("double"))).alias("premium_pct"),
        (100.0 * F.avg((F.col("value_tier") == "Low").cast("double"))).alias("low_pct"))
    s = s.join(pareto.select("company_id", "share_top10", "share_top20"), "company_id", "left")

    def item(section: str, name: str, value: F.Column, fired: F.Column | None = None) -> F.Column:
        return F.struct(F.lit(section).alias("section"), F.lit(name).alias("item"), value.cast("double").alias("value"),
                        (fired if fired is not None else F.lit(None).cast("boolean")).alias("fired"))

    summary = s.select("company_id", F.explode(F.array(
        item("summary", "customers", F.col("customers")), item("summary", "total_clv", F.col("total_clv")),
        item("summary", "mean_clv", F.col("mean_clv")), item("summary", "median_clv", F.col("median_clv")),
        item("pareto", "share_top10", F.col("share_top10")), item("pareto", "share_top20", F.col("share_top20")),
        item("high_value_at_risk", "customers", F.col("hv_at_risk")),
        item("high_value_at_risk", "value", F.col("hv_value")),
        item("rule", "retain_high_value_at_risk", F.col("hv_at_risk"), F.col("hv_at_risk") > 0),
        item("rule", "grow_premium_share", F.col("premium_pct"), F.col("premium_pct") < 10),
        item("rule", "develop_low_tier", F.col("low_pct"), F.col("low_pct") > 40),
        item("rule", "reduce_concentration", F.col("share_top10"), F.coalesce(F.col("share_top10") > 0.8, F.lit(False))),
    )).alias("_r")).select("company_id", "_r.*")
    tier_rows = tiers.select("company_id", F.lit("tier_share_pct").alias("section"), F.col("value_tier").alias("item"),
                             F.col("share_pct").alias("value"), F.lit(None).cast("boolean").alias("fired"))
    return summary.unionByName(tier_rows)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _discount_factor_sql(annual_rate: float = 0.1, months: int = 12) -> str:
    return repr(monthly_discount_factor(annual_rate, months))


# Reference SQL of predicted, discounted and capped CLV with tier ({metrics}: the customer metrics query).
PREDICTED_CLV_SQL = """
WITH m AS ({metrics}),
q AS (SELECT company_id, quantile_cont(frequency, 0.25) AS f1, quantile_cont(frequency, 0.75) AS f3,
             quantile_cont(avg_order_value, 0.25) AS a1, quantile_cont(avg_order_value, 0.75) AS a3
      FROM m GROUP BY 1),
n AS (
  SELECT m.company_id, customer_key,
         greatest(least(greatest(frequency, greatest(f1 - 1.5 * (f3 - f1), 0)), f3 + 1.5 * (f3 - f1)), 1) AS f,
         greatest(least(greatest(avg_order_value, greatest(a1 - 1.5 * (a3 - a1), 0)), a3 + 1.5 * (a3 - a1)), 0.01) AS a,
         tenure_days
  FROM m JOIN q USING (company_id)),
v AS (SELECT company_id, customer_key, greatest(a * f * 365.0 / greatest(tenure_days, 30) * 1.0, 0) AS nominal FROM n),
adj AS (SELECT *, nominal * {factor} AS adjusted FROM v),
p AS (SELECT company_id, quantile_cont(adjusted, 0.99) AS p99 FROM adj GROUP BY 1),
c AS (SELECT company_id, customer_key, least(greatest(nominal, 0), p99) AS predicted_clv,
             least(greatest(adjusted, 0), p99) AS clv_adjusted
      FROM adj JOIN p USING (company_id)),
e AS (SELECT company_id, quantile_cont(clv_adjusted, [0.25, 0.5, 0.75]) AS e FROM c GROUP BY 1)
SELECT company_id, customer_key, predicted_clv, clv_adjusted, predicted_clv / 12 AS monthly_forecast,
       ['Low', 'Medium', 'High', 'Premium'][1 + len(list_filter(e, lambda x: x < clv_adjusted))] AS value_tier
FROM c JOIN e USING (company_id)
"""

# Reference SQL of the upload-time CLV, tier and high-spender flag.
BOOTSTRAP_CLV_SQL = """
WITH m AS ({metrics}), b AS (SELECT company_id, customer_key, total_sales, greatest(annualized_spend, 0) AS clv FROM m),
e AS (SELECT company_id, quantile_cont(clv, [0.25, 0.5, 0.75]) AS e, quantile_cont(total_sales, 0.8) AS p80
      FROM b GROUP BY 1)
SELECT company_id, customer_key, clv, clv * {factor} AS discounted_clv,
       ['Low', 'Medium', 'High', 'Premium'][1 + len(list_filter(e, lambda x: x < clv))] AS value_tier,
       CAST(total_sales >= p80 AS INTEGER) AS high_spender
FROM b JOIN e USING (company_id)
"""

# Reference SQL of CLV per value tier ({clv}: the predicted CLV query).
TIER_VALUE_SUMMARY_SQL = """
WITH c AS ({clv}),
t AS (SELECT company_id, value_tier, count(*) AS customers, sum(clv_adjusted) AS total, avg(clv_adjusted) AS mean,
             min(clv_adjusted) AS min, max(clv_adjusted) AS max FROM c GROUP BY ALL),
k AS (SELECT company_id, sum(clv_adjusted) AS ct, count(*) AS cc FROM c GROUP BY 1)
SELECT company_id, value_tier,
       CAST(list_position(['Low', 'Medium', 'High', 'Premium'], value_tier) AS INTEGER) AS rank_order,
       customers, total, mean, min, max, CASE WHEN ct <> 0 THEN 100.0 * total / ct END AS share_pct,
       100.0 * customers / cc AS customer_pct
FROM t JOIN k USING (company_id)
"""

# Reference SQL of the top-10 % and top-20 % value shares.
PARETO_SHARE_SQL = """
WITH c AS ({clv}),
t AS (SELECT company_id, quantile_cont(clv_adjusted, 0.9) AS t10, quantile_cont(clv_adjusted, 0.8) AS t20 FROM c GROUP BY 1),
s AS (SELECT company_id, count(*) AS customers, sum(clv_adjusted) AS total,
             sum(CASE WHEN clv_adjusted >= t10 THEN clv_adjusted ELSE 0 END) AS s10,
             sum(CASE WHEN clv_adjusted >= t20 THEN clv_adjusted ELSE 0 END) AS s20
      FROM c JOIN t USING (company_id) GROUP BY 1)
SELECT company_id, customers, CASE WHEN total <> 0 THEN s10 / total END AS share_top10,
       CASE WHEN total <> 0 THEN s20 / total END AS share_top20,
       CASE WHEN total <> 0 THEN s20 / total BETWEEN 0.40 AND 0.60 END AS calibrated
FROM s
"""

# Reference SQL of the method-of-moments Gamma fit of positive order values.
GAMMA_MOMENTS_SQL = """
WITH m AS ({metrics}),
g AS (SELECT company_id, count(*) FILTER (WHERE avg_order_value > 0) AS n,
             avg(avg_order_value) FILTER (WHERE avg_order_value > 0) AS mean,
             var_pop(avg_order_value) FILTER (WHERE avg_order_value > 0) AS variance,
             avg(CASE WHEN avg_order_value <= 0 THEN 1.0 ELSE 0.0 END) AS zero_rate FROM m GROUP BY 1)
SELECT company_id, n, mean, variance,
       CASE WHEN n >= 2 AND variance > 0 THEN mean * mean / variance END AS shape,
       CASE WHEN n >= 2 AND variance > 0 THEN variance / mean END AS scale, zero_rate
FROM g
"""


def reference_sql(template: str) -> str:
    """Fill the shared sub-queries (metrics, predicted CLV, discount factor) of a reference SQL template."""
    from clientele.operators.customers import reference_sql as customer_sql

    metrics = customer_sql("{metrics}")
    factor = _discount_factor_sql()
    clv = PREDICTED_CLV_SQL.format(metrics=metrics, factor=factor)
    return template.format(metrics=metrics, factor=factor, clv=clv)
