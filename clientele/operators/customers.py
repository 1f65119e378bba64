"""Per-customer roll-up, behaviour metrics, RFM scores and upload-time labels.

A customer is ``(company_id, customer_key)``.  Everything here aggregates the
clean lines by that key with map-side combine (a wholesale account with a
tenth of all lines reduces to one partial row per task before the shuffle);
company-level scalars (as-of day, percentile edges) are small per-company
tables joined back by ``company_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.stats import bin_by_edges, exact_quantiles, most_frequent, not_nan, per_company, safe_div

CUSTOMER = ["company_id", "customer_key"]

ROLLUP_COLUMNS = [
    "company_id", "customer_key", "customer_name", "total_orders", "first_order_day", "last_order_day",
    "total_sales", "total_profit", "total_quantity", "avg_discount", "unique_products",
    "preferred_category", "preferred_sub_category", "total_returns", "total_support_contacts",
    "avg_satisfaction", "promotion_rate",
]


# The roll-up columns that behaviour, value and churn risk derive from.
VALUE_COLUMNS = [*CUSTOMER, "total_orders", "first_order_day", "last_order_day", "total_sales", "total_profit"]

# The columns of clean lines that roll-up columns are taken from, besides customer, order day and sales.
ROLLUP_SOURCES = {
    "customer_name": ["customer_name", "order_id", "product_key"],
    "total_orders": ["order_id"],
    "total_profit": ["profit"],
    "total_quantity": ["quantity"],
    "avg_discount": ["discount"],
    "unique_products": ["product_key"],
    "preferred_category": ["category", "sub_category"],
    "preferred_sub_category": ["category", "sub_category"],
    "total_returns": ["num_of_returns"],
    "total_support_contacts": ["support_contacts"],
    "avg_satisfaction": ["satisfaction_score"],
    "promotion_rate": ["promotion_response"],
}


def customer_rollup(clean: DataFrame, columns: Sequence[str] = ROLLUP_COLUMNS) -> DataFrame:
    """One row per customer with order, sales, product and service totals.

    Only ``columns`` are returned, and only their sources (``ROLLUP_SOURCES``) are read.
    ``clean`` is best a written table, as it is read up to four times.  One aggregation of
    everything would keep a buffer of all figures for each order and product of a
    customer; apart, sums shrink before the shuffle, and only ids travel to be counted.
    """
    totals = {
        "first_order_day": F.min("order_day"),
        "last_order_day": F.max("order_day"),
        "total_sales": F.sum("sales"),
        "total_profit": F.sum("profit"),
        "total_quantity": F.sum("quantity"),
        "avg_discount": F.avg("discount"),
        "total_returns": F.sum("num_of_returns"),
        "total_support_contacts": F.sum("support_contacts"),
        "avg_satisfaction": F.avg(not_nan("satisfaction_score")),
        "promotion_rate": F.avg(not_nan("promotion_response")),
    }
    counts = {"total_orders": F.count_distinct("order_id"), "unique_products": F.count_distinct("product_key")}
    names = {"customer_name": F.min_by("customer_name", F.struct("order_day", "order_id", "product_key"))}
    parts = []
    for figures in (totals, counts, names):
        if wanted := [figure.alias(name) for name, figure in figures.items() if name in columns]:
            parts.append(clean.groupBy(*CUSTOMER).agg(*wanted))
    if "preferred_category" in columns or "preferred_sub_category" in columns:
        parts.append(_preferred_categories(clean))
    return reduce(_join_customers, parts).select(*(c for c in ROLLUP_COLUMNS if c in columns))


def _preferred_categories(clean: DataFrame) -> DataFrame:
    """The category and sub-category on most of each customer's lines; ties go to the smallest."""
    pairs = clean.groupBy(*CUSTOMER, "category", "sub_category").agg(F.count(F.lit(1)).alias("_lines"))
    each = pairs.select(*CUSTOMER, "_lines", F.explode(F.create_map(
        F.lit("preferred_category"), "category", F.lit("preferred_sub_category"), "sub_category")).alias("_kind", "_value"))
    lines = each.groupBy(*CUSTOMER, "_kind", "_value").agg((-F.sum("_lines")).alias("_fewer"))
    return lines.groupBy(*CUSTOMER).agg(*(
        F.min(F.when(F.col("_kind") == kind, F.struct("_fewer", "_value")))["_value"].alias(kind)
        for kind in ("preferred_category", "preferred_sub_category")))


def _join_customers(left: DataFrame, right: DataFrame) -> DataFrame:
    """Joins two tables with one row for each customer; a missing company is one like any other."""
    other = right.withColumnsRenamed({c: f"_{c}" for c in CUSTOMER})
    same = [left[c].eqNullSafe(other[f"_{c}"]) for c in CUSTOMER]
    return left.join(other, same).drop(*(f"_{c}" for c in CUSTOMER))


def company_as_of(clean: DataFrame) -> DataFrame:
    """Per company, the day after its latest clean order day."""
    return clean.groupBy("company_id").agg(F.date_add(F.max("order_day"), 1).alias("as_of"))


METRIC_COLUMNS = [
    "as_of", "recency", "frequency", "tenure_days", "purchase_frequency", "avg_days_between",
    "avg_order_value", "tenure_years", "annualized_spend", "margin_pct",
]


def customer_metrics(rollup: DataFrame, as_of: DataFrame) -> DataFrame:
    """Recency, frequency, tenure, purchase rate, gap, order value, annualised spend and margin.

    Returns the roll-up columns given followed by the metric columns.
    """
    tenure = F.greatest(F.datediff("last_order_day", "first_order_day"), F.lit(1))
    tenure_years = F.greatest(tenure / 365.0, F.lit(0.1))
    return (
        rollup.join(per_company(as_of), "company_id")
        .withColumn("recency", F.datediff("as_of", "last_order_day"))
        .withColumn("frequency", F.col("total_orders"))
        .withColumn("tenure_days", tenure)
        .withColumn("purchase_frequency", F.col("frequency") / F.col("tenure_days"))
        .withColumn("avg_days_between", F.col("tenure_days") / F.col("frequency"))
        .withColumn("avg_order_value", F.col("total_sales") / F.col("frequency"))
        .withColumn("tenure_years", tenure_years)
        .withColumn("annualized_spend", F.col("total_sales") / F.col("tenure_years"))
        .withColumn("margin_pct", F.when(F.col("total_sales") != 0, 100.0 * F.col("total_profit") / F.col("total_sales")))
    )


QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile R, F and M scores per company (value edges, ties share a bin) and the named segment."""
    measures = {
        "_r": F.col("recency"),
        "_f": F.greatest("frequency", F.lit(1)),
        "_mv": F.greatest("total_sales", F.lit(0.0)),
    }
    edges = exact_quantiles(metrics, ["company_id"], measures, QUINTILES, stored=True)
    scored = metrics.join(per_company(edges.select("company_id", "_r", "_f", "_mv")), "company_id").select(
        *CUSTOMER,
        (6 - bin_by_edges(F.col("recency"), "_r")).alias("r_score"),
        bin_by_edges(F.greatest("frequency", F.lit(1)), "_f").alias("f_score"),
        bin_by_edges(F.greatest("total_sales", F.lit(0.0)), "_mv").alias("m_score"),
    ).withColumn("rfm_total", F.col("r_score") + F.col("f_score") + F.col("m_score"))
    t, r = F.col("rfm_total"), F.col("r_score")
    segment = (
        F.when(t >= 13, "Champions")
        .when(t >= 10, "Loyal Customers")
        .when((t >= 9) & (r >= 4), "Potential Loyalists")
        .when(t >= 9, "Recent Customers")
        .when(t.between(6, 8), "Promising")
        .when(t.between(5, 7) & (r <= 3), "Needs Attention")
        .when(t.between(4, 5) & (r <= 2), "At Risk")
        .when(t.between(4, 5), "Can't Lose")
        .when((t <= 3) & (r <= 2), "Lost")
        .otherwise("Hibernating")
    )
    return scored.withColumn("segment", segment)


def rfm_fixed_scores(metrics: DataFrame) -> DataFrame:
    """RFM on fixed thresholds (days, orders, spend), a three-digit code and its label."""
    r = F.when(F.col("recency") <= 30, 4).when(F.col("recency") <= 90, 3).when(F.col("recency") <= 180, 2).otherwise(1)
    f = F.when(F.col("frequency") >= 10, 4).when(F.col("frequency") >= 5, 3).when(F.col("frequency") >= 2, 2).otherwise(1)
    m = (F.when(F.col("total_sales") >= 1000, 4).when(F.col("total_sales") >= 500, 3)
         .when(F.col("total_sales") >= 200, 2).otherwise(1))
    code = F.col("r") * 100 + F.col("f") * 10 + F.col("m")
    label = (
        F.when(code >= 444, "Champions").when(code >= 434, "Loyal").when(code >= 424, "Potential Loyalist")
        .when(code >= 414, "New Customer").when(code >= 404, "Promising").when(code >= 394, "At Risk")
        .otherwise("Hibernating")
    )
    return metrics.select(*CUSTOMER, r.cast("int").alias("r"), f.cast("int").alias("f"), m.cast("int").alias("m")) \
        .withColumn("rfm_code", code.cast("int")).withColumn("label", label)


def purchase_seasonality(clean: DataFrame) -> DataFrame:
    """Coefficient of variation of a customer's line counts over the calendar months in use.

    With M the company's distinct months of the year and counts c_i over those
    months (zeros included), population std / mean is computed from the sums
    of counts and squared counts, so no per-month pivot is needed.
    """
    per_month = clean.groupBy(*CUSTOMER, F.month("order_day").alias("_moy")).agg(F.count(F.lit(1)).alias("_c"))
    months = clean.groupBy("company_id").agg(F.count_distinct(F.month("order_day")).alias("months_considered"))
    sums = per_month.groupBy(*CUSTOMER).agg(F.sum("_c").alias("_s"), F.sum(F.col("_c") * F.col("_c")).alias("_ss"))
    mean = F.col("_s") / F.col("months_considered")
    var = F.greatest(F.col("_ss") / F.col("months_considered") - mean * mean, F.lit(0.0))
    return sums.join(per_company(months), "company_id").select(
        *CUSTOMER,
        F.col("months_considered").cast("int").alias("months_considered"),
        F.when(mean > 0, F.sqrt(var) / mean).otherwise(0.0).alias("seasonality"),
    )


def recent_activity_change(clean: DataFrame) -> DataFrame:
    """Lines in the last 30 % of each customer's tenure against 30 % of all their lines.

    Lines are first counted per (customer, day); a customer's first and last day
    are then found among at most one row per active day.
    """
    per_day = clean.groupBy(*CUSTOMER, "order_day").agg(F.count(F.lit(1)).alias("_c"))
    own = Window.partitionBy(*CUSTOMER)
    dated = per_day.select("*", F.min("order_day").over(own).alias("_first"), F.max("order_day").over(own).alias("_last"))
    # Fractional cutoff compared on day numbers: order_day > last - 0.3 * tenure.
    tenure = F.greatest(F.datediff("_last", "_first"), F.lit(1))
    recent = F.datediff("_last", "order_day") < 0.3 * tenure
    counts = dated.groupBy(*CUSTOMER).agg(
        F.sum(F.when(recent, F.col("_c")).otherwise(0)).alias("recent_lines"),
        F.sum("_c").alias("total_lines"),
    )
    expected = 0.3 * F.col("total_lines")
    change = F.when(expected > 0, (F.col("recent_lines") - expected) / expected).otherwise(0.0)
    return counts.select(
        *CUSTOMER, F.col("recent_lines").cast("bigint").alias("recent_lines"),
        F.col("total_lines").cast("bigint").alias("total_lines"),
        change.alias("activity_change"),
    ).withColumn("reduced_activity", (F.col("activity_change") < -0.1).cast("int"))


def region_relative_spend(clean: DataFrame, metrics: DataFrame) -> DataFrame:
    """Average order value relative to the mean line sale of the customer's main region."""
    region_avg = clean.where(F.col("region").isNotNull()).groupBy("company_id", "region").agg(
        F.avg("sales").alias("region_avg"))
    fallback = region_avg.groupBy("company_id").agg(F.avg("region_avg").alias("_fallback"))
    primary = most_frequent(clean, CUSTOMER, "region", alias="primary_region")
    out = (
        metrics.select(*CUSTOMER, "avg_order_value")
        .join(primary, CUSTOMER, "left")
        .join(region_avg.withColumnRenamed("region", "primary_region"), ["company_id", "primary_region"], "left")
        .join(per_company(fallback), "company_id", "left")
        .withColumn("region_mean", F.coalesce("region_avg", "_fallback"))
    )
    return out.select(
        *CUSTOMER, "primary_region", "region_mean",
        F.when(F.col("region_mean") != 0, F.col("avg_order_value") / F.col("region_mean")).alias("relative_spend"),
    )


def churn_labels(metrics: DataFrame) -> DataFrame:
    """Rule labels: recency against three usual gaps, 90-day inactivity and 30/60/90-day horizons."""
    gap = F.least(F.greatest(F.col("avg_days_between"), F.lit(1.0)), F.lit(365.0))

    def horizon(h: int) -> F.Column:
        # last + 1.5 * gap > as_of + h  <=>  1.5 * gap > recency + h (whole days on both sides)
        return (1.5 * F.col("expected_gap") > F.col("recency") + h).cast("int")

    return metrics.select(*CUSTOMER, "recency", gap.alias("expected_gap")).select(
        *CUSTOMER, "expected_gap",
        (F.col("recency") > 3 * F.col("expected_gap")).cast("int").alias("churn_label"),
        (F.col("recency") > 90).cast("int").alias("churn_90d"),
        horizon(30).alias("churn_30"), horizon(60).alias("churn_60"), horizon(90).alias("churn_90"),
    )


def monthly_discount_factor(annual_rate: float, months: int) -> float:
    """Mean discount factor of ``months`` monthly payments at an annual rate compounded monthly.

    ``(1 / months) * sum_{i=1..months} (1 + r)^-i`` with ``r = (1 + annual_rate)^(1/12) - 1``.
    """
    r = (1.0 + annual_rate) ** (1.0 / 12.0) - 1.0
    return sum((1.0 + r) ** -i for i in range(1, months + 1)) / months


TIER_NAMES = ["Low", "Medium", "High", "Premium"]


def tier_name(bin_col: F.Column) -> F.Column:
    """Quartile bin 1..4 as Low, Medium, High, Premium."""
    return F.element_at(F.array(*[F.lit(n) for n in TIER_NAMES]), bin_col)


def bootstrap_clv(metrics: DataFrame) -> DataFrame:
    """Upload-time CLV, its discounted value, value tier by quartile and the high-spender flag."""
    clv = F.greatest(F.col("annualized_spend"), F.lit(0.0))
    base = metrics.select(*CUSTOMER, "total_sales", clv.alias("clv"))
    edges = exact_quantiles(base, ["company_id"], {"_clv_edges": "clv", "_sales_q": "total_sales"}, QUARTILES + [0.8],
                            stored=True)
    factor = monthly_discount_factor(0.1, 12)
    return base.join(per_company(edges.select("company_id", "_clv_edges", "_sales_q")), "company_id").select(
        *CUSTOMER, "clv",
        (F.col("clv") * factor).alias("discounted_clv"),
        tier_name(bin_by_edges("clv", F.slice("_clv_edges", 1, 5))).alias("value_tier"),
        (F.col("total_sales") >= F.col("_sales_q")[5]).cast("int").alias("high_spender"),
    )


def top_category_per_customer(clean: DataFrame) -> DataFrame:
    """Each customer's most bought category (ties: smallest), its line count and share of lines."""
    top = most_frequent(clean, CUSTOMER, "category", alias="top_category", count_alias="top_lines")
    lines = clean.groupBy(*CUSTOMER).agg(F.count(F.lit(1)).alias("_lines"))
    return top.join(lines, CUSTOMER).select(
        *CUSTOMER, "top_category", F.col("top_lines").cast("bigint").alias("top_lines"),
        (F.col("top_lines") / F.col("_lines")).alias("share"),
    )


def customer_category_spend(clean: DataFrame) -> DataFrame:
    """A customer's lines and spend per category with the share of their total spend."""
    per_cat = clean.groupBy(*CUSTOMER, "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("amount"))
    totals = clean.groupBy(*CUSTOMER).agg(F.sum("sales").alias("_total"))
    return per_cat.join(totals, CUSTOMER).select(
        *CUSTOMER, "category", "lines", "amount", safe_div("amount", "_total").alias("share"))


def customer_features(clean: DataFrame, metrics: DataFrame) -> DataFrame:
    """The upload-time wide customer table: roll-up, behaviour, RFM, seasonality, activity,
    regional spend, rule labels, bootstrap CLV, value tier and top category, one row per customer."""
    rfm = rfm_scores(metrics).select(*CUSTOMER, "r_score", "f_score", "m_score", "rfm_total",
                                     F.col("segment").alias("rfm_segment"))
    parts = [
        rfm,
        purchase_seasonality(clean).select(*CUSTOMER, "seasonality"),
        recent_activity_change(clean).select(*CUSTOMER, "activity_change", "reduced_activity"),
        region_relative_spend(clean, metrics).select(*CUSTOMER, "primary_region", "relative_spend"),
        churn_labels(metrics),
        bootstrap_clv(metrics),
        top_category_per_customer(clean).select(*CUSTOMER, "top_category"),
    ]
    out = metrics
    for p in parts:
        out = out.join(p, CUSTOMER, "left")
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN_CTE = "clean AS ({clean})"

# Reference SQL of the customer roll-up.
CUSTOMER_ROLLUP_SQL = """
WITH clean AS ({clean}),
modes AS (
  SELECT company_id, customer_key,
         arg_min(category, (-n_cat, category)) FILTER (WHERE kind = 'c') AS preferred_category,
         arg_min(category, (-n_cat, category)) FILTER (WHERE kind = 's') AS preferred_sub_category
  FROM (SELECT company_id, customer_key, 'c' AS kind, category, count(*) AS n_cat FROM clean GROUP BY ALL
        UNION ALL
        SELECT company_id, customer_key, 's' AS kind, sub_category, count(*) FROM clean GROUP BY ALL)
  GROUP BY 1, 2
)
SELECT t.company_id, t.customer_key,
       first(customer_name ORDER BY order_day, order_id, product_key NULLS FIRST) AS customer_name,
       count(DISTINCT order_id) AS total_orders, min(order_day) AS first_order_day, max(order_day) AS last_order_day,
       sum(sales) AS total_sales, sum(profit) AS total_profit, sum(quantity) AS total_quantity,
       avg(discount) AS avg_discount, count(DISTINCT product_key) AS unique_products,
       any_value(m.preferred_category) AS preferred_category, any_value(m.preferred_sub_category) AS preferred_sub_category,
       sum(num_of_returns) AS total_returns, sum(support_contacts) AS total_support_contacts,
       avg(CASE WHEN isnan(satisfaction_score) THEN NULL ELSE satisfaction_score END) AS avg_satisfaction,
       avg(CASE WHEN isnan(promotion_response) THEN NULL ELSE promotion_response END) AS promotion_rate
FROM clean t JOIN modes m USING (company_id, customer_key)
GROUP BY t.company_id, t.customer_key
"""

# Reference SQL of the per-customer behaviour metrics.
CUSTOMER_METRICS_SQL = """
WITH clean AS ({clean}), rollup AS ({rollup}),
as_of_day AS (SELECT company_id, max(order_day) + 1 AS as_of FROM clean GROUP BY 1),
m AS (
  SELECT r.*, a.as_of, date_diff('day', last_order_day, a.as_of) AS recency, total_orders AS frequency,
         greatest(date_diff('day', first_order_day, last_order_day), 1) AS tenure_days
  FROM rollup r JOIN as_of_day a USING (company_id)
)
SELECT company_id, customer_key, as_of, recency, frequency, tenure_days,
       frequency / tenure_days AS purchase_frequency, tenure_days / frequency AS avg_days_between,
       total_sales / frequency AS avg_order_value, greatest(tenure_days / 365.0, 0.1) AS tenure_years,
       total_sales / greatest(tenure_days / 365.0, 0.1) AS annualized_spend,
       CASE WHEN total_sales <> 0 THEN 100.0 * total_profit / total_sales END AS margin_pct
FROM m
"""

# Reference SQL of the fixed-threshold RFM code.
RFM_FIXED_SCORES_SQL = """
WITH m AS ({metrics}), s AS (
  SELECT company_id, customer_key,
         CASE WHEN recency <= 30 THEN 4 WHEN recency <= 90 THEN 3 WHEN recency <= 180 THEN 2 ELSE 1 END AS r,
         CASE WHEN frequency >= 10 THEN 4 WHEN frequency >= 5 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END AS f,
         CASE WHEN total_sales >= 1000 THEN 4 WHEN total_sales >= 500 THEN 3 WHEN total_sales >= 200 THEN 2 ELSE 1 END AS m
  FROM m)
SELECT *, 100 * r + 10 * f + m AS rfm_code,
       CASE WHEN 100 * r + 10 * f + m >= 444 THEN 'Champions' WHEN 100 * r + 10 * f + m >= 434 THEN 'Loyal'
            WHEN 100 * r + 10 * f + m >= 424 THEN 'Potential Loyalist' WHEN 100 * r + 10 * f + m >= 414 THEN 'New Customer'
            WHEN 100 * r + 10 * f + m >= 404 THEN 'Promising' WHEN 100 * r + 10 * f + m >= 394 THEN 'At Risk'
            ELSE 'Hibernating' END AS label
FROM s
"""

# Reference SQL of the quintile RFM scores and segments.
RFM_SEGMENTS_SQL = """
WITH m AS ({metrics}),
e AS (SELECT company_id,
             quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS er,
             quantile_cont(greatest(frequency, 1), [0.2, 0.4, 0.6, 0.8]) AS ef,
             quantile_cont(greatest(total_sales, 0), [0.2, 0.4, 0.6, 0.8]) AS em
      FROM m GROUP BY 1),
s AS (
  SELECT company_id, customer_key,
         6 - (1 + len(list_filter(er, lambda x: x < recency))) AS r_score,
         1 + len(list_filter(ef, lambda x: x < greatest(frequency, 1))) AS f_score,
         1 + len(list_filter(em, lambda x: x < greatest(total_sales, 0))) AS m_score
  FROM m JOIN e USING (company_id))
SELECT *, r_score + f_score + m_score AS rfm_total,
  CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
       WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
       WHEN r_score + f_score + m_score >= 9 AND r_score >= 4 THEN 'Potential Loyalists'
       WHEN r_score + f_score + m_score >= 9 THEN 'Recent Customers'
       WHEN r_score + f_score + m_score BETWEEN 6 AND 8 THEN 'Promising'
       WHEN r_score + f_score + m_score BETWEEN 5 AND 7 AND r_score <= 3 THEN 'Needs Attention'
       WHEN r_score + f_score + m_score BETWEEN 4 AND 5 AND r_score <= 2 THEN 'At Risk'
       WHEN r_score + f_score + m_score BETWEEN 4 AND 5 THEN 'Can''t Lose'
       WHEN r_score + f_score + m_score <= 3 AND r_score <= 2 THEN 'Lost'
       ELSE 'Hibernating' END AS segment
FROM s
"""

# Reference SQL of the rule churn labels.
CHURN_LABELS_SQL = """
WITH m AS ({metrics}), g AS (
  SELECT company_id, customer_key, recency, least(greatest(avg_days_between, 1.0), 365.0) AS expected_gap FROM m)
SELECT company_id, customer_key, expected_gap,
       CAST(recency > 3 * expected_gap AS INTEGER) AS churn_label, CAST(recency > 90 AS INTEGER) AS churn_90d,
       CAST(1.5 * expected_gap > recency + 30 AS INTEGER) AS churn_30,
       CAST(1.5 * expected_gap > recency + 60 AS INTEGER) AS churn_60,
       CAST(1.5 * expected_gap > recency + 90 AS INTEGER) AS churn_90
FROM g
"""

# Reference SQL of each customer's top category.
TOP_CATEGORY_PER_CUSTOMER_SQL = """
WITH clean AS ({clean}), c AS (SELECT company_id, customer_key, category, count(*) AS n FROM clean GROUP BY ALL)
SELECT company_id, customer_key, arg_min(category, (-n, category)) AS top_category, max(n) AS top_lines,
       max(n) / sum(n) AS share
FROM c GROUP BY 1, 2
"""

# Reference SQL of spend per customer and category.
CUSTOMER_CATEGORY_SPEND_SQL = """
WITH clean AS ({clean}), c AS (
  SELECT company_id, customer_key, category, count(*) AS lines, sum(sales) AS amount FROM clean GROUP BY ALL)
SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY company_id, customer_key) <> 0
               THEN amount / sum(amount) OVER (PARTITION BY company_id, customer_key) END AS share
FROM c
"""

# Reference SQL of purchase seasonality.
PURCHASE_SEASONALITY_SQL = """
WITH clean AS ({clean}),
months AS (SELECT company_id, count(DISTINCT month(order_day)) AS mm FROM clean GROUP BY 1),
c AS (SELECT company_id, customer_key, month(order_day) AS moy, count(*) AS n FROM clean GROUP BY ALL),
s AS (SELECT company_id, customer_key, sum(n) AS s, sum(n * n) AS ss FROM c GROUP BY 1, 2)
SELECT company_id, customer_key, CAST(mm AS INTEGER) AS months_considered,
       CASE WHEN s / mm > 0 THEN sqrt(greatest(ss / mm - (s / mm) * (s / mm), 0)) / (s / mm) ELSE 0 END AS seasonality
FROM s JOIN months USING (company_id)
"""


def reference_sql(template: str) -> str:
    """Fill the shared sub-queries of a reference SQL template."""
    from clientele.operators.cleaning import CLEAN_ORDER_LINES_SQL

    rollup = CUSTOMER_ROLLUP_SQL.format(clean=CLEAN_ORDER_LINES_SQL)
    metrics = ("WITH base AS (" + CUSTOMER_METRICS_SQL.format(clean=CLEAN_ORDER_LINES_SQL, rollup=rollup) +
               ") SELECT r.*, b.* EXCLUDE (company_id, customer_key) FROM (" + rollup +
               ") r JOIN base b USING (company_id, customer_key)")
    if template == "{metrics}":
        return metrics
    return template.format(clean=CLEAN_ORDER_LINES_SQL, rollup=rollup, metrics=metrics)
