"""Formula churn score, risk ladders and the churn summaries built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.stats import exact_quantiles, per_company, safe_corr
from clientele.operators.customers import CUSTOMER

RISK_NAMES = ["Low", "Medium", "High", "Extremely High"]
def risk_rank(label: F.Column) -> F.Column:
    """Position 1.. of ``label`` in RISK_NAMES (null for other labels)."""
    return (F.array_position(F.array(*[F.lit(n) for n in RISK_NAMES]), label)).cast("int")


def risk_category(p: F.Column) -> F.Column:
    """>= 0.7 Extremely High, >= 0.5 High, >= 0.3 Medium, else Low."""
    return F.when(p >= 0.7, "Extremely High").when(p >= 0.5, "High").when(p >= 0.3, "Medium").otherwise("Low")


def scaled_churn_score(metrics: DataFrame) -> DataFrame:
    """``score = clip(0.3 + 0.5 * scaled(recency) - 0.3 * scaled(frequency), 0.01, 0.99)`` per customer,
    with min-max scaling per company (0 when the range is empty)."""
    rng = metrics.groupBy("company_id").agg(
        F.min("recency").alias("_rmin"), F.max("recency").alias("_rmax"),
        F.min("frequency").alias("_fmin"), F.max("frequency").alias("_fmax"))

    def scaled(c: str, lo: str, hi: str) -> F.Column:
        return F.when(F.col(hi) > F.col(lo), (F.col(c) - F.col(lo)) / (F.col(hi) - F.col(lo))).otherwise(0.0)

    raw = 0.3 + 0.5 * scaled("recency", "_rmin", "_rmax") - 0.3 * scaled("frequency", "_fmin", "_fmax")
    return metrics.select(*CUSTOMER, "recency", "frequency").join(per_company(rng), "company_id").select(
        *CUSTOMER, F.least(F.greatest(raw, F.lit(0.01)), F.lit(0.99)).alias("churn_score"))


def churn_score(metrics: DataFrame, clv: DataFrame) -> DataFrame:
    """Churn score from company-scaled recency and frequency, risk category and CLV value segment."""
    q = exact_quantiles(clv, ["company_id"], {"_q": "clv_adjusted"}, [0.25, 0.5, 0.75])
    v = F.col("clv_adjusted")
    segment = (
        F.when(v.isNull() | F.col("_q").isNull(), "Medium Value").when(v <= F.col("_q")[0], "Low Value")
        .when(v <= F.col("_q")[1], "Medium Value").when(v <= F.col("_q")[2], "High Value").otherwise("Premium Value")
    )
    return (
        scaled_churn_score(metrics)
        .join(clv.select(*CUSTOMER, "clv_adjusted"), CUSTOMER, "left")
        .join(per_company(q.select("company_id", "_q")), "company_id", "left")
        .select(*CUSTOMER, "churn_score", segment.alias("clv_segment"))
        .select(
            *CUSTOMER, "churn_score", risk_category(F.col("churn_score")).alias("risk_category"),
            (F.col("churn_score") > 0.5).cast("int").alias("predicted_churn"), "clv_segment",
            (1 - F.col("churn_score")).alias("retention"),
        )
    )


def blended_risk(scores: DataFrame, clv: DataFrame) -> DataFrame:
    """0.6 x churn score + 0.4 x (1 - CLV / max CLV), cut strictly at 0.7, 0.5 and 0.3."""
    joined = scores.select(*CUSTOMER, "churn_score").join(clv.select(*CUSTOMER, "clv_adjusted"), CUSTOMER, "left")
    mx = clv.groupBy("company_id").agg(F.greatest(F.max("clv_adjusted"), F.lit(1.0)).alias("_max"))
    v = F.col("clv_adjusted")
    risk = F.when(v.isNull() | (v == 0), F.col("churn_score")).otherwise(
        0.6 * F.col("churn_score") + 0.4 * (1 - v / F.col("_max")))
    level = (F.when(F.col("risk") > 0.7, "Extremely High Risk").when(F.col("risk") > 0.5, "High Risk")
             .when(F.col("risk") > 0.3, "Medium Risk").otherwise("Low Risk"))
    return joined.join(per_company(mx), "company_id", "left").select(*CUSTOMER, risk.alias("risk")).withColumn("level", level)


def _with_clv(scores: DataFrame, clv: DataFrame) -> DataFrame:
    return scores.join(clv.select(*CUSTOMER, "clv_adjusted"), CUSTOMER, "left")


def risk_category_summary(scores: DataFrame, clv: DataFrame) -> DataFrame:
    """Customers, mean score, predicted churners and CLV per company and risk category."""
    j = _with_clv(scores, clv)
    per = j.groupBy("company_id", "risk_category").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_score").alias("mean_score"),
        F.sum("predicted_churn").cast("bigint").alias("predicted_churners"),
        F.avg("clv_adjusted").alias("mean_clv"), F.sum("clv_adjusted").alias("total_clv"))
    tot = j.groupBy("company_id").agg(F.count(F.lit(1)).alias("_n"))
    return per.join(tot, "company_id").select(
        "company_id", "risk_category", risk_rank(F.col("risk_category")).cast("int").alias("category_rank"),
        "customers", "mean_score", "predicted_churners", "mean_clv", "total_clv",
        (100.0 * F.col("customers") / F.col("_n")).alias("share_pct"))


def segment_risk_matrix(scores: DataFrame) -> DataFrame:
    """Counts of CLV value segment by risk category with row percentages."""
    cols = {"low": "Low", "medium": "Medium", "high": "High", "extremely_high": "Extremely High"}
    g = scores.groupBy("company_id", "clv_segment").agg(
        *[F.count(F.when(F.col("risk_category") == v, 1)).alias(k) for k, v in cols.items()],
        F.count(F.lit(1)).alias("row_total"))
    return g.select("company_id", "clv_segment", *cols, "row_total",
                    *[(100.0 * F.col(k) / F.col("row_total")).alias(f"{k}_pct") for k in cols])


def cohort_churn(scores: DataFrame) -> DataFrame:
    """Predicted churn rate and mean score per CLV value segment."""
    return scores.groupBy("company_id", "clv_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("predicted_churn").alias("churn_rate"),
        F.avg("churn_score").alias("mean_score"))


CORRELATION_FEATURES = [
    "recency", "frequency", "tenure_days", "avg_order_value", "total_sales", "total_profit",
    "unique_products", "avg_discount", "clv_adjusted",
]


def churn_correlations(metrics: DataFrame, clv: DataFrame, scores: DataFrame) -> DataFrame:
    """Pearson correlation of each metric with the churn score, and the top three each way."""
    j = metrics.join(clv.select(*CUSTOMER, "clv_adjusted"), CUSTOMER, "left").join(
        scores.select(*CUSTOMER, "churn_score"), CUSTOMER)
    long = j.select("company_id", "churn_score", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in CORRELATION_FEATURES
    ])).alias("_f")).select("company_id", "churn_score", "_f.feature", "_f.x")
    both = F.col("x").isNotNull()
    g = long.groupBy("company_id", "feature").agg(
        safe_corr(F.when(both, F.col("x")), F.when(both, F.col("churn_score"))).alias("_corr"),
        F.var_pop(F.when(both, F.col("x"))).alias("_vx"), F.var_pop(F.when(both, F.col("churn_score"))).alias("_vy"))
    corr = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_corr"))
    g = g.select("company_id", "feature", corr.alias("corr"))
    pos = Window.partitionBy("company_id").orderBy(F.desc(F.when(F.col("corr") > 0, F.col("corr"))), "feature")
    neg = Window.partitionBy("company_id").orderBy(F.asc_nulls_last(F.when(F.col("corr") < 0, F.col("corr"))), "feature")
    return g.select(
        "company_id", "feature", "corr",
        F.when((F.col("corr") > 0) & (F.row_number().over(pos) <= 3), F.row_number().over(pos)).alias("pos_rank"),
        F.when((F.col("corr") < 0) & (F.row_number().over(neg) <= 3), F.row_number().over(neg)).alias("neg_rank"),
    )


def churn_insights(scores: DataFrame, clv: DataFrame) -> DataFrame:
    """Headline churn figures per company: high-risk share, risk mix and revenue at risk."""
    j = _with_clv(scores, clv)
    hi = F.col("churn_score") > 0.7
    g = j.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(hi, 1)).alias("high_risk"),
        *[F.count(F.when(F.col("risk_category") == v, 1)).alias(k) for k, v in
          {"low": "Low", "medium": "Medium", "high": "High", "extremely_high": "Extremely High"}.items()],
        F.sum("clv_adjusted").alias("total_clv"),
        F.coalesce(F.sum(F.when(hi, F.col("clv_adjusted"))), F.lit(0.0)).alias("revenue_at_risk"))
    return g.select(
        "company_id", "customers", "high_risk", (100.0 * F.col("high_risk") / F.col("customers")).alias("high_risk_pct"),
        "low", "medium", "high", "extremely_high", "total_clv", "revenue_at_risk",
        F.when(F.col("total_clv") != 0, F.col("revenue_at_risk") / F.col("total_clv")).alias("at_risk_ratio"))


def tenure_year_churn(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean churn score by tenure rounded to whole years (half to even) and its direction."""
    j = metrics.select(*CUSTOMER, F.bround("tenure_years", 0).cast("int").alias("years")).join(
        scores.select(*CUSTOMER, "churn_score"), CUSTOMER)
    per = j.groupBy("company_id", "years").agg(F.count(F.lit(1)).alias("customers"), F.avg("churn_score").alias("mean_score"))
    ends = per.groupBy("company_id").agg(
        F.min_by("mean_score", "years").alias("_first"), F.max_by("mean_score", "years").alias("_last"),
        F.count(F.lit(1)).alias("_k"))
    direction = (F.when(F.col("_k") <= 1, "flat").when(F.col("_last") < F.col("_first"), "decreasing")
                 .when(F.col("_last") > F.col("_first"), "increasing").otherwise("flat"))
    return per.join(ends, "company_id").select("company_id", "years", "customers", "mean_score", direction.alias("direction"))


def outreach_list(scores: DataFrame, clv: DataFrame, rollup: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` customers most likely to churn per company with value and strategy bucket.

    The per-company top-k is a ``row_number`` filter, which Spark plans as a
    group limit applied before the shuffle, so each task forwards at most
    ``size`` rows per company.
    """
    j = _with_clv(scores, clv).join(rollup.select(*CUSTOMER, "customer_name"), CUSTOMER, "left")
    w = Window.partitionBy("company_id").orderBy(F.desc("churn_score"), F.desc_nulls_last("clv_adjusted"), "customer_key")
    v = F.col("clv_adjusted")
    bucket = F.when(v > 5000, "vip").when(v > 1000, "engagement").otherwise("value")
    return j.withColumn("position", F.row_number().over(w)).where(F.col("position") <= size).select(
        "company_id", "position", "customer_key", "customer_name", "churn_score", "clv_adjusted", bucket.alias("bucket"))


# Reference SQL (DuckDB) of the formula churn score ({metrics}, {clv}: metrics and predicted CLV queries).
CHURN_SCORE_SQL = """
WITH m AS ({metrics}), c AS ({clv}),
r AS (SELECT company_id, min(recency) AS rmin, max(recency) AS rmax, min(frequency) AS fmin, max(frequency) AS fmax
      FROM m GROUP BY 1),
q AS (SELECT company_id, quantile_cont(clv_adjusted, [0.25, 0.5, 0.75]) AS q FROM c GROUP BY 1),
s AS (
  SELECT m.company_id, m.customer_key, c.clv_adjusted, q.q,
         least(greatest(0.3 + 0.5 * CASE WHEN rmax > rmin THEN (recency - rmin) / (rmax - rmin) ELSE 0 END
                            - 0.3 * CASE WHEN fmax > fmin THEN (frequency - fmin) / (fmax - fmin) ELSE 0 END, 0.01), 0.99)
           AS churn_score
  FROM m JOIN r USING (company_id) LEFT JOIN c USING (company_id, customer_key) LEFT JOIN q ON q.company_id = m.company_id)
SELECT company_id, customer_key, churn_score,
       CASE WHEN churn_score >= 0.7 THEN 'Extremely High' WHEN churn_score >= 0.5 THEN 'High'
            WHEN churn_score >= 0.3 THEN 'Medium' ELSE 'Low' END AS risk_category,
       CAST(churn_score > 0.5 AS INTEGER) AS predicted_churn,
       CASE WHEN clv_adjusted IS NULL OR q IS NULL THEN 'Medium Value' WHEN clv_adjusted <= q[1] THEN 'Low Value'
            WHEN clv_adjusted <= q[2] THEN 'Medium Value' WHEN clv_adjusted <= q[3] THEN 'High Value'
            ELSE 'Premium Value' END AS clv_segment,
       1 - churn_score AS retention
FROM s
"""
