"""The customer-360 table and the lookup, ranking and summary views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.keys import customer_key
from clientele.functions.stats import most_frequent
from clientele.operators.customers import CUSTOMER

C360_COLUMNS = [
    "company_id", "customer_key", "customer_name", "total_orders", "total_sales", "first_order_day",
    "last_order_day", "recency", "tenure_years", "avg_order_value", "clv", "value_tier", "churn_score",
    "risk_category", "retention",
]


def customer_360(metrics: DataFrame, bootstrap: DataFrame, clv: DataFrame, scores: DataFrame) -> DataFrame:
    """One wide row per customer: roll-up, behaviour, CLV (adjusted, else bootstrap) and churn.

    All sides share the key ``(company_id, customer_key)``, so the joins run on
    one hash partitioning of that key.  Names are left out if ``metrics`` has none.
    """
    return (
        metrics.join(bootstrap.select(*CUSTOMER, F.col("clv").alias("_boot")), CUSTOMER, "left")
        .join(clv.select(*CUSTOMER, "clv_adjusted", "value_tier"), CUSTOMER, "left")
        .join(scores.select(*CUSTOMER, "churn_score", "risk_category", "retention"), CUSTOMER, "left")
        .withColumn("clv", F.coalesce("clv_adjusted", "_boot"))
        .select(*(c for c in C360_COLUMNS if c != "customer_name" or c in metrics.columns))
    )


def find_customer(c360: DataFrame, company_id: int, identifier: str) -> DataFrame:
    """Find a company's customer by id (1), exact name (2) or name fragment (3) with the value percentile.

    The percentile counts the company's customers with strictly lower CLV; it
    is computed for the single match only, with one filtered aggregate.
    """
    ident = identifier.strip().lower()
    key = customer_key(F.lit(identifier))
    company = c360.where(F.col("company_id") == company_id)
    name = F.lower(F.trim("customer_name"))
    match = (F.when(F.col("customer_key") == key, 1).when(name == F.lit(ident), 2)
             .when(F.lower("customer_name").contains(F.lit(ident)), 3))
    best = (company.withColumn("match", match).where(F.col("match").isNotNull())
            .orderBy("match", "customer_key").limit(1)
            .select("company_id", "customer_key", "customer_name", "match", "clv"))
    # ``best`` has at most one row, so broadcasting it is bounded.
    share = company.join(F.broadcast(best.select("company_id", F.col("clv").alias("_mclv"))), "company_id").groupBy(
        "company_id").agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("clv") < F.col("_mclv"), 1)).alias("_lower"))
    return best.join(share, "company_id").select(
        "company_id", "customer_key", "customer_name", F.col("match").cast("int").alias("match"), "clv",
        (100.0 * F.col("_lower") / F.col("_n")).alias("percentile"))


TOP_MEASURES = ("clv", "total_sales", "total_orders")


def top_customers(c360: DataFrame, n: int = 10, measure: str = "clv") -> DataFrame:
    """The ``n`` customers with the largest ``measure`` per company (ties: smaller key first)."""
    if measure not in TOP_MEASURES:
        raise ValueError(f"measure must be one of {TOP_MEASURES}")
    w = Window.partitionBy("company_id").orderBy(F.desc_nulls_last(measure), "customer_key")
    return c360.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n).select(
        "company_id", "position", "customer_key", "customer_name", F.col(measure).cast("double").alias("value"))


def segment_summary(c360: DataFrame) -> DataFrame:
    """Customers, CLV and churn per value tier and per churn band, one grouping set each."""
    band = F.when(F.col("churn_score") <= 0.3, "Low").when(F.col("churn_score") <= 0.6, "Medium").otherwise("High")
    both = c360.select("company_id", "clv", "churn_score", F.explode(F.array(
        F.struct(F.lit("value_tier").alias("criteria"), F.col("value_tier").alias("segment")),
        F.struct(F.lit("churn_band").alias("criteria"), band.alias("segment")),
    )).alias("_g")).select("company_id", "_g.criteria", "_g.segment", "clv", "churn_score")
    return both.groupBy("company_id", "criteria", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("clv").alias("mean_clv"), F.sum("clv").alias("total_clv"),
        F.avg("churn_score").alias("mean_churn"))


def customer_strategy(c360: DataFrame) -> DataFrame:
    """Retention strategy from churn risk and value, with display scores."""
    p, v = F.col("churn_score"), F.col("clv")
    strategy = (F.when((p > 0.7) & (v > 5000), "vip_retention").when(p > 0.5, "engagement")
                .when(v < 1000, "value_growth").otherwise("loyalty"))
    return c360.select(
        *CUSTOMER, strategy.alias("strategy"), (1 - p).alias("retention_score"), (100 * p).alias("risk_points"),
        (50 * (1 - p)).alias("loyalty_points"), (10 * (1 - p)).alias("engagement_points"))


def executive_summary(c360: DataFrame, companies: DataFrame) -> DataFrame:
    """Company headline: customers, CLV, churn, customers and value at risk, premium share."""
    at_risk = F.col("churn_score") > 0.5
    premium = F.col("value_tier") == "Premium"
    g = c360.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("clv").alias("mean_clv"), F.sum("clv").alias("total_clv"),
        F.avg("churn_score").alias("mean_churn"), F.count(F.when(at_risk, 1)).alias("at_risk"),
        F.coalesce(F.sum(F.when(at_risk, F.col("clv"))), F.lit(0.0)).alias("at_risk_value"),
        F.count(F.when(premium & at_risk, 1)).alias("high_value_at_risk"),
        (100.0 * F.count(F.when(premium, 1)) / F.count(F.lit(1))).alias("premium_pct"))
    return g.join(companies.select("company_id", "company_name", "business_type"), "company_id", "left").select(
        "company_id", "company_name", "business_type", "customers", "mean_clv", "total_clv", "mean_churn",
        "at_risk", "at_risk_value", "high_value_at_risk", "premium_pct")


def best_channel_region(clean: DataFrame, c360: DataFrame) -> DataFrame:
    """Mean CLV per acquisition channel and per region (each customer's most frequent), best marked."""
    parts = []
    for dim, col in (("channel", "marketing_channel"), ("region", "region")):
        main = most_frequent(clean, CUSTOMER, col, alias="value")
        parts.append(main.join(c360.select(*CUSTOMER, "clv"), CUSTOMER).groupBy("company_id", "value").agg(
            F.count(F.lit(1)).alias("customers"), F.avg("clv").alias("mean_clv")).withColumn("dimension", F.lit(dim)))
    per = parts[0].unionByName(parts[1])
    w = Window.partitionBy("company_id", "dimension").orderBy(F.desc_nulls_last("mean_clv"), "value")
    return per.select("company_id", "dimension", "value", "customers", "mean_clv",
                      (F.row_number().over(w) == 1).alias("is_best"))


def tenure_band_clv(c360: DataFrame) -> DataFrame:
    """Mean CLV per tenure band (0-1], (1-2], (2-3], above 3 years."""
    t = F.col("tenure_years")
    band = F.when(t <= 1, "0-1").when(t <= 2, "1-2").when(t <= 3, "2-3").otherwise("3+")
    return c360.groupBy("company_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("clv").alias("mean_clv"))


def signup_cohort_clv(clean: DataFrame, c360: DataFrame) -> DataFrame:
    """Customers and CLV per signup month (earliest signup day on the lines, else first order day)."""
    signup = clean.groupBy(*CUSTOMER).agg(F.min("signup_day").alias("_signup"))
    j = c360.join(signup, CUSTOMER, "left").withColumn(
        "cohort", F.date_format(F.coalesce("_signup", "first_order_day"), "yyyy-MM"))
    return j.groupBy("company_id", "cohort").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("clv").alias("mean_clv"), F.sum("clv").alias("total_clv"))


EXPORT_COLUMNS = ["company_id", "customer_key", "customer_name", "clv", "value_tier", "churn_score", "risk_category"]


def export_rows(c360: DataFrame) -> DataFrame:
    """The customer-360 columns written by the CSV export."""
    return c360.select(*EXPORT_COLUMNS)
