"""Further summaries, filters and views over the customer tables and logs.

Each is a plain aggregation, filter or key join; the per-company pieces are
small tables joined back by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.stats import exact_quantiles, group_positions, most_frequent, per_company, safe_corr
from clientele.operators.customers import CUSTOMER


def clv_summary(c360: DataFrame) -> DataFrame:
    """Per company: customers, mean, median and total CLV, and customers and CLV per value tier (as maps)."""
    med = exact_quantiles(c360, ["company_id"], {"_m": "clv"}, [0.5]).select("company_id", F.col("_m")[0].alias("median_clv"))
    tiers = c360.groupBy("company_id", "value_tier").agg(F.count(F.lit(1)).alias("_n"), F.sum("clv").alias("_v"))
    maps = tiers.where(F.col("value_tier").isNotNull()).groupBy("company_id").agg(
        F.map_from_entries(F.collect_list(F.struct("value_tier", "_n"))).alias("tier_customers"),
        F.map_from_entries(F.collect_list(F.struct("value_tier", "_v"))).alias("tier_clv"))
    base = c360.groupBy("company_id").agg(F.count(F.lit(1)).alias("customers"), F.avg("clv").alias("mean_clv"),
                                          F.sum("clv").alias("total_clv"))
    return base.join(per_company(med), "company_id", "left").join(per_company(maps), "company_id", "left")


def tier_counts(c360: DataFrame, column: str = "value_tier") -> DataFrame:
    """Customers and share of customers per tier (or risk category) and company."""
    per = c360.groupBy("company_id", F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("company_id")
    return per.withColumn("share_pct", 100.0 * F.col("customers") / F.sum("customers").over(w)).withColumn(
        "dimension", F.lit(column))


def year_month_sales(clean: DataFrame) -> DataFrame:
    """Sales and lines per company and 'yyyy-MM', months with lines only."""
    return clean.groupBy("company_id", F.date_format("order_day", "yyyy-MM").alias("year_month")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"))


def transaction_distribution(metrics: DataFrame) -> DataFrame:
    """Distribution of customers' average order value per company: moments, median and zero share."""
    v = F.col("avg_order_value")
    med = exact_quantiles(metrics, ["company_id"], {"_m": "avg_order_value"}, [0.5]).select(
        "company_id", F.col("_m")[0].alias("median"))
    g = metrics.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.skewness(v).alias("skewness"), F.kurtosis(v).alias("kurtosis"),
        F.avg((v == 0).cast("double")).alias("zero_rate"))
    return g.join(per_company(med), "company_id").select("company_id", "customers", "mean", "median", "std",
                                                         "skewness", "kurtosis", "zero_rate")


CORRELATION_COLUMNS = ["recency", "frequency", "tenure_days", "avg_order_value", "total_sales", "total_profit",
                       "unique_products", "avg_discount", "clv", "churn_score"]


def correlation_matrix(features: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every pair of customer measures per company (one aggregation pass)."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    g = features.groupBy("company_id").agg(*[safe_corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs])
    cells = F.array(*[x for a, b in pairs for x in (
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"{a}__{b}").alias("corr")),
        *([F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(f"{a}__{b}").alias("corr"))] if a != b else []))])
    return g.select("company_id", F.explode(cells).alias("_c")).select("company_id", "_c.*")


def outreach_by_value(c360: DataFrame, threshold: float = 0.7) -> DataFrame:
    """High-risk customers (churn score above ``threshold``) counted per outreach bucket by value."""
    v = F.col("clv")
    bucket = F.when(v > 5000, "vip").when(v > 1000, "engagement").otherwise("value")
    return c360.where(F.col("churn_score") > threshold).groupBy("company_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("clv").alias("clv_total"))


def retention_by_segment(c360: DataFrame) -> DataFrame:
    """Mean retention (1 - churn score) per value tier."""
    return c360.groupBy("company_id", "value_tier").agg(F.avg("retention").alias("mean_retention"),
                                                        F.count(F.lit(1)).alias("customers"))


def high_value_at_risk(c360: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Premium customers whose churn score is above ``threshold``."""
    return c360.where((F.col("value_tier") == "Premium") & (F.col("churn_score") > threshold))


def at_risk_by_value(c360: DataFrame, threshold: float = 0.5, top: int = 10) -> DataFrame:
    """Customers above ``threshold`` churn score, ranked by value within their company (ties: key).

    Every row carries the company's count and total value at risk;
    ``premium_position`` ranks the ``top`` first ones of the Premium tier.
    """
    order = [F.desc_nulls_last("clv"), F.col("customer_key")]
    ranked = group_positions(c360.where(F.col("churn_score") > threshold), ["company_id"], order)
    totals = ranked.groupBy("company_id").agg(F.count("*").alias("at_risk_count"), F.sum("clv").alias("at_risk_value"))
    first = Window.partitionBy("company_id").orderBy("position")
    premium = ranked.where(F.col("value_tier") == "Premium").select(*CUSTOMER, F.row_number().over(first).alias("premium_position"))
    leading = premium.where(F.col("premium_position") <= top)  # a few rows a company
    return ranked.join(per_company(totals), "company_id").join(leading, CUSTOMER, "left").select(
        "company_id", F.col("position").cast("int").alias("position"), "customer_key", "customer_name", "churn_score", "clv",
        "value_tier", "premium_position", "at_risk_count", "at_risk_value")


def new_vs_repeat(metrics: DataFrame) -> DataFrame:
    """Customers and sales of one-order (new) and repeat customers per company."""
    kind = F.when(F.col("frequency") <= 1, "new").otherwise("repeat")
    return metrics.groupBy("company_id", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_sales").alias("sales"))


def transactions_with_customer_features(clean: DataFrame, c360: DataFrame) -> DataFrame:
    """Every clean line with its customer's key metrics (a key join; AQE splits a hot customer's partition)."""
    return clean.select("company_id", "customer_key", "order_id", "product_key", "order_day", "sales").join(
        c360.select(*CUSTOMER, "total_orders", "total_sales", "recency", "clv", "value_tier", "churn_score"),
        CUSTOMER, "left")


def customer_demographics(clean: DataFrame) -> DataFrame:
    """Attributes of each customer's earliest line (by day, order, product): segment, region, channel, postal code."""
    return clean.groupBy(*CUSTOMER).agg(F.min_by(F.struct("segment", "region", "marketing_channel", "postal_digits"),
                                                 F.struct("order_day", "order_id", "product_key")).alias("_d")) \
        .select(*CUSTOMER, "_d.*")


def distinct_options(clean: DataFrame) -> DataFrame:
    """Distinct filter values per company: channels, regions and segments present on the clean lines."""
    long = clean.select("company_id", F.explode(F.array(
        F.struct(F.lit("channel").alias("dimension"), F.col("marketing_channel").alias("value")),
        F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
        F.struct(F.lit("segment").alias("dimension"), F.col("segment").alias("value")))).alias("_o"))
    return long.select("company_id", "_o.*").where(F.col("value").isNotNull()).distinct()


def forecast_every_nth(forecast: DataFrame, points: int = 30) -> DataFrame:
    """Every ``n // points``-th forecast day per company (at least every day), for compact reports."""
    w = Window.partitionBy("company_id").orderBy("day")
    n = F.count(F.lit(1)).over(Window.partitionBy("company_id"))
    step = F.greatest(F.floor(n / points), F.lit(1))
    return forecast.withColumn("_rn", F.row_number().over(w)).withColumn("_step", step).where(
        (F.col("_rn") - 1) % F.col("_step") == 0).drop("_rn", "_step")


def json_details_roundtrip(events: DataFrame) -> DataFrame:
    """Event properties parsed into a map and written back as JSON text; ``same`` when the round trip keeps the text."""
    parsed = F.from_json("props", "map<string,string>")
    return events.select("event_id", "props", parsed.alias("props_map")).withColumn(
        "props_json", F.to_json("props_map")).withColumn(
        "same", F.coalesce(F.array_sort(F.map_entries("props_map"))
                           == F.array_sort(F.map_entries(F.from_json("props_json", "map<string,string>"))), F.lit(False)))


def segment_view(clv: DataFrame, scores: DataFrame) -> DataFrame:
    """Value tier table with each customer's churn score (customers without a score kept)."""
    return clv.select(*CUSTOMER, "value_tier", "clv_adjusted").join(
        scores.select(*CUSTOMER, "churn_score", "risk_category"), CUSTOMER, "left")


def main_channel(clean: DataFrame) -> DataFrame:
    """Each customer's most frequent marketing channel (ties: smallest)."""
    return most_frequent(clean, CUSTOMER, "marketing_channel", alias="channel")



def filter_customers(c360: DataFrame, clean: DataFrame, channels: Sequence[str] | None = None,
                     regions: Sequence[str] | None = None, segments: Sequence[str] | None = None) -> DataFrame:
    """Customers whose usual channel, region and segment are in the lists given, with their value and churn risk.

    The usual value is the one on most of a customer's clean lines.  Without a
    list any value passes, null too; an empty list passes nobody.
    """
    keys = ["company_id", "customer_key"]
    out = c360.select(*keys, "clv", "value_tier", "churn_score")
    for name, column, wanted in (("channel", "marketing_channel", channels), ("region", "region", regions),
                                 ("segment", "segment", segments)):
        usual = most_frequent(clean, keys, column, alias=name)
        if wanted is None:
            out = out.join(usual, keys, "left")
        else:
            out = out.join(usual.where(F.col(name).isin(sorted({w.strip().lower() for w in wanted}))), keys)
    return out.select(*keys, "channel", "region", "segment", "clv", "value_tier", "churn_score")
