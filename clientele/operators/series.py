"""Daily and monthly sales series per company, seasonal index, forecasts and their checks.

Series work starts only after aggregation to day or month grain per company,
so every window below runs over at most a few thousand rows per company
whatever the number of order lines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.stats import safe_slope



def day_totals(clean: DataFrame) -> DataFrame:
    """Sales per company and order day (days with lines only)."""
    return clean.groupBy("company_id", F.col("order_day").alias("day")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"))


def daily_sales(clean: DataFrame) -> DataFrame:
    """Zero-filled daily sales from each company's first to last order day."""
    totals = day_totals(clean)
    bounds = totals.groupBy("company_id").agg(F.min("day").alias("series_start"), F.max("day").alias("series_end"))
    calendar = bounds.select("company_id", "series_start", "series_end",
                             F.explode(F.sequence("series_start", "series_end", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return calendar.join(totals, ["company_id", "day"], "left").select(
        "company_id", "day", F.coalesce("sales", F.lit(0.0)).alias("daily_sales"), "series_start", "series_end")


def daily_sales_features(clean: DataFrame) -> DataFrame:
    """Zero-filled daily series with calendar parts, lags and full-window rolling mean and std."""
    d = daily_sales(clean)
    by_day = Window.partitionBy("company_id").orderBy("day")
    cols = [
        "company_id", "day", "daily_sales", F.year("day").alias("year"), F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"), F.quarter("day").alias("quarter"),
        F.weekday("day").alias("day_of_week"), F.weekofyear("day").alias("week_of_year"),
    ]
    cols += [F.lag("daily_sales", n, 0.0).over(by_day).alias(f"lag_{n}") for n in (1, 7, 14, 28)]
    for w in (7, 14, 30):
        frame = by_day.rowsBetween(1 - w, 0)
        full = F.count(F.lit(1)).over(frame) == w
        cols.append(F.when(full, F.avg("daily_sales").over(frame)).otherwise(0.0).alias(f"mean_{w}"))
        cols.append(F.when(full, F.stddev_samp("daily_sales").over(frame)).otherwise(0.0).alias(f"std_{w}"))
    cols += ["series_start", "series_end", (F.datediff("series_end", "series_start") + 1).alias("series_days")]
    return d.select(*cols)


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Sales, lines and customers per calendar month, empty months included."""
    month = F.trunc("order_day", "MM")
    per = clean.groupBy("company_id", month.alias("month_start")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_key").alias("customers"))
    bounds = per.groupBy("company_id").agg(F.min("month_start").alias("_a"), F.max("month_start").alias("_b"))
    calendar = bounds.select("company_id", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return calendar.join(per, ["company_id", "month_start"], "left").select(
        "company_id", "month_start", F.date_format("month_start", "yyyy-MM").alias("month_label"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def series_input(clean: DataFrame) -> DataFrame:
    """The minimal projection the forecasts need: (company_id, order_day, sales)."""
    return clean.select("company_id", "order_day", "sales")


def _monthly_from_lines(lines: DataFrame) -> DataFrame:
    month = F.trunc("order_day", "MM")
    per = lines.groupBy("company_id", month.alias("month_start")).agg(F.sum("sales").alias("sales"))
    bounds = lines.groupBy("company_id").agg(
        F.trunc(F.min("order_day"), "MM").alias("_a"), F.trunc(F.max("order_day"), "MM").alias("_b"),
        F.max("order_day").alias("last_day"))
    calendar = bounds.select("company_id", "last_day",
                             F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return calendar.join(per, ["company_id", "month_start"], "left").withColumn(
        "sales", F.coalesce("sales", F.lit(0.0)))


def fit_months(lines: DataFrame) -> DataFrame:
    """Monthly totals used for fitting, with the incomplete last month dropped.

    The last month is dropped when the last order day is more than 3 days
    before that month's end and more than one month exists.  Adds ``pos``
    (0-based month position) and ``n_months``.
    """
    m = _monthly_from_lines(lines)
    per_company = Window.partitionBy("company_id")
    m = m.withColumn("_n", F.count(F.lit(1)).over(per_company))
    short = (F.datediff(F.last_day("last_day"), "last_day") > 3) & (F.col("_n") > 1)
    m = m.where(~(short & (F.col("month_start") == F.trunc("last_day", "MM"))))
    by_month = Window.partitionBy("company_id").orderBy("month_start")
    return m.withColumn("pos", F.row_number().over(by_month) - 1) \
        .withColumn("n_months", F.count(F.lit(1)).over(per_company)).drop("_n")


def seasonal_index_from_months(fit: DataFrame) -> DataFrame:
    """Seasonal index per company and calendar month (1-12) from ratio to a centred 12-month mean."""
    by_pos = Window.partitionBy("company_id").orderBy("pos").rowsBetween(-6, 5)
    centred = F.when(F.count("sales").over(by_pos) >= 6, F.avg("sales").over(by_pos))
    ratios = fit.where(F.col("n_months") >= 12).withColumn("_cm", centred).where(
        F.col("_cm").isNotNull() & (F.col("_cm") != 0)).select(
        "company_id", F.month("month_start").alias("month_of_year"), (F.col("sales") / F.col("_cm")).alias("_ratio"))
    per_moy = ratios.groupBy("company_id", "month_of_year").agg(F.avg("_ratio").alias("_idx"))
    grid = fit.select("company_id").distinct().select(
        "company_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
    filled = grid.join(per_moy, ["company_id", "month_of_year"], "left").withColumn(
        "_idx", F.coalesce("_idx", F.lit(1.0)))
    mean = Window.partitionBy("company_id")
    return filled.withColumn("_mean", F.avg("_idx").over(mean)).select(
        "company_id", "month_of_year",
        F.when(F.col("_mean") > 0, F.col("_idx") / F.col("_mean")).otherwise(F.col("_idx")).alias("seasonal_index"))


def seasonal_index(clean: DataFrame) -> DataFrame:
    return seasonal_index_from_months(fit_months(series_input(clean)))


def _trend(fit: DataFrame) -> DataFrame:
    """Per company: damped monthly trend rate, level at the last fitted month and cv of deseasonalised totals."""
    w = fit.where(F.col("pos") >= F.col("n_months") - 24).withColumn(
        "_x", (F.col("pos") - F.greatest(F.col("n_months") - 24, F.lit(0))).cast("double"))
    t = w.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("_k"), F.avg("sales").alias("_mean"),
        safe_slope("sales", "_x").alias("_slope"), F.avg("_x").alias("_xm"))
    fitted = (F.col("_k") >= 2) & (F.col("_mean") > 0)
    rate = F.when(fitted, F.col("_slope") / F.col("_mean")).otherwise(0.0)
    # The fitted line at the last position: mean + slope * (last x - mean x).
    level = F.when(fitted, F.col("_mean") + F.col("_slope") * (F.col("_k") - 1 - F.col("_xm"))).otherwise(F.col("_mean"))
    return t.select("company_id", F.least(F.greatest(rate, F.lit(-0.15)), F.lit(0.15)).alias("rate"),
                    F.greatest(level, F.lit(0.0)).alias("level"))


def _cv(fit: DataFrame, index: DataFrame) -> DataFrame:
    des = fit.withColumn("month_of_year", F.month("month_start")).join(index, ["company_id", "month_of_year"]) \
        .select("company_id", F.try_divide("sales", "seasonal_index").alias("_d"))
    g = des.groupBy("company_id").agg(F.stddev_samp("_d").alias("_sd"), F.avg("_d").alias("_m"))
    cv = F.when(F.col("_m") != 0, F.coalesce(F.col("_sd"), F.lit(float("nan"))) / F.col("_m")).otherwise(0.3)
    return g.select("company_id", F.least(F.greatest(cv, F.lit(0.05)), F.lit(1.0)).alias("cv"))


def sales_forecast(lines: DataFrame, horizon: int = 90, z: float = 1.96, tail_mode: str = "last") -> DataFrame:
    """Daily forecast for ``horizon`` days after each company's last order day.

    Monthly totals (incomplete last month dropped) give a damped linear trend
    over the last 24 months and a seasonal index; each projected month's total
    is spread evenly over its days.  Days with no projected month (those left
    in the last data month) take the last projected month's total
    (``tail_mode='last'``) or the first one (``'first'``).  Bounds are
    ``forecast * (1 -/+ z * cv)`` with cv of the deseasonalised monthly totals.
    """
    if tail_mode not in ("last", "first"):
        raise ValueError("tail_mode must be 'last' or 'first'")
    fit = fit_months(lines)
    index = seasonal_index_from_months(fit)
    trend = _trend(fit)
    cv = _cv(fit, index)
    last = lines.groupBy("company_id").agg(F.max("order_day").alias("last_day"))
    n_months = int(math.ceil(horizon / 30.44)) + 1
    months = last.select("company_id", "last_day", F.posexplode(F.sequence(
        F.add_months(F.trunc("last_day", "MM"), 1), F.add_months(F.trunc("last_day", "MM"), n_months),
        F.expr("INTERVAL 1 MONTH"))).alias("_i0", "month_start")).withColumn("_i", F.col("_i0") + 1)
    totals = months.withColumn("month_of_year", F.month("month_start")).join(trend, "company_id").join(
        index, ["company_id", "month_of_year"]
    ).select("company_id", "month_start", "_i",
             F.greatest(F.col("level") * F.pow(1 + F.col("rate"), F.col("_i")) * F.col("seasonal_index"),
                        F.lit(0.0)).alias("_total"))
    pick = F.max_by("_total", "_i") if tail_mode == "last" else F.min_by("_total", "_i")
    tail = totals.groupBy("company_id").agg(pick.alias("_tail"))
    days = last.select("company_id", F.explode(F.sequence(
        F.date_add("last_day", 1), F.date_add("last_day", horizon), F.expr("INTERVAL 1 DAY"))).alias("day"))
    daily = (
        days.withColumn("month_start", F.trunc("day", "MM"))
        .join(totals.select("company_id", "month_start", "_total"), ["company_id", "month_start"], "left")
        .select("company_id", "day", "_total").join(tail, "company_id").join(cv, "company_id")
        .withColumn("forecast", F.coalesce("_total", "_tail") / F.dayofmonth(F.last_day("day")))
    )
    return daily.select(
        "company_id", "day", "forecast", (F.col("forecast") * (1 - z * F.col("cv"))).alias("lower_bound"),
        (F.col("forecast") * (1 + z * F.col("cv"))).alias("upper_bound"))


def forecast_model_info(lines: DataFrame) -> DataFrame:
    """Per company, the trend rate and the band's cv (stored with a persisted forecast)."""
    fit = fit_months(lines)
    return _trend(fit).join(_cv(fit, seasonal_index_from_months(fit)), "company_id")


def forecast_churn_adjusted(forecast: DataFrame, scores: DataFrame) -> DataFrame:
    """Forecast and bounds scaled by 1 - 0.5 x the company's mean churn score."""
    f = scores.groupBy("company_id").agg((1 - 0.5 * F.avg("churn_score")).alias("factor"))
    return forecast.join(f, "company_id").select(
        "company_id", "day", *[(F.col(c) * F.col("factor")).alias(c) for c in ("forecast", "lower_bound", "upper_bound")],
        "factor")


def forecast_backtest(lines: DataFrame, holdout_days: int = 30) -> DataFrame:
    """Forecast the last ``holdout_days`` from the lines before them and compare totals."""
    last = lines.groupBy("company_id").agg(F.max("order_day").alias("_last"))
    tagged = lines.join(F.broadcast(last), "company_id").withColumn("cutoff", F.date_sub("_last", holdout_days))
    train = tagged.where(F.col("order_day") <= F.col("cutoff")).select("company_id", "order_day", "sales")
    hold = tagged.where(F.col("order_day") > F.col("cutoff")).groupBy("company_id", "cutoff").agg(
        F.sum("sales").alias("actual"))
    first_train = train.groupBy("company_id").agg(F.min("order_day").alias("_first"))
    eligible = hold.join(first_train, "company_id").where(
        (F.datediff("cutoff", "_first") >= 30) & (F.col("actual") > 0))
    predicted = sales_forecast(train.join(eligible.select("company_id"), "company_id", "left_semi"), horizon=holdout_days) \
        .groupBy("company_id").agg(F.sum("forecast").alias("predicted"))
    err = 100.0 * F.abs(F.col("predicted") - F.col("actual")) / F.col("actual")
    return eligible.join(predicted, "company_id").select(
        "company_id", "cutoff", "actual", "predicted", err.alias("error_pct"),
        F.least(F.greatest(100.0 - err, F.lit(0.0)), F.lit(100.0)).alias("accuracy"))


def linear_daily_forecast(daily: DataFrame, horizon: int = 90, window_days: int = 30, z: float = 1.96) -> DataFrame:
    """Recent mean plus linear trend over the last ``window_days`` of the daily series, floored at 0."""
    recent = Window.partitionBy("company_id").orderBy(F.desc("day"))
    r = daily.withColumn("_rn", F.row_number().over(recent)).where(F.col("_rn") <= window_days)
    r = r.withColumn("_x", (F.count(F.lit(1)).over(Window.partitionBy("company_id")) - F.col("_rn")).cast("double"))
    g = r.groupBy("company_id").agg(
        F.avg("daily_sales").alias("_m"), F.coalesce(F.stddev_samp("daily_sales"), F.lit(0.0)).alias("_sd"),
        F.coalesce(safe_slope("daily_sales", "_x"), F.lit(0.0)).alias("_slope"), F.max("day").alias("_end"))
    steps = g.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    fc = F.greatest(F.col("_m") + F.col("_slope") * F.col("_k"), F.lit(0.0))
    return steps.select(
        "company_id", F.date_add("_end", F.col("_k")).alias("day"), fc.alias("forecast"),
        F.greatest(fc - z * F.col("_sd"), F.lit(0.0)).alias("lower_bound"), (fc + z * F.col("_sd")).alias("upper_bound"))


DEFAULT_SCENARIOS = [(p, m, d) for p in (-0.1, 0.0, 0.1) for m in (0.0, 0.2) for d in (0.0, 0.1)]


def scenario_grid(forecast: DataFrame, scenarios: Sequence[tuple[float, float, float]] = DEFAULT_SCENARIOS) -> DataFrame:
    """Forecast totals under every (price, marketing, discount) scenario.

    The scenario list is a parameter of a few rows, attached to each company's
    single total row as an array and exploded, so the work is companies x scenarios.
    """
    base = forecast.groupBy("company_id").agg(F.sum("forecast").alias("base_total"))
    grid = F.array(*[F.struct(F.lit(float(p)).alias("price_change"), F.lit(float(m)).alias("marketing_change"),
                              F.lit(float(d)).alias("discount")) for p, m, d in scenarios])
    s = base.select("company_id", "base_total", F.explode(grid).alias("_s")).select(
        "company_id", "_s.*", "base_total")
    total = F.col("base_total") * (1 + F.col("price_change")) * (1 + F.col("marketing_change")) * (1 - F.col("discount"))
    return s.withColumn("scenario_total", total).withColumn(
        "change_pct", F.when(F.col("base_total") != 0, 100.0 * (F.col("scenario_total") / F.col("base_total") - 1)))


def forecast_anomalies(forecast: DataFrame) -> DataFrame:
    """Days more than two sample deviations away from the trailing five-day mean."""
    w = Window.partitionBy("company_id").orderBy("day").rowsBetween(-4, 0)
    out = forecast.select("company_id", "day", "forecast", F.avg("forecast").over(w).alias("mean5"),
                          F.stddev_samp("forecast").over(w).alias("std5"))
    return out.withColumn("anomaly", F.coalesce(
        F.abs(F.col("forecast") - F.col("mean5")) > 2 * F.col("std5"), F.lit(False)))


def forecast_trend(forecast: DataFrame) -> DataFrame:
    """Total, daily mean, first-vs-last growth, volatility and extreme days of each company's forecast."""
    order = Window.partitionBy("company_id").orderBy("day")
    n = F.count(F.lit(1)).over(Window.partitionBy("company_id"))
    f = forecast.withColumn("_rn", F.row_number().over(order)).withColumn("_n", n)
    k = F.greatest(F.lit(3), F.least(F.floor(F.col("_n") / 10), F.floor(F.col("_n") / 2)))
    f = f.withColumn("_k", k)
    g = f.groupBy("company_id").agg(
        F.sum("forecast").alias("total"), F.avg("forecast").alias("daily_mean"),
        F.avg(F.when(F.col("_rn") <= F.col("_k"), F.col("forecast"))).alias("_first"),
        F.avg(F.when(F.col("_rn") > F.col("_n") - F.col("_k"), F.col("forecast"))).alias("_last"),
        F.stddev_samp("forecast").alias("_sd"),
        F.min_by("day", F.struct("forecast", "day")).alias("min_day"),
        F.min_by("day", F.struct((-F.col("forecast")).alias("_neg"), "day")).alias("max_day"),
        F.count(F.lit(1)).cast("int").alias("periods"))
    return g.select(
        "company_id", "total", "daily_mean",
        F.when(F.col("_first") != 0, 100.0 * (F.col("_last") - F.col("_first")) / F.col("_first")).alias("growth_pct"),
        F.when(F.col("daily_mean") != 0, F.col("_sd") / F.col("daily_mean")).alias("volatility"),
        "min_day", "max_day", "periods")


def _last_two(monthly: DataFrame) -> DataFrame:
    w = Window.partitionBy("company_id").orderBy(F.desc("month_start"))
    ranked = monthly.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    cur = ranked.where(F.col("_rn") == 1).select("company_id", *[F.col(c).alias(f"cur_{c}") for c in
                                                                 ("month_label", "sales", "customers")])
    prev = ranked.where(F.col("_rn") == 2).select("company_id", *[F.col(c).alias(f"prev_{c}") for c in
                                                                  ("month_label", "sales", "customers")])
    return cur.join(prev, "company_id")


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Sales of the last two months and the percent change."""
    t = _last_two(monthly)
    return t.select(
        "company_id", F.col("cur_month_label").alias("current_month"), F.col("prev_month_label").alias("previous_month"),
        F.col("cur_sales").alias("current_sales"), F.col("prev_sales").alias("previous_sales"),
        F.when(F.col("prev_sales") != 0, 100.0 * (F.col("cur_sales") - F.col("prev_sales")) / F.col("prev_sales"))
        .otherwise(0.0).alias("change_pct"))


def sales_decline_factors(monthly: DataFrame) -> DataFrame:
    """Active customers and sales per customer, last month against the one before."""
    t = _last_two(monthly)
    cur_pc = F.when(F.col("cur_customers") > 0, F.col("cur_sales") / F.col("cur_customers"))
    prev_pc = F.when(F.col("prev_customers") > 0, F.col("prev_sales") / F.col("prev_customers"))
    return t.select(
        "company_id", F.col("cur_month_label").alias("current_month"), F.col("prev_month_label").alias("previous_month"),
        F.col("cur_customers").alias("current_customers"), F.col("prev_customers").alias("previous_customers"),
        cur_pc.alias("current_per_customer"), prev_pc.alias("previous_per_customer"),
    ).withColumn("fewer_customers", F.col("current_customers") < F.col("previous_customers")) \
     .withColumn("lower_spend", F.col("current_per_customer") < F.col("previous_per_customer"))


def promotion_calendar_from_history(clean: DataFrame, forecast: DataFrame) -> DataFrame:
    """Forecast days falling on each company's most promoted weekday (highest share of promoted lines)."""
    promo = clean.where(F.col("promotion_response").isNotNull() & ~F.isnan("promotion_response")).groupBy(
        "company_id", F.weekday("order_day").alias("_wd")).agg(F.avg("promotion_response").alias("_rate"))
    best = promo.groupBy("company_id").agg(F.min_by("_wd", F.struct((-F.col("_rate")).alias("_n"), "_wd")).alias("_wd"))
    return forecast.select("company_id", "day").join(best, "company_id").where(F.weekday("day") == F.col("_wd")) \
        .select("company_id", "day")


def promotion_uplift(forecast: DataFrame, calendar: DataFrame, multiplier: float = 1.2) -> DataFrame:
    """Forecast raised by ``multiplier`` on the days of a promotion calendar (company_id, day)."""
    cal = calendar.select("company_id", "day").distinct().withColumn("_promo", F.lit(True))
    j = forecast.join(cal, ["company_id", "day"], "left")
    m = F.when(F.col("_promo"), F.lit(float(multiplier))).otherwise(1.0)
    return j.select("company_id", "day", F.coalesce("_promo", F.lit(False)).alias("promotion"),
                    *[(F.col(c) * m).alias(c) for c in ("forecast", "lower_bound", "upper_bound")])


# Reference SQL (DuckDB) of monthly sales over the clean lines (``{clean}`` is the clean-line query).
MONTHLY_SALES_SQL = """
WITH clean AS ({clean}),
per AS (SELECT company_id, date_trunc('month', order_day) AS month_start, sum(sales) AS sales, count(*) AS lines,
               count(DISTINCT customer_key) AS customers FROM clean GROUP BY ALL),
cal AS (SELECT company_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
        FROM per GROUP BY 1)
SELECT cal.company_id, CAST(cal.month_start AS DATE) AS month_start, strftime(cal.month_start, '%Y-%m') AS month_label,
       coalesce(sales, 0.0) AS sales, coalesce(lines, 0) AS lines, coalesce(customers, 0) AS customers
FROM cal LEFT JOIN per USING (company_id, month_start)
"""

# Reference SQL of the last two months' change.
MONTH_OVER_MONTH_SQL = """
WITH m AS ({monthly}), r AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY month_start DESC) AS rn FROM m)
SELECT c.company_id, c.month_label AS current_month, p.month_label AS previous_month,
       c.sales AS current_sales, p.sales AS previous_sales,
       CASE WHEN p.sales <> 0 THEN 100.0 * (c.sales - p.sales) / p.sales ELSE 0.0 END AS change_pct
FROM r c JOIN r p ON c.company_id = p.company_id AND c.rn = 1 AND p.rn = 2
"""


def reference_sql(template: str) -> str:
    from clientele.operators.cleaning import CLEAN_ORDER_LINES_SQL

    monthly = MONTHLY_SALES_SQL.format(clean=CLEAN_ORDER_LINES_SQL)
    return template.format(clean=CLEAN_ORDER_LINES_SQL, monthly=monthly)
