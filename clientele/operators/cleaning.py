"""From raw uploaded order lines to one typed, de-duplicated table of clean lines.

Also the per-file repairs an analyst can run on a raw upload: forward fill of
order dates, numeric fills, mode fills of text attributes and the IQR clip of
line amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.dates import parse_day
from clientele.functions.keys import customer_key, digits_only, has_customer_key, product_key, tidy_label
from clientele.functions.stats import exact_quantiles, most_frequent, not_nan, per_company

CLEAN_COLUMNS = [
    "company_id", "customer_key", "customer_name", "order_id", "product_key", "order_day", "ship_day",
    "sales", "quantity", "discount", "profit", "num_of_returns", "support_contacts", "satisfaction_score",
    "promotion_response", "category", "sub_category", "region", "segment", "marketing_channel",
    "signup_day", "postal_digits", "upload_id", "file_row", "loaded_at",
]

# Reasons a raw line is kept out of the clean table.
REJECT_BAD_CUSTOMER = "bad_customer_id"
REJECT_BAD_DATE = "bad_order_date"


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with cleaned keys, parsed days and defaults applied (no row dropped)."""
    sales = F.coalesce(not_nan("sales"), F.lit(0.0))
    return raw.select(
        "company_id",
        customer_key("customer_id").alias("customer_key"),
        "customer_name",
        "order_id",
        product_key("product_id").alias("product_key"),
        parse_day("order_date").alias("order_day"),
        parse_day("ship_date").alias("ship_day"),
        sales.alias("sales"),
        F.coalesce("quantity", F.lit(1).cast("bigint")).alias("quantity"),
        F.coalesce(not_nan("discount"), F.lit(0.0)).alias("discount"),
        F.coalesce(not_nan("profit"), sales * 0.2).alias("profit"),
        F.coalesce("num_of_returns", F.lit(0).cast("bigint")).alias("num_of_returns"),
        F.coalesce("support_contacts", F.lit(0).cast("bigint")).alias("support_contacts"),
        "satisfaction_score",
        "promotion_response",
        F.coalesce(tidy_label("category"), F.lit("unknown")).alias("category"),
        F.coalesce(tidy_label("sub_category"), F.lit("unknown")).alias("sub_category"),
        tidy_label("region").alias("region"),
        tidy_label("segment").alias("segment"),
        tidy_label("marketing_channel").alias("marketing_channel"),
        parse_day("signup_date").alias("signup_day"),
        digits_only("postal_code").alias("postal_digits"),
        "upload_id",
        "file_row",
        "loaded_at",
    )


def usable_lines(raw: DataFrame) -> DataFrame:
    """Typed lines that have a customer and an order day, repeated ones included."""
    return typed_lines(raw.where(has_customer_key("customer_id") & parse_day("order_date").isNotNull()))


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """One clean row per (company_id, order_id, product_key).

    Lines without a usable customer key or order date are dropped (see
    :func:`rejected_order_lines`).  Of repeated keys the first arrival wins:
    earliest ``loaded_at``, then smallest ``upload_id``, then ``file_row``;
    exact repeated rows collapse.  The key is one order line, so each window
    partition holds only that line's few copies (no hot group is possible).
    """
    typed = usable_lines(raw)
    key = ["company_id", "order_id", "product_key"]
    # Sorting by the key's hash first compares numbers instead of texts.  Hardly any line repeats, so
    # lines aren't ranked before the shuffle, as they would be for a row_number() of 1.
    first = Window.partitionBy(F.xxhash64(*key), *key).orderBy("loaded_at", "upload_id", "file_row")
    return typed.withColumn("_repeats", F.lag(F.lit(True), 1, False).over(first)).where(~F.col("_repeats")).select(*CLEAN_COLUMNS)


def rejected_order_lines(raw: DataFrame) -> DataFrame:
    """Raw lines kept out of the clean table, each with its reason; exact repeats count once."""
    reason = (
        F.when(~F.coalesce(has_customer_key("customer_id"), F.lit(False)), F.lit(REJECT_BAD_CUSTOMER))
        .when(parse_day("order_date").isNull(), F.lit(REJECT_BAD_DATE))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull()).dropDuplicates()


#: What stands for a number that isn't finite: nothing sold, or no answer.
NON_FINITE_REPLACEMENTS = {"sales": 0.0, "discount": 0.0, "profit": 0.0, "satisfaction_score": None, "promotion_response": None}


def _non_finite(name: str) -> F.Column:
    return F.col(name).isNotNull() & (F.isnan(name) | (F.abs(name) == float("inf")))


def scrub_non_finite(raw: DataFrame) -> DataFrame:
    """The raw lines with NaN and infinite numbers replaced; nulls and finite numbers stay."""
    return raw.withColumns({
        c: F.when(_non_finite(c), F.lit(new).cast("double")).otherwise(F.col(c)) for c, new in NON_FINITE_REPLACEMENTS.items()})


def non_finite_values(raw: DataFrame) -> DataFrame:
    """One row per value that :func:`scrub_non_finite` replaces; exact repeated lines count once."""
    found = F.array(*(
        F.when(_non_finite(c), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("found"),
                                        F.lit(new).cast("double").alias("replacement")))
        for c, new in NON_FINITE_REPLACEMENTS.items()))
    hit = raw.where(" or ".join(f"isnan({c}) or abs({c}) = double('inf')" for c in NON_FINITE_REPLACEMENTS)).dropDuplicates()
    return hit.select("upload_id", "file_row", "company_id", F.explode(F.array_compact(found)).alias("value")).select(
        "upload_id", "file_row", "value.column_name", "company_id", "value.found", "value.replacement")


def distinct_file_rows(raw: DataFrame) -> DataFrame:
    """One row per (upload_id, file_row): such rows are copies of each other."""
    return raw.dropDuplicates(["upload_id", "file_row"])


def forward_fill_order_dates(raw: DataFrame, block_rows: int = 65536) -> DataFrame:
    """Carry the previous valid order date forward within each uploaded file.

    A missing or unreadable date takes the valid date of the nearest smaller
    ``file_row`` of the same upload; before the first valid one, the upload's
    smallest valid date; null when the upload has none.

    An upload can be very large, so rows are cut into blocks of
    ``block_rows`` consecutive file rows.  The running ``last(ignorenulls)``
    runs inside each block; each block's carry-in is the last valid date of
    the blocks before it, found on the small one-row-per-block table.
    """
    rows = distinct_file_rows(raw).select(
        "upload_id", "file_row", parse_day("order_date").alias("_day"),
        F.floor(F.col("file_row") / block_rows).alias("_blk"),
    )
    inside = Window.partitionBy("upload_id", "_blk").orderBy("file_row").rowsBetween(Window.unboundedPreceding, 0)
    blocks = rows.groupBy("upload_id", "_blk").agg(
        F.max_by("_day", F.when(F.col("_day").isNotNull(), F.col("file_row"))).alias("_last"),
        F.min("_day").alias("_bmin"),
    )
    earlier = Window.partitionBy("upload_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("upload_id")
    carry = blocks.select(
        "upload_id", "_blk",
        F.last("_last", ignorenulls=True).over(earlier).alias("_carry_in"),
        F.min("_bmin").over(whole).alias("_min_day"),
    )
    return (
        rows.withColumn("_carry", F.last("_day", ignorenulls=True).over(inside))
        .join(carry, ["upload_id", "_blk"])
        .select(
            "upload_id", "file_row",
            F.coalesce("_day", "_carry", "_carry_in", "_min_day").alias("order_day"),
            F.col("_day").isNull().alias("filled"),
        )
    )


MONEY_COLUMNS = ["sales", "profit", "discount"]
MEDIAN_COLUMNS = ["quantity", "num_of_returns", "support_contacts", "satisfaction_score", "promotion_response"]


def fill_missing_numeric(raw: DataFrame) -> DataFrame:
    """Money columns: null or NaN -> 0; other numerics: null -> the upload's median."""
    rows = distinct_file_rows(raw)
    medians = exact_quantiles(rows, ["upload_id"], {c: c for c in MEDIAN_COLUMNS}, [0.5])
    med = medians.select("upload_id", *[F.col(c)[0].alias(f"_med_{c}") for c in MEDIAN_COLUMNS])
    return rows.join(med, "upload_id", "left").select(
        "upload_id", "file_row",
        *[F.coalesce(not_nan(c), F.lit(0.0)).alias(c) for c in MONEY_COLUMNS],
        *[F.coalesce(not_nan(F.col(c).cast("double")), F.col(f"_med_{c}")).alias(c) for c in MEDIAN_COLUMNS],
    )


TEXT_ATTRIBUTES = ["category", "sub_category", "region", "segment", "marketing_channel"]


def fill_category_mode(raw: DataFrame) -> DataFrame:
    """Null text attributes take the upload's most frequent value (ties: smallest), else 'Unknown'."""
    rows = distinct_file_rows(raw)
    modes = None
    for c in TEXT_ATTRIBUTES:
        m = most_frequent(rows, ["upload_id"], c, alias=f"_mode_{c}")
        modes = m if modes is None else modes.join(m, "upload_id", "full")
    return rows.join(modes, "upload_id", "left").select(
        "upload_id", "file_row",
        *[F.coalesce(F.col(c), F.col(f"_mode_{c}"), F.lit("Unknown")).alias(c) for c in TEXT_ATTRIBUTES],
    )


def cap_sales_outliers(clean: DataFrame) -> DataFrame:
    """Clip each clean line's sales to the company's interquartile fence."""
    q = exact_quantiles(clean, ["company_id"], {"sales": "sales"}, [0.25, 0.75]).select(
        "company_id",
        (F.col("sales")[0] - 1.5 * (F.col("sales")[1] - F.col("sales")[0])).alias("lower_fence"),
        (F.col("sales")[1] + 1.5 * (F.col("sales")[1] - F.col("sales")[0])).alias("upper_fence"),
    )
    return clean.select("company_id", "order_id", "product_key", "sales").join(per_company(q), "company_id").withColumn(
        "sales_capped", F.least(F.greatest("sales", "lower_fence"), "upper_fence")
    )


def _sql_day(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


# Reference SQL (DuckDB) of the clean line table over the raw ``order_lines`` view.
CLEAN_ORDER_LINES_SQL = f"""
WITH typed AS (
  SELECT company_id,
         regexp_replace(lower(customer_id), '[^a-z0-9]', '', 'g') AS customer_key,
         customer_name, order_id,
         regexp_replace(lower(product_id), '[^a-z0-9-]', '', 'g') AS product_key,
         {_sql_day('order_date')} AS order_day,
         {_sql_day('ship_date')} AS ship_day,
         coalesce(CASE WHEN isnan(sales) THEN NULL ELSE sales END, 0.0) AS sales,
         coalesce(quantity, 1) AS quantity,
         coalesce(CASE WHEN isnan(discount) THEN NULL ELSE discount END, 0.0) AS discount,
         coalesce(CASE WHEN isnan(profit) THEN NULL ELSE profit END,
                  coalesce(CASE WHEN isnan(sales) THEN NULL ELSE sales END, 0.0) * 0.2) AS profit,
         coalesce(num_of_returns, 0) AS num_of_returns,
         coalesce(support_contacts, 0) AS support_contacts,
         satisfaction_score, promotion_response,
         coalesce(lower(trim(category)), 'unknown') AS category,
         coalesce(lower(trim(sub_category)), 'unknown') AS sub_category,
         lower(trim(region)) AS region, lower(trim(segment)) AS segment,
         lower(trim(marketing_channel)) AS marketing_channel,
         {_sql_day('signup_date')} AS signup_day,
         nullif(regexp_replace(postal_code, '[^0-9]', '', 'g'), '') AS postal_digits,
         upload_id, file_row, loaded_at
  FROM order_lines
)
SELECT {", ".join(CLEAN_COLUMNS)}
FROM typed
WHERE customer_key IS NOT NULL AND customer_key <> '' AND order_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_id, order_id, product_key
                           ORDER BY loaded_at, upload_id, file_row) = 1
"""

# Reference SQL of the per-company interquartile clip of clean line amounts.
CAP_SALES_OUTLIERS_SQL = f"""
WITH clean AS ({CLEAN_ORDER_LINES_SQL}),
q AS (SELECT company_id, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3 FROM clean GROUP BY 1)
SELECT c.company_id, c.order_id, c.product_key, c.sales,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       least(greatest(c.sales, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS sales_capped
FROM clean c JOIN q USING (company_id)
"""
