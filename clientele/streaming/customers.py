"""Running totals per customer and day from arriving order lines, and what follows from them.

Each customer's totals and known order lines are keyed state of the stream, so a
batch's work follows its own lines: no earlier line is read again.  The totals
that a batch changes are written as changes of small tables, one row per customer
and one per company and day; churn scores and review cycles are computed from
those tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clientele.operators import churn, cleaning, customers, signals
from clientele.sources import fs
from clientele.sources.tables import read_table
from clientele.streaming.common import current_rows, epoch_path, read_epochs, run_available, write_changes

CUSTOMER = ["company_id", "customer_key"]
DAY = ["company_id", "order_day"]
TOTALS = "first_order_day date, last_order_day date, total_orders bigint, total_sales double, total_profit double"
CUSTOMER_TOTALS = f"company_id bigint, customer_key string, {TOTALS}"
DAY_TOTALS = "company_id bigint, order_day date, sales double, lines bigint"
NEWLY_AT_RISK = "company_id bigint, customer_key string, churn_score double, epoch int"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CustomerTotals(StatefulProcessor):
    """Adds a batch's new lines to their customer's totals; a line that came before, in any batch, is left out."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._totals = handle.getValueState("totals", TOTALS)
        self._orders = handle.getMapState("orders", "order_id string", "products array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        lines = pd.concat(rows, ignore_index=True).sort_values(["loaded_at", "upload_id", "file_row"], kind="stable")
        new, new_orders = [], 0
        for order_id, own in lines.groupby("order_id", dropna=False, sort=False):
            known = self._orders.getValue((order_id,))
            products = list(known[0]) if known else []
            before = len(products)
            for at, product in zip(own.index, own["product_key"]):
                if product not in products:
                    products.append(product)
                    new.append(at)
            new_orders += known is None
            if len(products) > before:
                self._orders.updateValue((order_id,), (products,))
        if not new:
            return
        added = lines.loc[new]
        first, last, orders, sales, profit = self._totals.get() or (None, None, 0, 0.0, 0.0)
        days = added.groupby("order_day")["sales"].agg(["sum", "size"])
        totals = (
            min([d for d in (first, days.index.min()) if d is not None]), max([d for d in (last, days.index.max()) if d is not None]),
            int(orders + new_orders), float(sales + added["sales"].sum()), float(profit + added["profit"].sum()),
        )
        self._totals.update(totals)
        yield pd.DataFrame({
            "company_id": [key[0]], "customer_key": [key[1]], "first_order_day": [totals[0]], "last_order_day": [totals[1]],
            "total_orders": [totals[2]], "total_sales": [totals[3]], "total_profit": [totals[4]],
            "days": [days.index.tolist()], "day_sales": [days["sum"].tolist()], "day_lines": [days["size"].tolist()],
        })

    def close(self) -> None:
        pass


def follow_customers(stream: DataFrame, out_dir: str, checkpoint: str, then: Callable[[SparkSession, DataFrame, int], None]) -> None:
    """Keeps the tables ``customers`` and ``days`` below ``out_dir`` up to date with the arriving raw order lines.

    After each batch ``then`` gets the session, the customers whose totals
    changed and the epoch.  A replayed epoch starts from the state before it and
    writes the same rows again.
    """
    customers_dir, days_dir, raw_dir = (fs.join(out_dir, n) for n in ("customers", "days", "batches"))

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(epoch_path(raw_dir, epoch_id))  # so that the state is stepped once
        changed = spark.read.schema(batch.schema).parquet(epoch_path(raw_dir, epoch_id))
        totals = changed.drop("days", "day_sales", "day_lines")
        write_changes(totals, customers_dir, CUSTOMER, epoch_id)
        each = changed.select("company_id", F.explode(F.arrays_zip("days", "day_sales", "day_lines")).alias("d"))
        added = each.groupBy("company_id", F.col("d.days").alias("order_day")).agg(
            F.sum("d.day_sales").alias("new_sales"), F.sum("d.day_lines").alias("new_lines"))
        before = current_rows(spark, days_dir, DAY, DAY_TOTALS, epoch_id)
        write_changes(added.join(before, DAY, "left").select(
            *DAY, (F.coalesce("sales", F.lit(0.0)) + F.col("new_sales")).alias("sales"),
            (F.coalesce("lines", F.lit(0)) + F.col("new_lines")).alias("lines")), days_dir, DAY, epoch_id)
        then(spark, totals, epoch_id)
        fs.remove(spark, epoch_path(raw_dir, epoch_id))

    spark = stream.sparkSession
    typed = cleaning.usable_lines(stream).select(
        *CUSTOMER, "order_id", "product_key", "order_day", "sales", "profit", "upload_id", "file_row", "loaded_at")
    totals = typed.groupBy(*CUSTOMER).transformWithStateInPandas(
        CustomerTotals(), f"{CUSTOMER_TOTALS}, days array<date>, day_sales array<double>, day_lines array<bigint>", "Update", "None")
    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # map state needs it
    try:
        run_available(totals.writeStream.outputMode("update").foreachBatch(process), checkpoint)
    finally:
        spark.conf.set(STATE_STORE, provider)


def customer_totals(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """Every customer's totals, by epochs up to ``upto`` when given."""
    return current_rows(spark, fs.join(out_dir, "customers"), CUSTOMER, CUSTOMER_TOTALS, None if upto is None else upto + 1)


def _metrics(totals: DataFrame) -> DataFrame:
    last_days = totals.select("company_id", F.col("last_order_day").alias("order_day"))
    return customers.customer_metrics(totals, customers.company_as_of(last_days))


def watch_churn(stream: DataFrame, data_dir: str, out_dir: str, checkpoint: str, threshold: float = 0.6) -> None:
    """After each batch, emits the customers of its companies who are now above ``threshold`` churn score.

    Nobody is emitted twice, nor are targets of earlier churn-spike recommendations.
    New lines move the range that a company's scores are scaled to, so all its
    customers are scored again, from one small row each.
    """
    emitted = fs.join(out_dir, "newly_at_risk")

    def emit(spark: SparkSession, changed: DataFrame, epoch_id: int) -> None:
        companies = F.broadcast(changed.select("company_id").distinct())
        scores = churn.scaled_churn_score(_metrics(customer_totals(spark, out_dir, epoch_id).join(companies, "company_id", "left_semi")))
        targets = signals.previous_churn_targets(*(read_table(spark, data_dir, t) for t in ("recommendations", "agent_cycles")))
        flagged = read_epochs(spark, emitted, NEWLY_AT_RISK, epoch_id).select(*CUSTOMER).union(targets.select(*CUSTOMER))
        newly = scores.where(F.col("churn_score") > threshold).join(flagged, CUSTOMER, "left_anti")
        newly.withColumn("epoch", F.lit(epoch_id).cast("int")).write.mode("overwrite").parquet(epoch_path(emitted, epoch_id))

    follow_customers(stream, out_dir, checkpoint, emit)


def cycle_per_batch(stream: DataFrame, data_dir: str, out_dir: str, checkpoint: str) -> None:
    """Runs the review cycle for every company after each batch, from the running totals."""
    from clientele.operators.logs import DEFAULT_NOW
    from clientele.plans.base import Workspace
    from clientele.plans.signal_jobs import check_signals

    def review(spark: SparkSession, changed: DataFrame, epoch_id: int) -> None:
        ws = Workspace(spark, data_dir, shared_customers=True)
        unnamed = customer_totals(spark, out_dir, epoch_id).withColumn("customer_name", F.lit(None).cast("string"))
        ws.metrics = ws.cut(_metrics(unnamed), "customers")
        # A day's total stands for its lines in every sum over days and months.
        days = current_rows(spark, fs.join(out_dir, "days"), DAY, DAY_TOTALS, epoch_id + 1)
        ws.clean = ws.cut(days.withColumn("customer_key", F.lit(None).cast("string")), "days")
        recs = ws.raw("recommendations")
        spike = signals.signal_churn_spike(ws.c360, recs, ws.raw("agent_cycles"))
        cycle = check_signals(ws, spike, recs, ws.raw("metric_snapshots"), DEFAULT_NOW)
        cycle.withColumn("epoch", F.lit(epoch_id).cast("int")).write.mode("overwrite").parquet(
            epoch_path(fs.join(out_dir, "cycles"), epoch_id))

    follow_customers(stream, out_dir, checkpoint, review)
