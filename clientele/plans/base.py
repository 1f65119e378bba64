"""Shared building blocks of the jobs: raw tables to the customer table.

A :class:`Workspace` belongs to one job run and builds each shared table once.
Clean lines that are read several times, the customer metrics and the predicted
value are written to the cluster's checkpoint folder and read back, as every
score, quantile and summary is derived from them; this also cuts their lineage
(a lost executor does not force a recomputation from the raw lines).  Jobs that read the customer-360 table in several separate steps
(``shared_customers=True``: views, signals, alerts) write that table as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import churn, cleaning, customers, value, views
from clientele.session import scratch_path
from clientele.sources.tables import read_table


class Workspace:
    """Lazily built shared tables of one job run over ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True, clean: DataFrame | None = None,
                 shared_customers: bool = False, columns: Sequence[str] = customers.ROLLUP_COLUMNS,
                 line_columns: Sequence[str] = ("region", "segment", "marketing_channel")):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize = materialize
        # Jobs that read the customer-360 table in several separate steps write it once.
        self.shared_customers = shared_customers
        # What the job uses of the customer roll-up, and of the clean lines besides; nothing else is moved or written.
        self.columns = columns
        self.line_columns = line_columns if shared_customers else ()
        if clean is not None:
            self.__dict__["clean"] = clean

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def cut(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once below the shared folder and continue from the written table."""
        if not self.materialize:
            return df
        path = scratch_path(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean order lines of every upload, cleaned anew by each step that reads them."""
        return cleaning.clean_order_lines(self.raw("order_lines"))

    @cached_property
    def lines(self) -> DataFrame:
        """What customers and sales are derived from: the clean lines, written once as they are read several times.

        They have the columns that the job's roll-up is taken from; ``line_columns`` are
        kept as well for jobs with ``shared_customers``.
        """
        kept = {*customers.CUSTOMER, "order_day", "sales", *self.line_columns}
        kept.update(source for c in self.columns for source in customers.ROLLUP_SOURCES.get(c, ()))
        return self.cut(self.clean.select(*(c for c in self.clean.columns if c in kept)), "lines")

    @cached_property
    def days(self) -> DataFrame:
        """Sales per company and order day, written once: a forecast reads them in many steps."""
        lines = self.lines if self.shared_customers else self.clean
        return self.cut(lines.groupBy("company_id", "order_day").agg(F.sum("sales").alias("sales")), "days")

    @cached_property
    def metrics(self) -> DataFrame:
        """Roll-up plus behaviour metrics, one row per customer."""
        # Written before the companies' last days are taken from it, as those would read the lines again.
        rollup = self.cut(customers.customer_rollup(self.lines, self.columns), "customer-rollup")
        last_days = rollup.select("company_id", F.col("last_order_day").alias("order_day"))
        return self.cut(customers.customer_metrics(rollup, customers.company_as_of(last_days)), "customers")

    @property
    def rollup(self) -> DataFrame:
        """The customer roll-up columns."""
        return self.metrics.select(*self.columns)

    @cached_property
    def bootstrap(self) -> DataFrame:
        return customers.bootstrap_clv(self.metrics)

    def predicted(self, **params) -> DataFrame:
        """Predicted CLV under non-default parameters (not shared)."""
        return value.predicted_clv(self.metrics, **params)

    @cached_property
    def clv(self) -> DataFrame:
        """Predicted, discounted and capped CLV with tier (12 months at 10 %)."""
        return self.cut(value.predicted_clv(self.metrics), "clv")

    @cached_property
    def scores(self) -> DataFrame:
        """Formula churn score per customer."""
        return churn.churn_score(self.metrics, self.clv)

    @cached_property
    def c360(self) -> DataFrame:
        """The customer-360 table."""
        c = views.customer_360(self.metrics, self.bootstrap, self.clv, self.scores)
        return self.cut(c, "customer_360") if self.shared_customers else c


def value_workspace(spark: SparkSession, data_dir: str, shared_customers: bool = False, names: bool = False,
                    line_columns: Sequence[str] = ()) -> Workspace:
    """A workspace for jobs that use customers' behaviour, value and churn risk, and with ``names`` their names."""
    columns = [c for c in customers.ROLLUP_COLUMNS if c in customers.VALUE_COLUMNS or names and c == "customer_name"]
    return Workspace(spark, data_dir, shared_customers=shared_customers, columns=columns, line_columns=line_columns)
