"""Customer and revenue analytics on Spark.

Order-line uploads become clean lines, per-customer roll-ups, RFM scores,
lifetime value, churn scores and models, daily and monthly sales series with
forecasts, and the signals and alerts a review cycle raises.  Every operator is
a DataFrame-to-DataFrame function built on Spark SQL expressions, windows,
``pyspark.ml`` and Structured Streaming.
"""

__version__ = "0.1.0"
