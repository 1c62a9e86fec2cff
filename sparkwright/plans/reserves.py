"""Reserves for late payers: how many card customers, and how much debt, will stand at each payment delay."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.credit import PAY_DELAYS, credit_current_customers
from sparkwright.plans.outputs import write_table
from sparkwright.session import run_path

MONTHS_AHEAD = 6


def delay_rates(customers: DataFrame) -> DataFrame:
    """``delay, next_delay, moves, rate``: how customers have moved between delays from month to month.

    ``pay_1`` is the newest month. ``rate`` is the share of the moves from ``delay``; a delay that nobody has
    left or kept stays as it is. Every delay has a row to itself, even without such moves.
    """
    delays = F.array(*PAY_DELAYS)
    moves = customers.select(F.explode(F.arrays_zip(F.slice(delays, 2, 5).alias("delay"), F.slice(delays, 1, 5).alias("next_delay"))).alias("m"))
    counts = moves.select("m.*").groupBy("delay", "next_delay").agg(F.count(F.lit(1)).alias("moves"))
    seen = customers.select(F.explode(delays).alias("delay")).distinct().select("delay", F.col("delay").alias("next_delay"), F.lit(0).cast("bigint").alias("moves"))
    counts = counts.unionByName(seen).groupBy("delay", "next_delay").agg(F.sum("moves").alias("moves"))
    left = counts.groupBy("delay").agg(F.sum("moves").alias("left"))
    rate = F.when(F.col("left") > 0, F.col("moves") / F.col("left")).otherwise(1.0)
    return counts.join(left, "delay").select("delay", "next_delay", "moves", rate.alias("rate"))


def forecast_delays(customers: DataFrame, path: str, months: int = MONTHS_AHEAD) -> DataFrame:
    """``months_ahead, delay, customers, debt`` from now (0) to ``months`` ahead, every delay in every month.

    Debt is the newest bill; negative ones count as 0. Rates and each month are written below ``path``, so
    a month is one join of two tables with a row or few per delay.
    """
    spark = customers.sparkSession
    rates = spark.read.parquet(write_table(delay_rates(customers), posixpath.join(path, "rates")))
    now = customers.groupBy(F.col("pay_1").alias("delay")).agg(F.count(F.lit(1)).cast("double").alias("customers"), F.sum(F.greatest("bill_amt1", F.lit(0.0))).alias("debt"))
    none = F.lit(0.0)
    month = rates.select("delay").distinct().join(now, "delay", "left").select("delay", F.coalesce("customers", none).alias("customers"), F.coalesce("debt", none).alias("debt"))
    for ahead in range(months + 1):
        month = spark.read.parquet(write_table(month, posixpath.join(path, "months", f"months_ahead={ahead}")))
        moved = month.join(rates, "delay").groupBy(F.col("next_delay").alias("delay"))
        month = moved.agg(F.sum(F.col("customers") * F.col("rate")).alias("customers"), F.sum(F.col("debt") * F.col("rate")).alias("debt"))
    schema = "delay double, customers double, debt double, months_ahead int"
    return spark.read.schema(schema).parquet(posixpath.join(path, "months")).select("months_ahead", "delay", "customers", "debt")


def credit_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and debt at each payment delay over the next six months."""
    return forecast_delays(credit_current_customers(spark, data_dir), run_path(spark, "credit", "delay_forecast"))
