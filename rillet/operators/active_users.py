"""Numbers of different users over ranges of days, from one small summary stored per day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.clicks import counted_clicks

# Registers of a summary, as a power of two: 4096 give a standard error of 1.6%, 16384 one of 0.8%.
PRECISION = 14
SUMMARIES = "users binary, day date"


def add_daily_users(records: DataFrame, path: str, precision: int = PRECISION) -> None:
    """Summarise each UTC day's users and add the summaries to those stored under ``path``.

    A summary is a HyperLogLog sketch.  Sketches of one day merge, so late clicks
    are added as they come and clicks added twice change nothing.
    """
    counted_clicks(records).groupBy(F.to_date("ts").alias("day")).agg(
        F.hll_sketch_agg("key", precision).alias("users")
    ).where(F.col("day").isNotNull()).write.mode("append").partitionBy("day").parquet(path)


def daily_users(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def users_between(summaries: DataFrame, first: date, last: date) -> int:
    """Estimated number of different users from ``first`` to ``last``; only these days' summaries are read."""
    chosen = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0


def active_users(summaries: DataFrame, **spans: int) -> DataFrame:
    """For every stored day, the different users over the given numbers of days ending with it.

    ``spans`` names the columns: ``active_users(s, weekly_users=7)``.
    """
    days = summaries.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    ends = F.explode(F.sequence("day", F.date_add("day", max(spans.values()) - 1)))
    spread = days.select(ends.alias("end"), "day", "users")
    estimate = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.date_diff("end", "day") < n, F.col("users"))))
    found = spread.groupBy(F.col("end").alias("day")).agg(
        F.max(F.col("end") == F.col("day")).alias("stored"), *[estimate(n).alias(name) for name, n in spans.items()])
    return found.where("stored").drop("stored")
