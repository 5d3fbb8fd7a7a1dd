"""Click counts read back from the state that the counting job saved.

A micro-batch leaves its counts in the job's checkpoint.  Spark keeps those of
the latest hundred or so; ``keep_saved_counts`` copies them to a table when the
job has stopped, so that they stay readable however long it goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STOP_COL = "records_read"


def saved_click_counts(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame:
    """Counts per key (key, click_count) as saved by ``click_stream`` in ``out`` after a micro-batch.

    The default is the latest one.  Nothing is counted again: these are the
    values from which the job goes on after a restart.
    """
    state = spark.read.format("statestore")
    if batch_id is not None:
        state = state.option("batchId", batch_id)
    return state.load(f"{out}/_checkpoint").select("key.key", F.col("value.count").alias("click_count"))


def keep_saved_counts(spark: SparkSession, out: str, records_read: int) -> None:
    """Store the latest saved counts of a stopped job under the number of records it has read."""
    saved_click_counts(spark, out).write.mode("overwrite").parquet(f"{out}/stops/{STOP_COL}={records_read}")


def kept_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of every stop: (records_read, key, click_count)."""
    stops = spark.read.schema(f"key string, click_count bigint, {STOP_COL} bigint").parquet(f"{out}/stops")
    return stops.select(STOP_COL, "key", "click_count")
