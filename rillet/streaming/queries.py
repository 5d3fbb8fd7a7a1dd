"""Streaming jobs run over a folder of tables, each in a fresh run folder.

Each function streams one table file (the whole table as the input that is
available now), runs the job to the end in a new folder under the session's
checkpoint root, and returns its final result.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.operators.common import row_index
from rillet.session import run_folder, use_utc
from rillet.sources.tables import read_table
from rillet.streaming import jobs, saved_counts, sessions
from rillet.streaming.io import last_batch, table_stream_source


def rentals_by_station_stream(spark, data_dir):
    """Running rental count per start station over the rental table as a stream."""
    use_utc(spark)
    return jobs.rentals_by_station_stream(
        spark, table_stream_source(data_dir, "rentals"), run_folder(spark, "rentals-stream")
    )


def clean_text_stream(spark, data_dir):
    """Every message routed by the text stream, with its output and reason."""
    return jobs.clean_text_stream(
        spark, table_stream_source(data_dir, "messages"), run_folder(spark, "text-stream")
    )


def dead_letter_replay(spark, data_dir):
    """Every dead letter of the text stream, and whether a replay has released it."""
    out = run_folder(spark, "text-stream")
    jobs.clean_text_stream(spark, table_stream_source(data_dir, "messages"), out)
    return jobs.replay_dead_letters(spark, out).select("seq", "key", "value", "reason", "released")


def message_flow_metrics(spark, data_dir):
    """Per-batch record counts observed at each stage of the text stream."""
    out = run_folder(spark, "text-stream")
    jobs.clean_text_stream(spark, table_stream_source(data_dir, "messages"), out)
    return jobs.flow_metrics(spark, out)


def weather_stream(spark, data_dir):
    """Latest published average text per station from the weather stream."""
    return jobs.weather_stream(
        spark, table_stream_source(data_dir, "weather_lines"), run_folder(spark, "weather-stream")
    )


def click_stream(spark, data_dir):
    """Latest published click count per user from the click stream."""
    use_utc(spark)
    return jobs.click_stream(
        spark, table_stream_source(data_dir, "click_records"), run_folder(spark, "click-stream")
    )


def click_stream_global(spark, data_dir):
    """Latest published total click count from the global click stream."""
    use_utc(spark)
    return jobs.click_stream(
        spark, table_stream_source(data_dir, "click_records"), run_folder(spark, "click-stream"),
        variant="global",
    )


def count_listener(spark, data_dir):
    """Latest valid count per key kept by the count listener stream."""
    return jobs.count_listener(
        spark, table_stream_source(data_dir, "count_updates"), run_folder(spark, "count-listener")
    ).select("key", F.col("count").cast("bigint").alias("count"))


def click_count_service(spark, data_dir):
    """Latest-count table fed by the click stream's own changelog."""
    use_utc(spark)
    return jobs.click_count_service(
        spark, table_stream_source(data_dir, "click_records"), run_folder(spark, "click-service")
    )


def click_service_history(spark, data_dir):
    """Total clicks and users that the running click service answers at the end of each day."""
    use_utc(spark)
    return jobs.click_service_history(
        spark, table_stream_source(data_dir, "click_records"), run_folder(spark, "click-history")
    )


def click_sessions(spark, data_dir):
    """Every user's visits over the click stream, those still open included."""
    use_utc(spark)
    return sessions.click_sessions(
        spark, table_stream_source(data_dir, "click_records"), run_folder(spark, "click-sessions"))


def click_counts_restored(spark, data_dir):
    """Counts per user as the counting job saved them when it stopped half way and at the end."""
    root = run_folder(spark, "click-counts")
    landing, out = f"{root}/landing", f"{root}/out"
    numbered = row_index(read_table(spark, data_dir, "click_records"), "seq")
    n = numbered.count()
    arrived = 0
    for stop in (n // 2, n):
        part = numbered.where(F.col("index").between(arrived, stop - 1)).drop("index")
        part.write.parquet(f"{landing}/upto={stop}")
        jobs.click_stream(spark, f"{landing}/*/*.parquet", out)
        saved_counts.keep_saved_counts(spark, out, stop)
        arrived = stop
    return saved_counts.kept_counts(spark, out)
