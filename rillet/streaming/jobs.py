"""Whole streaming jobs.

Each job reads a stream, keeps its state in the checkpoint folder it is
given, writes every micro-batch through an idempotent sink and, when run
with the default trigger, processes what is available and stops, so the
same code serves continuous runs, backfills and tests.  Restarting on the
same checkpoint skips input already processed and keeps the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import clicks as clicks_ops
from rillet.operators import rentals as rental_ops
from rillet.operators import sensors as sensor_ops
from rillet.operators import text as text_ops
from rillet.operators import weather as weather_ops
from rillet.sources.csv import read_csv_stream
from rillet.streaming.io import (
    BATCH_COL, MAX_FILE_AGE, batch_folder_writer, changelog_writer, current_table, fan_out, last_batch,
    read_batches, read_stream, run_to_end, start, write_snapshot,
)

KEYED_RECORDS = "seq bigint, key string, value string"
CLEAN_BATCHES = f"{KEYED_RECORDS}, {BATCH_COL} bigint"
DEAD_BATCHES = f"{KEYED_RECORDS}, reason string, {BATCH_COL} bigint"
CLICK_RECORDS = "seq bigint, ts timestamp, key string, value string"
RAW_RENTALS = ", ".join(f"{c} string" for c in rental_ops.RENTAL_COLUMNS)


# --- rentals --------------------------------------------------------------------------

def rentals_by_station_stream(spark: SparkSession, source: str, out: str,
                              files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Running rental count per start station; the changed counts are written after each batch."""
    rentals = read_stream(spark, source, RAW_RENTALS, files_per_batch=files_per_batch)
    counts = rentals.groupBy("start_station").agg(F.count(F.lit(1)).alias("rental_count"))
    changes = f"{out}/changes"
    run_to_end(start(counts, changelog_writer(changes, ["start_station"]), f"{out}/_checkpoint",
                     every=every))
    return current_table(spark, changes, ["start_station"])


# --- sensors --------------------------------------------------------------------------

def monitor_sensors(spark: SparkSession, source: str, out: str, files_per_batch: int = 1,
                    every: str | None = None,
                    outputs: tuple[str, ...] = ("stats", "alerts"), fmt: str = "csv",
                    state_partitions: int = 4) -> DataFrame | None:
    """Running statistics per sensor and threshold alerts over reading files as they arrive.

    Two queries share the file source, each with its own checkpoint: the
    statistics table is rewritten in full after each batch
    (``out/stats/batch_id=N``), alerts are appended once each
    (``out/alerts/batch_id=N``).  ``outputs`` selects which of the two run.
    Files are CSV with a header or, with ``fmt``, another format of Spark.
    The state is one short row per sensor, so a few ``state_partitions`` hold
    millions of sensors, and more of them would slow down every small batch.
    Returns the statistics after the last batch when they were computed.
    """
    if fmt == "csv":
        readings = read_csv_stream(spark, source, sensor_ops.SENSOR_SCHEMA, files_per_batch)
    else:
        readings = read_stream(spark, source, sensor_ops.SENSOR_SCHEMA, fmt, files_per_batch)
    queries = []
    if "stats" in outputs:
        queries.append(write_snapshot(sensor_ops.sensor_stats(readings), f"{out}/stats",
                                      f"{out}/_checkpoints/stats", every=every, state_partitions=state_partitions))
    if "alerts" in outputs:
        queries.append(start(sensor_ops.threshold_alerts(readings), batch_folder_writer(f"{out}/alerts"),
                             f"{out}/_checkpoints/alerts", mode="append", every=every))
    run_to_end(*queries)
    return last_batch(spark, f"{out}/stats") if "stats" in outputs else None


def sensor_alert_output(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/alerts").drop(BATCH_COL)


def sensor_stats_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """Every stored statistics table, one per batch, with its ``batch_id``."""
    return read_batches(spark, f"{out}/stats")


# --- messages -------------------------------------------------------------------------

def clean_text_stream(spark: SparkSession, source: str, out: str,
                      files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Normalise, validate and route messages to ``out/clean`` or ``out/dead_letter``.

    One query writes both outputs from each micro-batch, so a record reaches
    exactly one of them and a replay rewrites both.  The batch's record counts
    per stage are stored beside them (``flow_metrics``).
    Returns every routed record with the output it went to first, before any
    ``replay_dead_letters``.
    """
    messages = read_stream(spark, source, KEYED_RECORDS, files_per_batch=files_per_batch)
    validated = text_ops.validate_messages(messages)
    clean_out, dead_out = f"{out}/clean", f"{out}/dead_letter"
    route = fan_out({
        "clean": (lambda b: text_ops.route_messages(b)[0], clean_out),
        "dead_letter": (lambda b: text_ops.route_messages(b)[1], dead_out),
        "metrics": (stage_counts, f"{out}/metrics"),
    })
    query = start(validated, route, f"{out}/_checkpoint", mode="append", every=every)
    run_to_end(query)
    clean = read_batches(spark, clean_out, CLEAN_BATCHES).where(F.col(BATCH_COL) >= 0)
    dead = read_batches(spark, dead_out, DEAD_BATCHES)
    return clean.select(
        "seq", "key", "value", F.lit("clean").alias("output"), F.lit(None).cast("string").alias("reason")
    ).unionByName(dead.select("seq", "key", "value", F.lit("dead_letter").alias("output"), "reason"))


def replay_dead_letters(spark: SparkSession, out: str) -> DataFrame:
    """Release the dead letters of ``clean_text_stream`` that only hold a forbidden word inside a longer one.

    Those of batch N are added to the clean output as batch -1 - N, which every
    replay replaces as a whole, so another replay, or one after a failure, adds
    nothing twice.  The stream may go on meanwhile.  Returns every dead
    letter with ``released``, as the two outputs now hold them.
    """
    judged = text_ops.judge_dead_letters(read_batches(spark, f"{out}/dead_letter", DEAD_BATCHES))
    released = judged.where("released").select("seq", "key", "value", (-1 - F.col(BATCH_COL)).alias(BATCH_COL))
    (released.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(f"{out}/clean"))
    return released_letters(spark, out).select("*", F.lit("forbidden").alias("reason"), F.lit(True).alias("released")) \
        .unionByName(waiting_letters(spark, out).withColumn("released", F.lit(False)))


def released_letters(spark: SparkSession, out: str) -> DataFrame:
    """Messages that replays have added to the clean output."""
    return read_batches(spark, f"{out}/clean", CLEAN_BATCHES).where(F.col(BATCH_COL) < 0).drop(BATCH_COL)


def waiting_letters(spark: SparkSession, out: str) -> DataFrame:
    """The dead-letter output without the messages released since."""
    dead = read_batches(spark, f"{out}/dead_letter", DEAD_BATCHES).drop(BATCH_COL)
    return dead.join(released_letters(spark, out).select("seq"), "seq", "left_anti")


def stage_counts(validated: DataFrame) -> DataFrame:
    """Records of one micro-batch that reached each stage: read, cleaned, and routed either way."""
    counts = validated.agg(F.count("*").alias("n"), F.count_if(F.col("reason").isNull()).alias("clean"))
    stage = lambda name, n: F.struct(F.lit(name).alias("stage"), n.alias("record_count"))
    return counts.select(F.inline(F.array(
        stage("input", F.col("n")), stage("cleaned", F.col("n")), stage("clean", F.col("clean")),
        stage("dead_letter", F.col("n") - F.col("clean")))))


def flow_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Records per micro-batch and stage; stored with each batch, so also while the stream runs."""
    return read_batches(spark, f"{out}/metrics", "stage string, record_count bigint, batch_id bigint").select(
        "batch_id", "stage", "record_count")


# --- weather --------------------------------------------------------------------------

SUMS = "station string, reading_count bigint, sum_t double, sum_h double"


def sums_in_order(rows: DataFrame) -> DataFrame:
    """Count and sums per station, added one reading at a time in ``seq`` order.

    Spark sorts the rows of each task, on disk if need be, and Python sees a few
    thousand at a time, so a busy station needs no more memory than a quiet one.
    Rows with a NULL ``seq`` come first: sums carried over from earlier readings.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        station, count, sums = None, 0, np.zeros(2)
        for batch in batches:
            done = []
            for name, part in batch.groupby("station", sort=False):
                if name != station:
                    done.append((station, count, *sums))
                    station, count, sums = name, 0, np.zeros(2)
                count += int(part["reading_count"].sum())
                # cumsum adds one value at a time, from first to last.
                sums = np.cumsum(np.vstack([sums, part[["sum_t", "sum_h"]].to_numpy()]), axis=0)[-1]
            yield frame(done)
        yield frame([(station, count, *sums)])

    def frame(done: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame([d for d in done if d[0] is not None],
                            columns=["station", "reading_count", "sum_t", "sum_h"])

    ordered = rows.repartition("station").sortWithinPartitions("station", F.col("seq").asc_nulls_first())
    return ordered.mapInPandas(fold, SUMS)


def weather_stream(spark: SparkSession, source: str, out: str,
                   files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Publish running per-station averages of hot readings, converted to Fahrenheit.

    Every micro-batch is parsed once.  Bad lines go to ``out/rejected``; hot
    readings are added to their station's sums in arrival (``seq``) order, so
    the text is exactly that of a sequential loop over all readings.  The sums
    and the published text of each changed station go to ``out/averages``,
    from where the next batch takes them up; a replayed batch starts from the
    sums before it.  Returns the latest published value per station.
    """
    lines = read_stream(spark, source, KEYED_RECORDS, files_per_batch=files_per_batch)
    averages = f"{out}/averages"
    publish = changelog_writer(averages, ["key"])
    write_rejected = batch_folder_writer(f"{out}/rejected")

    def update(batch: DataFrame, batch_id: int) -> None:
        parsed = weather_ops.with_parse(batch).persist()
        try:
            bad = F.col("reason").isNotNull()
            write_rejected(parsed.where(bad).select("seq", "key", "value", "reason"), batch_id)
            rows = weather_ops.hot_readings(parsed.where(~bad)).select(
                "station", "seq", F.lit(1).cast("bigint").alias("reading_count"),
                weather_ops.to_fahrenheit(F.col("temperature")).alias("sum_t"), F.col("humidity").alias("sum_h"))
            if batch_id:
                known = current_table(batch.sparkSession, averages, ["key"], upto=batch_id - 1).select(
                    F.col("key").alias("station"), F.lit(None).cast("bigint").alias("seq"),
                    "reading_count", "sum_t", "sum_h")
                rows = rows.unionByName(known.join(rows.select("station").distinct(), "station", "left_semi"))
            text = weather_ops.format_averages(F.col("sum_t") / F.col("reading_count"),
                                               F.col("sum_h") / F.col("reading_count"))
            publish(sums_in_order(rows).select(
                F.col("station").alias("key"), text.alias("value"), "reading_count", "sum_t", "sum_h"), batch_id)
        finally:
            parsed.unpersist()

    run_to_end(start(lines, update, f"{out}/_checkpoint", mode="append", every=every))
    return current_table(spark, averages, ["key"]).select("key", "value")


# --- clicks ---------------------------------------------------------------------------

def start_click_counts(spark: SparkSession, source: str, out: str, variant: str = "user",
                       files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start counting clicks; each changed count is published as text to ``out/changes``."""
    records = read_stream(spark, source, CLICK_RECORDS, files_per_batch=files_per_batch)
    counts = clicks_ops.click_counts(records, variant, count_col="count")
    changelog = counts.select("key", clicks_ops.count_to_text(F.col("count")).alias("value"))
    return start(changelog, changelog_writer(f"{out}/changes", ["key"]), f"{out}/_checkpoint", every=every)


def click_stream(spark: SparkSession, source: str, out: str, variant: str = "user",
                 files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Count clicks as they arrive and publish each changed count as text to ``out/changes``.

    The variant 'global' (any letter case) counts everything under 'total';
    anything else counts per user.  Returns the latest published count per key.
    """
    run_to_end(start_click_counts(spark, source, out, variant, files_per_batch, every))
    return current_table(spark, f"{out}/changes", ["key"])


def count_listener(spark: SparkSession, source: str, out: str,
                   files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Consume a count changelog of (seq, key, value) records into a latest-count table."""
    updates = read_stream(spark, source, KEYED_RECORDS, files_per_batch=files_per_batch)
    run_to_end(*start_listening(updates, out, every))
    return latest_table(spark, out)


def start_listening(updates: DataFrame, out: str, every: str | None = None) -> list[StreamingQuery]:
    """Start keeping the latest valid count per key of a changelog stream.

    Bad updates are skipped and written to ``out/rejected``; the latest valid
    count per key (by ``seq``) is kept as streaming state, and the keys it
    changes are upserted into ``out/latest`` after each batch.  A skipped
    update leaves the previous count; NULL never deletes a key.
    """
    rejected = clicks_ops.rejected_count_updates(updates)
    latest = clicks_ops.latest_by_key(clicks_ops.parse_count_updates(updates))
    return [
        start(rejected, batch_folder_writer(f"{out}/rejected"),
              f"{out}/_checkpoints/rejected", mode="append", every=every),
        start(latest, changelog_writer(f"{out}/latest", ["key"]),
              f"{out}/_checkpoints/latest", mode="update", every=every),
    ]


def latest_table(spark: SparkSession, out: str) -> DataFrame:
    """The listener's current latest-count table."""
    return current_table(spark, f"{out}/latest", ["key"])


def follow(spark: SparkSession, query: StreamingQuery, path: str, schema: str, every: str | None) -> DataFrame:
    """What a query writes to ``path``, as a stream with its ``batch_id``; without ``every``, once it has ended."""
    if every:
        # An empty batch, so that the reader finds the folder before the first output.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{BATCH_COL}=-1")
    else:
        run_to_end(query)
    return spark.readStream.schema(f"{schema}, {BATCH_COL} bigint").option("maxFileAge", MAX_FILE_AGE).parquet(path)


def click_count_service(spark: SparkSession, source: str, out: str,
                        files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Per-user click counts, published as a changelog and consumed into a latest-count table.

    The counting stage writes its changelog to ``out/counts/changes``; the
    listener stage reads that changelog as a stream (its batch number is the
    publication order) and keeps ``out/listener``.  With ``every`` both stages
    run side by side until stopped; without it the listener follows once the
    available clicks are counted.  At the end the total and the sorted snapshot
    are stored beside the table.
    """
    counting = start_click_counts(spark, source, f"{out}/counts", "user", files_per_batch, every)
    published = follow(spark, counting, f"{out}/counts/changes", "key string, value string", every)
    listening = start_listening(published.select(F.col(BATCH_COL).alias("seq"), "key", "value"),
                                f"{out}/listener", every)
    run_to_end(counting, *listening)
    table = latest_table(spark, f"{out}/listener")
    clicks_ops.total_clicks(table).write.mode("overwrite").parquet(f"{out}/total")
    clicks_ops.count_snapshot(table).write.mode("overwrite").parquet(f"{out}/snapshot")
    return table


def click_service_history(spark: SparkSession, source: str, out: str,
                          files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """The click service kept running, with the total it answers at the end of each UTC day.

    A day ends, in arrival order, with the first click of a later day.  The
    counting stage publishes each batch's clicks per user and current day; the
    listener adds them up in ``out/latest``.  Totals therefore do not depend on
    where a batch ends.  With ``every`` both run side by side until stopped,
    and ``click_history`` answers meanwhile.
    """
    days, changes = f"{out}/days", f"{out}/changes"
    write_days, write_changes = batch_folder_writer(days), batch_folder_writer(changes)

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # One row per calendar day.
        found = batch.groupBy(F.to_date("ts").alias("day")).agg(F.min("seq").alias("first")).orderBy("first").collect()
        latest = None
        if batch_id:
            latest = read_batches(session, days).where(F.col(BATCH_COL) < batch_id).agg(F.max("day")).first()[0]
        current = F.lit(latest).cast("date")
        for row in found:
            if latest is None or row.day > latest:
                latest = row.day
                current = F.when(F.col("seq") >= row["first"], F.lit(latest)).otherwise(current)
        write_changes(clicks_ops.counted_clicks(batch).groupBy("key", current.alias("day")).agg(
            F.count(F.lit(1)).alias("clicks")), batch_id)
        write_days(session.createDataFrame([(r.day,) for r in found], "day date"), batch_id)

    records = read_stream(spark, source, CLICK_RECORDS, files_per_batch=files_per_batch)
    counting = start(records, count, f"{out}/_checkpoints/counting", mode="append", every=every)
    published = follow(spark, counting, changes, "key string, day date, clicks bigint", every)
    counts = published.groupBy("key", "day").agg(F.sum("clicks").alias("clicks"))
    run_to_end(counting, start(counts, changelog_writer(f"{out}/latest", ["key", "day"]),
                               f"{out}/_checkpoints/listening", every=every))
    return click_history(spark, out)


def click_history(spark: SparkSession, out: str) -> DataFrame:
    """Total clicks and users counted by the end of each day, from the listener's table."""
    table = current_table(spark, f"{out}/latest", ["key", "day"])
    clicks = table.groupBy("day").agg(F.sum("clicks").alias("clicks"))
    users = table.groupBy("key").agg(F.min("day").alias("day")).groupBy("day").agg(F.count(F.lit(1)).alias("users"))
    days = read_batches(spark, f"{out}/days", f"day date, {BATCH_COL} bigint").select("day").distinct()
    # One row per calendar day.
    so_far = Window.orderBy("day")
    return days.join(clicks, "day", "left").join(users, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(name)
                 for c, name in (("clicks", "total_clicks"), ("users", "users"))])
