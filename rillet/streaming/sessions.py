"""Visits of each user, found while clicks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import clicks as ops
from rillet.streaming.io import BATCH_COL, read_batches, read_stream, run_to_end, start
from rillet.streaming.jobs import CLICK_RECORDS

SESSIONS = "key string, session_start timestamp, session_end timestamp, click_count bigint"
#: Records that a task of a shuffle gets on average, at most.
TASK_RECORDS = 250_000


def click_sessions(spark: SparkSession, source: str, out: str, gap_seconds: int = 1800, late_after_seconds: int = 3600,
                   files_per_batch: int | None = None, every: str | None = None) -> DataFrame:
    """Group each user's clicks into sessions, which end where the next click is more than a gap away.

    A click is late if it lies more than ``late_after_seconds`` behind the latest
    time among all records before it; late clicks go to ``out/late`` and
    change no session.  Whether one is late follows from the order of the
    records alone, not from where a micro-batch ends.  A session that no further
    click can join is written to ``out/sessions`` once; the others wait in
    ``out/open``, from where the next batch takes them up.  A replayed batch
    starts from what the one before it left.  A larger batch takes more tasks, not
    larger ones.  Returns finished and open sessions.
    """
    paths = {name: f"{out}/{name}" for name in ("late", "sessions", "open", "latest")}

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        save = lambda df, name: df.write.mode("overwrite").parquet(f"{paths[name]}/{BATCH_COL}={batch_id}")
        seen = None
        if batch_id:
            seen = read_batches(session, paths["latest"], f"micros bigint, {BATCH_COL} bigint").where(
                F.col(BATCH_COL) < batch_id).agg(F.max("micros")).first()[0]
        batch = batch.persist()
        records, latest = batch.agg(F.count("*"), F.greatest(F.max(F.unix_micros("ts")), F.lit(seen).cast("bigint"))).first()
        # The running query has a session of its own.
        session.conf.set("spark.sql.shuffle.partitions", max(session.sparkContext.defaultParallelism, -(-records // TASK_RECORDS)))
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        marked = ops.counted_clicks(ops.with_lateness(batch, late_after_seconds, seen=seen)).persist()
        save(marked.where("late").drop("late"), "late")
        known = marked.where("NOT late").groupBy("key", F.col("ts").alias("session_start")).agg(
            F.col("session_start").alias("session_end"), F.count(F.lit(1)).alias("click_count"))
        if batch_id:
            known = known.unionByName(session.read.schema(SESSIONS).parquet(f"{paths['open']}/{BATCH_COL}={batch_id - 1}"))
        merged = ops.merge_sessions(known, gap_seconds).persist()
        # Clicks yet to come lie at most so far behind the latest time.
        wait = (gap_seconds + late_after_seconds) * 1_000_000
        over = F.coalesce(F.unix_micros("session_end") + wait < F.lit(latest), F.lit(False))
        save(merged.where(over), "sessions")
        save(merged.where(~over), "open")
        save(session.createDataFrame([(latest,)], "micros bigint"), "latest")
        for kept in (merged, marked, batch):
            kept.unpersist()

    records = read_stream(spark, source, CLICK_RECORDS, files_per_batch=files_per_batch)
    run_to_end(start(records, update, f"{out}/_checkpoint", mode="append", every=every))
    done = read_batches(spark, paths["sessions"], f"{SESSIONS}, {BATCH_COL} bigint")
    open_ = read_batches(spark, paths["open"], f"{SESSIONS}, {BATCH_COL} bigint")
    # The latest batch may have left no session open, but always a latest time.
    newest = read_batches(spark, paths["latest"], f"micros bigint, {BATCH_COL} bigint").agg(F.max(BATCH_COL)).scalar()
    return done.drop(BATCH_COL).unionByName(open_.where(F.col(BATCH_COL) == newest).drop(BATCH_COL))


def late_clicks(spark: SparkSession, out: str) -> DataFrame:
    """Clicks that came too late for any session."""
    return read_batches(spark, f"{out}/late", f"{CLICK_RECORDS}, {BATCH_COL} bigint").drop(BATCH_COL)
