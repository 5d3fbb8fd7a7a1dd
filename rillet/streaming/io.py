"""Stream sources and idempotent sinks.

Keyed record streams (messages, weather lines, clicks, count changelogs) are
read from a topic when a Kafka connector is installed, or from Parquet files
with the same columns (the file transport used offline and in tests).

Every sink here writes through ``foreachBatch`` into ``<path>/batch_id=N``
with overwrite: a replayed micro-batch replaces its own output, so a restart
after a failure never duplicates rows.  Readers rebuild the current table
from those folders.
"""

from __future__ import annotations

import glob as _glob
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COL = "batch_id"


def single_file_pattern(path: str) -> str:
    """A glob that matches exactly one file, so a file stream can watch a single table file."""
    head, tail = path.rsplit("/", 1)
    return f"{head}/{_glob.escape(tail[:-1])}[{tail[-1]}]"


#: Files are read however old they are when they arrive; Spark's default skips those a week behind.
MAX_FILE_AGE = "36500d"


def table_stream_source(folder: str, name: str) -> str:
    return single_file_pattern(f"{folder.rstrip('/')}/{name}.parquet")


def read_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """New files of a folder (or glob) as a stream, with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source)


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """Records of a Kafka topic as (key, value) text plus their offset as ``seq``.

    Needs the Spark Kafka connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(
            F.col("offset").alias("seq"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
        )
    )


def batch_folder_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """foreachBatch function: write each micro-batch to ``path/batch_id=N``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COL}={batch_id}")

    return write


#: Spark's plain file calls for checkpoints.  On a local disk its default starts a process for every small log file.
LOCAL_CHECKPOINTS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def suit_checkpoints(spark: SparkSession, checkpoint: str) -> None:
    """Choose the file calls that suit the storage of a checkpoint folder, unless the session names its own.

    This is a setting of the session and stays in force, because a query's
    source takes it up some time after the start.
    """
    key = "spark.sql.streaming.checkpointFileManagerClass"
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    chosen = spark.conf.get(key, None)
    if local and not chosen:
        spark.conf.set(key, LOCAL_CHECKPOINTS)
    elif not local and chosen == LOCAL_CHECKPOINTS:
        spark.conf.unset(key)


def start(
    df: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "update",
    every: str | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query: by default it processes what is available now and stops.

    Stateful queries keep their state in ``state_partitions`` partitions,
    fixed when the checkpoint is created (a restart reuses the stored
    number).  The default is the cluster's parallelism: every micro-batch
    runs one task per state partition, so a generic default of hundreds
    makes small batches slow.  Set it from the expected state size for
    very large key counts.
    """
    spark = df.sparkSession
    suit_checkpoints(spark, checkpoint)
    n = state_partitions or spark.sparkContext.defaultParallelism
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    # The running query keeps a copy of the session settings taken at start.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return w.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_to_end(*queries: StreamingQuery, poll_seconds: float = 1.0) -> None:
    """Wait until every query has ended; if one fails, stop the others and raise its error.

    With the default trigger the queries end once the available input is
    processed; with a processing-time trigger they run until stopped, and a
    failure of any of them stops the whole job.
    """
    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                q.awaitTermination(poll_seconds)
                err = q.exception()
            except Exception as raised:  # a failed query re-raises its error here
                err = raised
            if err is not None:
                for other in queries:
                    if other.isActive:
                        other.stop()
                raise err
            if not q.isActive:
                pending.remove(q)


def read_batches(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """All micro-batch outputs of a sink, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(f"{path}/{BATCH_COL}=*")


def latest_per_key(changes: DataFrame, keys: list[str], order_col: str = BATCH_COL) -> DataFrame:
    """Current table from a changelog: each key's row from its latest batch.

    ``max_by`` on a struct keeps the whole row and combines partially, so a
    frequently updated key costs one row per task.
    """
    values = [c for c in changes.columns if c not in keys and c != order_col]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(order_col)).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def last_batch(spark: SparkSession, path: str) -> DataFrame:
    """The output of the last micro-batch of a sink that rewrites a whole table each batch."""
    batches = read_batches(spark, path)
    newest = batches.agg(F.max(BATCH_COL)).scalar()
    return batches.where(F.col(BATCH_COL) == newest).drop(BATCH_COL)


def write_console(df: DataFrame, checkpoint: str, mode: str = "append",
                  every: str | None = None) -> StreamingQuery:
    """Print each micro-batch, untruncated."""
    w = (
        df.writeStream.outputMode(mode).format("console").option("truncate", False)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    return w.start()


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str,
                mode: str = "update", every: str | None = None) -> StreamingQuery:
    """Publish (key, value) records to a Kafka topic.  Needs the Spark Kafka connector."""
    w = (
        df.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .writeStream.outputMode(mode).format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    return w.start()


def fan_out(outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], str]]
            ) -> Callable[[DataFrame, int], None]:
    """foreachBatch function feeding several outputs from one micro-batch.

    ``outputs`` maps a name to (selection, path).  The batch is persisted
    once, each selection is written to ``path/batch_id=N`` with overwrite, so
    a replayed batch rewrites every output and no record is duplicated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for select, path in outputs.values():
                select(batch).write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")
        finally:
            batch.unpersist()

    return write


def write_snapshot(df: DataFrame, path: str, checkpoint: str, every: str | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Store the whole aggregate after every micro-batch as ``path/batch_id=N``."""
    return start(df, batch_folder_writer(path), checkpoint, mode="complete", every=every,
                 state_partitions=state_partitions)


# --- changelogs with periodic snapshots ---------------------------------------------
COMPACTED = "_compacted"
SNAPSHOT_COL = "upto"


def _snapshots(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(f"{path}/{COMPACTED}")
    except AnalysisException:
        return None


def current_table(spark: SparkSession, path: str, keys: list[str],
                  upto: int | None = None) -> DataFrame:
    """The table a changelog describes: each key's row from its latest batch.

    Starts from the newest snapshot (``path/_compacted/upto=M``), when there
    is one, and applies only the batches after it, so the data read does not
    grow with the age of the stream.  ``upto`` limits the batches considered.
    """
    changes = read_batches(spark, path)
    if upto is not None:
        changes = changes.where(F.col(BATCH_COL) <= upto)
    snapshots = _snapshots(spark, path)
    if snapshots is not None and upto is not None:
        snapshots = snapshots.where(F.col(SNAPSHOT_COL) <= upto)
    newest = snapshots.agg(F.max(SNAPSHOT_COL)).first()[0] if snapshots is not None else None
    if newest is None:
        return latest_per_key(changes, keys)
    base = (
        snapshots.where(F.col(SNAPSHOT_COL) == newest)
        .drop(SNAPSHOT_COL)
        .withColumn(BATCH_COL, F.lit(newest).cast(changes.schema[BATCH_COL].dataType))
    )
    recent = changes.where(F.col(BATCH_COL) > newest)
    return latest_per_key(base.unionByName(recent), keys)


def changelog_writer(path: str, keys: list[str], compact_every: int = 100
                     ) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for update-mode outputs: changed rows per batch, plus snapshots.

    Each micro-batch's changed rows go to ``path/batch_id=N`` (replaced on a
    replay).  Every ``compact_every`` batches the current table is also
    written to ``path/_compacted/upto=N``, from the previous snapshot and the
    batches since, for ``current_table`` to start from.
    """
    write_changes = batch_folder_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            current = current_table(spark, path, keys, upto=batch_id).drop(BATCH_COL)
            current.write.mode("overwrite").parquet(f"{path}/{COMPACTED}/{SNAPSHOT_COL}={batch_id}")

    return write
