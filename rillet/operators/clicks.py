"""Click counting and the latest-count table built from a count changelog.

Counts are grouped aggregations: partial counts are combined inside each
task before the shuffle, so the single 'total' key or a very active user
costs one row per task.  The latest value per key uses ``max_by`` on the
arrival order, which also combines partially.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.numbers import unicode_long
from rillet.operators.common import keep_rows, rekey

DEFAULT_USER = "user1"
CLICK = "click"
TOTAL_KEY = "total"
TOTAL_LABEL = "totalClicks"


def to_click_records(actions: DataFrame, user_col: str = "key") -> DataFrame:
    """One (user, 'click') record per action; a NULL or empty user becomes 'user1'."""
    user = F.col(user_col)
    return actions.select(
        "seq",
        F.when(user.isNull() | (user == ""), F.lit(DEFAULT_USER)).otherwise(user).alias("key"),
        F.lit(CLICK).alias("value"),
    )


def counted_clicks(records: DataFrame) -> DataFrame:
    """Records that the per-user count sees: key and value both present."""
    return records.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def clicks_by_user(records: DataFrame, count_col: str = "click_count") -> DataFrame:
    return counted_clicks(records).groupBy("key").agg(F.count(F.lit(1)).alias(count_col))


def clicks_global(records: DataFrame, count_col: str = "click_count") -> DataFrame:
    """All records with a value, counted under the key 'total'; no row when none counts.

    Every key is replaced first, so records with a NULL or empty key count too.
    """
    return (
        rekey(records, F.lit(TOTAL_KEY))
        .where(F.col("value").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def is_global_variant(variant: str | None) -> bool:
    return variant is not None and variant.lower() == "global"


def click_counts(records: DataFrame, variant: str = "user", count_col: str = "count") -> DataFrame:
    """Per-user counts, or the global count when the variant is 'global' in any case."""
    if is_global_variant(variant):
        return clicks_global(records, count_col)
    return clicks_by_user(records, count_col)


def count_to_text(c: Column) -> Column:
    return c.cast("string")


def top_clickers(records: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most clicks; ties go to the smaller key.  Sort and limit, then rank."""
    top = clicks_by_user(records).orderBy(F.col("click_count").desc(), F.col("key").asc()).limit(k)
    order = Window.orderBy(F.col("click_count").desc(), F.col("key").asc())
    return top.select(F.row_number().over(order).alias("rank"), "key", "click_count")


def distinct_clickers_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct exact user keys."""
    return counted_clicks(records).agg(
        F.approx_count_distinct("key", rsd).cast("bigint").alias("distinct_users")
    )


# --- the count changelog -------------------------------------------------------------

def with_parsed_count(updates: DataFrame) -> DataFrame:
    return updates.withColumn("count", unicode_long(F.col("value")))


def update_reason(key: Column, value: Column, parsed: Column) -> Column:
    return (
        F.when(key.isNull(), "null_key")
        .when(value.isNull(), "null_value")
        .when(parsed.isNull(), "not_integer")
    )


def parse_count_updates(updates: DataFrame) -> DataFrame:
    """Valid updates: key and value present, value a signed 64-bit integer after trimming."""
    parsed = with_parsed_count(updates)
    valid = F.col("key").isNotNull() & F.col("count").isNotNull()
    return keep_rows(parsed, valid, ["seq", "key", "count"])


def rejected_count_updates(updates: DataFrame) -> DataFrame:
    """Updates the listener skips, with the first failing check."""
    parsed = with_parsed_count(updates)
    reason = update_reason(F.col("key"), F.col("value"), F.col("count"))
    with_reason = parsed.withColumn("reason", reason)
    return keep_rows(with_reason, F.col("reason").isNotNull(), ["seq", "key", "value", "reason"])


def latest_by_key(valid: DataFrame, order_col: str = "seq", value_col: str = "count") -> DataFrame:
    """The value of each key's last update by arrival order (not its largest value)."""
    return valid.groupBy("key").agg(F.max_by(value_col, order_col).alias(value_col))


def total_clicks(latest: DataFrame, value_col: str = "count") -> DataFrame:
    """Sum of the latest counts over every key, 0 when there is none."""
    return latest.agg(
        F.coalesce(F.sum(value_col), F.lit(0)).cast("bigint").alias(TOTAL_LABEL)
    )


def utf16_order(c: Column) -> Column:
    """Sort key that orders text by UTF-16 code units."""
    return F.encode(c, "UTF-16BE")


def relabelled_counts(latest: DataFrame, value_col: str = "count") -> DataFrame:
    """Latest counts, with 'total' relabelled 'totalClicks' when it is the only key.

    The number of keys is a scalar subquery evaluated once, not a global
    window, so the table is never gathered into one task.
    """
    n_keys = latest.agg(F.count(F.lit(1))).scalar()
    key = F.when((n_keys == 1) & (F.col("key") == TOTAL_KEY), F.lit(TOTAL_LABEL)).otherwise(
        F.col("key")
    )
    return latest.select(key.alias("key"), F.col(value_col).alias("count"))


def count_snapshot(latest: DataFrame, value_col: str = "count") -> DataFrame:
    """Latest counts sorted by key (UTF-16 order); 'total' alone becomes 'totalClicks'."""
    return relabelled_counts(latest, value_col).orderBy(utf16_order(F.col("key")))


def count_snapshot_json(snapshot: DataFrame) -> DataFrame:
    """The snapshot as one JSON object, members in key order (UTF-16); '{}' when empty.

    Takes the snapshot rows in any order (``relabelled_counts`` or
    ``count_snapshot``): members are ordered inside the object.

    The object holds one member per key, so its size grows with the number
    of keys (not of updates); it is the response a reader of the counts gets.
    """
    entries = F.sort_array(
        F.collect_list(F.struct(utf16_order(F.col("key")).alias("o"), "key", "count"))
    )
    as_map = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], e["count"])))
    return snapshot.agg(F.to_json(as_map).alias("body"))


def clicks_by_user_day(records: DataFrame) -> DataFrame:
    """Counted clicks per user and UTC calendar day of the producer time ``ts``."""
    return counted_clicks(records).groupBy("key", F.to_date("ts").alias("click_date")).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def with_lateness(records: DataFrame, late_after_seconds: int = 3600, partitions: int | None = None,
                  seen: int | None = None) -> DataFrame:
    """Add ``late``: whether ``ts`` lies more than ``late_after_seconds`` behind an earlier arrival's.

    Earlier arrivals are the records with a smaller ``seq``, and those before this
    table, whose latest time is ``seen`` (microseconds).  Arrival order is cut into ranges at
    quantiles of ``seq``, so they hold about equally many records however ``seq``
    is spread.  Each range keeps its own running maximum and takes that of all
    earlier ranges from a table with one row per range.
    """
    spark = records.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = records.agg(F.percentile_approx("seq", [k / n for k in range(1, n + 1)])).first()[0]
    splits = [float("-inf"), *sorted({float(c) for c in cuts or []}), float("inf")]
    timed = records.withColumns({"_t": F.unix_micros("ts"), "_at": F.col("seq").cast("double")})
    if len(splits) > 2:
        ranged = Bucketizer(splits=splits, inputCol="_at", outputCol="_part", handleInvalid="keep").transform(timed)
    else:
        ranged = timed.withColumn("_part", F.lit(0.0))
    before = Window.partitionBy("_part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_part").agg(F.max("_t").alias("_m"))
    earlier = ranges.select("_part", F.max("_m").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_max"))
    # One row per range: a bounded broadcast.
    found = ranged.withColumn("_local_max", F.max("_t").over(before)).join(F.broadcast(earlier), "_part")
    latest = F.greatest("_local_max", "_prev_max", F.lit(seen).cast("bigint"))
    late = F.coalesce(F.col("_t") < latest - late_after_seconds * 1_000_000, F.lit(False))
    return found.select(*records.columns, late.alias("late"))


def late_share_by_day(records: DataFrame, late_after_seconds: int = 3600,
                      partitions: int | None = None) -> DataFrame:
    """Per UTC day of ``ts``: records, those that arrived late (``with_lateness``), and their share."""
    marked = with_lateness(records.select("seq", "ts"), late_after_seconds, partitions)
    late = F.count_if("late")
    return marked.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("record_count"), late.alias("late_count"),
        (late / F.count(F.lit(1))).alias("late_share"),
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions (key, session_start, session_end, click_count) of a key joined where at most a gap lies between.

    Those that begin on the same day are joined first, so a key with a large share
    of the rows spreads over many tasks.
    """
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000 + gap_seconds
    for pieces in ([F.to_date("session_start").alias("day")], []):
        sessions = (
            sessions.groupBy("key", *pieces, F.session_window("session_start", F.make_interval(secs=length.cast("decimal(18,6)"))))
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("click_count").alias("click_count"))
            .drop("session_window", "day")
        )
    return sessions
