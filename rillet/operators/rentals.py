"""Bike-rental analyses.

The input is the rental export with every field as text.  ``type_rentals``
gives it types once; every analysis takes the typed table, so a job can
persist it and run all analyses from one scan.  All analyses are plain
aggregations or sorts: partial aggregation runs before each shuffle, so a
station or hour holding a large share of the rows costs one pre-aggregated
row per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.numbers import dot_decimal, parse_time, truncating_int
from rillet.operators.common import money_sum
from rillet.session import checkpoint_root

BOM = "\ufeff"  # byte-order mark

# Columns of the export, in order, and the ones that typing converts.
RENTAL_COLUMNS = [
    "rental_id", "age", "gender", "start_station", "end_station",
    "start_time", "end_time", "duration_minutes", "price", "bike_id",
]
TYPED_COLUMNS = ["rental_id", "age", "duration_minutes", "price", "start_time", "end_time"]

# Age bands of the rental profile: label, first age, last age (None: no upper bound).
AGE_BANDS = [("18-30", 18, 30), ("31-40", 31, 40), ("41-50", 41, 50), ("51+", 51, None)]
OUT_OF_RANGE = "Hors plage"


def strip_header_bom(df: DataFrame) -> DataFrame:
    """Remove a byte-order mark left in front of the first column name."""
    renames = {c: c.lstrip(BOM) for c in df.columns if c.startswith(BOM)}
    return df.withColumnsRenamed(renames) if renames else df


def typed_columns(df: DataFrame) -> dict[str, Column]:
    return {
        "rental_id": truncating_int(F.col("rental_id")),
        "age": truncating_int(F.col("age")),
        "duration_minutes": truncating_int(F.col("duration_minutes")),
        "price": dot_decimal(F.col("price")),
        "start_time": parse_time(F.col("start_time")),
        "end_time": parse_time(F.col("end_time")),
    }


def type_rentals(df: DataFrame) -> DataFrame:
    """Cast ids, age and duration to int, price to double and both times to timestamps.

    Other columns pass through unchanged and the column order is kept.  A bad
    value becomes NULL; no row is ever dropped.
    """
    df = strip_header_bom(df)
    return df.withColumns(typed_columns(df))


def age_band(age: Column) -> Column:
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OUT_OF_RANGE)


def round_money(total: Column, digits: int = 2) -> Column:
    """Round a sum of money half up."""
    return F.round(total, digits)


def rounded_mean(c: Column, digits: int = 2) -> Column:
    """Mean rounded half up on the mean's shortest decimal text."""
    return F.round(F.avg(c), digits)


def rental_count(rentals: DataFrame) -> DataFrame:
    return rentals.agg(F.count(F.lit(1)).alias("rental_count"))


def total_revenue(rentals: DataFrame) -> DataFrame:
    return rentals.agg(round_money(money_sum(F.col("price"))).alias("total_revenue"))


def long_rentals(rentals: DataFrame, minutes: int = 30) -> DataFrame:
    return rentals.where(F.col("duration_minutes") > minutes).orderBy(
        F.col("duration_minutes").desc(), F.col("rental_id").asc()
    )


def rentals_from(rentals: DataFrame, station: str = "Station A") -> DataFrame:
    return rentals.where(F.col("start_station") == station).orderBy(F.col("start_time").asc())


def rentals_by_station(rentals: DataFrame) -> DataFrame:
    return (
        rentals.groupBy("start_station")
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy(F.col("rental_count").desc(), F.col("start_station").asc_nulls_first())
    )


def avg_duration_by_station(rentals: DataFrame) -> DataFrame:
    return (
        rentals.groupBy("start_station")
        .agg(rounded_mean(F.col("duration_minutes")).alias("avg_duration_minutes"))
        .orderBy(F.col("avg_duration_minutes").desc(), F.col("start_station").asc_nulls_first())
    )


def ranked(df: DataFrame, metric: str, tie_break: str, k: int | None = None) -> DataFrame:
    """Sort by a metric descending, then a key ascending (NULL first); optionally top k."""
    out = df.orderBy(F.col(metric).desc(), F.col(tie_break).asc_nulls_first())
    return out.limit(k) if k is not None else out


def top_station(rentals: DataFrame, k: int = 1) -> DataFrame:
    """Busiest start station; on a tie the smaller name wins.  A sort and a limit, not a rank."""
    counts = rentals.groupBy("start_station").agg(F.count(F.lit(1)).alias("rental_count"))
    return ranked(counts, "rental_count", "start_station", k)


def top_station_in_hours(rentals: DataFrame, first: int = 7, last: int = 12, k: int = 1) -> DataFrame:
    """Busiest start station among rentals starting from first:00:00 to last:59:59 (UTC)."""
    morning = rentals.where(F.hour("start_time").between(first, last))
    return top_station(morning, k)


def rental_start_hours(rentals: DataFrame) -> DataFrame:
    return rentals.select(
        "rental_id", "start_time", F.hour("start_time").alias("start_hour")
    ).orderBy(F.col("rental_id").asc_nulls_first())


def rentals_by_hour(rentals: DataFrame) -> DataFrame:
    return (
        rentals.groupBy(F.hour("start_time").alias("start_hour"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy(F.col("rental_count").desc(), F.col("start_hour").asc_nulls_first())
    )


def average_age(rentals: DataFrame) -> DataFrame:
    return rentals.agg(rounded_mean(F.col("age")).alias("average_age"))


def rentals_by_gender(rentals: DataFrame) -> DataFrame:
    return (
        rentals.groupBy("gender")
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy(F.col("rental_count").desc(), F.col("gender").asc_nulls_first())
    )


def rentals_by_age_group(rentals: DataFrame) -> DataFrame:
    return (
        rentals.groupBy(age_band(F.col("age")).alias("age_group"))
        .agg(F.count(F.lit(1)).alias("rental_count"))
        .orderBy(F.col("rental_count").desc(), F.col("age_group").asc())
    )


def station_hour_counts(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy(
        "start_station", F.hour("start_time").alias("start_hour")
    ).agg(F.count(F.lit(1)).alias("rental_count"))


def revenue_by_station(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy("start_station").agg(
        F.count(F.lit(1)).alias("rental_count"),
        round_money(money_sum(F.col("price"))).alias("revenue"),
    )


def rentals_daily(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy(F.to_date("start_time").alias("rental_date")).agg(
        F.count(F.lit(1)).alias("rental_count"),
        round_money(money_sum(F.col("price"))).alias("revenue"),
        rounded_mean(F.col("duration_minutes")).alias("avg_duration_minutes"),
    )


def age_group_by_gender(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy("gender", age_band(F.col("age")).alias("age_group")).agg(
        F.count(F.lit(1)).alias("rental_count")
    )


def duration_quantiles_by_station(rentals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per station (rank error at most 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a hot station never needs its rows in one place.
    """
    d = F.col("duration_minutes")
    return (
        rentals.where(d.isNotNull())
        .groupBy("start_station")
        .agg(
            F.count(F.lit(1)).alias("n_durations"),
            F.percentile_approx(d, [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "start_station",
            "n_durations",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def typing_rejects(raw: DataFrame) -> DataFrame:
    """Per typed column: present raw values, and how many of them typing turns into NULL.

    One aggregation over the raw table gives all twelve counts; ``stack``
    turns them into six rows.
    """
    raw = strip_header_bom(raw)
    typed = typed_columns(raw)
    aggs = []
    for name in TYPED_COLUMNS:
        present = F.col(name).isNotNull()
        aggs.append(F.count_if(present).alias(f"{name}__present"))
        aggs.append(F.count_if(present & typed[name].isNull()).alias(f"{name}__rejected"))
    counts = raw.agg(*aggs)
    stack_args = ", ".join(f"'{n}', `{n}__present`, `{n}__rejected`" for n in TYPED_COLUMNS)
    return counts.selectExpr(
        f"stack({len(TYPED_COLUMNS)}, {stack_args}) as (column_name, raw_present, rejected)"
    )


def rentals_by_end_station(rentals: DataFrame) -> DataFrame:
    """Rentals and mean duration per end station (the arrival side of the station profile)."""
    return rentals.groupBy("end_station").agg(
        F.count(F.lit(1)).alias("rental_count"),
        rounded_mean(F.col("duration_minutes")).alias("avg_duration_minutes"),
    )


def station_flows(rentals: DataFrame) -> DataFrame:
    """Rentals, mean duration and revenue per (start station, end station) pair."""
    return rentals.groupBy("start_station", "end_station").agg(
        F.count(F.lit(1)).alias("rental_count"),
        rounded_mean(F.col("duration_minutes")).alias("avg_duration_minutes"),
        round_money(money_sum(F.col("price"))).alias("revenue"),
    )


def weekly_station_revenue(rentals: DataFrame) -> DataFrame:
    """Rentals and revenue per start station and week (weeks start on Monday, UTC)."""
    week = F.date_trunc("week", F.col("start_time")).cast("date")
    return rentals.groupBy("start_station", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("rental_count"),
        round_money(money_sum(F.col("price"))).alias("revenue"),
    )


def station_balance(rentals: DataFrame) -> DataFrame:
    """Departures, arrivals and arrivals minus departures per station and UTC day.

    Departures count by start station and start day, arrivals by end station
    and end day; one scan gives both events of a rental.
    """
    event = lambda side, dep, arr: F.struct(
        F.col(f"{side}_station").alias("station"), F.to_date(f"{side}_time").alias("day"),
        F.lit(dep).alias("dep"), F.lit(arr).alias("arr"))
    events = rentals.select(F.inline(F.array(event("start", 1, 0), event("end", 0, 1))))
    return events.groupBy("station", "day").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        (F.sum("arr") - F.sum("dep")).cast("bigint").alias("balance"),
    )


def bike_idle_time(rentals: DataFrame) -> DataFrame:
    """Per bike: rentals with a start time, and the longest idle time in minutes.

    A bike is idle from its latest return so far until the next rental starts;
    rentals that start before that return overlap and leave no idle time.
    Rentals are ordered within a bike's day, and days are joined up by their
    latest returns, so a busy bike spreads over as many partitions as days.
    """
    day = ["bike_id", "day"]
    timed = rentals.where(F.col("start_time").isNotNull()).select(
        "bike_id", F.to_date("start_time").alias("day"), "rental_id",
        F.unix_micros("start_time").alias("s"), F.unix_micros("end_time").alias("e"))
    order = [F.col("s"), F.col("e").asc_nulls_first(), F.col("rental_id").asc_nulls_first()]
    earlier = Window.partitionBy(*day).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    stepped = timed.withColumn("back", F.max("e").over(earlier))
    days = timed.groupBy(*day).agg(F.max("e").alias("last"))
    before = Window.partitionBy("bike_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(*day, F.max("last").over(before).alias("known"))
    same_day = F.col("r.bike_id").eqNullSafe(F.col("k.bike_id")) & (F.col("r.day") == F.col("k.day"))
    idle = F.col("r.s") - F.greatest("r.back", "k.known")
    return stepped.alias("r").join(known.alias("k"), same_day).groupBy(F.col("r.bike_id").alias("bike_id")).agg(
        F.count(F.lit(1)).alias("rental_count"), (F.max(F.when(idle >= 0, idle)) / 60_000_000).alias("max_idle_minutes"))


def merge_copies(rentals: DataFrame) -> DataFrame:
    """Typed rentals with equal rows merged into one; ``copies`` is how many there were."""
    return rentals.groupBy(*RENTAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def with_id_status(merged: DataFrame) -> DataFrame:
    """Merged rentals with a ``status``: 'no_id', 'conflict' (other values under the same id) or 'clean'."""
    reused = merged.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("versions")).where("versions > 1")
    status = F.when(F.col("rental_id").isNull(), "no_id").when(
        F.col("versions").isNotNull(), "conflict").otherwise("clean")
    return merged.join(reused, "rental_id", "left").select(*RENTAL_COLUMNS, "copies", status.alias("status"))


def grouped_median(values: DataFrame, key: str, value: str, width: int) -> DataFrame:
    """Exact median of a whole-number column per key (NULL its own group): (key, n, median).

    Values are counted in ranges of ``width``; the ranges that hold the middle
    ranks are found first, and only their values are put in order.  So a key
    with a large share of the rows never has them all in one task.
    """
    counts = values.groupBy(key, F.floor(F.col(value) / width).alias("_range"), value).agg(
        F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(key)
    ranges = counts.groupBy(key, "_range").agg(F.sum("_n").alias("_size")).select(
        F.col(key).alias("_key"), F.col("_range").alias("_r"), "_size",
        F.sum("_size").over(by_key).alias("n"),
        (F.sum("_size").over(by_key.orderBy("_range")) - F.col("_size")).alias("_before"))
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    middle = ranges.where((F.col("_before") < high) & (F.col("_before") + F.col("_size") >= low))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_r"))
    rank = F.col("_before") + F.sum("_n").over(Window.partitionBy(key, "_range").orderBy(value))
    ordered = counts.join(middle, same).withColumn("_rank", rank)
    return ordered.groupBy(key, "n").agg(
        ((F.min(F.when(F.col("_rank") >= low, F.col(value))) + F.min(F.when(F.col("_rank") >= high, F.col(value))))
         / 2).alias("median"))


def station_dwell(rentals: DataFrame) -> DataFrame:
    """Per end station: stays of returned bikes until their next rental, and the median in minutes.

    A rental that ends no later than it starts is no return.  The next rental
    is looked for among the starts of the same day and, failing that, at the
    first start of a later day, so a busy bike spreads over as many tasks as days.
    """
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    returned = end.isNotNull() & F.coalesce(start < end, F.lit(True))
    event = lambda time, at, s, e: F.struct(
        F.to_date(time).alias("day"), at.alias("t"), s.alias("s"), e.alias("e"), F.col("end_station"))
    none = F.lit(None).cast("bigint")
    events = rentals.where(F.col("bike_id").isNotNull()).select("bike_id", F.inline(F.array_compact(F.array(
        F.when(start.isNotNull(), event("start_time", start, start, none)),
        F.when(returned, event("end_time", end, none, end))))))
    day = ["bike_id", "day"]
    # Latest first: the smallest start so far, that of the same instant included.
    following = Window.partitionBy(*day).orderBy(F.col("t").desc())
    returns = events.withColumn("next_today", F.min("s").over(following)).where(F.col("e").isNotNull())
    later = Window.partitionBy("bike_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*day).agg(F.min("s").alias("first_start")).select(
        *day, F.min("first_start").over(later).alias("next_later"))
    stays = returns.join(days, day).select(
        "end_station", (F.coalesce("next_today", "next_later") - F.col("e")).alias("stay"))
    return grouped_median(stays.where(F.col("stay").isNotNull()), "end_station", "stay", 3_600_000_000).select(
        "end_station", F.col("n").cast("bigint").alias("stays"),
        (F.col("median") / 60_000_000).alias("median_dwell_minutes"))


def demand_forecast(rentals: DataFrame, days: int = 7, prior_days: float = 7.0) -> DataFrame:
    """Hourly rentals per start station in the latest ``days`` dates, and their forecast from the time before.

    The forecast is the station's mean for that hour of day.  It is drawn
    towards the station's mean demand spread like that of all stations, which
    weighs as much as ``prior_days`` of observations: stations with few rentals
    borrow the common daily profile.  Rentals without a start time are left out.
    """
    checkpoint_root(rentals.sparkSession)
    hourly = rentals.where(F.col("start_time").isNotNull()).groupBy(
        "start_station", F.date_trunc("hour", "start_time").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first, last = hourly.agg(F.to_date(F.min("hour_start")), F.to_date(F.max("hour_start"))).first()
    week = (last or date.max) - timedelta(days=days - 1)
    past_days = (week - (first or week)).days
    past = hourly.where(F.to_date("hour_start") < F.lit(week)).groupBy(
        "start_station", F.hour("hour_start").alias("hour")).agg(F.sum("n").alias("n"))
    profile = past.groupBy("hour").agg(F.sum("n").alias("of_hour"))
    profile = profile.select("hour", (F.col("of_hour") / F.sum("of_hour").over(Window.partitionBy())).alias("share"))
    stations = past.groupBy("start_station").agg(
        F.sum("n").alias("of_station"), F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    hours = F.sequence(F.lit(week).cast("timestamp"),
                       F.lit(week).cast("timestamp") + F.expr(f"INTERVAL {24 * days - 1} HOURS"),
                       F.expr("INTERVAL 1 HOUR"))
    grid = stations.withColumn("hour_start", F.explode(hours)).withColumn("hour", F.hour("hour_start"))
    usual = F.col("of_station") / max(past_days, 1) * F.coalesce("share", F.lit(0.0))
    seen = F.coalesce(F.element_at("by_hour", F.col("hour")), F.lit(0))
    expected = (seen + prior_days * usual) / (past_days + prior_days)
    same = F.col("g.start_station").eqNullSafe(F.col("a.start_station")) & (
        F.col("g.hour_start") == F.col("a.hour_start"))
    # One row per hour of the day: a bounded broadcast.
    return grid.join(F.broadcast(profile), "hour", "left").alias("g").join(hourly.alias("a"), same, "left").select(
        "g.start_station", "g.hour_start", F.coalesce("a.n", F.lit(0)).cast("bigint").alias("rental_count"),
        expected.alias("forecast"))


SUMMARY_KEYS = ["start_station", "start_hour", "gender", "age_group"]


def rental_summary(rentals: DataFrame) -> DataFrame:
    """Counts and measures of all rentals, and per start station, start hour, gender and age group, in one scan.

    ``part`` names the column a row is grouped by, 'all' for the whole table.
    """
    keyed = rentals.select("start_station", F.hour("start_time").alias("start_hour"), "gender",
                           age_band(F.col("age")).alias("age_group"), "duration_minutes", "price", "age")
    part = F.coalesce(*[F.when(F.grouping(k) == 0, F.lit(k)) for k in SUMMARY_KEYS], F.lit("all"))
    return keyed.groupingSets([[k] for k in SUMMARY_KEYS] + [[]], *SUMMARY_KEYS).agg(
        part.alias("part"), F.count(F.lit(1)).alias("rental_count"),
        F.count_if(F.col("start_hour").between(7, 12)).alias("morning_count"),
        round_money(money_sum(F.col("price"))).alias("total_revenue"),
        rounded_mean(F.col("duration_minutes")).alias("avg_duration_minutes"), rounded_mean(F.col("age")).alias("average_age"))


def from_summary(key: str, metric: str, of: str | None = None, k: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """An analysis read off a summary: a metric per value of ``key``, highest first, or of all rentals.

    ``of`` names the summary's column if it differs; groups without any rental in it are left out.
    """
    def analysis(summary: DataFrame) -> DataFrame:
        rows = summary.where(F.col("part") == key)
        if key == "all":
            value = F.max(metric)
            return rows.agg((F.coalesce(value, F.lit(0)) if metric == "rental_count" else value).alias(metric))
        rows = rows.where(F.col(of) > 0) if of else rows
        return ranked(rows.select(key, F.col(of or metric).alias(metric)), metric, key, k)

    return analysis
