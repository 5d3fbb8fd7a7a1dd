"""Stations as a network: common routes of bikes, and where bikes end up in the long run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_next_start(rides: DataFrame) -> DataFrame:
    """Rides (bike_id, s, e, ...) with ``next``, the bike's earliest start at or after the end ``e``.

    It is looked for on the day of the return and, failing that, at the first
    start of a later day, so a busy bike spreads over as many tasks as days.
    """
    day = lambda c: F.floor(F.col(c) / 86_400_000_000).alias("day")
    none = F.lit(None).cast("bigint")
    starts = rides.select("bike_id", day("s"), F.col("s").alias("t"), "s", none.alias("e"))
    ends = rides.select("bike_id", day("e"), F.col("e").alias("t"), none.alias("s"), "e")
    events = starts.union(ends).distinct()
    following = Window.partitionBy("bike_id", "day").orderBy(F.col("t").desc())
    later = Window.partitionBy("bike_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("bike_id", "day").agg(F.min("s").alias("first")).select(
        "bike_id", "day", F.min("first").over(later).alias("next_later"))
    found = events.withColumn("today", F.min("s").over(following)).where(F.col("e").isNotNull()).join(
        days, ["bike_id", "day"]).select("bike_id", "e", F.coalesce("today", "next_later").alias("next"))
    return rides.join(found, ["bike_id", "e"])


def common_routes(rentals: DataFrame, percent: int = 1) -> DataFrame:
    """Chains of stations that at least ``percent`` of the bikes ran through in successive rentals.

    A rental goes on from another if it is the bike's next one and starts where the
    other ended.  Routes grow by one station a pass, and only common ones
    grow: each part of a common route is common itself.  Typed rentals without a
    bike, a station or a positive duration are left out; repeated rows change nothing.
    """
    rides = rentals.select("bike_id", "start_station", "end_station", F.unix_micros("start_time").alias("s"),
                           F.unix_micros("end_time").alias("e")).dropna().where("s < e").distinct()
    rides = stored(with_next_start(stored(rides, "rides")), "rides")
    bikes = rides.agg(F.count_distinct("bike_id")).first()[0]
    runs = rides.select("bike_id", F.array("start_station", "end_station").alias("route"), "next").distinct()
    onward = rides.select("bike_id", F.col("s").alias("next"), F.col("start_station").alias("at"), "end_station",
                          F.col("next").alias("then"))
    found = None
    while True:
        runs = stored(runs, "runs")
        common = stored(runs.groupBy("route", "bike_id").agg(F.lit(1)).groupBy("route").agg(
            F.count(F.lit(1)).alias("bikes")).where(F.col("bikes") * 100 >= bikes * percent), "routes")
        found = common if found is None else found.union(common)
        if common.isEmpty():
            return found
        grown = runs.join(common.select("route"), "route", "left_semi").withColumn("at", F.element_at("route", -1))
        runs = grown.join(onward, ["bike_id", "next", "at"]).select(
            "bike_id", F.array_append("route", F.col("end_station")).alias("route"), F.col("then").alias("next")).distinct()


def long_run_shares(rentals: DataFrame, follow: float = 0.95, doublings: int = 9) -> DataFrame:
    """Per station, the share of all bikes standing there in the long run, and its share of departures.

    In each step a bike follows one of the rides from its station with
    probability ``follow``; otherwise, and where no ride starts, it is carried to
    the start of a ride drawn from all.  The shares are a sum over the number of
    rides since a bike was last carried.  Squaring the table of moves doubles
    the rides covered: nine times give 512, after which 4e-12 of the bikes are left.
    """
    rides = rentals.where("start_station IS NOT NULL AND end_station IS NOT NULL")
    flows = stored(rides.groupBy(F.col("start_station").alias("a"), F.col("end_station").alias("b")).agg(
        F.count(F.lit(1)).alias("n")), "flows")
    out = flows.groupBy("a").agg(F.sum("n").alias("out"))
    total = flows.agg(F.sum("n")).first()[0] or 1
    moves = flows.join(out, "a").select("a", "b", (follow * F.col("n") / F.col("out")).alias("w"))
    departures = out.select(F.col("a").alias("station"), (F.col("out") / total).alias("departure_share"))
    shares = departures.select("station", F.col("departure_share").alias("share"))
    for _ in range(doublings):
        moves = stored(moves, "moves")
        moved = shares.join(moves, F.col("station") == F.col("a")).select("b", F.col("share") * F.col("w"))
        shares = stored(shares.union(moved).groupBy("station").agg(F.sum("share").alias("share")), "shares")
        left, right = moves.alias("l"), moves.alias("r")
        moves = left.join(right, F.col("l.b") == F.col("r.a")).groupBy("l.a", "r.b").agg(
            F.sum(F.col("l.w") * F.col("r.w")).alias("w"))
    whole = shares.agg(F.sum("share")).scalar()
    return shares.join(departures, "station", "left").select(
        "station", (F.col("share") / whole).alias("share"), F.coalesce("departure_share", F.lit(0.0)).alias("departure_share"))
