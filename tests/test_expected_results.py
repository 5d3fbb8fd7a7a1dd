"""Small monitoring queries against results worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from rillet.operators import clicks, rentals, sales


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


READINGS = "id int, timestamp timestamp, capteur string, valeur double, unite string, source_file string"
FEED = [
    (1, at(1, 8), "CAPTEUR_TEMP_1", 20.0, "C", "f1"),
    (2, at(1, 8, 30), "CAPTEUR_TEMP_2", 36.0, "%", "f1"),
    (3, at(2, 8), "CAPTEUR_HUM_1", None, "%", "f1"),
    (4, at(2, 9), "CAPTEUR_HUM_1", 40.0, None, "f2"),
    (5, at(2, 9), "OTHER", 1.0, "C", "f2"),
]


def test_landing_delay(spark):
    landed = spark.createDataFrame([
        ("ventes_2026-03-01_a.csv", at(3, 1)), ("ventes_2026-03-02_b.csv", at(2, 23)),
        ("ventes_2026-13-02_c.csv", at(2)), ("other.csv", None)], "file_name string, landed_at timestamp")
    day = lambda d: dt.date(2026, 3, d)
    assert [tuple(r)[1:] for r in sales.landing_delay(landed).collect()] == [
        (day(1), day(3), 2), (day(2), day(2), 0), (None, day(2), None), (None, None, None)]


def test_daily_revenue(spark):
    clean = spark.createDataFrame([
        ("ventes_2026-03-01_a.csv", 10.0), ("ventes_2026-03-01_b.csv", 2.5), ("ventes_2026-03-02_a.csv", 1.0),
        ("other.csv", 4.0)], "file_name string, montant double")
    assert {tuple(r) for r in sales.daily_revenue(clean).collect()} == {
        (dt.date(2026, 3, 1), 2, 12.5), (dt.date(2026, 3, 2), 1, 1.0), (None, 1, 4.0)}


def test_weekly_station_revenue(spark):
    # 2 March 2026 is a Monday.
    rows = [("A", at(1, 23), 1.5), ("A", at(2), 2.0), ("A", at(8, 23, 59), 3.25), ("B", at(9), None), ("B", None, 1.0)]
    df = spark.createDataFrame(rows, "start_station string, start_time timestamp, price double")
    assert {tuple(r) for r in rentals.weekly_station_revenue(df).collect()} == {
        ("A", dt.date(2026, 2, 23), 1, 1.5), ("A", dt.date(2026, 3, 2), 2, 5.25),
        ("B", dt.date(2026, 3, 9), 1, None), ("B", None, 1, 1.0)}


def test_clicks_by_user_day(spark):
    rows = [(at(1, 23), "u", "click"), (at(2), "u", "x"), (at(2, 5), "u", "click"), (at(2), None, "click"),
            (at(2), "v", None), (None, "v", "click")]
    df = spark.createDataFrame(rows, "ts timestamp, key string, value string")
    assert {tuple(r) for r in clicks.clicks_by_user_day(df).collect()} == {
        ("u", dt.date(2026, 3, 1), 1), ("u", dt.date(2026, 3, 2), 2), ("v", None, 1)}


@pytest.mark.parametrize("partitions", [1, 3, 41])
@pytest.mark.parametrize("spread", [1, 10**12])
def test_late_share_with_dense_and_sparse_arrival_numbers(spark, partitions, spread):
    # Minutes since midnight, in arrival order; late is over an hour behind the latest so far.
    minutes = [10, 100, 39, 40, None, 200, 139, 1500, 1439, 1440]
    rows = [(k if k < 5 else k * spread, None if m is None else at(1) + dt.timedelta(minutes=m))
            for k, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp")
    got = {r.day: (r.record_count, r.late_count, r.late_share)
           for r in clicks.late_share_by_day(df, partitions=partitions).collect()}
    assert got == {dt.date(2026, 3, 1): (7, 3, 3 / 7), dt.date(2026, 3, 2): (2, 0, 0.0), None: (1, 0, 0.0)}
    assert clicks.late_share_by_day(df.limit(0), partitions=partitions).collect() == []


def trips(spark, rows):
    """Typed rentals with the given (id, bike, end station, start, end)."""
    short = spark.createDataFrame(
        rows, "rental_id int, bike_id string, end_station string, start_time timestamp, end_time timestamp")
    return short.selectExpr("rental_id", "30 AS age", "'F' AS gender", "'S' AS start_station", "end_station",
                            "start_time", "end_time", "5 AS duration_minutes", "1.5D AS price", "bike_id")


def test_station_dwell(spark):
    got = rentals.station_dwell(trips(spark, [
        (1, "b", "X", at(1, 8), at(1, 9)),      # next start at 9:00 exactly: 0 minutes
        (2, "b", "X", at(1, 9), at(1, 10)),     # next start two days later: 2880 minutes
        (3, "b", None, at(3, 10), at(3, 11)),   # never rented again
        (4, "b", "X", at(1, 12), at(1, 11)),    # ends before it starts: no return, but a start
        (5, "c", None, None, at(2, 1)),         # an unknown start is no obstacle
        (6, "c", "Y", at(2, 1, 30), None),
        (7, None, "X", at(1, 1), at(1, 2)),
    ]))
    assert {tuple(r) for r in got.collect()} == {("X", 2, 60.0), (None, 1, 30.0)}


def test_reconciled_ids(spark):
    rows = [(1, "b", "X", at(1), at(2)), (1, "b", "X", at(1), at(2)), (2, "b", "X", at(1), at(2)),
            (2, "b", "X", at(1), None), (None, "b", "X", at(1), None), (None, "b", "X", at(1), None)]
    got = rentals.with_id_status(rentals.merge_copies(trips(spark, rows)))
    assert sorted((r.rental_id or 0, r.copies, r.status) for r in got.collect()) == [
        (0, 2, "no_id"), (1, 2, "clean"), (2, 1, "conflict"), (2, 1, "conflict")]


def test_demand_forecast(spark):
    past = [(d, "b", "X", at(d, 8, 5), None) for d in range(1, 15)]
    got = rentals.demand_forecast(trips(spark, past + [(99, "b", "X", at(21, 8, 59), None)])).collect()
    assert len(got) == 168 and sum(r.rental_count for r in got) == 1
    assert {(r.hour_start.hour == 8, round(r.forecast, 9)) for r in got} == {(True, 1.0), (False, 0.0)}
    assert rentals.demand_forecast(trips(spark, past[:3])).count() == 0
    assert rentals.demand_forecast(trips(spark, past).limit(0)).count() == 0
